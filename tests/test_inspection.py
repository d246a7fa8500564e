from collections import Counter, defaultdict

from lanewise.operators.inspection import DISPLAY_COLUMNS, first_rows
from lanewise.queries.checks import inspect_first_rows
from lanewise.sources.datasets import read_table
from tests import building
from tests.comparing import assert_same_rows, collect_rows


def test_first_rows_returns_stored_rows_in_frame_order(spark, awkward_dir):
    preview_df = inspect_first_rows(spark, awkward_dir)
    stored_rows = collect_rows(
        read_table(spark, awkward_dir, "detections"), "video_id", *DISPLAY_COLUMNS
    )
    frames_by_video = defaultdict(list)
    for video_id, frame_id, *_ in stored_rows:
        frames_by_video[video_id].append(frame_id)
    expected = [
        (video_id, *ranked)
        for video_id, ids in frames_by_video.items()
        for ranked in enumerate(sorted(ids)[:50], 1)
    ]
    assert_same_rows(preview_df.select("video_id", "place", "frame_id"), expected)
    assert Counter(
        map(repr, collect_rows(preview_df, "video_id", *DISPLAY_COLUMNS))
    ) <= Counter(map(repr, stored_rows))


def test_order_within_frame_depends_only_on_seed(spark):
    rows = [building.make_detection(track_id=float(track_id)) for track_id in range(60)]

    def get_track_order(input_rows, seed):
        preview_df = first_rows(
            building.table(spark, "detections", input_rows), seed=seed
        )
        return collect_rows(preview_df.orderBy("place"), "track_id")

    assert get_track_order(rows, 1) == get_track_order(rows[::-1], 1)
    assert get_track_order(rows, 1) not in (
        get_track_order(rows, 2),
        sorted(get_track_order(rows, 1)),
    )
