"""Test that jobs writing to the detection table shuffle boxes as few times as possible."""

import re

import pytest
from pyspark.sql import functions as F

from lanewise.conventions import PARTITION_KEY
from lanewise.operators import lookups
from lanewise.operators.frames import MAX_BLOCK_ROWS, repartition_by_block
from lanewise.operators.motion import detections_from_frames
from lanewise.operators.summary import count_partition_contents
from lanewise.plans import preprocess
from lanewise.plans.box_sources import tracker_box_source
from lanewise.queries import processing
from lanewise.session import defaults
from lanewise.sources.datasets import read_table
from lanewise.sources.tables import PartitionedTable
from tests import building
from tests.building import (
    NAN,
    NINE,
    NOON,
    TEN,
    box,
    make_detection,
    frame,
    message,
    make_raw_box,
    make_raw_frame,
    store_detections,
)
from tests.comparing import assert_same_rows, get_physical_plan


def get_shuffle_keys(df) -> list[set[str]]:
    """Execute `df` and return the column names in each shuffle's hash partitioning key."""
    df.collect()
    return [
        set(re.findall(r"(\w+)#", key))
        for key in re.findall(r"Exchange hashpartitioning\((.*)", get_physical_plan(df))
    ]


@pytest.fixture
def shuffles_before_writing(monkeypatch):
    shuffle_keys = []
    original_write = PartitionedTable.replace_partitions

    def record_shuffles_and_write(table, df):
        shuffle_keys.extend(get_shuffle_keys(df))
        original_write(table, df)

    monkeypatch.setattr(
        PartitionedTable, "replace_partitions", record_shuffles_and_write
    )
    return shuffle_keys


def assert_frames_are_shuffled_once(shuffle_keys: list[set[str]]) -> None:
    assert any("_block" in key for key in shuffle_keys)
    assert not any(
        key & {"frame_id", "_salt"} or {"track_id", "_block"} <= key
        for key in shuffle_keys
    )


def test_load_frames_deduplicates_and_adds_motion_with_one_shuffle(
    spark, lake, shuffles_before_writing
):
    rows = [
        frame(frame_id, [box(x)])
        for frame_id, x in [(0, 100), (1799, 103), (1800, 109), (90_000, 139)]
    ]
    preprocess.load_frames(lake, building.table(spark, "nested_frames", rows * 2))
    assert_frames_are_shuffled_once(shuffles_before_writing)
    assert_same_rows(
        lake.detections.read().select("frame_id", "x_delta"),
        [(0, 0), (1799, 3), (1800, 6), (90_000, 30)],
    )


def test_repartition_by_block_does_not_change_detections(spark, awkward_dir):
    boxes = [
        None,
        box(x_min=None),
        *(box(track_id=track_id) for track_id in (NAN, None, 0.0, 2.0)),
    ]
    rows = [
        frame(900 * n, [box(7 * n), *boxes[n:]], video_id)
        for n in range(6)
        for video_id in (None, "", "a", "a_b_c")
    ]
    edge_cases_df = building.table(
        spark, "nested_frames", [*rows, *rows, frame(1, None), frame(2, [])]
    )
    for frames_df in (
        edge_cases_df,
        edge_cases_df.limit(0),
        read_table(spark, awkward_dir, "nested_frames"),
    ):
        assert_same_rows(
            detections_from_frames(repartition_by_block(frames_df)),
            detections_from_frames(frames_df),
        )


def test_repartition_by_block_avoids_skew_from_long_videos_and_duplicates(spark):
    single_frame_df = building.table(spark, "nested_frames", [frame(0, [box()])])
    long_video_df = single_frame_df.withColumn(
        "frame_id", F.explode(F.sequence(F.lit(0), F.lit(499_900), F.lit(100)))
    )
    duplicates_df = single_frame_df.withColumn(
        "frame_id", F.explode(F.array_repeat("frame_id", MAX_BLOCK_ROWS))
    )
    counts_by_partition = (
        repartition_by_block(long_video_df.union(duplicates_df))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    partition_sizes = [row_count for _, row_count in counts_by_partition]
    assert sum(partition_sizes) == 5000 and max(partition_sizes) < 5000 / 4


def test_count_partition_contents_matches_count_distinct(spark):
    track_ids = [1.0, NAN, NAN, None, 0.0, -0.0]
    rows = [
        make_detection(n, track_id=track_id)
        for n in (None, -64, -1, 0, 63, 64, 2**31 - 1)
        for track_id in track_ids
    ]
    rows += [
        make_detection(None, camera=None, track_id=None),
        make_detection(camera="", date=None, period=None),
    ]
    detections_df = building.table(spark, "detections", rows)
    expected_df = detections_df.groupBy(*PARTITION_KEY).agg(
        F.count("*"), F.count_distinct("frame_id"), F.count_distinct("track_id")
    )
    assert_same_rows(count_partition_contents(detections_df), expected_df)
    assert count_partition_contents(detections_df.limit(0)).isEmpty()


def test_reloaded_table_is_counted_without_shuffling_by_frame_id(spark, tmp_path):
    building.add_file(
        tmp_path, "detections", [make_detection(n, camera="a") for n in range(100)]
    )
    building.add_file(tmp_path, "nested_frames", [frame(0, [box()])])
    shuffle_keys = get_shuffle_keys(
        processing.replace_reprocessed_videos(spark, str(tmp_path))
    )
    assert shuffle_keys and not any("frame_id" in key for key in shuffle_keys)


@pytest.mark.parametrize("limit", [0, lookups.BROADCAST_BYTES])
def test_resume_looks_up_videos_deduplicates_and_adds_motion_with_one_shuffle(
    spark, lake, cameras, classes, shuffles_before_writing, monkeypatch, limit
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", limit)
    log_df = building.table(spark, "manifest_log", building.log_records(message()))
    rows = [
        make_raw_frame(frame_id, make_raw_box(x))
        for frame_id, x in [(0, 100), (1799, 103), (1800, 109), (90_000, 139)]
    ]
    source = tracker_box_source(
        building.table(spark, "tracker_frames", rows * 2), classes
    )
    preprocess.resume_preprocessing(lake, log_df, cameras, source, NOON)
    assert_frames_are_shuffled_once(shuffles_before_writing)
    assert_same_rows(
        lake.detections.read().select("frame_id", "x_delta"),
        [(0, 0), (1799, 3), (1800, 6), (90_000, 30)],
    )


@pytest.mark.parametrize("limit", [0, lookups.BROADCAST_BYTES])
def test_resume_handles_edge_case_frames_identically_with_and_without_broadcast(
    spark, lake, cameras, classes, monkeypatch, limit
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", limit)
    store_detections(
        lake, [make_detection(period=TEN), make_detection(camera=None, period=TEN)] * 2
    )
    log_df = building.table(
        spark,
        "manifest_log",
        building.log_records(message(), message(period=TEN), None),
    )
    rows = [
        make_raw_frame(0, make_raw_box(100), make_raw_box(104, class_id=99.0)),
        *(
            make_raw_frame(frame_id, [x - 20, 90.0, x + 20, 110.0, 0.75, 1.0])
            for frame_id, x in [(1, 50), (7200, 57)]
        ),
        make_raw_frame(1800),
        make_raw_frame(1801, [1.0] * 5),
        make_raw_frame(1802) | {"raw": None},
        make_raw_frame(1803, make_raw_box()) | {"video_id": None},
        make_raw_frame(1804, make_raw_box(), period=TEN),
        make_raw_frame(3600, make_raw_box(110)),
    ]
    source = tracker_box_source(
        building.table(spark, "tracker_frames", rows * 2), classes
    )
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": str(limit)}):
        states_df = preprocess.resume_preprocessing(lake, log_df, cameras, source, NOON)
    assert_same_rows(
        states_df.select("period", "state", "row_count"),
        [(NINE, "processed", 5), (TEN, "done", 2)],
    )
    stored_df = lake.detections.read().filter(F.col("period") == NINE)
    assert_same_rows(
        stored_df.select("frame_id", "track_id", "class_name", "x_delta"),
        [
            (0, 1, "car", 0),
            (0, 1, None, 4),
            (3600, 1, "car", 6),
            (1, NAN, "bus", 0),
            (7200, NAN, "bus", 7),
        ],
    )


def test_heavily_duplicated_raw_frames_are_deduplicated_before_block_shuffle(
    spark, lake, cameras, classes, shuffles_before_writing
):
    log_df = building.table(spark, "manifest_log", building.log_records(message()))
    rows = [make_raw_frame(0, make_raw_box(100))] * MAX_BLOCK_ROWS + [
        make_raw_frame(1, make_raw_box(103))
    ]
    source = tracker_box_source(building.table(spark, "tracker_frames", rows), classes)
    preprocess.resume_preprocessing(lake, log_df, cameras, source, NOON)
    assert any("frame_id" in key for key in shuffles_before_writing)
    assert_same_rows(
        lake.detections.read().select("frame_id", "x_delta"), [(0, 0), (1, 3)]
    )
