import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lanewise.plans import maintenance, preprocess
from lanewise.plans.box_sources import tracker_box_source
from lanewise.sources.datasets import read_table
from lanewise.sources.tables import PartitionedTable, detection_table
from tests import building
from tests.building import (
    DATE,
    DAY,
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
from tests.comparing import assert_same_rows, list_data_files, collect_rows
from tests.failures import stopping_at

LATER = NOON + datetime.timedelta(hours=1)


@pytest.fixture(scope="module")
def records(spark):
    values = [
        message(),
        message(period=TEN),
        message(date="03-03-2026"),
        message(date="04-03-2026"),
    ]
    return building.table(spark, "manifest_log", building.log_records(*values))


@pytest.fixture(scope="module")
def frames(spark):
    rows = [
        make_raw_frame(n, make_raw_box(100 + 3 * n), period=period)
        for n in range(2)
        for period in (NINE, TEN)
    ]
    return building.table(
        spark, "tracker_frames", [*rows, *rows, make_raw_frame(0, date="03-03-2026")]
    )


def test_rerun_overwrites_only_processed_videos_and_reports_row_counts(
    spark, lake, records, cameras, frames, classes
):
    store_detections(lake, [make_detection(7), make_detection(8, camera="camera2")])
    for run_time in NOON, LATER:
        written_df = preprocess.preprocess_videos(
            lake, records, cameras, tracker_box_source(frames, classes), run_time
        )
    assert set(collect_rows(written_df, "camera", "timestamp")) == {
        ("camera1", "2026-03-02T13:00:00")
    }
    assert_same_rows(
        lake.detections.read().select("frame_id", "x_delta"),
        [(0, 0), (1, 3)] * 2 + [(8, 0)],
    )
    empty_videos = [("03-03-2026", 0), ("04-03-2026", 0)]
    row_counts_df = spark.read.parquet(lake.findings("rows_per_video")).select(
        "date", "row_count"
    )
    assert_same_rows(row_counts_df, [(DATE, 2), (DATE, 2), *empty_videos])
    assert_same_rows(
        spark.read.parquet(lake.findings("videos_without_boxes")).select(
            "date", "row_count"
        ),
        empty_videos,
    )


def test_preprocessing_is_noop_for_empty_manifest_log(
    lake, records, cameras, frames, classes
):
    source = tracker_box_source(frames, classes)
    assert preprocess.preprocess_videos(
        lake, records.limit(0), cameras, source, NOON
    ).isEmpty()
    assert not Path(lake.root).exists()


def test_resume_after_interruption_skips_stored_videos(
    lake, records, cameras, frames, classes
):
    store_detections(lake, [make_detection(7)])
    [existing_file] = list_data_files(lake.detections.path)
    with stopping_at(PartitionedTable, "replace_partitions", after=True):
        preprocess.resume_preprocessing(
            lake, records, cameras, tracker_box_source(frames, classes), NOON
        )
    files_before = list_data_files(lake.detections.path)
    states_df = preprocess.resume_preprocessing(
        lake, records, cameras, tracker_box_source(frames, classes), LATER
    )
    assert (
        existing_file in files_before
        and list_data_files(lake.detections.path) == files_before
    )
    expected = [("done", 1), ("done", 2), ("no_detections", 0), ("no_output", 0)]
    assert_same_rows(states_df.select("state", "row_count"), expected)
    stored_df = lake.detections.read().select(
        "period", "frame_id", "class_name", "x_velocity"
    )
    assert_same_rows(
        stored_df, [(NINE, 7, "car", 0), (TEN, 0, "car", 0), (TEN, 1, "car", 0.1)]
    )


def test_resume_counts_rows_actually_written(
    lake, records, cameras, frames, classes, monkeypatch
):
    original_write = PartitionedTable.replace_partitions

    def write_first_frames(table, df):
        original_write(table, df.filter("frame_id = 0"))

    monkeypatch.setattr(PartitionedTable, "replace_partitions", write_first_frames)
    states_df = preprocess.resume_preprocessing(
        lake, records, cameras, tracker_box_source(frames, classes), NOON
    )
    assert collect_rows(states_df.filter("state = 'processed'"), "row_count") == [
        (1,),
        (1,),
    ]


def test_load_frames_is_idempotent(spark, lake):
    store_detections(lake, [make_detection(7, camera="001"), make_detection(8)])
    rows = [frame(n, [box(100 + 6 * n)], f"001_{DATE}_{NINE}") for n in range(2)] + [
        frame(0, [box(track_id=None)])
    ]
    for _ in range(2):
        origins_df = preprocess.load_frames(
            lake, building.table(spark, "nested_frames", rows)
        )
        assert collect_rows(origins_df) == [(DATE, "001", NINE, "replaced")]
        stored_df = lake.detections.read().select("camera", "frame_id", "x_delta")
        assert_same_rows(stored_df, [("001", 0, 0), ("001", 1, 6), ("camera1", 8, 0)])


def test_compaction_splits_only_large_partitions_and_preserves_frame_order(spark, lake):
    large_partition = [
        make_detection(frame_id, track_id=NAN) for frame_id in range(30_000, 0, -300)
    ]
    detections_df = building.table(
        spark,
        "detections",
        [*large_partition, *large_partition[:20], *[make_detection(camera=None)] * 3],
    )
    stats_by_camera = {
        row.camera: row
        for row in maintenance.compact(lake, detections_df, rows_per_file=20).collect()
    }
    assert {
        camera: (row.rows_before, row.rows_after)
        for camera, row in stats_by_camera.items()
    } == {
        "camera1": (120, 100),
        None: (3, 1),
    }
    assert stats_by_camera[None].file_count == 1 < stats_by_camera["camera1"].file_count
    for file in list_data_files(lake.path("compacted_detections")):
        frame_ids = pq.ParquetFile(file).read()["frame_id"].to_pylist()
        assert frame_ids == sorted(frame_ids) and len(frame_ids) <= 20
    assert_same_rows(
        detection_table(spark, lake.path("compacted_detections")).read(),
        detections_df.distinct(),
    )


def test_write_failure_during_recompaction_preserves_all_partitions(
    spark, lake, monkeypatch
):
    detections_df = building.table(
        spark,
        "detections",
        [make_detection(n, camera=f"camera{n % 3}") for n in range(6)],
    )
    compacted_table = detection_table(spark, lake.path("compacted_detections"))
    maintenance.compact(lake, detections_df.union(detections_df))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk is full"):
        error_expr = F.raise_error("disk is full").cast("int")
        patch.setattr(
            maintenance, "spread", lambda df, *_: df.withColumn("frame_id", error_expr)
        )
        maintenance.compact(lake, compacted_table.read())
    assert_same_rows(compacted_table.read(), detections_df)
    stats_df = maintenance.compact(lake, compacted_table.read())
    assert (
        collect_rows(stats_df, "rows_before", "rows_after", "file_count")
        == [(2, 2, 1)] * 3
    )
    assert_same_rows(compacted_table.read(), detections_df)


def test_in_place_day_compaction_recovers_from_interruption(spark, lake):
    for _ in range(2):
        lake.detections.append(
            building.table(
                spark,
                "detections",
                [make_detection(), make_detection(date="03-03-2026")],
            )
        )
    with stopping_at(PartitionedTable, "replace_partitions"):
        maintenance.compact_day(lake, DAY)
    maintenance.compact_day(lake, DAY)
    assert_same_rows(
        lake.detections.read().groupBy("date").count(), [(DATE, 1), ("03-03-2026", 2)]
    )
    assert len(list_data_files(lake.detections.path)) == 3


def test_each_row_is_clean_or_quarantined_exactly_once_after_rerun(
    spark, lake, cameras, awkward_dir
):
    previous_df = building.table(
        spark,
        "detections",
        [make_detection(date="01-01-2020"), make_detection(camera="gone")],
    )
    detections_df = read_table(spark, awkward_dir, "detections")
    maintenance.quarantine(lake, previous_df, cameras)
    quarantined_df = maintenance.quarantine(lake, detections_df, cameras)
    clean_df = detection_table(spark, lake.path("clean_detections")).read()
    assert_same_rows(clean_df.union(quarantined_df.drop("reason")), detections_df)
