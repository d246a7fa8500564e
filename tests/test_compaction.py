"""Test that compaction bounds the rows per task while writing each partition as a single sorted file."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lanewise.plans import maintenance
from lanewise.sources import small_files
from lanewise.sources.tables import PartitionedTable, detection_table
from tests import building
from tests.building import NAN, make_detection
from tests.comparing import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    collect_rows,
)
from tests.failures import stopping_at


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(maintenance, "ROWS_PER_TASK", 30, raising=False)


@pytest.fixture
def sorts(monkeypatch):
    """Record the per-task row counts and the number of upstream shuffles for each pre-write sort."""
    sort_stats = []
    original_sort = PartitionedTable._sorted

    def spy_on_sort(table, df, **kwargs):
        task_row_counts = [
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        sort_stats.append(
            (
                task_row_counts,
                len(re.findall("Exchange hashpartitioning", get_physical_plan(df))),
            )
        )
        return original_sort(table, df, **kwargs)

    monkeypatch.setattr(PartitionedTable, "_sorted", spy_on_sort)
    return sort_stats


def test_large_partition_is_sorted_by_multiple_tasks_into_one_file(spark, lake, sorts):
    frame_ids = range(0, 180_000, 900)
    df = building.table(
        spark, "detections", [make_detection(n) for n in reversed(frame_ids)] * 2
    )
    assert collect_rows(
        maintenance.compact(lake, df), "rows_before", "rows_after", "file_count"
    ) == [(400, 200, 1)]
    [(task_row_counts, shuffle_count)] = sorts
    assert max(task_row_counts) <= 30 and shuffle_count == 1
    [file] = list_data_files(lake.path("compacted_detections"))
    assert pq.ParquetFile(file).read()["frame_id"].to_pylist() == list(frame_ids)
    assert [entry.name for entry in Path(lake.root).iterdir()] == [
        "compacted_detections"
    ]


def test_edge_case_rows_are_deduplicated_and_sorted_in_large_and_small_partitions(
    spark, lake
):
    detections = [
        make_detection(
            frame_id,
            camera=camera,
            track_id=track_id,
            x_min=None,
            class_name=class_name,
        )
        for camera in (None, "", "a=b/c%20")
        for frame_id in (2**31 - 1, 18_000, 1800, 1799, 0, -1, -1800, -(2**31), None)
        for track_id, class_name in (
            (NAN, "car"),
            (None, "car"),
            (None, "car "),
            (1.0, None),
        )
    ]
    df = building.table(
        spark,
        "detections",
        [*detections, make_detection(camera="001", period=None)] * 2,
    )
    stats_df = maintenance.compact(lake, df).select(
        "rows_before", "rows_after", "file_count"
    )
    assert_same_rows(stats_df, [(72, 36, 1)] * 3 + [(2, 1, 1)])
    assert_same_rows(
        detection_table(spark, lake.path("compacted_detections")).read(), df.distinct()
    )
    for file in list_data_files(lake.path("compacted_detections")):
        frame_ids = pq.ParquetFile(file).read()["frame_id"]
        assert frame_ids == frame_ids.sort(null_placement="at_start")


def test_splitting_partition_preserves_row_order_within_frame(spark, lake):
    df = building.table(
        spark, "detections", [make_detection(1800 * (n % 3), x=n) for n in range(45)]
    )
    lake.detections.append(df)
    maintenance.compact(lake, df)
    [appended_file], [compacted_file] = list_data_files(
        lake.detections.path
    ), list_data_files(lake.path("compacted_detections"))
    assert pq.ParquetFile(compacted_file).read() == pq.ParquetFile(appended_file).read()


def test_empty_input_writes_empty_table(spark, lake):
    assert maintenance.compact(lake, building.table(spark, "detections", [])).isEmpty()
    assert Path(lake.path("compacted_detections", "_SUCCESS")).exists()


def test_skewed_duplicates_are_dropped_before_shuffling_to_one_task(
    spark, lake, sorts, monkeypatch
):
    monkeypatch.setattr(maintenance, "ROWS_PER_FILE", 100)
    df = building.table(
        spark, "detections", [make_detection(0)] * 101 + [make_detection(1800)]
    )
    assert collect_rows(
        maintenance.compact(lake, df), "rows_before", "rows_after", "file_count"
    ) == [(102, 2, 1)]
    assert [shuffle_count for _, shuffle_count in sorts] == [2]


def test_failure_before_file_merge_publishes_nothing(spark, lake):
    df = building.table(
        spark,
        "detections",
        [make_detection(camera="small"), *(make_detection(600 * n) for n in range(40))],
    )
    with stopping_at(small_files, "read"):
        maintenance.compact(lake, df)
    assert not list(Path(lake.root).iterdir())
    assert_same_rows(
        maintenance.compact(lake, df).select("rows_after", "file_count"),
        [(1, 1), (40, 1)],
    )
