"""Tables partitioned by video are written, listed and counted on executors, and remain standard Parquet."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from lanewise.conventions import PARTITION_KEY
from lanewise.operators.checks import count_partition_rows
from lanewise.plans import maintenance, preprocess
from lanewise.plans.box_sources import tracker_box_source
from lanewise.queries import processing
from lanewise.session import defaults
from lanewise.sources import small_files
from lanewise.sources.datasets import read_table
from tests import building
from tests.building import (
    DATE,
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
from tests.comparing import assert_same_rows, list_data_files, get_physical_plan
from tests.failures import stopping_at

EDGE_CASE_CAMERAS = [
    "001",
    "",
    None,
    "caméra 2",
    "_x",
    ".x",
    "a=b%20+c",
    "x/y\\z",
    "{[*?]}^",
    "\"#'\t\x7f",
]


@pytest.fixture
def indexed(monkeypatch):
    """Record the date partition paths passed to Spark's reader, which builds a file index on the driver."""
    indexed_paths = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths, **options):
        indexed_paths.extend(path for path in paths if "/date=" in path)
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return indexed_paths


def list_hadoop_committed_files(directory: str) -> list[Path]:
    return [
        file
        for file in list_data_files(directory)
        if file.with_name(f".{file.name}.crc").exists()
    ]


def test_file_layout_and_row_order_match_native_writer(spark, lake):
    def read_files(table):
        files = list_data_files(table.path)
        return [
            (file.parent.relative_to(table.path), pq.ParquetFile(file).read())
            for file in files
        ]

    detections = [
        make_detection(n % 4, x=n, camera=camera)
        for camera in EDGE_CASE_CAMERAS
        for n in range(12)
    ]
    direct_table = replace(lake.detections, rows_per_file=5)
    native_table = replace(direct_table, path=lake.path("plain"), many_folders=False)
    with defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for table in direct_table, native_table:
            table.append(building.table(spark, "detections", detections))
    assert read_files(direct_table) == read_files(native_table)
    assert not list_hadoop_committed_files(direct_table.path)
    assert_same_rows(
        direct_table.sizes_around(native_table.read()),
        count_partition_rows(native_table.read()),
    )


def test_task_retry_after_write_does_not_duplicate_rows(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    df = building.table(
        spark, "detections", [make_detection(camera=camera) for camera in "aab"]
    ).coalesce(1)
    write_df = small_files.write(df, lake.detections.path, PARTITION_KEY, None)
    small_files.run(write_df.mapInArrow(fail_first_attempt, df.schema))
    assert_same_rows(lake.detections.read(), df)


def test_new_partitions_are_not_visible_until_published(lake):
    store_detections(lake, [make_detection(1)])
    with stopping_at(small_files, "publish"):
        store_detections(lake, [make_detection(2, period=TEN)])
    assert_same_rows(lake.detections.read().select("frame_id"), [(1,)])
    assert [entry.name for entry in Path(lake.root).iterdir()] == ["detections"]


def test_resume_bypasses_file_index_and_hadoop_committer(
    spark, lake, cameras, classes, indexed
):
    store_detections(lake, [make_detection(7), make_detection(7)])
    log_df = building.table(
        spark, "manifest_log", building.log_records(message(), message(period=TEN))
    )
    frames_df = building.table(
        spark, "tracker_frames", [make_raw_frame(0, make_raw_box(), period=TEN)]
    )
    states_df = preprocess.resume_preprocessing(
        lake, log_df, cameras, tracker_box_source(frames_df, classes), NOON
    )
    assert_same_rows(
        states_df.select("period", "state", "row_count"),
        [(NINE, "done", 2), (TEN, "processed", 1)],
    )
    assert not indexed and not list_hadoop_committed_files(lake.detections.path)


def test_reload_replaces_and_counts_without_file_index(spark, tmp_path, indexed):
    building.add_file(
        tmp_path,
        "detections",
        [make_detection(n, camera=camera) for camera in "ab" for n in (7, 8, 8)],
    )
    building.add_file(
        tmp_path,
        "nested_frames",
        [frame(0, [box()], f"{camera}_{DATE}_{NINE}") for camera in "bc"],
    )
    stats_df = processing.replace_reprocessed_videos(spark, str(tmp_path)).drop(
        "date", "period"
    )
    assert_same_rows(
        stats_df,
        [("a", "kept", 3, 2, 1), ("b", "replaced", 1, 1, 1), ("c", "added", 1, 1, 1)],
    )
    assert not indexed


def test_scan_matches_native_reader(lake):
    assert lake.detections.scan("frame_id").isEmpty()
    store_detections(
        lake,
        [
            make_detection(n, camera=camera)
            for camera in EDGE_CASE_CAMERAS
            for n in range(2)
        ],
    )
    file = list_data_files(lake.detections.path)[0]
    for name in "part-older.parquet", ".part-hidden.parquet", "_part-hidden.parquet":
        pq.write_table(
            pq.ParquetFile(file).read().drop_columns("track_id"), file.with_name(name)
        )
    file.with_name("part-empty.parquet").touch()
    expected_df = lake.detections.read().select(*PARTITION_KEY, "frame_id", "track_id")
    for table in lake.detections, replace(lake.detections, many_folders=False):
        assert_same_rows(table.scan("frame_id", "track_id").drop("file"), expected_df)


def test_compaction_bypasses_file_index_and_hadoop_committer(spark, lake, indexed):
    df = building.table(
        spark,
        "detections",
        [make_detection(n, camera=camera) for camera in "ab" for n in (7, 9, 9)],
    )
    stats_df = maintenance.compact(lake, df).drop("date", "period")
    assert_same_rows(stats_df, [(camera, 3, 2, 7, 9, 1) for camera in "ab"])
    assert not indexed and not list_hadoop_committed_files(
        lake.path("compacted_detections")
    )


def test_clean_table_bypasses_hadoop_committer_on_every_run(spark, lake, cameras):
    clean_table = replace(lake.detections, path=lake.path("clean_detections"))
    for camera in "camera1", "camera2":
        df = building.table(
            spark,
            "detections",
            [make_detection(camera=camera), make_detection(camera="gone")],
        )
        assert_same_rows(
            maintenance.quarantine(lake, df, cameras).select("camera", "reason"),
            [("gone", "camera")],
        )
        assert_same_rows(clean_table.read().select("camera"), [(camera,)])
        assert not list_hadoop_committed_files(clean_table.path)


def test_video_spanning_input_partitions_is_written_to_one_clean_file(
    spark, lake, cameras, tmp_path
):
    days = [f"day {n}" for n in range(96)]
    for start in range(0, 120, 20):
        detections = [
            make_detection(n, date=day)
            for n in range(start, start + 20)
            for day in days
        ]
        building.add_file(tmp_path, "detections", detections)
    df = read_table(spark, str(tmp_path), "detections")
    conf = {
        "spark.sql.files.maxPartitionBytes": "96k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "48k",
    }
    with defaults(spark, conf):
        assert maintenance.quarantine(lake, df, cameras).isEmpty()
    clean_table = replace(lake.detections, path=lake.path("clean_detections"))
    assert len(list_data_files(clean_table.path)) == len(days)
    assert_same_rows(clean_table.read(), df)


def test_rewriting_stored_rows_skips_rehashing_and_batch_size_checks(
    spark, lake, cameras, monkeypatch
):
    limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    observed_limits = []
    original_run = small_files.run

    def run_spy(write_df):
        [sort_node] = [
            line
            for line in get_physical_plan(write_df).splitlines()
            if "Sort [" in line
        ]
        assert "xxhash64" not in sort_node
        observed_limits.append(spark.conf.get(limit_key, None))
        original_run(write_df)

    monkeypatch.setattr(small_files, "run", run_spy)
    store_detections(lake, [make_detection(1), make_detection(2)])
    maintenance.quarantine(lake, lake.detections.read(), cameras)
    assert observed_limits == [None, str(2**31 - 1)]
    assert spark.conf.get(limit_key, None) is None


def test_parquet_schema_is_nullable_and_only_larger_files_use_dictionary_encoding(
    spark, lake
):
    detections = [
        make_detection(camera="a"),
        *(make_detection(n, camera="b") for n in range(1000)),
    ]
    lake.detections.append(
        building.table(spark, "detections", detections).withColumn(
            "class_name", F.lit("car")
        )
    )
    files = [pq.ParquetFile(file) for file in list_data_files(lake.detections.path)]
    assert all(field.nullable for file in files for field in file.schema_arrow)
    assert [
        file.metadata.row_group(0).column(0).has_dictionary_page for file in files
    ] == [False, True]
