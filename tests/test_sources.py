from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.conventions import PARTITION_KEY
from lanewise.errors import NoDataError
from lanewise.session import defaults
from lanewise.sources import storage
from lanewise.sources.listings import list_footage, list_stored_files
from lanewise.sources.message_log import KafkaLog, from_kafka
from lanewise.sources.tables import PartitionedTable
from tests import building
from tests.building import (
    DATE,
    EXPECTED_FIELDS,
    NINE,
    NOON,
    make_detection,
    store_detections,
)
from tests.comparing import assert_same_rows, list_data_files, collect_rows
from tests.failures import stopping_at

EDGE_CASE_CAMERAS = ["001", "1e3", "", None, "caméra 2", "a=b%20+c", "x/y", "[*]"]
COUNTS_SCHEMA = schemas.record(day=schemas.STRING, name=schemas.STRING, n=schemas.INT)


@pytest.fixture
def counts(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "counts"), COUNTS_SCHEMA, ["day"])
    table.append(
        spark.createDataFrame(
            [("mon", "a", 1), ("mon", None, 2), ("tue", "a", 3)], COUNTS_SCHEMA
        )
    )
    return table


def test_partition_values_round_trip_as_strings(lake):
    store_detections(
        lake, [make_detection(camera=camera) for camera in EDGE_CASE_CAMERAS]
    )
    partitions = [(DATE, camera, NINE) for camera in EDGE_CASE_CAMERAS]
    assert_same_rows(lake.detections.read().select(*PARTITION_KEY), partitions)
    files_df = list_stored_files(lake.detections).select(*PARTITION_KEY, "fields")
    assert_same_rows(
        files_df, [(*partition, EXPECTED_FIELDS) for partition in partitions]
    )


def test_write_overwrites_only_affected_partitions(lake):
    store_detections(
        lake, [make_detection(1, camera="a"), make_detection(2, camera="b")]
    )
    store_detections(lake, [make_detection(3, camera="a")])
    assert_same_rows(
        lake.detections.read().select("camera", "frame_id"), [("a", 3), ("b", 2)]
    )


def test_partition_is_one_file_sorted_by_frame_with_pseudorandom_tie_order(lake):
    store_detections(
        lake,
        [
            make_detection(frame_id, track_id=float(track))
            for frame_id in (2, 0, 1)
            for track in range(20)
        ],
    )
    [file] = list_data_files(lake.detections.path)
    rows = collect_rows(pq.ParquetFile(file).read(), "frame_id", "track_id")
    assert [frame_id for frame_id, _ in rows] == [0] * 20 + [1] * 20 + [2] * 20
    assert (
        len(
            {
                tuple(track for _, track in rows[start : start + 20])
                for start in (0, 20, 40)
            }
        )
        == 3
    )


def test_oversized_partition_is_written_by_multiple_tasks(spark, lake):
    df = building.table(
        spark, "detections", [make_detection(n, x=n % 400) for n in range(5000)]
    ).repartition(4)
    with defaults(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        lake.detections.replace_partitions(
            df.sortWithinPartitions("x_min").checkpoint()
        )
    assert len(list_data_files(lake.detections.path)) > 1
    assert lake.detections.read().count() == 5000


def test_read_one_scans_only_requested_date_partition(lake):
    store_detections(lake, [make_detection(), make_detection(date="03-03-2026")])
    assert [
        f"date={DATE}" in file for file in lake.detections.read_one(DATE).inputFiles()
    ] == [True]
    with pytest.raises(NoDataError):
        lake.detections.read_one("04-03-2026")


@pytest.mark.parametrize("max_named", [1, 100], ids=["by join", "by filter"])
def test_read_around_returns_all_rows_of_matching_partitions(spark, lake, max_named):
    store_detections(
        lake,
        [
            make_detection(n, camera=camera, date=date)
            for n, camera in enumerate("aab")
            for date in (DATE, "x")
        ],
    )
    store_detections(lake, [make_detection(5, camera=None)])
    keys_df = spark.createDataFrame(
        [(DATE, "a"), (DATE, None), ("unknown", "b")], "date string, camera string"
    )
    result_df = lake.detections.read_around(keys_df, max_named).select(
        "date", "camera", "frame_id"
    )
    assert_same_rows(result_df, [(DATE, "a", 0), (DATE, "a", 1), (DATE, None, 5)])


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, counts):
    files_before = list_data_files(f"{counts.path}/day=tue")
    counts.upsert(
        spark.createDataFrame([("mon", None, 20), ("wed", "a", 4)], COUNTS_SCHEMA),
        ["day", "name"],
    )
    assert_same_rows(
        counts.read(),
        [("mon", "a", 1), ("mon", None, 20), ("tue", "a", 3), ("wed", "a", 4)],
    )
    assert list_data_files(f"{counts.path}/day=tue") == files_before


@pytest.mark.parametrize(
    ("owner", "name", "after"),
    [
        (storage, "mark", False),
        (storage, "mark", True),
        (PartitionedTable, "replace_partitions", True),
    ],
    ids=["while staging", "before publishing", "after publishing"],
)
def test_interrupted_revision_is_applied_exactly_once(counts, owner, name, after):
    def add_ten():
        return counts.read().withColumn("n", F.col("n") + 10)

    with stopping_at(owner, name, after):
        counts.revise(add_ten, change_id=1)
    counts.revise(add_ten, change_id=1)
    counts.revise(add_ten, change_id=1)
    assert_same_rows(counts.read().select("n"), [(11,), (12,), (13,)])


def test_partition_lost_during_publish_is_recovered(counts):
    rows_before = collect_rows(counts.read())
    with stopping_at(PartitionedTable, "replace_partitions"):
        counts.revise(counts.read)
    counts.overwrite(counts.spark.createDataFrame([("tue", "a", 3)], COUNTS_SCHEMA))
    counts.finish_revision()
    assert_same_rows(counts.read(), rows_before)


def test_unreadable_files_are_listed_without_fields(lake):
    store_detections(lake, [make_detection()])
    # Simulate a corrupt Parquet file.
    (
        list_data_files(lake.detections.path)[0].parent / "part-broken.parquet"
    ).write_bytes(b"not parquet")
    files_df = list_stored_files(lake.detections).select(
        F.col("path").endswith("broken.parquet"), F.isnull("fields")
    )
    assert_same_rows(files_df, [(False, False), (True, True)])


def test_footage_listing_includes_empty_and_nested_files(spark, tmp_path):
    files = {
        f"camera1/Video_{DATE}/vid_{NINE}.mp4": b"",
        "camera 2/a/b/_notes.txt": b"abc",
    }
    for name, content in files.items():
        Path(tmp_path, name).parent.mkdir(parents=True)
        Path(tmp_path, name).write_bytes(content)
    listing_df = list_footage(spark, str(tmp_path))
    assert listing_df.schema == schemas.RECORDINGS
    expected = [(f"{tmp_path}/{name}", len(content)) for name, content in files.items()]
    assert_same_rows(listing_df.select("path", "size_bytes"), expected)


def test_kafka_source_uses_earliest_offsets_and_returns_log_records(spark):
    options = KafkaLog(
        spark, "broker.invalid:9092", options={"minPartitions": "64"}
    ).reader_options()
    assert {
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }.items() <= options.items()
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = from_kafka(
        spark.createDataFrame([(None, b"{}", "camera1_data", 2, 7, NOON)], kafka_schema)
    )
    assert records_df.schema == schemas.LOG_RECORDS
    assert collect_rows(records_df) == [("camera1_data", 2, 7, NOON, b"{}")]


def test_scope_deletes_its_temp_tables_and_defers_retained_ones_to_outer_scope(spark):
    def write_temp_table(**options) -> Path:
        return Path(
            storage.materialise_as_table(spark.range(1), "test", **options)
            .inputFiles()[0]
            .removeprefix("file://")
        )

    unscoped_file = write_temp_table()
    with storage.released_stashes(spark):
        with storage.released_stashes(spark):
            inner_file = write_temp_table()
            retained_file = write_temp_table(keep=True)
        assert (inner_file.exists(), retained_file.exists()) == (False, True)
    assert (retained_file.exists(), unscoped_file.exists()) == (False, True)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.new_temp_path(spark, "anything").startswith(checkpoint_dir)
    assert storage.materialise(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "spark://master.invalid:7077"])
def test_cluster_without_checkpoint_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_interrupted_initial_load_leaves_table_empty(lake):
    with stopping_at(storage, "rename"):
        store_detections(lake, [make_detection(1)])
    assert lake.detections.read().isEmpty()
    store_detections(lake, [make_detection(2)])
    assert collect_rows(lake.detections.read(), "frame_id") == [(2,)]
