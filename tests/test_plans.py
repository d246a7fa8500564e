"""Test the physical plan properties that most affect performance on large tables."""

import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lanewise.operators.checks import count_partition_rows
from lanewise.operators.frames import flatten_frames
from lanewise.operators.motion import with_motion
from lanewise.operators.summary import summarise_traffic
from lanewise.operators.tracking import assign_tracks
from lanewise.queries import checks, processing, summaries
from lanewise.schemas import BOX, INT, STRING, record
from lanewise.session import defaults
from lanewise.vision.trackers import OverlapTracker
from tests.building import box, make_detection, frame, store_detections, table
from tests.comparing import get_physical_plan


def get_scanned_columns(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", plan))


def test_summary_uses_single_scan_with_column_and_partition_pruning(lake):
    store_detections(lake, [make_detection()])
    plan = get_physical_plan(summarise_traffic(lake.detections.read()))
    assert get_scanned_columns(plan) == [
        "frame_id,track_id,class_name,x_velocity,y_velocity,date,camera,period"
    ]
    assert re.search(r"PartitionFilters: \[[^\]]*period", plan)
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_partition_row_count_reads_no_data_columns(lake):
    store_detections(lake, [make_detection()])
    assert "ReadSchema: struct<>" in get_physical_plan(
        count_partition_rows(lake.detections.read())
    )


def test_motion_scans_frames_once_and_partitions_window_by_block(spark, awkward_dir):
    motion_df = processing.track_motion(spark, awkward_dir)
    motion_df.collect()
    plan = get_physical_plan(motion_df)
    assert len(get_scanned_columns(plan)) == 1
    assert re.search(r"Window \[lag\(.*windowspecdefinition\([^)]*_block", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir):
    for query in (
        checks.inspect_first_rows,
        checks.inspect_video_ends,
        summaries.congestion_ranking,
    ):
        assert re.search(
            "WindowGroupLimit.*Partial", get_physical_plan(query(spark, awkward_dir))
        )


def test_long_track_is_distributed_evenly_across_partitions(spark):
    single_box_df = flatten_frames(table(spark, "nested_frames", [frame(0, [box()])]))
    long_track_df = single_box_df.withColumn(
        "frame_id", F.explode(F.sequence(F.lit(0), F.lit(500_000), F.lit(10)))
    )
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts_by_partition = (
            with_motion(long_track_df)
            .groupBy(F.spark_partition_id())
            .agg(F.count("x_delta"))
            .collect()
        )
    partition_sizes = [row_count for _, row_count in counts_by_partition]
    assert len(partition_sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(partition_sizes) < 1.5 * min(partition_sizes)


def test_large_detector_output_from_small_manifest_is_not_broadcast(spark):
    schema = record(BOX, video_id=STRING, frame_id=INT, box_no=INT)
    rows = [
        {"video_id": "v", "frame_id": 2 * n, "box_no": 0, **box()}
        for n in range(50_000)
    ]
    box_batch = pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
    boxes_df = spark.range(1).mapInArrow(
        lambda batches: (box_batch for _ in batches), schema
    )
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "BroadcastExchange" not in get_physical_plan(
            assign_tracks(boxes_df, OverlapTracker())
        )
