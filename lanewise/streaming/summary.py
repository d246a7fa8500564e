"""Incrementally update the traffic summary as detection files arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import PERIODS, SUMMARY_KEY
from lanewise.functions.numbers import row_hash
from lanewise.operators.keys import null_safe_anti_join
from lanewise.operators.summary import VELOCITY_TOTALS, traffic_from_totals
from lanewise.schemas import INT, LONG, STRING, TRAFFIC, record
from lanewise.session import limit_task_bytes
from lanewise.sources.storage import empty_dataframe, save
from lanewise.sources.tables import PartitionedTable
from lanewise.streaming import layout, runner

# Tasks compare or sort markers in memory, where they take up many times their input size.
BYTES_PER_TASK = 16 * 2**20

_KEY = record(**dict.fromkeys(SUMMARY_KEY, STRING))
_MARKER_PARTITION = ("date", "period", "bucket", "span")

# A marker identifies a row, frame or track that must be counted once per summary key.
MARKER = record(_KEY, kind=STRING, frame_id=INT, identity=LONG)
TOTALS = record(
    _KEY, record(bucket=STRING, vehicle_count=LONG, frame_count=LONG), VELOCITY_TOTALS
)


def _distinct_markers(rows: DataFrame) -> DataFrame:
    """Return the distinct markers of `rows` with their partition columns. Only row markers carry velocities."""

    def build_marker(
        kind: str, span: Column, frame_id: Column, identity: Column
    ) -> Column:
        velocities = (
            F.when(F.lit(kind == "row"), F.col(name)).alias(name)
            for name in ("x_velocity", "y_velocity")
        )
        fields = {
            "kind": F.lit(kind),
            "span": span.cast("string"),
            "frame_id": frame_id,
            "identity": identity,
        }
        return F.struct(
            *(value.alias(name) for name, value in fields.items()), *velocities
        )

    track_id = F.col("track_id")
    markers = F.array(
        build_marker(
            "row", layout.frame_hour(), F.col("frame_id"), F.col("fingerprint")
        ),
        build_marker(
            "frame", layout.frame_hour(), F.col("frame_id"), F.lit(0).cast("long")
        ),
        F.when(
            track_id.isNotNull(),
            build_marker(
                "track", layout.track_range(), F.lit(-1), F.xxhash64(track_id)
            ),
        ),
    )
    return (
        rows.select(*SUMMARY_KEY, "bucket", F.inline(markers))
        .filter(F.col("kind").isNotNull())
        .distinct()
    )


def _aggregate_markers(markers: DataFrame) -> DataFrame:
    return markers.groupBy(*SUMMARY_KEY, "bucket").agg(
        F.count_if(F.col("kind") == "track").alias("vehicle_count"),
        F.count_if(F.col("kind") == "frame").alias("frame_count"),
        *(F.sum(f"{axis}_velocity").alias(f"{axis}_sum") for axis in "xy"),
        *(F.count(f"{axis}_velocity").alias(f"{axis}_count") for axis in "xy"),
    )


def traffic_summary(
    detections: DataFrame,
    folder: str,
    periods: Sequence[str] = PERIODS,
    every: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain a table of TRAFFIC rows, counting duplicate detections once regardless of when they arrive.

    Tracking every box would outgrow any state store. Instead, each micro-batch writes its new markers
    under its batch id, which makes retries idempotent, and adds them to the running totals exactly once.
    A batch reads only the markers for its own camera buckets, hours and frame range.
    """
    spark = detections.sparkSession
    seen_schema = record(MARKER, bucket=STRING, span=STRING, batch=STRING)
    seen = PartitionedTable(
        spark,
        f"{folder}/seen",
        seen_schema,
        [*_MARKER_PARTITION, "batch"],
        order_by=["frame_id"],
    )
    empty_summary = traffic_from_totals(empty_dataframe(spark, TOTALS))
    summary_table = PartitionedTable(
        spark, f"{folder}/table", empty_summary.schema, ["date", "bucket"]
    )

    def merge_totals(batch_totals: DataFrame, markers: DataFrame) -> DataFrame:
        combined = (
            summary_table.read_around(markers)
            .select(*TOTALS.names)
            .unionByName(batch_totals)
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("vehicle_count", "frame_count", *VELOCITY_TOTALS.names)
        )
        return traffic_from_totals(combined.groupBy(*SUMMARY_KEY, "bucket").agg(*sums))

    def process_batch(markers: DataFrame, batch_id: int) -> None:
        current_batch = F.lit(str(batch_id))
        frame_id = F.col("frame_id")
        new_markers = markers
        if seen.folders():
            min_frame, max_frame = (
                markers.filter(frame_id >= 0)
                .agg(F.min(frame_id), F.max(frame_id))
                .first()
            )
            existing = seen.read_around(markers).filter(F.col("batch") != current_batch)
            existing_in_range = existing.filter(
                (frame_id < 0) | frame_id.between(min_frame, max_frame)
            )
            new_markers = save(
                null_safe_anti_join(markers, existing_in_range, MARKER.names),
                f"{folder}/new",
            )
        seen.replace_partitions(new_markers.withColumn("batch", current_batch))
        summary_table.revise(
            lambda: merge_totals(_aggregate_markers(new_markers), new_markers), batch_id
        )

    rows = detections.filter(F.col("period").isin(*periods)).select(
        *SUMMARY_KEY,
        layout.camera_bucket(spark, folder, buckets).alias("bucket"),
        row_hash(*detections.columns),
        *("frame_id", "track_id", "x_velocity", "y_velocity"),
    )
    with limit_task_bytes(spark, BYTES_PER_TASK):
        runner.for_each_batch(
            rows, folder, process_batch, every, condense=_distinct_markers
        )
    return summary_table.read().select(*TRAFFIC.names)
