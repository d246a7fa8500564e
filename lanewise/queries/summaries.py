"""Aggregation, maintenance and reporting queries for the traffic summary."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.conventions import SUMMARY_KEY
from lanewise.operators import history, summary
from lanewise.operators.keys import null_safe_join
from lanewise.plans import summaries
from lanewise.plans.journal import now
from lanewise.sources.datasets import read_table, read_tables
from lanewise.sources.lake import Lake


def aggregate_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append vehicles, velocities, density and congestion per date, camera, period and class."""
    table = Lake.scratch(spark, "aggregate").summary
    return summaries.append_summary(
        table, read_table(spark, data_dir, "detections"), now()
    )


def upsert_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new summaries into the latest history rows by key and return each row with its origin."""
    table = Lake.scratch(spark, "upsert").summary
    table.append(
        history.get_latest_rows(read_table(spark, data_dir, "summary_history"))
    )
    origins = summaries.upsert_summary(
        table, read_table(spark, data_dir, "detections"), now()
    )
    return null_safe_join(
        table.read().drop("timestamp"), origins, SUMMARY_KEY, "left"
    ).fillna("kept", "origin")


def refresh_stale_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return only the partitions whose summary is missing or older than their files."""
    table = Lake.scratch(spark, "refresh").summary
    table.append(read_table(spark, data_dir, "summary_history"))
    return summaries.refresh_stale(
        table, *read_tables(spark, data_dir, "stored_files", "detections"), now()
    )


def deduplicate_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest history row per key and report the duplication caused by reruns."""
    return summaries.deduplicate_history(
        Lake.scratch(spark, "latest"), read_table(spark, data_dir, "summary_history")
    )


def vehicle_summary_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a stricter summary in which each vehicle has one class and opposing velocities don't cancel out."""
    return summary.summarise_vehicles(read_table(spark, data_dir, "detections"))


def approx_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the summary's vehicle and frame counts using bounded memory per group."""
    return summary.estimate_traffic(read_table(spark, data_dir, "detections"))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 85th and 95th percentile speed per camera and class."""
    return summary.speed_percentiles(read_table(spark, data_dir, "detections"))


def approx_vehicle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mergeable vehicle count sketches and roll them up by camera, date and class."""
    detections = read_table(spark, data_dir, "detections")
    return summary.roll_up_sketches(
        summaries.store_vehicle_sketches(Lake.scratch(spark, "sketches"), detections)
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly dashboard totals by camera and class, with subtotals and a grand total."""
    return history.weekly_rollup(read_table(spark, data_dir, "summary_history"))


def congestion_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most congested cameras per date, period and class."""
    return history.congestion_ranking(read_table(spark, data_dir, "summary_history"))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each camera's daily vehicle count with the previous week and a seven-day moving average."""
    return history.weekly_trend(read_table(spark, data_dir, "summary_history"))


def camera_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days on which a registered camera has no summary."""
    return history.camera_outages(
        *read_tables(spark, data_dir, "summary_history", "cameras")
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose vehicle count is an outlier for their camera, period and day type."""
    return history.traffic_anomalies(read_table(spark, data_dir, "summary_history"))
