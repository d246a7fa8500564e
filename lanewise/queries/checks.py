"""Data quality checks and reports on the stored detections."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import checks, inspection, motion, quality
from lanewise.operators.calendar import get_date_bounds, get_date_range
from lanewise.operators.files import fragmented_partitions, schema_differences
from lanewise.plans import backfill
from lanewise.plans import checks as check_jobs
from lanewise.sources.datasets import read_table, read_tables
from lanewise.sources.lake import Lake
from lanewise.sources.storage import materialise, empty_dataframe


def check_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cameras and periods have rows on each calendar day, and whether to validate that day."""
    detections, cameras = read_tables(spark, data_dir, "detections", "cameras")
    partition_counts = materialise(checks.count_partition_rows(detections))
    return check_jobs.record_presence(
        Lake.scratch(spark, "presence"), partition_counts, cameras
    ).drop("absent_count")


def validate_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day and report its first failed check: rows, schema, domains or keys."""
    detections, files, cameras = read_tables(
        spark, data_dir, "detections", "stored_files", "cameras"
    )
    return checks.validate_dates(
        checks.compute_partition_stats(detections), files, cameras
    ).drop("problem")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's quality report and return its metrics on columns, gaps, classes and a video id."""
    detections, cameras = read_tables(spark, data_dir, "detections", "cameras")
    return check_jobs.write_reports(Lake.scratch(spark, "reports"), detections, cameras)


def backfill_checks_and_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the presence, validation, report and summary steps for all stored days; return each day's outcome."""
    detections, files, cameras = read_tables(
        spark, data_dir, "detections", "stored_files", "cameras"
    )
    start_date, end_date = get_date_bounds(detections)
    if start_date is None:
        return empty_dataframe(spark, backfill.OUTCOME)
    return backfill.backfill(
        Lake.scratch(spark, "backfill"),
        detections,
        files,
        cameras,
        start_date,
        end_date,
    ).outcomes


def missing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected (date, camera, period) without rows, even where camera and period both occur that day."""
    detections, cameras = read_tables(spark, data_dir, "detections", "cameras")
    partition_counts = materialise(checks.count_partition_rows(detections))
    return checks.missing_partitions(
        partition_counts, cameras, get_date_range(partition_counts)
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all differences between each stored file's schema and the expected schema."""
    return schema_differences(read_table(spark, data_dir, "stored_files"))


def compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions with too many files for their size, using only file metadata."""
    return fragmented_partitions(read_table(spark, data_dir, "stored_files"))


def validation_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all unexpected cameras, unexpected periods and null keys per day, not just the first violation."""
    return checks.find_violations(
        *read_tables(spark, data_dir, "detections", "cameras")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column per day: null, NaN and distinct counts, range and mean."""
    return quality.numeric_profile(read_table(spark, data_dir, "detections"))


def rows_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored box that contains a null or NaN, along with the affected columns."""
    return quality.rows_with_missing_values(read_table(spark, data_dir, "detections"))


def video_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse video ids to find videos that are misnamed or stored in the wrong partition."""
    return quality.audit_video_ids(read_table(spark, data_dir, "detections"))


def motion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per video, stored displacements and velocities that are inconsistent with the stored boxes."""
    return motion.audit_motion(read_table(spark, data_dir, "detections"))


def inspect_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's first 50 boxes, ordered by frame and pseudo-randomly within a frame."""
    return inspection.first_rows(read_table(spark, data_dir, "detections"))


def inspect_video_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boxes in frame 0 and the last frames of each video, to verify it was fully processed."""
    return inspection.video_head_and_tail(read_table(spark, data_dir, "detections"))
