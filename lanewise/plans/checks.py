"""Jobs that validate stored data by date and write data quality reports.

Single-date functions raise on failure, which suits scheduler tasks. Multi-date functions return
a result per date instead, so one failing date does not mask the others.
"""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lanewise.conventions import PERIODS
from lanewise.errors import NoDataError, ValidationError
from lanewise.functions.naming import format_folder_date
from lanewise.operators import checks, report
from lanewise.operators.calendar import get_distinct_dates, get_date_range
from lanewise.operators.files import has_schema_drift
from lanewise.session import defaults
from lanewise.sources.lake import Lake
from lanewise.sources.listings import list_stored_files
from lanewise.sources.storage import materialise, save

log = logging.getLogger(__name__)


def record_presence(
    lake: Lake,
    row_counts: DataFrame,
    cameras: DataFrame,
    day: datetime.date | None = None,
    periods: Sequence[str] = PERIODS,
    name_cameras: bool = True,
) -> DataFrame:
    """Save completeness results for the downstream step, for one day or the full date range of `row_counts`.

    Gating that step only needs counts. With `name_cameras=False`, row size does not grow with the number of cameras.
    """
    dates = [format_folder_date(day)] if day else get_date_range(row_counts)
    results = checks.check_completeness(row_counts, cameras, dates, periods)
    results = save(
        results if name_cameras else results.drop(*checks.CAMERA_LIST_COLUMNS),
        lake.findings("presence", day),
    )
    partial_days = results.filter(F.col("status") == "partial")
    for row in partial_days.select(
        "date", "absent_count", F.size("missing_periods")
    ).collect():
        log.warning("%s is partial: %d cameras and %d periods are absent.", *row)
    return results


def check_day_presence(
    lake: Lake, cameras: DataFrame, day: datetime.date, periods: Sequence[str] = PERIODS
) -> Row:
    """Check one day's completeness, reading only its partition, and save absent cameras as a finding.

    Raises NoDataError if the day has no rows.
    """
    row_counts = materialise(
        checks.count_partition_rows(lake.detections.read_one(format_folder_date(day)))
    )
    save(
        checks.absent_cameras(row_counts, cameras, [format_folder_date(day)]),
        lake.findings("absent_cameras", day),
    )
    result = record_presence(
        lake, row_counts, cameras, day, periods, name_cameras=False
    ).first()
    if result.row_count == 0:
        raise NoDataError(f"No rows for {result.date}")
    return result


def drift_tolerant_partition_stats(
    detections: DataFrame, files: DataFrame
) -> DataFrame:
    """Run `compute_partition_stats`, skipping column reads on dates with schema drift, where they might fail.

    Only the row count can still affect the validation result for those dates.
    """
    drifted_dates = get_distinct_dates(files.filter(has_schema_drift()))
    is_drifted = F.coalesce(F.col("date").isin(drifted_dates), F.lit(False))
    stats = materialise(checks.compute_partition_stats(detections.filter(~is_drifted)))
    if not drifted_dates:
        return stats
    drifted_rows = detections.filter(is_drifted).withColumns(
        dict.fromkeys(["track_id", "class_name"], F.lit(None))
    )
    with defaults(
        detections.sparkSession, {"spark.sql.files.ignoreCorruptFiles": "true"}
    ):
        return stats.union(materialise(checks.compute_partition_stats(drifted_rows)))


def validate_day(
    lake: Lake, cameras: DataFrame, day: datetime.date, periods: Sequence[str] = PERIODS
) -> Row:
    """Validate one stored day, including file footers. Raises ValidationError with the failed check and its cause."""
    date = format_folder_date(day)
    lake.detections.require(date)
    files = materialise(list_stored_files(lake.detections, [date]))
    stats = drift_tolerant_partition_stats(lake.detections.read([date]), files)
    result = (
        checks.validate_dates(stats, files, cameras, periods)
        .drop(*checks.CAMERA_LIST_COLUMNS)
        .first()
    )
    if result is None:
        raise ValidationError(date, "empty", "no rows")
    if result.failed_check:
        raise ValidationError(date, result.failed_check, result.problem)
    return result


def write_reports(
    lake: Lake,
    detections: DataFrame,
    cameras: DataFrame,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Write a text report for each date in `detections`, overwriting any existing report for that date.

    Every row with a missing value is listed, so a report can be large. It is sorted across the
    cluster, and its part files should be read in file name order. Returns the report metrics
    as rows.
    """
    counts = materialise(report.count_by_missing_columns(detections))
    entries = materialise(report.entries(counts))
    dates = get_distinct_dates(counts)
    coverage = checks.check_completeness(
        counts, cameras, dates, periods
    ), checks.absent_cameras(counts, cameras, dates)
    # Materialise before sorting, or range partition sampling would scan the detections again.
    lines = materialise(report.build_report_lines(entries, *coverage, detections))
    writer = (
        lines.orderBy("date", *report.REPORT_SORT_COLUMNS)
        .select("date", "line")
        .write.partitionBy("date")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
        lake.path("reports")
    )
    return entries


def write_day_report(
    lake: Lake, cameras: DataFrame, day: datetime.date, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Write one day's report and return its metrics. Raises if the date partition is missing or empty."""
    detections = lake.detections.read_one(format_folder_date(day))
    if detections.isEmpty():
        raise NoDataError(f"No rows for {format_folder_date(day)}")
    return write_reports(lake, detections, cameras, periods)
