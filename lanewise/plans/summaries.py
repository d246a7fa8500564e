"""Jobs that write the traffic summary."""

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import PARTITION_KEY, PERIODS, SUMMARY_KEY
from lanewise.functions.naming import format_folder_date
from lanewise.operators import history, summary
from lanewise.operators.calendar import get_distinct_dates
from lanewise.operators.checks import count_partition_rows
from lanewise.operators.keys import null_safe_join, null_safe_anti_join
from lanewise.sources.lake import Lake, SummaryTable
from lanewise.sources.storage import materialise, save, materialise_as_table
from lanewise.sources.tables import PartitionedTable, summary_table


def _timestamped_summary(
    detections: DataFrame, run_time: datetime.datetime, periods: Sequence[str]
) -> DataFrame:
    return summary.summarise_traffic(detections, periods).withColumn(
        "timestamp", F.lit(run_time)
    )


def read_run_summary(
    table: SummaryTable,
    run_time: datetime.datetime,
    dates: Collection[str] | None = None,
) -> DataFrame:
    """Return the summary rows appended by the run identified by `run_time`."""
    return table.read(dates).filter(F.col("timestamp") == F.lit(run_time))


def append_summary(
    table: SummaryTable,
    detections: DataFrame,
    run_time: datetime.datetime,
    dates: Collection[str] | None = None,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Append the summary for the given dates or all dates, and return this run's rows from the table.

    Keys that already have a row for this `run_time` are skipped, so a rerun creates no
    duplicates, even if the run was interrupted mid-write.
    """
    filtered = (
        detections
        if dates is None
        else detections.filter(F.col("date").isin(list(dates)))
    )
    new_rows = _timestamped_summary(filtered, run_time, periods)
    table.append(
        null_safe_anti_join(
            new_rows, read_run_summary(table, run_time, dates), SUMMARY_KEY
        )
    )
    return read_run_summary(table, run_time, dates)


def aggregate_traffic(
    lake: Lake,
    run_time: datetime.datetime,
    day: datetime.date | None = None,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Summarise one day, whose partition folder must exist, or all stored days."""
    if day is None:
        return append_summary(
            lake.summary, lake.detections.read(), run_time, periods=periods
        )
    date = format_folder_date(day)
    return append_summary(
        lake.summary, lake.detections.read_one(date), run_time, [date], periods
    )


def upsert_summary(
    table: PartitionedTable,
    detections: DataFrame,
    run_time: datetime.datetime,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Upsert new summaries into a table with one row per key, rewriting only the affected dates.

    Returns the upserted keys with `origin` set to "updated" or "inserted".
    """
    table.finish_revision()
    new_rows = materialise(_timestamped_summary(detections, run_time, periods))
    existing_keys = table.read_around(new_rows).select(
        *SUMMARY_KEY, F.lit("updated").alias("origin")
    )
    changes = materialise(
        null_safe_join(
            new_rows.select(*SUMMARY_KEY), existing_keys, SUMMARY_KEY, "left"
        )
    )
    table.upsert(new_rows, SUMMARY_KEY)
    return changes.fillna("inserted", "origin")


def refresh_stale(
    table: SummaryTable,
    files: DataFrame,
    detections: DataFrame,
    run_time: datetime.datetime,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Append summaries for the partitions that need a refresh, and return those partitions with row counts."""
    stale_partitions = materialise_as_table(
        history.find_partitions_to_refresh(files, table.read(), periods), "due"
    )
    dates = get_distinct_dates(stale_partitions)
    date_detections = detections.filter(F.col("date").isin(dates))
    to_summarise = null_safe_join(
        date_detections,
        stale_partitions.select(*PARTITION_KEY),
        PARTITION_KEY,
        "left_semi",
    )
    appended = append_summary(table, to_summarise, run_time, dates, periods)
    row_counts = null_safe_join(
        stale_partitions, count_partition_rows(date_detections), PARTITION_KEY, "left"
    )
    summary_counts = appended.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("summary_rows")
    )
    return null_safe_join(row_counts, summary_counts, PARTITION_KEY, "left").fillna(
        0, ["row_count", "summary_rows"]
    )


def deduplicate_history(lake: Lake, summary_history: DataFrame) -> DataFrame:
    """Write the latest row per key to latest_summary; return those rows with details of the superseded versions."""
    latest = materialise(history.get_latest_with_versions(summary_history))
    summary_table(lake.spark, lake.path("latest_summary")).overwrite(latest)
    return latest


def store_vehicle_sketches(lake: Lake, detections: DataFrame) -> DataFrame:
    """Write mergeable sketches of distinct vehicle counts, which can be rolled up to any coarser grain."""
    return save(summary.vehicle_sketches(detections), lake.path("vehicle_sketches"))
