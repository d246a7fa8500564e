"""Backfill checks, reports and summaries over a date range of stored data."""

import datetime
import logging
from collections.abc import Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import PERIODS
from lanewise.operators import checks
from lanewise.operators.calendar import dates_between, get_distinct_dates
from lanewise.plans.checks import drift_tolerant_partition_stats, write_reports
from lanewise.plans.journal import FAILED, RunFolder, run_with_per_date_fallback
from lanewise.plans.summaries import append_summary, read_run_summary
from lanewise.schemas import BOOLEAN, LONG, STRING, record
from lanewise.sources.lake import Lake
from lanewise.sources.storage import materialise, read_if_present

log = logging.getLogger(__name__)

OUTCOME = record(
    date=STRING,
    presence=STRING,
    validation=STRING,
    report_written=BOOLEAN,
    summary_rows=LONG,
)


class BackfillResult(NamedTuple):
    """One OUTCOME row per date, and the dates whose report or summary could not be written."""

    outcomes: DataFrame
    open_dates: list[str]


def backfill(
    lake: Lake,
    detections: DataFrame,
    files: DataFrame,
    cameras: DataFrame,
    first: datetime.date,
    last: datetime.date,
    *,
    run_id: str | None = None,
    periods: Sequence[str] = PERIODS,
    days_at_once: int | None = None,
) -> BackfillResult:
    """Validate, report on and summarise each date from `first` to `last`.

    All pending dates, or batches of `days_at_once`, share one set of Spark jobs. A date with unreadable
    files still gets a validation result, but is marked failed in the journal and stays pending. A call
    resumes the unfinished run for the same range, or the run given by `run_id`, and skips completed dates.
    Otherwise it starts a new run with its own timestamp, whose summary rows supersede earlier ones.
    """
    run = (
        RunFolder.named(lake, run_id)
        if run_id
        else RunFolder.next_of(lake, f"backfill-{first}-{last}")
    )
    journal = run.journal()
    outcomes_path = f"{run.path}/days"
    dates = dates_between(first, last)

    def read_outcomes() -> DataFrame:
        return read_if_present(lake.spark, outcomes_path, OUTCOME).filter(
            F.col("date").isin(dates)
        )

    completed_dates = set(get_distinct_dates(read_outcomes()))
    open_outcomes = []
    open_dates = []
    for batch in batched(
        [date for date in dates if date not in completed_dates],
        days_at_once or max(len(dates), 1),
    ):
        outcomes, errors = _backfill_dates(
            lake, detections, files, cameras, list(batch), journal.run_time, periods
        )
        has_error = F.col("date").isin(list(errors))
        outcomes.filter(~has_error).write.mode("append").parquet(outcomes_path)
        open_outcomes.append(outcomes.filter(has_error))
        for date, error in errors.items():
            log.error("%s stays open: %s", date, error)
            journal.record(date, FAILED, error)
            open_dates.append(date)
    if not open_dates:
        run.finish()
    return BackfillResult(
        reduce(DataFrame.unionByName, open_outcomes, read_outcomes()), open_dates
    )


def _backfill_dates(
    lake: Lake,
    detections: DataFrame,
    files: DataFrame,
    cameras: DataFrame,
    dates: Sequence[str],
    run_time: datetime.datetime,
    periods: Sequence[str],
) -> tuple[DataFrame, dict[str, str]]:
    date_filter = F.col("date").isin(dates)
    stats = drift_tolerant_partition_stats(
        detections.filter(date_filter), files.filter(date_filter)
    )
    results = checks.validate_dates(
        stats, files.filter(date_filter), cameras, periods
    ).select("date", "failed_check")
    validation = F.when(F.col("next_step") == checks.SKIP, "skipped").when(
        F.col("failed_check").isNull(), "passed"
    )
    outcomes = materialise(
        checks.check_completeness(stats, cameras, dates, periods)
        .join(results, "date", "left")
        .select(
            "date",
            F.col("status").alias("presence"),
            validation.otherwise("failed").alias("validation"),
        )
    )

    def write_batch_reports(batch_dates: Sequence[str]) -> None:
        write_reports(
            lake, detections.filter(F.col("date").isin(batch_dates)), cameras, periods
        )

    def append_batch_summary(batch_dates: Sequence[str]) -> None:
        append_summary(lake.summary, detections, run_time, batch_dates, periods)

    passed = F.col("validation") == "passed"
    report_errors = run_with_per_date_fallback(
        get_distinct_dates(outcomes.filter(passed)), write_batch_reports
    )
    summary_errors = run_with_per_date_fallback(dates, append_batch_summary)
    counts = (
        read_run_summary(lake.summary, run_time, dates)
        .groupBy("date")
        .agg(F.count("*").alias("summary_rows"))
    )
    outcomes = outcomes.withColumn(
        "report_written", passed & ~F.col("date").isin(list(report_errors))
    )
    return (
        outcomes.join(counts, "date", "left").fillna(0, "summary_rows"),
        report_errors | summary_errors,
    )
