"""Journal of a run's steps, used to resume the run after an interruption."""

import datetime
import io
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lanewise.schemas import INT, STRING, TIMESTAMP, record
from lanewise.sources import storage
from lanewise.sources.lake import Lake

log = logging.getLogger(__name__)

JOURNAL_ENTRY = record(
    step=STRING, attempt=INT, status=STRING, detail=STRING, recorded_at=TIMESTAMP
)
SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
MAX_ATTEMPTS = 2

_EPOCH = datetime.datetime.fromtimestamp(0, datetime.UTC)


def now() -> datetime.datetime:
    """Return the current time in UTC."""
    return datetime.datetime.now(datetime.UTC)


class Journal:
    """An append-only table with one row per step attempt.

    `run_time` is when the run was first started. It is stable across restarts, so steps can use
    it to identify rows written by an earlier attempt.
    """

    def __init__(self, spark: SparkSession, path: str, retry_delay: float = 0) -> None:
        self.spark = spark
        self.path = path
        self.retry_delay = retry_delay
        succeeded = self.entries().where(F.col("status") == SUCCESS).groupBy("step")
        finish_times = dict(
            succeeded.agg(F.min(F.unix_micros("recorded_at"))).collect()
        )
        self._finished = set(finish_times)
        if "start" in finish_times:
            self.run_time = _EPOCH + datetime.timedelta(
                microseconds=finish_times["start"]
            )
        else:
            self.run_time = self.record("start", SUCCESS)

    def entries(self) -> DataFrame:
        """Return all journal entries."""
        return storage.read_if_present(self.spark, self.path, JOURNAL_ENTRY)

    def record(
        self, step: str, status: str, detail: str | None = None, attempt: int = 1
    ) -> datetime.datetime:
        """Append an entry and return its timestamp."""
        recorded_at = now()
        entry = dict(
            zip(JOURNAL_ENTRY.names, (step, attempt, status, detail, recorded_at))
        )
        buffer = io.BytesIO()
        pq.write_table(
            pa.Table.from_pylist([entry], to_arrow_schema(JOURNAL_ENTRY)), buffer
        )
        storage.write_file_atomically(
            self.spark, self.path, f"part-{uuid.uuid4().hex}.parquet", buffer.getvalue()
        )
        return recorded_at

    def run(self, step: str, action: Callable[[], object]) -> None:
        """Run a step unless it has already succeeded. Retry once on failure, then re-raise."""
        if step in self._finished:
            return
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                action()
            except Exception as error:
                log.warning("Attempt %d of step %s failed: %s", attempt, step, error)
                self.record(step, FAILED, f"{type(error).__name__}: {error}", attempt)
                if attempt == MAX_ATTEMPTS:
                    raise
                time.sleep(self.retry_delay)
            else:
                self.record(step, SUCCESS, attempt=attempt)
                self._finished.add(step)
                return


@dataclass(frozen=True)
class RunFolder:
    """The folder holding a run's journal and any other state needed to resume it."""

    spark: SparkSession
    path: str

    @classmethod
    def named(cls, lake: Lake, run_id: str) -> "RunFolder":
        """Return the folder for `run_id`, whether or not the run has finished."""
        return cls(lake.spark, lake.path("runs", run_id))

    @classmethod
    def next_of(cls, lake: Lake, series: str) -> "RunFolder":
        """Return the latest run in the series if it is unfinished, otherwise a new run."""
        name_parts = (
            name.rpartition(".")
            for name in storage.list_subfolders(lake.spark, lake.path("runs"))
        )
        number = max(
            (
                int(suffix)
                for stem, _, suffix in name_parts
                if stem == series and suffix.isdigit()
            ),
            default=1,
        )
        latest = cls.named(lake, f"{series}.{number}")
        return (
            cls.named(lake, f"{series}.{number + 1}")
            if latest.is_finished()
            else latest
        )

    @classmethod
    def all_finished(cls, lake: Lake) -> list["RunFolder"]:
        """Return all finished runs in the lake."""
        runs = (
            cls.named(lake, name)
            for name in storage.list_subfolders(lake.spark, lake.path("runs"))
        )
        return [run for run in runs if run.is_finished()]

    def journal(self, retry_delay: float = 0) -> Journal:
        """Open the run's journal, creating it if needed."""
        return Journal(self.spark, f"{self.path}/steps", retry_delay)

    def is_finished(self) -> bool:
        """Return whether the completion marker written by `finish` exists."""
        return storage.exists(self.spark, f"{self.path}/finished")

    def finish(self) -> None:
        """Write the run's completion marker."""
        storage.mark(self.spark, f"{self.path}/finished")


def run_with_per_date_fallback(
    dates: Sequence[str], action: Callable[[list[str]], object]
) -> dict[str, str]:
    """Run an idempotent action on all dates at once, or per date if that fails; return remaining errors by date."""
    try:
        if dates:
            action(list(dates))
    except Exception as error:
        if len(dates) == 1:
            return {dates[0]: f"{type(error).__name__}: {error}"}
        log.warning("Going on day by day after: %s", error)
        return {
            date: failure
            for date in dates
            for failure in run_with_per_date_fallback([date], action).values()
        }
    return {}
