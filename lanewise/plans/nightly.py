"""The nightly pipeline, from the footage listing to the traffic summary."""

import datetime
import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import FOOTAGE_ROOT, PARTITION_KEY, PERIODS
from lanewise.errors import DataError, IncompleteDaysError
from lanewise.functions.naming import format_folder_date
from lanewise.operators import manifest
from lanewise.operators.calendar import get_distinct_dates
from lanewise.operators.checks import CAMERA_LIST_COLUMNS, VALIDATE, validate_dates
from lanewise.plans import checks, intake, preprocess, summaries
from lanewise.plans.box_sources import BoxSource
from lanewise.plans.journal import (
    FAILED,
    SKIPPED,
    RunFolder,
    run_with_per_date_fallback,
)
from lanewise.schemas import STRING, record
from lanewise.sources.lake import Lake
from lanewise.sources.listings import list_stored_files
from lanewise.sources.storage import exists, materialise, save

log = logging.getLogger(__name__)

VIDEOS = record(**dict.fromkeys([*PARTITION_KEY, "video_path", "video_id"], STRING))


class NightlyRun:
    """Announce, preprocess, check and summarise one day, or all unprocessed days.

    Each step is retried once, and its outcome is recorded in the journal at runs/<run_id>.
    Restarting a run skips the steps that succeeded. Every step is idempotent, so a run can be
    resumed safely after an interruption at any point. To reprocess a finished day, pass a new
    `run_id`.

    If neither `day` nor `run_id` is given, the run is incremental: it resumes an unfinished incremental
    run, or starts a new one for the dates with a video that no finished run has processed.
    """

    def __init__(
        self,
        lake: Lake,
        recordings: DataFrame,
        cameras: DataFrame,
        source: BoxSource,
        day: datetime.date | None = None,
        *,
        run_id: str | None = None,
        root: str = FOOTAGE_ROOT,
        periods: Sequence[str] = PERIODS,
        retry_delay: float = 0,
    ) -> None:
        self.lake = lake
        self.recordings = recordings
        self.cameras = cameras
        self.source = source
        self.day = day
        self.root = root
        self.periods = periods
        self._skips_done_dates = not (run_id or day)
        if self._skips_done_dates:
            self._folder = RunFolder.next_of(lake, "all")
        else:
            self._folder = RunFolder.named(lake, run_id or day.isoformat())
        self.journal = self._folder.journal(retry_delay)

    def run(self, stop_on_failed_check: bool = False) -> DataFrame:
        """Run the pending steps, and return this run's summary rows.

        The summary is appended even if checks fail, unless `stop_on_failed_check` is set. A day with
        unreadable files doesn't block other days, but the run raises at the end and the next run retries that day.
        """
        self.journal.run("announce", self._announce)
        self.journal.run("preprocess", self._preprocess)
        try:
            if self.dates != []:
                self._check()
        except Exception as error:
            self.journal.record("checks", FAILED, str(error))
            if stop_on_failed_check:
                raise
            log.warning("Summarising in spite of failed checks: %s", error)
        try:
            self.journal.run("aggregate", self._aggregate)
        except IncompleteDaysError as error:
            if self._skips_done_dates:
                self._finish_without(error.dates)
            raise
        self._folder.finish()
        return summaries.read_run_summary(
            self.lake.summary, self.journal.run_time, self.dates
        )

    def _finish_without(self, dates: Sequence[str]) -> None:
        """Finish this run and defer `dates` to the next. Leaving it unfinished would block new days."""
        save(
            materialise(self._videos().filter(~F.col("date").isin(*dates))),
            f"{self._folder.path}/videos",
        )
        self._folder.finish()

    def _videos(self) -> DataFrame:
        return self.lake.spark.read.schema(VIDEOS).parquet(
            f"{self._folder.path}/videos"
        )

    def _check(self) -> None:
        """Check presence, validate the days that have rows, and write reports for the days that pass."""
        self.journal.run("presence", self._presence)
        dates_with_rows = get_distinct_dates(
            self._findings("presence").filter(F.col("next_step") == VALIDATE)
        )
        if not dates_with_rows:
            for step in ("validate", "quality"):
                self.journal.record(step, SKIPPED, "no day has rows")
            raise DataError("No day has rows.")

        self.journal.run("validate", lambda: self._validate(dates_with_rows))
        passed_dates = get_distinct_dates(
            self._findings("validation").filter(F.col("status") == "success")
        )
        if passed_dates:
            self.journal.run("quality", lambda: self._report(passed_dates))
        else:
            self.journal.record("quality", SKIPPED, "no day passed validation")
        if failed_dates := sorted(set(dates_with_rows) - set(passed_dates)):
            results_path = self.lake.findings("validation", self.day)
            raise DataError(
                f"{', '.join(failed_dates)} failed validation; see {results_path}"
            )

    @cached_property
    def _done_videos(self) -> DataFrame | None:
        """Videos processed by finished runs, or None if there are none or this run is not incremental."""
        runs = RunFolder.all_finished(self.lake) if self._skips_done_dates else []
        paths = [
            path
            for run in runs
            if exists(self.lake.spark, path := f"{run.path}/videos")
        ]
        return self.lake.spark.read.schema(VIDEOS).parquet(*paths) if paths else None

    @cached_property
    def dates(self) -> list[str] | None:
        """Dates to check and summarise after preprocessing, or None for all stored dates."""
        if self.day:
            return [format_folder_date(self.day)]
        return None if self._done_videos is None else get_distinct_dates(self._videos())

    @cached_property
    def _detections(self) -> DataFrame:
        return self.lake.detections.read(self.dates)

    @cached_property
    def _census(self) -> DataFrame:
        return checks.drift_tolerant_partition_stats(self._detections, self._files)

    @cached_property
    def _files(self) -> DataFrame:
        return materialise(list_stored_files(self.lake.detections, self.dates))

    def _findings(self, name: str) -> DataFrame:
        return self.lake.spark.read.parquet(self.lake.findings(name, self.day))

    def _announce(self) -> None:
        intake.announce(
            self.lake,
            self.recordings,
            self.day,
            root=self.root,
            periods=self.periods,
            skip_announced=True,
        )

    def _preprocess(self) -> None:
        lake, run_time = self.lake, self.journal.run_time
        snapshot = intake.snapshot_manifest(
            lake, lake.log.read(), self.cameras, self.day or run_time.date()
        )
        videos = manifest.get_distinct_videos(snapshot)
        if self.day:
            videos = videos.filter(F.col("date") == format_folder_date(self.day))
        elif self._done_videos is not None:
            videos = videos.filter(
                F.col("date").isin(
                    get_distinct_dates(
                        videos.join(self._done_videos, "video_id", "left_anti")
                    )
                )
            )
        videos = save(videos, f"{self._folder.path}/videos")
        if not videos.isEmpty():
            preprocess.process_videos(lake, videos, self.source, run_time, self.day)

    def _presence(self) -> None:
        checks.record_presence(
            self.lake,
            self._census,
            self.cameras,
            self.day,
            self.periods,
            name_cameras=False,
        )

    def _validate(self, dates: Sequence[str]) -> None:
        results = validate_dates(
            self._census,
            self._files.filter(F.col("date").isin(*dates)),
            self.cameras,
            self.periods,
        )
        save(
            results.drop(*CAMERA_LIST_COLUMNS),
            self.lake.findings("validation", self.day),
        )

    def _report(self, dates: Sequence[str]) -> None:
        checks.write_reports(
            self.lake,
            self._detections.filter(F.col("date").isin(*dates)),
            self.cameras,
            self.periods,
        )

    def _aggregate(self) -> None:
        def summarise_dates(dates: Sequence[str]) -> None:
            summaries.append_summary(
                self.lake.summary,
                self._detections,
                self.journal.run_time,
                dates,
                self.periods,
            )

        if errors_by_date := run_with_per_date_fallback(
            [*filter(None, self.lake.detections.folders(self.dates))], summarise_dates
        ):
            for date, error in errors_by_date.items():
                self.journal.record(date, FAILED, error)
            raise IncompleteDaysError(list(errors_by_date))
