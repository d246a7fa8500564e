"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import datetime
import logging
import os
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lanewise.conventions import FOOTAGE_ROOT, PERIODS
from lanewise.errors import DataError, IncompleteDaysError
from lanewise.operators.calendar import dates_between
from lanewise.plans import backfill, checks, intake, maintenance, preprocess, summaries
from lanewise.plans.box_sources import BoxSource, detector_output, tracker_box_source
from lanewise.plans.journal import now
from lanewise.plans.nightly import NightlyRun
from lanewise.queries.catalogue import all_queries
from lanewise.schemas import OBJECT_CLASSES
from lanewise.session import build_session
from lanewise.sources.database import DatabaseSummary
from lanewise.sources.datasets import read_table
from lanewise.sources.lake import Lake
from lanewise.sources.listings import list_footage, list_stored_files
from lanewise.sources.message_log import KafkaLog
from lanewise.sources.storage import (
    qualify_path,
    released_stashes,
    materialise_as_table,
)
from lanewise.streaming import announcements
from lanewise.vision.detectors import OnnxDetector
from lanewise.vision.video import OpenCvReader

log = logging.getLogger(__name__)

# Database credentials come from the environment, so that they stay out of process listings.
CREDENTIAL_ENV_VARS = {
    "user": "LANEWISE_JDBC_USER",
    "password": "LANEWISE_JDBC_PASSWORD",
}


class JobContext:
    """Lazily initialised sources and sinks, configured by the command-line arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark, self.args = spark, args

    def table(self, name: str) -> DataFrame:
        """Read an input table from the data directory."""
        return read_table(self.spark, self.args.data, name)

    @cached_property
    def lake(self) -> Lake:
        """The data lake that jobs write to."""
        credentials = {
            option: os.environ[name]
            for option, name in CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        return Lake(
            self.spark,
            self.args.lake,
            log=KafkaLog(self.spark, self.args.kafka) if self.args.kafka else None,
            summary=(
                DatabaseSummary(self.spark, self.args.jdbc, options=credentials)
                if self.args.jdbc
                else None
            ),
        )

    @cached_property
    def cameras(self) -> DataFrame:
        """The cameras to expect data from and subscribe to."""
        return self.table("cameras")

    @cached_property
    def footage_root(self) -> str:
        """The root directory containing one subdirectory per camera."""
        return (self.args.footage or FOOTAGE_ROOT).rstrip("/")

    @cached_property
    def recordings(self) -> DataFrame:
        """A fresh listing of the footage store if --footage is set, otherwise the recordings table."""
        if self.args.footage:
            return materialise_as_table(
                list_footage(self.spark, self.footage_root, self.args.date),
                "recordings",
            )
        return self.table("recordings")

    @cached_property
    def boxes(self) -> BoxSource:
        """The box source: the --model detector if set (with its own class names, if any), else stored tracker output."""
        if not self.args.model:
            return tracker_box_source(
                self.table("tracker_frames"), self.table("object_classes")
            )
        detector = OnnxDetector(qualify_path(self.spark, self.args.model))
        if names := detector.class_names():
            classes = materialise_as_table(
                self.spark.createDataFrame(
                    list(names.items()), OBJECT_CLASSES
                ).coalesce(1),
                "classes",
            )
        else:
            log.warning(
                "The model names no classes, so its class ids are looked up in object_classes."
            )
            classes = self.table("object_classes")
        return detector_output(
            OpenCvReader(), detector, classes, keep_cut_off=self.args.keep_cut_off
        )


def _announce(site: JobContext, args: argparse.Namespace) -> DataFrame:
    """Publish a message for each recording and report missing recordings."""
    return intake.announce(
        site.lake,
        site.recordings,
        args.date,
        root=site.footage_root,
        periods=args.periods,
    )


def _tail(site: JobContext, args: argparse.Namespace) -> None:
    """Consume the camera topics, print each batch of decoded messages, and write them to a table."""

    def show_batch(batch_df: DataFrame) -> None:
        batch_df.show(args.rows, truncate=False)

    announcements.tail_topics(
        site.lake.log.stream(),
        site.cameras,
        site.lake.path("streams", "tail"),
        args.every,
        show_batch,
    )


def _preprocess(site: JobContext, args: argparse.Namespace) -> DataFrame:
    """Process announced videos into partitions of the detection table."""
    return preprocess.preprocess_videos(
        site.lake, site.lake.log.read(), site.cameras, site.boxes, now(), args.date
    )


def _resume(site: JobContext, args: argparse.Namespace) -> DataFrame:
    """Preprocess only the announced videos that are not stored yet."""
    return preprocess.resume_preprocessing(
        site.lake, site.lake.log.read(), site.cameras, site.boxes, now()
    )


def _follow(site: JobContext, args: argparse.Namespace) -> None:
    """Preprocess each video when it is first announced."""
    announcements.preprocess_on_arrival(
        site.lake, site.lake.log.stream(), site.cameras, site.boxes, args.every
    )


def _presence(site: JobContext, args: argparse.Namespace) -> None:
    """Check that a day has rows, and warn about missing cameras and periods."""
    result = checks.check_day_presence(site.lake, site.cameras, args.date, args.periods)
    print(
        f"{result.date}: {result.status}, {result.row_count} rows, next step {result.next_step}"
    )


def _validate(site: JobContext, args: argparse.Namespace) -> None:
    """Validate a day's schema, cameras, periods and keys."""
    result = checks.validate_day(site.lake, site.cameras, args.date, args.periods)
    print(f"{result.date}: {result.status}, {result.row_count} rows")


def _report(site: JobContext, args: argparse.Namespace) -> DataFrame:
    """Write a day's data quality report."""
    return checks.write_day_report(site.lake, site.cameras, args.date, args.periods)


def _aggregate(site: JobContext, args: argparse.Namespace) -> DataFrame:
    """Aggregate detections and append the result to the traffic summary."""
    return summaries.aggregate_traffic(site.lake, now(), args.date, args.periods)


def _refresh(site: JobContext, args: argparse.Namespace) -> DataFrame:
    """Summarise partitions whose summary is missing or older than their latest files."""
    table = site.lake.detections
    return summaries.refresh_stale(
        site.lake.summary, list_stored_files(table), table.read(), now(), args.periods
    )


def _nightly(site: JobContext, args: argparse.Namespace) -> DataFrame:
    """Announce, preprocess, check and summarise; a restarted run resumes where it stopped."""
    run = NightlyRun(
        site.lake,
        site.recordings,
        site.cameras,
        site.boxes,
        args.date,
        run_id=args.run_id,
        root=site.footage_root,
        periods=args.periods,
        retry_delay=args.retry_delay,
    )
    return run.run(args.stop_on_failed_check)


def _backfill(site: JobContext, args: argparse.Namespace) -> None:
    """Backfill checks, reports and summaries for a range of stored days."""
    dates = dates_between(args.first, args.last)
    table = site.lake.detections
    inputs = (
        table.read(dates),
        materialise_as_table(list_stored_files(table, dates), "files"),
        site.cameras,
    )
    options = {
        "run_id": args.run_id,
        "periods": args.periods,
        "days_at_once": args.days_at_once,
    }
    outcomes, incomplete_dates = backfill.backfill(
        site.lake, *inputs, args.first, args.last, **options
    )
    outcomes.show(len(dates), truncate=False)
    if incomplete_dates:
        raise IncompleteDaysError(incomplete_dates)


def _compact(site: JobContext, args: argparse.Namespace) -> None:
    """Deduplicate a stored day and compact its files in place."""
    maintenance.compact_day(site.lake, args.date)


def _quarantine(site: JobContext, args: argparse.Namespace) -> DataFrame:
    """Split the stored detections into a clean table and a quarantine table."""
    return maintenance.quarantine(
        site.lake, site.lake.detections.read(), site.cameras, args.periods
    )


def _query(site: JobContext, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query against the data directory."""
    result = all_queries()[args.name](site.spark, args.data)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return site.spark.read.parquet(args.output)


_DATE_OPTIONS = {"type": datetime.date.fromisoformat, "metavar": "yyyy-MM-dd"}
_ARGUMENTS = {
    "--data": {
        "required": True,
        "help": "folder with the input tables, such as cameras.parquet",
    },
    "--lake": {
        "required": True,
        "help": "root folder of the tables and reports that the jobs write",
    },
    "--kafka": {
        "metavar": "SERVERS",
        "help": "announce on Kafka instead of in a folder of the lake",
    },
    "--jdbc": {
        "metavar": "URL",
        "help": "keep the summary in a database instead of in the lake",
    },
    "--periods": {
        "nargs": "+",
        "default": PERIODS,
        "metavar": "HH:mm_HH:mm",
        "help": "the hours to analyse",
    },
    "--footage": {
        "help": "list this footage store instead of reading the recordings table"
    },
    "--model": {
        "help": "detect with this ONNX network instead of reading the tracker_frames table"
    },
    "--keep-cut-off": {
        "action": "store_true",
        "help": "store recordings that end before their header says",
    },
    "--rows": {
        "type": int,
        "default": 100,
        "metavar": "N",
        "help": "the most messages to print of a batch",
    },
    "--date": {**_DATE_OPTIONS, "help": "the run date; all dates if left out"},
    "date": _DATE_OPTIONS,
    "first": _DATE_OPTIONS,
    "last": _DATE_OPTIONS,
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every so often, such as '1 minute'",
    },
    "--run-id": {
        "help": "runs with the same id continue each other; give a new one to redo finished days"
    },
    "--days-at-once": {
        "type": int,
        "default": 31,
        "metavar": "N",
        "help": "the most days that a stop can cost",
    },
    "--retry-delay": {
        "type": float,
        "default": 300,
        "metavar": "SECONDS",
        "help": "wait before a step's retry",
    },
    "--stop-on-failed-check": {
        "action": "store_true",
        "help": "don't summarise unless all checks pass",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--output": {"help": "new folder for the result as Parquet"},
}
_CONTEXT_ARGS = ["--data", "--lake", "--kafka", "--jdbc", "--periods"]
_MODEL_ARGS = ["--model", "--keep-cut-off"]
_COMMANDS = {
    "announce": (_announce, [*_CONTEXT_ARGS, "--date", "--footage"]),
    "tail": (_tail, [*_CONTEXT_ARGS, "--every", "--rows"]),
    "preprocess": (_preprocess, [*_CONTEXT_ARGS, "--date", *_MODEL_ARGS]),
    "resume": (_resume, [*_CONTEXT_ARGS, *_MODEL_ARGS]),
    "follow": (_follow, [*_CONTEXT_ARGS, "--every", *_MODEL_ARGS]),
    "presence": (_presence, [*_CONTEXT_ARGS, "date"]),
    "validate": (_validate, [*_CONTEXT_ARGS, "date"]),
    "report": (_report, [*_CONTEXT_ARGS, "date"]),
    "aggregate": (_aggregate, [*_CONTEXT_ARGS, "--date"]),
    "refresh": (_refresh, _CONTEXT_ARGS),
    "nightly": (
        _nightly,
        [
            *_CONTEXT_ARGS,
            "--date",
            "--footage",
            *_MODEL_ARGS,
            "--run-id",
            "--retry-delay",
            "--stop-on-failed-check",
        ],
    ),
    "backfill": (
        _backfill,
        [*_CONTEXT_ARGS, "first", "last", "--run-id", "--days-at-once"],
    ),
    "compact": (_compact, [*_CONTEXT_ARGS, "date"]),
    "quarantine": (_quarantine, _CONTEXT_ARGS),
    "query": (_query, ["name", "--data", "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanewise", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command, (job, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if the data is missing or fails a check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    spark = build_session()
    try:
        with released_stashes(spark):
            if (result := args.job(JobContext(spark, args), args)) is not None:
                result.show(truncate=False)
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0
