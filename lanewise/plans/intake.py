"""Jobs that publish recording announcements and build a manifest from them."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import FOOTAGE_ROOT, PERIODS
from lanewise.functions.messages import encode_message
from lanewise.functions.naming import format_folder_date
from lanewise.operators import footage, manifest
from lanewise.schemas import MANIFEST
from lanewise.sources.lake import Lake
from lanewise.sources.storage import materialise, save, save_and_warn

log = logging.getLogger(__name__)


def announce(
    lake: Lake,
    recordings: DataFrame,
    day: datetime.date | None = None,
    *,
    root: str = FOOTAGE_ROOT,
    periods: Sequence[str] = PERIODS,
    skip_announced: bool = False,
) -> DataFrame:
    """Publish one message per recording for one day or all days, and return the missing recordings.

    Every camera folder in storage is expected to have every period. Missing folders and files
    are reported but don't fail the job. With `skip_announced`, recordings that already have a
    ready message in the log are not republished.
    """
    messages = footage.build_announcements(recordings, root, periods)
    if day:
        messages = messages.filter(F.col("date") == format_folder_date(day))
    if skip_announced:
        # Each payload contains its date, so prefilter on it to avoid parsing other days' messages.
        records = lake.log.read().filter(
            F.col("value")
            .cast("string")
            .contains(format_folder_date(day) if day else "")
        )
        messages = messages.join(
            manifest.ready_messages(records), ["topic", "video_path"], "left_anti"
        )
    lake.log.publish(messages.select("topic", encode_message().alias("value")))

    cameras = footage.day_folders(recordings, root).select("camera").distinct()
    missing = footage.missing_recordings(
        recordings, cameras, [format_folder_date(day)] if day else None, root, periods
    )
    return save_and_warn(
        missing, lake.findings("absent_recordings", day), "recordings are absent"
    )


def snapshot_manifest(
    lake: Lake, records: DataFrame, cameras: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Write and return the snapshot of ready videos for `run_date`, overwriting any existing one.

    If no message is ready, nothing is written and the result is empty.
    """
    ready = materialise(manifest.build_manifest(records, cameras))
    if ready.isEmpty():
        log.info("No message is ready for processing.")
        return ready
    return save(ready, lake.path("manifests", run_date.isoformat()))


def ingest_messages(lake: Lake, records: DataFrame, cameras: DataFrame) -> DataFrame:
    """Write accepted messages to the manifest and quarantine the rest with their raw payload and reason."""
    classified = materialise(manifest.classify_messages(records, cameras))
    is_accepted = F.col("outcome") == "accepted"
    save(
        classified.filter(is_accepted).select(*MANIFEST.names),
        lake.path("manifests", "accepted"),
    )
    rejected = classified.filter(~is_accepted).select(
        *records.columns, F.col("outcome").alias("reason")
    )
    save(rejected, lake.path("quarantine", "messages"))
    return classified
