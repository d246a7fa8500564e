"""Build the manifest of videos that are ready for processing from message log records.

`with_message`, `filter_subscribed`, `decode_records` and `ready_messages` also support streaming DataFrames.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.conventions import FOOTAGE_ROOT, PARTITION_KEY, PERIODS, READY_STATUS
from lanewise.functions import naming
from lanewise.functions.messages import extract_message, parse_envelope
from lanewise.operators.lookups import join_lookup
from lanewise.operators.sequences import with_previous
from lanewise.schemas import MANIFEST, MESSAGE

RECORD_KEY = ("topic", "log_partition", "log_offset")
OFFSETS_PER_BLOCK = 5_000


def with_message(records: DataFrame) -> DataFrame:
    """Decode `value` into `message`, which is null unless the value is a single UTF-8 JSON object."""
    # Exploding a one-element array prevents downstream filters from re-parsing each value.
    parsed = records.withColumn(
        "message", F.explode(F.array(parse_envelope(F.col("value"))))
    )
    return parsed.withColumn("message", extract_message(F.col("message")))


def filter_subscribed(records: DataFrame, cameras: DataFrame) -> DataFrame:
    """Keep records whose topic belongs to one of the given cameras."""
    return records.join(cameras.select("topic"), "topic", "left_semi")


def decode_records(records: DataFrame) -> DataFrame:
    """Return each record's key, its six message fields and a flag for whether decoding succeeded."""
    message = F.col("message")
    return with_message(records).select(
        *RECORD_KEY,
        message.isNotNull().alias("decoded"),
        *(message[name].alias(name) for name in MESSAGE.names),
    )


def ready_messages(records: DataFrame) -> DataFrame:
    """Return the manifest fields of each record with ready status, including duplicates."""
    ready = with_message(records).filter(F.col("message.status") == READY_STATUS)
    return ready.select(
        *RECORD_KEY,
        "logged_at",
        *(F.col("message")[name].alias(name) for name in MANIFEST.names),
    )


def build_manifest(records: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the deduplicated ready messages for the given cameras."""
    # Deduplicate before the join, where a high-volume topic would be a hot key.
    deduplicated = ready_messages(records).select("topic", *MANIFEST.names).distinct()
    return filter_subscribed(deduplicated, cameras).drop("topic").distinct()


def get_distinct_videos(announcements: DataFrame) -> DataFrame:
    """One row per (date, camera, period) that is named in full, with its video_id and a path."""
    videos = (
        announcements.dropna(subset=PARTITION_KEY)
        .groupBy(*PARTITION_KEY)
        .agg(F.min("video_path").alias("video_path"))
    )
    return videos.withColumn("video_id", naming.video_id())


def classify_messages(records: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return every record with its manifest fields and an outcome: accepted, or the rejection reason."""
    message = F.col("message")
    has_missing_field = F.exists(F.array(*MANIFEST.names), lambda field: field.isNull())
    rejection_reason = (
        F.when(F.col("listed").isNull(), "unsubscribed")
        .when(message.isNull(), "undecodable")
        .when(~message["status"].eqNullSafe(READY_STATUS), "not_ready")
        .when(has_missing_field, "missing_field")
        .when(naming.parse_day("date").isNull(), "bad_date")
        .when(~naming.is_period("period"), "bad_period")
        .when(F.col("camera") != naming.first_segment("topic"), "camera_mismatch")
    )
    parsed = with_message(records).withColumns(
        {name: message[name] for name in MANIFEST.names}
    )
    topics = cameras.select("topic", F.lit(True).alias("listed"))
    classified = join_lookup(parsed, topics, ["topic"], "log_offset").withColumn(
        "fault", rejection_reason
    )
    # The top-1 window limit is applied before the shuffle, and the join back uses the unique record key,
    # so a heavily duplicated message does not cause skew.
    dedup_window = Window.partitionBy(*MANIFEST.names).orderBy(
        "logged_at", "log_partition", "log_offset", "topic"
    )
    earliest = (
        classified.filter(F.col("fault").isNull())
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(F.col("place") == 1)
        .select(*RECORD_KEY, F.lit("accepted").alias("first"))
    )
    outcome = F.coalesce("fault", "first", F.lit("repeat")).alias("outcome")
    return classified.join(earliest, list(RECORD_KEY), "left").select(
        *records.columns, *MANIFEST.names, outcome
    )


def find_announcements_without_file(
    records: DataFrame, recordings: DataFrame
) -> DataFrame:
    """Return announced paths missing from the footage store, with message counts and first and last log times."""
    return (
        ready_messages(records)
        .filter(F.col("video_path").isNotNull())
        .groupBy("video_path")
        .agg(
            F.count("*").alias("message_count"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
        .join(
            recordings.select(F.col("path").alias("video_path")),
            "video_path",
            "left_anti",
        )
    )


def find_offset_gaps(records: DataFrame, block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each log partition."""
    offsets = records.select(*RECORD_KEY, "logged_at")
    lagged = with_previous(
        offsets, ["topic", "log_partition"], "log_offset", ["logged_at"], block=block
    )
    lost_count = F.col("log_offset") - F.col("previous.log_offset") - 1
    return lagged.filter(lost_count > 0).select(
        "topic",
        "log_partition",
        (F.col("previous.log_offset") + 1).alias("first_lost"),
        (F.col("log_offset") - 1).alias("last_lost"),
        lost_count.alias("lost_count"),
        F.col("previous.logged_at").alias("logged_before"),
        F.col("logged_at").alias("logged_after"),
    )


def build_video_funnel(
    recordings: DataFrame,
    records: DataFrame,
    detections: DataFrame,
    summaries: DataFrame,
    root: str = FOOTAGE_ROOT,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Return the pipeline stages each video has reached and its first missing stage."""
    stages = {
        "recorded": recordings.withColumns(naming.parse_recording_path(root)),
        "announced": ready_messages(records),
        "stored": detections,
        "summarised": summaries,
    }
    video_key = ["camera", "date", "period"]
    stage_dfs = [
        df.select(*video_key, F.lit(name).alias("stage")) for name, df in stages.items()
    ]
    video_stages = reduce(DataFrame.unionByName, stage_dfs)
    return (
        video_stages.dropna(subset=video_key)
        .filter(F.col("period").isin(*periods))
        .groupBy(*video_key)
        .agg(*(F.bool_or(F.col("stage") == name).alias(name) for name in stages))
        .filter(F.col("recorded") | F.col("announced") | F.col("stored"))
        .withColumn(
            "stuck_at", F.coalesce(*(F.when(~F.col(name), name) for name in stages))
        )
    )
