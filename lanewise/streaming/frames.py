"""Streaming jobs over the detector's nested frames, which may be late, out of order or duplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.conventions import (
    CORNER_COLUMNS,
    FRAME_KEY,
    FRAME_RATE,
    PARTITION_KEY,
    TRACK_KEY,
)
from lanewise.functions import naming
from lanewise.functions.numbers import is_finite, is_number
from lanewise.operators.frames import distinct_frames, flatten_frames
from lanewise.operators.motion import with_motion
from lanewise.operators.sequences import (
    block_index,
    group_by_run_segment,
    with_run_start,
)
from lanewise.schemas import BOX, FLOAT, INT, LONG, MOTION, STRING, record
from lanewise.sources.storage import save
from lanewise.sources.tables import PartitionedTable
from lanewise.streaming import layout, runner
from lanewise.streaming.repeats import deduplicate

_PARTITION_FIELDS = dict.fromkeys(PARTITION_KEY, STRING)
BOXES_WITH_MOTION = record(
    record(video_id=STRING, frame_id=INT, box_no=INT),
    BOX,
    MOTION,
    **_PARTITION_FIELDS,
    hour=STRING,
)
_TRACK_PARTITION = ("date", "period", "bucket", "tracks")
TRACK_HOURS = record(
    video_id=STRING,
    track_id=FLOAT,
    hour=LONG,
    **dict.fromkeys(_TRACK_PARTITION, STRING),
)
VISITS = record(
    video_id=STRING,
    track_id=FLOAT,
    first_frame=INT,
    last_frame=INT,
    frames_seen=LONG,
    box_count=LONG,
    max_conf=FLOAT,
    **dict.fromkeys(_TRACK_PARTITION, STRING),
)


def tracking_health(
    frames: DataFrame, folder: str, window: str = "5 minutes", every: str | None = None
) -> DataFrame:
    """Maintain a table of frame, box and untracked box counts per camera and processing-time window."""
    boxes = F.coalesce(F.array_compact("detections"), F.array())
    box_counts = frames.select(
        *FRAME_KEY,
        naming.parse_iso_time("timestamp").alias("time"),
        F.size(boxes).alias("boxes"),
        F.size(F.filter(boxes, lambda box: ~is_number(box["track_id"]))).alias(
            "untracked"
        ),
    )
    window_start = F.window("time", window)["start"].alias("window_start")
    window_metrics = (
        deduplicate(box_counts.filter(F.col("time").isNotNull()), FRAME_KEY)
        .groupBy(naming.first_segment("video_id").alias("camera"), window_start)
        .agg(
            F.count("*").alias("frame_count"),
            # A camera produces one video per period, so this set is bounded by the number of periods.
            F.size(F.collect_set("video_id")).cast("long").alias("video_count"),
            F.count_if(F.col("boxes") == 0).alias("empty_frames"),
            F.sum("boxes").alias("box_count"),
            F.sum("untracked").alias("untracked_boxes"),
        )
        .withColumn("untracked_share", F.try_divide("untracked_boxes", "box_count"))
        .withColumn(
            "hour",
            block_index(F.unix_seconds("window_start"), layout.SECONDS_PER_HOUR).cast(
                "string"
            ),
        )
    )
    return runner.upsert_to_table(
        window_metrics, folder, ["camera", "window_start"], "hour", every
    ).drop("hour")


def _with_track_partition(rows: DataFrame, bucket: Column) -> DataFrame:
    partition_cols = {"bucket": bucket, "tracks": layout.track_range().cast("string")}
    return (
        rows.withColumns(naming.parse_video_id())
        .withColumns(partition_cols)
        .drop("camera")
    )


def track_motion(
    frames: DataFrame, folder: str, every: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Maintain a table of boxes with displacement and velocity, correcting subsequent rows when a frame arrives late.

    Each partition holds one hour of one camera, and a small index table records the hours in which each track
    has boxes. A micro-batch reads the hours it adds to plus each track's previous and next indexed hour, and
    rewrites only partitions with changed rows. The cost per batch therefore does not grow with recording length.
    """
    spark = frames.sparkSession
    box_key = [*FRAME_KEY, "box_no"]
    bucket = layout.camera_bucket(spark, folder, buckets)
    table = PartitionedTable(
        spark,
        f"{folder}/table",
        BOXES_WITH_MOTION,
        ["date", "period", "hour", "camera"],
        ["frame_id"],
    )
    track_hours = PartitionedTable(
        spark, f"{folder}/track_hours", TRACK_HOURS, _TRACK_PARTITION
    )
    partition_cols = {**naming.parse_video_id(), "hour": F.col("hour").cast("string")}

    def process_batch(batch: DataFrame, _: int) -> None:
        table.finish_revision()
        incoming_boxes = flatten_frames(batch).filter(F.col("track_id").isNotNull())
        incoming_hours = _with_track_partition(
            incoming_boxes.select(
                *TRACK_KEY, layout.frame_hour().alias("hour")
            ).distinct(),
            bucket,
        )
        affected_hours = save(
            _select_affected_hours(
                incoming_hours, track_hours.read_around(incoming_hours)
            ),
            f"{folder}/needed",
        )
        track_hours.append(affected_hours.filter("is_new"))

        partition_rows = table.read_around(
            affected_hours.withColumns(partition_cols)
        ).withColumn("hour", layout.frame_hour())
        existing_boxes = partition_rows.join(
            affected_hours.select(*TRACK_KEY, "hour", "only_leads_in"),
            [*TRACK_KEY, "hour"],
        )
        existing_boxes = existing_boxes.select(
            *box_key,
            *BOX.names,
            F.struct(*MOTION.names).alias("stored"),
            "only_leads_in",
        )
        boxes = incoming_boxes.join(existing_boxes, box_key, "left_anti").unionByName(
            existing_boxes, allowMissingColumns=True
        )
        is_unchanged = F.col("only_leads_in").eqNullSafe(True) | F.col(
            "stored"
        ).eqNullSafe(F.struct(*MOTION.names))
        changed = with_motion(boxes).filter(~is_unchanged)
        changed = changed.withColumn("hour", layout.frame_hour()).withColumns(
            partition_cols
        )
        table.upsert(
            save(changed.select(*BOXES_WITH_MOTION.names), f"{folder}/changes"), box_key
        )

    runner.for_each_batch(
        frames.drop("timestamp"), folder, process_batch, every, condense=distinct_frames
    )
    return table.read()


def _select_affected_hours(
    incoming_hours: DataFrame, indexed_hours: DataFrame
) -> DataFrame:
    """Select each track's incoming hours and the nearest indexed hours before and after them.

    Hours flagged `only_leads_in` only provide lookback context and cannot change.
    """
    combined = incoming_hours.withColumn("touched", F.lit(True)).unionByName(
        indexed_hours.withColumn("touched", F.lit(False))
    )
    hours = combined.groupBy(*TRACK_HOURS.names).agg(
        F.bool_or("touched").alias("touched"), F.bool_and("touched").alias("is_new")
    )
    track_window = Window.partitionBy(*TRACK_KEY).orderBy("hour")
    may_change = F.col("touched") | F.lag("touched", default=False).over(track_window)
    precedes_incoming = F.lead("touched", default=False).over(track_window)
    flagged_hours = hours.withColumns(
        {"only_leads_in": ~may_change, "leads_in": precedes_incoming}
    )
    return flagged_hours.filter(F.col("leads_in") | ~F.col("only_leads_in"))


def track_visits(
    frames: DataFrame,
    folder: str,
    max_gap: int = FRAME_RATE,
    every: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain a table of visits: runs of a track's frames with no gap larger than `max_gap`.

    Frames are deduplicated in the stream. Each micro-batch's detections are aggregated into partial visits
    and merged with existing ones as intervals, so a late frame can extend a visit or merge two without
    storing individual boxes. Only the affected camera buckets and track ranges are rewritten.
    """
    bucket = layout.camera_bucket(frames.sparkSession, folder, buckets)
    table = PartitionedTable(
        frames.sparkSession,
        f"{folder}/table",
        VISITS,
        _TRACK_PARTITION,
        order_by=["video_id"],
    )

    def merge_batch(batch: DataFrame) -> DataFrame:
        partial_visits = _with_track_partition(_partial_visits(batch, max_gap), bucket)
        incoming = save(partial_visits.select(*VISITS.names), f"{folder}/arrived")
        existing = table.read_around(incoming)
        track_keys = incoming.select(*TRACK_KEY).distinct()
        intervals = existing.join(track_keys, list(TRACK_KEY), "left_semi").unionByName(
            incoming
        )
        return _merge_visits(intervals, max_gap).unionByName(
            existing.join(track_keys, list(TRACK_KEY), "left_anti")
        )

    pruned_detections = F.transform(
        "detections", lambda box: box.dropFields(*CORNER_COLUMNS, "class_name")
    )
    unique_frames = deduplicate(
        frames.select(*FRAME_KEY, pruned_detections.alias("detections")), FRAME_KEY
    )
    runner.for_each_batch(
        unique_frames,
        folder,
        lambda batch, batch_id: table.revise(lambda: merge_batch(batch), batch_id),
        every,
    )
    return table.read().drop(*_TRACK_PARTITION)


def _partial_visits(frames: DataFrame, max_gap: int) -> DataFrame:
    tracked_boxes = flatten_frames(frames).filter(is_number("track_id"))
    return group_by_run_segment(
        tracked_boxes, ["track_id", "video_id"], "frame_id", max_gap=max_gap
    ).agg(
        F.min("frame_id").alias("first_frame"),
        F.max("frame_id").alias("last_frame"),
        F.count_distinct("frame_id").alias("frames_seen"),
        F.count("*").alias("box_count"),
        F.max(F.when(is_finite("conf"), F.col("conf"))).alias("max_conf"),
    )


def _merge_visits(visits: DataFrame, max_gap: int) -> DataFrame:
    return (
        with_run_start(visits, TRACK_KEY, "first_frame", "last_frame", max_gap=max_gap)
        .groupBy(*TRACK_KEY, *_TRACK_PARTITION, F.col("run_start").alias("first_frame"))
        .agg(
            F.max("last_frame").alias("last_frame"),
            F.sum("frames_seen").alias("frames_seen"),
            F.sum("box_count").alias("box_count"),
            F.max("max_conf").alias("max_conf"),
        )
    )
