"""Conversions between detector output formats: raw matrices, frames with nested boxes, and flat boxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lanewise.conventions import CORNER_COLUMNS, FRAME_KEY
from lanewise.operators.sequences import BLOCK_SIZE, block_index, deal_blocks
from lanewise.schemas import BOX, NESTED_FRAMES

# A raw row holds four corner coordinates, track id, confidence and class id; untracked rows omit the track id.
TRACKED_WIDTH = 7
UNTRACKED_WIDTH = 6

# Number of `box_key` values reserved for each frame.
KEYS_PER_FRAME = 2**31

# A block with more rows than this has more duplicate frames than normal retries would produce.
MAX_BLOCK_ROWS = 4 * BLOCK_SIZE


def box_key() -> Column:
    """Return a numeric key that identifies a box within its video and sorts by frame_id, then box_no."""
    return F.col("frame_id") * KEYS_PER_FRAME + F.col("box_no")


def distinct_frames(frames: DataFrame) -> DataFrame:
    """Deduplicate frames on their non-array columns. Redelivered frames are identical, so any copy can be kept."""
    key_columns = [
        field.name
        for field in frames.schema
        if not isinstance(field.dataType, ArrayType)
    ]
    # Array columns force a sort-based aggregate, which is fastest with a high-cardinality first key.
    return frames.dropDuplicates(
        sorted(key_columns, key=lambda name: name != "frame_id")
    )


def has_skewed_block(frames: DataFrame) -> bool:
    """Return whether any video's block exceeds MAX_BLOCK_ROWS. Triggers an action, so materialise `frames` first."""
    max_row_count = (
        frames.groupBy("video_id", block_index("frame_id"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    return (max_row_count or 0) > MAX_BLOCK_ROWS


def repartition_by_block(frames: DataFrame) -> DataFrame:
    """Repartition materialised frames by video and one-minute `_block`, so `distinct_frames` and motion share a shuffle.

    If duplicates would skew a partition, they are dropped first in a separate shuffle.
    """
    balanced = distinct_frames(frames) if has_skewed_block(frames) else frames
    return deal_blocks(
        balanced.withColumn("_block", block_index("frame_id")), ["video_id"]
    )


def raw_width() -> Column:
    """Return the width of a frame's raw matrix, or null if it has no rows."""
    return F.array_size(F.get("raw", 0))


def has_known_width() -> Column:
    """Return true for a frame whose raw matrix can be decoded."""
    return raw_width().isin(UNTRACKED_WIDTH, TRACKED_WIDTH)


def decode_boxes(
    frames: DataFrame, classes: DataFrame | None = None, legacy_conf: bool = False
) -> DataFrame:
    """Decode raw matrices into one typed row per box, preserving the other frame columns.

    Untracked boxes get a NaN track id, and unknown class ids get a null name. Older tables store
    the class id as the confidence of untracked boxes; `legacy_conf` reproduces that.
    """
    frame_columns = [name for name in frames.columns if name != "raw"]
    values = F.col("values")
    is_tracked = F.size(values) == TRACKED_WIDTH
    boxes = (
        frames.filter(has_known_width())
        .select(*frame_columns, F.posexplode("raw").alias("box_no", "values"))
        .select(
            *frame_columns,
            "box_no",
            *(F.get(values, i).alias(name) for i, name in enumerate(CORNER_COLUMNS)),
            F.when(is_tracked, F.get(values, 4))
            .otherwise(F.lit(float("nan")).cast("float"))
            .alias("track_id"),
            (
                F.get(values, 5) if legacy_conf else F.try_element_at(values, F.lit(-2))
            ).alias("conf"),
            F.try_element_at(values, F.lit(-1)).try_cast("long").alias("class_id"),
            is_tracked.alias("is_tracked"),
        )
    )
    if classes is None:
        labelled_boxes = boxes.withColumn("class_name", F.lit(None).cast("string"))
    else:
        labelled_boxes = boxes.join(classes, "class_id", "left")
    return labelled_boxes.select(*frame_columns, "box_no", *BOX.names, "is_tracked")


def undecodable_frames(frames: DataFrame) -> DataFrame:
    """Return the frames that `decode_boxes` drops because of an unsupported matrix width."""
    return (
        frames.filter(~has_known_width())
        .select(*FRAME_KEY, raw_width().alias("width"))
        .distinct()
    )


def frame_health(frames: DataFrame, classes: DataFrame) -> DataFrame:
    """Count duplicate, empty, tracked, untracked and malformed frames per video."""
    class_ids = F.transform(
        "raw", lambda values: F.try_element_at(values, F.lit(-1)).try_cast("long")
    )
    deduplicated = (
        frames.select(
            *FRAME_KEY,
            raw_width().alias("width"),
            F.when(has_known_width(), class_ids).alias("class_ids"),
        )
        .groupBy(*FRAME_KEY, "width", "class_ids")
        .agg(F.count("*").alias("copies"))
    )
    # Count each frame once after the explode, using its first box or its only row if it has no boxes.
    boxes = deduplicated.select(
        "*", F.posexplode_outer("class_ids").alias("box_no", "class_id")
    )
    labelled_boxes = boxes.join(classes, "class_id", "left")
    is_first_row = F.coalesce("box_no", F.lit(0)) == 0
    is_box = F.col("box_no").isNotNull()
    width = F.col("width")
    health = labelled_boxes.groupBy("video_id").agg(
        F.count_if(is_first_row).alias("frame_count"),
        F.sum(F.when(is_first_row, F.col("copies") - 1)).alias("repeated_rows"),
        F.count_if(width.isNull()).alias("empty_frames"),
        F.count_if(is_first_row & (width == TRACKED_WIDTH)).alias("tracked_frames"),
        F.count_if(is_first_row & (width == UNTRACKED_WIDTH)).alias("untracked_frames"),
        F.count_if(~width.isin(UNTRACKED_WIDTH, TRACKED_WIDTH)).alias("bad_frames"),
        F.count_if(is_box).alias("box_count"),
        F.count_if(is_box & F.col("class_name").isNull()).alias("unknown_class_boxes"),
    )
    decodable_count = F.col("tracked_frames") + F.col("untracked_frames")
    return health.withColumn(
        "untracked_share", F.try_divide("untracked_frames", decodable_count)
    )


def flatten_frames(frames: DataFrame) -> DataFrame:
    """Explode `detections` into one row per non-null box, with its array index as `box_no`."""
    frame_columns = [name for name in frames.columns if name != "detections"]
    exploded = frames.select(
        *frame_columns, F.posexplode("detections").alias("box_no", "box")
    )
    return exploded.filter(F.col("box").isNotNull()).select(
        *frame_columns, "box_no", "box.*"
    )


def nest_boxes(boxes: DataFrame) -> DataFrame:
    """Group flat boxes into NESTED_FRAMES rows, sorting boxes by `box_no` if present and by value otherwise."""
    if "box_no" in boxes.columns:
        sorted_boxes = F.sort_array(
            F.collect_list(F.struct("box_no", F.struct(*BOX.names).alias("box")))
        )
        detections = sorted_boxes["box"]
    else:
        detections = F.sort_array(F.collect_list(F.struct(*BOX.names)))
    frames = boxes.groupBy("frame_id", "video_id").agg(
        F.min("timestamp").alias("timestamp"), detections.alias("detections")
    )
    return frames.select(*NESTED_FRAMES.names)
