"""Exponential moving average (EMA) over tracks of any length.

The EMA is defined recursively, but can be computed without processing a whole track in one task.
It lags the position by the sum of all earlier displacements, each decayed once per elapsed step,
which is a running sum within a block of frames. A block's final lag is linear in its entry lag,
so one row per block is enough to propagate the lag across blocks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.conventions import TRACK_KEY
from lanewise.operators.sequences import BLOCK_SIZE, block_index
from lanewise.operators.tracks import MAX_STEP_FRAMES, positions
from lanewise.sources.storage import materialise

# The running sum divides by decay ** step. Capping the logarithm of that factor keeps any
# displacement between 32-bit coordinates from overflowing a double.
MAX_LOG_FACTOR = 550


def smooth_positions(
    detections: DataFrame,
    weight: float = 0.25,
    max_gap: int = MAX_STEP_FRAMES,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Return positions with their EMA, using smoothing factor `weight` and resetting after gaps over `max_gap`."""
    if not 0 < weight < 1:
        raise ValueError("The weight must lie between 0 and 1.")
    decay = 1 - weight
    block = max(1, min(block, int(MAX_LOG_FACTOR / -math.log(decay))))
    local_lags = materialise(
        _lag_within_blocks(positions(detections), decay, max_gap, block)
    )

    def smooth(axis: str) -> Column:
        decayed_entry_lag = F.col("inherits") * F.coalesce(f"{axis}_entry", F.lit(0.0))
        return (F.col(axis) - F.col(f"{axis}_lag") - decayed_entry_lag).alias(
            f"{axis}_smooth"
        )

    joined = local_lags.join(
        _block_entry_lag(local_lags, decay, max_gap, block),
        [*TRACK_KEY, "block"],
        "left",
    )
    return joined.select(*TRACK_KEY, "frame_id", "x", "y", smooth("x"), smooth("y"))


def _lag_within_blocks(
    points: DataFrame, decay: float, max_gap: int, block: int
) -> DataFrame:
    """Add the EMA lag from displacements within the block, and `inherits`, the weight of the block's entry lag."""
    # The track id comes first because Spark sorts fastest by a short first key.
    keys = ["track_id", "video_id", "block"]
    block_window = Window.partitionBy(*keys).orderBy("frame_id")
    segment_window = Window.partitionBy(*keys, "restarts").orderBy("frame_id")
    gap = F.col("frame_id") - F.lag("frame_id").over(block_window)
    deltas = {
        f"{axis}_move": F.when(
            gap <= max_gap, F.col(axis) - F.lag(axis).over(block_window)
        )
        for axis in "xy"
    }
    cumulative_decay = F.col("faded")

    def compute_local_lag(axis: str) -> Column:
        decayed_sum = (
            F.sum(F.col(f"{axis}_move") / cumulative_decay).over(segment_window)
            * cumulative_decay
            * decay
        )
        return F.coalesce(decayed_sum, F.lit(0.0)).alias(f"{axis}_lag")

    return (
        points.withColumn("block", block_index("frame_id", block))
        .withColumns(
            {
                "gap": gap,
                "faded": F.pow(decay, F.row_number().over(block_window)),
                **deltas,
            }
        )
        .withColumn("restarts", F.count_if(F.col("gap") > max_gap).over(block_window))
        .withColumn(
            "inherits", F.when(F.col("restarts") == 0, cumulative_decay).otherwise(0.0)
        )
        .select(
            *points.columns,
            "block",
            "inherits",
            compute_local_lag("x"),
            compute_local_lag("y"),
        )
    )


def _block_entry_lag(
    local_lags: DataFrame, decay: float, max_gap: int, block: int
) -> DataFrame:
    """Return the entry lag (first position minus the preceding EMA) of each block that continues the previous one."""
    blocks = local_lags.groupBy(*TRACK_KEY, "block").agg(
        F.min("frame_id").alias("first_frame"),
        F.max("frame_id").alias("last_frame"),
        *(F.min_by(axis, "frame_id").alias(f"{axis}_first") for axis in "xy"),
        *(
            F.max_by(name, "frame_id").alias(name)
            for name in ("x", "y", "x_lag", "y_lag", "inherits")
        ),
    )
    track_window = Window.partitionBy(*TRACK_KEY).orderBy("block")
    is_continuation = (
        F.col("first_frame") - F.lag("last_frame").over(track_window) <= max_gap
    )

    def zero_on_reset(value: Column) -> Column:
        return F.when(is_continuation, value).otherwise(0.0)

    def compute_lag_offset(axis: str) -> Column:
        return (
            F.col(f"{axis}_first")
            - F.lag(axis).over(track_window)
            + F.lag(f"{axis}_lag").over(track_window)
        )

    coefficients = F.struct(
        zero_on_reset(F.lag("inherits").over(track_window)).alias("inherits"),
        *(zero_on_reset(compute_lag_offset(axis)).alias(axis) for axis in "xy"),
    )
    # Each block spanned by an unbroken run has at least this many steps, so the weight of blocks beyond
    # `lookback_blocks` underflows to zero and omitting them does not affect the result.
    min_steps = max(1, block // max_gap)
    lookback_blocks = (
        math.ceil(math.log(math.ulp(0.0)) / (min_steps * math.log(decay))) + 1
    )
    continuing_blocks = (
        blocks.withColumns({"link": coefficients, "continues": is_continuation})
        .withColumn(
            "links",
            F.collect_list("link").over(track_window.rowsBetween(-lookback_blocks, 0)),
        )
        .filter("continues")
    )

    def compute_entry_lag(axis: str) -> Column:
        return F.aggregate(
            "links",
            F.lit(0.0),
            lambda acc, coeffs: coeffs[axis] + coeffs["inherits"] * acc,
        )

    return continuing_blocks.select(
        *TRACK_KEY,
        "block",
        *(compute_entry_lag(axis).alias(f"{axis}_entry") for axis in "xy"),
    )
