"""Traffic figures per date, camera, period and class, exact and estimated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import PARTITION_KEY, PERIODS, SUMMARY_KEY, TRACK_KEY
from lanewise.functions.geometry import stored_speed
from lanewise.functions.numbers import is_number, snap_to_zero
from lanewise.operators.levels import aggregate_levels
from lanewise.operators.tracks import aggregate_by_track
from lanewise.schemas import DOUBLE, LONG, TRAFFIC, record

VELOCITY_TOTALS = record(x_sum=DOUBLE, x_count=LONG, y_sum=DOUBLE, y_count=LONG)

# Theta sketches keep the 2^13 smallest hashes: exact below that cardinality, about 1.1% error above it.
# The estimate does not depend on duplicates, row order or partitioning.
SKETCH_BITS = 13

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

VEHICLE_LEVELS = {
    "camera_date": ["camera", "date"],
    "camera": ["camera"],
    "date": ["date"],
    "class": ["class_name"],
    "total": [],
}


def summarise_traffic(
    detections: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Compute distinct track and frame counts, mean velocities, density and congestion per summary key.

    A group's untracked boxes count as one vehicle. Density is vehicles per frame in which the
    class appears. Congestion is vehicle count divided by mean horizontal velocity: its sign gives
    the direction, and it is null when that velocity is zero.
    """
    partials = _partial_aggregates(detections.filter(F.col("period").isin(*periods)))
    totals = partials.groupBy(*SUMMARY_KEY).agg(
        F.count("track_id").alias("vehicle_count"),
        F.sum(F.bit_count("frames")).alias("frame_count"),
        *(F.sum(name).alias(name) for name in VELOCITY_TOTALS.names),
    )
    return traffic_from_totals(totals).select(*TRAFFIC.names)


def _partial_aggregates(detections: DataFrame) -> DataFrame:
    """Pre-aggregate each summary key to one row per track and one per 64-frame bitmap word, with its VELOCITY_TOTALS.

    A class tends to appear in consecutive frames, so each shuffled row covers dozens of boxes.
    Keying by word and track still distributes a large video across many shuffle keys.
    """
    boxes = detections.withColumns(
        {
            "word": F.shiftright("frame_id", 6),
            "bit": F.expr("shiftleft(1L, frame_id & 63)"),
        }
    )
    aggregates = {
        "frames": F.bit_or("bit"),
        "x_sum": F.sum("x_velocity"),
        "x_count": F.count("x_velocity"),
        "y_sum": F.sum("y_velocity"),
        "y_count": F.count("y_velocity"),
    }
    by_word = [*SUMMARY_KEY, "word"]
    by_track = [*SUMMARY_KEY, "track_id"]
    return boxes.groupingSets(
        [by_word, by_track], *SUMMARY_KEY, "track_id", "word"
    ).agg(
        *(
            F.when(F.grouping("word") == 0, aggregate).alias(name)
            for name, aggregate in aggregates.items()
        )
    )


def count_partition_contents(detections: DataFrame) -> DataFrame:
    """Count rows, distinct frames and distinct tracks per partition, pre-aggregating as in `_partial_aggregates`.

    Distinct counts exclude null frame and track ids. NaN track ids count as one track.
    """
    boxes = detections.withColumns(
        {
            "word": F.shiftright("frame_id", 6),
            "bit": F.expr("shiftleft(1L, frame_id & 63)"),
        }
    )
    by_word = [*PARTITION_KEY, "word"]
    by_track = [*PARTITION_KEY, "track_id"]
    partials = boxes.groupingSets(
        [by_word, by_track], *PARTITION_KEY, "track_id", "word"
    ).agg(
        F.when(F.grouping("word") == 0, F.count("*")).alias("rows"),
        F.when(F.grouping("word") == 0, F.bit_or("bit")).alias("frames"),
    )
    return partials.groupBy(*PARTITION_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.bit_count("frames")), F.lit(0)).alias("frame_count"),
        F.count("track_id").alias("track_count"),
    )


def traffic_from_totals(totals: DataFrame) -> DataFrame:
    """Add mean velocities, density and congestion to rows with vehicle_count, frame_count and VELOCITY_TOTALS."""
    means = {
        f"avg_{axis}_velocity": snap_to_zero(
            F.try_divide(f"{axis}_sum", f"{axis}_count")
        )
        for axis in "xy"
    }
    scores = {
        "density_score": F.try_divide("vehicle_count", "frame_count"),
        "congestion_score": F.try_divide("vehicle_count", "avg_x_velocity"),
    }
    return totals.withColumns(means).withColumns(scores)


def summarise_vehicles(
    detections: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Summarise tracked vehicles only, using each track's most frequent class and unsigned speed."""
    boxes = detections.filter(F.col("period").isin(*periods) & is_number("track_id"))
    return (
        aggregate_by_track(boxes, [*TRACK_KEY, *PARTITION_KEY], speed=stored_speed())
        .groupBy(*SUMMARY_KEY)
        .agg(F.count("*").alias("vehicle_count"), F.avg("speed").alias("mean_speed"))
        .withColumn("congestion_score", F.try_divide("vehicle_count", "mean_speed"))
    )


def _sketch(column: Column | str) -> Column:
    return F.theta_sketch_agg(column, F.lit(SKETCH_BITS))


def estimate_traffic(
    detections: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Estimate vehicle and frame counts per summary key, using bounded-size sketches and a single shuffle."""
    track_hash = F.when(F.col("track_id").isNotNull(), F.xxhash64("track_id"))
    return (
        detections.filter(F.col("period").isin(*periods))
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.count("*").alias("box_count"),
            F.theta_sketch_estimate(_sketch(track_hash)).alias("vehicle_estimate"),
            F.theta_sketch_estimate(_sketch("frame_id")).alias("frame_estimate"),
        )
        .withColumn(
            "density_estimate", F.try_divide("vehicle_estimate", "frame_estimate")
        )
    )


def speed_percentiles(
    detections: DataFrame, percents: Sequence[int] = (50, 85, 95)
) -> DataFrame:
    """Compute approximate speed percentiles of tracked boxes per camera and class."""
    estimates = F.percentile_approx(
        "speed", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return (
        detections.withColumn("speed", stored_speed())
        .filter(is_number("track_id") & F.col("speed").isNotNull())
        .groupBy("camera", "class_name")
        .agg(
            F.count("*").alias("box_count"),
            *(estimates[i].alias(f"p{p}") for i, p in enumerate(percents)),
        )
    )


def vehicle_sketches(detections: DataFrame) -> DataFrame:
    """Build a mergeable theta sketch of distinct tracked vehicles per camera, date and class."""
    return (
        detections.filter(is_number("track_id"))
        .groupBy("camera", "date", "class_name")
        .agg(
            F.count("*").alias("box_count"),
            _sketch(F.xxhash64(*TRACK_KEY)).alias("vehicles"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct vehicles at every level of VEHICLE_LEVELS."""
    return aggregate_levels(
        sketches,
        VEHICLE_LEVELS,
        F.sum("box_count").alias("box_count"),
        F.theta_sketch_estimate(
            F.theta_union_agg("vehicles", F.lit(SKETCH_BITS))
        ).alias("vehicle_estimate"),
    )
