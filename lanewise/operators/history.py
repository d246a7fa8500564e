"""Reports over the summary table, where retries and reruns append multiple versions of each key.

Windows here run over the days of one camera, so their size is bounded by the date range, not traffic volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.conventions import PARTITION_KEY, PERIODS, SUMMARY_KEY
from lanewise.functions.naming import parse_day
from lanewise.functions.numbers import is_finite
from lanewise.operators.calendar import get_date_bounds
from lanewise.operators.keys import null_safe_join
from lanewise.operators.levels import aggregate_levels
from lanewise.schemas import SUMMARY

TRAFFIC_LEVELS = {
    "week_camera_class": ["week_start", "camera", "class_name"],
    "week_camera": ["week_start", "camera"],
    "week_class": ["week_start", "class_name"],
    "week": ["week_start"],
    "total": [],
}


def get_latest_rows(history: DataFrame) -> DataFrame:
    """Return the latest row for each summary key. Spark applies the window group limit before the shuffle."""
    latest_window = Window.partitionBy(*SUMMARY_KEY).orderBy(F.desc("timestamp"))
    return (
        history.withColumn("age", F.row_number().over(latest_window))
        .filter(F.col("age") == 1)
        .drop("age")
    )


def get_latest_with_versions(history: DataFrame) -> DataFrame:
    """Return the latest row for each key, with its version count and the number of superseded rows."""
    value_struct = F.struct(
        *(name for name in SUMMARY.names if name not in SUMMARY_KEY)
    )
    per_key = history.groupBy(*SUMMARY_KEY).agg(
        F.max_by(value_struct, "timestamp").alias("latest"),
        F.count_distinct("timestamp").alias("versions"),
        (F.count("*") - 1).alias("removed_rows"),
        F.min_by("vehicle_count", "timestamp").alias("first_count"),
    )
    count_change = (F.col("latest.vehicle_count") - F.col("first_count")).alias(
        "count_change"
    )
    return per_key.select(
        *SUMMARY_KEY, "latest.*", "versions", "removed_rows", count_change
    )


def _latest_with_valid_date(history: DataFrame) -> DataFrame:
    return (
        get_latest_rows(history)
        .withColumn("day", parse_day("date"))
        .filter(F.col("day").isNotNull())
    )


def hourly_counts(history: DataFrame) -> DataFrame:
    """Sum vehicles across classes per non-null camera, period and valid date. `day` holds the parsed date."""
    by_hour = (
        _latest_with_valid_date(history)
        .filter(F.col("camera").isNotNull())
        .groupBy("camera", "period", "date", "day")
    )
    return by_hour.agg(F.sum("vehicle_count").alias("vehicle_count"))


def weekly_rollup(history: DataFrame) -> DataFrame:
    """Aggregate vehicle count, day count, density and mean absolute velocity at each level of TRAFFIC_LEVELS."""
    weight = F.when(is_finite("avg_x_velocity"), F.col("frame_count"))
    return aggregate_levels(
        _latest_with_valid_date(history).withColumn(
            "week_start", F.trunc("day", "week")
        ),
        TRAFFIC_LEVELS,
        F.sum("vehicle_count").alias("vehicle_count"),
        F.count_distinct("day").alias("day_count"),
        F.try_divide(F.sum("vehicle_count"), F.sum("frame_count")).alias(
            "density_score"
        ),
        F.try_divide(F.sum(F.abs("avg_x_velocity") * weight), F.sum(weight)).alias(
            "abs_x_velocity"
        ),
    )


def congestion_ranking(history: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most congested cameras per date, period and class, regardless of traffic direction."""
    group_key = ["date", "period", "class_name"]
    scored = get_latest_rows(history).filter(
        F.col("camera").isNotNull() & is_finite("congestion_score")
    )
    congestion = F.abs("congestion_score")
    rank_window = Window.partitionBy(*group_key).orderBy(
        congestion.desc(), F.desc("vehicle_count"), "camera"
    )
    top_cameras = scored.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    # Count separately: a count over the same window would prevent the window group limit optimisation.
    camera_counts = scored.groupBy(*group_key).agg(F.count("*").alias("camera_count"))
    ranked = null_safe_join(top_cameras, camera_counts, group_key)
    return ranked.select(
        *group_key,
        "place",
        "camera",
        "congestion_score",
        "vehicle_count",
        "camera_count"
    )


def weekly_trend(history: DataFrame) -> DataFrame:
    """Return daily vehicle counts per camera with the week-over-week change and a seven-day moving average."""
    daily = (
        _latest_with_valid_date(history)
        .filter(F.col("camera").isNotNull())
        .groupBy("camera", "day")
    )
    date_window = Window.partitionBy("camera").orderBy(F.unix_date("day"))
    previous_week_count = F.max("vehicle_count").over(date_window.rangeBetween(-7, -7))
    rolling_window = date_window.rangeBetween(-6, 0)
    return daily.agg(F.sum("vehicle_count").alias("vehicle_count")).select(
        "camera",
        "day",
        "vehicle_count",
        previous_week_count.alias("week_before"),
        F.try_divide(
            F.col("vehicle_count") - previous_week_count, previous_week_count
        ).alias("change_ratio"),
        F.avg("vehicle_count").over(rolling_window).alias("mean_7_days"),
        F.count("*").over(rolling_window).alias("days_present"),
    )


def camera_outages(history: DataFrame, cameras: DataFrame) -> DataFrame:
    """Find consecutive days on which a listed camera has no summary row, within the history's date range."""
    start_date, end_date = (F.lit(day).cast("date") for day in get_date_bounds(history))
    reported_days = (
        history.select("camera", "date")
        .distinct()
        .select("camera", parse_day("date").alias("day"))
    )
    # A sentinel row one day after the end date closes any ongoing outage.
    sentinels = cameras.select("camera", F.date_add(end_date, 1).alias("day"))
    days = (
        reported_days.join(cameras, "camera", "left_semi")
        .unionByName(sentinels)
        .filter(F.col("day").isNotNull())
    )
    previous_day = F.lag("day").over(Window.partitionBy("camera").orderBy("day"))
    gaps = days.select(
        "camera",
        F.coalesce(F.date_add(previous_day, 1), start_date).alias("first_day"),
        F.date_sub("day", 1).alias("last_day"),
    )
    return gaps.filter(F.col("first_day") <= F.col("last_day")).withColumns(
        {
            "day_count": F.datediff("last_day", "first_day") + 1,
            "ongoing": F.col("last_day") == end_date,
        }
    )


def traffic_anomalies(
    history: DataFrame, min_peers: int = 8, min_score: float = 5
) -> DataFrame:
    """Find hourly counts far from the median for their camera, period and day type (workday or weekend).

    Scores are scaled by the median absolute deviation (MAD), so outliers don't inflate the scale.
    """
    peer_window = Window.partitionBy("camera", "period", "is_weekend")
    deviation = F.col("vehicle_count") - F.col("usual")
    return (
        hourly_counts(history)
        .withColumn("is_weekend", F.weekday("day") >= 5)
        .withColumns(
            {
                "usual": F.median("vehicle_count").over(peer_window),
                "peer_count": F.count("*").over(peer_window),
            }
        )
        .withColumn(
            "spread",
            F.greatest(F.median(F.abs(deviation)).over(peer_window), F.lit(1.0)),
        )
        .withColumn("score", deviation / F.col("spread"))
        .filter((F.col("peer_count") >= min_peers) & (F.abs("score") >= min_score))
        .select("camera", "period", "date", "vehicle_count", "usual", "spread", "score")
    )


def find_partitions_to_refresh(
    files: DataFrame, history: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Find partitions that have no summary (`missing`) or have files newer than their latest one (`stale`)."""
    period_files = files.filter(F.col("period").isin(*periods))
    write_times = period_files.groupBy(*PARTITION_KEY).agg(
        F.max("written_at").alias("last_written_at")
    )
    summary_times = history.groupBy(*PARTITION_KEY).agg(
        F.max("timestamp").alias("last_summarised_at")
    )
    last_summarised_at = F.col("last_summarised_at")
    reason = F.when(last_summarised_at.isNull(), "missing").when(
        F.col("last_written_at") > last_summarised_at, "stale"
    )
    return (
        null_safe_join(write_times, summary_times, PARTITION_KEY, "left")
        .select(
            *PARTITION_KEY,
            reason.alias("reason"),
            "last_written_at",
            last_summarised_at
        )
        .filter(F.col("reason").isNotNull())
    )
