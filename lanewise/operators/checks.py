"""Daily completeness and validity checks for the stored detections.

The checks run on statistics with one row per partition, so they all share a single scan of the detections.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import CORNER_COLUMNS, PARTITION_KEY, PERIODS, IMAGE_SIZE
from lanewise.operators.calendar import (
    create_dates_df,
    expected_videos,
    cross_join_dates,
)
from lanewise.operators.files import has_schema_drift
from lanewise.operators.lookups import join_lookup

VALIDATE = "validate_schema"
SKIP = "skip_validation"

# The only output columns that grow with the number of cameras. No check result depends on them, so a
# job that drops them never computes them.
CAMERA_LIST_COLUMNS = ("cameras", "missing_cameras")


def next_step(row_count: Column) -> Column:
    """Choose the step after the completeness check: validate dates that have rows and skip the rest."""
    return F.when(row_count > 0, VALIDATE).otherwise(SKIP)


def count_partition_rows(detections: DataFrame) -> DataFrame:
    """Count the rows per partition. On a partitioned table, this reads no data columns."""
    return detections.groupBy(*PARTITION_KEY).agg(F.count("*").alias("row_count"))


def compute_partition_stats(detections: DataFrame, *extra_keys: str) -> DataFrame:
    """Count rows, null track ids and null class names per partition. NaN is not counted as null."""
    return detections.groupBy(*PARTITION_KEY, *extra_keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("track_id").isNull()).alias("null_track_id"),
        F.count_if(F.col("class_name").isNull()).alias("null_class_name"),
    )


def _sorted_set(column: Column | str) -> Column:
    return F.sort_array(F.collect_set(column))


def _or_empty(name: str) -> Column:
    return F.coalesce(name, F.array().cast("array<string>")).alias(name)


def _with_listed_flag(df: DataFrame, cameras: DataFrame) -> DataFrame:
    joined = df.join(
        cameras.select("camera", F.lit(True).alias("listed")), "camera", "left"
    )
    return joined.withColumn("listed", F.col("listed").isNotNull())


def _in_periods(periods: Sequence[str]) -> Column:
    return F.col("period").isNotNull() & F.col("period").isin(*periods)


def absent_cameras(
    row_counts: DataFrame, cameras: DataFrame, dates: Sequence[str]
) -> DataFrame:
    """Return the expected (date, camera) pairs that have no rows."""
    return cross_join_dates(cameras.select("camera"), dates).join(
        row_counts, ["date", "camera"], "left_anti"
    )


def check_completeness(
    row_counts: DataFrame,
    cameras: DataFrame,
    dates: Sequence[str],
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Report each date's status, row count, present and missing cameras and periods, next step and `absent_count`."""
    observed = row_counts.groupBy("date").agg(
        F.sum("row_count").alias("row_count"),
        _sorted_set("camera").alias("cameras"),
        _sorted_set("period").alias("periods"),
    )
    absent = absent_cameras(row_counts, cameras, dates).groupBy("date")
    absent = absent.agg(
        _sorted_set("camera").alias("missing_cameras"),
        F.count("*").alias("absent_count"),
    )
    daily_stats = (
        create_dates_df(row_counts.sparkSession, dates)
        .join(observed, "date", "left")
        .join(absent, "date", "left")
        .fillna(0)
    )
    missing_periods = F.array_except(F.lit(sorted(periods)), _or_empty("periods"))
    is_partial = F.col("absent_count") + F.size(missing_periods) > 0
    return daily_stats.select(
        "date",
        F.when(F.col("row_count") == 0, "no_data")
        .when(is_partial, "partial")
        .otherwise("success")
        .alias("status"),
        "row_count",
        *map(_or_empty, ["cameras", "periods", "missing_cameras"]),
        missing_periods.alias("missing_periods"),
        next_step(F.col("row_count")).alias("next_step"),
        "absent_count",
    )


def missing_partitions(
    row_counts: DataFrame,
    cameras: DataFrame,
    dates: Sequence[str],
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Return expected partitions with no rows, flagging whether their camera and period have any data on that date."""
    missing = expected_videos(cameras, dates, periods).join(
        row_counts, list(PARTITION_KEY), "left_anti"
    )
    for name in ("camera", "period"):
        observed = row_counts.select(
            "date", name, F.lit(True).alias(f"{name}_seen")
        ).distinct()
        missing = missing.join(observed, ["date", name], "left")
    return missing.fillna(False).select(*PARTITION_KEY, "camera_seen", "period_seen")


def validate_dates(
    partition_stats: DataFrame,
    files: DataFrame,
    cameras: DataFrame,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Return a validation result per date in `partition_stats` or `files`; `problem` describes the first failure."""

    def summarise_invalid(name: str, is_valid: Column) -> Column:
        invalid_value = F.when(~is_valid, F.coalesce(name, F.lit("(null)")))
        value_range = F.array_join(
            F.array_distinct(F.array(F.min(invalid_value), F.max(invalid_value))),
            " to ",
        )
        message = F.format_string(
            f"%d partitions with unexpected {name}s: %s",
            F.count(invalid_value),
            value_range,
        )
        return F.when(F.count(invalid_value) > 0, message).alias(f"bad_{name}s")

    def check_accepted_values(name: str) -> tuple[Column, Column]:
        return F.col(f"bad_{name}s").isNotNull(), F.col(f"bad_{name}s")

    def check_not_null(name: str) -> tuple[Column, Column]:
        return F.col(f"null_{name}") > 0, F.format_string(
            f"%d rows without a {name}", f"null_{name}"
        )

    stats_by_date = _with_listed_flag(partition_stats, cameras).groupBy("date")
    daily_stats = stats_by_date.agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "null_track_id", "null_class_name")
        ),
        _sorted_set("camera").alias("cameras"),
        _sorted_set("period").alias("periods"),
        summarise_invalid("camera", F.col("listed")),
        summarise_invalid("period", _in_periods(periods)),
    )
    schema_drift = files.groupBy("date").agg(
        F.min(F.when(has_schema_drift(), F.col("path"))).alias("bad_file")
    )
    # Check name -> (failure condition, error message), in order of precedence.
    checks = {
        "empty": (F.col("row_count").isNull(), F.lit("no rows")),
        "schema": (
            F.col("bad_file").isNotNull(),
            F.concat(F.lit("unexpected columns, first in "), "bad_file"),
        ),
        "camera": check_accepted_values("camera"),
        "period": check_accepted_values("period"),
        "null_track_id": check_not_null("track_id"),
        "null_class_name": check_not_null("class_name"),
    }
    failed_check = F.coalesce(
        *(F.when(has_failed, name) for name, (has_failed, _) in checks.items())
    )
    return daily_stats.join(schema_drift, "date", "full").select(
        "date",
        F.when(failed_check.isNull(), "success").otherwise("failed").alias("status"),
        failed_check.alias("failed_check"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        _or_empty("cameras"),
        _or_empty("periods"),
        F.col("bad_file").isNull().alias("schema_valid"),
        F.coalesce(
            *(F.when(has_failed, message) for has_failed, message in checks.values())
        ).alias("problem"),
    )


def find_violations(
    detections: DataFrame, cameras: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Report every unexpected camera, unexpected period and null key column per date, with row and video counts."""
    camera = F.col("camera")
    period = F.col("period")
    row_count = F.col("row_count")
    null_string = F.lit(None).cast("string")
    violations = {
        "camera": (camera, F.when(camera.isNotNull() & ~F.col("listed"), row_count)),
        "period": (period, F.when(~period.isin(*periods), row_count)),
        "null_track_id": (null_string, F.col("null_track_id")),
        "null_class_name": (null_string, F.col("null_class_name")),
        "null_camera": (null_string, F.when(camera.isNull(), row_count)),
        "null_period": (null_string, F.when(period.isNull(), row_count)),
    }
    violation_structs = F.array(
        *(
            F.struct(
                F.lit(name).alias("check_name"),
                value.alias("bad_value"),
                count.alias("offending"),
            )
            for name, (value, count) in violations.items()
        )
    )
    return (
        _with_listed_flag(compute_partition_stats(detections, "video_id"), cameras)
        .select("date", "video_id", F.inline(violation_structs))
        .filter(F.col("offending") > 0)
        .groupBy("date", "check_name", "bad_value")
        .agg(
            F.sum("offending").alias("row_count"),
            F.count_distinct("video_id").alias("video_count"),
        )
    )


def with_quarantine_reason(
    detections: DataFrame, cameras: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Add `reason`: the first validation rule that the row fails, or null for a valid row."""
    x_min, y_min, x_max, y_max = map(F.col, CORNER_COLUMNS)
    # NaN sorts above every number, so it fails the upper bounds. A null comparison result also counts as a failure.
    is_valid_box = (
        x_min.between(0, x_max)
        & y_min.between(0, y_max)
        & (x_max <= IMAGE_SIZE)
        & (y_max <= IMAGE_SIZE)
    )
    rules = {
        "camera": F.col("listed"),
        "period": _in_periods(periods),
        "null_track_id": F.col("track_id").isNotNull(),
        "null_class_name": F.col("class_name").isNotNull(),
        "bad_box": is_valid_box,
        "bad_confidence": F.col("confiance").between(0, 1),
    }
    reason = F.coalesce(
        *(F.when(~is_valid.eqNullSafe(True), name) for name, is_valid in rules.items())
    )
    joined = join_lookup(
        detections,
        cameras.select("camera", F.lit(True).alias("listed")),
        ["camera"],
        "frame_id",
    )
    return joined.select(*detections.columns, reason.alias("reason"))
