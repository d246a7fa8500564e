"""Vehicle count forecasts per camera and period, trained on `history.hourly_counts`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.operators.keys import null_safe_join

SERIES_KEY = ["camera", "period"]
SATURDAY = 5


def fit_forecast(training: DataFrame) -> DataFrame:
    """Fit a model with a `forecast` per series and `weekday` (0 is Monday), plus the series `mean`.

    Each series has one level for workdays and one for weekends. Both are medians, so they are
    robust to outliers. Day-of-week effects within those two day types are too noisy to estimate
    from a single series, so they are pooled across all series.
    """
    count = F.col("vehicle_count")
    is_weekend = F.col("weekday") >= SATURDAY
    days = training.withColumn("weekday", F.weekday("day")).withColumn(
        "is_weekend", is_weekend
    )
    weekend_median = F.median(F.when(is_weekend, count))
    workday_median = F.median(F.when(~is_weekend, count))
    levels = days.groupBy(*SERIES_KEY).agg(
        F.avg(count).alias("mean"),
        F.coalesce(weekend_median, workday_median).alias("weekend"),
        F.coalesce(workday_median, weekend_median).alias("working"),
    )
    level = F.when(is_weekend, F.col("weekend")).otherwise(F.col("working"))
    forecast = F.greatest(level * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return (
        levels.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .join(_weekday_factors(days), "weekday", "left")
        .select(*SERIES_KEY, "weekday", "mean", forecast.alias("forecast"))
    )


def _weekday_factors(days: DataFrame) -> DataFrame:
    """Compute each weekday's seasonal factor relative to its day type. Counts are capped at twice the level."""
    level = F.median("vehicle_count").over(
        Window.partitionBy(*SERIES_KEY, "is_weekend")
    )
    totals = (
        days.withColumn("level", level)
        .groupBy("is_weekend", "weekday")
        .agg(
            F.sum(F.least("vehicle_count", 2 * F.col("level"))).alias("seen"),
            F.sum("level").alias("expected"),
        )
    )
    day_type_window = Window.partitionBy("is_weekend")
    day_type_ratio = F.try_divide(
        F.sum("seen").over(day_type_window), F.sum("expected").over(day_type_window)
    )
    return totals.select(
        "weekday",
        F.try_divide(F.try_divide("seen", "expected"), day_type_ratio).alias("factor"),
    )


def predict(days: DataFrame, model: DataFrame) -> DataFrame:
    """Join the model's columns onto (camera, period, day) rows, dropping series that are not in the model."""
    return null_safe_join(
        days.withColumn("weekday", F.weekday("day")), model, [*SERIES_KEY, "weekday"]
    ).drop("weekday")


def compare_with_baseline(
    holdout: DataFrame, training: DataFrame, model: DataFrame
) -> DataFrame:
    """Return actual, forecast and baseline counts. The baseline is the count a week earlier, or the series mean."""
    previous_week = training.select(
        *SERIES_KEY,
        F.date_add("day", 7).alias("day"),
        F.col("vehicle_count").alias("earlier"),
    )
    comparison = null_safe_join(
        predict(holdout, model), previous_week, [*SERIES_KEY, "day"], "left"
    )
    baseline = F.coalesce("earlier", "mean").alias("baseline")
    return comparison.select(
        *SERIES_KEY,
        "date",
        F.col("vehicle_count").alias("actual"),
        baseline,
        "forecast",
    )


def mean_absolute_errors(comparison: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of the baseline."""
    return comparison.agg(
        F.count("*").alias("values"),
        *(
            F.avg(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
            for name in ("forecast", "baseline")
        ),
    )
