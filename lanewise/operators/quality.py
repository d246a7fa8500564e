"""Data quality checks for stored detections: missing values, column profiles and video ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lanewise.conventions import PARTITION_KEY
from lanewise.functions.numbers import (
    has_missing_value,
    is_finite,
    is_missing,
    snap_to_zero,
)


def rows_with_missing_values(df: DataFrame) -> DataFrame:
    """Return rows containing a null or NaN, listing the affected columns in `missing_columns`."""
    missing_cols = F.array(
        *(F.when(is_missing(field), field.name) for field in df.schema)
    )
    return df.filter(has_missing_value(df.schema)).withColumn(
        "missing_columns", F.array_compact(missing_cols)
    )


def numeric_profile(detections: DataFrame) -> DataFrame:
    """Profile each numeric column per date: null and NaN counts, exact distinct count, range and mean."""
    numeric_fields = [
        field for field in detections.schema if isinstance(field.dataType, NumericType)
    ]
    dtypes = {field.name: field.dataType.simpleString() for field in numeric_fields}
    values = F.posexplode(
        F.array(*(F.col(name).cast("double") for name in dtypes))
    ).alias("place", "value")
    frequencies = (
        detections.select("date", values).groupBy("date", "place", "value").count()
    )
    value, count = F.col("value"), F.col("count")
    finite_value = F.when(is_finite(value), value)

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    profile = frequencies.groupBy("date", "place").agg(
        count_where(value.isNull()).alias("null_count"),
        count_where(F.isnan(value)).alias("nan_count"),
        count_where(is_finite(value)).alias("finite_count"),
        F.count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        snap_to_zero(
            F.try_divide(F.sum(finite_value * count), count_where(is_finite(value)))
        ).alias("mean_value"),
    )
    return profile.select(
        "date",
        F.get(F.lit(list(dtypes)), "place").alias("column_name"),
        F.get(F.lit(list(dtypes.values())), "place").alias("data_type"),
        *profile.columns[2:],
    )


def audit_video_ids(detections: DataFrame) -> DataFrame:
    """Parse the video ids in each partition and validate them against the partition columns."""
    tokens = F.split("video_id", "_")
    parsed_cols = {
        name: F.when(F.size(tokens) == 4, F.get(tokens, i))
        for i, name in enumerate(["id_camera", "id_date", "period_start", "period_end"])
    }
    matches_partition = (
        (F.col("camera") == F.col("id_camera"))
        & (F.col("date") == F.col("id_date"))
        & (F.col("period") == F.concat("period_start", F.lit("_"), "period_end"))
    )
    status = (
        F.when(F.col("id_camera").isNull(), "malformed")
        .when(matches_partition, "ok")
        .otherwise("mismatch")
    )
    row_counts = detections.groupBy("video_id", *PARTITION_KEY).agg(
        F.count("*").alias("row_count")
    )
    return row_counts.withColumns(parsed_cols).withColumn("verdict", status)
