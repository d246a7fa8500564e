"""Compute the daily data quality metrics and format them as a text report."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import PARTITION_KEY
from lanewise.functions.numbers import has_missing_value, is_missing
from lanewise.schemas import DETECTIONS

PROFILED_FIELDS = [field for field in DETECTIONS if field.name != "date"]

SECTION_TITLES = {
    "notes": "Coverage",
    "info": "Columns: type, values present, share of rows",
    "missing_rows": "Rows with missing values",
    "class_frequency": "Classes: rows, share of classified rows",
    "video_id": "Pieces of the first video id",
}
REPORT_SORT_COLUMNS = ("section_no", "place", "line")


def count_by_missing_columns(detections: DataFrame) -> DataFrame:
    """Count rows per video, partition, class and set of missing columns, the sole input to the metrics.

    `gaps` is a bitmask with one bit per field in PROFILED_FIELDS, set when the value is missing.
    """
    missing_mask = sum(
        F.when(is_missing(field), 1 << bit).otherwise(0)
        for bit, field in enumerate(PROFILED_FIELDS)
    )
    grouped = detections.groupBy(
        "video_id", *PARTITION_KEY, "class_name", missing_mask.alias("gaps")
    )
    return grouped.agg(F.count("*").alias("row_count"))


def entries(counts: DataFrame) -> DataFrame:
    """Aggregate `count_by_missing_columns` output into daily metric rows of (date, section, item, n, share)."""

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")).otherwise(0))

    def make_entry(section: str, item: Column, n: Column) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            item.alias("item"),
            n.cast("long").alias("n"),
        )

    completeness_entries = [
        make_entry(
            "info",
            F.lit(field.name),
            count_where(F.col("gaps").bitwiseAND(1 << bit) == 0),
        )
        for bit, field in enumerate(PROFILED_FIELDS)
    ]
    missing_entry = make_entry(
        "missing_rows", F.lit("rows"), count_where(F.col("gaps") != 0)
    )
    id_entries = F.transform(
        F.split(F.min("video_id"), "_"),
        lambda token, i: make_entry("video_id", token, i + 1),
    )
    daily_metrics = (
        counts.groupBy("date")
        .agg(
            F.concat(F.array(*completeness_entries, missing_entry), id_entries).alias(
                "entries"
            ),
            F.sum("row_count").alias("whole"),
        )
        .select("date", F.inline("entries"), "whole")
    )
    classified = counts.filter(F.col("class_name").isNotNull())
    class_metrics = (
        classified.groupBy(
            "date",
            F.lit("class_frequency").alias("section"),
            F.col("class_name").alias("item"),
        )
        .agg(F.sum("row_count").alias("n"))
        .join(classified.groupBy("date").agg(F.sum("row_count").alias("whole")), "date")
    )
    share = F.when(F.col("section") != "video_id", F.col("n") / F.col("whole"))
    return (
        daily_metrics.unionByName(class_metrics)
        .withColumn("share", share)
        .drop("whole")
    )


def build_report_lines(
    metrics: DataFrame,
    presence: DataFrame,
    absent_cameras: DataFrame,
    detections: DataFrame,
) -> DataFrame:
    """Return each date's report as one row per line, with `date` and the REPORT_SORT_COLUMNS."""
    line_dfs = [
        _heading_lines(metrics),
        _coverage_lines(presence, absent_cameras),
        _metric_lines(metrics),
        _incomplete_row_lines(detections),
    ]
    return reduce(DataFrame.unionByName, line_dfs)


def _as_report_lines(
    df: DataFrame, section: Column, sort_key: Column, line: Column
) -> DataFrame:
    section_no = F.array_position(F.lit(list(SECTION_TITLES)), section)
    return df.select(
        "date",
        section_no.alias("section_no"),
        sort_key.cast("double").alias("place"),
        line.alias("line"),
    )


def _heading_lines(metrics: DataFrame) -> DataFrame:
    titles = F.map_from_arrays(
        F.lit(list(SECTION_TITLES)), F.lit(list(SECTION_TITLES.values()))
    )
    dates = metrics.filter(F.col("section") == "missing_rows")
    sections = dates.select("date", F.explode(titles).alias("section", "title"))
    heading = F.format_string("\n== %s (%s) ==", "title", "date")
    return _as_report_lines(sections, F.col("section"), F.lit(float("-inf")), heading)


def _coverage_lines(presence: DataFrame, absent_cameras: DataFrame) -> DataFrame:
    periods = F.when(
        F.size("missing_periods") > 0, F.array_join("missing_periods", ", ")
    ).otherwise("none")
    summary = F.format_string(
        "%d rows; absent periods: %s; absent cameras: %d",
        "row_count",
        periods,
        "absent_count",
    )
    camera_lines = _as_report_lines(
        absent_cameras, F.lit("notes"), F.lit(1), F.concat(F.lit("  "), "camera")
    )
    return _as_report_lines(presence, F.lit("notes"), F.lit(0), summary).union(
        camera_lines
    )


def _metric_lines(metrics: DataFrame) -> DataFrame:
    is_column_info = F.col("section") == "info"
    is_id_token = F.col("section") == "video_id"
    column_index = (
        F.array_position(
            F.lit([field.name for field in PROFILED_FIELDS]), F.col("item")
        ).cast("int")
        - 1
    )
    column_type = F.get(
        F.lit([field.dataType.simpleString() for field in PROFILED_FIELDS]),
        column_index,
    )
    # Negative sort keys put frequent classes first, and the incomplete row count above the rows themselves.
    sort_key = (
        F.when(is_column_info, column_index)
        .when(is_id_token, F.col("n"))
        .otherwise(-F.col("n") - 1)
    )
    line = (
        F.when(
            is_column_info,
            F.format_string("%-12s %-7s %14d  %.6f", "item", column_type, "n", "share"),
        )
        .when(is_id_token, F.format_string("%d: %s", "n", "item"))
        .otherwise(F.format_string("%-20s %14d  %.6f", "item", "n", "share"))
    )
    return _as_report_lines(metrics, F.col("section"), sort_key, line)


def _incomplete_row_lines(detections: DataFrame) -> DataFrame:
    row_json = F.to_json(
        F.struct(*(field.name for field in PROFILED_FIELDS)),
        {"ignoreNullFields": "false"},
    )
    return _as_report_lines(
        detections.filter(has_missing_value(PROFILED_FIELDS)),
        F.lit("missing_rows"),
        F.col("frame_id"),
        row_json,
    )
