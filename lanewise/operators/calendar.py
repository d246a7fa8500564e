"""Calendar date ranges for detecting gaps in the data.

Date lists are the only data that jobs collect to the driver for control flow. Their size depends on the
number of days rather than the number of cameras or boxes, and as literals they enable partition pruning.
"""

import datetime
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.conventions import PERIODS
from lanewise.functions.naming import format_folder_date, parse_day


def get_distinct_dates(df: DataFrame) -> list[str]:
    """Return the distinct values of the `date` column."""
    return df.agg(F.sort_array(F.collect_set("date"))).first()[0]


def dates_between(start: datetime.date, end: datetime.date) -> list[str]:
    """Return every date from `start` to `end` inclusive, formatted as dd-MM-yyyy."""
    return [
        format_folder_date(start + datetime.timedelta(offset))
        for offset in range((end - start).days + 1)
    ]


def get_date_bounds(
    df: DataFrame,
) -> tuple[datetime.date, datetime.date] | tuple[None, None]:
    """Return the earliest and latest valid dates in the `date` column."""
    parsed_date = parse_day("date")
    return tuple(
        df.select("date").distinct().agg(F.min(parsed_date), F.max(parsed_date)).first()
    )


def get_date_range(df: DataFrame) -> list[str]:
    """Return every date from the earliest to the latest valid date in `df`, including dates with no rows."""
    start, end = get_date_bounds(df)
    return dates_between(start, end) if start else []


def cross_join_dates(df: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Repeat each row once per date, setting the `date` column to that date."""
    return df.withColumn(
        "date", F.explode(F.from_json(F.lit(json.dumps(list(dates))), "array<string>"))
    )


def create_dates_df(spark: SparkSession, dates: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per date."""
    return cross_join_dates(spark.range(1, numPartitions=1), dates).select("date")


def expected_videos(
    cameras: DataFrame, dates: Sequence[str], periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Return a (camera, date, period) row for every expected recording."""
    return cross_join_dates(cameras.select("camera"), dates).withColumn(
        "period", F.explode(F.lit(list(periods)))
    )
