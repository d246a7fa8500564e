"""Null-safe joins for keys where null is a valid value, such as partition and summary keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that treats null keys as equal."""
    key_struct = F.struct(*join_keys)
    right = right.withColumn("_key", key_struct).drop(*join_keys)
    return left.withColumn("_key", key_struct).join(right, "_key", how).drop("_key")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` with no matching key in `right`, treating null keys as equal."""
    return null_safe_join(left, right.select(*join_keys), join_keys, "left_anti")
