"""Helpers for null, NaN and infinity, each of which has a distinct meaning in the detector output."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

# Floating-point tolerance: the mean of signed values that cancel out is about 1e-17 instead of 0.
EPSILON = 1e-12


def column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_number(value: Column | str) -> Column:
    """Return true unless the value is null or NaN."""
    return column(value).isNotNull() & ~F.isnan(value)


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark sorts NaN above infinity."""
    return column(value).isNotNull() & (F.abs(value) < float("inf"))


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type and can therefore hold NaN."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def is_missing(field: StructField) -> Column:
    """Return true if the value is null, or NaN in a floating-point column."""
    return ~is_number(field.name) if is_floating(field) else F.col(field.name).isNull()


def has_missing_value(fields: Iterable[StructField]) -> Column:
    """Return true if any of the columns is null or NaN."""
    return reduce(operator.or_, map(is_missing, fields))


def snap_to_zero(value: Column) -> Column:
    """Round values within EPSILON of zero to 0, so that rounding error cannot mask a division by zero."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def row_hash(*col_names: str) -> Column:
    """Compute a 64-bit row hash, treating null as equal to null and NaN as equal to NaN.

    Intended for distinguishing the few rows within one video frame, where two distinct rows have a
    collision probability of one in 2^64. xxhash64 skips nulls, so null indicators are hashed too.
    """
    return F.xxhash64(*col_names, *(F.isnull(name) for name in col_names)).alias(
        "fingerprint"
    )
