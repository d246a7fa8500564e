"""Column expressions for strings and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with `combine`, in log n passes instead of one array copy per element."""

    def scan_pass(acc: Column, stride: Column) -> Column:
        def combine_element(value: Column, index: Column) -> Column:
            return F.when(index < stride, value).otherwise(
                combine(F.get(acc, index - stride), value)
            )

        return F.transform(acc, combine_element)

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda k: F.pow(F.lit(2), k).cast("int")),
            array,
            scan_pass,
        )

    return let(values, scan)
