"""Shared helpers for the corpus operators: checkpointing, null-safe keys and prefix sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.session import defaults, task_count
from lanewise.sources.storage import materialise_as_table


def checkpoint_and_free_shuffle(
    df: DataFrame, name: str, keep: bool = False
) -> DataFrame:
    """Checkpoint `df` with `materialise_as_table` and delete its upstream shuffle files, which are no longer needed."""
    with defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialise_as_table(df, name, keep)


def null_safe_key(column: Column | str) -> Column:
    """Build a non-null join key that sorts by the value's string form in code point order, with nulls last."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.concat(F.lit("0"), column.cast("string")), F.lit("1"))


def with_sum_before(
    df: DataFrame, value_col: str, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add `sum_before`, the exclusive prefix sum of `value_col` within each group. `order_by` must be a unique key.

    Rows are range-partitioned so that a large group is split across many tasks. Each partition is summed
    independently, and only the totals, one per group and partition, are accumulated across partitions.
    """
    partitioned = df.repartitionByRange(
        task_count(df.sparkSession), *group_by, *order_by
    )
    checkpointed = checkpoint_and_free_shuffle(
        partitioned.withColumn("range_no", F.spark_partition_id()), "ranges"
    )
    range_keys = [*group_by, "range_no"]

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value_col).over(window), F.lit(0))

    totals = checkpointed.groupBy(*range_keys).agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(
        *range_keys, sum_preceding(group_by, ["range_no"]).alias("sum_before")
    )
    joined = checkpointed.join(offsets, range_keys)
    return joined.withColumn(
        "sum_before", F.col("sum_before") + sum_preceding(range_keys, order_by)
    ).drop("range_no")
