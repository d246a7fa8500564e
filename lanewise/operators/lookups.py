"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.sequences import block_index, deal_blocks
from lanewise.session import task_count

# Maximum size of a broadcast table, measured as serialised JSON.
BROADCAST_BYTES = 8 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits within BROADCAST_BYTES. This scans `df`, so it should be materialised."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
    in_blocks: bool = False,
) -> DataFrame:
    """Join `rows` to a materialised lookup table with one row per key, handling key skew.

    The lookup table is broadcast if its measured size is small enough. Otherwise `rows` is salted by
    `salt_by`, and each lookup row is replicated only for the salt values that occur with its key.

    With `in_blocks`, `salt_by` is a position and its `_block` is the salt. The result is then
    partitioned as by `deal_blocks`, with one shuffle of `rows` regardless of the lookup table's size.
    """
    if in_blocks:
        rows = rows.withColumn("_block", block_index(salt_by))
    if fits_broadcast(lookup):
        joined = rows.join(F.broadcast(lookup), list(keys), how)
        return deal_blocks(joined, keys) if in_blocks else joined
    if in_blocks:
        replicated = rows.select(*keys, "_block").distinct().join(lookup, list(keys))
        # Each task gets one lookup row per block, so a shuffle hash join is much cheaper than a sort-merge join.
        return deal_blocks(rows, keys).join(
            deal_blocks(replicated, keys).hint("shuffle_hash"), [*keys, "_block"], how
        )
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(task_count(rows.sparkSession)))
    )
    replicated = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
