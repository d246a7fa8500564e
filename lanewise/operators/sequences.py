"""Order-dependent operators for sequences of any length.

A window partitioned by video or track processes the whole sequence in one task, so a single long
recording or parked car can cause severe skew. These operators split each sequence into blocks by
position, do the row-level work per block, and pass only one or two rows per block to a second
window that handles block boundaries. Results do not depend on the block size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.numbers import column
from lanewise.session import task_count

# One minute of frames. With 32-bit frame ids a sequence has at most 1.2 million such blocks.
BLOCK_SIZE = 1800


def block_index(position: Column | str, block: int = BLOCK_SIZE) -> Column:
    """Return the index of the block containing `position`."""
    return F.call_function("div", column(position), F.lit(block))


def explode_overlapping_blocks(
    position: str, reach: int, block: int = BLOCK_SIZE
) -> Column:
    """Emit one row for the block containing `position` and one for each later block starting within `reach`."""
    return F.explode(
        F.sequence(
            block_index(position, block),
            block_index(F.col(position).cast("long") + reach, block),
        )
    )


def _hash_prefixed_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by the hash of the keys, followed by the keys themselves.

    The hash speeds up sorting without affecting results. Spark compares an eight-byte prefix of the
    first key before comparing whole rows, and nearly all video ids and dates share that prefix.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def deal_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` and `_block` so that per-block operations need no further shuffle."""
    # Each task sorts for two operations, so use twice the usual partition count to halve its input.
    return df.repartition(2 * task_count(df.sparkSession), *keys, "_block")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    lag_cols: Sequence[str] = (),
    *,
    block: int = BLOCK_SIZE,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with the preceding row's position and `lag_cols`, null for a key's first row.

    Positions must be unique per key. The last row of each block is found by aggregation and copied
    into the next non-empty block as a boundary row, regardless of the gap between them.

    If `deal_blocks` has already partitioned `df` by some of the keys, pass those as `dealt_by` to keep its blocks
    and partitions. Boundary rows are partitioned to match, and Spark does not shuffle a co-partitioned union.
    """
    current_block = F.col("_block") if dealt_by else block_index(position, block)
    blocked = df.withColumns({"_block": current_block, "_leads_in": F.lit(False)})
    next_block = F.lead("_block").over(_hash_prefixed_window(*keys).orderBy("_block"))
    boundary_rows = (
        blocked.groupBy(*keys, "_block")
        .agg(
            *(F.max_by(name, position).alias(name) for name in lag_cols),
            F.max(position).alias(position),
        )
        .withColumns({"_block": next_block, "_leads_in": F.lit(True)})
        .filter(F.col("_block").isNotNull())
    )
    if dealt_by:
        boundary_rows = deal_blocks(boundary_rows, dealt_by)
    return _lag_in_blocks(
        blocked.unionByName(boundary_rows, allowMissingColumns=True),
        keys,
        position,
        lag_cols,
    )


def with_previous_within(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    lag_cols: Sequence[str] = (),
    *,
    reach: int,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep rows whose preceding row is at most `reach` positions earlier, and add that row as `previous`.

    Cheaper than `with_previous`: rows near the end of a block are simply copied into the next.
    """
    blocked = df.withColumn(
        "_block", explode_overlapping_blocks(position, reach, block)
    )
    flagged = blocked.withColumn(
        "_leads_in", F.col("_block") != block_index(position, block)
    )
    lagged = _lag_in_blocks(flagged, keys, position, lag_cols)
    return lagged.filter(F.col(position) - F.col("previous")[position] <= reach)


def _lag_in_blocks(
    df: DataFrame, keys: Sequence[str], position: str, lag_cols: Sequence[str]
) -> DataFrame:
    """Lag by one row within each block, then drop the boundary rows copied from earlier blocks."""
    previous = F.lag(F.struct(position, *lag_cols)).over(
        _hash_prefixed_window(*keys, "_block").orderBy(position)
    )
    return (
        df.withColumn("previous", previous)
        .filter(~F.col("_leads_in"))
        .drop("_block", "_leads_in")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    output_col: str,
    *,
    tiebreak: Sequence[str] = (),
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Add a 1-based row number per non-null key, ordered by `position` and then `tiebreak`."""
    blocked = df.withColumn("_block", block_index(position, block))
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block"))
    block_counts = blocked.groupBy(*keys, "_block").count()
    offsets = block_counts.select(
        *keys, "_block", (cumulative_count - F.col("count")).alias("_offset")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(position, *tiebreak)
    return (
        blocked.withColumn("_place", F.row_number().over(block_window))
        .join(offsets, [*keys, "_block"])
        .select(*df.columns, (F.col("_offset") + F.col("_place")).alias(output_col))
    )


def _starts_new_run(start_col: str, prev_max_end: Column, max_gap: int) -> Column:
    return prev_max_end.isNull() | (F.col(start_col) - prev_max_end > max_gap)


def _with_local_run_start(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    block: int,
) -> DataFrame:
    """Add `_block` and `_piece`, the start of each row's run considering only its own block."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_block", block_index(start_col, block))
        .withColumn(
            "_opening",
            F.when(_starts_new_run(start_col, prev_max_end, max_gap), F.col(start_col)),
        )
        .withColumn("_piece", F.max("_opening").over(block_window))
    )


def group_by_run_segment(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    *,
    max_gap: int,
    block: int = BLOCK_SIZE,
) -> GroupedData:
    """Group rows by run segment within each block, for pre-aggregation before `with_run_start`."""
    return _with_local_run_start(df, keys, position, position, max_gap, block).groupBy(
        *keys, "_block", "_piece"
    )


def with_run_start(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *,
    max_gap: int,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Add `run_start`, the first position of the run containing each row's interval (gaps and islands).

    For each non-null key, intervals from `start_col` to `end_col` form a run as long as each starts at
    most `max_gap` after the maximum preceding end. Intervals may overlap or be single positions. `df`
    is read twice, so materialise it if it is expensive to compute.
    """
    segments = _with_local_run_start(df, keys, start_col, end_col, max_gap, block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def is_run_start(position: str) -> Column:
        return _starts_new_run(position, F.col("_reached"), max_gap)

    # For each block that continues an earlier run, find the maximum preceding end and that run's start.
    continuing_blocks = (
        segments.groupBy(*keys, "_block")
        .agg(
            F.min("_piece").alias("_head"),
            F.max("_piece").alias("_tail"),
            F.max(end_col).alias("_end"),
        )
        .withColumn("_reached", F.max("_end").over(preceding_blocks))
        .withColumn(
            "_open_run",
            F.max(F.when(is_run_start("_tail"), F.col("_tail"))).over(preceding_blocks),
        )
        .filter(~is_run_start("_head"))
        .select(*keys, "_block", "_reached", "_open_run")
    )
    run_start = F.when(is_run_start("_piece"), F.col("_piece")).otherwise(
        F.col("_open_run")
    )
    return segments.join(continuing_blocks, [*keys, "_block"], "left").select(
        *df.columns, run_start.alias("run_start")
    )
