"""Exact top-k inner-product search over quantised vectors with a bit-sliced index.

Candidates are hash-partitioned into blocks, and each block is indexed once. Every query batch is joined
with every block to compute a local top-k per query, and only those results are merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.numbers import is_finite
from lanewise.llm.bit_slices import (
    to_bitmaps,
    to_slices,
    top_k_rows,
    values_at,
    weighted_sums,
)
from lanewise.llm.steps import checkpoint_and_free_shuffle
from lanewise.session import spread, task_count
from lanewise.sources.storage import released_stashes

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 256
# Queries are scored in batches whose terms take up to this many 64-bit words, so that they fit in the CPU cache.
WORDS_PER_BATCH = 2**19

# Levels and scores are clamped to these magnitudes, so that they and the difference of two levels fit in a long.
MAX_LEVEL, MAX_SCORE = 2**61, 2**63 - 1

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Convert (vec_id, embedding) rows to (vec_id, levels), mapping each component x to floor(scale * x).

    Drops rows with a null id, a null vector, or a null or non-finite component.
    """

    def quantise_component(x: Column) -> Column:
        return F.floor(
            F.greatest(
                F.least(scale * x.cast("double"), F.lit(MAX_LEVEL)), F.lit(-MAX_LEVEL)
            )
        )

    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: is_finite(x))
    )
    return valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", quantise_component).alias("levels"),
    )


def _to_matrix(levels: pa.ListArray, width: int) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to `width`."""
    lengths = pc.list_value_length(levels).to_numpy()
    matrix = np.zeros((len(levels), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = levels.flatten().to_numpy()
    return matrix[:, :width]


def _slice_block(rows: pa.Table) -> pa.Table:
    """Build a block's index row: its sorted ids, per-dimension minimums, and bit slices of the offsets from them."""
    rows = rows.sort_by("vec_id")
    levels = rows["levels"].combine_chunks()
    matrix = _to_matrix(levels, max(pc.max(pc.list_value_length(levels)).as_py(), 1))
    minimums = matrix.min(axis=0)
    index_columns = {
        "ids": [rows["vec_id"].to_numpy()],
        "floors": [minimums],
        "slices": [to_slices(matrix - minimums).tobytes()],
    }
    return pa.table({"block": rows["block"][:1], **index_columns})


def _top_k_in_block(block_pair: pa.StructScalar, k: int) -> pa.RecordBatch:
    ids, minimums = (block_pair[name].values.to_numpy() for name in ("ids", "floors"))
    queries = block_pair["queries"].values
    slices = np.frombuffer(block_pair["slices"].as_py(), np.uint64).reshape(
        -1, len(minimums), -(-len(ids) // 64)
    )
    query_ids = queries.field("vec_id").to_numpy()
    weights = _to_matrix(queries.field("levels"), len(minimums))
    base_scores = weights.astype(object) @ minimums.astype(object)
    hits = []
    batch_size = max(WORDS_PER_BATCH // slices.size, 1)
    for start in range(0, len(query_ids), batch_size):
        batch_slice = slice(start, start + batch_size)
        sums, excess = weighted_sums(slices, weights[batch_slice])
        for query_index, rows in enumerate(
            top_k_rows(sums, to_bitmaps(ids != query_ids[batch_slice, None]), k)
        ):
            query_id, base_score = (
                query_ids[start + query_index],
                base_scores[start + query_index] - excess[query_index],
            )
            scores = (
                min(max(base_score + value, -MAX_SCORE), MAX_SCORE)
                for value in values_at(sums[:, query_index], rows)
            )
            hits += [
                {"query_id": query_id, "vec_id": vec_id, "score": score}
                for vec_id, score in zip(ids[rows], scores)
            ]
    return pa.RecordBatch.from_pylist(hits, _HITS_SCHEMA)


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _deduplicate_by_id(rows: DataFrame, checkpoint_name: str) -> DataFrame:
    return checkpoint_and_free_shuffle(
        rows.groupBy("vec_id").agg(F.max("levels").alias("levels")), checkpoint_name
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return each query's `k` largest inner products as (query_id, rank, vec_id, score), breaking ties by lowest id.

    Both inputs must come from `quantise`. A query never matches its own id, and gets fewer than `k` rows
    if there are too few candidates. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the lexicographically greatest vector. If either input is empty, so is the result.
    """
    spark = candidates.sparkSession
    with released_stashes(spark):
        queries, candidates = _deduplicate_by_id(
            queries, "queries"
        ), _deduplicate_by_id(candidates, "vectors")
        n_blocks = max(math.ceil(candidates.count() / rows_per_block), 1)
        n_batches = max(
            math.ceil(queries.count() / QUERIES_PER_BLOCK),
            math.ceil(task_count(spark) / n_blocks),
        )
        index = candidates.withColumn("block", _hash_bucket(n_blocks)).groupBy("block")
        index = index.applyInArrow(
            _slice_block,
            "block int, ids array<long>, floors array<long>, slices binary",
        )
        index = checkpoint_and_free_shuffle(index, "bit-slices", keep=True)
        query_batches_df = queries.groupBy(_hash_bucket(n_batches).alias("batch")).agg(
            F.collect_list(F.struct("*")).alias("queries")
        )
        query_batches_df = checkpoint_and_free_shuffle(
            query_batches_df, "query-blocks", keep=True
        )

    def replicate(rows: DataFrame, replica_col: str, n_replicas: int) -> DataFrame:
        return spread(
            rows.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            ),
            "block",
            "batch",
        )

    def search_blocks(batches):
        for batch in batches:
            for block_pair in batch.to_struct_array():
                yield _top_k_in_block(block_pair, k)

    # Force a sort-merge join: the planner's size estimate ignores the replication, so it might broadcast a side.
    block_pairs_df = replicate(index, "batch", n_batches).join(
        replicate(query_batches_df, "block", n_blocks).hint("merge"), ["block", "batch"]
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    hits_df = block_pairs_df.mapInArrow(
        search_blocks, "query_id long, vec_id long, score long"
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
