"""Select each document's rarest shingles using corpus-wide shingle frequencies.

One row per shingle would be several times the size of the corpus. Instead, documents are hash-partitioned
into blocks and shingles into the same number of buckets. Every block sends each bucket one packed list of
32-bit fingerprints and receives their total counts in the same order. Fingerprint collisions only
overestimate frequencies, and do so consistently across documents, so no similar pair is missed.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lanewise.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from lanewise.llm.expressions import text_or_empty
from lanewise.llm.shingles import (
    JaccardThreshold,
    choose_required_matches,
    shingle_sets,
)
from lanewise.session import task_count

# A block holds a few bytes of text per shingle, and needs about ten times that in memory.
BLOCK_BYTES = 4 * 2**20, 256 * 2**20
# Block size scales with the corpus so that each packed list still covers this much text.
BYTES_PER_LIST = 512

PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "copy_of": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "unshared": pa.int64(),
        "commonness": pa.float64(),
        "tokens": pa.list_(pa.int64()),
        "frequencies": pa.list_(pa.int64()),
    }
)


def _pack_bucket_fingerprints(
    doc_shingles: list[np.ndarray], n_buckets: int
) -> np.ndarray:
    """Pack each shingle's bucket into the upper 32 bits and its fingerprint into the lower 32."""
    return np.concatenate(doc_shingles) % np.uint64(n_buckets << 32)


def _build_prefix_fields(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: JaccardThreshold
) -> dict:
    """Return the PROFILE_SCHEMA join fields, or {} if the set is empty or has too many unshared shingles to match."""
    max_unmatched = len(shingles) - threshold.least_overlap(len(shingles))
    n_unshared = np.count_nonzero(frequencies == 1)
    if n_unshared > max_unmatched or not len(shingles):
        return {}
    rarest_first = np.argsort(frequencies, kind="stable")
    required_matches = choose_required_matches(frequencies[rarest_first], threshold)
    prefix = rarest_first[n_unshared : max_unmatched + required_matches]
    return {
        "digest": xxhash.xxh3_128_digest(shingles.tobytes()),
        "shingles": shingles.tobytes(),
        "unshared": n_unshared,
        "commonness": np.log(frequencies).mean(),
        "tokens": shingles[prefix].view(np.int64),
        "frequencies": frequencies[prefix].astype(np.int64),
    }


def build_profiles(
    docs: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Build a PROFILE_SCHEMA row per (doc_id, text) row. Only doc_id and size are set if no match is possible.

    The prefix has size - minimum overlap + `choose_required_matches` shingles. The first `unshared` of them
    occur in no other document, and the rest are the `tokens`. A duplicate of an earlier set in the same
    block gets only the `digest` join field, and references the earlier document in `copy_of`.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_bytes = np.clip(math.sqrt(total_bytes * BYTES_PER_LIST), *BLOCK_BYTES)
    n_partitions = max(
        task_count(docs.sparkSession), math.ceil(total_bytes / block_bytes)
    )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        doc_shingles = shingle_sets(block["text"].combine_chunks(), width)
        packed_keys, counts = np.unique(
            _pack_bucket_fingerprints(doc_shingles, n_partitions), return_counts=True
        )
        buckets, lengths = np.unique(packed_keys >> np.uint64(32), return_counts=True)
        columns = {
            "bucket": buckets.astype(np.int32),
            "sender": pa.repeat(block["block"][0], len(buckets)),
            "fingerprints": to_binary_array(
                packed_keys.astype(np.uint32), lengths_to_offsets(lengths)
            ),
            "counts": to_binary_array(
                counts.astype(np.uint32), lengths_to_offsets(lengths)
            ),
        }
        return pa.table(columns)

    def sum_bucket_counts(partial_counts: pa.Table) -> pa.Table:
        fingerprints, offsets = get_bytes_and_offsets(
            partial_counts["fingerprints"].combine_chunks()
        )
        counts, _ = get_bytes_and_offsets(partial_counts["counts"].combine_chunks())
        _, inverse = np.unique(fingerprints.view(np.uint32), return_inverse=True)
        totals = (
            np.bincount(inverse, counts.view(np.uint32))
            .clip(max=2**32 - 1)
            .astype(np.uint32)
        )
        return partial_counts.select(["bucket", "sender"]).append_column(
            "totals", to_binary_array(totals[inverse], offsets // 4)
        )

    def build_block_profiles(block: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        doc_shingles = shingle_sets(block["text"].combine_chunks(), width)
        _, inverse = np.unique(
            _pack_bucket_fingerprints(doc_shingles, n_partitions), return_inverse=True
        )
        frequencies = np.frombuffer(
            b"".join(bucket_totals.sort_by("bucket")["totals"].to_pylist()), np.uint32
        )[inverse]
        doc_ranges = pairwise(
            lengths_to_offsets([len(shingles) for shingles in doc_shingles])
        )
        rows, doc_id_by_digest = [], {}
        for doc_id, shingles, (start, end) in zip(
            block["doc_id"].to_pylist(), doc_shingles, doc_ranges
        ):
            fields = (
                {}
                if doc_id is None
                else _build_prefix_fields(shingles, frequencies[start:end], threshold)
            )
            if fields.get("digest") in doc_id_by_digest:
                fields = {
                    "digest": fields["digest"],
                    "copy_of": doc_id_by_digest[fields["digest"]],
                }
            elif fields:
                doc_id_by_digest[fields["digest"]] = doc_id
            rows.append({"doc_id": doc_id, "size": len(shingles), **fields})
        return pa.Table.from_pylist(rows, PROFILE_SCHEMA)

    def repartition_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(n_partitions, partition_col).groupBy(partition_col)

    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_partitions)).cast("int")
    blocks_df = docs.select(
        block_id.alias("block"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    by_block = repartition_and_group(blocks_df, "block")
    partial_counts_df = by_block.applyInArrow(
        count_block_shingles,
        "bucket int, sender int, fingerprints binary, counts binary",
    )
    totals_df = repartition_and_group(partial_counts_df, "bucket").applyInArrow(
        sum_bucket_counts, "bucket int, sender int, totals binary"
    )
    return by_block.cogroup(repartition_and_group(totals_df, "sender")).applyInArrow(
        build_block_profiles, from_arrow_schema(PROFILE_SCHEMA)
    )
