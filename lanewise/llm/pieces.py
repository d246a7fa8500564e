"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

If no piece in the model spans a word and the whitespace after it, a text can be encoded chunk by
chunk, where a chunk is a run of spaces plus the following word. A corpus has far fewer distinct chunks
than words, so each is tokenised once and its ids are joined back by position. Frequent chunks use a
size-limited broadcast, which also eliminates skew, and rare chunks use a shuffle join.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lanewise.llm.batches import (
    MAX_BATCH_BYTES,
    to_binary_array,
    split_into_chunks,
    get_bytes_and_offsets,
    lengths_to_offsets,
    split_batches,
)
from lanewise.llm.steps import checkpoint_and_free_shuffle
from lanewise.sources.storage import released_stashes

FREQUENT_BYTES = 16 * 2**20

_SPACE_MARKER = "▁"
_SPACE = ord(" ")
_MARKER_END = _SPACE_MARKER.encode()[-1]
_DOCUMENT_KEY = ["id_key", "text_hash"]
_DECODED_SCHEMA = "doc_id long, ids array<int>, text string"


def splits_at_words(processor: SentencePieceProcessor) -> bool:
    """Return whether the model preserves whitespace, adds a leading space marker, and has no cross-word pieces."""
    probe = " a  \u00a0\u3000\t\n\u200b\x01 \uff21 "
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    crosses_words = any(
        re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece) for piece in pieces
    )
    return not crosses_words and processor.normalize(probe) == f" {probe}".replace(
        " ", _SPACE_MARKER
    )


def _space_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a run of spaces.

    A literal space marker counts as part of its run, and a text's last byte never starts a new chunk.
    """
    is_boundary = data == _SPACE
    is_boundary[1:] &= (data[:-1] != _SPACE) & (data[:-1] != _MARKER_END)
    is_boundary[offsets[offsets > 0] - 1] = False
    return is_boundary


def _no_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)


def _build_chunk_table(
    prepared_df: DataFrame, model: Broadcast, boundary_fn, id_type: np.dtype
) -> DataFrame:
    """Return one (chunk, uses, ids) row per distinct chunk."""

    def count_chunks(batches):
        for batch in split_batches(batches, 4 * MAX_BATCH_BYTES):
            yield pa.record_batch(
                pc.value_counts(
                    split_into_chunks(batch["text"], boundary_fn)[0]
                ).flatten(),
                ["chunk", "uses"],
            )

    def encode_chunks(batches):
        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            # Strip the chunk's leading space, since the model prepends its own space marker.
            ids = processor.encode(
                [chunk[1:] for chunk in batch["chunk"].to_pylist()], num_threads=1
            )
            packed = to_binary_array(
                np.fromiter(chain.from_iterable(ids), id_type),
                lengths_to_offsets([len(chunk_ids) for chunk_ids in ids]),
            )
            yield batch.append_column("ids", packed)

    partial_counts_df = prepared_df.select("text").mapInArrow(
        count_chunks, "chunk binary, uses long"
    )
    counts_df = partial_counts_df.groupBy("chunk").agg(F.sum("uses").alias("uses"))
    return counts_df.mapInArrow(encode_chunks, "chunk binary, uses long, ids binary")


def _split_by_frequency(
    chunks_df: DataFrame, frequent_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split the chunks into the most frequent (chunk, ids) rows that fit in `frequent_bytes` and the rest."""
    bucket = F.floor(8 * F.log2("uses"))
    bucket_sizes = (
        chunks_df.groupBy(bucket)
        .agg(F.sum(F.octet_length("chunk") + F.octet_length("ids") + 8))
        .collect()
    )
    sorted_buckets = sorted(bucket_sizes, reverse=True)
    n_fitting = np.count_nonzero(
        np.cumsum([size for _, size in sorted_buckets]) <= frequent_bytes
    )
    is_frequent = (
        bucket >= sorted_buckets[n_fitting - 1][0] if n_fitting else F.lit(False)
    )
    return chunks_df.filter(is_frequent).drop("uses"), chunks_df.filter(
        ~is_frequent
    ).drop("uses")


def _collect_rare_chunk_ids(
    prepared_df: DataFrame, frequent_chunks: Broadcast, rare_df: DataFrame, boundary_fn
) -> DataFrame:
    """Collect the ids of rare chunks, ordered by position, for each document that has any."""

    def find_rare_chunks(batches):
        for batch in split_batches(batches):
            chunks, doc_offsets = split_into_chunks(batch["text"], boundary_fn)
            is_frequent = pc.is_in(chunks, frequent_chunks.value["chunk"])
            rare_indices = np.flatnonzero(~is_frequent.to_numpy(zero_copy_only=False))
            row_indices = np.searchsorted(doc_offsets, rare_indices, side="right") - 1
            position = pa.array(rare_indices - doc_offsets[row_indices], pa.int32())
            columns = [
                *batch.select(_DOCUMENT_KEY).take(row_indices).columns,
                position,
                chunks.take(rare_indices),
            ]
            yield pa.record_batch(columns, [*_DOCUMENT_KEY, "position", "chunk"])

    occurrences_df = prepared_df.mapInArrow(
        find_rare_chunks, "id_key long, text_hash long, position int, chunk binary"
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))
    # Checkpoint to free the join's shuffle before the next one, which partial aggregation would only enlarge.
    joined_df = checkpoint_and_free_shuffle(
        occurrences_df.join(rare_df, "chunk").drop("chunk"), "answers"
    )
    return (
        joined_df.repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(ordered_ids.alias("rare"))
    )


def _compress_texts(prepared_df: DataFrame) -> DataFrame:
    """Compress each text individually, which makes the shuffle a third smaller than with the default codec."""

    def compress(batches):
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in split_batches(batches):
            texts = [
                compressor.compress(text)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "text", pa.array(texts, pa.binary())
            )

    return prepared_df.mapInArrow(
        compress, "doc_id long, id_key long, text_hash long, text binary"
    )


def _prepare_encoding(
    docs: DataFrame, model: Broadcast, frequent_bytes: int
) -> tuple[DataFrame, Callable]:
    """Return the texts joined with their rare chunk ids, and a function that maps those batches to (doc_id, ids)."""
    sc = docs.sparkSession.sparkContext
    processor = SentencePieceProcessor(model_proto=model.value)
    boundary_fn = _space_boundaries if splits_at_words(processor) else _no_boundaries
    id_type = np.min_scalar_type(processor.get_piece_size())
    doc_id = F.col("doc_id").cast("long")
    prepared_df = docs.select(
        doc_id,
        F.coalesce(doc_id, F.lit(0)).alias("id_key"),
        F.xxhash64("text").alias("text_hash"),
        F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
        .otherwise("")
        .alias("text"),
    )
    with released_stashes(docs.sparkSession):
        frequent_df, rare_df = _split_by_frequency(
            checkpoint_and_free_shuffle(
                _build_chunk_table(prepared_df, model, boundary_fn, id_type), "chunks"
            ),
            frequent_bytes,
        )
        frequent_chunks = sc.broadcast(frequent_df.toArrow().combine_chunks())
        rare_ids_df = checkpoint_and_free_shuffle(
            _collect_rare_chunk_ids(prepared_df, frequent_chunks, rare_df, boundary_fn),
            "rare-ids",
            keep=True,
        )

    def assemble_ids(batches):
        decompressor = zstandard.ZstdDecompressor()
        for batch in split_batches(batches, MAX_BATCH_BYTES // 2):
            texts = pa.array(
                [decompressor.decompress(text) for text in batch["text"].to_pylist()],
                pa.binary(),
            )
            chunks, doc_offsets = split_into_chunks(texts, boundary_fn)
            lookup_indices = (
                pc.index_in(chunks, frequent_chunks.value["chunk"])
                .fill_null(-1)
                .to_numpy()
                .copy()
            )
            rare_chunks = batch["rare"].flatten()
            doc_starts = np.repeat(
                doc_offsets[:-1], pc.list_value_length(batch["rare"]).fill_null(0)
            )
            lookup_indices[doc_starts + rare_chunks.field("position").to_numpy()] = len(
                frequent_chunks.value
            ) + np.arange(len(rare_chunks))
            id_lookup = pa.concat_arrays(
                [*frequent_chunks.value["ids"].chunks, rare_chunks.field("ids")]
            )
            packed, offsets = get_bytes_and_offsets(id_lookup.take(lookup_indices))
            ids = pa.ListArray.from_arrays(
                offsets[doc_offsets] // id_type.itemsize,
                packed.view(id_type).astype(np.int32),
            )
            yield pa.record_batch([batch["doc_id"], ids], ["doc_id", "ids"])

    return (
        _compress_texts(prepared_df).join(rare_ids_df, _DOCUMENT_KEY, "left"),
        assemble_ids,
    )


def _with_decoded_text(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model.value)
    for batch in batches:
        ids = batch["ids"].values.to_numpy()
        texts = [
            processor.decode(ids[start:end].tolist())
            for start, end in pairwise(batch["ids"].offsets.to_pylist())
        ]
        yield batch.append_column("text", pa.array(texts, pa.string()))


def encode(
    docs: DataFrame, model_file: str | Path, frequent_bytes: int = FREQUENT_BYTES
) -> DataFrame:
    """Encode (doc_id, text) rows as (doc_id, ids), matching SentencePiece's output without BOS or EOS ids.

    If the model's pieces can cross word boundaries, each text is treated as one chunk, with the same result.
    Null and empty texts get no ids. Rows with a null id and duplicate rows are all encoded, and empty
    input gives empty output.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    joined_df, assemble_ids = _prepare_encoding(docs, model, frequent_bytes)
    return joined_df.mapInArrow(assemble_ids, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, model_file: str | Path) -> DataFrame:
    """Add the SentencePiece-decoded `text` to (doc_id, ids) rows. A null `ids` array is treated as empty."""
    model = encoded_df.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce("ids", F.array()).cast("array<int>").alias("ids"),
    )
    return ids_df.mapInArrow(
        lambda batches: _with_decoded_text(batches, model), _DECODED_SCHEMA
    )


def round_trip(
    docs: DataFrame, model_file: str | Path, frequent_bytes: int = FREQUENT_BYTES
) -> DataFrame:
    """Return the result of `encode` followed by `decode`, using one Python worker per task instead of two."""
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    joined_df, assemble_ids = _prepare_encoding(docs, model, frequent_bytes)
    return joined_df.mapInArrow(
        lambda batches: _with_decoded_text(assemble_ids(batches), model),
        _DECODED_SCHEMA,
    )
