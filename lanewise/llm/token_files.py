"""Store a corpus as one sequence of token ids with random access: any position can be decoded on its own.

A folder contains `shards/*.dac`, each holding consecutive whole documents as directly addressable codes, and
the Parquet table `index` with one row per shard: its file name, the position of its first token, and its
documents' ids and lengths. Each task attempt writes uniquely named files, and only those from the attempt
that Spark commits are indexed, so a lost executor leaves at worst orphaned files that are never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.addressable_codes import CodeReader, encode
from lanewise.llm.batches import to_binary_array, lengths_to_offsets, split_batches
from lanewise.llm.byte_pairs import BatchTokenizer
from lanewise.llm.expressions import text_or_empty
from lanewise.llm.steps import checkpoint_and_free_shuffle, with_sum_before
from lanewise.operators.lookups import join_lookup
from lanewise.session import spread, task_count
from lanewise.sources.listings import open_location
from lanewise.sources.storage import exists, qualify_path, released_stashes

SHARD_TEXT_BYTES = 20 * 2**20
DOCUMENTS_PER_READ = 512
PAGE_TOKENS = 2**20

_SHARD_SCHEMA = "shard string, n_tokens long, doc_ids array<long>, lengths array<long>"
_INDEX_SCHEMA = f"{_SHARD_SCHEMA}, start long"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each (doc_id, text) row, append `eos_id`, and write the ids to a new folder by ascending doc_id.

    Null and empty texts produce only the EOS token. Null doc_ids sort last, rows sharing a doc_id are
    ordered deterministically, and duplicate rows are kept. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} holds token files already.")
    shards_uri = qualify_path(spark, f"{folder}/shards")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_shards(batches):
        tokenizer = None
        for batch_idx, batch in enumerate(split_batches(batches, shard_text_bytes)):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_broadcast.value)
            token_ids, offsets = tokenizer(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            shard = {
                "place": [TaskContext.get().partitionId() << 32 | batch_idx],
                "shard": [_store(shards_uri, encode(token_ids))],
                "n_tokens": [len(token_ids)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "lengths": pa.array([np.diff(offsets).astype(np.int64) + 1]),
            }
            yield pa.record_batch(shard)

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    ordered = texts.repartitionByRange(
        task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with released_stashes(spark):
        shards = checkpoint_and_free_shuffle(
            ordered.mapInArrow(write_shards, f"place long, {_SHARD_SCHEMA}"), "shards"
        )
        index = with_sum_before(shards, "n_tokens", ["place"]).withColumnRenamed(
            "sum_before", "start"
        )
        index.drop("place").write.parquet(f"{folder}/index")


def _store(shards_uri: str, content: bytes) -> str:
    file_system, path = open_location(shards_uri)
    file_system.create_dir(path)
    name = f"{uuid.uuid4().hex}.dac"
    with file_system.open_output_stream(f"{path}/{name}") as file:
        file.write(content)
    return name


@contextmanager
def open_shard(shards_uri: str, name: str) -> Iterator[CodeReader]:
    """Open a shard for random access. Spark is not required, so training data loaders can also use this."""
    file_system, path = open_location(shards_uri)
    with file_system.open_input_file(f"{path}/{name}") as file:
        yield CodeReader(file.read_at)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's index table, which has one row per shard."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: doc_id, its `start` in the sequence, n_tokens, and `ids` as little-endian uint32."""
    shards_uri = qualify_path(spark, f"{folder}/shards")

    def read_shards(batches):
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            offsets = lengths_to_offsets(shard["lengths"].values.to_numpy())
            with open_shard(shards_uri, shard["shard"].as_py()) as reader:
                for first_doc in range(0, len(offsets) - 1, DOCUMENTS_PER_READ):
                    bounds = offsets[first_doc : first_doc + DOCUMENTS_PER_READ + 1]
                    documents = {
                        "doc_id": shard["doc_ids"].values.slice(
                            first_doc, DOCUMENTS_PER_READ
                        ),
                        "start": shard["start"].as_py() + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(
                            reader.read(int(bounds[0]), int(np.ptp(bounds))),
                            bounds - bounds[0],
                        ),
                    }
                    yield pa.record_batch(documents)

    shards = spread(read_index(spark, folder), "shard")
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the token at each `position` and return (position, token). The token is null if out of range."""
    spark = positions.sparkSession
    shards_uri = qualify_path(spark, f"{folder}/shards")

    def fetch_tokens(batches):
        for batch in batches:
            tokens, offsets = (
                np.zeros(batch.num_rows, np.int64),
                batch["offset"].fill_null(0).to_numpy(),
            )
            for name in pc.unique(batch["shard"].drop_null()):
                row_indices = pc.indices_nonzero(
                    pc.equal(batch["shard"], name)
                ).to_numpy()
                with open_shard(shards_uri, name.as_py()) as reader:
                    tokens[row_indices] = [
                        reader[offset] for offset in offsets[row_indices].tolist()
                    ]
            null_mask = batch["shard"].is_null().to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "position": batch["position"],
                    "token": pa.array(tokens, mask=null_mask),
                }
            )

    page_range = F.expr(
        f"sequence(start div {PAGE_TOKENS}, (start + n_tokens - 1) div {PAGE_TOKENS})"
    )
    paged_index = read_index(spark, folder).withColumn("page", F.explode(page_range))
    page_shards = F.collect_list(F.struct("shard", "start", "n_tokens")).alias("on")
    pages = checkpoint_and_free_shuffle(
        paged_index.groupBy("page").agg(page_shards), "pages"
    )
    position = F.col("position")
    requests = positions.select(
        position.cast("long"), F.expr(f"position div {PAGE_TOKENS}").alias("page")
    )
    index_entry = F.get(
        F.filter(
            "on", lambda s: (s.start <= position) & (position < s.start + s.n_tokens)
        ),
        0,
    )
    shard_offsets = join_lookup(requests, pages, ["page"], "position").select(
        position,
        index_entry.shard.alias("shard"),
        (position - index_entry.start).alias("offset"),
    )
    return shard_offsets.sortWithinPartitions(position).mapInArrow(
        fetch_tokens, "position long, token long"
    )
