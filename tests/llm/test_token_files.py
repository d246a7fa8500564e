import json
import os
import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from lanewise.llm import addressable_codes, queries, token_files
from lanewise.llm.byte_pairs import BatchTokenizer
from lanewise.llm.tables import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_input_rows,
    sort_rows,
)


@pytest.fixture(scope="module")
def model():
    return tokenizer_file(queries.BYTE_PAIR_MODEL)


@pytest.fixture(scope="module")
def ids_of(model):
    reference_tokenizer = Tokenizer.from_file(str(model))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]


def make_code_reader(content, read_sizes=None):
    def read_at(length, offset):
        if read_sizes is not None:
            read_sizes.append(length)
        return content[offset : offset + length]

    return addressable_codes.CodeReader(read_at)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 70_000) | st.integers(0, 2**32 - 1)),
    st.integers(1, 40),
)
def test_encoding_round_trips_with_sequential_and_random_access(values, repeats):
    ids = values * repeats
    reader = make_code_reader(addressable_codes.encode(np.array(ids, np.uint32)))
    assert reader.read(0, len(reader)).tolist() == ids
    assert [reader[position] for position in range(0, len(ids), 37)] == ids[::37]


def test_random_access_reads_few_bytes_and_skewed_ids_compress_well():
    ids = np.random.default_rng(0).zipf(1.3, 10**6).clip(max=50_000).astype(np.uint32)
    content = addressable_codes.encode(ids)
    read_sizes = []
    position = np.flatnonzero(ids == 50_000)[-1]
    assert make_code_reader(content, read_sizes)[int(position)] == 50_000
    assert sum(read_sizes) < 600 and len(content) < 1.1 * len(ids)
    with pytest.raises(IndexError):
        make_code_reader(content)[len(ids)]


@pytest.mark.parametrize("prefix_space", [False, True])
def test_tokenizer_matches_reference_on_random_whitespace_with_and_without_chunking(
    model, prefix_space
):
    config = json.loads(model.read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = prefix_space
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    batch_tokenizer = BatchTokenizer(json.dumps(config))
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\x1c\x85\xa0\u1680\u2003\u3000<.é1\U0001f600",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 15)) for i in range(5000)]
    ids, offsets = batch_tokenizer(pa.array(texts))
    assert batch_tokenizer.splits_at_words != prefix_space
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_tokenizer.encode(text).ids for text in texts
    ]


def test_sample_corpus_round_trip_matches_reference_tokenizer(spark, data_dir, ids_of):
    encoded = sorted(
        (doc["doc_id"], ids_of(doc["text"])) for doc in read_input_rows(data_dir)
    )
    start_offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded, start_offsets)
    ]
    assert sort_rows(
        queries.token_file_round_trip(spark, data_dir).collect()
    ) == sort_rows(expected)


def test_edge_case_rows_form_contiguous_sequence_with_random_access(
    spark, tmp_path, monkeypatch, model, ids_of
):
    monkeypatch.setattr(token_files, "PAGE_TOKENS", 1000)
    output_dir = str(tmp_path / "a folder")
    token_files.write_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS),
        output_dir,
        model,
        2,
        shard_text_bytes=500,
    )
    docs = sorted(
        token_files.read_documents(spark, output_dir).collect(),
        key=lambda doc: doc.start,
    )
    ids_per_doc = [np.frombuffer(doc.ids, "<u4").tolist() for doc in docs]
    assert sort_rows(zip((doc.doc_id for doc in docs), ids_per_doc)) == sort_rows(
        (r[0], ids_of(r[1])) for r in EDGE_CASE_ROWS
    )
    assert [doc.doc_id for doc in docs] == [
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
        None,
    ]
    assert [doc.start for doc in docs] == list(
        accumulate(map(len, ids_per_doc[:-1]), initial=0)
    )

    tokens_by_position = dict(enumerate(token for ids in ids_per_doc for token in ids))
    positions = [
        None,
        -1,
        5,
        5,
        len(tokens_by_position) - 1,
        len(tokens_by_position),
        *range(0, len(tokens_by_position), 499),
    ]
    tokens_df = token_files.tokens_at(
        spark.createDataFrame([(position,) for position in positions], "position long"),
        output_dir,
    )
    assert sort_rows(tokens_df.collect()) == sort_rows(
        (position, tokens_by_position.get(position)) for position in positions
    )
    with pytest.raises(FileExistsError):
        token_files.write_tokens(
            create_documents_df(spark, EDGE_CASE_ROWS), output_dir, model, 2
        )


def test_shards_from_failed_task_attempts_are_ignored(
    spark, tmp_path, monkeypatch, model, ids_of
):
    original_store = token_files._store

    def store_and_crash_on_first_attempt(*args):
        shard_name = original_store(*args)
        return shard_name if TaskContext.get().attemptNumber() else os._exit(1)

    monkeypatch.setattr(token_files, "_store", store_and_crash_on_first_attempt)
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(30)]
    token_files.write_tokens(create_documents_df(spark, rows), str(tmp_path), model, 2)
    assert (
        len(list((tmp_path / "shards").iterdir()))
        == 2 * token_files.read_index(spark, str(tmp_path)).count()
    )
    token_counts = (
        token_files.read_documents(spark, str(tmp_path))
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert sort_rows(token_counts) == sort_rows(
        (doc_id, len(ids_of(text))) for doc_id, text in rows
    )


def test_empty_input_writes_empty_index(spark, tmp_path, model):
    token_files.write_tokens(create_documents_df(spark, []), str(tmp_path), model, 2)
    assert token_files.read_documents(spark, str(tmp_path)).count() == 0
