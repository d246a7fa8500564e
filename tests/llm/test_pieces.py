import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from lanewise.llm import pieces, queries
from lanewise.llm.tables import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_input_rows,
    sort_rows,
)


@pytest.fixture(scope="module")
def model():
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_corpus_round_trip_matches_sentencepiece(spark, data_dir, library):
    encoded = [
        (doc["doc_id"], library.encode(doc["text"]))
        for doc in read_input_rows(data_dir)
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    ]
    assert pieces.splits_at_words(library)
    assert sort_rows(queries.piece_round_trip(spark, data_dir).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "frequent_bytes, splits", [(0, True), (2000, True), (2**24, True), (2000, False)]
)
def test_all_encoding_paths_match_sentencepiece_on_edge_cases_and_random_whitespace(
    spark, monkeypatch, model, library, frequent_bytes, splits
):
    monkeypatch.setattr(pieces, "splits_at_words", lambda _: splits)
    rng = random.Random(0)
    fragments = [" ", " ", "   ", "▁", "\r", "\n", "the", "a", ";", "Á", "\U0001f600"]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=n % 12))) for n in range(600)),
    ]
    round_trip_df = pieces.decode(
        pieces.encode(create_documents_df(spark, rows), model, frequent_bytes), model
    )
    encoded = [(row[0], library.encode(row[1] or "")) for row in rows]
    expected = sort_rows((doc_id, ids, library.decode(ids)) for doc_id, ids in encoded)
    assert sort_rows(round_trip_df.collect()) == expected
    assert (
        sort_rows(
            pieces.round_trip(
                create_documents_df(spark, rows), model, frequent_bytes
            ).collect()
        )
        == expected
    )


def test_empty_corpus_or_null_text_produces_no_token_ids(spark, model):
    assert (
        pieces.decode(
            pieces.encode(create_documents_df(spark, []), model), model
        ).count()
        == 0
    )
    assert pieces.decode(
        pieces.encode(create_documents_df(spark, [(1, None)]), model), model
    ).collect() == [(1, [], "")]
    assert pieces.round_trip(create_documents_df(spark, []), model).count() == 0
