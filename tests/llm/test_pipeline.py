import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lanewise.llm.queries import PIECE_MODEL
from lanewise.llm.tables import tokenizer_file
from lanewise.sources.storage import materialise_as_table
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, labels, generate_text


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus with good documents, junk caught only by the calibrated rules, duplicates and a fake credential."""
    path = tmp_path_factory.mktemp("corpus")
    good_docs = [(i, generate_text(i, 100)) for i in range(300)]
    junk_docs = [
        (300 + i, generate_text(300 + i, 100).replace(" ", " | ")) for i in range(20)
    ]
    edge_case_docs = [
        (400, good_docs[0][1]),
        (401, good_docs[1][1] + " more"),
        (402, "too short"),
        (403, None),
    ]
    doc_with_secret = (404, f"{generate_text(404, 100)} token=k3Jf8sLq0Zx7Vb2N")
    create_documents_df(
        spark,
        [*good_docs, *junk_docs, *edge_case_docs, doc_with_secret],
        clashing=False,
    ).write.parquet(f"{path}/documents.parquet")
    labels(
        spark, [(doc_id, int(doc_id < 300), 0) for doc_id in range(310)]
    ).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_token_ids_reflect_filtering_deduplication_and_redaction(spark, folder):
    tokenizer = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))
    decoded = sorted(
        (row.doc_id, tokenizer.decode(row.ids))
        for row in corpus_pipeline.run(spark, folder).collect()
    )
    assert decoded == [
        *((n, generate_text(n, 100)) for n in range(300)),
        (404, f"{generate_text(404, 100)} token=[SECRET]"),
    ]


RETAINED_EDGE_CASE_IDS = {
    "quality_rules": [11, None, 50, 50, 51, 51],
    "near_duplicates": [0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 11, None, 50, 51],
    "secret_scan": [row[0] for row in EDGE_CASE_ROWS],
    "sentencepiece": [row[0] for row in EDGE_CASE_ROWS],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, folder, name, stage
):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    result_df = materialise_as_table(stage(spark, docs_df, folder), name)
    rows = result_df.collect()
    if name in RETAINED_EDGE_CASE_IDS:
        assert sorted((row.doc_id for row in rows), key=repr) == sorted(
            RETAINED_EDGE_CASE_IDS[name], key=repr
        )
    if name != "sentencepiece":
        assert result_df.dtypes == docs_df.dtypes
        assert rows and all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        assert {value for row in rows for value in row[5:]} == {"extra"}
    assert stage(spark, create_documents_df(spark, []), folder).count() == 0
