"""The abusive sentences in this module are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import queries, toxicity
from lanewise.llm.toxicity_features import FEATURES, dense_features
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    labels,
    generate_text,
    read_input_rows,
    sort_rows,
)


def test_held_out_predictions_meet_recall_precision_and_calibration_targets(
    spark, large_data_dir
):
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, large_data_dir).collect()
    }
    assert len(rows_by_doc_id) == len(read_input_rows(large_data_dir))
    for row in rows_by_doc_id.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labeled_rows = [
        (label["toxic"], rows_by_doc_id[label["doc_id"]])
        for label in read_input_rows(large_data_dir, "labels")
    ]
    y_true, y_score, y_pred = np.array(
        [(toxic, *row[2:]) for toxic, row in labeled_rows if row.held_out]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_true[y_pred == 1].mean() > 0.95
    assert abs(y_score.mean() - y_true.mean()) < 0.02


def test_features_handle_obfuscation_and_do_not_leak_across_texts():
    texts = ["YOU are an 1d10t!!", "s.t.u.p.i.d looooser, grob", "you", ""]
    feature_matrix = dense_features(
        pa.array(texts),
        pa.array(["grob"]),
        np.array([[0.0, 0.9]]),
        np.array([0, 1, 1, 1]),
    )
    shouting_features, obfuscated_features, _, empty_features = (
        dict(zip(FEATURES, row)) for row in feature_matrix
    )
    assert shouting_features == pytest.approx(
        {
            **dict.fromkeys(FEATURES, 0),
            **dict.fromkeys(
                [
                    "insult_density",
                    "second_person_density",
                    "shouting_rate",
                    "obfuscation_rate",
                ],
                1 / 4,
            ),
            "log_words": np.log(5),
            "listed_words": 1,
            "second_person_proximity": 1 / 3,
            "capital_rate": 3 / 15,
            "punctuation_rate": 2 / 15,
            "exclamation_rate": 2 / 4,
        }
    )
    assert [
        obfuscated_features[name]
        for name in ("listed_words", "learnt_peak", "second_person_proximity")
    ] == [2, 0.9, 0]
    assert not any(empty_features.values())


def test_model_learns_unlisted_slur_detects_it_at_end_of_text_and_scores_edge_cases(
    spark,
):
    rows = [
        (100 + n, generate_text(n, 20 + 7 * (n % 50)) + " grobnak" * (n % 5 == 0))
        for n in range(400)
    ]
    edge_case_labels = [(None, 1, 1), (0, 1, 0), (1, 1, None)]
    labels_df = labels(
        spark, [*((100 + n, 1, int(n % 5 == 0)) for n in range(400)), *edge_case_labels]
    )
    model = toxicity.train(
        create_documents_df(spark, [*rows, *EDGE_CASE_ROWS]),
        labels_df,
        max_labels=350,
        trees=5,
    )
    assert model.lexicon["term"][0].as_py() == "grobnak"
    scores = model.score(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (99, generate_text(999, 300) + " Grobnak!")]
        )
    ).collect()
    assert sort_rows((doc_id, score > 0.7) for doc_id, score in scores) == sort_rows(
        [(99, True), *((row[0], False) for row in EDGE_CASE_ROWS)]
    )
    assert model.score(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("verdicts, score", [([], 0.0), ([(50, 1, 1)], 1.0)])
def test_model_falls_back_to_base_rate_without_both_classes(spark, verdicts, score):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    scored_df = toxicity.train(docs_df, labels(spark, verdicts)).score(docs_df)
    assert [row.score for row in scored_df.collect()] == [score] * len(EDGE_CASE_ROWS)
