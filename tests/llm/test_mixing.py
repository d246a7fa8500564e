from collections import Counter

import pytest

from lanewise.llm import mixing, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_input_rows,
    sort_rows,
    split_words,
)


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sizes
            if s not in capped and words_per_weight * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, words_per_weight * weights[source])
                for source in sizes
            }
        capped |= newly_capped


def assert_meets_targets(plan_rows, slack=0.5):
    sizes, sampled_words = Counter(), Counter()
    for source, text, row in plan_rows:
        assert row.size == len(split_words(text)) and 0 <= row.taken <= 3 * row.size
        sizes[source] += row.size
        sampled_words[source] += row.taken
    expected_targets = compute_expected_targets(sizes)
    for source, _, row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(expected_targets[source]),
        )
        assert abs(sampled_words[source] - row.target) <= slack


def build_mix_plan(spark, rows):
    docs_df = create_documents_df(spark, rows)
    return mixing.plan_mix(docs_df, mixing.assign_cyclic_weights(docs_df, (5, 2, 1)))


def test_sample_corpus_mix_meets_source_targets_and_is_deterministic(spark, data_dir):
    plan_rows = queries.source_mix(spark, data_dir).collect()
    docs = {doc["doc_id"]: doc for doc in read_input_rows(data_dir)}
    assert len(plan_rows) == len(docs)
    assert_meets_targets(
        [
            (docs[row.doc_id]["source"], docs[row.doc_id]["text"], row)
            for row in plan_rows
        ]
    )
    assert sort_rows(queries.source_mix(spark, data_dir).collect()) == sort_rows(
        plan_rows
    )


def test_capped_source_excess_is_redistributed_and_mix_matches_plan(spark):
    doc_counts = {"B": 1, "a": 9, "hot": 120, "\uffff": 30, "\U0001f600": 20, None: 20}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, f" {generate_text(doc_id, 5 + doc_id % 20)}\n", "en", source)
        for doc_id, source in enumerate(sources)
    ]
    plan_df = build_mix_plan(spark, [*rows, (999, "", "en", "wordless")])
    plan_rows = plan_df.collect()
    assert_meets_targets([(row.row.source, row.row.text, row) for row in plan_rows])
    assert {row.taken / row.size for row in plan_rows if row.row.source == "B"} == {3}

    sampled_words = Counter()
    texts = {row[0]: row[1] for row in rows}
    for doc in mixing.apply_mix_plan(plan_df).collect():
        assert texts[doc.doc_id].startswith(doc.text) and doc.key == "extra"
        sampled_words[doc.doc_id] += len(split_words(doc.text))
    assert sampled_words == Counter({row.row.doc_id: row.taken for row in plan_rows})


def test_plan_includes_all_edge_case_rows(spark):
    plan_rows = build_mix_plan(spark, EDGE_CASE_ROWS).collect()
    assert len(plan_rows) == len(EDGE_CASE_ROWS)
    assert_meets_targets(
        [(row.row.source, row.row.text, row) for row in plan_rows], slack=1.5
    )


def test_empty_corpus_or_null_text_samples_no_words(spark):
    assert build_mix_plan(spark, []).count() == 0
    assert [row[1:] for row in build_mix_plan(spark, [(1, None)]).collect()] == [
        (0, 0, 0.0, 0)
    ]
