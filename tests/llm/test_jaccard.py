import random
import string
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from lanewise.llm import jaccard, queries
from lanewise.llm.shingles import JaccardThreshold, choose_required_matches
from lanewise.operators import components, lookups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_input_rows,
    sort_rows,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, width):
    words = tuple(split_words((text or "").translate(ASCII_LOWERCASE_TABLE)))
    return (
        {
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force_similarity_classes(rows, width, percent):
    shingle_sets = [(row[0], get_shingles(row[1], width)) for row in rows]
    clusters = defaultdict(set)
    for (left_id, left), (right_id, right) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        overlap = len(left & right)
        if 100 * overlap >= percent * (len(left) + len(right) - overlap):
            merged = clusters[left_id] | clusters[right_id] | {left_id, right_id}
            clusters.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (doc_id, len(shingles), min(clusters.get(doc_id, [doc_id])))
        for doc_id, shingles in shingle_sets
    )


def run_similarity_classes(spark, rows, width, percent):
    return sort_rows(
        jaccard.similarity_classes(
            create_documents_df(spark, rows), width, percent
        ).collect()
    )


def brute_force_similarity_join(rows, width, percent):
    def is_similar(left, right):
        return 100 * len(left & right) >= percent * len(left | right)

    shingle_sets = [(row[0], frozenset(get_shingles(row[1], width))) for row in rows]
    ids_by_shingles = defaultdict(list)
    for doc_id, shingles in shingle_sets:
        if doc_id is not None and shingles:
            ids_by_shingles[shingles].append(doc_id)

    def build_member_row(doc_id, shingles):
        if doc_id is None or not shingles:
            return doc_id, len(shingles), doc_id, 0
        similar_count = sum(
            len(ids)
            for other, ids in ids_by_shingles.items()
            if is_similar(shingles, other)
        )
        return doc_id, len(shingles), min(ids_by_shingles[shingles]), similar_count - 1

    edges = [
        sorted(min(ids_by_shingles[shingles]) for shingles in pair)
        for pair in combinations(ids_by_shingles, 2)
        if is_similar(*pair)
    ]
    return sort_rows(edges), sort_rows(
        build_member_row(*entry) for entry in shingle_sets
    )


def run_similarity_join(spark, rows, width, percent):
    return tuple(
        sort_rows(df.collect())
        for df in jaccard.similarity_join(
            create_documents_df(spark, rows), width, percent
        )
    )


def apply_random_edits(text, rng, edit_count, vocab_size):
    words = text.split()
    for _ in range(edit_count):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_text(
            rng.random(), rng.randrange(2), vocab_size
        ).split()
    return " ".join(words)


def generate_near_duplicates(width, vocab_size):
    rng = random.Random(width)
    texts = [generate_text(seed, 15 * width + seed, vocab_size) for seed in range(25)]
    while len(texts) < 400:
        texts.append(
            apply_random_edits(rng.choice(texts), rng, rng.randrange(9), vocab_size)
        )
    return list(zip(rng.sample(range(-200, 200), 400), texts))


def test_sample_corpus_components_match_brute_force(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_input_rows(data_dir)]
    assert sort_rows(
        queries.jaccard_components(spark, data_dir).collect()
    ) == brute_force_similarity_classes(rows, 4, 85)


@pytest.mark.parametrize(
    "width, percent, vocabulary", [(1, 70, 40), (2, 80, 12), (4, 85, 3000)]
)
def test_near_duplicates_around_threshold_match_brute_force(
    spark, monkeypatch, width, percent, vocabulary
):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 8)
    rows = generate_near_duplicates(width, vocabulary)
    expected = brute_force_similarity_classes(rows, width, percent)
    assert 20 < len({component for _, _, component in expected}) < 350
    assert run_similarity_classes(spark, rows, width, percent) == expected


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, shingle_count):
        return " ".join(f"{prefix}{i}" for i in range(shingle_count + 3))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("A", 17)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    assert run_similarity_classes(spark, rows, 4, 85) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 100, 3),
        (4, 84, 4),
    ]


def test_large_clusters_are_connected_without_verifying_all_pairs(spark, monkeypatch):
    pair_counts, original = [], jaccard._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    monkeypatch.setattr(jaccard, "PAIRS_PER_TOKEN", 0)
    monkeypatch.setattr(
        jaccard,
        "roots_of",
        lambda edges: components.roots_of(edges, links_per_task=100),
    )
    common_prefix = generate_text(0, 150)
    texts = [
        f"{common_prefix} {generate_text(1 + i % 2, 22)} own{i}" for i in range(600)
    ] + [generate_text(3, 50)] * 300
    actual = run_similarity_classes(spark, list(enumerate(texts)), 5, 80)
    assert {doc_id: component for doc_id, _, component in actual} == {
        n: n % 2 if n < 600 else 600 for n in range(900)
    }
    assert sum(pair_counts) < 3 * 600


def test_assigns_component_to_every_edge_case_row(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (60, generate_text(1, 80)),
        (61, generate_text(3, 80)),
        (62, generate_text(4, 80) + " more"),
        (63, "two words"),
    ]
    assert run_similarity_classes(spark, rows, 4, 85) == brute_force_similarity_classes(
        rows, 4, 85
    )


def test_empty_corpus_or_empty_texts_produce_no_edges(spark):
    assert run_similarity_classes(spark, [], 5, 80) == []
    assert run_similarity_classes(spark, [(1, None), (2, "")], 5, 80) == [
        (1, 0, 1),
        (2, 0, 2),
    ]


@pytest.mark.parametrize("width, percent, vocabulary", [(1, 70, 40), (4, 85, 3000)])
def test_similarity_join_edges_and_counts_match_brute_force(
    spark, monkeypatch, width, percent, vocabulary
):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 8)
    rows = generate_near_duplicates(width, vocabulary)
    edges, members = brute_force_similarity_join(rows, width, percent)
    assert len(edges) > 50 and any(
        doc_id != representative for doc_id, _, representative, _ in members
    )
    assert run_similarity_join(spark, rows, width, percent) == (edges, members)


def test_similarity_join_counts_exact_duplicates_without_emitting_their_edges(spark):
    texts = [generate_text(0, 60)] * 300 + [generate_text(0, 60) + " more"] * 200
    edges, members = run_similarity_join(spark, list(enumerate(texts)), 5, 80)
    assert edges == [(0, 300)]
    assert members == sort_rows(
        (n, 56, 0, 499) if n < 300 else (n, 57, 300, 499) for n in range(500)
    )


def test_similarity_join_handles_edge_cases_and_empty_input_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    rows = [
        *EDGE_CASE_ROWS,
        (60, generate_text(1, 80)),
        (61, generate_text(3, 80)),
        (62, generate_text(4, 80) + " more"),
        (62, generate_text(4, 79)),
    ]
    assert run_similarity_join(spark, rows, 4, 85) == brute_force_similarity_join(
        rows, 4, 85
    )
    assert run_similarity_join(spark, [], 4, 85) == ([], [])


def test_prefix_length_grows_with_candidates_pruned():
    def get_required_matches(*runs):
        return choose_required_matches(
            np.concatenate([np.full(*run) for run in runs]), JaccardThreshold(80)
        )

    assert get_required_matches((40, 1), (160, 2)) == 1
    assert get_required_matches((200, 30)) > 8
    assert get_required_matches((44, 30), (156, 100_000)) == 4
