import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from lanewise.llm import quality, queries
from lanewise.llm.tables import read_table
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    labels,
    generate_text,
    read_input_rows,
    sort_rows,
    split_words,
)


def compute_expected_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_sample_corpus_metrics_are_exact_and_error_rates_are_low(spark, large_data_dir):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, large_data_dir).collect()
    }
    for doc in read_input_rows(large_data_dir):
        assert verdicts[doc["doc_id"]][1:7] == compute_expected_metrics(doc["text"])
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    passed_base_rules = [
        label
        for label in read_input_rows(large_data_dir, "labels")
        if not verdicts[label["doc_id"]].base_failed
    ]
    confusion_matrix = Counter(
        (label["quality"], verdicts[label["doc_id"]].kept)
        for label in passed_base_rules
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_edge_and_boundary_cases_use_only_base_rules_without_labels(spark):
    half_repeated = (
        f"{generate_text(5, 15)} {generate_text(6, 30)} {generate_text(5, 15)}"
    )
    boundary_texts = [
        generate_text(7, 49),
        generate_text(7, 50),
        half_repeated,
        f"{generate_text(5, 15)} {generate_text(6, 29)} {generate_text(5, 15)}",
    ]
    texts = [
        *boundary_texts,
        "a\n\n \n \na\na\r\na",
        "a a a",
        "a a a a",
        "a b c a b d a b c",
    ]
    rows = [*EDGE_CASE_ROWS, *((100 + i, text) for i, text in enumerate(texts))]
    verdicts_df = quality.evaluate_quality(
        create_documents_df(spark, rows),
        labels(spark, [(None, 1, 0), (50, None, None)]),
    )
    expected = [
        (
            doc_id,
            *compute_expected_metrics(text),
            not compute_expected_metrics(text)[-1],
        )
        for doc_id, text, *_ in rows
    ]
    assert sort_rows(
        verdicts_df.select(
            "doc_id", *quality.METRIC_COLUMNS, "base_failed", "kept"
        ).collect()
    ) == sort_rows(expected)
    assert [compute_expected_metrics(text)[-1] for text in boundary_texts] == [
        True,
        False,
        False,
        True,
    ]


def test_filter_matches_quality_verdicts_without_shuffle(spark, large_data_dir):
    docs_df, labels_df = (
        read_table(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    docs_df = docs_df.filter("n_chars < 1500")
    filtered_df = quality.filter_by_quality(docs_df, labels_df)
    verdicts_df = quality.evaluate_quality(docs_df, labels_df)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and "hashpartitioning" not in get_physical_plan(filtered_df)
    )
    assert (
        get_physical_plan(filtered_df).count("sort_array") == 1
        and verdicts_df.filter("NOT kept AND NOT base_failed").count() > 0
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs_df.join(verdicts_df.filter("kept"), "doc_id", "left_semi").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.evaluate_quality(
            create_documents_df(spark, []), labels(spark, [])
        ).count()
        == 0
    )


def compute_exact_allowed_errors(trials, inverse_risk, significance):
    """Return the maximum errors a binomial test allows at a risk of 1 / `inverse_risk`, using exact arithmetic."""
    limit = significance * inverse_risk**trials
    tail = 0
    term = (inverse_risk - 1) ** trials
    for errors in range(trials + 1):
        tail += term
        if tail > limit:
            return errors - 1
        term = term * (trials - errors) // ((errors + 1) * (inverse_risk - 1))


def test_allowed_errors_match_exact_binomial_distribution(spark):
    trials_df = spark.createDataFrame(
        [(n,) for n in (0, 1, 71, 72, 109, 110, 500, 20_000)], "n long"
    )
    for trials, allowed in trials_df.select(
        "n", quality.allowed_errors(F.col("n"), 0.05, F.lit(0.025))
    ).collect():
        assert allowed == compute_exact_allowed_errors(trials, 20, Fraction(1, 40))


def test_calibration_controls_rejection_rate_across_strata_with_overlapping_classes(
    spark,
):
    # Good documents score uniformly on both rules, so a stratum's true rejection rate follows from its cutoffs.
    rng = random.Random(0)
    rules = {"x": "x", "y": "y"}
    stratum_sizes = {**{f"s{i}": 1200 for i in range(12)}, "small": 60, None: 1200}
    rows = [
        (stratum, i % 2) for stratum, size in stratum_sizes.items() for i in range(size)
    ]
    metric_rows = [
        (
            doc_id,
            stratum,
            doc_id,
            False,
            *(rng.random() ** (1 if is_good else 0.1) for _ in rules),
        )
        for doc_id, (stratum, is_good) in enumerate(rows)
    ]
    schema = "doc_id long, stratum string, text_hash long, base_failed boolean, x double, y double"
    labels_df = labels(
        spark, [(doc_id, is_good, 0) for doc_id, (_, is_good) in enumerate(rows)]
    )
    retention_rates = {}
    for cutoff in quality.calibrate(
        spark.createDataFrame(metric_rows, schema), labels_df, 0.1, 0.9, rules
    ).collect():
        assert (
            cutoff.good_rejected
            <= cutoff.allowed
            == (
                compute_exact_allowed_errors(
                    600, 10, Fraction(1, 10 * len(stratum_sizes))
                )
                - 1
            )
            // 2
        )
        retention_rates[cutoff.stratum] = (
            retention_rates.get(cutoff.stratum, 1) * cutoff.cutoff / quality.LEVELS
        )
    assert retention_rates.keys() == stratum_sizes.keys() - {"small"}
    # At 0.9 confidence, 1 sample in 10 may miss the target in some stratum; fewer than 1 in 200 miss it in two.
    assert sum(rate < 0.9 for rate in retention_rates.values()) <= 1
    assert 0.92 < sum(retention_rates.values()) / len(retention_rates) < 0.95
