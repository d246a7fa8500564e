"""Quality rules with cutoffs calibrated to bound the fraction of good documents rejected.

Two base rules are fixed. Every other rule gets a cutoff per stratum from labelled documents, using exact
binomial tests as in Learn then Test (Angelopoulos et al., 2021). Only SQL functions are used.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.expressions import WORD_PATTERN, extract_matches, text_or_empty
from lanewise.llm.steps import null_safe_key, checkpoint_and_free_shuffle
from lanewise.operators.lookups import fits_broadcast, join_lookup

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each rule is a ratio from 0 to 1, where higher means lower quality.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}
# Cutoffs are quantised to this many levels, so that a stratum of any size reduces to a small histogram.
LEVELS = 1000


def compute_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute quality metrics for each document without a shuffle.

    Returns the input `row` as a struct, plus doc_id, stratum, text_hash, n_lines, METRIC_COLUMNS and
    base_failed. `n_dup_lines` counts lines that contain a word and duplicate an earlier line, and
    `n_repeat_words` counts the words in trigrams that occur more than once.
    """
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")
    tokenised_df = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.col(stratum).alias("stratum"),
        F.xxhash64(text).alias("text_hash"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        extract_matches(text, WORD_PATTERN).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    metrics_df = tokenised_df.withColumn(
        "windows", _sorted_trigrams(words)
    ).withColumns({name: count.cast("long") for name, count in counts.items()})
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    return metrics_df.drop("words", "lines", "windows").withColumn(
        "base_failed", base_failed
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    positions = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams)
    trigrams = F.arrays_zip(
        *(F.slice(words, start, n_trigrams) for start in (1, 2, 3)), positions
    )
    return F.sort_array(trigrams)


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_previous(index: Column, field: str) -> Column:
        return F.get(trigrams, index)[field] == F.get(trigrams, index - 1)[field]

    def get_word_positions(index: Column) -> Column:
        return F.array(
            *(
                F.get(trigrams, index - lag)["3"] + offset
                for lag in (0, 1)
                for offset in (0, 1, 2)
            )
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(0), F.size(trigrams)),
        lambda i: equals_previous(i, "2")
        & equals_previous(i, "1")
        & equals_previous(i, "0"),
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, get_word_positions)))
    )


def allowed_errors(trials: Column, risk: float, significance: Column) -> Column:
    """Return the largest k with P[Binomial(trials, risk) <= k] <= significance, or -1. Assumes significance < 0.5."""

    def add_term(acc: Column, k: Column) -> Column:
        tail = acc.tail + F.exp(acc.log_term)
        return F.struct(
            (
                acc.log_term
                + F.log((trials - k) / (k + 1))
                + math.log(risk / (1 - risk))
            ).alias("log_term"),
            tail.alias("tail"),
            F.when(tail <= significance, k).otherwise(acc.allowed).alias("allowed"),
        )

    initial = F.struct(
        (trials * math.log1p(-risk)).alias("log_term"),
        F.lit(0.0).alias("tail"),
        F.lit(-1).cast("long").alias("allowed"),
    )
    return F.aggregate(F.sequence(F.lit(0), F.floor(trials * risk)), initial, add_term)[
        "allowed"
    ]


def _levels(rules: Mapping[str, str]) -> Column:
    levels = [
        F.ceil(LEVELS * F.coalesce(F.expr(ratio_sql), F.lit(0)))
        for ratio_sql in rules.values()
    ]
    return F.map_from_arrays(F.lit(list(rules)), F.array(*levels))


def calibrate(
    metrics_df: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    confidence: float = 0.9,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Return (stratum, rule, cutoff, good, allowed, good_rejected, bad_rejected) rows. Levels above `cutoff` fail.

    With probability `confidence`, across all strata simultaneously, the rules together reject at most a
    fraction `risk` of the good documents that pass the base rules. A Bonferroni correction is applied
    across strata. The rules in a stratum split the error budget from the binomial test, minus one per
    additional rule, as in Wald's tolerance regions (1943). Among the cutoffs within budget, each rule uses
    the one that best separates the labels, midway between the adjacent labelled levels.

    No cutoff is produced for a stratum with too few good labels or a rule that catches no bad documents.
    Duplicate texts count once, and null labels are ignored.
    """
    valid_labels_df = labels.select(
        "doc_id", (F.col("quality") == 1).alias("is_good")
    ).dropna()
    holdout_df = metrics_df.filter(~F.col("base_failed")).join(
        valid_labels_df, "doc_id"
    )
    deduplicated_df = holdout_df.dropDuplicates(["stratum", "text_hash", "is_good"])
    levels_df = deduplicated_df.select(
        "stratum", "is_good", F.explode(_levels(rules)).alias("rule", "level")
    )
    histogram_df = levels_df.groupBy("stratum", "rule", "level").agg(
        F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("bad")
    )
    histogram_df = checkpoint_and_free_shuffle(histogram_df, "levels")
    n_strata = (
        histogram_df.filter(F.col("good") > 0).select("stratum").distinct().count()
    )

    good_counts_df = histogram_df.groupBy("stratum").agg(
        (F.sum("good") / len(rules)).cast("long").alias("good")
    )
    max_errors = allowed_errors(
        F.col("good"), risk, F.lit((1 - confidence) / max(n_strata, 1))
    )
    budgets_df = good_counts_df.select(
        null_safe_key("stratum").alias("key"),
        "good",
        (F.floor((max_errors + 1) / len(rules)) - 1).alias("allowed"),
    )

    rule_window = Window.partitionBy("stratum", "rule")
    descending_window = rule_window.orderBy(F.desc("level"))
    candidates_df = histogram_df.select(
        null_safe_key("stratum").alias("key"),
        "stratum",
        "rule",
        F.floor((F.col("level") + F.lead("level").over(descending_window)) / 2).alias(
            "cutoff"
        ),
        F.sum("good").over(descending_window).alias("good_rejected"),
        F.sum("bad").over(descending_window).alias("bad_rejected"),
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    eligible_df = candidates_df.join(budgets_df, "key").filter(
        F.col("cutoff").isNotNull()
        & (F.col("good_rejected") <= F.col("allowed"))
        & (gain > 0)
    )
    ranked_df = eligible_df.withColumn(
        "place", F.row_number().over(rule_window.orderBy(gain.desc(), F.desc("cutoff")))
    )
    return ranked_df.filter(F.col("place") == 1).drop("key", "place")


def apply_cutoffs(
    metrics_df: DataFrame, cutoffs_df: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add a `kept` flag and the names of any `failed_rules` to each row of `metrics_df`."""
    lookup_df = cutoffs_df.groupBy(null_safe_key("stratum").alias("key")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    joined_df = join_lookup(
        metrics_df.withColumn("key", null_safe_key("stratum")),
        checkpoint_and_free_shuffle(lookup_df, "cutoffs"),
        ["key"],
        "doc_id",
    )
    failed_rules = F.map_keys(
        F.map_filter(
            _levels(rules),
            lambda rule, level: level > F.try_element_at("cutoffs", rule),
        )
    )
    is_kept = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return joined_df.select(
        *metrics_df.columns, is_kept.alias("kept"), failed_rules.alias("failed_rules")
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Compute metrics once for (doc_id, text, stratum), calibrate on (doc_id, quality) labels, and evaluate each row.

    Null and empty texts have no words and fail the base rules. Null is treated as its own stratum. Rows
    with a null id have no label but are still evaluated, as is every duplicate row. A level equal to its
    cutoff passes. Without labels only the base rules apply, and empty input gives empty output.
    """
    metrics_df = checkpoint_and_free_shuffle(
        compute_metrics(docs, stratum).drop("row"), "measures"
    )
    return apply_cutoffs(metrics_df, calibrate(metrics_df, labels, risk, confidence))


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, with all their columns, without shuffling any text.

    Cutoffs are calibrated first, using only the labelled rows if their ids are small enough to broadcast.
    """
    labelled_ids_df = labels.select("doc_id")
    holdout_df = (
        docs.join(F.broadcast(labelled_ids_df), "doc_id", "left_semi")
        if fits_broadcast(labelled_ids_df)
        else docs
    )
    cutoffs_df = calibrate(
        checkpoint_and_free_shuffle(
            compute_metrics(holdout_df, stratum).drop("row"), "measures"
        ),
        labels,
    )
    # Avoid a filter: it would be pushed down below the metrics and recompute a text's trigrams for every word.
    return apply_cutoffs(compute_metrics(docs, stratum), cutoffs_df).select(
        F.inline(F.when(F.col("kept"), F.array("row")))
    )
