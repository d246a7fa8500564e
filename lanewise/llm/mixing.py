"""Mix sources according to target weights, with exact word counts.

Each document gets a deterministic pseudo-random sampling key. Cumulative word counts in key order then
determine the cutoff where a source's budget is exhausted. There is only one cutoff row per source, so
applying the cutoffs does not shuffle any text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.expressions import (
    SPACE_PATTERN,
    WORD_PATTERN,
    extract_matches,
    text_or_empty,
)
from lanewise.llm.steps import (
    null_safe_key,
    checkpoint_and_free_shuffle,
    with_sum_before,
)
from lanewise.operators.lookups import join_lookup
from lanewise.sources.storage import released_stashes


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning `weights` round-robin to sources in code point order, nulls last."""
    sources_df = (
        docs.select("source")
        .distinct()
        .select("source", null_safe_key("source").alias("key"), F.lit(1).alias("one"))
    )
    weight_index = (F.col("sum_before") % len(weights)).cast("int")
    return with_sum_before(sources_df, "one", ["key"]).select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def _with_sampling_keys(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        F.struct("*").alias("row"),
        null_safe_key("source").alias("source_key"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )


def _with_targets(sources_df: DataFrame, fraction: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    weight = F.col("weight")
    max_words = max_epochs * F.col("source_size")
    budget = fraction * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = 0.0
    while True:
        is_capped = max_words < weight * words_per_weight
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, max_words)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", F.least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _compute_cutoffs(
    keyed_df: DataFrame, weights_df: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, target, number of full `epochs`, and the cutoff key and word count of its partial epoch."""
    key_sizes_df = keyed_df.groupBy("source_key", "key").agg(
        F.sum("size").alias("size"), F.count("*").alias("repeats")
    )
    key_sizes_df = checkpoint_and_free_shuffle(key_sizes_df, "sizes")
    source_weights_df = weights_df.groupBy(
        null_safe_key("source").alias("source_key")
    ).agg(F.max("weight").alias("weight"))
    sources_df = (
        key_sizes_df.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights_df, "source_key", "left")
    )
    sources_df = checkpoint_and_free_shuffle(
        sources_df.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        ),
        "sources",
    )
    budgets_df = _with_targets(sources_df, fraction, max_epochs).withColumn(
        "budget", F.round("target").cast("long")
    )
    budgets_df = budgets_df.withColumn(
        "epochs", F.expr("budget div greatest(source_size, 1)")
    )
    remainders_df = budgets_df.select(
        "source_key",
        (F.col("budget") - F.col("epochs") * F.col("source_size")).alias("rest"),
    )

    cumulative_df = join_lookup(
        with_sum_before(key_sizes_df, "size", ["key"], ["source_key"]),
        remainders_df,
        ["source_key"],
        "key",
    )
    boundary_df = cumulative_df.withColumn(
        "left", F.col("rest") - F.col("sum_before")
    ).filter("0 <= left AND left < size")
    cutoffs_df = boundary_df.select(
        "source_key",
        F.col("key").alias("cut_key"),
        F.expr("left div repeats").alias("cut_words"),
    )
    return budgets_df.select("source_key", "source_size", "target", "epochs").join(
        cutoffs_df, "source_key", "left"
    )


def plan_mix(
    docs: DataFrame,
    weights_df: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with (row, size, source_size, target, taken) for each (doc_id, text, source) row.

    `row` is the input row as a struct, and sizes are word counts. The total budget is `fraction` times the
    corpus word count, allocated by `weights_df` (source, weight), with each source capped at `max_epochs`
    epochs. `taken` is the number of words sampled from the row across all epochs; per source, it sums to
    the rounded target.

    Null and empty texts have size 0 and contribute nothing. A null source is treated as its own source,
    and sources without a weight are not sampled. Rows with the same id, text and source share a key and
    are sampled identically; at the cutoff, they split the remaining budget evenly, rounded down.
    Empty input produces empty output, and results are deterministic.
    """
    keyed_df = _with_sampling_keys(docs, seed)
    with released_stashes(docs.sparkSession):
        cutoffs_df = checkpoint_and_free_shuffle(
            _compute_cutoffs(keyed_df, weights_df, fraction, max_epochs),
            "cuts",
            keep=True,
        )
    key, size = F.col("key"), F.col("size")
    partial_epoch_words = (
        F.when(key < F.col("cut_key"), size)
        .when(key == F.col("cut_key"), F.col("cut_words"))
        .otherwise(0)
    )
    sampled_words = F.col("epochs") * size + partial_epoch_words
    plan_df = join_lookup(keyed_df, cutoffs_df, ["source_key"], "key")
    return plan_df.select(
        "row", size, "source_size", "target", sampled_words.alias("taken")
    )


def _first_words(text: Column, num_words: Column) -> Column:
    return F.concat_ws(
        "",
        F.slice(
            extract_matches(text, rf"\G{SPACE_PATTERN}*+{WORD_PATTERN}"),
            1,
            num_words.cast("int"),
        ),
    )


def apply_mix_plan(plan_df: DataFrame) -> DataFrame:
    """Return each row of a `plan_mix` result once per epoch that samples it, truncating cutoff rows at a word boundary."""
    size, text = F.col("size"), F.col("row.text")
    exploded_df = plan_df.filter(F.col("taken") > 0).withColumn(
        "left", F.explode(F.sequence("taken", F.lit(1), -size))
    )
    sampled_text = F.when(
        F.col("left") < size, _first_words(text, F.col("left"))
    ).otherwise(text)
    return exploded_df.select(
        F.col("row").withField("text", sampled_text).alias("row")
    ).select("row.*")
