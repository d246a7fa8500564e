"""Exact Jaccard similarity join on word shingles using adaptive prefix filtering (Wang, Li and Feng, 2012).

With shingles ordered rarest first, two similar sets share k of their first size - overlap + k shingles.
Candidate pairs are those that pass this filter for k = 1. Each document picks its own k by estimated
cost (see `prefixes`), and a pair's full sets are fetched only if it passes for the smaller k.

A group of n near-duplicates has n * n links, but n are enough to connect it. `similarity_classes` therefore
first compares each document with a single hub, then checks only pairs that are still in different components.
`similarity_join` returns the links themselves, using one representative per distinct set.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.prefixes import build_profiles
from lanewise.llm.shingles import JaccardThreshold
from lanewise.llm.steps import checkpoint_and_free_shuffle
from lanewise.operators.components import roots_of
from lanewise.operators.lookups import join_lookup
from lanewise.sources.storage import released_stashes

# To limit join skew, frequent tokens are salted into tiles of roughly this many documents.
TILE_DOCUMENTS = 256
MAX_TILES = 4096
# Hub rounds repeat until at most this many pairs remain per prefix token, or a round fails to halve the pair count.
PAIRS_PER_TOKEN = 64


class SimilarityJoin(NamedTuple):
    """Links (a, b) between representatives, and members (doc_id, n_shingles, representative, n_links)."""

    links: DataFrame
    members: DataFrame


def _build_postings(sets_df: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per token of the minimal prefix, with its 1-based `position` and its `tile` out of `tiles`."""
    exploded_df = sets_df.select(
        "*", F.posexplode(F.arrays_zip("tokens", "frequencies")).alias("index", "entry")
    )
    num_tiles = F.least(
        F.ceil(F.col("entry.frequencies") / TILE_DOCUMENTS), F.lit(MAX_TILES)
    )
    return exploded_df.select(
        "doc_id",
        "component",
        "size",
        "commonness",
        F.col("entry.tokens").alias("token"),
        (F.col("unshared") + F.col("index") + 1).alias("position"),
        num_tiles.alias("tiles"),
        F.pmod(F.xxhash64("doc_id"), num_tiles).alias("tile"),
    ).filter(
        100 * (F.col("size") - F.col("position") + 1)
        >= threshold.percent * F.col("size")
    )


def _replicate_across_tiles(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    ).drop("tiles")


def _max_missing_shingles(side: str, threshold: JaccardThreshold) -> Column:
    """Return how many shingles of `side` (`a` or `b`) the other side can lack and still meet the threshold."""
    min_overlap = F.ceil(
        threshold.percent
        * (F.col("a.size") + F.col("b.size"))
        / (100 + threshold.percent)
    )
    return F.col(f"{side}.size") - min_overlap


def _join_postings(
    probes_df: DataFrame, postings_df: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Join probes `a` to postings `b` by token, keeping cross-component matches that pass the positional filter."""
    joined_df = (
        _replicate_across_tiles(probes_df)
        .alias("a")
        .join(postings_df.alias("b"), ["token", "tile"])
    )
    in_prefix_a, in_prefix_b = (
        F.col(f"{side}.position") <= _max_missing_shingles(side, threshold) + 1
        for side in "ab"
    )
    return joined_df.filter(
        (F.col("a.component") != F.col("b.component")) & in_prefix_a & in_prefix_b
    )


def _hub_candidates(
    eligible_df: DataFrame,
    postings_df: DataFrame,
    threshold: JaccardThreshold,
    score: Column,
) -> DataFrame:
    """Pick one hub per token by `score`, and return pairs (a, b, tile) of each document `b` and its best matching hub."""
    scored_df = eligible_df.withColumn("merit", F.struct(score, "doc_id"))
    hubs_df = (
        scored_df.groupBy("token")
        .agg(F.max_by(F.struct("*"), "merit").alias("hub"))
        .select("hub.*")
    )
    matches_by_doc = _join_postings(hubs_df, postings_df, threshold).groupBy(
        F.col("b.doc_id").alias("b")
    )
    return matches_by_doc.agg(
        F.max_by("a.doc_id", "merit").alias("a"), F.max("tile").alias("tile")
    )


def _all_candidates(postings_df: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return all cross-component candidate pairs (a, b, tile). For each token, at least one side is an `outsider`."""
    id_cols = "a.doc_id", "b.doc_id"
    matches_df = _join_postings(
        postings_df.filter("outsider"), postings_df, threshold
    ).filter("NOT b.outsider OR a.doc_id < b.doc_id")
    return matches_df.groupBy(
        F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b")
    ).agg(F.max("tile").alias("tile"))


def _cross_component_postings(
    sets_df: DataFrame, roots_df: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return postings for tokens that span components. `outsider` flags rows outside the token's largest component."""
    labelled_df = sets_df.join(
        roots_df, sets_df.doc_id == roots_df.node, "left"
    ).withColumn("component", F.coalesce("root", "doc_id"))
    postings_df = _build_postings(labelled_df, threshold)
    component_counts_df = postings_df.groupBy("token", "tiles", "component").agg(
        F.count("*").alias("members")
    )
    token_stats_df = component_counts_df.groupBy("token", "tiles").agg(
        F.max(F.struct("members", "component")).alias("largest"),
        F.sum("members").alias("holders"),
    )
    shared_tokens_df = _replicate_across_tiles(
        token_stats_df.filter(F.col("largest.members") < F.col("holders"))
    )
    is_outside_largest = F.col("component") != F.col("largest.component")
    return (
        postings_df.join(shared_tokens_df, ["token", "tile"])
        .withColumn("outsider", is_outside_largest)
        .drop("largest")
    )


def _join_pair_values(
    pairs: DataFrame, lookup_df: DataFrame, value: Column
) -> DataFrame:
    """Add each side's `value` as `of_a` and `of_b`. A hub's value is replicated once per tile of its paired documents."""
    a_values_df, b_values_df = (
        lookup_df.select(F.col("doc_id").alias(side), value.alias(f"of_{side}"))
        for side in "ab"
    )
    return pairs.join(b_values_df, "b").join(
        pairs.select("a", "tile").distinct().join(a_values_df, "a"), ["a", "tile"]
    )


def _filter_by_prefix_matches(
    pairs: DataFrame, sets_df: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Keep pairs whose prefix overlap is at least the smaller of each side's prefix length minus its allowed misses."""
    prefix = F.struct("doc_id", "size", "unshared", "tokens")
    prefixes_df = _join_pair_values(pairs, sets_df, prefix).selectExpr(
        "of_a AS a", "of_b AS b", "tile"
    )
    min_matches = F.least(
        *(
            F.col(f"{side}.unshared")
            + F.size(f"{side}.tokens")
            - _max_missing_shingles(side, threshold)
            for side in "ab"
        )
    )
    has_enough_matches = (
        F.size(F.array_intersect("a.tokens", "b.tokens")) >= min_matches
    )
    return prefixes_df.filter(has_enough_matches).selectExpr(
        "a.doc_id AS a", "b.doc_id AS b", "tile"
    )


def _verified(
    pairs: DataFrame, profiled: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the pairs (a, b, tile) whose full shingle sets meet the similarity threshold."""

    def filter_similar_pairs(batches):
        for batch in batches:
            set_pairs = zip(batch["of_a"], batch["of_b"])
            is_similar = [
                threshold.links(
                    *(np.frombuffer(side.as_buffer(), np.uint64) for side in pair)
                )
                for pair in set_pairs
            ]
            yield batch.select(["a", "b", "tile"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    return _join_pair_values(pairs, profiled, F.col("shingles")).mapInArrow(
        filter_similar_pairs, "a long, b long, tile long"
    )


def _filter_joinable_profiles(profiled: DataFrame) -> DataFrame:
    """Keep profiles that have a shingle set. Blocks are already deduplicated, so each has at most one per digest."""
    return profiled.filter(F.col("digest").isNotNull() & F.col("copy_of").isNull())


def _find_components(profiled: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return (node, root) for documents linked, directly or transitively, to a document with a smaller id."""
    joinable_df = _filter_joinable_profiles(profiled)
    prefixes_df = joinable_df.drop("shingles").withColumn(
        "copy_of", F.min("doc_id").over(Window.partitionBy("digest"))
    )
    prefixes_df = checkpoint_and_free_shuffle(prefixes_df, "prefixes")
    sets_df = prefixes_df.filter(F.col("doc_id") == F.col("copy_of"))
    duplicate_links_df = prefixes_df.select("doc_id", "copy_of").union(
        profiled.select("doc_id", "copy_of").dropna()
    )

    def merge_components(
        known_links_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        filtered_df = checkpoint_and_free_shuffle(
            _filter_by_prefix_matches(candidates_df, sets_df, threshold), "candidates"
        )
        verified_df = _verified(filtered_df, joinable_df, threshold).drop("tile")
        return roots_of(
            checkpoint_and_free_shuffle(
                known_links_df.toDF("a", "b").union(verified_df), "links"
            )
        )

    postings_df = _build_postings(
        sets_df.withColumn("component", F.col("doc_id")), threshold
    )
    roots_df = merge_components(
        duplicate_links_df,
        _hub_candidates(postings_df, postings_df, threshold, F.col("commonness")),
    )
    previous_pair_count = math.inf
    for iteration in count():
        cross_component_df = checkpoint_and_free_shuffle(
            _cross_component_postings(sets_df, roots_df, threshold), "contested"
        )
        posting_count, pair_count = cross_component_df.agg(
            F.count("*"), F.sum(F.when(F.col("outsider"), F.col("holders") * 1.0))
        ).first()
        if not posting_count:
            return roots_df
        if (
            pair_count <= PAIRS_PER_TOKEN * posting_count
            or pair_count > previous_pair_count / 2
        ):
            return merge_components(
                roots_df, _all_candidates(cross_component_df, threshold)
            )
        random_score = F.xxhash64("doc_id", F.lit(iteration))
        roots_df = merge_components(
            roots_df,
            _hub_candidates(
                cross_component_df.filter("outsider"),
                cross_component_df,
                threshold,
                random_score,
            ),
        )
        previous_pair_count = pair_count


def _validate_threshold(width: int, percent: int) -> JaccardThreshold:
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            "Shingles need a width of at least 1 and a similarity from 1 to 100 percent."
        )
    return JaccardThreshold(percent)


def similarity_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Cluster similar documents, returning (doc_id, n_shingles, component_id) for each (doc_id, text) row.

    `component_id` is the smallest id in the connected component. Two documents are linked if their sets
    of `width`-word shingles have a Jaccard similarity of at least `percent`. Shingles are compared by
    64-bit hash, and nothing is sampled or capped.

    Null texts and texts without words have no shingles and no links. A row with a null id has no links
    and a null component. Rows with the same id are all returned in the same component. Empty input
    produces empty output.
    """
    threshold = _validate_threshold(width, percent)
    with released_stashes(docs.sparkSession):
        profiled = checkpoint_and_free_shuffle(
            build_profiles(docs, width, threshold), "profiles"
        )
        roots_df = _find_components(profiled, threshold)
        classes_df = profiled.join(
            roots_df, profiled.doc_id == roots_df.node, "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "doc_id").alias("component_id"),
        )
        return checkpoint_and_free_shuffle(classes_df, "classes", keep=True)


def _deduplicate_sets(profiled: DataFrame) -> DataFrame:
    """Return one profile per digest, with its `representative` and `copies`.

    `doc_id` is replaced with a surrogate key because the same id may have more than one text.
    """
    profiles_by_digest = profiled.filter(F.col("digest").isNotNull()).groupBy("digest")
    groups_df = profiles_by_digest.agg(
        F.min("doc_id").alias("representative"), F.count("*").alias("copies")
    )
    sets_df = (
        _filter_joinable_profiles(profiled)
        .dropDuplicates(["digest"])
        .join(groups_df, "digest")
    )
    return checkpoint_and_free_shuffle(
        sets_df.withColumn("doc_id", F.monotonically_increasing_id()), "sets"
    )


def _find_all_links(sets_df: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return all links between deduplicated sets, with each side's (digest, representative, copies) in `of_a` and `of_b`."""
    postings_df = _build_postings(
        sets_df.withColumn("component", F.col("doc_id")), threshold
    ).withColumn("outsider", F.lit(True))
    candidates_df = checkpoint_and_free_shuffle(
        _filter_by_prefix_matches(
            _all_candidates(postings_df, threshold), sets_df, threshold
        ),
        "candidates",
    )
    verified_df = checkpoint_and_free_shuffle(
        _verified(candidates_df, sets_df, threshold), "verified"
    )
    links_df = _join_pair_values(
        verified_df, sets_df, F.struct("digest", "representative", "copies")
    )
    return checkpoint_and_free_shuffle(links_df.select("of_a", "of_b"), "ends")


def _build_members(
    profiled: DataFrame, sets_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Build the members table. `n_links` counts the other documents with the same set plus all those with a linked set."""
    directed_links = (
        F.struct(f"of_{src}.digest", f"of_{dst}.copies") for src, dst in ("ab", "ba")
    )
    neighbour_counts_df = (
        links_df.select(F.inline(F.array(*directed_links)))
        .groupBy("digest")
        .agg(F.sum("copies").alias("partners"))
    )
    n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    groups_df = sets_df.join(neighbour_counts_df, "digest", "left").select(
        "digest", "representative", n_links.alias("n_links")
    )
    return join_lookup(
        profiled.select("doc_id", "size", "digest"),
        checkpoint_and_free_shuffle(groups_df, "groups"),
        ["digest"],
        "doc_id",
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("representative", "doc_id").alias("representative"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def similarity_join(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> SimilarityJoin:
    """Return all links underlying `similarity_classes`, with duplicate shingle sets collapsed.

    Rows with identical sets share a `representative`, their smallest id. `links` has one row per linked
    pair of distinct sets, with a <= b. `members` has one row per input (doc_id, text) row, where `n_links`
    counts the other rows it is linked to, including duplicates. Cost grows with the number of links, so
    prefer `similarity_classes` when only the clusters are needed.

    Null texts and texts without words are their own representatives and have no links. A row with a null
    id has no links and a null representative. Repeated rows count as duplicates, and an id with several
    texts may represent each of them. Empty input produces empty output.
    """
    threshold = _validate_threshold(width, percent)
    with released_stashes(docs.sparkSession):
        profiled = checkpoint_and_free_shuffle(
            build_profiles(docs, width, threshold), "profiles"
        )
        sets_df = _deduplicate_sets(profiled)
        links_df = _find_all_links(sets_df, threshold)
        id_cols = "of_a.representative", "of_b.representative"
        return SimilarityJoin(
            checkpoint_and_free_shuffle(
                links_df.select(
                    F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b")
                ),
                "links",
                keep=True,
            ),
            checkpoint_and_free_shuffle(
                _build_members(profiled, sets_df, links_df), "members", keep=True
            ),
        )
