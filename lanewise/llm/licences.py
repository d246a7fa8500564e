"""Licence detection by looking up the digests of canonicalised texts.

Copies of a licence can differ in case, punctuation, line wrapping, list markers, copyright lines and a few
spellings. Once these are normalised, a single hash join against known digests identifies a text, and any
change to the licence terms themselves prevents a match.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.expressions import let, text_or_empty
from lanewise.llm.known_licences import iter_licence_variants
from lanewise.llm.steps import checkpoint_and_free_shuffle
from lanewise.operators.lookups import join_lookup

# Equivalent spellings, based on the SPDX matching guidelines. Stems also cover their derived words.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

_LINE_PREFIX = r"^[^\p{L}\p{N}\n(©]*+"
# A line of the licence body can also start with "copyright", but is then followed by a word like "notice" or by nothing.
_COPYRIGHT_LINE = (
    r"(?:copyright\b(?!\W*?$|\W*+(?:notice|holder|owner|and|or|law|licen|interest|statement))|©|\(c\)\h*+\d).*+"
    r"(?:\W*+all rights reserved)?"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h(?!\d)"


def canonicalise(text: Column) -> Column:
    """Return an array of the canonical full text followed by each canonical line.

    The canonical form keeps only the letters and digits of the licence body, lowercased and with spelling normalised.
    """
    body = F.regexp_replace(
        F.lower(text), f"(?m){_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    alphanumeric = F.regexp_replace(
        F.replace(body, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )
    spellings = {
        variant.replace(" ", ""): canonical.replace(" ", "")
        for variant, canonical in EQUIVALENT_SPELLINGS.items()
    }

    def normalise_spelling(part: Column) -> Column:
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)), spellings.items(), part
        )

    def normalise_parts(parts: Column) -> Column:
        return F.when(
            parts[0].rlike("|".join(spellings)), F.transform(parts, normalise_spelling)
        ).otherwise(parts)

    # Concatenate the lines before normalising spelling so the result does not depend on line wrapping.
    parts = let(
        F.split(alphanumeric, "\n"),
        lambda lines: F.array_prepend(lines, F.concat_ws("", lines)),
    )
    return let(parts, normalise_parts)


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return the licence variants in `known_licences` as (licence, text) rows."""
    return spark.createDataFrame(
        pa.table(list(zip(*iter_licence_variants())), ["licence", "text"])
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Detect licences, returning (doc_id, digest, licence, notices) for each (doc_id, text) row.

    `digest` is the hash of the canonical text. `licence` is null unless the full text matches an entry in
    `catalogue` (licence, text). `notices` is the sorted list of licences matched by complete lines.
    If several licences have the same text, the first by name is used.

    Null and empty texts get the digest of the empty string and match nothing. Duplicate rows and rows
    with a null id are all returned. Empty input produces empty output. Only digests are shuffled.
    """
    entries_df = catalogue.select(
        "licence", canonicalise(F.col("text"))[0].alias("terms")
    ).filter(F.col("terms") != "")
    lookup_df = entries_df.groupBy(F.sha2("terms", 256).alias("part")).agg(
        F.min("licence").alias("licence")
    )

    digests = F.transform(canonicalise(text_or_empty()), lambda part: F.sha2(part, 256))
    hashed_df = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), digests.alias("digests")
    )
    doc_key_cols = ["doc_id", "text_hash", "digest"]
    parts_df = hashed_df.withColumn("digest", F.col("digests")[0]).select(
        *doc_key_cols, F.posexplode_outer("digests").alias("place", "part")
    )

    is_full_text = F.col("place") == 0
    licence = F.col("licence")
    joined_df = join_lookup(
        parts_df, checkpoint_and_free_shuffle(lookup_df, "licences"), ["part"], "doc_id"
    ).filter(is_full_text | licence.isNotNull())
    doc_licences_df = joined_df.groupBy(*doc_key_cols).agg(
        F.count_if(is_full_text).cast("int").alias("rows"),
        F.min(F.when(is_full_text, licence)).alias("licence"),
        F.sort_array(F.collect_set(F.when(~is_full_text, licence))).alias("notices"),
    )
    with_duplicates_df = doc_licences_df.withColumn(
        "row", F.explode(F.array_repeat(F.lit(0), "rows"))
    )
    return with_duplicates_df.select("doc_id", "digest", "licence", "notices")
