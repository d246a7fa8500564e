"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, redaction, mixing, tokenization.

Each stage is a function of (spark, docs, sf_dir) and consumes the full output of the previous stage. All but
the last preserve the input schema and recompute `n_chars` where the text changed.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm import jaccard, mixing, pieces, quality, secret_scan
from lanewise.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from lanewise.llm.tables import read_table, tokenizer_file
from lanewise.sources.storage import released_stashes, materialise_as_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Rows are evaluated independently."""
    return quality.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Rows with a null id
    or no words are not clustered and are retained. Rows that share an id are deduplicated to one.
    """
    doc_id = F.col("doc_id")
    representatives = jaccard.similarity_classes(docs).filter(
        doc_id == F.col("component_id")
    )
    retained_df = docs.select(doc_id, F.struct("*").alias("row")).join(
        representatives, "doc_id", "left_semi"
    )
    row_num = F.row_number().over(
        Window.partitionBy(doc_id).orderBy(
            F.xxhash64("row.text", "row.source", "row.lang")
        )
    )
    return (
        retained_df.withColumn("place", row_num)
        .filter("place = 1")
        .select("row.*")
        .union(docs.filter(doc_id.isNull()))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live credentials with [SECRET], skipping widely copied examples. Preserves all rows and null texts."""
    scan_input = docs.select(
        F.struct("*").alias("document"), "doc_id", "source", "text"
    )
    scanned = secret_scan.scan_secrets(scan_input, repository="doc_id", owner="source")
    redacted = F.col("document").withField("text", F.col("redacted"))
    return _recompute_char_count(scanned.select(redacted.alias("row")).select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate rows so that each source meets its target share of words. Drops rows without words."""
    return _recompute_char_count(
        mixing.apply_mix_plan(
            mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
        )
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every input row, including duplicates, into (doc_id, ids, n_tokens). A null text yields no ids."""
    return pieces.encode(docs, tokenizer_file(PIECE_MODEL)).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the `documents` table. Each materialised result is released once the next one is written."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        with released_stashes(spark):
            return materialise_as_table(
                stage(spark, run_stages(num_stages - 1), sf_dir), name, keep=True
            )

    return run_stages(len(STAGES))
