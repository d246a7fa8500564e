"""Predefined queries on the corpus tables, each a function of (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import (
    jaccard,
    licences,
    mixing,
    personal_data,
    pieces,
    quality,
    search,
    secret_scan,
    spans,
    token_files,
    toxicity,
)
from lanewise.llm.tables import read_table, tokenizer_file
from lanewise.sources.storage import new_temp_path

SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"
END_ID = 2
TOXICITY_THRESHOLD = 0.7

# DuckDB equivalent of `nearest_embeddings`, assuming all vectors have the same length.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS levels
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.levels, other.levels)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's credentials and count the live ones, using doc_id as repository and source as owner."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    secrets = F.col("secrets")
    return secret_scan.scan_secrets(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *(
            spans.count_kind(secrets, kind).alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        F.sha2(
            spans.format_spans(secrets, secret_scan.BASE_KINDS, kind_first=False), 256
        ).alias("base_sha256"),
        spans.format_spans(secrets, list(secret_scan.PATTERNS), kind_first=False).alias(
            "spans"
        ),
        F.size(F.filter(secrets, lambda secret: secret.verdict == "live"))
        .cast("long")
        .alias("n_live"),
        F.size(F.filter(secrets, lambda secret: secret.verdict == "example"))
        .cast("long")
        .alias("n_examples"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules calibrated for its language."""
    evaluated_df = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return evaluated_df.select(
        "doc_id", *quality.METRIC_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the personal data in each document and the terms that could reveal it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    findings = F.col("findings")
    kinds = list(personal_data.PATTERNS)
    return personal_data.sanitise(docs).select(
        "doc_id",
        *(spans.count_kind(findings, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.format_spans(findings, kinds, kind_first=True), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(findings, [*kinds, "term"], kind_first=True).alias("spans"),
        spans.count_kind(findings, "term").alias("n_terms"),
        F.sha2(F.coalesce("sanitised", F.lit("")), 256).alias("sanitised_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words a corpus-sized mix takes from each document, with source weights cycling 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan_df = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan_df.select("row.doc_id", "size", "source_size", "target", "taken")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return jaccard.similarity_classes(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    return pieces.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scores_df = toxicity.train(docs, labels.filter(~is_held_out)).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_temp_path(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_file(BYTE_PAIR_MODEL),
        END_ID,
    )
    stored_df = token_files.read_documents(spark, output_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, its full-text licence match, if any, and its licence notices."""
    return licences.scan_licences(
        read_table(spark, data_dir, "documents"), licences.built_in_catalogue(spark)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"))
    return search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
