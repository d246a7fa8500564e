"""Access to the corpus tables, stored as NAME.parquet in a data directory, and to tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder` (default: $TOKENIZER_DIR). Only the driver needs the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
