"""Readers for the input tables in a data directory, each stored as NAME.parquet (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from lanewise import schemas

INPUT_SCHEMAS = {
    "cameras": schemas.CAMERAS,
    "object_classes": schemas.OBJECT_CLASSES,
    "recordings": schemas.RECORDINGS,
    "manifest_log": schemas.LOG_RECORDS,
    "video_clips": schemas.VIDEO_CLIPS,
    "tracker_frames": schemas.TRACKER_FRAMES,
    "nested_frames": schemas.NESTED_FRAMES,
    "detections": schemas.DETECTIONS,
    "stored_files": schemas.STORED_FILES,
    "summary_history": schemas.SUMMARY,
    "step_logs": schemas.STEP_LOGS,
}

# Maximum input size per micro-batch, which also bounds the input of any single task.
BYTES_PER_BATCH = 16 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the requested order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, including files added later."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file stream source rejects a plain path to a single file, but a glob works for files and directories.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
