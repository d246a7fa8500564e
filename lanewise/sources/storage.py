"""Utilities for Hadoop file system paths and for intermediate results in the cluster's shared folder."""

import logging
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

OBJECT_STORES = ("s3", "s3a", "gs", "oss", "wasb", "wasbs")

# Temporary table paths registered with each active `released_stashes` scope, innermost first.
_active_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "open_blocks", default=()
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of `path`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with its scheme, so that all executors resolve it to the same location."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for `path`, or None if it is remote, a symlink or a mount point.

    Symlinks and mount points are excluded because renaming a sibling folder into them may fail.
    """
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return (
        local_path
        if scheme == "file"
        and not (os.path.islink(local_path) or os.path.ismount(local_path))
        else None
    )


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a uniquely named staging folder next to `path`, and delete whatever remains of it on exit."""
    staging_path = f"{qualify_path(spark, path)}.draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    file_system.mkdirs(hadoop_path)
    try:
        yield staging_path
    finally:
        file_system.delete(hadoop_path, True)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def write_file_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Write a small file to a folder atomically, without running a Spark job."""
    file_system, temp_path = _resolve_hadoop_path(spark, f"{folder}/_{name}")
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, f"{folder}/_{name}", f"{folder}/{name}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, raising OSError if the target exists or the rename fails."""
    file_system, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Cannot rename {path} to {new_path}")


def renames_atomically(spark: SparkSession, path: str) -> bool:
    """Return whether renames at `path` are atomic. Object stores rename a folder by copying every file in it."""
    return qualify_path(spark, path).partition(":")[0] not in OBJECT_STORES


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="lanewise-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/lanewise/{name}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, so that the result survives executor loss.

    This also lets Spark split a skewed key in a later join, which it cannot do while one side of the
    join still ends in an aggregate on that key.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else empty_dataframe(spark, schema)
    )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path` as Parquet, overwriting any existing table, and read them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_as_table(rows: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Like `materialise`, but write a temporary Parquet table so that join planning has accurate size statistics.

    A small result is then broadcast without first shuffling the other side. A large result that Python
    generated from a small input is not underestimated, as it would be after a checkpoint.

    The table is deleted when the innermost `released_stashes` scope exits, or its parent scope if `keep` is set.
    """
    path = new_temp_path(rows.sparkSession, name)
    if scopes := _active_scopes.get()[1 if keep else 0 :]:
        scopes[0].append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def released_stashes(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the temporary tables that `materialise_as_table` registered with this scope."""
    temp_paths: list[str] = []
    token = _active_scopes.set((temp_paths, *_active_scopes.get()))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        for path in temp_paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def save_and_warn(rows: DataFrame, path: str, description: str) -> DataFrame:
    """Save rows that need manual review, and log a warning if there are any."""
    saved = save(rows, path)
    if count := saved.count():
        log.warning("%d %s; see %s", count, description, path)
    return saved
