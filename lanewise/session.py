"""Spark session configuration and parallelism helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Matches Spark's default ratio of maxPartitionBytes to openCostInBytes.
SMALL_FILES_PER_TASK = 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Resource sizing, storage access and the master are left to the deployment."""
    builder = SparkSession.builder.appName("lanewise").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings that the user has not set explicitly."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def limit_task_bytes(
    spark: SparkSession, target_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily target `target_bytes` of file or shuffle input per task, keeping any lower existing settings."""
    limits = {
        "spark.sql.files.maxPartitionBytes": target_bytes,
        "spark.sql.files.openCostInBytes": target_bytes // SMALL_FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": target_bytes,
    }
    return _override_settings(
        spark,
        {
            name: limit
            for name, limit in limits.items()
            if _parse_bytes(spark.conf.get(name)) > limit
        },
    )


def ensure_min_shuffle_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to at least `min_partitions`."""
    name = "spark.sql.shuffle.partitions"
    return _override_settings(
        spark,
        {name: min_partitions} if int(spark.conf.get(name)) < min_partitions else {},
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilise the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to `task_count` partitions. AQE would otherwise coalesce by size, ignoring compute cost."""
    return df.repartition(task_count(df.sparkSession), *keys)
