"""Maintenance jobs that compact, deduplicate and quarantine stored detections."""

import datetime
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import PARTITION_KEY, PERIODS
from lanewise.functions.naming import format_folder_date
from lanewise.operators.checks import count_partition_rows, with_quarantine_reason
from lanewise.operators.keys import null_safe_join
from lanewise.operators.sequences import BLOCK_SIZE, block_index
from lanewise.session import limit_task_bytes, spread, ensure_min_shuffle_partitions
from lanewise.sources.lake import Lake
from lanewise.sources.storage import (
    materialise,
    released_stashes,
    save,
    materialise_as_table,
)
from lanewise.sources.tables import detection_table

ROWS_PER_FILE = 5_000_000

# A row takes about 300 bytes in memory, many times its size on disk, and each task both hashes and sorts it.
ROWS_PER_TASK = 50_000
BYTES_PER_TASK = 8 * 2**20

# Sentinel section for rows with a null frame_id, which sort first in a file.
MIN_FRAME_ID = -(2**31)


def compact(
    lake: Lake, detections: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write detections to compacted_detections without exact duplicates; return per-partition statistics.

    Each partition is written as one file, or split across tasks if it exceeds `rows_per_file` rows.
    Existing partitions are replaced only after all rows are staged, so an interruption loses no data,
    even when `detections` is the compacted table itself.

    The task count scales with the row count. If the table has `takes_sections` set, a partition too large
    for one task is sorted in parallel in one-minute sections, which are then streamed into its file.
    """
    target = detection_table(lake.spark, lake.path("compacted_detections"))
    is_in_place = bool(target.folders()) and set(detections.inputFiles()) == set(
        target.read().inputFiles()
    )
    if target.finish_revision() and is_in_place:
        detections = target.read()
    stats_before = materialise(
        count_partition_rows(detections).withColumnRenamed("row_count", "rows_before")
    )
    total_rows, max_partition_rows = (
        stats_before.agg(F.sum("rows_before"), F.max("rows_before")).fillna(0).first()
    )
    task_count = math.ceil(total_rows / ROWS_PER_TASK)

    def with_large_partition_counts(df: DataFrame, threshold: int) -> DataFrame:
        large_partitions = materialise_as_table(
            stats_before.filter(F.col("rows_before") > threshold), "large"
        )
        return null_safe_join(df, large_partitions, PARTITION_KEY, "left")

    def repartition_for_write(df: DataFrame) -> DataFrame:
        bucket_count = F.coalesce(
            F.ceil(F.col("rows_before") / rows_per_file), F.lit(1)
        )
        return spread(
            with_large_partition_counts(df, rows_per_file),
            *PARTITION_KEY,
            F.pmod(block_index("frame_id"), bucket_count),
        )

    def deduplicate_by_section(df: DataFrame) -> DataFrame:
        """Repartition by section and deduplicate. Duplicates share a section, so one shuffle serves both."""
        block_start = F.coalesce(
            block_index("frame_id") * BLOCK_SIZE, F.lit(MIN_FRAME_ID)
        )
        section = F.when(F.col("rows_before").isNotNull(), block_start).alias("section")
        sectioned = with_large_partition_counts(
            df, min(ROWS_PER_TASK, rows_per_file)
        ).select(*df.columns, section)
        with ensure_min_shuffle_partitions(lake.spark, task_count):
            return spread(sectioned, *PARTITION_KEY, "section").distinct()

    writer = replace(
        target.fed_from(detections),
        deal=repartition_for_write,
        rows_per_file=rows_per_file,
    )
    with released_stashes(lake.spark), limit_task_bytes(lake.spark, BYTES_PER_TASK):
        if target.takes_sections:
            # Only duplicates can push a one-minute block past the file limit; drop them first to avoid a skewed task.
            is_skewed = (
                max_partition_rows > ROWS_PER_FILE
                and _max_block_row_count(detections) > ROWS_PER_FILE
            )
            writer.create_from_sections(
                deduplicate_by_section(
                    detections.distinct() if is_skewed else detections
                )
            )
        else:
            with ensure_min_shuffle_partitions(lake.spark, task_count):
                if target.folders():
                    writer.revise(detections.distinct)
                else:
                    writer.replace_partitions(detections.distinct())

    stats_after = (
        target.scan("frame_id")
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count("*").alias("rows_after"),
            F.min("frame_id").alias("first_frame"),
            F.max("frame_id").alias("last_frame"),
            F.count_distinct("file").alias("file_count"),
        )
    )
    return null_safe_join(stats_before, stats_after, PARTITION_KEY)


def _max_block_row_count(detections: DataFrame) -> int:
    return (
        detections.groupBy(*PARTITION_KEY, block_index("frame_id"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def compact_day(lake: Lake, day: datetime.date) -> None:
    """Compact one day of the detection table in place. If interrupted, rerun to complete it."""
    lake.detections.revise(
        lambda: lake.detections.read_one(format_folder_date(day)).distinct()
    )


def quarantine(
    lake: Lake,
    detections: DataFrame,
    cameras: DataFrame,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Write valid rows to clean_detections and quarantine invalid rows with a reason.

    Both outputs are overwritten, and the quarantined rows are returned. Evaluating the rules twice
    is cheaper than materialising the intermediate result.
    """
    validated = with_quarantine_reason(detections, cameras, periods)
    clean_table = detection_table(lake.spark, lake.path("clean_detections")).fed_from(
        detections
    )
    clean_table.overwrite(validated.filter(F.col("reason").isNull()))
    return save(
        validated.filter(F.col("reason").isNotNull()),
        lake.path("quarantine", "detections"),
    )
