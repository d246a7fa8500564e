"""File-level checks on the detection table: schema drift and small files."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import PARTITION_KEY
from lanewise.schemas import DETECTION_FILE, FILE_FIELDS

TARGET_FILE_BYTES = 128 * 2**20


def _expected_fields() -> Column:
    fields = [
        {"name": field.name, "type": field.dataType.simpleString(), "nullable": True}
        for field in DETECTION_FILE
    ]
    return F.from_json(F.lit(json.dumps(fields)), FILE_FIELDS)


def has_schema_drift() -> Column:
    """Return true for a file that is unreadable or whose columns do not exactly match DETECTION_FILE."""
    return ~F.col("fields").eqNullSafe(_expected_fields())


def schema_differences(files: DataFrame) -> DataFrame:
    """Compare file footers with DETECTION_FILE and return one row per file, column and mismatch type."""
    expected_fields = _expected_fields()
    actual_fields = F.col("fields")
    column_name = F.col("column_name")

    def find_field(fields: Column) -> Column:
        position = F.array_position(fields["name"], column_name).cast("int")
        return F.get(fields, position - 1).withField("position", position)

    expected = F.col("expected")
    actual = F.col("actual")
    # Maps each problem to its condition and the field attribute to report as expected and actual.
    checks = {
        "unreadable": (column_name.isNull(), "type"),
        "missing": (expected.isNotNull() & actual.isNull(), "type"),
        "extra": (expected.isNull() & actual.isNotNull(), "type"),
        "type": (expected["type"] != actual["type"], "type"),
        "nullability": (expected["nullable"] != actual["nullable"], "nullable"),
        "position": (expected["position"] != actual["position"], "position"),
    }
    mismatches = [
        F.when(
            condition,
            F.struct(
                F.lit(problem).alias("problem"),
                expected[attribute].cast("string").alias("expected"),
                actual[attribute].cast("string").alias("actual"),
            ),
        )
        for problem, (condition, attribute) in checks.items()
    ]
    return (
        files.filter(has_schema_drift())
        .withColumn(
            "column_name",
            F.explode_outer(
                F.array_union(expected_fields["name"], actual_fields["name"])
            ),
        )
        .withColumns(
            {
                "expected": find_field(expected_fields),
                "actual": find_field(actual_fields),
            }
        )
        .select(
            "path", column_name, "date", F.inline(F.array_compact(F.array(*mismatches)))
        )
        .select("path", column_name, "problem", "date", "expected", "actual")
    )


def fragmented_partitions(
    files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Find compaction candidates: partitions with more files than their total size requires.

    `drifted_files` flags files that a rewrite with the declared schema would not read in full.
    """
    files_needed = F.greatest(F.ceil(F.sum("size_bytes") / target_bytes), F.lit(1))
    partitions = files.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        files_needed.alias("files_needed"),
        F.count_if(has_schema_drift()).alias("drifted_files"),
    )
    return partitions.filter(F.col("file_count") > F.col("files_needed"))
