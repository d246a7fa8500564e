"""Extract outcomes and metrics from the step logs of nightly runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.conventions import DETECTOR_BATCH_SIZE
from lanewise.functions.naming import format_day, parse_iso_day
from lanewise.operators.checks import next_step

ATTEMPT_KEY = ["run_id", "step", "attempt"]

# Log patterns: stderr keywords that indicate a failure, the presence step's row count,
# and the timing line for one detector batch.
FAILURE_KEYWORDS = ("ERROR", "Exception")
ROW_COUNT_PATTERN = r"(?<!\d)(\d++)\s++(?i:lignes)"
BATCH_LINE_PATTERN = (
    r"\Abatch frame=\d+ detect_s=(\d+\.\d+) decode_s=(\d+\.\d+) rss_mb=(\d+\.\d+)\z"
)


def failure_cause() -> Column:
    """Return an attempt's failure cause (lost, return_code or error_text), or null if it succeeded."""
    return_code = F.col("return_code")
    has_error_text = F.col("stderr").rlike("|".join(FAILURE_KEYWORDS))
    return (
        F.when(return_code.isNull(), "lost")
        .when(return_code != 0, "return_code")
        .when(has_error_text, "error_text")
    )


def step_outcomes(logs: DataFrame) -> DataFrame:
    """Return attempt counts and the final status (success, recovered or failed) per run and step."""
    attempts = logs.select(
        *ATTEMPT_KEY, "ds", failure_cause().alias("cause")
    ).distinct()
    failed_attempt = F.when(F.col("cause").isNotNull(), F.col("attempt"))
    status = (
        F.when(F.max(failed_attempt) == F.max("attempt"), "failed")
        .when(F.count("cause") > 0, "recovered")
        .otherwise("success")
    )
    return attempts.groupBy("run_id", "step").agg(
        F.max_by("ds", "attempt").alias("ds"),
        F.count("*").alias("attempts"),
        F.count("cause").alias("failed_attempts"),
        status.alias("status"),
        F.max_by("cause", failed_attempt).alias("cause"),
    )


def gate_decisions(logs: DataFrame) -> DataFrame:
    """Return the row count reported by each run's latest presence attempt, and the resulting next step."""
    matches = {
        stream: F.nullif(F.regexp_extract(stream, ROW_COUNT_PATTERN, 1), F.lit(""))
        for stream in ("stdout", "stderr")
    }
    failed = failure_cause().isNotNull()
    matched_streams = (
        F.when(match.isNotNull(), stream) for stream, match in matches.items()
    )
    source = F.coalesce(F.when(failed, "failed"), *matched_streams, F.lit("none"))
    row_count = F.when(
        ~failed, F.coalesce(*matches.values(), F.lit("0")).try_cast("long")
    )
    date = format_day(parse_iso_day("ds"))
    attempt_result = F.struct(
        date.alias("date"), row_count.alias("row_count"), source.alias("source")
    )
    return (
        logs.filter(F.col("step") == "presence")
        .select("run_id", "attempt", attempt_result.alias("reading"))
        .groupBy("run_id")
        .agg(F.max_by("reading", "attempt").alias("reading"))
        .select(
            "run_id",
            "reading.*",
            next_step(F.col("reading.row_count")).alias("next_step"),
        )
    )


def detector_timing(logs: DataFrame) -> DataFrame:
    """Compute the detector's batch durations, throughput and peak memory per run date.

    The exact 95th percentile is computed from counts per duration, so no task holds all of a day's batches.
    """
    detect_s, decode_s, rss_mb = (
        F.regexp_extract("line", BATCH_LINE_PATTERN, group).cast("double")
        for group in (1, 2, 3)
    )
    duration_histogram = (
        logs.filter(F.col("step") == "preprocess")
        .select(*ATTEMPT_KEY, "ds", "stderr")
        .distinct()
        .select("ds", F.explode(F.split("stderr", "\n")).alias("line"))
        .filter(F.col("line").rlike(BATCH_LINE_PATTERN))
        .groupBy("ds", detect_s.alias("detect_s"))
        .agg(
            F.count("*").alias("batches"),
            F.sum(decode_s).alias("decode_sum"),
            F.max(rss_mb).alias("rss_mb"),
        )
    )
    date_window = Window.partitionBy("ds")
    reaches_p95 = (
        F.sum("batches").over(date_window.orderBy("detect_s")) * 100
        >= F.sum("batches").over(date_window) * 95
    )
    batch_count = F.sum("batches")
    detect_sum = F.sum(F.col("detect_s") * F.col("batches"))
    decode_sum = F.sum("decode_sum")
    return (
        duration_histogram.withColumn("covers_95", reaches_p95)
        .groupBy("ds")
        .agg(
            batch_count.alias("batch_count"),
            (detect_sum / batch_count).alias("mean_detect_s"),
            (decode_sum / batch_count).alias("mean_decode_s"),
            F.min(F.when(F.col("covers_95"), F.col("detect_s"))).alias("p95_detect_s"),
            F.max("rss_mb").alias("max_rss_mb"),
            F.try_divide(
                batch_count * DETECTOR_BATCH_SIZE, detect_sum + decode_sum
            ).alias("frames_per_second"),
        )
    )
