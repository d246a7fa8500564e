"""Monitoring queries over the nightly run logs."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import run_logs
from lanewise.sources.datasets import read_table


def step_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each step of each run succeeded, recovered on retry or failed, with the reason."""
    return run_logs.step_outcomes(read_table(spark, data_dir, "step_logs"))


def gate_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count logged by each run's presence check and whether validation should run."""
    return run_logs.gate_decisions(read_table(spark, data_dir, "step_logs"))


def detector_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detector's batch times, throughput and peak memory per run date."""
    return run_logs.detector_timing(read_table(spark, data_dir, "step_logs"))
