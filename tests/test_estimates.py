"""Compare estimates with exact results on edge-case rows and on groups that exceed the sketch capacity."""

import math

import pytest
from pyspark.sql import functions as F

from lanewise.conventions import PERIODS, SUMMARY_KEY, TRACK_KEY
from lanewise.functions.numbers import is_number
from lanewise.operators.summary import SKETCH_BITS, VEHICLE_LEVELS, estimate_traffic
from lanewise.queries import summaries
from lanewise.sources.datasets import read_table
from tests import building
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("busy")
    frame_id = F.col("frame_id")
    df = building.table(
        spark,
        "detections",
        [building.make_detection(), building.make_detection(date="03-03-2026")],
    )
    df = df.withColumn(
        "frame_id", F.explode(F.sequence(F.lit(0), F.lit(12 * 2**SKETCH_BITS)))
    )
    derived_columns = {
        "track_id": F.floor(frame_id / 3).cast("float"),
        "x_velocity": F.sqrt(frame_id),
        "class_name": (frame_id % 2).cast("string"),
    }
    df.withColumns(derived_columns).write.parquet(f"{output_dir}/detections.parquet")
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir", "busy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(
    estimated: list[tuple], exact: list[tuple], key_size: int
) -> None:
    """Assert that box counts match exactly and estimates are within 5%. Rows are (*key, box_count, *estimates)."""
    exact_by_key = {row[:key_size]: row[key_size:] for row in exact}
    assert len(estimated) == len(exact_by_key)
    for row in estimated:
        box_count, *distinct_counts = exact_by_key[row[:key_size]]
        assert row[key_size] == box_count
        assert list(row[key_size + 1 :]) == pytest.approx(distinct_counts, rel=0.05)


def test_approx_traffic_summary_is_close_to_exact_counts(spark, folder):
    grouped = (
        read_table(spark, folder, "detections")
        .filter(F.col("period").isin(*PERIODS))
        .groupBy(*SUMMARY_KEY)
    )
    exact_df = grouped.agg(
        F.count("*"), F.count_distinct("track_id"), F.count_distinct("frame_id")
    )
    estimated_df = summaries.approx_traffic_summary(spark, folder).drop(
        "density_estimate"
    )
    assert_estimates_close(
        collect_rows(estimated_df), collect_rows(exact_df), len(SUMMARY_KEY)
    )


def test_approx_vehicle_rollup_is_close_to_exact_counts(spark, folder):
    tracked_df = read_table(spark, folder, "detections").filter(is_number("track_id"))
    exact = [
        (level, *map(row.asDict().get, ["camera", "date", "class_name"]), *row[-2:])
        for level, group_columns in VEHICLE_LEVELS.items()
        for row in tracked_df.groupBy(*group_columns)
        .agg(F.count("*"), F.count_distinct(*TRACK_KEY))
        .collect()
    ]
    assert_estimates_close(
        collect_rows(summaries.approx_vehicle_rollup(spark, folder)), exact, 4
    )


def test_speed_percentile_rank_error_is_within_one_percent(spark, folder):
    sql = """
        SELECT camera, class_name, list_sort(list(sqrt(x_velocity ** 2 + y_velocity ** 2))) FROM detections
        WHERE NOT isnan(track_id) AND isfinite(x_velocity) AND isfinite(y_velocity) GROUP BY ALL
    """
    speeds_by_group = {
        (camera, class_name): speeds
        for camera, class_name, speeds in collect_rows(run_sql(sql, folder))
    }
    for camera, class_name, count, *estimates in collect_rows(
        summaries.approx_speed_percentiles(spark, folder)
    ):
        speeds = speeds_by_group.pop((camera, class_name))
        assert count == len(speeds)
        for quantile, estimate in zip((0.5, 0.85, 0.95), estimates):
            low = max(int((quantile - 0.01) * count) - 1, 0)
            high = min(math.ceil((quantile + 0.01) * count), count - 1)
            assert speeds[low] - 1e-9 <= estimate <= speeds[high] + 1e-9
    assert not speeds_by_group


def test_estimates_are_unaffected_by_duplicates_and_repartitioning(spark, busy_dir):
    df = read_table(spark, busy_dir, "detections")
    expected_df, actual_df = (
        estimate_traffic(input_df).drop("box_count")
        for input_df in (df, df.union(df).repartition(7))
    )
    assert_same_rows(actual_df, expected_df)
