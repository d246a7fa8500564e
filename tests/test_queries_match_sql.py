"""Test that every query expressible in plain SQL matches its reference SQL and has a scalable plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from lanewise.queries.catalogue import all_queries, all_statements
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
STATEMENTS = all_statements()

# Matches Cartesian and nested loop joins, single-partition shuffles, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|Exchange SinglePartition|BatchEvalPython"
)


@pytest.fixture(scope="module")
def unsound_steps(spark):
    """Capture unscalable physical plans from intermediate writes and checkpoints."""
    unscalable_plans = []

    def install_spy(patch, target_class, method_name, get_df):
        original = getattr(target_class, method_name)

        def wrapper(self, *args, **kwargs):
            if UNSCALABLE_OPERATOR_PATTERN.search(
                plan := get_physical_plan(get_df(self))
            ):
                unscalable_plans.append(plan)
            return original(self, *args, **kwargs)

        patch.setattr(target_class, method_name, wrapper)

    with pytest.MonkeyPatch.context() as patch:
        install_spy(patch, type(spark.range(0)), "checkpoint", lambda df: df)
        for method_name in "parquet", "text":
            install_spy(patch, DataFrameWriter, method_name, lambda writer: writer._df)
        yield unscalable_plans


@pytest.fixture(scope="module")
def results(request, spark, data_dir, awkward_dir, unsound_steps):
    """Submit the selected queries to a thread pool; running them serially would leave most cores idle."""
    dataset_dirs = {"sample": data_dir, "awkward": awkward_dir}

    def run_query(name, tables):
        result_df = QUERIES[name](spark, dataset_dirs[tables])
        return get_physical_plan(result_df), result_df.toArrow(), dataset_dirs[tables]

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, unsound_steps, name, tables):
    plan, arrow_table, dataset_dir = results[name, tables].result()
    assert assert_matches_sql(arrow_table, STATEMENTS[name], dataset_dir) > 0
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
    assert not unsound_steps, unsound_steps.pop()
