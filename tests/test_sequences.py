"""Test that splitting a sequence into blocks does not affect results."""

import random

import pytest

from lanewise.operators import classes, events, motion, smoothing, tracks
from lanewise.operators.components import connected_components
from lanewise.operators.sequences import (
    with_row_number,
    with_previous,
    with_previous_within,
    with_run_start,
)
from lanewise.queries.catalogue import all_statements
from lanewise.sources.datasets import read_table
from tests import brute_force, building
from tests.awkward import MAX_FRAME_ID
from tests.comparing import assert_matches_sql, assert_same_rows

BLOCK_SIZES = [1, 7, 1000]
POSITIONS = {
    "dense": list(range(60)),
    "sparse": [0, 6, 7, 8, 30, 31, 500],
    "single": [13],
}


@pytest.fixture(scope="module")
def rows(spark):
    values = [
        (key, pos, pos * 10 if pos % 3 else None)
        for key, positions in POSITIONS.items()
        for pos in positions
    ]
    return spark.createDataFrame(
        random.Random(1).sample(values, len(values)), "key string, at int, value int"
    )


def get_expected_predecessors():
    return [
        (key, pos, prev_pos)
        for key, positions in POSITIONS.items()
        for prev_pos, pos in zip([None, *positions], positions)
    ]


@pytest.mark.parametrize("block", BLOCK_SIZES)
def test_previous_row_is_found_across_any_gap(rows, block):
    lagged_df = with_previous(rows, ["key"], "at", ["value"], block=block).select(
        "key", "at", "previous.value"
    )
    expected = [
        (key, pos, prev_pos * 10 if prev_pos and prev_pos % 3 else None)
        for key, pos, prev_pos in get_expected_predecessors()
    ]
    assert_same_rows(lagged_df, expected)


@pytest.mark.parametrize("block", BLOCK_SIZES)
def test_previous_row_is_found_within_lookback_range(rows, block):
    lagged_df = with_previous_within(
        rows, ["key"], "at", reach=6, block=block
    ).selectExpr("key", "at", "previous.at AS before")
    assert_same_rows(
        lagged_df,
        [
            row
            for row in get_expected_predecessors()
            if row[2] is not None and row[1] - row[2] <= 6
        ],
    )


@pytest.mark.parametrize("block", BLOCK_SIZES)
def test_rows_are_numbered_without_gaps(rows, block):
    numbered_df = with_row_number(rows, ["key"], "at", "number", block=block).drop(
        "value"
    )
    assert_same_rows(
        numbered_df,
        [
            (key, pos, n)
            for key, positions in POSITIONS.items()
            for n, pos in enumerate(positions, 1)
        ],
    )


@pytest.mark.parametrize("block", BLOCK_SIZES)
def test_overlapping_intervals_merge_into_runs(spark, block):
    rng = random.Random(2)
    intervals = sorted(
        (start, start + rng.choice([0, 0, 0, 1, 40]))
        for start in rng.choices(range(900), k=90)
    )
    expected, run_start, run_end = [], None, None
    for start, end in intervals:
        if run_end is None or start - run_end > 2:
            run_start, run_end = start, end
        run_end = max(run_end, end)
        expected.append(("key", start, end, run_start))
    intervals_df = spark.createDataFrame(
        [row[:3] for row in expected], "key string, first int, last int"
    )
    assert_same_rows(
        with_run_start(intervals_df, ["key"], "first", "last", max_gap=2, block=block),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("class_switches", classes.class_switches),
        ("crowding_episodes", events.crowding_episodes),
        ("line_crossings", events.line_crossings),
        ("motion_audit", motion.audit_motion),
        ("smooth_tracks", smoothing.smooth_positions),
        ("stopped_vehicles", events.stops),
        ("track_summaries", tracks.summarise_tracks),
    ],
)
def test_track_operators_match_reference_sql_with_small_blocks(
    spark, awkward_dir, name, operator
):
    result_df = operator(read_table(spark, awkward_dir, "detections"), block=4)
    assert_matches_sql(result_df, all_statements()[name], awkward_dir)


def test_minute_flow_fills_longest_possible_gap(spark):
    endpoints_df = building.table(
        spark,
        "detections",
        [building.make_detection(0), building.make_detection(MAX_FRAME_ID)],
    )
    agg_exprs = (
        "count(*)",
        "max(minute)",
        "sum(active_tracks)",
        "sum(new_last_5)",
        "min(total_tracks)",
    )
    last_minute = MAX_FRAME_ID // 1800
    assert_same_rows(
        events.minute_flow(endpoints_df).selectExpr(*agg_exprs),
        [(last_minute + 1, last_minute, 2, 5, 1)],
    )


@pytest.mark.parametrize(
    "links_per_task", [10, 10_000], ids=["by joins", "in one step"]
)
def test_connected_components_handles_long_chains(spark, links_per_task):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges_by_video = {
        "chain": list(zip(chain, chain[1:])),
        "tangle": [(rng.randrange(80), rng.randrange(80)) for _ in range(60)],
        "small": [(5, 3), (3, 5), (9, 9), (2**60 + 1, 2**60)],
    }
    edge_rows = [
        (video_id, *edge)
        for video_id, edges in edges_by_video.items()
        for edge in edges
    ]
    roots_df = connected_components(
        spark.createDataFrame(edge_rows, "video_id string, a long, b long"),
        links_per_task,
    )
    expected = [
        (video_id, node, min(component))
        for video_id, edges in edges_by_video.items()
        for component in brute_force.groups(edges)
        for node in component - {min(component)}
    ]
    assert_same_rows(roots_df, expected)
