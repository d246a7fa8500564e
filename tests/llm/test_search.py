import math
import random

import duckdb
import pytest

from lanewise.llm import queries, search
from tests.llm.corpora import sort_rows


def create_quantised_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return search.quantise(
        df.selectExpr("*", "'extra' AS levels", "'extra' AS block", "'extra' AS score")
    )


def brute_force_top_k(rows, k):
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    expected = []
    for query_id, query in quantised.items():
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in quantised.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(expected)


def test_sample_nearest_neighbours_match_reference_sql(spark, large_data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{large_data_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    neighbours_df = queries.nearest_embeddings(spark, large_data_dir)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sort_rows(neighbours_df.collect()) == sort_rows(
        connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    )


@pytest.mark.parametrize(
    "values",
    [[-1 / 512, 0.0, 1 / 256], [-(2.0**21), -0.75, 3.5, 2.0**21]],
    ids=["ties", "large"],
)
def test_top_k_matches_brute_force_with_ties_negatives_and_mixed_dimensions(
    spark, values
):
    rng = random.Random(0)
    rows = [
        (vec_id, rng.choices(values, k=rng.randrange(8)))
        for vec_id in rng.sample(range(-500, 500), 300)
    ]
    neighbours_df = search.top_k(
        create_quantised_vectors_df(spark, rows),
        create_quantised_vectors_df(spark, rows),
        5,
        rows_per_block=70,
    )
    assert sort_rows(neighbours_df.collect()) == brute_force_top_k(rows, 5)


def test_top_k_excludes_invalid_vectors_and_handles_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5, -1.0]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = create_quantised_vectors_df(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (2, [0.25, 9.0])]
    )
    assert sort_rows(
        search.top_k(vectors_df, vectors_df, 5).collect()
    ) == brute_force_top_k(valid_rows, 5)


def test_top_k_accepts_large_components_and_clamps_scores_to_long_range(spark):
    vectors_df = create_quantised_vectors_df(
        spark, [(1, [2.0**40]), (2, [1.0]), (3, [-3e38])]
    )
    actual = search.top_k(vectors_df.filter("vec_id = 2"), vectors_df, 5).collect()
    assert sort_rows(actual) == [(2, 1, 1, 2**56), (2, 2, 3, -search.MAX_SCORE)]


def test_top_k_returns_no_rows_without_queries_or_other_candidates(spark):
    single_row_df = create_quantised_vectors_df(spark, [(1, [1.0])])
    empty_df = create_quantised_vectors_df(spark, [])
    assert [
        search.top_k(*inputs, 5).count()
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]
