import pytest
from pyspark.sql import functions as F

from lanewise.operators import lookups
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("limit", [0, lookups.BROADCAST_BYTES])
def test_salted_and_broadcast_joins_return_same_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", limit)
    skewed_df = spark.range(90).select(
        "id",
        F.when(F.col("id") < 60, 0).when(F.col("id") < 89, F.col("id")).alias("key"),
    )
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (61, "rare"), (999, "unused")], "key long, name string"
    )
    joined_df = lookups.join_lookup(skewed_df, lookup_df, ["key"], "id")
    assert ("_salt" in get_physical_plan(joined_df)) == (limit == 0)
    expected = [
        (row_id, "hot" if row_id < 60 else {61: "rare"}.get(row_id))
        for row_id in range(90)
    ]
    assert_same_rows(joined_df.select("id", "name"), expected)
