"""Compute subtotals at multiple named grouping levels in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate with one grouping set per level. `level` distinguishes subtotal nulls from nulls in the data."""
    group_cols = list(
        dict.fromkeys(name for level_cols in levels.values() for name in level_cols)
    )

    def grouping_id(level_cols: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(group_cols))
            if name not in level_cols
        )

    level = F.coalesce(
        *(
            F.when(F.grouping_id() == grouping_id(level_cols), name)
            for name, level_cols in levels.items()
        )
    )
    totals = df.groupingSets(list(levels.values()), *group_cols).agg(
        level.alias("level"), *aggregates
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))
