import operator
from itertools import accumulate

from pyspark.sql import functions as F

from lanewise.llm import spans, steps
from lanewise.llm.expressions import prefix_scan


def test_prefix_sums_span_range_partitions_and_reset_per_group(spark):
    df = spark.range(200).select(
        "id", (F.col("id") % 10 == 0).alias("rare"), (F.col("id") % 7).alias("size")
    )
    for row in steps.with_sum_before(df, "size", ["id"], ["rare"]).collect():
        assert row.sum_before == sum(
            n % 7 for n in range(row.id) if (n % 10 == 0) == row.rare
        )


def test_prefix_scan_matches_accumulate_across_array_lengths(spark):
    arrays_df = spark.createDataFrame(
        [(list(range(3, 3 + length)),) for length in range(35)], "values array<int>"
    )
    for values, sums in arrays_df.select(
        "values", prefix_scan(F.col("values"), operator.add)
    ).collect():
        assert sums == list(accumulate(values))


def test_overlapping_spans_are_replaced_once_and_use_code_point_offsets(spark):
    text = F.lit("\ufeff\U0001f600 abcd \ufeffbc!")
    matches = F.sort_array(
        F.concat(
            spans.find_spans(text, "x", "abc"), spans.find_spans(text, "y", "bcd?")
        )
    )
    result_columns = (
        spans.format_spans(matches, "xy", False),
        spans.replace(text, matches, lambda s: s.kind),
        spans.mask_spans(text, matches),
    )
    assert tuple(spark.range(1).select(*result_columns).first()) == (
        "x:3:6,y:4:7,y:9:11",
        "\ufeff\U0001f600 x \ufeffy!",
        "\ufeff\U0001f600      \ufeff  !",
    )
