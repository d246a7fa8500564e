import datetime

import pytest
from pyspark.sql import functions as F

from lanewise.functions import naming
from lanewise.functions.numbers import row_hash, is_finite, is_number, snap_to_zero
from lanewise.operators.manifest import decode_records
from lanewise.session import defaults
from tests import awkward, building
from tests.building import INF, NAN


def evaluate(spark, expression, values, schema="value string"):
    df = spark.createDataFrame([(value,) for value in values], schema)
    return [row[0] for row in df.select(expression).collect()]


def test_parse_day_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "29-02-2026",
        "31-04-2026",
        "2-3-2026",
        "2026-03-02",
        "02-03-2026\n",
        " 02-03-2026",
        "01-01-0000",
        None,
    ]
    parsed_dates = evaluate(
        spark, naming.parse_day("value"), ["29-02-2024", *invalid_dates]
    )
    assert parsed_dates == [datetime.date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_is_period_requires_two_valid_hh_mm_times(spark):
    periods = [
        "23:00_00:00",
        "24:00_25:00",
        "9:00_10:00",
        "09:60_10:00",
        "09:00_10:00\n",
    ]
    assert evaluate(spark, naming.is_period("value"), periods) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_parse_iso_time_uses_utc_regardless_of_session_time_zone(spark):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    timestamps = [
        "1970-01-01T00:00:01.5",
        "1970-01-01T00:01:00",
        "1970-01-01",
        "1970-02-30T00:00:00",
    ]
    micros = evaluate(
        non_utc_session, F.unix_micros(naming.parse_iso_time("value")), timestamps
    )
    assert micros == [1_500_000, 60_000_000, None, None]


def test_parse_video_id_splits_on_first_two_underscores(spark):
    parts = F.array(*naming.parse_video_id().values())
    assert evaluate(spark, parts, ["c_d_09:00_10:00", "c"], "video_id string") == [
        ["d", "c", "09:00_10:00"],
        [None, "c", None],
    ]


def test_numeric_predicates_handle_null_nan_and_infinity(spark):
    predicates = F.array(is_number("value"), is_finite("value"))
    results = evaluate(spark, predicates, [None, NAN, -INF, 0.0], "value float")
    assert results == [[False, False], [False, False], [True, False], [True, True]]


def test_snap_to_zero_removes_floating_point_noise(spark):
    assert evaluate(
        spark, snap_to_zero(F.col("value")), [-1e-17, 1e-9, None], "value double"
    ) == [0, 1e-9, None]


def test_row_hashes_match_if_and_only_if_rows_are_equal(spark):
    rows = [
        (0.0, NAN),
        (-0.0, -NAN),
        (None, 1.0),
        (1.0, None),
        (None, None),
        (None, None),
    ]
    hashes = (
        spark.createDataFrame(rows, "a double, b double")
        .select(row_hash("a", "b"))
        .collect()
    )
    assert [hashes.index(value) for value in hashes] == [0, 0, 2, 3, 4, 4]


def test_decode_records_requires_single_complete_json_object(spark):
    payloads = [building.message(), b"{}", *awkward.MALFORMED_MESSAGES]
    records_df = decode_records(
        building.table(spark, "manifest_log", building.log_records(*payloads))
    )
    assert [row.log_offset for row in records_df.filter("decoded").collect()] == [0, 1]


def test_defaults_respect_user_config_and_are_reverted_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with pytest.raises(KeyError), defaults(
        spark, {configured_key: "999", unset_key: "7"}
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "7",
        )
        raise KeyError
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )
