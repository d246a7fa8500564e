"""Test validation checks, retries and restarts for the nightly run and the backfill."""

import datetime
from pathlib import Path

import pytest

from lanewise.errors import DataError
from lanewise.operators.history import get_latest_rows
from lanewise.plans import backfill, intake, summaries
from lanewise.plans.box_sources import tracker_box_source
from lanewise.plans.journal import Journal
from lanewise.plans.nightly import NightlyRun
from lanewise.sources.listings import list_stored_files
from tests import building
from tests.building import (
    DATE,
    DAY,
    make_detection,
    make_raw_box,
    make_raw_frame,
    recording,
    store_detections,
)
from tests.comparing import assert_same_rows, list_data_files, collect_rows
from tests.failures import stopping_at

BAD_DAY = datetime.date(2026, 3, 3)
BAD_DATE = "03-03-2026"
LAST_DAY = datetime.date(2026, 3, 4)
LAST_DATE = "04-03-2026"
FIRST_BACKFILL_RUN_ID = f"backfill-{DAY}-{LAST_DAY}.1"


@pytest.fixture
def nightly(spark, lake, cameras, classes):
    """Return a NightlyRun factory that defaults to one valid day and one that fails validation (unknown class)."""
    class_ids = {DATE: 0.0, BAD_DATE: 99.0, LAST_DATE: 0.0}
    frames = [
        make_raw_frame(0, make_raw_box(class_id=class_id), date=date)
        for date, class_id in class_ids.items()
    ]
    source = tracker_box_source(
        building.table(spark, "tracker_frames", frames), classes
    )

    def make_run(day=None, dates=(DATE, BAD_DATE)):
        recordings_df = building.table(
            spark, "recordings", [recording(date=date) for date in dates]
        )
        return NightlyRun(lake, recordings_df, cameras, source, day)

    return make_run


def get_step_statuses(journal) -> list[tuple]:
    return collect_rows(journal.entries().orderBy("recorded_at"), "step", "status")[1:]


def list_report_dates(lake) -> list[str]:
    return sorted(
        report_dir.name.removeprefix("date=")
        for report_dir in Path(lake.root).glob("reports/date=*")
    )


def test_run_interrupted_twice_completes_each_step_exactly_once(lake, nightly):
    with stopping_at(intake, "announce", after=True):
        nightly(DAY).run()
    with stopping_at(summaries, "append_summary", after=True):
        nightly(DAY).run()
    run = nightly(DAY)
    assert collect_rows(run.run(), "date", "vehicle_count") == [(DATE, 1)]
    assert [
        table.read().count() for table in (lake.log, lake.detections, lake.summary)
    ] == [1, 1, 1]
    assert list_report_dates(lake) == [DATE]
    expected_steps = [
        "announce",
        "preprocess",
        "presence",
        "validate",
        "quality",
        "aggregate",
    ]
    assert get_step_statuses(run.journal) == [
        (step, "success") for step in expected_steps
    ]


def test_day_failing_validation_is_summarised_without_report(lake, nightly):
    run = nightly()
    assert_same_rows(
        run.run().select("date", "class_name"), [(DATE, "car"), (BAD_DATE, None)]
    )
    assert list_report_dates(lake) == [DATE]
    assert [
        step for step, status in get_step_statuses(run.journal) if status == "failed"
    ] == ["checks"]


def test_all_dates_run_processes_only_new_day_and_restarts_without_duplicates(
    lake, nightly
):
    nightly(dates=[DATE]).run()
    files_before = list_data_files(lake.detections.path)
    with stopping_at(summaries, "append_summary", after=True):
        nightly(dates=[DATE, LAST_DATE]).run()
    assert collect_rows(nightly(dates=[DATE, LAST_DATE]).run(), "date") == [
        (LAST_DATE,)
    ]
    assert nightly(dates=[DATE, LAST_DATE]).run(stop_on_failed_check=True).isEmpty()
    assert sorted(collect_rows(lake.summary.read(), "date")) == [(DATE,), (LAST_DATE,)]
    assert set(files_before) < set(list_data_files(lake.detections.path))


def test_schema_mismatch_is_reported_without_blocking_other_days(spark, lake, nightly):
    store_detections(lake, [make_detection(camera="camera2", date=BAD_DATE)])
    corrupt_file = building.add_corrupt_file(
        list_data_files(lake.detections.path)[0].parent, "double"
    )
    with pytest.raises(DataError, match=f"stay open: {BAD_DATE}"):
        nightly().run()
    validation_df = spark.read.parquet(lake.findings("validation")).select(
        "date", "failed_check"
    )
    assert_same_rows(validation_df, [(DATE, None), (BAD_DATE, "schema")])
    assert (list_report_dates(lake), collect_rows(lake.summary.read(), "date")) == (
        [DATE],
        [(DATE,)],
    )

    corrupt_file.unlink()
    next_run_df = nightly(dates=[DATE, BAD_DATE, LAST_DATE]).run()
    assert sorted(collect_rows(next_run_df, "date")) == [(BAD_DATE,)] * 2 + [
        (LAST_DATE,)
    ]


def test_stop_on_failed_check_prevents_summary_write(lake, nightly):
    with pytest.raises(DataError, match=BAD_DATE):
        nightly(BAD_DAY).run(stop_on_failed_check=True)
    assert lake.summary.read().isEmpty()


def test_empty_day_skips_validation_and_report(nightly):
    run = nightly(LAST_DAY)
    assert run.run().isEmpty()
    assert {
        ("validate", "skipped"),
        ("quality", "skipped"),
        ("aggregate", "success"),
    } <= set(get_step_statuses(run.journal))


def test_failed_step_is_retried_once(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    divisors = iter([0, 1])
    journal.run("flaky", lambda: 1 / next(divisors))
    with pytest.raises(ZeroDivisionError):
        journal.run("broken", lambda: 1 / 0)
    assert get_step_statuses(journal) == [
        ("flaky", "failed"),
        ("flaky", "success"),
        ("broken", "failed"),
        ("broken", "failed"),
    ]


def run_backfill(lake, cameras, run_id=None):
    inputs = lake.detections.read(), list_stored_files(lake.detections), cameras
    return backfill.backfill(lake, *inputs, DAY, LAST_DAY, run_id=run_id)


def test_restarted_backfill_avoids_duplicates_and_skips_completed_days(lake, cameras):
    store_detections(
        lake, [make_detection(), make_detection(date=BAD_DATE, track_id=None)]
    )
    with stopping_at(backfill, "append_summary", after=True):
        run_backfill(lake, cameras)
    expected = [
        (DATE, "partial", "passed", True, 1),
        (BAD_DATE, "partial", "failed", False, 1),
        (LAST_DATE, "no_data", "skipped", False, 0),
    ]
    assert_same_rows(run_backfill(lake, cameras).outcomes, expected)
    files_before = list_data_files(lake.root)
    assert_same_rows(
        run_backfill(lake, cameras, FIRST_BACKFILL_RUN_ID).outcomes, expected
    )
    assert list_data_files(lake.root) == files_before
    assert (list_report_dates(lake), lake.summary.read().count()) == ([DATE], 2)


def test_later_backfill_supersedes_earlier_results(lake, cameras):
    for vehicle_count in 1, 3:
        store_detections(
            lake,
            [
                make_detection(track_id=float(track_id))
                for track_id in range(vehicle_count)
            ],
        )
        run_backfill(lake, cameras)
    assert collect_rows(get_latest_rows(lake.summary.read()), "vehicle_count") == [(3,)]


@pytest.mark.parametrize("damage", ["uint32", "no footer"])
def test_failed_day_is_reported_and_stays_pending_until_fixed(
    spark, lake, cameras, damage
):
    store_detections(lake, [make_detection(), make_detection(date=BAD_DATE)])
    corrupt_file = building.add_corrupt_file(
        list_data_files(lake.detections.path)[-1].parent, damage
    )
    unaffected_rows = [
        (DATE, "partial", "passed", True, 1),
        (LAST_DATE, "no_data", "skipped", False, 0),
    ]
    outcomes_df, pending_dates = run_backfill(lake, cameras)
    assert_same_rows(
        outcomes_df, [*unaffected_rows, (BAD_DATE, "partial", "failed", False, 0)]
    )
    assert pending_dates == [BAD_DATE]
    assert get_step_statuses(
        Journal(spark, lake.path("runs", FIRST_BACKFILL_RUN_ID, "steps"))
    ) == [(BAD_DATE, "failed")]

    corrupt_file.unlink()
    outcomes_df, pending_dates = run_backfill(lake, cameras)
    assert_same_rows(
        outcomes_df, [*unaffected_rows, (BAD_DATE, "partial", "passed", True, 1)]
    )
    assert (pending_dates, lake.summary.read().count()) == ([], 2)
