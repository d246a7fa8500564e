from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise.conventions import PARTITION_KEY
from lanewise.errors import NoDataError, ValidationError
from lanewise.plans import checks
from lanewise.session import defaults
from tests import building
from tests.building import DATE, DAY, NAN, TEN, make_detection, store_detections
from tests.comparing import list_data_files


def write_parquet_file(lake, rows, without=()):
    partition_dir = Path(
        lake.detections.path, f"date={DATE}", "camera=camera1", "period=09%3A00_10%3A00"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    table = building.arrow_table("detections", rows).drop_columns(
        [*PARTITION_KEY, *without]
    )
    pq.write_table(table, partition_dir / "part-by-hand.parquet")


def read_report_text(lake, date=DATE):
    return "".join(
        file.read_text()
        for file in list_data_files(lake.path("reports", f"date={date}"))
    )


@pytest.mark.parametrize(
    "job", [checks.check_day_presence, checks.validate_day, checks.write_day_report]
)
def test_missing_date_partition_raises(lake, cameras, job):
    with pytest.raises(NoDataError, match="No folder"):
        job(lake, cameras, DAY)


@pytest.mark.parametrize(
    ("job", "error"),
    [
        (checks.check_day_presence, NoDataError),
        (checks.validate_day, ValidationError),
        (checks.write_day_report, NoDataError),
    ],
)
def test_empty_date_partition_raises(lake, cameras, job, error):
    write_parquet_file(lake, [])
    with pytest.raises(error, match="(?i)no rows"):
        job(lake, cameras, DAY)


def test_partial_day_warns_and_proceeds_to_validation(spark, lake, cameras, caplog):
    store_detections(lake, [make_detection()])
    presence = checks.check_day_presence(lake, cameras, DAY)
    assert (presence.status, presence.absent_count, presence.missing_periods) == (
        "partial",
        1,
        [TEN],
    )
    assert spark.read.parquet(lake.findings("absent_cameras", DAY)).collect() == [
        (DATE, "camera2")
    ]
    assert f"{DATE} is partial" in caplog.text
    assert (
        spark.read.parquet(lake.findings("presence", DAY)).first().next_step
        == "validate_schema"
    )


def test_untracked_boxes_and_numeric_camera_names_pass_validation(spark, lake):
    store_detections(lake, [make_detection(camera="001", track_id=NAN)])
    result = checks.validate_day(
        lake, building.table(spark, "cameras", building.cameras("001", "002")), DAY
    )
    assert (result.status, result.row_count, result.schema_valid) == (
        "success",
        1,
        True,
    )


@pytest.mark.parametrize(
    ("faults", "check", "named"),
    [
        ({"camera": "Camera1", "period": None, "track_id": None}, "camera", "Camera1"),
        ({"period": "11:00_12:00", "track_id": None}, "period", "11:00_12:00"),
        ({"track_id": None, "class_name": None}, "null_track_id", "1 rows"),
    ],
)
def test_validation_reports_first_failed_check_and_its_violations(
    lake, cameras, faults, check, named
):
    store_detections(lake, [make_detection(), make_detection(**faults)])
    with pytest.raises(ValidationError, match=named) as exc_info:
        checks.validate_day(lake, cameras, DAY)
    assert exc_info.value.check == check


def test_single_file_with_missing_column_fails_validation(lake, cameras):
    store_detections(lake, [make_detection(camera="unlisted")])
    write_parquet_file(lake, [make_detection()], without=["confiance"])
    with pytest.raises(ValidationError, match="schema.*part-by-hand"):
        checks.validate_day(lake, cameras, DAY)


@pytest.mark.parametrize("damage", building.CORRUPTION_TYPES)
def test_corrupt_file_raises_validation_error_instead_of_spark_error(
    lake, cameras, damage
):
    store_detections(lake, [make_detection()])
    building.add_corrupt_file(list_data_files(lake.detections.path)[0].parent, damage)
    with pytest.raises(ValidationError, match="schema.*part-damaged"):
        checks.validate_day(lake, cameras, DAY)


def test_report_preserves_section_order_across_multiple_write_tasks(
    spark, lake, cameras
):
    untracked_rows = [
        make_detection(n, track_id=NAN, class_name="van") for n in range(30)
    ]
    store_detections(lake, [make_detection(class_name="bus"), *untracked_rows])
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        checks.write_day_report(lake, cameras, DAY)
    assert len(list_data_files(lake.path("reports"))) > 1
    text = " ".join(read_report_text(lake).split())
    expected = [
        f"absent periods: {TEN}; absent cameras: 1 camera2",
        "frame_id int 31 1.0",
        "track_id float 1 0.03",
        "rows 30 0.96",
        *(f'"frame_id":{n},' for n in range(30)),
        "van 30 0.96",
        "bus 1 0.03",
        f"1: camera1 2: {DATE} 3: 09:00 4: 10:00",
    ]
    assert sorted(expected, key=text.index) == expected


def test_rerun_overwrites_only_its_own_report_partition(spark, lake, cameras):
    two_day_rows = [
        make_detection(class_name="tram"),
        make_detection(date="03-03-2026", class_name="tram"),
    ]
    checks.write_reports(
        lake, building.table(spark, "detections", two_day_rows), cameras
    )
    checks.write_reports(
        lake, building.table(spark, "detections", [make_detection()]), cameras
    )
    assert "tram" not in read_report_text(lake) and "car" in read_report_text(lake)
    assert "tram" in read_report_text(lake, "03-03-2026")
