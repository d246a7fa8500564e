import json
from pathlib import Path

from lanewise.plans import intake
from tests import building
from tests.building import DATE, DAY, NINE, TEN, message, recording
from tests.comparing import assert_same_rows, collect_rows


def create_manifest_log_df(spark, *values):
    return building.table(spark, "manifest_log", building.log_records(*values))


def test_announce_publishes_one_day_and_reports_missing_recordings(spark, lake):
    rows = [
        recording(),
        recording(date="03-03-2026"),
        recording("camera2", "03-03-2026"),
    ]
    missing_df = intake.announce(lake, building.table(spark, "recordings", rows), DAY)
    [(topic, value)] = collect_rows(lake.log.read(), "topic", "value")
    assert (topic, json.loads(value)) == ("camera1_data", json.loads(message()))
    assert_same_rows(
        missing_df.select("camera", "period", "reason"),
        [
            ("camera1", TEN, "no_file"),
            ("camera2", NINE, "no_folder"),
            ("camera2", TEN, "no_folder"),
        ],
    )


def test_announce_can_skip_already_published_recordings(spark, lake):
    for rows in [recording()], [recording(), recording(period=TEN)]:
        intake.announce(
            lake, building.table(spark, "recordings", rows), DAY, skip_announced=True
        )
    assert lake.log.read().count() == 2


def test_snapshot_overwrites_same_run_date(spark, lake, cameras):
    intake.snapshot_manifest(
        lake, create_manifest_log_df(spark, message()), cameras, DAY
    )
    intake.snapshot_manifest(
        lake,
        create_manifest_log_df(
            spark, message(period=TEN), message(period=TEN, timestamp="")
        ),
        cameras,
        DAY,
    )
    assert collect_rows(
        spark.read.parquet(lake.path("manifests", "2026-03-02")), "date", "period"
    ) == [(DATE, TEN)]


def test_nothing_is_written_when_no_message_is_ready(spark, lake, cameras):
    assert intake.snapshot_manifest(
        lake,
        create_manifest_log_df(spark, message(status="uploading"), None),
        cameras,
        DAY,
    ).isEmpty()
    assert not Path(lake.root).exists()


def test_quarantined_records_preserve_raw_bytes(spark, lake, cameras):
    # Synthetic payload that is not valid UTF-8.
    invalid_payload = b"\xff\xfe{"
    intake.ingest_messages(
        lake,
        create_manifest_log_df(spark, message(), invalid_payload, message()),
        cameras,
    )
    assert collect_rows(
        spark.read.parquet(lake.path("manifests", "accepted")), "camera"
    ) == [("camera1",)]
    quarantined_df = spark.read.parquet(lake.path("quarantine", "messages")).select(
        "log_offset", "value", "reason"
    )
    assert_same_rows(
        quarantined_df, [(1, invalid_payload, "undecodable"), (2, message(), "repeat")]
    )
