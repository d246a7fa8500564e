import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from lanewise.errors import NoDataError
from lanewise.plans import summaries
from lanewise.plans.journal import now
from lanewise.sources.database import DatabaseSummary
from lanewise.sources.lake import Lake
from lanewise.sources.listings import list_stored_files
from lanewise.sources.tables import PartitionedTable, summary_table
from tests import building
from tests.building import DATE, DAY, NOON, make_detection, store_detections, summary
from tests.comparing import assert_same_rows, collect_rows
from tests.failures import stopping_at

LATER = NOON + datetime.timedelta(hours=1, microseconds=7)


@pytest.fixture(params=["folder", "database"])
def site(request, spark, lake):
    if request.param == "folder":
        return lake
    # Derby runs embedded in the test JVM and does not open a port.
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Lake(spark, lake.root, summary=DatabaseSummary(spark, url))


def test_each_run_appends_idempotently_and_preserves_earlier_rows(site):
    store_detections(
        site,
        [
            make_detection(),
            make_detection(class_name=None),
            make_detection(date="03-03-2026"),
        ],
    )
    summaries.aggregate_traffic(site, NOON)
    for _ in range(2):
        appended_df = summaries.aggregate_traffic(site, LATER, DAY)
    later_run_rows = [(DATE, "car", LATER), (DATE, None, LATER)]
    assert_same_rows(
        appended_df.select("date", "class_name", "timestamp"), later_run_rows
    )
    first_run_rows = [
        (DATE, "car", NOON),
        (DATE, None, NOON),
        ("03-03-2026", "car", NOON),
    ]
    assert_same_rows(
        site.summary.read().select("date", "class_name", "timestamp"),
        first_run_rows + later_run_rows,
    )


def test_jdbc_read_is_partitioned_across_connections(spark):
    table = DatabaseSummary(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )
    history_df = building.table(
        spark,
        "summary_history",
        [summary(date=f"0{day}-03-2026") for day in range(1, 7)],
    )
    table.append(history_df)
    assert_same_rows(table.read(), history_df)
    assert [
        count
        for _, count in table.read().groupBy(F.spark_partition_id()).count().collect()
    ] == [2, 2, 2]


def test_aggregating_missing_date_raises(lake):
    with pytest.raises(NoDataError):
        summaries.aggregate_traffic(lake, NOON, DAY)


@pytest.mark.parametrize(
    "after", [False, True], ids=["before publishing", "after publishing"]
)
def test_retrying_interrupted_upsert_leaves_one_row_per_key(spark, lake, after):
    lake.summary.append(
        building.table(spark, "summary_history", [summary(), summary(class_name="bus")])
    )
    detections_df = building.table(
        spark, "detections", [make_detection(), make_detection(camera=None)]
    )
    with stopping_at(PartitionedTable, "replace_partitions", after):
        summaries.upsert_summary(lake.summary, detections_df, LATER)
    summaries.upsert_summary(lake.summary, detections_df, LATER)
    assert_same_rows(
        lake.summary.read().select(
            "camera", "class_name", "vehicle_count", "timestamp"
        ),
        [
            ("camera1", "car", 1, LATER),
            (None, "car", 1, LATER),
            ("camera1", "bus", 5, NOON),
        ],
    )


def test_only_new_and_rewritten_partitions_are_refreshed(lake):
    def refresh():
        files_df = list_stored_files(lake.detections)
        return collect_rows(
            summaries.refresh_stale(
                lake.summary, files_df, lake.detections.read(), now()
            ),
            "camera",
            "reason",
        )

    store_detections(lake, [make_detection(), make_detection(camera="camera2")])
    assert sorted(refresh()) == [("camera1", "missing"), ("camera2", "missing")]
    store_detections(
        lake, [make_detection(camera="camera2", track_id=track) for track in (1.0, 2.0)]
    )
    assert refresh() == [("camera2", "stale")]
    counts_df = lake.summary.read().select("camera", "vehicle_count")
    assert_same_rows(counts_df, [("camera1", 1), ("camera2", 1), ("camera2", 2)])


def test_deduplicate_history_writes_latest_rows(spark, lake):
    history_df = building.table(
        spark,
        "summary_history",
        [summary(), summary(timestamp=LATER, avg_x_velocity=None)] * 2,
    )
    summaries.deduplicate_history(lake, history_df)
    deduplicated_df = summary_table(spark, lake.path("latest_summary")).read()
    assert_same_rows(
        deduplicated_df, history_df.filter(F.col("timestamp") == LATER).distinct()
    )
