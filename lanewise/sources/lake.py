"""Data lake layout for a site's job outputs."""

import datetime

from pyspark.sql import SparkSession

from lanewise.sources import storage
from lanewise.sources.database import DatabaseSummary
from lanewise.sources.message_log import FolderLog, MessageLog
from lanewise.sources.tables import PartitionedTable, detection_table, summary_table

SummaryTable = PartitionedTable | DatabaseSummary


class Lake:
    """Tables, reports and journals stored under one root directory.

    The message log and traffic summary are also stored under the root, unless a Kafka log or
    database table is provided instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        log: MessageLog | None = None,
        summary: SummaryTable | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = log or FolderLog(spark, self.path("message_log"))
        self.summary = summary or summary_table(spark, self.path("traffic_summary"))
        self.detections = detection_table(spark, self.path("detections"))

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> "Lake":
        """Create an empty temporary lake in the cluster's shared directory."""
        return cls(spark, storage.new_temp_path(spark, name))

    def path(self, *parts: str) -> str:
        """Build a path under the root."""
        return "/".join([self.root, *parts])

    def findings(self, name: str, day: datetime.date | None = None) -> str:
        """Return the path of a results table for review or downstream steps, for one run date or all dates."""
        return self.path("findings", name, day.isoformat() if day else "all")
