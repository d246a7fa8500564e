"""Message log for recording announcements, backed by Kafka or a Parquet directory.

Both backends publish (topic, value) rows and read records with the LOG_RECORDS schema.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.conventions import TOPIC_SUFFIX
from lanewise.schemas import LOG_RECORDS
from lanewise.sources import storage


@dataclass(frozen=True)
class KafkaLog:
    """Camera topics on Kafka. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    topic_pattern: str = f".+{TOPIC_SUFFIX}"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        """Return options to read all camera topics from the earliest offset without failing on data loss."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribePattern": self.topic_pattern,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish each message to its topic."""
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        messages.select("topic", "value").write.format("kafka").options(
            **options
        ).save()

    def read(self) -> DataFrame:
        """Read all records currently in the topics."""
        return from_kafka(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self) -> DataFrame:
        """Stream existing and new records."""
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the LOG_RECORDS schema."""
    column_mapping = {
        "partition": "log_partition",
        "offset": "log_offset",
        "timestamp": "logged_at",
    }
    return records.withColumnsRenamed(column_mapping).select(*LOG_RECORDS.names)


@dataclass(frozen=True)
class FolderLog:
    """An append-only log in a Parquet directory. Offsets identify records but are not consecutive."""

    spark: SparkSession
    path: str

    def publish(self, messages: DataFrame) -> None:
        """Append each message to the log with its topic."""
        now = F.current_timestamp()
        offset = F.xxhash64(now, F.monotonically_increasing_id(), "value")
        records = messages.withColumns(
            {"log_partition": F.lit(0), "log_offset": offset, "logged_at": now}
        )
        records.select(*LOG_RECORDS.names).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all records published so far."""
        return storage.read_if_present(self.spark, self.path, LOG_RECORDS)

    def stream(self) -> DataFrame:
        """Stream existing and new records."""
        # Write a marker file to create the directory, which the stream requires even before the first record.
        storage.mark(self.spark, f"{self.path}/_LOG")
        return self.spark.readStream.schema(LOG_RECORDS).parquet(self.path)


MessageLog = KafkaLog | FolderLog
