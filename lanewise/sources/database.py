"""JDBC storage for the traffic summary."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.sources.storage import empty_dataframe


@dataclass(frozen=True)
class DatabaseSummary:
    """A JDBC table with the same `read` and `append` interface as the file-based summary table.

    `options` are passed through to Spark's JDBC source: user, password, batchsize and so on.
    `connections` limits the number of concurrent read or write tasks.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str = "traffic_summary"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def append(self, df: DataFrame) -> None:
        """Insert rows, creating the table if it does not exist."""
        writer = (
            df.select(*schemas.SUMMARY.names)
            .repartition(self.connections)
            .write.format("jdbc")
        )
        # Some databases cannot filter on the large-object type that Spark uses for strings by default.
        writer = writer.option("createTableColumnTypes", "date VARCHAR(255)")
        writer.options(url=self.url, dbtable=self.table, **self.options).mode(
            "append"
        ).save()

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the given dates (all by default), distributed across connections. Filters are pushed down."""
        self.append(empty_dataframe(self.spark, schemas.SUMMARY))
        selected_dates = sorted(self._stored_dates() if dates is None else set(dates))
        predicates = [
            F.col("date").isin(selected_dates[i :: self.connections])
            for i in range(self.connections)
        ]
        if dates is None:
            predicates[0] |= F.col("date").isNull()
        return reduce(
            DataFrame.union, map(self._load(dbtable=self.table).where, predicates)
        )

    def _load(self, **source_options: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, **source_options, **self.options)
            .load()
        )

    def _stored_dates(self) -> list[str]:
        column = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier("date")
        return [
            date
            for (date,) in self._load(
                query=f"SELECT DISTINCT {column} FROM {self.table}"
            )
            .dropna()
            .collect()
        ]
