"""Run streaming queries into sinks without losing or duplicating rows on restart."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lanewise.session import defaults, ensure_min_shuffle_partitions
from lanewise.sources.storage import read_if_present, save
from lanewise.sources.tables import PartitionedTable

# RocksDB keeps state on disk instead of the heap; changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> None:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A query snapshots the session config when it starts.
    with defaults(spark, STATE_SETTINGS):
        query = (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )
    query.awaitTermination()


def append_to_table(
    stream: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append each row exactly once to the Parquet table at `folder`/table and return the table."""
    path = f"{folder}/table"
    _run_query(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", path),
        folder,
        every,
    )
    return read_if_present(stream.sparkSession, path, stream.schema)


def append_with_callback(
    stream: DataFrame,
    folder: str,
    callback: Callable[[DataFrame], None] | None,
    every: str | None = None,
) -> DataFrame:
    """Like `append_to_table`, but write one partition per micro-batch and pass the saved rows to `callback`."""
    path = f"{folder}/table"

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        saved_df = save(batch_df, f"{path}/batch={batch_id}")
        if callback:
            callback(saved_df)

    _run_query(
        stream.sparkSession,
        stream.writeStream.foreachBatch(handle_batch),
        folder,
        every,
    )
    return read_if_present(stream.sparkSession, path, stream.schema).select(
        *stream.columns
    )


def for_each_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Call `process_batch` with each micro-batch's new or updated rows (after `condense`) and its batch id.

    The rows are staged first, so `process_batch` can read them repeatedly without re-running state
    updates, and AQE plans its joins from their actual size. With `condense`, shuffles use at least as many
    partitions as the input batch, so a larger batch gets more tasks rather than larger ones.
    """
    spark = stream.sparkSession
    staging_path = f"{folder}/batch"

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = condense(batch_df) if condense else batch_df
        tasks = batch_df.rdd.getNumPartitions() if condense else 0
        # The micro-batch is bound to the query's cloned session, so configure both sessions.
        with ensure_min_shuffle_partitions(
            batch_df.sparkSession, tasks
        ), ensure_min_shuffle_partitions(spark, tasks):
            output_df.write.mode("overwrite").parquet(staging_path)
            process_batch(
                spark.read.schema(output_df.schema).parquet(staging_path), batch_id
            )

    _run_query(
        spark,
        stream.writeStream.outputMode("update").foreachBatch(handle_batch),
        folder,
        every,
    )


def upsert_to_table(
    aggregates: DataFrame,
    folder: str,
    keys: Sequence[str],
    partition_column: str,
    every: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate's changed rows into the table at `folder`/table and return the table."""
    table = PartitionedTable(
        aggregates.sparkSession,
        f"{folder}/table",
        aggregates.schema,
        [partition_column],
    )
    for_each_batch(
        aggregates, folder, lambda changes, _: table.upsert(changes, keys), every
    )
    return table.read()
