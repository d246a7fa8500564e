"""Skew-tolerant stream deduplication, for rows that may be duplicated millions of times."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key over the lifetime of the stream."""
    return deduplicate_locally(stream, keys).dropDuplicates(list(keys))


def deduplicate_locally(
    stream: DataFrame, keys: Sequence[str], least: str | None = None
) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle or state.

    If `least` names a column, the row with its smallest value is kept. Unlike a batch query, a streaming
    query deduplicates only after the shuffle, so without this step all copies of a row go to the same task.
    """
    key_columns = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(least) if least else batch
            indexed = pa.table(batch.select(key_columns)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
