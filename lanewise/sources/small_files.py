"""Read and write many small Parquet files on a mounted file system using Arrow inside Spark tasks.

On such file systems, Hadoop spawns a process for every file and folder it creates unless its native
library is installed, and Spark indexes and commits all files centrally. With one folder per video, this
overhead far exceeds the cost of processing the rows. All paths in this module are local OS paths.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.schemas import LONG, STRING, record
from lanewise.session import spread

# Spark's folder name for a null partition value, and the characters it escapes in other values.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Compression codecs that have the same name in Spark and Arrow.
CODECS = ("none", "snappy", "gzip", "zstd")
BATCHES_PER_ROW_GROUP = 32

# In compressed files with fewer rows, dictionary encoding takes a quarter of the time and saves almost no space.
MIN_DICTIONARY_ROWS = 1000

# With any lower limit, Spark recomputes the size of the whole Arrow batch for every row it appends.
ROW_COUNT_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}


def codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec."""
    return spark.conf.get("spark.sql.parquet.compression.codec").lower()


def run(steps: DataFrame) -> None:
    """Evaluate a DataFrame for its file system side effects, discarding the output."""
    steps.write.format("noop").mode("append").save()


def _folder_name(name: str, value: str | None) -> str:
    escaped = (
        NULL_FOLDER
        if value is None
        else ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
    )
    return f"{name}={escaped}"


def _as_nullable(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        batch.columns,
        schema=pa.schema([field.with_nullable(True) for field in batch.schema]),
    )


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch], partition_cols: Sequence[str], rows_per_file: int
) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """Split sorted batches at file boundaries, yielding (partition folder, file index, batch slice)."""
    current_folder, position = None, 0
    for batch in batches:
        run_ends = {
            end
            for key in partition_cols
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            folder = "/".join(
                _folder_name(key, batch[key][start].as_py()) for key in partition_cols
            )
            if folder != current_folder:
                current_folder, position = folder, 0
            while start < end:
                file_index, rows_in_file = divmod(position, rows_per_file)
                length = min(end - start, rows_per_file - rows_in_file)
                yield folder, file_index, batch.slice(start, length)
                start, position = start + length, position + length


def write(
    rows: DataFrame,
    draft: str,
    partition_cols: Sequence[str],
    rows_per_file: int | None,
    skip_existing_in: str | None = None,
) -> DataFrame:
    """Lazily write rows to key=value partition folders under the staging folder `draft`.

    Rows must be sorted by `partition_cols` within each task. The returned DataFrame contains the
    rows that were skipped because their partition already exists under `skip_existing_in`.
    Task retries are idempotent: each file is renamed once complete, to the same name on every attempt.
    All columns are marked nullable in the Parquet footers.
    """
    spark = rows.sparkSession
    write_id = uuid.uuid4().hex
    compression = codec(spark)
    data_cols = [name for name in rows.columns if name not in partition_cols]
    max_rows = (
        rows_per_file
        or max(int(spark.conf.get("spark.sql.files.maxRecordsPerFile")), 0)
        or 2**63
    )

    def write_file(
        folder: str, file_index: int, slices: Iterable[pa.RecordBatch]
    ) -> None:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{write_id}.c{file_index:03d}.parquet"
        temp_path = f"{folder}/.{name}.{task.taskAttemptId()}"
        row_groups = (
            pa.Table.from_batches(chunk).select(data_cols)
            for chunk in batched(slices, BATCHES_PER_ROW_GROUP)
        )
        first_group = next(row_groups)
        use_dictionary = (
            compression == "none" or len(first_group) >= MIN_DICTIONARY_ROWS
        )
        os.makedirs(folder, exist_ok=True)
        with (
            pa.OSFile(temp_path, "wb") as file,
            pa.BufferedOutputStream(file, 2**16) as sink,
            pq.ParquetWriter(
                sink,
                first_group.schema,
                compression=compression,
                use_dictionary=use_dictionary,
                store_schema=False,
            ) as writer,
        ):
            writer.write_table(first_group)
            for row_group in row_groups:
                writer.write_table(row_group)
        os.rename(temp_path, f"{folder}/{name}")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (folder, file_index), group in groupby(
            _split_batches_by_file(
                map(_as_nullable, batches), partition_cols, max_rows
            ),
            itemgetter(0, 1),
        ):
            slices = map(itemgetter(2), group)
            if skip_existing_in and os.path.isdir(f"{skip_existing_in}/{folder}"):
                yield from slices
            else:
                write_file(f"{draft}/{folder}", file_index, slices)

    return rows.mapInArrow(write_files, rows.schema.toNullable())


def _expand_paths(
    paths: DataFrame, expand_path: Callable[[str], Iterable[str]]
) -> DataFrame:
    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in expand_path(path)
        )
        for chunk in batched(entries, 10_000):
            yield pa.record_batch({"path": pa.array(chunk, pa.string())})

    return paths.mapInArrow(expand_batches, record(path=STRING))


def _list_visible_entries(folder: str) -> Iterator[str]:
    """Yield the paths in a folder, skipping names that Spark's readers ignore."""
    for name in os.listdir(folder):
        if not (
            name.startswith(".")
            or name.endswith("._COPYING_")
            or (name.startswith("_") and "=" not in name)
        ):
            yield f"{folder}/{name}"


def _distribute_entries(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the entries of a small number of folders and repartition them across all tasks."""
    return spread(
        _expand_paths(
            spark.createDataFrame(pa.table({"path": pa.array(folders, pa.string())})),
            _list_visible_entries,
        ),
        "path",
    )


def _move(source: str, target: str) -> None:
    if not os.path.exists(target):
        os.makedirs(os.path.dirname(target), exist_ok=True)
        os.rename(source, target)
    elif os.path.isdir(source):
        for entry in _list_visible_entries(source):
            _move(entry, f"{target}/{os.path.basename(entry)}")


def publish(
    spark: SparkSession, draft: str, folders: Sequence[str], table: str
) -> None:
    """Move the contents of the given subfolders of `draft` into `table` without overwriting existing files.

    Each new partition is moved atomically.
    """

    def move_to_table(path: str) -> list[str]:
        _move(path, table + path.removeprefix(draft))
        return []

    if folders:
        run(
            _expand_paths(
                _distribute_entries(spark, [f"{draft}/{name}" for name in folders]),
                move_to_table,
            )
        )


def _walk_files(path: str) -> Iterator[str]:
    if os.path.isdir(path):
        for entry in _list_visible_entries(path):
            yield from _walk_files(entry)
    elif os.path.getsize(path):
        yield path


def list_data_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list the `path` of every data file under the given folders."""
    return _expand_paths(_distribute_entries(spark, folders), _walk_files)


def with_row_counts(files: DataFrame) -> DataFrame:
    """Add a `row_count` column, read from the Parquet footer of the file at each `path`."""

    def read_row_count(path: str) -> int:
        with pa.OSFile(path) as file:
            return pq.read_metadata(file).num_rows

    def add_row_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "row_count",
                pa.array(map(read_row_count, batch["path"].to_pylist()), pa.int64()),
            )

    return files.mapInArrow(add_row_counts, record(files.schema, row_count=LONG))


def read(files: DataFrame, columns: StructType) -> DataFrame:
    """Read `columns` from the file at each `path`, filling missing columns with nulls.

    `path` is dropped, and the other columns of `files` are repeated for every row of the file.
    """
    metadata_schema = files.drop("path").schema
    read_schema = to_arrow_schema(columns)

    def read_file(
        path: str, metadata_values: Sequence[pa.Scalar]
    ) -> Iterator[pa.RecordBatch]:
        with pa.OSFile(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(
                columns=read_schema.names, use_threads=False
            ):
                arrays_by_name = dict(zip(batch.column_names, batch.columns))
                data_arrays = [
                    arrays_by_name.get(field.name, pa.nulls(len(batch))).cast(
                        field.type
                    )
                    for field in read_schema
                ]
                metadata_arrays = [
                    pa.repeat(value, len(batch)) for value in metadata_values
                ]
                yield pa.record_batch(
                    [*metadata_arrays, *data_arrays],
                    [*metadata_schema.names, *read_schema.names],
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, *metadata_values in zip(
                batch["path"].to_pylist(), *batch.select(metadata_schema.names).columns
            ):
                yield from read_file(path, metadata_values)

    return files.mapInArrow(read_files, record(metadata_schema, columns))
