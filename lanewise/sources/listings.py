"""File listings for the footage store and the detection table, computed on the executors."""

import datetime
import re
from collections.abc import Collection, Iterator, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema, to_arrow_type

from lanewise import schemas
from lanewise.conventions import PARTITION_KEY
from lanewise.functions.naming import format_folder_date
from lanewise.session import spread
from lanewise.sources import storage
from lanewise.sources.tables import PartitionedTable, partition_value_from_path

FILES = schemas.record(
    path=schemas.STRING, modified_at=schemas.TIMESTAMP, size_bytes=schemas.LONG
)
FILES_PER_BATCH = 10_000


def open_location(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):)?(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return pyarrow.fs.LocalFileSystem(), path
    file_system, base = pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority or ''}/"
    )
    return file_system, base.rstrip("/") + path


def _recursive_selector(folder: str) -> pyarrow.fs.FileSelector:
    return pyarrow.fs.FileSelector(folder, allow_not_found=True, recursive=True)


def list_files(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Recursively list files in the given folders, including empty files, with paths relative to `root`."""
    location = storage.qualify_path(spark, root)
    arrow_schema = to_arrow_schema(FILES)

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = open_location(location)
        files = (
            {
                "path": entry.path.removeprefix(base),
                "modified_at": entry.mtime,
                "size_bytes": entry.size,
            }
            for batch in batches
            for folder in batch["folder"].to_pylist()
            for entry in file_system.get_file_info(
                _recursive_selector(f"{base}/{folder}")
            )
            if entry.is_file
        )
        for file_batch in batched(files, FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(file_batch), arrow_schema)

    folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    )
    return folders_df.mapInArrow(walk_folders, FILES)


def list_footage(
    spark: SparkSession, root: str, day: datetime.date | None = None
) -> DataFrame:
    """List files in the camera folders under `root` as RECORDINGS rows, with null fps and frame_total.

    If `day` is given, list only that day's folders and add one row per camera folder to record that it exists.
    """
    cameras = storage.list_subfolders(spark, root)
    if day is None:
        files = list_files(spark, root, cameras)
    else:
        folders = spark.createDataFrame(
            pa.table({"path": pa.array([f"/{name}/" for name in cameras], pa.string())})
        )
        files = list_files(
            spark, root, [f"{name}/Video_{format_folder_date(day)}" for name in cameras]
        )
        files = files.unionByName(folders, allowMissingColumns=True)
    return files.withColumn("path", F.concat(F.lit(root), "path")).to(
        schemas.RECORDINGS
    )


def list_stored_files(
    table: PartitionedTable, dates: Collection[str] | None = None
) -> DataFrame:
    """List a detection table's data files as STORED_FILES rows, each with the schema from its own footer.

    Spark's Parquet reader would report a single schema for all files and mark every column as nullable.
    """
    spark = table.spark
    folders = [
        path.removeprefix(f"{table.path}/") for path in table.folders(dates).values()
    ]
    # Mark the UDF as nondeterministic so that filters on its output don't read every footer twice.
    read_footers = F.arrow_udf(
        _read_footer_fields, schemas.FILE_FIELDS
    ).asNondeterministic()
    data_files = list_files(spark, table.path, folders).where(
        ~F.col("path").rlike("/[._]")
    )
    return (
        spread(data_files, "path")
        .withColumns(
            {name: partition_value_from_path("path", name) for name in PARTITION_KEY}
        )
        .withColumn(
            "path", F.concat(F.lit(storage.qualify_path(spark, table.path)), "path")
        )
        .withColumns(
            {"written_at": F.col("modified_at"), "fields": read_footers("path")}
        )
        .select(*schemas.STORED_FILES.names)
    )


def _type_name(arrow_type: pa.DataType) -> str:
    """Return the Spark type name, falling back to the Arrow name for unsupported types."""
    try:
        return from_arrow_type(arrow_type).simpleString()
    except PySparkTypeError:
        return str(arrow_type)


def _read_footer_fields(paths: pa.Array) -> pa.Array:
    def read_fields(location: str) -> list[dict] | None:
        file_system, path = open_location(location)
        try:
            schema = pq.read_schema(path, filesystem=file_system)
        except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
            return None
        except OSError as error:
            # Corrupt footers and storage outages both raise OSError. Re-raise outages, as a retry may succeed.
            if "thrift" in str(error):
                return None
            raise
        return [
            {
                "name": field.name,
                "type": _type_name(field.type),
                "nullable": field.nullable,
            }
            for field in schema
        ]

    return pa.array(
        [read_fields(location) for location in paths.to_pylist()],
        to_arrow_type(schemas.FILE_FIELDS),
    )
