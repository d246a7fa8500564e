"""Plain partitioned Parquet tables with safe append, overwrite and upsert operations."""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise import schemas
from lanewise.conventions import PARTITION_KEY
from lanewise.errors import NoDataError
from lanewise.operators.keys import null_safe_join, null_safe_anti_join
from lanewise.session import defaults, spread, task_count
from lanewise.sources import small_files, storage
from lanewise.sources.small_files import NULL_FOLDER

# Placeholder for an empty-string partition value, which Spark would otherwise convert to null.
EMPTY_FOLDER = "__EMPTY__"

# Maximum number of partitions to select with a literal filter; above this, a join is used.
MAX_NAMED_PARTITIONS = 200

# By default an input split is twice the size of a shuffle partition, and shuffling roughly triples its size.
SHUFFLE_PARTITIONS_PER_SPLIT = 8


@dataclass(frozen=True)
class PartitionedTable:
    """A Hive-style partitioned Parquet table with string partition columns.

    Rows within a file are sorted by `order_by`; `shuffle_ties` breaks ties in a deterministic
    pseudo-random order. `deal` optionally supplies custom repartitioning for writes, and
    `rows_per_file` caps the rows in each file. If `many_folders` is set and the table is on a
    mounted file system, tasks write, list and count its files directly (see `small_files`).
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    order_by: Sequence[str] = ()
    shuffle_ties: bool = False
    deal: Callable[[DataFrame], DataFrame] | None = None
    rows_per_file: int | None = None
    many_folders: bool = False
    source_splits: int | None = None

    def fed_from(self, source: DataFrame) -> "PartitionedTable":
        """Return a copy of this table with writes tuned for rows read directly from the stored table `source`.

        The shuffle partition count scales with the source. Otherwise Spark would split oversized shuffle
        partitions by map output, and each split would write its own file to the same folders.
        """
        return replace(self, source_splits=source.rdd.getNumPartitions())

    def folders(
        self, values: Collection[str | None] | None = None
    ) -> dict[str | None, str]:
        """Map top-level partition values to their paths, optionally restricted to `values`."""
        prefix = f"{self.partition_by[0]}="
        placeholders = {NULL_FOLDER: None, EMPTY_FOLDER: ""}
        paths_by_value = {}
        for name in storage.list_subfolders(self.spark, self.path):
            if name.startswith(prefix):
                escaped = name.removeprefix(prefix)
                paths_by_value[placeholders.get(escaped, unquote(escaped))] = (
                    f"{self.path}/{name}"
                )
        return {
            value: path
            for value, path in paths_by_value.items()
            if values is None or value in values
        }

    def read(
        self, values: Collection[str | None] | None = None, **options: str
    ) -> DataFrame:
        """Read the whole table, or only the given top-level partitions without listing files in the others."""
        folders = self.folders(values)
        if not folders:
            return storage.empty_dataframe(self.spark, self.schema)
        # Cap listing parallelism; Spark would otherwise launch one task per camera folder.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                task_count(self.spark)
            )
        }
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, **options
        )
        with defaults(self.spark, listing_conf):
            rows = reader.parquet(*folders.values())
        return rows.select(*self._renamed(EMPTY_FOLDER, ""))

    def require(self, value: str) -> None:
        """Raise NoDataError if the given top-level partition does not exist."""
        if not self.folders([value]):
            raise NoDataError(
                f"No folder for {self.partition_by[0]} {value} in {self.path}"
            )

    def read_one(self, value: str) -> DataFrame:
        """Read a single top-level partition, which must exist."""
        self.require(value)
        return self.read([value])

    def read_around(
        self, rows: DataFrame, max_filter_partitions: int = MAX_NAMED_PARTITIONS
    ) -> DataFrame:
        """Read all rows of the existing partitions whose partition values appear in `rows`.

        Only partition columns present in `rows` are compared. Up to `max_filter_partitions` partitions
        are selected with literal filters, which prune the rest. Above that, only top-level partitions are
        pruned before a semi join, so the values collected are bounded by the number of top-level partitions.
        """
        existing_values = self.folders().keys()
        if not existing_values:
            return self.read()
        top_col, *sub_cols = [
            name for name in self.partition_by if name in rows.columns
        ]
        partition_keys = (
            rows.filter(_is_one_of(top_col, existing_values))
            .select(top_col, *sub_cols)
            .distinct()
        )
        composite_key = F.to_json(F.array(top_col, *sub_cols))
        collected_keys = (
            partition_keys.withColumn("label", composite_key)
            .limit(max_filter_partitions + 1)
            .collect()
        )
        if len(collected_keys) > max_filter_partitions:
            values = {
                value
                for (value,) in partition_keys.select(top_col).distinct().collect()
            }
            return null_safe_join(
                self.read(values), partition_keys, [top_col, *sub_cols], "left_semi"
            )
        existing = self.read({row[top_col] for row in collected_keys})
        for name in sub_cols:
            existing = existing.filter(
                _is_one_of(name, {row[name] for row in collected_keys})
            )
        # The per-column filters above prune quickly; this one excludes value combinations that were not requested.
        return (
            existing.filter(composite_key.isin([row.label for row in collected_keys]))
            if sub_cols
            else existing
        )

    def sizes_around(self, rows: DataFrame) -> DataFrame:
        """Return the `row_count` of each non-empty partition that matches `rows`, as in `read_around`."""
        if not self._mounted:
            return (
                self.read_around(rows)
                .groupBy(*self.partition_by)
                .agg(F.count("*").alias("row_count"))
            )
        top_col, *sub_cols = [
            name for name in self.partition_by if name in rows.columns
        ]
        partition_keys = rows.filter(_is_one_of(top_col, self.folders().keys())).select(
            top_col, *sub_cols
        )
        files = self._files(
            {value for (value,) in partition_keys.select(top_col).distinct().collect()}
        )
        if sub_cols:
            files = spread(
                null_safe_join(
                    files, partition_keys.distinct(), [top_col, *sub_cols], "left_semi"
                ),
                "path",
            )
        non_empty_files = small_files.with_row_counts(files).filter(
            F.col("row_count") > 0
        )
        return non_empty_files.groupBy(*self.partition_by).agg(
            F.sum("row_count").alias("row_count")
        )

    def scan(self, *columns: str) -> DataFrame:
        """Read the partition columns, a numeric `file` ID and `columns` for every row, for table-wide statistics."""
        if not self._mounted:
            return self.read().select(
                *self.partition_by,
                F.xxhash64(F.input_file_name()).alias("file"),
                *columns,
            )
        files = self._files().withColumn("file", F.xxhash64("path"))
        return small_files.read(
            files, StructType([self.schema[name] for name in columns])
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing data."""
        self._write(self._balanced(rows), "append")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self._write(self._balanced(rows), "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`.

        Each partition is committed by renaming a finished folder, so an interruption leaves it complete or absent.
        Spark commits one partition at a time; the initial load uses a single rename for the whole table
        if the file system supports atomic renames.
        """
        if storage.exists(self.spark, self.path) or not storage.renames_atomically(
            self.spark, self.path
        ):
            self._write(
                self._balanced(rows), "overwrite", partitionOverwriteMode="dynamic"
            )
        else:
            staging_table = replace(self, path=f"{self.path}.draft-{uuid.uuid4().hex}")
            staging_table.append(rows)
            storage.rename(self.spark, staging_table.path, self.path)

    @property
    def takes_sections(self) -> bool:
        """Whether `create_from_sections` can be used: the table does not exist yet and is written via `small_files`."""
        return bool(self._mounted) and not storage.exists(self.spark, self.path)

    def create_from_sections(self, repartitioned: DataFrame) -> None:
        """Create the table atomically from repartitioned rows, without any task sorting an entire large file.

        Each table partition must either be in one task with a null `section`, or be split into ranges of the
        first `order_by` column, each in one task with the range start as `section`. Tasks sort and stage their
        sections next to the table. The `deal` function then assigns sections to files, into which they are streamed.
        """
        with storage.draft_beside(self.spark, self.path) as staging_path:
            sections = replace(
                _SectionedTable(**vars(self)),
                path=f"{staging_path}/sections",
                schema=schemas.record(self.schema, section=schemas.STRING),
                partition_by=["section", *self.partition_by],
                deal=lambda rows: rows,
            )
            sections.replace_partitions(
                repartitioned.withColumn("section", F.col("section").cast("string"))
            )
            merged_path = f"{sections.path}/section={NULL_FOLDER}"
            if section_starts := sections.folders().keys() - {None}:
                self._join_sections(sections._files(section_starts), merged_path)
            storage.mark(self.spark, f"{merged_path}/_SUCCESS")
            storage.rename(self.spark, merged_path, self.path)

    def revise(
        self, build_rows: Callable[[], DataFrame], change_id: int | None = None
    ) -> None:
        """Overwrite partitions with rows that `build_rows` derives from the table itself.

        To prevent data loss, the rows are staged next to the table before any partition is modified,
        and any revision interrupted while publishing is completed first. Pass a `change_id` to make
        the revision idempotent: repeating an ID is a no-op.
        """
        self.finish_revision()
        revision_id = uuid.uuid4().hex if change_id is None else str(change_id)
        if storage.exists(self.spark, self._marker(revision_id, "staged")):
            return
        writer = (
            build_rows()
            .select(*self.schema.names, F.lit(revision_id).alias("change"))
            .write.partitionBy("change")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._staged_rows
        )
        storage.mark(self.spark, self._marker(revision_id, "staged"))
        self.finish_revision()

    def finish_revision(self) -> bool:
        """Publish a revision that is fully staged but not fully published, and return whether there was one."""
        for name in storage.list_subfolders(self.spark, self._staged_rows):
            staged_marker, published_marker = (
                self._marker(name.removeprefix("change="), state)
                for state in ("staged", "published")
            )
            if storage.exists(self.spark, staged_marker) and not storage.exists(
                self.spark, published_marker
            ):
                self.replace_partitions(
                    self.spark.read.schema(self.schema).parquet(
                        f"{self._staged_rows}/{name}"
                    )
                )
                storage.mark(self.spark, published_marker)
                return True
        return False

    def upsert(self, changes: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows using null-safe matching on `key`, which must determine each row's partition.

        `changes` is read several times, so it should be stored or materialised.
        """
        changes = changes.select(*self.schema.names)
        self.finish_revision()
        if self.folders():
            self.revise(
                lambda: null_safe_anti_join(
                    self.read_around(changes), changes, key
                ).unionByName(changes)
            )
        else:
            self.replace_partitions(changes)

    @property
    def _staged_rows(self) -> str:
        return f"{self.path}.revisions/rows"

    @property
    def _mounted(self) -> str | None:
        """The table's local OS path if `small_files` handles its I/O, otherwise None."""
        is_eligible = (
            self.many_folders and small_files.codec(self.spark) in small_files.CODECS
        )
        return (
            storage.resolve_local_path(self.spark, self.path) if is_eligible else None
        )

    def _files(self, values: Collection[str | None] | None = None) -> DataFrame:
        root = self._mounted
        folders = [
            root + path.removeprefix(self.path)
            for path in self.folders(values).values()
        ]
        files = small_files.list_data_files(self.spark, folders)
        return files.withColumns(
            {
                name: partition_value_from_path("path", name)
                for name in self.partition_by
            }
        )

    def _marker(self, revision_id: str, state: str) -> str:
        return f"{self.path}.revisions/{state}/{revision_id}"

    def _renamed(self, old_value: str, new_value: str) -> list[Column]:
        def replace_value(name: str) -> Column:
            return (
                F.when(F.col(name) == old_value, new_value)
                .otherwise(F.col(name))
                .alias(name)
            )

        return [
            replace_value(name) if name in self.partition_by else F.col(name)
            for name in self.schema.names
        ]

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition goes to one task and file, and a large one is split across several."""
        rows = rows.select(*self.schema.names)
        if self.deal:
            return self.deal(rows)
        if not self.source_splits:
            return rows.hint("rebalance", *self.partition_by)
        num_partitions = max(
            task_count(self.spark), SHUFFLE_PARTITIONS_PER_SPLIT * self.source_splits
        )
        return rows.hint("rebalance", num_partitions, *self.partition_by)

    def _write(self, repartitioned: DataFrame, mode: str, **options: str) -> None:
        rows = repartitioned.select(*self._renamed("", EMPTY_FOLDER))
        # Creating a file has a fixed overhead, so even a tiny shuffle partition can justify its own task.
        with defaults(
            self.spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}
        ):
            (self._write_by_draft if self._mounted else self._write_in_place)(
                rows, mode, **options
            )

    def _sorted(self, rows: DataFrame, **first: Column) -> DataFrame:
        """Sort within partitions, precomputing hashes as columns to avoid re-evaluating them in every comparison."""
        tie_breaker = (
            {"_tie": F.xxhash64(*self.schema.names)} if self.shuffle_ties else {}
        )
        keyed = rows.withColumns(first | tie_breaker)
        return keyed.sortWithinPartitions(
            *first, *self.partition_by, *self.order_by, *tie_breaker
        ).select(*rows.columns)

    def _join_sections(self, files: DataFrame, folder: str) -> None:
        """Concatenate sorted section files, in order, into each partition's output files under `folder`."""
        sort_col = self.order_by[0]
        repartitioned = self.deal(
            files.withColumn(sort_col, F.col("section").cast("long"))
        )
        # Paths within a section differ only in their file index, so longer paths must sort later.
        sorted_files = repartitioned.sortWithinPartitions(
            *self.partition_by, sort_col, F.length("path"), "path"
        )
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        rows = small_files.read(
            sorted_files.select("path", *self.partition_by), data_schema
        )
        encoded_rows = rows.select(*self._renamed("", EMPTY_FOLDER))
        root = storage.resolve_local_path(self.spark, folder)
        with defaults(self.spark, small_files.ROW_COUNT_BATCH_SETTINGS):
            small_files.run(
                small_files.write(
                    encoded_rows, root, self.partition_by, self.rows_per_file
                )
            )

    def _write_in_place(self, rows: DataFrame, mode: str, **options: str) -> None:
        # The outer explode leaves values unchanged but makes every column nullable in the Parquet footers.
        writer = self._sorted(rows.select(F.inline_outer(F.array(F.struct("*"))))).write
        writer = (
            writer.option("maxRecordsPerFile", self.rows_per_file)
            if self.rows_per_file
            else writer
        )
        writer.partitionBy(*self.partition_by).mode(mode).options(**options).parquet(
            self.path
        )

    def _write_by_draft(self, rows: DataFrame, mode: str, **options: str) -> None:
        """Stage new files next to the table and move them in. Only Spark's overwrite mode replaces existing files."""
        spark, root = self.spark, self._mounted
        skip_existing_in = (
            root if options.get("partitionOverwriteMode") == "dynamic" else None
        )
        # A partition's rows only need to be contiguous, and one hash is faster to compare than several strings.
        clustered = self._sorted(rows, _partition=F.xxhash64(*self.partition_by))
        # An unknown source may pass image data through Python upstream, where batches still need the byte limit.
        batch_conf = small_files.ROW_COUNT_BATCH_SETTINGS if self.source_splits else {}
        with storage.draft_beside(spark, self.path) as staging_path, defaults(
            spark, batch_conf
        ):
            staging_root = storage.resolve_local_path(spark, staging_path)
            skipped_rows = small_files.write(
                clustered,
                staging_root,
                self.partition_by,
                self.rows_per_file,
                skip_existing_in,
            )
            if storage.exists(spark, self.path):
                self._write_in_place(skipped_rows, mode, **options)
                small_files.publish(
                    spark,
                    staging_root,
                    storage.list_subfolders(spark, staging_path),
                    root,
                )
            else:
                small_files.run(skipped_rows)
                storage.mark(spark, f"{staging_path}/_SUCCESS")
                storage.rename(spark, staging_path, self.path)


class _SectionedTable(PartitionedTable):
    """A table whose last column, `section`, is excluded from the tie-breaking hash."""

    def _sorted(self, rows: DataFrame, **first: Column) -> DataFrame:
        return PartitionedTable._sorted(
            replace(self, schema=self.schema[:-1]), rows, **first
        )


def _is_one_of(name: str, values: Collection[str | None]) -> Column:
    matches_value = F.col(name).isin([value for value in values if value is not None])
    return matches_value | F.col(name).isNull() if None in values else matches_value


def partition_value_from_path(path: Column | str, name: str) -> Column:
    """Extract the value of a partition column from a data file's path."""
    escaped = F.regexp_extract(path, f".*/{name}=([^/]*)/", 1)
    unescaped = F.try_url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
    return F.when(escaped == EMPTY_FOLDER, "").when(
        ~escaped.isin("", NULL_FOLDER), F.coalesce(unescaped, escaped)
    )


def detection_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the detection table, with one row per box, partitioned by date, camera and period.

    Rows are sorted by frame and ordered pseudo-randomly within each frame.
    """
    return PartitionedTable(
        spark,
        path,
        schemas.DETECTIONS,
        PARTITION_KEY,
        order_by=["frame_id"],
        shuffle_ties=True,
        many_folders=True,
    )


def summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the traffic summary table, partitioned by date."""
    return PartitionedTable(
        spark, path, schemas.SUMMARY, ["date"], order_by=["camera", "period"]
    )
