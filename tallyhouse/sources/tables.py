"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place loses the old rows as soon as the job starts. A
:class:`StoredTable` instead writes each load to its own folder and then commits a small manifest
that lists the active folders::

    <path>/data/_load=<id>/[<partition>=<value>/]part-*.parquet
    <path>/_versions/<number>.json

Readers therefore never see a partial version, and a job that fails before committing leaves the table unchanged.
Data files are never modified or deleted; :meth:`StoredTable.retired_folders` lists those that the
platform's storage cleanup may delete. Jobs that touch different folders, such as a stream and its retention job,
can run concurrently on a file system with atomic renames.
"""

import dataclasses
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple, Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit, nullif
from pyspark.sql.types import StructType

from tallyhouse.errors import (
    ConcurrentWriteError,
    MissingTableError,
    SchemaMismatchError,
)
from tallyhouse.functions.columns import (
    column,
    parse_data_type,
    conform_to_schema,
    quoted,
)
from tallyhouse.sources.folders import Location, VersionLog

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = str | None
"""A partition value cast to string. Spark's folder names do not distinguish an empty string from null."""


class ReadableTable(Protocol):
    """Source table interface for load jobs."""

    name: str

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...


class WritableTable(ReadableTable, Protocol):
    """Target table interface for load jobs. Writes are atomic and return the number of rows written."""

    @property
    def schema(self) -> StructType: ...

    def append(self, df: DataFrame) -> int:
        """Append rows to the table."""

    def reload(self, df: DataFrame) -> int:
        """Overwrite the data and keep the table definition. Do nothing if ``df`` is empty."""

    def recreate(self, df: DataFrame) -> int:
        """Create or replace the table with the data and schema of ``df``."""

    def truncate(self) -> None:
        """Remove all rows and keep the table definition."""


class ParquetTable:
    """An externally managed Parquet file or folder."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self._spark, self._schema = spark, schema
        self.name = str(path)

    def exists(self) -> bool:
        return Location(self._spark, self.name).exists()

    def read(self) -> DataFrame:
        reader = self._spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(
            self.name
        )


class WriterCheckpoint(NamedTuple):
    """A named writer's progress. A table commits each position at most once, which makes replays idempotent."""

    writer: str
    position: int


@dataclass(frozen=True)
class Version:
    """A snapshot of a table's definition and data.

    ``previous`` is the number of the version that was current just before the last full overwrite.
    ``folders`` are listed in ingestion order.
    """

    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    marks: Mapping[str, int] = field(default_factory=dict)
    number: int = 0
    previous: int = 0

    def has(self, checkpoint: WriterCheckpoint | None) -> bool:
        return (
            checkpoint is not None
            and checkpoint.writer in self.marks
            and checkpoint.position <= self.marks[checkpoint.writer]
        )

    def partition_of(self, folder: str) -> Partition:
        value = unquote(folder.rpartition("=")[2])
        return value if self.partition_by and value != _NULL_PARTITION else None

    def partition_text(self) -> Column:
        """Return each row's partition value as a string. An unpartitioned table has a single null partition."""
        return nullif(
            (column(self.partition_by) if self.partition_by else lit(None)).cast(
                "string"
            ),
            lit(""),
        )

    def with_folders(self, folders: Iterable[str]) -> "Version":
        return dataclasses.replace(self, folders=list(folders))

    def only(self, partitions: Collection[Partition]) -> "Version":
        """Return this version pruned to the given partitions."""
        return self.with_folders(
            folder for folder in self.folders if self.partition_of(folder) in partitions
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition column to write fewer files. Skewed partitions are split."""
        return (
            df.hint("rebalance", quoted(self.partition_by)) if self.partition_by else df
        )

    def in_ranges(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Range-partition rows by the partition column and sort key, or round-robin if there is no sort key."""
        range_cols = [*filter(None, [self.partition_by]), *self.sort_by]
        return (
            df.repartitionByRange(num_partitions, *map(quoted, range_cols))
            if self.sort_by
            else df.repartition(num_partitions)
        )


class StagedLoad(NamedTuple):
    """Rows that are written but not yet committed. Read them with ``table.read(load.content)``."""

    content: Version
    row_count: int


def _new_load_name(base_version: Version) -> str:
    return f"_load=v{base_version.number + 1}-{uuid.uuid4().hex[:12]}"


class StoredTable:
    """A Parquet table with an optional partition column, an optional sort key and atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._location = Location(spark, path)
        self._log = VersionLog(self._location)
        self.name = self._location.uri

    def exists(self) -> bool:
        return self._log.latest() > 0

    def version(self) -> Version:
        """Return the current version."""
        return self._version(self._log.latest(), "does not exist")

    def previous_version(self) -> Version:
        """Return the version replaced by the last swap, reload or truncate, ignoring later appends and deletes."""
        return self._version(self.version().previous, "has no previous version")

    def _version(self, version_number: int, error_message: str) -> Version:
        if not version_number:
            raise MissingTableError(f"{self.name} {error_message}")
        manifest = self._log.read(version_number)
        known_fields = {
            f.name: manifest[f.name]
            for f in dataclasses.fields(Version)
            if f.name in manifest
        }
        return Version(
            **{**known_fields, "schema": StructType.fromJson(manifest["schema"])}
        )

    @property
    def schema(self) -> StructType:
        return self.version().schema

    def partitions(self) -> set[Partition]:
        version = self.version()
        return (
            set(map(version.partition_of, version.folders))
            if version.partition_by
            else set()
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the current version, or a given version or subset of one. Later commits do not affect the result."""
        version = version or self.version()
        if not version.folders:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in version.schema)
            )
        reader = self.spark.read.schema(version.schema).option(
            "basePath", f"{self.name}/data"
        )
        df = reader.parquet(
            *(f"{self.name}/data/{folder}" for folder in version.folders)
        )
        return df.select(*map(quoted, version.schema.names))

    def as_sql(self) -> str:
        """Return a SQL subquery over an unpartitioned table's current rows, for use in a Spark catalog view."""
        version = self.version()
        if not version.folders:
            return f"(SELECT inline(cast(array() AS array<struct<{version.schema.toDDL()}>>)))"
        path_glob = quoted(f"{self.name}/data/{{{','.join(version.folders)}}}")
        return f"(SELECT {', '.join(map(quoted, version.schema.names))} FROM parquet.{path_glob})"

    def create(
        self,
        schema: StructType | str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> "StoredTable":
        """Create an empty table if it does not already exist."""
        if not self.exists():
            schema = parse_data_type(schema)
            if unknown_cols := {partition_by, *sort_by} - {None, *schema.names}:
                raise SchemaMismatchError(
                    f"{self.name} cannot be laid out by {sorted(unknown_cols)}"
                )
            self._record(Version(schema, partition_by, list(sort_by)))
        return self

    def file_sizes(self, folder: str) -> list[int]:
        """Return the size in bytes of each file in one of a version's folders."""
        return self._location.file_sizes(f"data/{folder}")

    def stage(self, df: DataFrame, base_version: Version | None = None) -> StagedLoad:
        """Write rows in the table's layout without a shuffle. Readers do not see them until they are committed."""
        base_version = base_version or self.version()
        if sorted(df.columns) != sorted(base_version.schema.names):
            raise SchemaMismatchError(
                f"{self.name} has the columns {base_version.schema.names}, not {df.columns}"
            )
        conformed_df = conform_to_schema(df, base_version.schema)
        partition_cols = (
            [base_version.partition_by] if base_version.partition_by else []
        )
        if sort_cols := [*partition_cols, *base_version.sort_by]:
            conformed_df = conformed_df.sortWithinPartitions(*map(quoted, sort_cols))
        load_name = _new_load_name(base_version)
        row_count = self._write(conformed_df, load_name, partition_cols)
        if partition_cols:
            folders = [
                f"{load_name}/{name}"
                for name in self._location.subfolders(f"data/{load_name}")
                if "=" in name
            ]
        else:
            folders = [load_name] if row_count else []
        return StagedLoad(base_version.with_folders(folders), row_count)

    def stage_in_order(self, df: DataFrame, subset: Version) -> StagedLoad:
        """Like :meth:`stage`, but for the presorted rows of a ``subset`` within a single partition.

        Rows are written directly to that partition's folder, because a partitioned write would sort them again.
        """
        folder = "/".join([_new_load_name(subset), *subset.folders[0].split("/")[1:]])
        data_cols = (
            quoted(name) for name in subset.schema.names if name != subset.partition_by
        )
        row_count = self._write(
            conform_to_schema(df, subset.schema).select(*data_cols), folder, []
        )
        return StagedLoad(subset.with_folders([folder] if row_count else []), row_count)

    def _write(self, df: DataFrame, folder: str, partition_cols: list[str]) -> int:
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.partitionBy(
            partition_cols
        )
        writer.parquet(f"{self.name}/data/{folder}")
        return observation.get["rows"]

    def publish(
        self, load: StagedLoad, checkpoint: WriterCheckpoint | None = None
    ) -> int:
        """Commit a staged load as a full overwrite. Fail if the table has changed since the load was staged."""
        self._record(
            dataclasses.replace(load.content, previous=load.content.number), checkpoint
        )
        return load.row_count

    def substitute(self, subset: Version, loads: Sequence[StagedLoad]) -> int:
        """Atomically replace a subset of the table with staged loads, leaving all other files untouched."""
        self._exchange(
            subset, [folder for load in loads for folder in load.content.folders], None
        )
        return sum(load.row_count for load in loads)

    def discard(self, load: StagedLoad) -> None:
        """Mark a staged load as rejected, so that it appears in :meth:`retired_folders`."""
        rejected_log = self._rejected_log()
        rejected_log.write(
            rejected_log.latest() + 1, {"folders": list(load.content.folders)}
        )

    def _rejected_log(self) -> VersionLog:
        return VersionLog(Location(self.spark, f"{self.name}/_rejected"))

    def rewrite(
        self,
        subset: Version,
        df: DataFrame | None = None,
        checkpoint: WriterCheckpoint | None = None,
    ) -> int:
        """Atomically replace a subset of the table with ``df``, leaving all other files untouched."""
        if subset.has(checkpoint):
            return 0
        staged_version, row_count = (
            (subset.with_folders([]), 0) if df is None else self.stage(df, subset)
        )
        if subset.folders or staged_version.folders or checkpoint:
            self._exchange(subset, staged_version.folders, checkpoint)
        return row_count

    def append(self, df: DataFrame, checkpoint: WriterCheckpoint | None = None) -> int:
        """Append rows, unless the table has already reached ``checkpoint``."""
        return self.rewrite(self.version().with_folders([]), df, checkpoint)

    def replace(self, df: DataFrame) -> int:
        """Overwrite all rows, even if ``df`` is empty."""
        return self.publish(self.stage(df))

    def reload(self, df: DataFrame) -> int:
        load = self.stage(df)
        return self.publish(load) if load.row_count else 0

    def recreate(self, df: DataFrame, like: Version | None = None) -> int:
        """Create or replace the table, using the definition of ``like`` if given, or else the schema of ``df``."""
        like = like or Version(df.schema)
        definition = Version(
            like.schema, like.partition_by, like.sort_by, number=self._log.latest()
        )
        return self.publish(self.stage(df, definition))

    def truncate(self) -> None:
        self.publish(StagedLoad(self.version().with_folders([]), 0))

    def swap_back(self) -> None:
        """Roll back to the previous version. Calling this again undoes the rollback, so no data is lost."""
        current = self.version()
        previous = self._version(current.previous, "has no previous version")
        self._record(
            dataclasses.replace(
                previous, number=current.number, previous=current.number
            )
        )

    def retired_folders(self, keep_versions: int = 2) -> list[str]:
        """List rejected loads and folders not referenced by the latest ``keep_versions`` or the previous version.

        A stream writes one manifest per batch, so the manifests are read and aggregated with Spark.
        """
        if keep_versions < 1:
            raise ValueError("the live version is always kept")
        if not self.exists():
            return []
        current = self.version()
        log_schema = "number bigint, folders array<string>"
        version_col = col("number")
        log_dfs = (
            log.scan(self.spark, log_schema)
            for log in (self._log, self._rejected_log())
            if log.latest()
        )
        references_df = reduce(DataFrame.union, log_dfs).select(
            version_col, explode("folders").alias("folder")
        )
        is_needed = (
            count_if(
                (version_col > current.number - keep_versions)
                | (version_col == current.previous)
            )
            > 0
        )
        retired_df = (
            references_df.groupBy("folder")
            .agg(is_needed.alias("is_needed"))
            .filter("NOT is_needed")
        )
        return sorted(f"{self.name}/data/{row.folder}" for row in retired_df.collect())

    def _exchange(
        self,
        subset: Version,
        added_folders: Sequence[str],
        checkpoint: WriterCheckpoint | None,
    ) -> None:
        """Swap folders in the current version, retrying lost commit races while it still has the folders to remove."""
        removed_folders = set(subset.folders)
        while True:
            current = self.version()
            is_compatible = (current.schema, current.partition_by) == (
                subset.schema,
                subset.partition_by,
            )
            if (
                current.has(checkpoint)
                or not is_compatible
                or not removed_folders <= set(current.folders)
            ):
                raise ConcurrentWriteError(
                    f"another job has changed the same part of {self.name}"
                )
            insert_index = max(
                (
                    i + 1
                    for i, folder in enumerate(current.folders)
                    if folder in removed_folders
                ),
                default=len(current.folders),
            )
            preceding_folders = (
                folder
                for folder in current.folders[:insert_index]
                if folder not in removed_folders
            )
            with suppress(ConcurrentWriteError):
                self._record(
                    current.with_folders(
                        [
                            *preceding_folders,
                            *added_folders,
                            *current.folders[insert_index:],
                        ]
                    ),
                    checkpoint,
                )
                return

    def _record(
        self, version: Version, checkpoint: WriterCheckpoint | None = None
    ) -> None:
        """Commit ``version`` as the successor of the version it was derived from."""
        manifest = {
            **vars(version),
            "schema": version.schema.toNullable().jsonValue(),
            "marks": {**version.marks, **dict([checkpoint] if checkpoint else [])},
            "number": version.number + 1,
        }
        self._log.write(manifest["number"], manifest)
