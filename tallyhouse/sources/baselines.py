"""Store a table's latest snapshot bucketed by key, so it needs no shuffle when compared with the next one.

A new snapshot is shuffled once, to write it with the same bucketing. The two are then joined bucket by bucket, and the
new files become the baseline. Buckets are not split, so this suits keys with only one or a few rows each.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.functions.columns import quoted, sql_string_literal
from tallyhouse.functions.times import to_micros
from tallyhouse.sources.folders import Location, VersionLog
from tallyhouse.sources.named_tables import STORAGE_SCHEMA, Catalog

KEY_COLUMN = "_key"
"""Struct of all key columns. Struct equality matches null fields, whereas a null-safe join would ignore bucketing."""


class Snapshot(NamedTuple):
    """Metadata for a stored snapshot. ``taken_at`` is in epoch microseconds."""

    number: int
    taken_at: int
    table: str
    columns: str
    key: Sequence[str]
    buckets: int


class Baseline:
    """A directory of bucketed snapshots, with a version log that tracks the current one. Requires no metastore.

    ``buckets`` applies only to the first snapshot, and defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        location = Location(spark, path)
        self.spark = spark
        self.name = location.uri
        self._log = VersionLog(location)
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def current(self) -> Snapshot | None:
        """Return the latest published snapshot, or ``None`` if there is none."""
        version = self._log.latest()
        return Snapshot(**self._log.read(version)) if version else None

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read a snapshot as a bucketed table, including ``KEY_COLUMN``."""
        return self.spark.table(self._registered(snapshot))

    def stage(
        self, df: DataFrame, key_columns: Sequence[str], taken_at: datetime
    ) -> Snapshot:
        """Write the next snapshot, one sorted file per bucket, without publishing it."""
        current = self.current()
        if current and list(current.key) != list(key_columns):
            raise SchemaMismatchError(
                f"{self.name} is arranged by {current.key}, not by {list(key_columns)}"
            )
        keyed_df = df.withColumn(KEY_COLUMN, struct(*map(quoted, key_columns)))
        version, buckets = (
            (current.number + 1, current.buckets) if current else (1, self._buckets)
        )
        schema_ddl = keyed_df.schema.toNullable().toDDL()
        staged = Snapshot(
            version,
            to_micros(taken_at),
            f"baseline_{uuid.uuid4().hex}",
            schema_ddl,
            list(key_columns),
            buckets,
        )
        keyed_df.repartition(buckets, KEY_COLUMN).write.insertInto(
            self._registered(staged)
        )
        return staged

    def publish(self, staged: Snapshot) -> None:
        """Make a staged snapshot current, unless another has been published since it was staged."""
        self._log.write(staged.number, staged._asdict())
        if staged.number > 2:
            self.spark.sql(
                f"DROP TABLE IF EXISTS {STORAGE_SCHEMA}.{self._log.read(staged.number - 2)['table']}"
            )

    def retired_folders(self) -> list[str]:
        """Return the snapshot directories eligible for storage cleanup: all but the latest two."""
        return [
            f"{self.name}/{self._log.read(version)['table']}"
            for version in range(1, self._log.latest() - 1)
        ]

    def _registered(self, snapshot: Snapshot) -> str:
        """Register the snapshot as an external table and return its name. Dropping the table preserves its files."""
        Catalog(self.spark, self.name).create_schema(STORAGE_SCHEMA)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {STORAGE_SCHEMA}.{snapshot.table} ({snapshot.columns}) USING parquet
            CLUSTERED BY ({KEY_COLUMN}) SORTED BY ({KEY_COLUMN}) INTO {snapshot.buckets} BUCKETS
            LOCATION {sql_string_literal(f"{self.name}/{snapshot.table}")}"""
        )
        return f"{STORAGE_SCHEMA}.{snapshot.table}"
