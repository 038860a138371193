"""Resolve address strings passed by a scheduler to tables and topics."""

import re

from pyspark.sql import SparkSession

from tallyhouse.sources.database import Database, DatabaseTable
from tallyhouse.sources.kafka import KafkaTopics
from tallyhouse.sources.named_tables import Catalog, NamedTable
from tallyhouse.sources.stored_topics import StoredTopics
from tallyhouse.sources.tables import ParquetTable, ReadableTable, StoredTable
from tallyhouse.sources.topics import (
    FileTopics,
    SeekableTopics,
    TableSink,
    TopicSink,
    TopicSource,
)

_KAFKA, _STORED_TOPICS = "kafka://", "topics:"

_TABLE_NAME_PATTERN = re.compile(r"\w+\.(?!parquet$)\w+", re.ASCII)


def _get_prefixed_settings(spark: SparkSession, prefix: str) -> dict[str, str]:
    return {
        name.removeprefix(prefix): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(prefix)
    }


def resolve_database(spark: SparkSession, url: str) -> Database:
    """Return a database with credentials and other connection properties from ``spark.tallyhouse.jdbc.*``."""
    return Database(spark, url, _get_prefixed_settings(spark, "spark.tallyhouse.jdbc."))


def resolve_writable_table(
    spark: SparkSession, address: str
) -> StoredTable | NamedTable | DatabaseTable:
    """Resolve ``<schema>.<table>``, ``<jdbc url>#<table>[#<read partition column>]``, or a stored table path."""
    if _TABLE_NAME_PATTERN.fullmatch(address):
        return Catalog(spark).table(address)
    if not address.startswith("jdbc:"):
        return StoredTable(spark, address)
    url, *table_args = address.split("#")
    if len(table_args) not in (1, 2):
        raise ValueError(
            "a database table is addressed as <jdbc url>#<table>[#<column to split reads by>]"
        )
    return resolve_database(spark, url).table(*table_args)


def resolve_readable_table(spark: SparkSession, address: str) -> ReadableTable:
    """Resolve any address accepted by :func:`resolve_writable_table`, or a path to plain Parquet files."""
    table = resolve_writable_table(spark, address)
    return (
        ParquetTable(spark, address)
        if isinstance(table, StoredTable) and not table.exists()
        else table
    )


def _resolve_kafka_topics(spark: SparkSession, address: str) -> KafkaTopics:
    options = {
        f"kafka.{name}": value
        for name, value in _get_prefixed_settings(
            spark, "spark.tallyhouse.kafka."
        ).items()
    }
    return KafkaTopics(spark, address.removeprefix(_KAFKA), options=options)


def resolve_topic_source(spark: SparkSession, address: str) -> TopicSource:
    """Resolve ``kafka://<servers>`` or a path to Parquet message files."""
    return (
        _resolve_kafka_topics(spark, address)
        if address.startswith(_KAFKA)
        else FileTopics(spark, address)
    )


def _resolve_offset_topics(
    spark: SparkSession, address: str
) -> KafkaTopics | StoredTopics | None:
    if address.startswith(_STORED_TOPICS):
        return StoredTopics(StoredTable(spark, address.removeprefix(_STORED_TOPICS)))
    return _resolve_kafka_topics(spark, address) if address.startswith(_KAFKA) else None


def resolve_seekable_topics(
    spark: SparkSession, address: str, index_path: str | None = None
) -> SeekableTopics:
    """Resolve ``kafka://<servers>``, ``topics:<path>``, or a path to Parquet message files with an optional index."""
    return _resolve_offset_topics(spark, address) or FileTopics(
        spark, address, index=index_path and StoredTable(spark, index_path)
    )


def resolve_topic_sink(spark: SparkSession, address: str) -> TopicSink:
    """Resolve ``kafka://<servers>``, ``topics:<path>`` (table-backed partitioned topics), or an outbox table path."""
    return _resolve_offset_topics(spark, address) or TableSink(
        StoredTable(spark, address)
    )
