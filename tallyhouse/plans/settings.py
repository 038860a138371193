"""Constants and data access helpers shared by the built-in queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.catalog import get_latest_export
from tallyhouse.sources.raw_tables import read_table, table_path
from tallyhouse.sources.tables import StoredTable
from tallyhouse.sources.topics import FileTopics
from tallyhouse.workspace import scratch_path

REPORT_DAY = date(2024, 6, 1)
AS_OF = datetime(2024, 6, 1, tzinfo=UTC)
BUSINESS_TIMEZONE = "Asia/Vladivostok"

OLD_SNAPSHOT = date(2024, 5, 30)
NEW_SNAPSHOT = date(2024, 5, 31)
LOADER_ACCOUNT = "svc_loader"

CHANGE_TOPIC = "erp.cdc"
ORDER_TOPIC = "shop.orders"
RUN_TOPIC = "scheduler.runs"
PRICE_TOPIC = "prices.changes"


def new_scratch_table(spark: SparkSession, name: str) -> StoredTable:
    """Return a handle to a new table in the shared scratch directory, without creating the table."""
    return StoredTable(spark, scratch_path(spark, name))


def topics(spark: SparkSession, data_dir: str) -> FileTopics:
    """Return a topic source backed by the raw ``topic_messages`` table."""
    return FileTopics(spark, table_path(data_dir, "topic_messages"))


def price_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the old and new price list snapshots."""
    prices_df = read_table(spark, data_dir, "price_snapshots")
    snapshot_date = col("snapshot_date")
    return prices_df.filter(snapshot_date == OLD_SNAPSHOT), prices_df.filter(
        snapshot_date == NEW_SNAPSHOT
    )


def read_latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the relations in the latest catalog export."""
    return get_latest_export(read_table(spark, data_dir, "catalog_relations"))
