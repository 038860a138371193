"""Ingestion, auditing, replication and analysis of the accounting system's CDC feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.functions.keys import binary_to_guid
from tallyhouse.operators.changes import (
    count_column_changes,
    build_landing_rows,
    match_against_cdc_state,
    parse_changes,
    row_events,
    build_row_versions,
    extract_typed_after_images,
)
from tallyhouse.operators.conform import Target
from tallyhouse.plans.keys import guid_sql
from tallyhouse.plans.messages import DOCUMENTS_CTE, json_string_sql
from tallyhouse.plans.settings import (
    CHANGE_TOPIC,
    LOADER_ACCOUNT,
    new_scratch_table,
    price_snapshots,
    topics,
)
from tallyhouse.streaming.changes import (
    maintain_audit_trail,
    maintain_replica,
    land_changes,
    replica,
)

STOCK_COLUMNS = ("id", "product", "store", "qty", "cost", "counted_on")
STOCK_MAPPING = (
    Target("stock_id", "id"),
    Target("store_code", "store"),
    Target("quantity", "qty", "int"),
    Target("unit_cost", "cost", "decimal(15,2)"),
    Target("counted_on", "counted_on", "date"),
)


def _entries_sql(image: str) -> str:
    return f"""list_transform(list_zip(json_keys({image}), json_extract_string({image}, '$.*')),
        lambda pair: {{'key': pair[1], 'value': pair[2]}})"""


_CHANGES_CTES = f"""
WITH {DOCUMENTS_CTE},
deliveries AS (
    SELECT topic, partition_id, msg_offset, broker_time, msg_value IS NOT NULL AND doc IS NULL AS malformed,
           {json_string_sql("doc", "$.source.table")} AS source_table,
           json_extract_string(doc, '$.source.user') AS source_user,
           CASE WHEN json_type(doc, '$.ts_ms') LIKE '%BIGINT'
                THEN try_cast(json_extract_string(doc, '$.ts_ms') AS BIGINT) END AS ts_ms,
           timezone('UTC', epoch_ms(ts_ms)) AS event_time,
           CASE WHEN json_type(doc, '$.before') = 'OBJECT' THEN json_extract(doc, '$.before') END AS old,
           CASE WHEN json_type(doc, '$.after') = 'OBJECT' THEN json_extract(doc, '$.after') END AS new
    FROM documents WHERE topic = 'erp.cdc'),
changes AS (SELECT DISTINCT *, coalesce(new, old) AS image FROM deliveries),
row_events AS (
    SELECT *, {json_string_sql("image", "$.id")} AS row_id FROM changes
    WHERE source_table IS NOT NULL AND ts_ms IS NOT NULL AND row_id IS NOT NULL)
"""


def _read_changes(
    spark: SparkSession, data_dir: str, source_table: str | None = None
) -> DataFrame:
    return parse_changes(topics(spark, data_dir).read(CHANGE_TOPIC), source_table)


def cdc_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the messages currently in the CDC topic as a single batch, without storing them."""
    return build_landing_rows(topics(spark, data_dir).read(CHANGE_TOPIC))


def cdc_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CDC topic into a landing table and return its rows without the load metadata columns."""
    landing_table = new_scratch_table(spark, "landed-changes")
    land_changes(topics(spark, data_dir), CHANGE_TOPIC, landing_table)
    return landing_table.read().drop("load_time", "load_day", "source_day")


LANDED_CHANGES_SQL = f"""{_CHANGES_CTES}
SELECT topic, partition_id, msg_offset, broker_time, coalesce(source_table, '') AS object_id,
       {_entries_sql("new")} AS data_update, {_entries_sql("old")} AS data_delete,
       if(ts_ms >= 0, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS source_time, malformed
FROM deliveries
"""


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock table's audit trail from the CDC stream, excluding changes made by the loader account."""
    history_table = new_scratch_table(spark, "stock-history")
    maintain_audit_trail(
        topics(spark, data_dir),
        CHANGE_TOPIC,
        "stock",
        STOCK_COLUMNS,
        history_table,
        LOADER_ACCOUNT,
    )
    return history_table.read().drop("history_day")


AUDIT_HISTORY_SQL = f"""{_CHANGES_CTES}
SELECT partition_id, msg_offset,
       CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS history_op,
       event_time AS history_timestamp, source_user AS author_op,
       image ->> 'id' AS id, image ->> 'product' AS product, image ->> 'store' AS store,
       image ->> 'qty' AS qty, image ->> 'cost' AS cost, image ->> 'counted_on' AS counted_on
FROM changes
WHERE source_table = 'stock' AND image IS NOT NULL AND source_user IS DISTINCT FROM 'svc_loader'
"""


def stream_cdc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC stream to a replica of all source tables and return the replica's final state."""
    events_table = new_scratch_table(spark, "replica")
    maintain_replica(
        topics(spark, data_dir),
        CHANGE_TOPIC,
        events_table,
        new_scratch_table(spark, "unusable-changes"),
    )
    return replica(events_table).read()


STREAM_CDC_UPSERT_SQL = f"""{_CHANGES_CTES}
SELECT source_table, row_id, event_time AS changed_at, list_sort({_entries_sql("new")}) AS image
FROM row_events
QUALIFY new IS NOT NULL AND row_number() OVER (
    PARTITION BY source_table, row_id ORDER BY ts_ms DESC, partition_id DESC, msg_offset DESC) = 1
"""


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each source row with its validity interval (SCD Type 2)."""
    return build_row_versions(row_events(_read_changes(spark, data_dir)))


ROW_VERSION_HISTORY_SQL = f"""{_CHANGES_CTES}
SELECT source_table, row_id, count(new) OVER timeline AS version_no, event_time AS valid_from,
       lead(event_time) OVER timeline AS valid_to, list_sort({_entries_sql("new")}) AS image
FROM row_events
WINDOW timeline AS (PARTITION BY source_table, row_id ORDER BY ts_ms, partition_id, msg_offset)
QUALIFY new IS NOT NULL
"""


def cdc_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each source column is changed, added or dropped in update events."""
    return count_column_changes(_read_changes(spark, data_dir))


CDC_COLUMN_CHANGES_SQL = f"""{_CHANGES_CTES},
updates AS (
    SELECT source_table, map_from_entries({_entries_sql("old")}) AS was,
           map_from_entries({_entries_sql("new")}) AS now
    FROM changes WHERE source_table IS NOT NULL AND old IS NOT NULL AND new IS NOT NULL),
members AS (SELECT *, unnest(list_distinct(map_keys(was) || map_keys(now))) AS column_name FROM updates)
SELECT source_table, column_name, count(*) AS updates,
       count(*) FILTER (NOT map_contains(was, column_name)) AS added,
       count(*) FILTER (NOT map_contains(now, column_name)) AS dropped,
       count(*) FILTER (map_contains(was, column_name) AND map_contains(now, column_name)
                        AND was[column_name] IS DISTINCT FROM now[column_name]) AS changed
FROM members GROUP BY ALL
"""


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the stock table's after-images to the warehouse schema and flag invalid values."""
    return extract_typed_after_images(
        _read_changes(spark, data_dir, "stock"), STOCK_MAPPING
    ).drop("topic")


CONFORM_COLUMNS_SQL = rf"""{_CHANGES_CTES},
stock AS (
    SELECT partition_id, msg_offset, new ->> 'id' AS stock_id, new ->> 'store' AS store_code,
           new ->> 'qty' AS qty, new ->> 'cost' AS cost, new ->> 'counted_on' AS counted
    FROM changes WHERE source_table = 'stock' AND new IS NOT NULL)
SELECT partition_id, msg_offset, stock_id, store_code,
       CASE WHEN regexp_full_match(qty, '-?\d+') THEN try_cast(qty AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(cost, '-?\d+(\.\d\d?)?') THEN try_cast(cost AS DECIMAL(15,2)) END AS unit_cost,
       CASE WHEN regexp_full_match(counted, '\d{{4}}-\d\d-\d\d') THEN try_cast(counted AS DATE) END AS counted_on,
       list_filter([if(counted IS NOT NULL AND counted_on IS NULL, 'counted_on', NULL),
                    if(qty IS NOT NULL AND quantity IS NULL, 'quantity', NULL),
                    if(cost IS NOT NULL AND unit_cost IS NULL, 'unit_cost', NULL)],
                   lambda bad: bad IS NOT NULL) AS bad_columns
FROM stock
"""


def cross_system_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product in the current price list to its latest CDC record by GUID."""
    _, prices = price_snapshots(spark, data_dir)
    products = prices.groupBy("product_id", "product_ref").agg(
        binary_to_guid("product_ref").alias("product_guid"),
        count("*").alias("price_rows"),
    )
    events = row_events(_read_changes(spark, data_dir, "products"))
    return match_against_cdc_state(
        products,
        "product_guid",
        events,
        {"name": "product_name", "category": "category"},
    )


CROSS_SYSTEM_KEY_JOIN_SQL = f"""{_CHANGES_CTES},
winners AS (
    SELECT lower(row_id) AS guid, new FROM row_events WHERE source_table = 'products'
    QUALIFY row_number() OVER (
        PARTITION BY lower(row_id) ORDER BY ts_ms DESC, partition_id DESC, msg_offset DESC) = 1),
products AS (
    SELECT product_id, product_ref, {guid_sql("product_ref")} AS product_guid, count(*) AS price_rows
    FROM price_snapshots WHERE snapshot_date = '2024-05-31' GROUP BY ALL)
SELECT products.*,
       CASE WHEN guid IS NULL THEN 'unknown' WHEN new IS NULL THEN 'deleted' ELSE 'matched' END AS match_status,
       new ->> 'name' AS product_name, new ->> 'category' AS category
FROM products LEFT JOIN winners ON guid = product_guid
"""
