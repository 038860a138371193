"""Change detection between the two price list snapshots."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.times import start_of_day
from tallyhouse.operators.drift import change_set, log_changes
from tallyhouse.operators.history import audit_snapshot, seed_history
from tallyhouse.operators.messages import MessageLayout, to_messages
from tallyhouse.operators.ordering import get_latest_per_key
from tallyhouse.operators.reconciliation import find_unmatched_rows
from tallyhouse.operators.snapshots import (
    find_changed_rows,
    deleted_rows,
    diff_snapshots,
    merge_changes,
    publish_diff,
)
from tallyhouse.plans.settings import (
    LOADER_ACCOUNT,
    NEW_SNAPSHOT,
    OLD_SNAPSHOT,
    PRICE_TOPIC,
    new_scratch_table,
    price_snapshots,
)
from tallyhouse.sources.baselines import Baseline
from tallyhouse.sources.topics import TableSink
from tallyhouse.workspace import scratch_path

logger = logging.getLogger(__name__)

KEY_COLUMNS = ["product_id", "store_code"]
VALUE_COLUMNS = ["price", "is_active", "note"]

PRICE_MESSAGE_LAYOUT = MessageLayout(
    topic=PRICE_TOPIC,
    key=KEY_COLUMNS,
    value={
        "product_id": "product",
        "store_code": "store",
        "price": "price",
        "is_active": "active",
        "note": "note",
    },
    headers={"operation": "operation"},
)

_DIFF_CTES = """
WITH old AS (SELECT * FROM price_snapshots WHERE snapshot_date = '2024-05-30'),
new AS (SELECT * FROM price_snapshots WHERE snapshot_date = '2024-05-31'),
deleted AS (
    SELECT product_id, store_code, price, is_active, note, changed_at, changed_by FROM old
    WHERE NOT EXISTS (
        SELECT 1 FROM new
        WHERE new.product_id = old.product_id AND new.store_code IS NOT DISTINCT FROM old.store_code)),
changed AS (
    SELECT product_id, store_code, price, is_active, note, changed_at, changed_by FROM new
    WHERE NOT EXISTS (
        SELECT 1 FROM old
        WHERE new.product_id = old.product_id AND new.store_code IS NOT DISTINCT FROM old.store_code
          AND new.price IS NOT DISTINCT FROM old.price AND new.is_active IS NOT DISTINCT FROM old.is_active
          AND new.note IS NOT DISTINCT FROM old.note)),
changes AS (SELECT *, 'del' AS operation FROM deleted UNION ALL SELECT *, 'upd' FROM changed)
"""


def _read_price_lists(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        df.select(*KEY_COLUMNS, *VALUE_COLUMNS, "changed_at", "changed_by")
        for df in price_snapshots(spark, data_dir)
    ]


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deletes (``del``) and upserts (``upd``) between the old and new price snapshots."""
    return diff_snapshots(
        *_read_price_lists(spark, data_dir), KEY_COLUMNS, KEY_COLUMNS + VALUE_COLUMNS
    )


SNAPSHOT_DIFF_SQL = _DIFF_CTES + "SELECT * FROM changes"


def withdrawn_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old prices whose (product, store) key is missing from the new snapshot."""
    return deleted_rows(*_read_price_lists(spark, data_dir), KEY_COLUMNS)


WITHDRAWN_PRICES_SQL = _DIFF_CTES + "SELECT * FROM deleted"


def changed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices inserted or updated in the new snapshot."""
    return find_changed_rows(
        *_read_price_lists(spark, data_dir), KEY_COLUMNS + VALUE_COLUMNS
    )


CHANGED_PRICES_SQL = _DIFF_CTES + "SELECT * FROM changed"


def price_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact serialized messages that :func:`snapshot_diff_publish` would send, without publishing them."""
    return to_messages(snapshot_diff(spark, data_dir), PRICE_MESSAGE_LAYOUT)


PRICE_CHANGE_MESSAGES_SQL = f"""{_DIFF_CTES}
SELECT 'prices.changes' AS topic, encode(product_id || ';' || coalesce(store_code, 'None')) AS msg_key,
       encode(json_object('product', product_id, 'store', store_code, 'price', price::VARCHAR,
                          'active', is_active, 'note', note)::VARCHAR) AS msg_value,
       [{{'key': 'operation', 'value': encode(operation)}}] AS headers
FROM changes
"""


def snapshot_diff_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price changes as keyed JSON messages, and return them as a consumer would decode them."""
    outbox = new_scratch_table(spark, "outbox")
    report = publish_diff(
        *_read_price_lists(spark, data_dir),
        KEY_COLUMNS,
        KEY_COLUMNS + VALUE_COLUMNS,
        PRICE_MESSAGE_LAYOUT,
        TableSink(outbox),
    )
    logger.info("price changes: %s", report)
    value_schema = (
        "product bigint, store string, price string, active boolean, note string"
    )
    return outbox.read().selectExpr(
        "topic",
        "string(msg_key) AS msg_key",
        "string(map_from_entries(headers).operation) AS operation",
        f"inline(array(from_json(string(msg_value), '{value_schema}')))",
    )


SNAPSHOT_DIFF_PUBLISH_SQL = f"""{_DIFF_CTES}
SELECT 'prices.changes' AS topic, product_id || ';' || coalesce(store_code, 'None') AS msg_key, operation,
       product_id AS product, store_code AS store, price::VARCHAR AS price, is_active AS active, note
FROM changes
"""


def audit_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a price history from the old snapshot, then record the new snapshot's changes and their authors."""
    old_df, new_df = _read_price_lists(spark, data_dir)
    history = new_scratch_table(spark, "price-history")
    seed_history(
        history,
        old_df.select(*KEY_COLUMNS, *VALUE_COLUMNS),
        start_of_day(OLD_SNAPSHOT),
        author="setup",
    )
    audit_snapshot(
        history,
        old_df,
        new_df,
        KEY_COLUMNS,
        VALUE_COLUMNS,
        start_of_day(NEW_SNAPSHOT),
        "changed_by",
        LOADER_ACCOUNT,
    )
    return history.read()


AUDIT_FROM_SNAPSHOTS_SQL = f"""{_DIFF_CTES}
SELECT 'INSERT' AS history_op, TIMESTAMPTZ '2024-05-30 00:00:00+00' AS history_timestamp,
       'setup' AS author_op, product_id, store_code, price, is_active, note
FROM old
UNION ALL
SELECT CASE WHEN operation = 'del' THEN 'DELETE'
            WHEN EXISTS (SELECT 1 FROM old WHERE old.product_id = changes.product_id
                         AND old.store_code IS NOT DISTINCT FROM changes.store_code) THEN 'UPDATE'
            ELSE 'INSERT' END,
       TIMESTAMPTZ '2024-05-31 00:00:00+00', CASE WHEN operation = 'upd' THEN changed_by END,
       product_id, store_code, price, is_active, note
FROM changes WHERE operation = 'del' OR changed_by IS DISTINCT FROM 'svc_loader'
"""


def change_set_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the old price list, deduplicated by key, and update it by merging a stored change set."""
    compare_columns = [*KEY_COLUMNS, "price", "is_active"]
    old_df, new_df = (
        get_latest_per_key(
            df.select(*compare_columns, "changed_at"),
            KEY_COLUMNS,
            ["changed_at", "price", "is_active"],
        )
        for df in price_snapshots(spark, data_dir)
    )
    target = new_scratch_table(spark, "prices")
    changes_table = new_scratch_table(spark, "change-set")
    target.recreate(old_df.withColumn("last_action", lit("kept")))
    changes_table.recreate(
        diff_snapshots(
            target.read().drop("last_action"), new_df, KEY_COLUMNS, compare_columns
        )
    )
    report = merge_changes(target, changes_table.read(), KEY_COLUMNS, "last_action")
    logger.info("price merge: %s", report)
    return target.read()


CHANGE_SET_MERGE_SQL = """
WITH reduced AS (
    SELECT * FROM price_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, product_id, store_code
        ORDER BY changed_at DESC NULLS LAST, price DESC NULLS LAST, is_active DESC NULLS LAST) = 1),
compared AS (
    SELECT new.*, old.changed_at AS old_changed_at,
           CASE WHEN old.product_id IS NULL THEN 'inserted'
                WHEN new.price IS DISTINCT FROM old.price OR new.is_active IS DISTINCT FROM old.is_active
                THEN 'updated' ELSE 'kept' END AS last_action
    FROM (SELECT * FROM reduced WHERE snapshot_date = '2024-05-31') new
    LEFT JOIN (SELECT * FROM reduced WHERE snapshot_date = '2024-05-30') old
      ON new.product_id = old.product_id AND new.store_code IS NOT DISTINCT FROM old.store_code)
SELECT product_id, store_code, price, is_active,
       if(last_action = 'kept', old_changed_at, changed_at) AS changed_at, last_action
FROM compared
"""


def baseline_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price change set against a bucketed baseline, without shuffling the baseline."""
    baseline = Baseline(spark, scratch_path(spark, "price-baseline"))
    change_log = new_scratch_table(spark, "price-changes")
    for day, prices_df in zip(
        (OLD_SNAPSHOT, NEW_SNAPSHOT), price_snapshots(spark, data_dir), strict=True
    ):
        log_changes(
            prices_df.select(*KEY_COLUMNS, *VALUE_COLUMNS),
            start_of_day(day),
            KEY_COLUMNS,
            change_set(VALUE_COLUMNS),
            baseline,
            change_log,
        )
    return change_log.read()


BASELINE_DIFF_SQL = f"""{_DIFF_CTES}
SELECT TIMESTAMPTZ '2024-05-31 00:00:00+00' AS taken_at, product_id, store_code, price, is_active, note, operation
FROM changes
"""


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose counts differ between snapshots. Unlike a change set, this detects added or lost duplicates."""
    unmatched_df = find_unmatched_rows(*_read_price_lists(spark, data_dir))
    return unmatched_df.selectExpr(
        "row.*", "source_rows AS old_rows", "copy_rows AS new_rows"
    )


EXTRACT_RECONCILIATION_SQL = """
SELECT product_id, store_code, price, is_active, note, changed_at, changed_by,
       count(*) FILTER (snapshot_date = '2024-05-30') AS old_rows,
       count(*) FILTER (snapshot_date = '2024-05-31') AS new_rows
FROM price_snapshots GROUP BY ALL HAVING old_rows <> new_rows
"""
