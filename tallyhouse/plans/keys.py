"""Conversions between binary IDs and GUIDs for the price list and the CDC feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.json_text import decode_utf8
from tallyhouse.functions.keys import (
    ID_LENGTHS,
    binary_to_guid,
    guid_to_binary,
    guid_to_hex,
    hex_to_guid,
)
from tallyhouse.operators.conform import normalize_binary_columns
from tallyhouse.plans.settings import CHANGE_TOPIC, topics
from tallyhouse.sources.raw_tables import read_table


def guid_sql(binary_col: str) -> str:
    """Build a DuckDB expression that converts a binary ID to a GUID."""
    return rf"""CASE WHEN octet_length({binary_col}) > 16 THEN lower(hex({binary_col}))
        ELSE regexp_replace(lpad(lower(hex({binary_col})), 32, '0'),
                            '(.{{4}})(.{{12}})(.{{4}})(.{{4}})(.{{8}})', '\5-\4-\3-\1-\2') END"""


def binary_keys_to_guid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the product, document and supplier IDs of each price row to GUIDs."""
    return read_table(spark, data_dir, "price_snapshots").select(
        "product_id",
        "store_code",
        "snapshot_date",
        binary_to_guid("product_ref").alias("product_guid"),
        binary_to_guid("doc_ref").alias("doc_guid"),
        hex_to_guid("supplier_hex").alias("supplier_guid"),
    )


BINARY_KEYS_TO_GUID_SQL = f"""
SELECT product_id, store_code, snapshot_date, {guid_sql("product_ref")} AS product_guid,
       {guid_sql("doc_ref")} AS doc_guid, {guid_sql("supplier_ref")} AS supplier_guid
FROM (
    SELECT *, CASE WHEN regexp_full_match(supplier_hex, '(0x)?([0-9a-fA-F]{{2}})*')
                   THEN try(unhex(regexp_replace(supplier_hex, '^0x', ''))) END AS supplier_ref
    FROM price_snapshots)
"""


def prices_with_guids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price snapshots with every binary column converted to a GUID string."""
    return normalize_binary_columns(read_table(spark, data_dir, "price_snapshots"))


PRICES_WITH_GUIDS_SQL = f"""
SELECT * REPLACE ({guid_sql("product_ref")} AS product_ref, {guid_sql("doc_ref")} AS doc_ref)
FROM price_snapshots
"""


def guid_keys_to_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct CDC message key to the source system's binary ID and its full and truncated hex forms."""
    keys = (
        topics(spark, data_dir)
        .read(CHANGE_TOPIC)
        .select(decode_utf8("msg_key").alias("guid"))
        .dropna()
        .distinct()
    )
    hex_cols = (
        guid_to_hex("guid", length).alias(f"hex_{length}") for length in ID_LENGTHS
    )
    return keys.select("guid", guid_to_binary("guid").alias("ref"), *hex_cols)


GUID_KEYS_TO_BINARY_SQL = r"""
WITH keys AS (SELECT DISTINCT try(decode(msg_key)) AS guid FROM topic_messages WHERE topic = 'erp.cdc'),
ids AS (
    SELECT guid, replace(guid, '-', '') AS plain,
           CASE WHEN regexp_full_match(plain, '[0-9a-fA-F]{32}')
                THEN upper(regexp_replace(plain, '(.{8})(.{4})(.{4})(.{16})', '\4\3\2\1')) END AS digits
    FROM keys WHERE guid IS NOT NULL)
SELECT guid, unhex(digits) AS ref, '0x' || digits AS hex_16, '0x' || right(digits, 16) AS hex_8,
       '0x' || right(digits, 8) AS hex_4
FROM ids
"""
