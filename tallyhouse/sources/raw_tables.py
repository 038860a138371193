"""Explicit schemas for the warehouse's raw tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "query_log": """
        query_id string, hostname string, event_type tinyint, event_date date, event_time timestamp,
        user_name string, query_kind string, query_text string, normalized_query_hash decimal(20,0),
        table_names array<string>, query_duration_ms bigint, read_rows bigint, read_bytes bigint,
        memory_usage bigint, exception_code int, exception_text string,
        profile_events map<string,bigint>, query_settings map<string,string>""",
    "access_entries": """
        entry_kind string, user_name string, role_name string, granted_role_name string,
        inherit_profile string, access_type string, database_name string, table_name string""",
    "directory_entries": "dn string, attrs map<string,array<string>>",
    "price_snapshots": """
        product_id bigint, store_code string, snapshot_date date, product_ref binary, doc_ref binary,
        supplier_hex string, price decimal(15,2), is_active boolean, valid_from date, valid_to date,
        changed_at timestamp, changed_by string, note string""",
    "topic_messages": """
        topic string, partition_id bigint, msg_offset bigint, broker_time timestamp, msg_key binary,
        msg_value binary, headers array<struct<key:string,value:binary>>""",
    "bucket_objects": "object_key string, modified_at timestamp, content binary",
    "catalog_relations": """
        rel_oid bigint, exported_at timestamp, database_name string, schema_name string, rel_name string,
        relkind string, owner_name string, view_text string, rel_comment string,
        rel_columns array<struct<attnum:int,attname:string,col_comment:string>>,
        rel_indexes array<struct<index_text:string,index_bytes:bigint>>,
        trigger_names array<string>, heap_bytes bigint, toast_bytes bigint""",
    "catalog_depends": "source_oid bigint, dependent_oid bigint, source_attnum int, deptype string",
    "db_sessions": """
        snapshot_id bigint, snapshot_at timestamp, datid bigint, datname string, pid bigint,
        leader_pid bigint, usesysid bigint, usename string, application_name string, client_addr string,
        client_hostname string, client_port int, backend_start timestamp, xact_start timestamp,
        query_start timestamp, state_change timestamp, wait_event_type string, wait_event string,
        session_state string, backend_xid bigint, backend_xmin bigint, query_id bigint,
        query_text string, backend_type string""",
    "db_locks": """
        snapshot_id bigint, pid bigint, locktype string, relation_oid bigint, transactionid bigint,
        lock_mode string, is_granted boolean""",
    "metric_samples": """
        host string, metric_name string, cpu string, cpu_mode string, sample_time timestamp,
        sample_value double""",
    "model_requests": """
        text_id bigint, request_id bigint, received_at timestamp, caller_id string, endpoint string,
        prompt string, model_name string, response string, input_tokens int, output_tokens int""",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a raw table, which may be a single file or a folder of files."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
