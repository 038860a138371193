"""Generate a copy of the sample tables with additional fuzzed rows.

Fuzzed rows are sample rows modified to include nulls, blank strings, values from other rows and duplicate elements.
Values nested in lists, maps and structs are fuzzed too.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.raw_tables import SCHEMAS, table_path

NON_NULLABLE_COLUMNS = {
    "access_entries": "entry_kind",
    "directory_entries": "attrs",
    "price_snapshots": "product_id product_ref snapshot_date",
    "topic_messages": "topic partition_id broker_time",
    "bucket_objects": "content modified_at",
    "catalog_relations": """exported_at database_name schema_name rel_name relkind owner_name rel_columns
        rel_indexes trigger_names""",
    "db_sessions": "snapshot_id snapshot_at",
    "db_locks": "snapshot_id locktype lock_mode is_granted",
    "metric_samples": "metric_name sample_time",
    "model_requests": "request_id received_at caller_id endpoint",
    "customer": "",
    "orders": "",
}

# Distinct rows must have distinct keys, so each fuzzed row gets a new key value.
KEY_COLUMNS = {
    "directory_entries": "dn",
    "topic_messages": "msg_offset",
    "bucket_objects": "object_key",
    "catalog_relations": "rel_oid",
    "db_sessions": "pid",
    "metric_samples": "host",
    "model_requests": "text_id",
    "customer": "c_custkey",
    "orders": "o_orderkey",
}


def _fuzz_value(
    value, data_type: pa.DataType, rng: random.Random, nullable: bool = True
):
    if value is None or (nullable and rng.random() < 0.15):
        return None
    if pa.types.is_map(data_type):
        return [
            (key, _fuzz_value(item, data_type.item_type, rng)) for key, item in value
        ]
    if pa.types.is_list(data_type):
        return [
            _fuzz_value(item, data_type.value_type, rng)
            for item in value + value[: rng.randrange(2)]
        ]
    if pa.types.is_struct(data_type):
        return {
            field.name: _fuzz_value(value[field.name], field.type, rng)
            for field in data_type
        }
    if pa.types.is_string(data_type) and rng.random() < 0.1:
        return rng.choice(
            ["", " ", value.upper(), value + "\n", value + ".x", value + '\r\n"q",\\']
        )
    return value


def write_fuzzed_copy(source_dir: str, target_dir: Path) -> str:
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        rows, required = table.to_pylist(), (
            NON_NULLABLE_COLUMNS[name].split()
            if name in NON_NULLABLE_COLUMNS
            else table.column_names
        )
        for index, base_row in enumerate(rng.sample(rows, len(rows) // 4)):
            mixed_row = {
                key: (rng.choice(rows) if rng.random() < 0.1 else base_row)[key]
                for key in base_row
            }
            row = {
                f.name: _fuzz_value(
                    mixed_row[f.name], f.type, rng, f.name not in required
                )
                for f in table.schema
            }
            if key := KEY_COLUMNS.get(name):
                row[key] = (
                    f"{index}.{base_row[key]}"
                    if isinstance(base_row[key], str)
                    else 10**9 + index
                )
            rows.append(row)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(target_dir, name)
        )
    return str(target_dir)
