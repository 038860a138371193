"""Shared schema for the untyped records read from CSV files and workbooks.

``cells`` holds the requested columns in the requested order. If a record or a whole file cannot be read,
``problem`` holds the reason and ``raw_text`` preserves the raw input. ``sheet_row`` is only set for workbooks.
"""

from collections.abc import Sequence
from itertools import count

import pyarrow as pa

RECORD_SCHEMA = "object_key string, sheet_row int, cells array<string>, problem string, raw_text string"

_FIELD_TYPES = {
    "sheet_row": pa.int32(),
    "cells": pa.list_(pa.string()),
    "problem": pa.string(),
    "raw_text": pa.string(),
}


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Make column names unique: a second ``amount`` becomes ``amount_2``, or gets the next unused suffix."""
    unique_names, used_names = {}, set(header)
    for name in header:
        if name in unique_names:
            name = next(
                candidate
                for suffix in count(2)
                if (candidate := f"{name}_{suffix}") not in used_names
            )
            used_names.add(name)
        unique_names[name] = None
    return list(unique_names)


def build_record_batch(
    object_key: str, **columns: Sequence | pa.Array
) -> pa.RecordBatch:
    """Build a record batch for one file, filling omitted columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = {
        name: (
            pa.array(columns[name], data_type)
            if name in columns
            else pa.nulls(num_rows, data_type)
        )
        for name, data_type in _FIELD_TYPES.items()
    }
    return pa.record_batch({"object_key": pa.repeat(object_key, num_rows), **arrays})
