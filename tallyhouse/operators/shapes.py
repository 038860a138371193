"""Profile JSON documents and infer their schema from path, value type and frequency statistics.

Path counts are pre-aggregated within each task and then summed by Spark, so shuffle size scales with the number of
distinct paths rather than the number of documents. Every document is parsed, regardless of its depth or size.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from types import NoneType

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, struct
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.errors import EmptyDataError, SchemaMismatchError
from tallyhouse.functions.columns import column, quoted
from tallyhouse.functions.json_text import decode_utf8
from tallyhouse.functions.json_tokens import read_json

DEPTH, MAX_PATHS, MIN_SHARE = 32, 2_000, 0.9

PathSteps = tuple[str | None, ...]
"""The segments of a JSON path: a field name for each object key, and None for an array element."""

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    NoneType: "null",
}

_PATH_COUNTS_SCHEMA = pa.schema(
    {
        "group": pa.list_(pa.string()),
        "steps": pa.list_(pa.string()),
        "kind": pa.string(),
        "documents": pa.int64(),
        "occurrences": pa.int64(),
    }
)


class _RawNumber(str):
    """A JSON number literal, preserved as its source text."""

    @property
    def kind(self) -> str:
        if self.lstrip("-").isdigit():
            return (
                "integer"
                if len(self) <= 20 and -(2**63) <= int(self) < 2**63
                else "huge number"
            )
        return "fraction" if math.isfinite(float(self)) else "huge number"


def _values(text: str | None, depth: int) -> list[tuple[PathSteps, str]]:
    """Return the path and JSON type of each value in a document."""
    try:
        stack = [((), read_json(text or "", _RawNumber))]
        typed_paths = []
    except ValueError:
        return [((), "malformed")]
    while stack:
        path, value = stack.pop()
        typed_paths.append(
            (path, json_type := _JSON_TYPE_NAMES.get(type(value)) or value.kind)
        )
        if json_type == "object" and len(path) < depth:
            stack.extend(((*path, name), child) for name, child in value.items())
        elif json_type == "array" and len(path) < depth:
            stack.extend(((*path, None), element) for element in value)
    return typed_paths


def profile_paths(
    df: DataFrame, json_col: str, group_cols: Sequence[str] = (), depth: int = DEPTH
) -> DataFrame:
    """Count the ``documents`` and total ``occurrences`` for each JSON ``path`` and value type (``kind``).

    Paths are formatted like ``$.items[].qty``; ``steps`` disambiguates field names that contain dots or brackets.
    ``group_cols`` are cast to strings and each group is profiled separately. Invalid JSON is reported as ``malformed``
    at ``$``, and null inputs are skipped. For duplicate keys, the last value is used. Traversal stops at ``depth``
    levels, where an object or array counts as a single value.
    """

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_counts, occurrences = defaultdict(Counter), defaultdict(Counter)
            for group, text in zip(
                map(tuple, batch["group"].to_pylist()),
                batch["text"].to_pylist(),
                strict=True,
            ):
                occurrences[group].update(typed_paths := _values(text, depth))
                doc_counts[group].update(set(typed_paths))
            rows = [
                dict(
                    zip(
                        _PATH_COUNTS_SCHEMA.names,
                        (group, *key, doc_counts[group][key], count),
                        strict=True,
                    )
                )
                for group, path_counts in occurrences.items()
                for key, count in path_counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, _PATH_COUNTS_SCHEMA)

    group = array(*(column(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )
    json_df = df.where(column(json_col).isNotNull()).select(
        group.alias("group"), decode_utf8(json_col).alias("text")
    )
    grouped = json_df.mapInArrow(
        count_paths, from_arrow_schema(_PATH_COUNTS_SCHEMA)
    ).groupBy("group", "steps", "kind")
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("documents", "occurrences"))
    ).selectExpr(
        *(
            f"`group`[{index}] AS {quoted(name)}"
            for index, name in enumerate(group_cols)
        ),
        "concat('$', array_join(transform(steps, step -> concat('.', step)), '', '[]')) AS path",
        *_PATH_COUNTS_SCHEMA.names[1:],
    )


def _infer_leaf_type(json_types: set[str]) -> DataType:
    if json_types == {"boolean"}:
        return BooleanType()
    if json_types and json_types <= {"integer", "fraction"}:
        return DoubleType() if "fraction" in json_types else LongType()
    return StringType()


def infer_json_schema(
    df: DataFrame,
    json_col: str,
    min_share: float = MIN_SHARE,
    max_paths: int = MAX_PATHS,
    depth: int = DEPTH,
) -> StructType:
    """Infer a schema for ``flatten_documents`` from all JSON objects in a column, with fields sorted by name.

    A path is inferred as a struct or array if at least ``min_share`` of its non-null values have that type; documents
    with another type at that path will not match the schema. Other paths get the narrowest of boolean, bigint, double
    and string that fits all their values, with string as the fallback. More than ``max_paths`` paths raises
    :class:`SchemaMismatchError`, since that indicates dynamic keys rather than a fixed set of fields.
    """
    profile = profile_paths(df, json_col, depth=depth).where(
        "get(steps, 0) IS NOT NULL"
    )
    paths = (
        profile.groupBy("steps")
        .agg(collect_list(struct("kind", "occurrences")))
        .limit(max_paths + 1)
        .collect()
    )
    if len(paths) > max_paths:
        raise SchemaMismatchError(
            f"{json_col} has more than {max_paths} paths; flatten it into paths and values instead"
        )
    if not paths:
        raise EmptyDataError(f"{json_col} has no JSON object with a member")
    type_counts, field_names = {}, defaultdict(list)
    for path, counts in paths:
        type_counts[tuple(path)] = Counter(
            {json_type: count for json_type, count in counts if json_type != "null"}
        )
        if path[-1] is not None:
            field_names[tuple(path[:-1])].append(path[-1])

    def build_struct(path: PathSteps) -> StructType:
        return StructType(
            [
                StructField(name, infer_type((*path, name)))
                for name in sorted(field_names[path])
            ]
        )

    def infer_type(path: PathSteps) -> DataType:
        min_count = min_share * type_counts[path].total()
        if path in field_names and type_counts[path]["object"] >= min_count:
            return build_struct(path)
        if (*path, None) in type_counts and type_counts[path]["array"] >= min_count:
            return ArrayType(infer_type((*path, None)))
        return _infer_leaf_type(set(type_counts[path]))

    return build_struct(())
