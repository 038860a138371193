"""Reconcile a copy against its source and find mismatched rows without a full shuffle of either table.

Each row is hashed to a 64-bit digest and bucketed by its leading bits. Tasks sum the digests per bucket, negating those
from the copy, so matching rows cancel out and only the checksums are shuffled. While mismatched buckets contain many
rows, further scans split them into finer buckets. Only the remaining rows are then shuffled and compared by value.

Tables are compared as multisets: no key is required, row order is ignored, and duplicates are counted. Null equals
null, NaN equals NaN, and maps are compared regardless of entry order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    map_entries,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tallyhouse.errors import CopyMismatchError, SchemaMismatchError
from tallyhouse.functions.columns import quoted
from tallyhouse.workspace import pin_and_measure

COMPARED_ROWS = 10_000_000
"""Row count up to which a direct comparison is cheaper than rescanning both tables with finer buckets."""

_BUCKET_BITS = (12, 24, 36)

_BROADCAST_BUCKETS = 2**20


def _to_comparable(value: Column, kind: DataType) -> Column:
    """Normalise a value for use as a grouping key, converting maps to sorted entry arrays and variants to JSON."""
    match kind:
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            return sort_array(_to_comparable(map_entries(value), ArrayType(entry_type)))
        case ArrayType():
            return transform(value, lambda item: _to_comparable(item, kind.elementType))
        case StructType():
            fields = [
                _to_comparable(value[field.name], field.dataType).alias(field.name)
                for field in kind
            ]
            return when(value.isNotNull(), struct(fields))
        case VariantType():
            return to_json(value)
        case _:
            return value


def _null_aware_hash(value: Column, kind: DataType) -> Column:
    """Hash a value including its null positions. Spark's hash skips nulls, so ``(1, null)`` and ``(null, 1)`` collide."""
    match kind:
        case ArrayType():
            parts = [
                transform(value, lambda item: _null_aware_hash(item, kind.elementType))
            ]
        case StructType():
            parts = [
                _null_aware_hash(value[field.name], field.dataType) for field in kind
            ]
        case _:
            parts = [value]
    return xxhash64(value.isNull(), *parts)


def _union_with_signs(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Union both tables as ``row`` structs with widened types, adding ``digest`` and ``sign`` (source 1, copy -1)."""
    if sorted(source.columns) != sorted(copy.columns):
        raise SchemaMismatchError(
            f"the copy has the columns {copy.columns}, not {source.columns}"
        )
    row = struct(*map(quoted, source.columns)).alias("row")
    combined = source.select(row, lit(1).alias("sign")).union(copy.select(row, lit(-1)))
    combined = combined.withColumn(
        "row", _to_comparable(col("row"), combined.schema["row"].dataType)
    )
    return combined.withColumn(
        "digest", _null_aware_hash(col("row"), combined.schema["row"].dataType)
    )


def _filter_mismatched_buckets(df: DataFrame, compared_rows: int) -> DataFrame:
    """Filter to rows in mismatched buckets, refining the buckets as needed while they are few enough to broadcast."""
    candidates = df
    # Sum the 32-bit halves of the digest separately to avoid overflow.
    is_mismatch = expr(
        "sum(sign) <> 0 OR sum(sign * (digest >> 32)) <> 0 OR sum(sign * (digest & 4294967295)) <> 0"
    )
    for bits in _BUCKET_BITS:
        bucket = shiftright("digest", 64 - bits)
        bucket_stats = candidates.groupBy(bucket.alias("bucket")).agg(
            is_mismatch.alias("differs"), count("*").alias("rows")
        )
        mismatched, num_buckets, num_rows = pin_and_measure(
            bucket_stats.filter("differs"), count("*"), F.sum("rows")
        )
        if not num_buckets:
            return df.limit(0)
        if num_buckets > _BROADCAST_BUCKETS:
            break
        candidates = df.join(
            broadcast(mismatched), bucket == col("bucket"), "left_semi"
        )
        if num_rows <= compared_rows:
            break
    return candidates


def find_unmatched_rows(
    source: DataFrame, copy: DataFrame, compared_rows: int = COMPARED_ROWS
) -> DataFrame:
    """Return each distinct ``row`` whose counts in the two tables, ``source_rows`` and ``copy_rows``, differ.

    Columns are matched by name. Identical tables, including empty ones, take one scan and return no rows. Tables that
    differ are rescanned, so they must not change during the comparison. ``compared_rows`` affects only performance.
    """
    counts = (
        count_if(col("sign") == sign).alias(name)
        for name, sign in (("source_rows", 1), ("copy_rows", -1))
    )
    candidates = _filter_mismatched_buckets(
        _union_with_signs(source, copy), compared_rows
    )
    return candidates.groupBy("row").agg(*counts).filter("source_rows <> copy_rows")


def verify_copy(source: DataFrame, copy: DataFrame) -> None:
    """Raise :class:`CopyMismatchError` unless every row occurs the same number of times in the source and the copy."""
    diff_sums = (
        f"sum(greatest({diff}, 0))"
        for diff in ("source_rows - copy_rows", "copy_rows - source_rows")
    )
    num_missing, num_extra = (
        find_unmatched_rows(source, copy).selectExpr(*diff_sums).first()
    )
    if num_missing or num_extra:
        raise CopyMismatchError(
            f"rows of the source that the copy lacks: {num_missing}; rows beyond them: {num_extra}"
        )
