"""Build bucket inventories and sync buckets, including across object stores."""

import shutil
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
)

from tallyhouse.sources.key_ranges import PAGE_SIZE
from tallyhouse.sources.objects import Bucket, Listing
from tallyhouse.workspace import pin

_CHUNK_BYTES = 4 * 2**20


def _objects_equal(source: Bucket, target: Bucket, key: str) -> bool:
    with source.open(key) as source_file, target.open(key) as target_file:
        while chunk := source_file.read(_CHUNK_BYTES):
            if chunk != target_file.read(len(chunk)):
                return False
    return True


def _sync_object(
    source: Bucket,
    target: Bucket,
    key: str,
    source_bytes: int | None,
    target_bytes: int | None,
) -> str:
    if source_bytes is None:
        return "target_only"
    if source_bytes == target_bytes and _objects_equal(source, target, key):
        return "unchanged"
    with source.open(key) as source_file, target.create(key) as target_file:
        shutil.copyfileobj(source_file, target_file, _CHUNK_BYTES)
    return "added" if target_bytes is None else "replaced"


def sync_bucket(
    spark: SparkSession, source: str | Bucket, target: str | Bucket, prefix: str = ""
) -> DataFrame:
    """Copy objects under a key prefix that are missing from the target or differ in content. Nothing is deleted.

    Returns each ``object_key`` in the target with its ``action``: ``added``, ``replaced``, ``unchanged`` or
    ``target_only``. Only keys and sizes are shuffled; tasks stream the contents between stores. Object writes are
    atomic, so an interrupted run is safe to retry. Objects already copied by a failed task are reported as unchanged.
    """
    source_listing = Listing(spark, source, prefix)
    target_listing = Listing(spark, target, prefix)
    source, target = source_listing.bucket, target_listing.bucket

    def sync_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            actions = [
                _sync_object(source, target, *row)
                for row in zip(*batch.to_pydict().values(), strict=True)
            ]
            yield pa.record_batch(
                {"object_key": batch["object_key"], "action": actions}
            )

    sizes = source_listing.files.join(
        target_listing.files.withColumnRenamed("size_bytes", "target_bytes"),
        "object_key",
        "full",
    )
    return pin(
        sizes.repartition(source_listing.tasks).mapInArrow(
            sync_partition, "object_key string, action string"
        )
    )


def build_bucket_inventory(
    spark: SparkSession,
    bucket: str | Bucket,
    prefix: str = "",
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return object counts and sizes per folder, optionally filtered by key prefix, using only the bucket listing.

    A folder is a ``prefix`` that is empty or ends in a slash, and its ``depth`` is its number of slashes. Objects are
    pre-aggregated per folder, and only those totals are rolled up to ancestor folders.
    """
    files = Listing(spark, bucket, prefix, page_size=page_size).files
    folder_totals = files.groupBy(
        regexp_extract("object_key", "(?s)^.*/", 0).alias("folder")
    ).agg(
        count("*").alias("objects"),
        F.sum("size_bytes").alias("bytes"),
        F.max("size_bytes").alias("largest"),
    )
    depths = explode(sequence(lit(0), regexp_count("folder", lit("/")))).alias("depth")
    ancestor_prefix = expr(
        "if(depth = 0, '', concat(substring_index(folder, '/', depth), '/'))"
    )
    return (
        folder_totals.select("*", depths)
        .withColumn("prefix", ancestor_prefix)
        .groupBy("prefix", "depth")
        .agg(
            F.sum("objects").alias("objects"),
            F.sum(expr("if(folder = prefix, objects, 0)")).alias("direct_objects"),
            F.sum("bytes").alias("total_bytes"),
            F.max("largest").alias("largest_bytes"),
        )
    )
