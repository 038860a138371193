"""Structured Streaming source for Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import Location

# Size each micro-batch to give every core about two full scan tasks.
_CHUNK_BYTES_PER_CORE = 256 * 2**20


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a directory of incoming files, in size-limited micro-batches."""
    location = Location(spark, path)
    parent_dir, _, file_name = location.uri.rpartition("/")
    max_batch_bytes = (
        max_batch_bytes or _CHUNK_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # By default Spark ignores files a week older than the newest one, which could drop late-arriving copies.
    reader = reader.option("maxFileAge", "36500d")
    # The file source accepts only directories and globs, so match a single file with a glob.
    return reader.parquet(
        f"{parent_dir}/{{{file_name}}}" if location.is_file() else location.uri
    )
