"""A sorted index of web captures, where a lookup reads only the blocks that may contain a match.

Each capture is one CDXJ line: a SURT (reversed-host) URL key, a timestamp, and the record's location as JSON. Lines are
range-partitioned into shard files and compressed in blocks, one gzip member each. Each shard has a sidecar sparse
index with the first key and byte range of every block. A lookup uses binary search to find the candidate shards and
then their blocks, reads those byte ranges, and searches within them.
"""

import gzip
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    from_json,
    inline,
    lit,
    lower,
    split,
    struct,
    to_json,
    transform,
)

from tallyhouse.llm.urls import reversed_host, surt_key
from tallyhouse.sources.objects import Bucket

LINES_PER_BLOCK = 256

LOCATION = "filename string, offset bigint, length bigint"

_SHARD_SCHEMA = "part bigint, file string, first_key string"


def of_url(url: Column | str) -> Column:
    """Return the index prefix for a URL, canonicalized so that equivalent URLs match."""
    return concat(surt_key(url), lit(" "))


def of_domain(domain: Column | str) -> Column:
    """Return the index prefixes for a host and its subdomains, exploded into two rows."""
    return explode(
        transform(
            lit([")", ","]), lambda suffix: concat(reversed_host(lower(domain)), suffix)
        )
    )


def _find_prefix_range(prefix: str, lines: Sequence[str]) -> range:
    return range(
        bisect_left(lines, prefix),
        bisect_right(lines, prefix, key=lambda line: line[: len(prefix)]),
    )


def _find_parts_for_prefix(prefix: str, first_keys: Sequence[str]) -> range:
    """Find the sorted shards or blocks that start with the prefix, plus the previous one, which may end in matches."""
    matching = _find_prefix_range(prefix, first_keys)
    return range(max(matching.start - 1, 0), matching.stop)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )


def partition_by_extent(df: DataFrame, file_col: str, extent_bytes: int) -> DataFrame:
    """Repartition byte ranges by file and by the extent containing their ``offset``, sorted for sequential reads.

    The partition count is explicit because AQE would size partitions by these rows, not by the data they fetch.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        num_partitions, file_col, floor(col("offset") / extent_bytes)
    ).sortWithinPartitions(file_col, "offset")


class CaptureIndex:
    """An index stored in a folder. Its ``shards`` table is written last and lists only files from successful tasks."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._bucket = Bucket.at(spark, folder)
        self._shards_path = f"{self._bucket.uri}/shards"

    def write(
        self, captures: DataFrame, lines_per_block: int = LINES_PER_BLOCK
    ) -> None:
        """Index captures with a ``url``, a 14-digit ``timestamp`` and ``LOCATION`` columns. The input is read twice.

        The sort key is the whole line, so even the captures of a single URL can be spread across shards.
        """
        bucket = self._bucket

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lines = (line for (line,) in _rows(batches))
            part_id = TaskContext.get().partitionId()
            block_index = []
            if not (block := list(islice(lines, lines_per_block))):
                return
            filename = f"cdx-{part_id:06d}-{uuid.uuid4().hex[:12]}.gz"
            with bucket.create(filename) as file:
                while block:
                    compressed = gzip.compress(
                        "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
                    )
                    block_index.append(
                        (
                            block[0][: block[0].index(" ") + 1],
                            file.tell(),
                            len(compressed),
                        )
                    )
                    file.write(compressed)
                    block = list(islice(lines, lines_per_block))
            with bucket.create(f"{filename}.json") as file:
                file.write(json.dumps(block_index).encode())
            yield pa.record_batch(
                {
                    "part": [part_id],
                    "file": [filename],
                    "first_key": [block_index[0][0]],
                }
            )

        payload = to_json(struct("url", "filename", "offset", "length"))
        lines = captures.select(
            concat_ws(" ", surt_key("url"), "timestamp", payload).alias("line")
        ).orderBy("line")
        lines.mapInArrow(write_shard, _SHARD_SCHEMA).repartition(1).write.parquet(
            self._shards_path
        )

    def blocks(self, prefixes: DataFrame) -> DataFrame:
        """Return the ``file``, ``offset`` and ``length`` of the candidate blocks for each distinct ``prefix``."""
        # Safe to collect: one row per writer task, comparable to the range bounds Spark held to partition the index.
        shards = sorted(
            self._spark.read.schema(_SHARD_SCHEMA).parquet(self._shards_path).collect()
        )
        bucket = self._bucket
        files = [row.file for row in shards]
        shard_keys = [row.first_key for row in shards]

        def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lookups = (
                (shard, prefix)
                for (prefix,) in _rows(batches)
                for shard in _find_parts_for_prefix(prefix, shard_keys)
            )
            for shard, shard_lookups in groupby(lookups, itemgetter(0)):
                block_index = json.loads(bucket.read(f"{files[shard]}.json"))
                block_keys = [key for key, _, _ in block_index]
                candidates = (
                    (files[shard], *block_index[block][1:], prefix)
                    for _, prefix in shard_lookups
                    for block in _find_parts_for_prefix(prefix, block_keys)
                )
                while chunk := list(islice(candidates, 10_000)):
                    yield pa.record_batch(
                        list(zip(*chunk, strict=True)),
                        ["file", "offset", "length", "prefix"],
                    )

        sorted_prefixes = (
            prefixes.select("prefix").dropna().distinct().orderBy("prefix")
        )
        return sorted_prefixes.mapInArrow(
            find_blocks, "file string, offset bigint, length bigint, prefix string"
        )

    def look_up(self, prefixes: DataFrame) -> DataFrame:
        """Return the ``timestamp``, ``url`` and ``LOCATION`` of the captures matching each distinct key ``prefix``.

        Null prefixes match nothing. If a prefix has many captures, its blocks are read in parallel across tasks.
        """
        bucket = self._bucket

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for filename, file_rows in groupby(_rows(batches), itemgetter(0)):
                with bucket.random_access(filename) as file:
                    for (offset, length), block_rows in groupby(
                        file_rows, itemgetter(1, 2)
                    ):
                        lines = (
                            gzip.decompress(file.read_at(length, offset))
                            .decode()
                            .split("\n")[:-1]
                        )
                        matches = [
                            (prefix, lines[i])
                            for *_, prefix in block_rows
                            for i in _find_prefix_range(prefix, lines)
                        ]
                        if matches:
                            yield pa.record_batch(
                                list(zip(*matches, strict=True)), ["prefix", "line"]
                            )

        blocks = partition_by_extent(self.blocks(prefixes), "file", extent_bytes=2**16)
        fields = split("line", " ", 3)
        return blocks.mapInArrow(read_blocks, "prefix string, line string").select(
            "prefix",
            fields[1].alias("timestamp"),
            inline(array(from_json(fields[2], f"url string, {LOCATION}"))),
        )
