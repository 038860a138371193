"""A streaming query runner and strategies for writing micro-batches to a stored table."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import reduce
from itertools import pairwise
from operator import or_
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from tallyhouse.errors import ConcurrentWriteError
from tallyhouse.operators.compaction import MIN_LOADS, compact
from tallyhouse.operators.joins import without_match
from tallyhouse.sources.tables import WriterCheckpoint, Partition, StoredTable

Reduction = Callable[[DataFrame], DataFrame]
"""Reduces rows to one per key. Must give the same result whether applied in one pass or incrementally."""

_MAX_RANGES = 32


def run_stream(
    stream: DataFrame,
    table: StoredTable,
    name: str,
    process_batch: Callable[[DataFrame, WriterCheckpoint], object],
    every: str | None = None,
    appended: Sequence[StoredTable] | None = None,
    afterwards: Callable[[], object] = lambda: None,
) -> None:
    """Run ``process_batch`` on each micro-batch until the source is drained, or indefinitely at interval ``every``.

    The stream's checkpoint is stored under ``name`` in the table's directory, so it always stays with the data.
    On restart Spark replays the last batch with the same writer checkpoint, letting the table detect the replay.
    After each batch, accumulated loads in the ``appended`` tables (by default just ``table``) are compacted, and
    then ``afterwards`` is called.
    """

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, WriterCheckpoint(name, batch_id))
        for target in [table] if appended is None else appended:
            # Retention or another stream may have modified the same loads; the next batch retries compaction.
            with suppress(ConcurrentWriteError):
                compact(target, MIN_LOADS)
        afterwards()

    writer = stream.writeStream.option(
        "checkpointLocation", f"{table.name}/_streams/{quote(name, safe='')}"
    )
    writer = writer.foreachBatch(process_and_compact)
    query = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse within the context. Partitions lost with an executor are recomputed from the source."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _coalesce_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted, disjoint ranges into at most ``_MAX_RANGES`` covering ranges, split at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_points)
    ]


def append_deduplicated(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    time_column: str,
    checkpoint: WriterCheckpoint,
) -> set[Partition]:
    """Append rows whose ``keys`` are not yet in the table, and return the partitions that the batch covers.

    Duplicates must have the same ``time_column`` value, which determines the table partition. Only existing rows
    within the batch's time ranges are then read, regardless of table size or how late a duplicate arrives.
    """
    snapshot = table.version()
    timestamp = col(time_column)
    with cached(batch):
        bounds = (unix_micros(agg_func(timestamp)) for agg_func in (F.min, F.max))
        per_minute = batch.groupBy(floor(unix_seconds(timestamp) / 60))
        minute_stats = per_minute.agg(
            *bounds, collect_set(array(snapshot.partition_text()))
        ).collect()
        affected_partitions = {
            partition for *_, partitions in minute_stats for (partition,) in partitions
        }
        ranges = _coalesce_ranges(
            sorted(
                (start, end)
                for minute, start, end, _ in minute_stats
                if minute is not None
            )
        )
        range_filters = [
            timestamp.between(*(timestamp_micros(lit(bound)) for bound in span))
            for span in ranges
        ]
        existing_df = table.read(snapshot.only(affected_partitions)).filter(
            reduce(or_, range_filters, timestamp.isNull())
        )
        table.append(
            snapshot.clustered(
                without_match(batch.dropDuplicates(list(keys)), existing_df, keys)
            ),
            checkpoint,
        )
    return affected_partitions


def merge_into_partitions(
    table: StoredTable,
    batch: DataFrame,
    reduction: Reduction,
    checkpoint: WriterCheckpoint,
) -> None:
    """Upsert a batch by rewriting the affected partitions. Best suited to keys that include a time column."""
    snapshot = table.version()
    num_tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with cached(reduction(batch)) as reduced_df:
        partitions = (
            reduced_df.select(snapshot.partition_text()).distinct().collect()
            if snapshot.folders
            else []
        )
        affected = snapshot.only({partition for (partition,) in partitions})
        merged_df = (
            reduction(table.read(affected).unionByName(reduced_df))
            if affected.folders
            else reduced_df
        )
        table.rewrite(affected, snapshot.in_ranges(merged_df, num_tasks), checkpoint)
