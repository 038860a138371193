"""Rewrite a stored table's files without changing its rows: compact small files or cluster by a new sort key."""

import dataclasses
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.functions.columns import column, quoted
from tallyhouse.sources.tables import StagedLoad, StoredTable, Version

TARGET_BYTES = 128 * 2**20

MIN_LOADS = 16
"""Number of small-file loads in a partition that triggers compaction in jobs that append frequently."""

SORT_BYTES = 8 * 2**20
"""On-disk bytes of a partition sorted per task. Rows are many times larger in memory than in Parquet."""

SORT_ROWS = 2**17
"""Rows of a large file sorted per task, regardless of compression ratio."""


class _CompactionTask(NamedTuple):
    """The folders holding one partition's small files, their total size in bytes, and the number of output files."""

    folders: list[str]
    size: int
    files: int


def _plan_compaction(
    table: StoredTable, base: Version, min_loads: int, target_bytes: int
) -> list[_CompactionTask]:
    """Plan a compaction task for each partition whose small files can be merged into fewer files."""
    folders_by_partition = defaultdict(list)
    merges = []
    for folder in base.folders:
        folders_by_partition[base.partition_of(folder)].append(folder)
    for folders in (
        group for group in folders_by_partition.values() if len(group) >= min_loads
    ):
        file_sizes = {folder: table.file_sizes(folder) for folder in folders}
        small_loads = {
            folder: sizes
            for folder, sizes in file_sizes.items()
            if 2 * sum(sizes) <= target_bytes * len(sizes)
        }
        total_bytes = sum(map(sum, small_loads.values()))
        num_files = max(1, total_bytes // target_bytes)
        if (
            len(small_loads) >= min_loads
            and sum(map(len, small_loads.values())) > num_files
        ):
            merges.append(_CompactionTask(list(small_loads), total_bytes, num_files))
    return merges


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for position, batch in enumerate(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {
                "run": [TaskContext.get().partitionId()],
                "position": [position],
                "batch": [bytes(sink.getvalue())],
            }
        )


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for compressed in batch["batch"]:
            yield from pa.ipc.open_stream(
                compressed.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )


def _sort_in_runs(
    df: DataFrame, layout: Version, num_runs: int, files: int
) -> DataFrame:
    """Sort rows into ``files`` range partitions without holding any of them in memory uncompressed.

    Rows are first sorted in ``num_runs`` smaller ranges, then shuffled as compressed batches that only need ordering.
    """
    sorted_runs = layout.in_ranges(df, num_runs).sortWithinPartitions(
        *map(quoted, layout.sort_by)
    )
    renamed = sorted_runs.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    compressed = renamed.mapInArrow(
        _compress_batches, "run bigint, position bigint, batch binary"
    )
    ordered_batches = compressed.repartitionByRange(files, "run").sortWithinPartitions(
        "run", "position"
    )
    return ordered_batches.mapInArrow(_decompress_batches, renamed.schema).toDF(
        *df.columns
    )


def _stage_large_partition(
    table: StoredTable, base: Version, merge: _CompactionTask, sort_bytes: int
) -> StagedLoad:
    df = table.read(partition_version := base.with_folders(merge.folders))
    if not base.sort_by:
        return table.stage_in_order(df.repartition(merge.files), partition_version)
    num_runs = merge.files * math.ceil(
        max(merge.size / sort_bytes, df.count() / SORT_ROWS) / merge.files
    )
    return table.stage_in_order(
        _sort_in_runs(df, base, num_runs, merge.files), partition_version
    )


def _stage_small_partitions(
    table: StoredTable, base: Version, merges: Sequence[_CompactionTask]
) -> StagedLoad:
    single_file_inputs = base.with_folders(
        folder for merge in merges if merge.files == 1 for folder in merge.folders
    )
    dfs = [
        base.in_ranges(table.read(base.with_folders(folders)), files)
        for folders, _, files in merges
        if files > 1
    ]
    if single_file_inputs.folders:
        dfs.append(
            table.read(single_file_inputs).repartition(
                quoted(base.partition_by) if base.partition_by else 1
            )
        )
    return table.stage(reduce(DataFrame.union, dfs), base)


def compact(
    table: StoredTable,
    min_loads: int = 1,
    target_bytes: int = TARGET_BYTES,
    sort_bytes: int = SORT_BYTES,
) -> int:
    """Compact small files into files of about ``target_bytes`` and return the number of rows rewritten.

    Only partitions with at least ``min_loads`` loads of small files are compacted, and their new files hold disjoint
    sort key ranges. The rewrite is atomic and preserves the checkpoints of the table's streams, which may keep running.
    It is repeated only if the data shrinks to less than half its size.

    A file larger than ``sort_bytes`` is sorted by several tasks in a per-partition job. All others share one job.
    """
    rewritten_rows = 0
    while merges := _plan_compaction(
        table, base := table.version(), min_loads, target_bytes
    ):
        large_merges = (
            merge for merge in merges if merge.size > merge.files * sort_bytes
        )
        jobs = [
            partial(_stage_large_partition, table, base, merge, sort_bytes)
            for merge in large_merges
        ]
        if small_merges := [
            merge for merge in merges if merge.size <= merge.files * sort_bytes
        ]:
            jobs.append(partial(_stage_small_partitions, table, base, small_merges))
        with ThreadPoolExecutor(table.spark.sparkContext.defaultParallelism) as pool:
            futures = [
                pool.submit(inheritable_thread_target(table.spark)(job))
                for job in jobs[:-1]
            ]
            last_load = jobs[-1]()
            loads = [*(future.result() for future in futures), last_load]
        rewritten_rows += table.substitute(
            base.with_folders(folder for merge in merges for folder in merge.folders),
            loads,
        )
    return rewritten_rows


def cluster(
    table: StoredTable,
    sort_by: Sequence[str],
    files: int | None = None,
    target_bytes: int = TARGET_BYTES,
) -> int:
    """Rewrite a table with a new sort key, into ``files`` files or into files of about ``target_bytes``.

    Files within a partition hold disjoint key ranges, so Parquet statistics let a lookup skip all but one file.
    A range that spans partitions produces a file in each. Equal keys share a file; add a second sort column to
    split a skewed key. The old version stays live until the new one is complete, and the commit is rejected if the
    table was modified concurrently.
    """
    base = table.version()
    if not sort_by or not set(sort_by) <= set(base.schema.names):
        raise SchemaMismatchError(f"{table.name} cannot be sorted by {list(sort_by)}")
    files = (
        files
        or math.ceil(
            sum(sum(table.file_sizes(folder)) for folder in base.folders) / target_bytes
        )
        or 1
    )
    layout = dataclasses.replace(base, sort_by=list(sort_by))
    return table.publish(table.stage(layout.in_ranges(table.read(base), files), layout))


def get_file_key_ranges(table: StoredTable, key_column: str) -> DataFrame:
    """Return each non-empty data ``file`` with its partition, ``first_key``, ``last_key`` and ``file_rows``."""
    version = table.version()
    partition_columns = [quoted(version.partition_by)] if version.partition_by else []
    keys = table.read(version).select(
        input_file_name().alias("file"),
        *partition_columns,
        column(key_column).alias("_key"),
    )
    return keys.groupBy("file", *partition_columns).agg(
        F.min("_key").alias("first_key"),
        F.max("_key").alias("last_key"),
        count("*").alias("file_rows"),
    )
