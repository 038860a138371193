"""Expose a bucket or shared folder as a DataFrame of files.

Spark's ``binaryFile`` source silently skips empty files and names that start with ``_`` or ``.``, and it
keeps the whole listing in one process. This module lists, reads and writes files on the executors instead.
"""

import importlib.util
import io
import math
import os
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from itertools import islice
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.sources.folders import Location
from tallyhouse.sources.key_ranges import (
    PAGE_SIZE,
    ListingEntry,
    ListingPage,
    list_range,
)
from tallyhouse.workspace import pin_and_measure

BYTES_PER_TASK = 128 * 2**20
BYTES_PER_BATCH = 16 * 2**20

FOLDERS_PER_WALK = 64

# Opening a file takes about as long as reading this many bytes.
_OPEN_COST = 64 * 2**10

_LISTING_SCHEMA = "object_key string, size_bytes bigint"

# Temporary files left by tasks that failed mid-write. They are excluded from listings.
_TEMP_FILE_PATTERN = re.compile(r"(^|/)\.[0-9a-f]{32}\.draft$")

# Maps Hadoop S3A settings (without their prefix) to the equivalent Arrow S3 client options.
_S3A_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}

_Entries = Iterator[tuple[str, int | None]]
"""``(key, size)`` pairs. The size is ``None`` for folders."""


def _get_s3_options(spark: SparkSession, bucket_name: str) -> dict[str, str]:
    """Return the endpoint and credentials Spark uses for a bucket. Per-bucket settings override global ones."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_setting(name: str) -> str:
        values = (
            hadoop_conf.getPassword(f"fs.s3a.{scope}{name}")
            for scope in (f"bucket.{bucket_name}.", "")
        )
        return "".join(next(filter(None, values), ""))

    options = {
        option: value
        for name, option in _S3A_SETTINGS.items()
        if (value := get_setting(name))
    }
    return options | {
        "scheme": (
            "http"
            if get_setting("connection.ssl.enabled").lower() == "false"
            else "https"
        )
    }


class Bucket:
    """A serializable handle to the files under a folder. Each task connects lazily on first use.

    ``options`` are passed to Arrow's S3 client, e.g. ``endpoint_override``, ``access_key`` and ``secret_key``.
    """

    def __init__(self, uri: str, options: Mapping[str, str] | None = None):
        self.uri = uri
        self._options = options or {}
        self._connection = None

    @classmethod
    def at(cls, spark: SparkSession, folder: "str | Bucket") -> "Bucket":
        """Resolve a path to a bucket as Spark would, using the session's ``fs.s3a.*`` endpoint and credentials."""
        if isinstance(folder, Bucket):
            return folder
        scheme, _, path = str(folder).rstrip("/").partition("://")
        if scheme in ("s3", "s3a") and path:
            bucket_cls = PaginatedBucket if importlib.util.find_spec("boto3") else cls
            return bucket_cls(
                f"{scheme}://{path}", _get_s3_options(spark, path.partition("/")[0])
            )
        return cls(Location(spark, folder).uri)

    def __getstate__(self) -> dict:
        return vars(self) | {"_connection": None}

    def _connect(self) -> tuple[arrow_fs.FileSystem, str]:
        scheme, _, path = self.uri.partition(":")
        if scheme == "file":
            return arrow_fs.LocalFileSystem(), "/" + path.lstrip("/")
        if scheme in ("s3", "s3a"):
            return arrow_fs.S3FileSystem(**self._options), path.lstrip("/")
        return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")

    def _locate(self, key: str) -> tuple[arrow_fs.FileSystem, str]:
        if key.startswith("/") or ".." in key.split("/"):
            raise ValueError(f"the key {key!r} leads outside its bucket")
        filesystem, root = self._connection = self._connection or self._connect()
        return filesystem, posixpath.join(root, key)

    def entries(self, folder: str) -> _Entries:
        """Yield the direct children of a folder. Local folders are streamed, regardless of size."""
        filesystem, path = self._locate(folder)
        if not isinstance(filesystem, arrow_fs.LocalFileSystem):
            for info in filesystem.get_file_info(
                arrow_fs.FileSelector(path, allow_not_found=True)
            ):
                yield posixpath.join(folder, info.base_name), (
                    info.size if info.is_file else None
                )
        elif os.path.isdir(path):
            for entry in os.scandir(path):
                yield posixpath.join(folder, entry.name), (
                    entry.stat().st_size if entry.is_file() else None
                )

    def list_part(
        self, split: ListingEntry, prefix: str, page_size: int
    ) -> Iterator[ListingEntry]:
        """Partially list a split, yielding files and the remaining splits. A blank split covers the whole bucket."""
        return _walk(self, split.object_key, prefix)

    def random_access(self, key: str) -> pa.NativeFile:
        """Open a file for byte-range reads. Local files are memory-mapped."""
        filesystem, path = self._locate(key)
        is_local = isinstance(filesystem, arrow_fs.LocalFileSystem)
        return pa.memory_map(path) if is_local else filesystem.open_input_file(path)

    def open(self, key: str) -> io.BufferedReader:
        filesystem, path = self._locate(key)
        return io.BufferedReader(filesystem.open_input_file(path))

    def read(self, key: str) -> bytes:
        with self.open(key) as file:
            return file.read()

    @contextmanager
    def create(self, key: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and then rename it, so a failed task leaves no partial file at ``key``."""
        filesystem, path = self._locate(key)
        temp_path = posixpath.join(
            posixpath.dirname(path), f".{uuid.uuid4().hex}.draft"
        )
        filesystem.create_dir(posixpath.dirname(path))
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            yield file
        filesystem.move(temp_path, path)


def _walk(bucket: Bucket, root: str, prefix: str) -> Iterator[ListingEntry]:
    """Walk up to ``FOLDERS_PER_WALK`` folders from ``root``, yielding files and unvisited folders for other tasks."""
    pending = deque([root or posixpath.dirname(prefix)])
    for _ in range(FOLDERS_PER_WALK):
        for key, size in bucket.entries(pending.popleft()):
            if not key.startswith(prefix):
                continue
            if size is None and len(pending) < FOLDERS_PER_WALK:
                pending.append(key)
            else:
                yield ListingEntry(key, size)
        if not pending:
            return
    yield from map(ListingEntry, pending)


class PaginatedBucket(Bucket):
    """An S3 bucket listed by key range with pagination, so a folder can hold any number of objects.

    Arrow's client only returns a folder as a single list, so pages are fetched with ``boto3``, or with any client
    returned by ``connect`` that has a compatible ``list_objects_v2``.
    """

    def __init__(
        self,
        uri: str,
        options: Mapping[str, str] | None = None,
        connect: Callable[[], Any] | None = None,
    ):
        super().__init__(uri, options)
        self._new_lister = connect or partial(_create_s3_client, self._options)
        self._lister = None

    def __getstate__(self) -> dict:
        return super().__getstate__() | {"_lister": None}

    def list_part(
        self, split: ListingEntry, prefix: str, page_size: int
    ) -> Iterator[ListingEntry]:
        self._lister = self._lister or self._new_lister()
        bucket_name, _, root = self.uri.partition("://")[2].partition("/")
        root = root and root.rstrip("/") + "/"

        def fetch_page_after(key: str) -> ListingPage:
            kwargs = {"StartAfter": root + key} if root + key else {}
            page = self._lister.list_objects_v2(
                Bucket=bucket_name, Prefix=root + prefix, MaxKeys=page_size, **kwargs
            )
            objects = [
                (obj["Key"].removeprefix(root), obj["Size"])
                for obj in page.get("Contents", [])
            ]
            return ListingPage(objects, page["IsTruncated"])

        entries = list_range(fetch_page_after, prefix, split.object_key, split.until)
        # Skip folder markers, whose keys end in a slash.
        return (
            entry
            for entry in entries
            if entry.size_bytes is None or not entry.object_key.endswith("/")
        )


def _create_s3_client(options: Mapping[str, str]) -> Any:
    endpoint = options.get("endpoint_override")
    if endpoint and "://" not in endpoint:
        endpoint = f"{options.get('scheme', 'https')}://{endpoint}"
    return importlib.import_module("boto3").client(
        "s3",
        endpoint_url=endpoint,
        region_name=options.get("region"),
        aws_access_key_id=options.get("access_key"),
        aws_secret_access_key=options.get("secret_key"),
        aws_session_token=options.get("session_token"),
    )


class Listing:
    """A snapshot of the files under a key prefix, so repeated reads see the same set of files.

    The prefix is a string prefix, not a folder: ``inbox`` also matches ``inbox_old/a.csv``. The bucket is listed in
    passes. Each task lists a limited number of folders or pages per split, and the remaining splits are
    repartitioned for the next pass. Files whose ``object_key`` appears in ``skip`` are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Bucket,
        prefix: str = "",
        skip: DataFrame | None = None,
        page_size: int = PAGE_SIZE,
    ):
        self.bucket = bucket = Bucket.at(spark, folder)
        parallelism = spark.sparkContext.defaultParallelism
        size_col = col("size_bytes")

        def list_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row_type = pa.struct(
                [
                    ("object_key", pa.string()),
                    ("size_bytes", pa.int64()),
                    ("until", pa.string()),
                ]
            )
            splits = (
                ListingEntry(**row) for batch in batches for row in batch.to_pylist()
            )
            listed = (
                entry
                for split in splits
                for entry in bucket.list_part(split, prefix, page_size)
            )
            entries = (
                entry
                for entry in listed
                if entry.size_bytes is None
                or not _TEMP_FILE_PATTERN.search(entry.object_key)
            )
            while page := list(islice(entries, page_size)):
                yield pa.RecordBatch.from_struct_array(pa.array(page, row_type))

        splits_df = spark.range(1, numPartitions=1).select(lit("").alias("object_key"))
        file_dfs = []
        self.largest_bytes = 0
        total_cost = 0
        pending_count = 1
        while pending_count:
            entries_df = splits_df.mapInArrow(
                list_splits, f"{_LISTING_SCHEMA}, until string"
            )
            if skip is not None:
                skip_keys_df = skip.select(col("object_key").alias("known")).distinct()
                entries_df = entries_df.join(
                    skip_keys_df,
                    (col("object_key") == col("known")) & size_col.isNotNull(),
                    "left_anti",
                )
            metrics = (
                count_if(size_col.isNull()),
                F.max(size_col),
                F.sum(size_col + _OPEN_COST),
            )
            entries_df, pending_count, max_size, cost = pin_and_measure(
                entries_df, *metrics
            )
            self.largest_bytes = max(self.largest_bytes, max_size or 0)
            total_cost = total_cost + (cost or 0)
            file_dfs.append(entries_df.filter(size_col.isNotNull()).drop("until"))
            splits_df = entries_df.filter(size_col.isNull()).repartition(parallelism)
        self.files = reduce(DataFrame.union, file_dfs)
        self.tasks = max(parallelism, math.ceil(total_cost / BYTES_PER_TASK))

    def ending_in(self, suffix: str) -> DataFrame:
        """Return ``object_key`` and ``size_bytes`` of the files ending in ``suffix``, repartitioned for reading."""
        return self.files.filter(col("object_key").endswith(suffix)).repartition(
            self.tasks
        )

    def headers(
        self, suffix: str, parse_header: Callable[[io.BufferedReader], list[str]]
    ) -> DataFrame:
        """Return the column names of each matching file in the array column ``header``."""
        bucket = self.bucket

        def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                headers = []
                for key in batch["object_key"].to_pylist():
                    with bucket.open(key) as file:
                        headers.append(parse_header(file))
                yield pa.record_batch(
                    {"header": pa.array(headers, pa.list_(pa.string()))}
                )

        return self.ending_in(suffix).mapInArrow(read_headers, "header array<string>")


def read_objects(
    spark: SparkSession, folder: str, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Read ``object_key``, ``size_bytes`` and ``content`` of the matching files. No other files are opened."""
    listing = Listing(spark, folder, prefix)
    bucket = listing.bucket

    def fetch_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = pa.struct(
            [
                ("object_key", pa.string()),
                ("size_bytes", pa.int64()),
                ("content", pa.binary()),
            ]
        )
        buffered_rows, buffered_bytes = [], 0
        for batch in batches:
            for key in batch["object_key"].to_pylist():
                content = bucket.read(key)
                buffered_rows.append((key, len(content), content))
                buffered_bytes += len(content) + len(key)
                if buffered_bytes >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(buffered_rows, row_type)
                    )
                    buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffered_rows, row_type))

    return listing.ending_in(suffix).mapInArrow(
        fetch_objects, _LISTING_SCHEMA + ", content binary"
    )


def write_objects(objects_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``object_key`` under ``folder`` and return the number of files written."""
    bucket = Bucket.at(objects_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content in zip(
                batch["object_key"].to_pylist(), batch["content"], strict=True
            ):
                with bucket.create(key) as file:
                    file.write(content.as_buffer())
            yield batch.select(["object_key"])

    return (
        objects_df.select("object_key", "content")
        .mapInArrow(write_batches, "object_key string")
        .count()
    )
