"""Store web pages in WARC 1.1 archives with a capture index, so any page can be fetched with a few range reads.

Each record is a separate gzip member. Identical payloads are deduplicated: one is stored, and the duplicates become
``revisit`` records that reference it. Each task attempt writes its own files, and the index lists only files from
successful attempts, so an executor failure cannot drop or duplicate records.
"""

import base64
import gzip
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.columns import parse_data_type
from tallyhouse.llm.arrays import BYTES_PER_BATCH, slice_batches
from tallyhouse.llm.capture_index import (
    LINES_PER_BLOCK,
    LOCATION,
    CaptureIndex,
    partition_by_extent,
    of_url,
)
from tallyhouse.llm.documents import prepare_build_side, sanitize_text
from tallyhouse.operators.joins import look_up
from tallyhouse.sources.objects import Bucket
from tallyhouse.workspace import pin

MIN_REVISIT_BYTES, FILE_BYTES = 1000, 10**9

RECORD_SCHEMA = """page_id bigint, url string, record_type string, record_id string, payload_bytes bigint,
    payload_digest string, refers_to bigint, refers_to_url string, payload binary"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURES_PER_BATCH = 10_000


def _sanitize_header_url(url: str | None) -> str:
    """Escape a URL to prevent header injection. Records need a target URI, so a missing URL becomes ``about:blank``."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return gzip.compress(header_bytes + block + b"\r\n\r\n", 6, mtime=0)


def _build_warcinfo_member(filename: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_member(page: Mapping, warc_date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            warc_date, page["digest"], page["page_id"], page["url"]
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _sanitize_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                warc_date, page["digest"], original["page_id"], original["url"]
            ),
            "WARC-Refers-To-Target-URI": _sanitize_header_url(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _build_gzip_member(
        headers, http_header.encode() + (b"" if original else payload)
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )


def _parse_member(member: bytes) -> dict:
    """Parse a gzip member into a ``RECORD_SCHEMA`` row. Corrupt data fails the gzip checksum, which fails the job."""
    headers, body = _split_headers(zlib.decompress(member, wbits=31))
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    page_id, refers_to = (
        headers.get(name) and int(headers[name])
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": base64.b32decode(
            headers["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "refers_to": refers_to,
        "refers_to_url": headers.get("WARC-Refers-To-Target-URI"),
        "payload": payload if headers["WARC-Type"] == "response" else None,
    }


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload``, ``digest`` and, for revisits, the ID and URL of the ``original``."""
    payload = sanitize_text("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    by_digest = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    originals = prepare_build_side(
        originals.where("copies > 1").drop("copies"),
        64 + zeroifnull(octet_length("original.url")),
    )
    is_revisit = col("original.page_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    return look_up(pages, originals, ["digest"]).withColumn(
        "original", when(is_revisit, col("original"))
    )


class WebArchive:
    """A folder of WARC files and their capture ``index``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._bucket = Bucket.at(spark, folder)
        self.index = CaptureIndex(spark, f"{self._bucket.uri}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> "WebArchive":
        """Write and index one record per (``page_id``, ``url``, ``html``) row. The folder must not contain an archive.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes the
        response record. Rows tied for that ID, such as duplicate rows, all become responses. Null IDs sort lowest, and
        null HTML is stored as an empty payload. A null or empty URL is written as ``about:blank`` and can be looked up
        with a null or empty URL. Other columns are ignored, and empty input produces an archive with no files.
        """
        bucket = self._bucket
        utc_time = captured_at.astimezone(UTC)
        warc_date = f"{utc_time:%Y-%m-%dT%H:%M:%SZ}"
        schema = parse_data_type(f"url string, {LOCATION}")
        arrow_schema = to_arrow_schema(schema)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(
                batch.to_pylist() for batch in slice_batches(batches, "payload")
            )
            for first_page in rows:
                filename = f"pages-{uuid.uuid4().hex}.warc.gz"
                captures = []
                with bucket.create(filename) as file:
                    offset = file.write(_build_warcinfo_member(filename, warc_date))
                    for page in chain([first_page], rows):
                        length = file.write(_build_page_member(page, warc_date))
                        captures.append(
                            {
                                "url": page["url"],
                                "filename": filename,
                                "offset": offset,
                                "length": length,
                            }
                        )
                        if len(captures) == _CAPTURES_PER_BATCH:
                            yield pa.RecordBatch.from_pylist(captures, arrow_schema)
                            captures = []
                        if (offset := offset + length) >= file_bytes:
                            break
                yield pa.RecordBatch.from_pylist(captures, arrow_schema)

        captures = pin(
            _with_originals(pages, min_revisit_bytes).mapInArrow(write_files, schema)
        )
        self.index.write(
            captures.withColumn("timestamp", lit(f"{utc_time:%Y%m%d%H%M%S}")),
            lines_per_block,
        )
        return self

    def read(self, captures: DataFrame) -> DataFrame:
        """Read a ``RECORD_SCHEMA`` row per ``LOCATION``. Revisits have a payload size and digest but a null payload."""
        bucket = self._bucket
        arrow_schema = to_arrow_schema(parse_data_type(RECORD_SCHEMA))

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            locations = chain.from_iterable(batch.to_pylist() for batch in batches)
            records = []
            nbytes = 0
            for filename, file_locations in groupby(locations, itemgetter("filename")):
                with bucket.random_access(filename) as file:
                    for location in file_locations:
                        records.append(
                            _parse_member(
                                file.read_at(location["length"], location["offset"])
                            )
                        )
                        if (
                            nbytes := nbytes
                            + location["length"]
                            + records[-1]["payload_bytes"]
                        ) >= BYTES_PER_BATCH:
                            yield pa.RecordBatch.from_pylist(records, arrow_schema)
                            records, nbytes = [], 0
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

        locations = partition_by_extent(
            captures.select("filename", "offset", "length"),
            "filename",
            extent_bytes=2**20,
        )
        return locations.mapInArrow(read_ranges, RECORD_SCHEMA)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return one ``RECORD_SCHEMA`` row per capture of each ``url``, even if the input has duplicate URLs."""
        return self.read(self.index.look_up(urls.select(of_url("url").alias("prefix"))))
