"""Test WARC archives and the capture index with round trips and full-file reads. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
from email.parser import BytesHeaderParser

import pytest

from tallyhouse.functions.columns import create_local_df
from tallyhouse.llm import queries
from tallyhouse.llm.capture_index import CaptureIndex, of_domain, of_url
from tallyhouse.llm.urls import surt_key
from tallyhouse.llm.warc import WebArchive
from tests.llm.corpus import pages, generate_text, run_duckdb_query
from tests.support import (
    assert_rows,
    data_dir,
    collect_rows,
    read_sample_rows,
    utc,
    collect_values,
)

CAPTURED_AT = utc("2024-05-01 12:30:00")

SHARED, JUST_TOO_SHORT = "é" * 500, "x" * 999

ROWS = [
    (1, "http://a.example/1", SHARED),
    (9, "http://b.example/9", SHARED),
    (9, "http://b.example/9", SHARED),
    (None, "http://a.example/1", SHARED),
    (2, "http://a.example/short", JUST_TOO_SHORT),
    (3, "https://www.a.example/short#top", JUST_TOO_SHORT),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://a.example/ü b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00",
    ),
    (0, "not a url", generate_text(1, 600_000)),
]


def reference_warc_records(path):
    stream = io.BytesIO(gzip.decompress(path.read_bytes()))
    while version := stream.readline():
        headers = BytesHeaderParser().parsebytes(
            b"".join(iter(stream.readline, b"\r\n"))
        )
        block = stream.read(int(headers["Content-Length"]))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
        yield headers, block


def test_edge_case_pages_round_trip_by_url(spark, many_tasks, tmp_path):
    pages_df = pages(spark, ROWS)
    archive = WebArchive(spark, tmp_path).write(
        pages_df, CAPTURED_AT, file_bytes=700, lines_per_block=2
    )

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == SHARED and page_id != 9
        record_fields = (
            ("revisit", 9, "http://b.example/9", None)
            if is_revisit
            else ("response", None, None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "refers_to_url",
        "payload",
    )
    assert_rows(
        archive.fetch(pages_df).select(*columns),
        [make_expected_row(*row) for row in ROWS],
    )

    records_by_file = [
        list(reference_warc_records(path)) for path in tmp_path.glob("*.warc.gz")
    ]
    assert len(records_by_file) > 3 and all(
        records[0][0]["WARC-Type"] == "warcinfo" for records in records_by_file
    )
    records = [record for records in records_by_file for record in records[1:]]
    payloads = {
        headers["WARC-Record-ID"]: block.partition(b"\r\n\r\n")[2]
        for headers, block in records
    }
    assert len(records) == len(ROWS)
    for headers, _ in records:
        digest = hashlib.sha1(
            payloads[headers["WARC-Refers-To"] or headers["WARC-Record-ID"]]
        ).digest()
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{base64.b32encode(digest).decode()}"
        )
        assert (
            headers["WARC-Date"] == "2024-05-01T12:30:00Z"
            and len(headers.get_all("WARC-Type")) == 1
        )


def test_reference_reader_recovers_all_sample_pages(spark, tmp_path):
    rows = [
        (page["page_id"], page["url"], page["html"])
        for page in read_sample_rows(data_dir(), "pages")
    ]
    mirror_rows = [
        (-1 - page_id, f"http://mirror.example/{page_id}", html)
        for page_id, _, html in rows[::3]
    ]
    WebArchive(spark, tmp_path).write(pages(spark, rows + mirror_rows), CAPTURED_AT)
    records = [
        record
        for path in tmp_path.glob("*.warc.gz")
        for record in list(reference_warc_records(path))[1:]
    ]
    responses = {
        headers["WARC-Record-ID"]: block
        for headers, block in records
        if headers["WARC-Type"] == "response"
    }
    blocks = [
        (
            headers["WARC-Target-URI"],
            responses[headers["WARC-Refers-To"] or headers["WARC-Record-ID"]],
        )
        for headers, _ in records
    ]
    expected = sorted(
        (url, (html or "").encode()) for _, url, html in rows + mirror_rows
    )
    assert (
        sorted((url, block.partition(b"\r\n\r\n")[2]) for url, block in blocks)
        == expected
    )
    large_payloads = [payload for _, payload in expected if len(payload) >= 1000]
    assert (
        len(records) - len(responses)
        == len(large_payloads) - len(set(large_payloads))
        > 0
    )


def test_fetch_from_empty_archive_returns_no_rows(spark, tmp_path):
    assert_rows(
        WebArchive(spark, tmp_path)
        .write(pages(spark, []), CAPTURED_AT)
        .fetch(pages(spark, ROWS[:2])),
        [],
    )


def test_surt_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://User:pw@WWW.Example.org:443/A?b=1#c": "org,example)/A?b=1",
        "http://blog.example.org.:8080?q": "org,example,blog:8080)/?q",
        " //example.org/a b\n": "org,example)/a%20b%20",
        "http://[::1]/": "[::1])/",
        "relative/path": ")/relative/path",
        None: ")/",
    }
    assert (
        dict(
            collect_rows(
                create_local_df(spark, zip(expected_keys), "url string").select(
                    "url", surt_key("url")
                )
            )
        )
        == expected_keys
    )


class TestIndex:
    HOT = "http://hot.example/"
    HOSTS = ["a.example", "blog.a.example", "a-b.example", "ab.example", "z.test"]
    URLS = [*(f"http://{host}/{n}" for host in HOSTS for n in range(120)), *[HOT] * 300]

    @pytest.fixture
    def index(self, spark, many_tasks, tmp_path):
        rows = [
            (url, "20240501123000", "file", offset, 1)
            for offset, url in enumerate(self.URLS)
        ]
        index = CaptureIndex(spark, tmp_path)
        schema = "url string, timestamp string, filename string, offset bigint, length bigint"
        index.write(create_local_df(spark, rows, schema), lines_per_block=7)
        return index

    @staticmethod
    def prefixes(spark, prefix_fn, *values):
        return create_local_df(spark, zip(values), "value string").select(
            prefix_fn("value").alias("prefix")
        )

    def test_url_lookup_returns_exact_matches(self, spark, index):
        prefixes_df = self.prefixes(
            spark,
            of_url,
            *self.URLS,
            None,
            "http://0.a/",
            "http://a.example/",
            "http://z.zz/",
        )
        assert_rows(
            index.look_up(prefixes_df).select("offset", "url"), enumerate(self.URLS)
        )

    def test_domain_lookup_includes_subdomains_and_excludes_similar_domains(
        self, spark, index
    ):
        captures_df = index.look_up(self.prefixes(spark, of_domain, "A.example", None))
        assert sorted(collect_values(captures_df.select("offset"))) == list(range(240))

    def test_hot_url_is_split_across_shards(self, spark, index):
        assert (
            index.blocks(self.prefixes(spark, of_url, self.HOT))
            .select("file")
            .distinct()
            .count()
            >= 3
        )

    def test_lookup_reads_only_required_blocks(self, spark, index, tmp_path):
        prefixes_df = self.prefixes(spark, of_url, self.URLS[50])
        required_blocks = collect_rows(
            index.blocks(prefixes_df).select("file", "offset")
        )
        assert 1 <= len(required_blocks) <= 2
        for shard in tmp_path.glob("cdx-*.gz"):
            data = bytearray(shard.read_bytes())
            for _, offset, length in json.loads(
                shard.with_suffix(".gz.json").read_text()
            ):
                if (shard.name, offset) not in required_blocks:
                    data[offset : offset + length] = bytes(length)
            shard.write_bytes(data)
        assert collect_values(index.look_up(prefixes_df).select("offset")) == [50]


def test_report_matches_reference_sql(spark):
    assert_rows(
        queries.archived_pages(spark, data_dir()),
        run_duckdb_query(queries.ARCHIVED_PAGES_SQL, data_dir()),
    )
