"""Test secret scanning and redaction with SecretLedger. All passwords, keys and tokens here are fake."""

import hashlib
import random
import re
import time
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions.columns import create_local_df
from tallyhouse.llm import queries
from tallyhouse.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    ScanStats,
    SecretLedger,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
)
from tests.support import assert_rows, data_dir, get_input_files, collect_rows

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2

CASES = [
    ("Password = 'hunter22'", [("assign", 0, 20)]),
    ('😀 "API_KEY":"abcdef"', [("assign", 3, 19)]),
    ("secret=short and paſſword=abcdefgh", []),
    ("token:token:abcdefgh", []),
    (f"token={HEX}", [("assign", 0, 38), ("hex", 6, 38)]),
    (
        f"{HEX[:23]} {HEX[:24]} {ACCESS[:19]} {ACCESS}",
        [("hex", 24, 48), ("access", 69, 89)],
    ),
    (f"({HEX.upper()})", [("upper_hex", 1, 33)]),
    (
        "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY----- after",
        [("private_key", 0, 74)],
    ),
    (
        "-----BEGIN PRIVATE KEY-----\nis how such a file starts, they say",
        [("private_key", 0, 27)],
    ),
    (
        f"-----BEGIN PRIVATE KEY-----\n{'TWFk' * 16}\nZQ==\nand prose after it",
        [("private_key", 0, 97)],
    ),
    ("see db://user:madeup@host.example/x", [("url_password", 6, 21)]),
    (
        "Bearer eyJtYWRlIjoidXAifQ.eyJ0ZXN0IjoxfQ." + "x" * 16,
        [("bearer", 0, 57), ("web_token", 7, 57)],
    ),
    ("ghp_" + "x" * 36, [("service_token", 0, 40)]),
]


def make_history_df(spark, rows):
    return create_local_df(spark, rows, "path string, version int, text string")


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_findings_are_joined_to_all_rows_with_same_content(
    spark, table, broadcast_bytes
):
    long_text = generate_text(1, 50_000)
    cases = [
        *CASES,
        (
            f"{long_text} {ACCESS}",
            [("access", len(long_text) + 1, len(long_text) + 21)],
        ),
    ]
    expected = [(doc_id, text, []) for doc_id, text in make_edge_case_rows(100)]
    expected += [
        (doc_id, *case)
        for case_id, case in enumerate(cases)
        for doc_id in (case_id, case_id, None)
    ]
    docs_df = documents(spark, [(doc_id, text) for doc_id, text, _ in expected])
    findings_df = SecretLedger(table(), broadcast_bytes=broadcast_bytes).findings(
        docs_df
    )
    assert_rows(findings_df, [(doc_id, spans) for doc_id, _, spans in expected])


def test_spans_match_brute_force_scan(spark, table):
    def reference_spans(text):
        assign_pattern = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        rules = (
            ("assign", assign_pattern, 6),
            ("access", "(AKIA[A-Z0-9]+)", 20),
            ("hex", "([0-9a-f]+)", 24),
        )
        for kind, pattern, min_length in rules:
            pos = 0
            while pos < len(text):
                match = re.compile(pattern, re.ASCII).match(text, pos)
                yield from (
                    [(kind, *match.span())]
                    if match and len(match[1]) >= min_length
                    else []
                )
                pos = match.end() if match else pos + 1

    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "=",
        ": '",
        " ",
        "é😀",
        "abc",
        HEX[:13],
        ACCESS[:9],
        ACCESS[4:],
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    expected = [
        sorted(reference_spans(text), key=lambda span: span[1]) for text in texts
    ]
    assert_rows(
        SecretLedger(table(), BASE_RULES).findings(documents(spark, enumerate(texts))),
        enumerate(expected),
    )
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_incremental_scan_processes_only_new_content_rule_pairs(spark, table):
    key_cols = ["path", "version"]
    initial_rows = [
        ("a", 1, f"pin 4711 {HEX}"),
        ("b", 1, f"pin 4711 {HEX}"),
        ("a", 2, "removed"),
    ]
    updated_df = make_history_df(
        spark, [*initial_rows, ("moved", 3, initial_rows[0][2]), ("c", 3, ACCESS)]
    )
    ledger = SecretLedger(table(), BASE_RULES)
    assert ledger.scan(make_history_df(spark, initial_rows), key_cols) == ScanStats(
        blobs=2, pairs=6
    )
    assert ledger.scan(updated_df, key_cols) == ScanStats(blobs=1, pairs=3)
    assert ledger.scan(updated_df, key_cols) == ScanStats(blobs=0, pairs=0)

    new_rules_ledger = SecretLedger(
        table(),
        [
            *BASE_RULES[:2],
            replace(BASE_RULES[2], min_length=40),
            SecretRule("pin", r"pin \d{4}"),
        ],
    )
    assert new_rules_ledger.scan(updated_df, key_cols) == ScanStats(blobs=3, pairs=6)
    for current_ledger, finding in (
        (new_rules_ledger, ("pin", 0, 8)),
        (ledger, ("hex", 9, 41)),
    ):
        matched_rows = [
            (path, version, [finding])
            for path, version in (("a", 1), ("b", 1), ("moved", 3))
        ]
        assert_rows(
            current_ledger.findings(updated_df, key_cols),
            [*matched_rows, ("a", 2, []), ("c", 3, [("access", 0, 20)])],
        )
    assert get_input_files(table().read()) and ACCESS not in repr(
        collect_rows(table().read())
    )


def test_redaction_replaces_merged_spans_and_preserves_other_text(spark, table):
    redactions = {
        f"é token={HEX} 😀 {ACCESS}{HEX[10:]}{HEX}.": "é * 😀 *.",
        f"{HEX} and {HEX}": "* and *",
        ACCESS: "*",
    }
    clean_rows = make_edge_case_rows(100)
    docs_df = documents(spark, [*clean_rows, *enumerate(redactions, 50)]).withColumn(
        "n_chars", lit(-1).cast("bigint")
    )
    redacted_df = SecretLedger(table()).redact(docs_df, marker="*")
    assert redacted_df.dtypes == docs_df.dtypes
    redacted_rows = [
        (doc_id, text, len(text)) for doc_id, text in enumerate(redactions.values(), 50)
    ]
    assert_rows(
        redacted_df.select("doc_id", "text", "n_chars"),
        [*((*row, -1) for row in clean_rows), *redacted_rows],
    )


def test_redaction_matches_per_character_masking(spark, table):
    rng = random.Random(4)
    rules = [
        SecretRule("outer", "a[^a]{0,6}a"),
        SecretRule("inner", "b+"),
        SecretRule("pair", "c."),
    ]
    texts = [
        "".join(rng.choices("abc é😀\ufeff\x00", k=rng.randint(0, 40)))
        for _ in range(300)
    ]

    def mask_text(text):
        masked_positions = {
            pos for rule in rules for span in rule.spans(text) for pos in range(*span)
        }
        return re.sub(
            r"\*+",
            "*",
            "".join(
                "*" if pos in masked_positions else char
                for pos, char in enumerate(text)
            ),
        )

    redacted_df = SecretLedger(table(), rules).redact(
        documents(spark, list(enumerate(texts))), marker="*"
    )
    assert_rows(redacted_df.select("doc_id", "text"), enumerate(map(mask_text, texts)))


def test_long_checksum_list_is_fully_redacted(spark, table):
    docs_df = documents(spark, [(1, f"é {HEX}\n" * 100_000)])
    assert_rows(
        SecretLedger(table()).redact(docs_df, marker="*").select("text"),
        [("é *\n" * 100_000,)],
    )


def test_jwt_is_redacted_regardless_of_header_length(spark, table):
    headers = ["eyJ" + "x" * length for length in (1_000, 1_001, 100_000)]
    redactions = {
        f"a {header}.eyJ0ZXN0IjoxfQ.{'x' * 16} b {header}": f"a * b {header}"
        for header in headers
    }
    redacted_df = SecretLedger(table()).redact(
        documents(spark, list(enumerate(redactions))), marker="*"
    )
    assert_rows(redacted_df.select("doc_id", "text"), enumerate(redactions.values()))


def test_jwt_rule_matches_reference_regex_in_linear_time():
    (rule,), rng = (rule for rule in RULES if rule.kind == "web_token"), random.Random(
        0
    )
    reference_rule = SecretRule("plain", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}")
    for _ in range(5_000):
        text = "".join(
            rng.choices(["eyJ", ".eyJ", ".", "-", " ", "x" * 8, "x" * 600], k=20)
        )
        assert list(rule.spans(text)) == list(reference_rule.spans(text))
    start_time = time.process_time()
    assert (
        not list(rule.spans("eyJ-" * 100_000)) and time.process_time() - start_time < 2
    )


def test_empty_input_scans_nothing(spark, table):
    ledger = SecretLedger(table())
    docs_df = documents(spark, [])
    assert ledger.scan(docs_df) == ScanStats(0, 0)
    assert (
        collect_rows(ledger.findings(docs_df))
        == collect_rows(ledger.redact(docs_df))
        == []
    )


def test_rejects_duplicate_rule_kinds(table):
    with pytest.raises(ValueError, match="kind of its own"):
        SecretLedger(table(), [RULES[0], RULES[0]])


def test_report_lists_all_spans_and_hashes_base_rule_spans(spark, tmp_path):
    docs_df = create_local_df(
        spark,
        [(1, f"token={HEX} {HEX.upper()}"), (2, None)],
        "doc_id bigint, text string",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:0:38,hex:6:38"
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in (base_spans, "")]
    expected = [
        (1, 1, 0, 1, digests[0], f"{base_spans},upper_hex:39:71"),
        (2, 0, 0, 0, digests[1], ""),
    ]
    assert_rows(queries.secret_findings(spark, tmp_path), expected)


def test_report_matches_reference_sql(spark):
    report_df = queries.secret_findings(spark, data_dir()).drop("base_sha256", "spans")
    assert_rows(report_df, run_duckdb_query(queries.SECRET_COUNTS_SQL, data_dir()))
