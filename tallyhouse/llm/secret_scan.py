"""Incremental secret scanning across all versions of each text, deduplicated by content.

Each text is identified by its SHA-256 (the blob id), and each rule is versioned by a digest of its definition. A
ledger table records which rule versions have scanned each blob, along with their findings. A run scans only the
(blob, rule) pairs missing from the ledger: new content with all rules, and existing content with new or changed
rules. Findings are stored as offsets, so the ledger never contains a secret. They are joined back to every path or
document with that content.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    array_prepend,
    col,
    collect_set,
    concat,
    count,
    decode,
    element_at,
    encode,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.columns import (
    parse_data_type,
    evaluate_once,
    array_or_empty,
    quoted,
)
from tallyhouse.llm.documents import BROADCAST_BYTES, prepare_build_side, sanitize_text
from tallyhouse.sources.tables import StoredTable

_LEDGER_SCHEMA = """blob_id binary, rule_versions array<string>,
    findings array<struct<rule_version:string,start:bigint,end:bigint>>"""

# The UTF-32 decoder strips one leading BOM, so prepend one to preserve a U+FEFF that belongs to the text.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose regex is valid in both Python and RE2. Leftmost non-overlapping matches are findings.

    A match whose ``group`` has fewer than ``min_length`` characters is discarded, but still consumes its input.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """Version identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the start and end offsets of each finding, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Match a PEM key through its END line. For a truncated key, match only the header fields and base64 lines.
_UP_TO_END_LINE = r"(?:-?[\w+/=:,\s\\])*-----END [A-Z ]{0,31}-----"
_KEY_LINE = r"(?:\s|\\[nr])+(?:(?:Proc-Type|DEK-Info): [\w,-]+|[A-Za-z0-9+/]{32,}=*|[A-Za-z0-9+/]+=+)"

# The base rules plus the published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule("upper_hex", r"\b[0-9A-F]{32,}\b"),
    SecretRule(
        "private_key",
        rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----(?:{_UP_TO_END_LINE}|(?:{_KEY_LINE})*)",
    ),
    # Match and discard a JWT header without the other two segments to avoid rescanning its characters.
    SecretRule("web_token", r"\beyJ[\w-]{8,}(\.eyJ[\w-]{8,}\.[\w-]{16,})?", group=1),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/:@]{3,}@"),
    SecretRule(
        "service_token",
        r"\b(?:gh[opsur]_\w{36,}|xox[abprs]-[\w-]{10,}|[rs]k_live_\w{16,}|AIza[\w-]{35})",
    ),
)


class ScanStats(NamedTuple):
    """The number of distinct texts and (text, rule) pairs scanned in one run."""

    blobs: int
    pairs: int


def _blob_id(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's ``text`` and return its ledger entry, skipping the rule versions listed in ``seen``."""
    schema = to_arrow_schema(parse_data_type(_LEDGER_SCHEMA))
    rule_versions = [rule.version for rule in rules]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending = [
                [v for v in rule_versions if v not in seen]
                for seen in batch["seen"].to_pylist()
            ]
            findings = [[] for _ in pending]
            for rule, version in zip(rules, rule_versions, strict=True):
                # Prefilter with RE2, which quickly finds the matching texts but returns no offsets.
                for row in pc.indices_nonzero(
                    pc.match_substring_regex(batch["text"], rule.pattern)
                ).to_pylist():
                    if version in pending[row]:
                        findings[row] += (
                            (version, *span)
                            for span in rule.spans(batch["text"][row].as_py())
                        )
            yield pa.record_batch([batch["blob_id"], pending, findings], schema=schema)

    return blobs.select("blob_id", "text", "seen").mapInArrow(
        scan_batches, _LEDGER_SCHEMA
    )


def _unmatched_spans(findings: Column, text_length: Column) -> Column:
    """Return the ``start`` and ``length`` of the gaps before, between and after findings sorted by start offset.

    With the end offsets sorted independently, a gap occurs exactly where an end precedes the next start.
    """

    def make_gap(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), (end - start).alias("length"))

    starts = array_prepend(sort_array(findings.end), 0)
    ends = concat(findings.start, array(text_length))
    return F.filter(
        zip_with(starts, ends, make_gap),
        lambda gap, i: (gap.length > 0) | i.isin(0, size(findings)),
    )


def _redact(text: Column, findings: Column, marker: str) -> Column:
    """Replace each run of overlapping or adjacent findings with a single marker.

    The text is sliced as fixed-width UTF-32. In UTF-8, every slice would scan from the start, taking quadratic time.
    """

    def extract_unmatched_segments(encoded: Column) -> Column:
        def decode_segment(gap: Column) -> Column:
            segment = substring(
                encoded, (4 * gap.start + 1).cast("int"), (4 * gap.length).cast("int")
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        return transform(_unmatched_spans(findings, length(text)), decode_segment)

    return array_join(
        evaluate_once(encode(text, "UTF-32"), extract_unmatched_segments), marker
    )


class SecretLedger:
    """A persistent record of scan results for a set of ``rules``. Do not run concurrent scans on one ledger.

    Null text is treated as empty. Texts that need scanning or have findings are selected with a broadcast join if
    their blob ids fit in ``broadcast_bytes``, and with a shuffle join otherwise.
    """

    def __init__(
        self,
        table: StoredTable,
        rules: Sequence[SecretRule] = RULES,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("there must be rules, each of a kind of its own")
        self._table = table.create(_LEDGER_SCHEMA)
        self._rules = rules
        self._broadcast_bytes = broadcast_bytes
        self._versions = lit([rule.version for rule in rules])

    def scan(
        self, docs: DataFrame, key_columns: Sequence[str] = ("doc_id",)
    ) -> ScanStats:
        """Incrementally scan the ``text`` of all rows and update the ledger atomically.

        ``key_columns`` identify a document version, such as a path and a commit. Only one version is scanned per
        distinct text, so heavily duplicated content does not skew a task. Null keys and duplicate rows are allowed.
        """
        text = sanitize_text()
        version = xxhash64(*map(quoted, key_columns))
        rows = docs.select(
            _blob_id(text).alias("blob_id"),
            version.alias("version"),
            text.alias("text"),
        )
        seen = array_intersect(
            self._versions, flatten(collect_set("rule_versions"))
        ).alias("seen")
        pending = (
            rows.groupBy("blob_id")
            .agg(F.min("version").alias("version"))
            .join(self._table.read().groupBy("blob_id").agg(seen), "blob_id", "left")
            .withColumn("seen", array_or_empty("seen"))
            .where(size("seen") < len(self._rules))
        )
        pending = prepare_build_side(
            pending, 48 + 32 * size("seen"), self._broadcast_bytes
        )
        n_blobs, n_pairs = pending.agg(
            count("*"), F.sum(len(self._rules) - size("seen"))
        ).first()
        if n_blobs:
            self._table.append(
                _scan_blobs(rows.join(pending, ["blob_id", "version"]), self._rules)
            )
        return ScanStats(n_blobs, n_pairs or 0)

    def _join_findings(self, df: DataFrame, blob_id: Column) -> DataFrame:
        """Left join ``df`` to the ledger. ``found.findings`` is null where the current rules have no findings."""
        kinds = lit([rule.kind for rule in self._rules])

        def with_rank(finding: Column) -> Column:
            rank = array_position(self._versions, finding.rule_version).cast("int")
            return struct(
                finding.start.alias("start"),
                rank.alias("rank"),
                finding.end.alias("end"),
            )

        def with_kind(finding: Column) -> Column:
            kind = element_at(kinds, finding.rank).alias("kind")
            return struct(kind, finding.start.alias("start"), finding.end.alias("end"))

        active = F.filter(
            transform(flatten(collect_set("findings")), with_rank), lambda f: f.rank > 0
        )
        hits = self._table.read().where(size("findings") > 0).groupBy("blob_id")
        hits = hits.agg(
            transform(sort_array(active), with_kind).alias("findings")
        ).where(size("findings") > 0)
        hits = prepare_build_side(
            hits, 48 + 64 * size("findings"), self._broadcast_bytes
        )
        return df.alias("rows").join(
            hits.alias("found"), blob_id.eqNullSafe(col("found.blob_id")), "left"
        )

    def findings(
        self, docs: DataFrame, key_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Run an incremental scan and return each row's ``key_columns`` and possibly empty ``findings`` array.

        A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are sorted by start
        offset, then by rule order. Empty input returns an empty result.
        """
        self.scan(docs, key_columns)
        rows = docs.select(
            struct(*map(quoted, key_columns)).alias("key"),
            _blob_id(sanitize_text()).alias("blob_id"),
        )
        return self._join_findings(rows, col("rows.blob_id")).select(
            "key.*", array_or_empty("findings").alias("findings")
        )

    def redact(
        self,
        docs: DataFrame,
        key_columns: Sequence[str] = ("doc_id",),
        marker: str = "[REDACTED]",
    ) -> DataFrame:
        """Run an incremental scan and return all rows with their secrets replaced by ``marker``.

        The ``n_chars`` column, if present, is recomputed for redacted rows. All other values are unchanged.
        """
        self.scan(docs, key_columns)
        text = sanitize_text("rows.text")
        findings = col("found.findings")
        redacted = _redact(text, findings, marker)
        replacements = {"text": redacted, "n_chars": length(redacted)}

        def redact_column(name: str) -> Column:
            original = col(f"rows.{quoted(name)}")
            if name not in replacements:
                return original
            replacement = replacements[name].cast(docs.schema[name].dataType)
            return when(findings.isNull(), original).otherwise(replacement).alias(name)

        return self._join_findings(docs, _blob_id(text)).select(
            *map(redact_column, docs.columns)
        )
