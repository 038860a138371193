"""Corpus jobs configured with production settings. Each job takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables defined in ``SCHEMAS``. Jobs that write files use the cluster's shared
scratch directory and build their report by reading the files back. Each ``*_SQL`` constant is the DuckDB equivalent
of the counts in a report.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    length,
    lit,
    posexplode,
    sha1,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.alignment import CorpusAlignment
from tallyhouse.llm.bpe import BytePairCodec, encode_documents
from tallyhouse.llm.decontamination import find_overlaps, flag_contaminated
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.language_model import score_documents, train_language_model
from tallyhouse.llm.quality import assess_quality, fit_log_ratios_by_id
from tallyhouse.llm.secret_scan import BASE_RULES, SecretLedger
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.token_files import SequenceLayout, TokenDataset
from tallyhouse.llm.token_ids import tokenizer_path
from tallyhouse.llm.token_pairs import TokenizerFiles
from tallyhouse.llm.toxicity import learn_lexicon, score_toxicity
from tallyhouse.llm.warc import WebArchive
from tallyhouse.llm.whitening import fit_whitening, whiten
from tallyhouse.sources.raw_tables import table_path
from tallyhouse.sources.tables import StoredTable
from tallyhouse.workspace import scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
PIECE_FILE = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _in_fold(fold: int) -> Column:
    """Return whether a document is in ``fold``, one of five folds assigned by hashing ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def fit_quality_model(docs: DataFrame, data_dir: str) -> list[float]:
    """Fit log ratios that compare the documents labelled high quality with all of ``docs``."""
    return fit_log_ratios_by_id(
        read_corpus(docs.sparkSession, data_dir, "labels").filter("quality = 1"), docs
    )


def create_ledger(spark: SparkSession) -> SecretLedger:
    """Create an empty secret ledger in the shared scratch directory."""
    return SecretLedger(StoredTable(spark, scratch_path(spark, "secret-ledger")))


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each row's packed token ``ids``, token count, and SHA-256 digests of the ids and decoded text."""
    codec = BytePairCodec.from_file(tokenizer_path(RANK_FILE))
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encode_documents(docs, codec, round_trip=True).select(
        "doc_id", "n_tokens", *digests, "ids"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which benchmark item it matches."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(docs, find_overlaps(docs, benchmark))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, token count and token id checksum."""
    dataset = TokenDataset(spark, scratch_path(spark, "tokens"))
    dataset.write(
        read_corpus(spark, data_dir),
        tokenizer_path(TOKENIZER_FILE),
        SequenceLayout(END_ID),
    )
    return dataset.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language model on four of the five folds and score every document."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1)
    model = train_language_model(
        docs.filter(~held_out), BytePairCodec.from_file(tokenizer_path(RANK_FILE))
    )
    scores = score_documents(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report the digests of both results."""
    return encode_and_decode(read_corpus(spark, data_dir)).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in code points."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the base rule findings, plus the spans of all findings."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        return array_join(
            transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end)), ","
        )

    findings_df = create_ledger(spark).findings(read_corpus(spark, data_dir))
    return findings_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
    len(list_filter(
        regexp_extract_all(t, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2),
        lambda v: length(v) >= 6)) AS n_assign,
    len(list_filter(regexp_extract_all(t, 'AKIA[A-Z0-9]+'), lambda v: length(v) >= 20)) AS n_access,
    len(list_filter(regexp_extract_all(t, '[0-9a-f]+'), lambda v: length(v) >= 24)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a toxicity lexicon from the labels in four of the five folds and score every document."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(0)
    lexicon = learn_lexicon(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_matches"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive, fetch them back by URL and return the record metadata."""
    pages = read_corpus(spark, data_dir, "pages")
    archive = WebArchive(spark, scratch_path(spark, "archive")).write(
        pages, datetime.now(UTC)
    )
    return archive.fetch(pages).select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, strlen(h) AS payload_bytes, sha1(h) AS payload_digest,
        if(strlen(h) >= 1000, nullif(max(page_id) OVER (PARTITION BY h), page_id), NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS h FROM pages))
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return near_duplicate_groups(read_corpus(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_corpus(spark, data_dir)
    return assess_quality(docs, fit_quality_model(docs, data_dir))


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(t, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and the minimum id in its connected component (Jaccard >= 0.8)."""
    return (
        JaccardJoin(read_corpus(spark, data_dir))
        .groups()
        .select("doc_id", "n_shingles", "component_id")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid embedding for each of the top four components, with the fit statistics.

    ``deviation`` is null when it overflows 64 bits, which happens with many millions of rows. ``wide_deviation``
    holds the full value.
    """
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    model = fit_whitening(embeddings)
    coordinates = whiten(embeddings, model).select(
        "vec_id", "deviation", posexplode("whitened")
    )
    return coordinates.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.moments.count).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint").alias("deviation"),
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
        col("deviation").alias("wide_deviation"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each document's byte-level and SentencePiece tokens align, and how typical the alignments are."""
    files = TokenizerFiles.read(
        tokenizer_path(TOKENIZER_FILE), tokenizer_path(PIECE_FILE)
    )
    return CorpusAlignment(read_corpus(spark, data_dir), files).measures()
