"""Jobs that turn a web crawl into training data. Each job's --output can be used as input to the next.

Tables are specified by path. Documents have doc_id and text columns; pages have page_id, url and html columns.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from fractions import Fraction
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size, zeroifnull

from tallyhouse.functions.columns import create_local_df
from tallyhouse.llm import (
    bpe,
    decontamination,
    extraction,
    language_model,
    quality,
    simhash,
    toxicity,
    whitening,
)
from tallyhouse.llm.alignment import CorpusAlignment
from tallyhouse.llm.jaccard import JaccardJoin, JoinRule
from tallyhouse.llm.secret_scan import SecretLedger
from tallyhouse.llm.token_files import SequenceLayout, TokenDataset
from tallyhouse.llm.token_pairs import TokenizerFiles
from tallyhouse.llm.warc import WebArchive
from tallyhouse.sources.addresses import resolve_readable_table
from tallyhouse.sources.tables import StoredTable


def _read_table(spark: SparkSession, table: str) -> DataFrame:
    return resolve_readable_table(spark, table).read()


def archive(
    spark: SparkSession, pages: str, folder: str, captured_at: datetime | None = None
):
    """Write pages to a new folder as indexed WARC files. The capture time defaults to now."""
    WebArchive(spark, folder).write(
        _read_table(spark, pages), captured_at or datetime.now(UTC)
    )


def fetch(spark: SparkSession, folder: str, urls: Sequence[str]) -> DataFrame:
    """Read all captures of the given URLs from an archive."""
    return WebArchive(spark, folder).fetch(
        create_local_df(spark, zip(urls), "url string")
    )


def extract_text(spark: SparkSession, pages: str) -> DataFrame:
    """Extract the main text of each page as a document."""
    return extraction.extract_main_text(_read_table(spark, pages)).withColumnRenamed(
        "page_id", "doc_id"
    )


def filter_quality(
    spark: SparkSession,
    documents: str,
    trusted: str,
    min_words: int = quality.QualityRules.min_words,
    min_log_ratio: float = quality.QualityRules.min_log_ratio,
) -> DataFrame:
    """Drop documents that are short, repetitive, or dissimilar to a trusted reference corpus."""
    docs = _read_table(spark, documents)
    rules = quality.QualityRules(min_words=min_words, min_log_ratio=min_log_ratio)
    return quality.filter_by_quality(
        docs, quality.fit_log_ratios(_read_table(spark, trusted), docs), rules
    )


def deduplicate(
    spark: SparkSession, documents: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Keep one document per group of near-duplicates, based on SimHash Hamming distance."""
    docs = _read_table(spark, documents)
    return simhash.drop_near_duplicates(
        docs, simhash.near_duplicate_groups(docs, max_distance=max_distance)
    )


def join_similar(
    spark: SparkSession,
    documents: str,
    threshold: Fraction = JoinRule.threshold,
    shingle_words: int = JoinRule.shingle_words,
    report: Literal["groups", "link_counts", "links", "membership"] = "groups",
) -> DataFrame:
    """Find all documents whose word shingle sets meet a Jaccard similarity threshold."""
    return getattr(
        JaccardJoin(_read_table(spark, documents), JoinRule(shingle_words, threshold)),
        report,
    )()


def decontaminate(spark: SparkSession, documents: str, benchmark: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark table with item_id and text columns."""
    return decontamination.without_benchmark(
        _read_table(spark, documents), _read_table(spark, benchmark)
    )


def find_secrets(
    spark: SparkSession, documents: str, ledger: str, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """List documents containing credentials, with their locations. Content already in the ledger is not rescanned."""
    findings = SecretLedger(StoredTable(spark, ledger)).findings(
        _read_table(spark, documents), key
    )
    return findings.filter(size("findings") > 0)


def redact(
    spark: SparkSession, documents: str, ledger: str, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace every credential with a placeholder. Content already in the ledger is not rescanned."""
    return SecretLedger(StoredTable(spark, ledger)).redact(
        _read_table(spark, documents), key
    )


def score_toxicity(
    spark: SparkSession, documents: str, labels: str | None = None
) -> DataFrame:
    """Score toxicity with the starter lexicon, optionally extended from a labels table (doc_id, toxic)."""
    docs = _read_table(spark, documents)
    lexicon = (
        toxicity.learn_lexicon(docs, _read_table(spark, labels))
        if labels
        else toxicity.STARTER_LEXICON
    )
    return toxicity.score_toxicity(docs, lexicon)


def score_likelihood(
    spark: SparkSession, documents: str, training: str, rank_file: str
) -> DataFrame:
    """Train the language model on one table of documents, and score another."""
    model = language_model.train_language_model(
        _read_table(spark, training), bpe.BytePairCodec.from_file(rank_file)
    )
    return language_model.score_documents(_read_table(spark, documents), model)


def encode(spark: SparkSession, documents: str, rank_file: str) -> DataFrame:
    """Encode documents as packed byte-level BPE token ids."""
    return bpe.encode_documents(
        _read_table(spark, documents), bpe.BytePairCodec.from_file(rank_file)
    )


def decode(spark: SparkSession, encoded: str, rank_file: str) -> DataFrame:
    """Decode packed token ids into an additional binary column."""
    return bpe.decode_documents(
        _read_table(spark, encoded), bpe.BytePairCodec.from_file(rank_file)
    )


def write_tokens(
    spark: SparkSession,
    documents: str,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    sequence_length: int = SequenceLayout.sequence_length,
):
    """Write documents to a new folder as Arrow files of fixed-length sequences, and return the total token count."""
    dataset = TokenDataset(spark, folder)
    dataset.write(
        _read_table(spark, documents),
        tokenizer_file,
        SequenceLayout(end_id, sequence_length),
    )
    return dataset.manifest().agg(zeroifnull(F.sum("n_tokens"))).first()[0]


def align_tokenizers(
    spark: SparkSession,
    documents: str,
    byte_level_file: str,
    piece_file: str,
    report: Literal["measures", "pair_counts", "groups"] = "measures",
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer with those of a SentencePiece model."""
    files = TokenizerFiles.read(byte_level_file, piece_file)
    return getattr(
        CorpusAlignment(
            _read_table(spark, documents), files, keep_groups=report == "groups"
        ),
        report,
    )()


def whiten(
    spark: SparkSession,
    embeddings: str,
    components: int = whitening.COMPONENTS,
    model: str | None = None,
) -> DataFrame:
    """Whiten a (vec_id, embedding) table using its top principal components, or a model saved by fit-whitening."""
    vectors = _read_table(spark, embeddings)
    if model:
        return whitening.whiten(
            vectors, whitening.Whitening.load(StoredTable(spark, model))
        )
    return whitening.whiten(vectors, whitening.fit_whitening(vectors, components))


def fit_whitening(
    spark: SparkSession,
    embeddings: str,
    model: str,
    components: int = whitening.COMPONENTS,
):
    """Fit and save the top principal components of an embeddings table, and return their explained variance ratios."""
    fitted_model = whitening.fit_whitening(_read_table(spark, embeddings), components)
    fitted_model.save(StoredTable(spark, model))
    return fitted_model.explained.tolist()
