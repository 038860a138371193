"""Corpus pipeline: filter documents by quality, deduplicate, decontaminate, redact secrets, and encode as token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages except the last preserve their input columns, regardless of name. Every
stage handles empty input, nulls in any column, duplicate rows and texts of any length.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import without_benchmark
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.queries import (
    encode_and_decode,
    create_ledger,
    fit_quality_model,
    read_corpus,
)
from tallyhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tallyhouse.workspace import scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or rejected by the quality model."""
    return filter_by_quality(docs, fit_quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group. Texts without words form a single group."""
    return drop_near_duplicates(docs, near_duplicate_groups(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return without_benchmark(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker. All rows are kept, and null text stays null."""
    return create_ledger(spark).redact(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids, with digests of the ids and the decoded text. Null text has no ids."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        path = scratch_path(spark, name)
        stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs
