"""Test data and helpers for the corpus jobs. All texts are synthetic."""

import random
import re
import string

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.columns import create_local_df
from tallyhouse.llm.queries import SCHEMAS
from tallyhouse.sources.raw_tables import table_path
from tests.support import collect_rows

# Column names that the jobs also use internally.
CONFLICTING_COLUMNS = "text_hash score kept ids fingerprint root row blob_id version findings seed at host shard digest docs a.b"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "It's 3 o'clock,  isn't it?\n\n\nWe'll see...   \n",
    "ÉCOLE Straße İstanbul ΣΟΦΟΣ 日本語のテキスト 👩\u200d👩\u200d👧 \x00nul\x1c",
    "no\u00a0break\u00a0 \u2003 wide\u3000 \u0085 next\u2028 line",
    "<|endoftext|> # is ordinary text",
]


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate lines of synthetic words with a skewed distribution: a few are frequent and most are rare."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na po ri su te vo za".split()
    words = [
        "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) + "." for i in range(0, n_words, line_words)
    )


def make_edge_case_rows(n_long: int = 30_000) -> list[tuple[int | None, str | None]]:
    """Build rows of edge-case and ordinary texts, plus one long document of ``n_long`` words.

    Also includes a duplicate row, a duplicate ID, a null ID and a negative ID.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 20 * seed) for seed in range(1, 9)),
        generate_text(99, n_long),
    ]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[12],
        (13, generate_text(77, 60)),
        (None, generate_text(78, 70)),
        (-5, generate_text(79, 80)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS.split()})


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and texts, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").coalesce(
            num_partitions
        )
    )


def pages(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["pages"]).coalesce(num_partitions)
    )


def reference_words(text: str | None, lower: bool = True) -> list[str]:
    translation_table = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(translation_table))


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return collect_rows(connection.sql(sql).to_arrow_table())


def has_python_udf(plan: str) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
