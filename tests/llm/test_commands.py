"""Smoke tests for every corpus CLI command. The pages, benchmark and password are synthetic test data."""

import shlex

import pytest

from tallyhouse.cli import main
from tallyhouse.functions.columns import create_local_df
from tallyhouse.llm import commands
from tallyhouse.llm.queries import PIECE_FILE, RANK_FILE, SCHEMAS, TOKENIZER_FILE
from tallyhouse.llm.token_ids import tokenizer_path
from tests.llm.corpus import documents, pages, generate_text
from tests.support import assert_rows, collect_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``{tmp}``, ``{ranks}`` and ``{tokenizer}`` to paths and returns stdout."""
    paths = {
        "tmp": tmp_path,
        "ranks": tokenizer_path(RANK_FILE),
        "tokenizer": tokenizer_path(TOKENIZER_FILE),
    }

    def run_command(command):
        assert (
            main([arg.format(**paths) for arg in shlex.split(command)], commands) == 0
        )
        return capsys.readouterr().out.strip()

    return run_command


def test_crawl_cleaning_pipeline_end_to_end(spark, run, table):
    first, second, contaminated = (
        generate_text(seed, 80, line_words=80) for seed in range(3)
    )
    bodies = [first, first, "too short", contaminated, f"{second} password=opensesame"]
    table("pages").recreate(
        pages(
            spark,
            [
                (n, f"http://h{n}.example/", f"<p>{body}")
                for n, body in enumerate(bodies)
            ],
        )
    )
    table("items").recreate(
        create_local_df(spark, [(1, contaminated)], SCHEMAS["benchmark"])
    )
    expected_counts = {
        "extract-text --pages {tmp}/pages --output {tmp}/a": 5,
        "filter-quality --documents {tmp}/a --trusted {tmp}/items --output {tmp}/b": 4,
        "deduplicate --documents {tmp}/b --output {tmp}/c": 3,
        "decontaminate --documents {tmp}/c --benchmark {tmp}/items --output {tmp}/d": 2,
        "find-secrets --documents {tmp}/d --ledger {tmp}/ledger --key url --output {tmp}/found": 1,
        "redact --documents {tmp}/d --ledger {tmp}/ledger --output {tmp}/clean": 2,
    }
    assert [run(command) for command in expected_counts] == [
        f"{count} rows written" for count in expected_counts.values()
    ]
    assert_rows(
        table("clean").read().drop("url"), [(0, first), (4, f"{second} [REDACTED]")]
    )


def test_fetches_archived_page_by_url(spark, run, table):
    table("pages").recreate(
        pages(
            spark, [(1, "http://a.example/", "<p>a"), (2, "http://b.example/", "<p>b")]
        )
    )
    run(
        "archive --pages {tmp}/pages --folder {tmp}/archive --captured-at 2024-05-01T00:00Z"
    )
    run(
        "fetch --folder {tmp}/archive --urls http://b.example/ http://c.example/ --output {tmp}/records"
    )
    assert_rows(table("records").read().select("page_id", "payload"), [(2, b"<p>b")])


def test_scoring_and_tokenization_commands(spark, run, table):
    rows = [(1, "hello world"), (2, "you stupid idiot")]
    table("docs").recreate(documents(spark, rows))
    run("score-toxicity --documents {tmp}/docs --output {tmp}/toxicity")
    assert_rows(
        table("toxicity").read().selectExpr("doc_id", "score >= 0.5"),
        [(1, False), (2, True)],
    )
    run(
        "score-likelihood --documents {tmp}/docs --training {tmp}/docs --rank-file {ranks} --output {tmp}/scores"
    )
    assert_rows(
        table("scores").read().selectExpr("doc_id", "n_known", "score < 0"),
        [(1, 3, True), (2, 4, True)],
    )
    run("encode --documents {tmp}/docs --rank-file {ranks} --output {tmp}/ids")
    run("decode --encoded {tmp}/ids --rank-file {ranks} --output {tmp}/decoded")
    assert_rows(table("decoded").read().selectExpr("doc_id", "string(decoded)"), rows)
    tokens_written = run(
        "write-tokens --documents {tmp}/docs --tokenizer-file {tokenizer} --folder {tmp}/tokens --end-id 2"
    )
    assert int(tokens_written) == sum(
        count + 1 for (count,) in collect_rows(table("ids").read().select("n_tokens"))
    )


def test_similarity_join_alignment_and_whitening_commands(spark, run, table):
    table("docs").recreate(documents(spark, [(1, "a b c"), (2, "a b d"), (3, "e")]))
    run(
        "join-similar --documents {tmp}/docs --threshold 0.5 --shingle-words 1 --output {tmp}/groups"
    )
    assert_rows(
        table("groups").read().select("doc_id", "component_id"),
        [(1, 1), (2, 1), (3, 3)],
    )
    file_args = (
        f"--byte-level-file {{tokenizer}} --piece-file {tokenizer_path(PIECE_FILE)}"
    )
    assert (
        run(
            f"align-tokenizers --documents {{tmp}}/docs {file_args} --report pair_counts --output {{tmp}}/p"
        )[0]
        == "5"
    )
    table("vectors").recreate(
        spark.range(2).selectExpr("id AS vec_id", "array(double(id)) AS embedding")
    )
    run("whiten --embeddings {tmp}/vectors --output {tmp}/white")
    assert_rows(table("white").read().drop("deviation"), [(0, [-1.0]), (1, [1.0])])
