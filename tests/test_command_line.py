"""Smoke tests for every CLI command, using the smallest sample tables."""

import shlex
import shutil

import pytest

from tallyhouse.cli import main
from tallyhouse.sources.raw_tables import SCHEMAS, table_path
from tests.support import data_dir


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``{<raw table name>}`` and ``{tmp}`` to paths and returns the output."""

    def run_command(line, status=0):
        paths = {name: table_path(data_dir("sf0.001"), name) for name in SCHEMAS}
        assert (
            main([arg.format(tmp=tmp_path, **paths) for arg in shlex.split(line)])
            == status
        )
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).strip()

    return run_command


def test_table_maintenance_commands(run, table):
    run(
        "sql --statement 'SELECT id, date(:d) + int(id) AS day FROM range(4)' --values d=2024-05-01 --output {tmp}/a"
    )
    assert run("status --table {tmp}/b") == "missing"
    assert (
        run(
            "create-and-load --source {tmp}/a --target {tmp}/b --sort-by id --partition-by day"
        )
        == "4"
    )
    assert run("append --source {tmp}/a --target {tmp}/b --by position") == "4"
    assert run("compact --table {tmp}/b --min-loads 2") == "8"
    assert (
        run("reconcile --source {tmp}/a --copy {tmp}/b --output {tmp}/unmatched")
        == "4 rows written"
    )
    assert run("copy-partitions --source {tmp}/b --target {tmp}/c --no-truncate") == "8"
    assert "8 rows" in run("delete --table {tmp}/c --where 'id >= 0'", status=1)
    assert "expired_rows" in run(
        "expire --table {tmp}/c --since day --days 7 --as-of 2024-05-09T00:00Z"
    )
    assert table("c").read().count() == 4
    assert (
        len(run("retired-folders --table {tmp}/c --keep-versions 1").splitlines()) == 2
    )
    assert "id > 0" in run(
        "swap --candidate {tmp}/a --live {tmp}/c --checks 'id > 0' 'id < 9'", status=1
    )
    assert run("reload --source {tmp}/a --target {tmp}/b") == "4"
    run("truncate --table {tmp}/b")
    assert run("status --table {tmp}/b") == "empty"
    run("swap-back --table {tmp}/b")
    assert run("status --table {tmp}/b") == "filled"


def test_snapshot_and_message_commands(run):
    for name, id_range in (("old", "0, 3"), ("new", "1, 5")):
        run(
            f"sql --statement 'SELECT id, 1 AS n, 2 AS by FROM range({id_range})' --output {{tmp}}/{name}"
        )
    diff_args = "--current {tmp}/old --new {tmp}/new --key id --compared id n"
    publish_args = "--sink {tmp}/outbox --topic t --members id=no n"
    assert "deletes=1, upserts=2" in run(f"publish-diff {diff_args} {publish_args}")
    assert "sent=3" in run(f"publish --table {{tmp}}/old {publish_args}")
    assert "{no, 4}" in run("flatten --table {tmp}/outbox --column msg_value")
    assert "no|" in run(
        "flatten --table {tmp}/outbox --column msg_value --shape 'no int' --quarantine {tmp}/q"
    )
    audit_args = (
        "--old {tmp}/old --old-time 2024-05-30 --new {tmp}/new --new-time 2024-05-31"
    )
    assert (
        run(
            f"audit-snapshots {audit_args} --key id --values n --author-column by --target {{tmp}}/history"
        )
        == "6"
    )
    assert run(f"diff {diff_args} --output {{tmp}}/changes") == "3 rows written"
    assert "deleted=1, inserted=2" in run(
        "merge --changes {tmp}/changes --target {tmp}/old --key id"
    )


@pytest.mark.parametrize(
    "line",
    [
        "drain --source {topic_messages} --topic scheduler.runs --group g --schema 'job string' --target",
        "archive --source {topic_messages} --target",
        "land-changes --source {topic_messages} --topic erp.cdc --target",
        "audit-changes --source {topic_messages} --topic erp.cdc --audited-table stock --columns id --target",
        "replicate --source {topic_messages} --topic erp.cdc --target {tmp}/a --quarantine {tmp}/b --output",
        "consolidate-logs --sources {tmp}/logs --cutoff 2024-05-01 --target",
        "daily-usage --sources {tmp}/logs --zone Asia/Vladivostok --target",
        "query-outcomes --sources {tmp}/logs --target {tmp}/a --output",
        "host-memory --source {metric_samples} --seen {tmp}/a --target",
        "user-metrics --entries {access_entries} --log {query_log} --as-of 2024-06-01 --output",
        "administrators --entries {directory_entries} --groups 'Data Admins' --output",
        "missing-dates --table {query_log} --column event_time --start 2024-01-01 --frequencies week month --output",
        "least-loaded-node --samples {metric_samples} --enabled 1 3 --default 3 --output",
        "back-up-views --relations {catalog_relations} --skip-schemas public --target",
        """rebuild-plan --relations {catalog_relations} --depends {catalog_depends}
           --database dwh_main --schema reporting --name receipt_facts --target""",
        """prompt --texts {model_requests} --calls {tmp}/a --model tallyhouse.plans.stand_ins:ECHO_MODEL
           --system-prompt Answer. --output""",
        "classify --texts {model_requests} --calls {tmp}/a --model tallyhouse.plans.stand_ins:KEYWORD_MODEL --labels",
    ],
    ids=lambda line: line.split()[0],
)
def test_job_populates_output_table(run, table, tmp_path, line):
    (tmp_path / "logs" / "hostname=node-1").mkdir(parents=True)
    shutil.copy(
        table_path(data_dir("sf0.001"), "query_log"),
        tmp_path / "logs" / "hostname=node-1",
    )
    run(line + " {tmp}/result")
    assert not table("result").read().isEmpty()


def test_predefined_queries_run_by_name(run):
    assert "is_fallback" in run(
        f"query --name topic_latest_time --data-dir {data_dir('sf0.001')}"
    )
    assert "snapshot_diff" in run("query --name unknown --data-dir {tmp}", status=1)


def test_migrate_sync_and_incremental_publish_commands(run):
    run(
        "create-and-load --source {metric_samples} --target {tmp}/old/samples --sort-by host"
    )
    assert "the source" in run(
        "migrate --source {tmp}/old --destination {tmp}/new --tables samples absent"
    )
    assert "sample_value" in run("describe --table {tmp}/new/samples")
    assert "double" in run("profile --table {metric_samples}")
    assert "missing" in run("statuses --tables {tmp}/new/samples {tmp}/new/absent")
    assert "added" in run("sync-bucket --source {tmp}/new --target {tmp}/copy")
    assert (
        run(
            "append --source {metric_samples} --target {tmp}/new/samples --columns host"
        )
        != "0"
    )
    publish_cmd = "publish-new --table {metric_samples} --time sample_time --sink {tmp}/out --topic t --members host"
    assert [
        "sent=0" in run(f"{publish_cmd} --as-of 2024-06-01T00:00Z") for _ in range(2)
    ] == [False, True]


def test_named_table_and_view_commands(run, schema):
    run(f"sql --statement 'SELECT id FROM range(4)' --output {schema}.a")
    assert (
        run(f"create-and-load --source {schema}.a --target {schema}.b --sort-by id")
        == "4"
    )
    assert run(f"append --source {schema}.a --target {schema}.b") == "4"
    run(
        f"create-view --name {schema}.total --query 'SELECT count(*) AS n FROM a' --materialized"
    )
    run(f"exchange --first {schema}.a --second b --second-schema {schema}")
    assert f"{schema}.c" in run(
        f"exchange --first {schema}.a --second {schema}.c", status=1
    )
    assert run(f"redefine-view --name {schema}.total") == f"{schema}.total"
    assert "8|" in run(f"sql --statement 'SELECT n FROM {schema}.total'")
    assert run("settle --no-finish") == "" and "rows_" in run("retired-tables")


def test_ordered_topic_baseline_cluster_and_inventory_commands(run):
    for day in (1, 2):
        run(
            f"sql --statement 'SELECT id, 1 AS n FROM range({day}, 4)' --output {{tmp}}/rows"
        )
        baseline_args = (
            "--baseline {tmp}/baseline --key id --compared n --log {tmp}/log"
        )
        assert run(
            f"log-changes --snapshot {{tmp}}/rows --taken-at 2024-05-0{day} {baseline_args}"
        ) == str(day - 1)
    assert "sent=2" in run(
        "publish --table {tmp}/rows --sink topics:{tmp}/t --topic t --members id --key n --order id"
    )
    assert (
        run("commit-positions --positions {tmp}/positions --group g --read {tmp}/t")
        == "1"
    )
    assert (
        run(
            "lag --source topics:{tmp}/t --positions {tmp}/positions --groups g h --output {tmp}/lag"
        )[0]
        == "2"
    )
    assert "erp.cdc" in run(
        "latest-times --source {topic_messages} --index {tmp}/index"
    )
    assert run("cluster --table {tmp}/rows --sort-by id") == "2"
    assert "rows/data/" in run("inventory --bucket {tmp} --prefix rows/d")
