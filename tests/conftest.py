import uuid

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.tables import StoredTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A zone with DST and a large UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Thousands of small jobs would otherwise fill the heap with their query plans.
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that opens stored tables by name in the test's temporary directory."""
    return lambda name="table": StoredTable(spark, tmp_path / name)


@pytest.fixture
def schema():
    """Return a schema name unique to this test."""
    return f"test_{uuid.uuid4().hex[:12]}"


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
