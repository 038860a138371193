import random
from datetime import timedelta

import pytest

from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators import metrics
from tallyhouse.operators.metrics import Grid
from tallyhouse.sources.raw_tables import SCHEMAS
from tests.support import assert_rows, utc

END = utc("2024-06-01")


def at(seconds):
    return END + timedelta(seconds=seconds)


def samples(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["metric_samples"])


def memory(host, seconds, value):
    return host, metrics.MEMORY, None, None, at(seconds), value


def idle(host, seconds, value):
    return host, metrics.CPU_SECONDS, "0", "idle", at(seconds), float(value)


def test_resampling_forward_fills_across_time_buckets(spark, many_tasks):
    rng = random.Random(3)
    times = sorted(
        {
            *(rng.randrange(-15_000_000, 90_000) / 1000 for _ in range(70)),
            -3600,
            -7500,
            -10_800.001,
        }
    )
    invalid_rows = [
        memory("a", -50, value) for value in (None, float("nan"), float("-inf"))
    ]
    grid_df = metrics.resample_to_grid(
        samples(spark, [memory("a", t, float(t)) for t in times * 2] + invalid_rows),
        Grid(END),
    )
    windows = {
        grid_time: [t for t in times if grid_time - 300 < t <= grid_time]
        for grid_time in range(-15_000, 1, 20)
    }
    expected = [
        (at(grid_time), at(window[-1]), window[-1])
        for grid_time, window in windows.items()
        if window
    ]
    assert_rows(grid_df.select("grid_time", "sample_time", "metric"), expected)


def test_cpu_usage_handles_counter_resets_and_requires_two_recent_samples(spark):
    counter_rows = [
        idle("a", -3620, 100),
        idle("a", -3600, 115),
        idle("a", -3580, 5),
        idle("a", -1000, 900),
    ]
    expected = [(at(-3600), 25.0)] + [
        (at(grid_time), 75.0) for grid_time in range(-3580, -3300, 20)
    ]
    assert_rows(
        metrics.cpu_use(samples(spark, counter_rows), Grid(END)).select(
            "grid_time", "cpu_percent"
        ),
        expected,
    )


@pytest.mark.parametrize(("enabled", "tie_winner"), [((1, 3), 1), ((3, 1), 3)])
def test_selects_least_loaded_node(spark, enabled, tie_winner):
    loads = {
        "memory-first-1": (17.5, 0),
        "memory-first-3": (12.5, 75),
        "memory-first-2": (0, 0),
        "cpu-1": (11, 50),
        "cpu-3": (9, 75),
        "tie-1": (11, 25),
        "tie-3": (9, 25),
        "half-silent-1": (1, 0),
        "none-enabled-2": (1, 0),
        "padded-01": (1, 0),
    }
    rows = [
        row
        for host, (memory_mib, cpu_percent) in loads.items()
        for row in (
            memory(host, -200, memory_mib * 2.0**20),
            idle(host, -230, 0),
            idle(host, -130, 100 - cpu_percent),
        )
    ]
    expected = [
        ("memory-first", 3, 10, 75, False),
        ("cpu", 1, 10, 50, False),
        ("tie", tie_winner, 10, 25, False),
        ("half-silent", 9, None, None, True),
        ("none-enabled", 9, None, None, True),
    ]
    assert_rows(
        metrics.select_least_loaded_nodes(
            samples(spark, rows), at(7), enabled, default_node=9
        ),
        expected,
    )


def test_invalid_responses_yield_no_samples_and_are_reported(spark):
    # The malformed responses are synthetic.
    values = b'[[1714528649.0005,"1e-3"],[2,"+Inf"],[3,"NaN"],["soon","many"],[4],7]'
    responses = {
        "good": b'{"status":"success","data":{"result":[{"values":[]},{"metric":{"host":"a"},"values":%s}]}}'
        % values,
        "empty": b'{"status":"success","data":{"result":[]}}',
        "failed": b'{"status":"error","error":"too slow"}',
        "unreadable": b'{"status":"success","data":{"result":[{"values":[[1,"1"]]}',
    }
    objects_df = create_local_df(
        spark, responses.items(), "object_key string, content binary"
    )
    points = [
        (utc("2024-05-01 01:57:29.001"), 0.001),
        (utc("1970-01-01 00:00:02"), float("inf")),
        (utc("1970-01-01 00:00:03"), float("nan")),
        (None, None),
        (utc("1970-01-01 00:00:04"), None),
        (None, None),
    ]
    expected = [
        ("good", 2, position, [("host", "a")], *point)
        for position, point in enumerate(points, 1)
    ]
    assert_rows(metrics.extract_response_samples(objects_df), expected)
    expected_errors = [
        ("empty", "empty", None),
        ("failed", "failed", "too slow"),
        ("unreadable", "unreadable", None),
    ]
    assert_rows(metrics.find_response_errors(objects_df), expected_errors)
