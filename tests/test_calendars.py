from datetime import date, timedelta

import pytest
from dateutil.relativedelta import relativedelta

from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators import calendars
from tallyhouse.operators.calendars import Frequency, CalendarStep
from tests.support import assert_rows, get_input_files, utc


def test_date_spine_aligns_to_week_and_month_starts(spark):
    ranges = [
        (date(2024, 1, 3), date(2024, 1, 22)),
        (date(2024, 1, 30), date(2024, 2, 1)),
    ]
    ranges_df = create_local_df(
        spark,
        [*ranges, ranges[0][::-1], (None, date(2024, 1, 1))],
        "start date, end date",
    )
    spine_df = calendars.expand_ranges(
        ranges_df, "start", "end", [Frequency.WEEK, Frequency.MONTH]
    ).drop("start", "end")
    assert_rows(
        spine_df,
        [
            *(("week", date(2024, 1, day)) for day in (8, 15, 22)),
            ("month", date(2024, 2, 1)),
        ],
    )


def reference_boundaries(start, end, step, with_start, with_end):
    boundaries = [start]
    while (
        next_boundary := boundaries[-1]
        + relativedelta(months=step.months)
        + step.duration
    ) <= end:
        boundaries.append(next_boundary)
    return boundaries[not with_start :] + [end] * (with_end and boundaries[-1] != end)


@pytest.mark.parametrize(
    ("kind", "step", "with_start", "with_end"),
    [
        ("date", CalendarStep(months=1), True, True),
        ("date", CalendarStep(months=3), False, False),
        ("date", CalendarStep(months=12), True, False),
        ("date", CalendarStep(duration=timedelta(weeks=1)), False, True),
        ("date", CalendarStep(1, timedelta(days=2)), True, True),
        ("timestamp", CalendarStep(months=1), True, True),
        ("timestamp", CalendarStep(duration=timedelta(hours=700)), True, False),
        ("timestamp", CalendarStep(2, timedelta(hours=5)), False, True),
    ],
)
def test_batch_boundaries_apply_steps_cumulatively(
    spark, kind, step, with_start, with_end
):
    days = [
        "2023-01-31",
        "2023-03-31",
        "2023-08-30",
        "2023-12-29",
        "2024-02-29",
        "2022-02-01",
    ]
    starts = [
        date.fromisoformat(day) if kind == "date" else utc(f"{day} 02:30")
        for day in days
    ]
    valid_ranges = [
        (start, start + timedelta(num_days))
        for start in starts
        for num_days in (1, 28, 60, 1900)
    ]
    invalid_ranges = [valid_ranges[0][::-1], (starts[0], starts[0]), (starts[0], None)]
    ranges_df = create_local_df(
        spark, valid_ranges + invalid_ranges, f"start {kind}, end {kind}"
    )
    expected = [
        (*date_range, *indexed_boundary)
        for date_range in valid_ranges
        for indexed_boundary in enumerate(
            reference_boundaries(*date_range, step, with_start, with_end)
        )
    ]
    assert_rows(
        calendars.generate_batch_boundaries(
            ranges_df, "start", "end", step, with_start, with_end
        ),
        expected,
    )
    assert_rows(calendars.unusable_ranges(ranges_df, "start", "end"), invalid_ranges)


def test_calendar_step_must_be_positive():
    with pytest.raises(ValueError):
        CalendarStep()


def test_find_missing_dates_matches_exact_dates_in_given_timezone(spark):
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    df = create_local_df(
        spark,
        [("a", utc("2024-01-01 15:00")), ("b", utc("2020-01-01"))],
        "host string, at timestamp",
    )
    gaps_df = calendars.find_missing_dates(
        df, "at", monday, tuesday, [Frequency.WEEK], ["host"], "Asia/Vladivostok"
    )
    assert_rows(gaps_df, [("a", "week", monday), ("b", "week", monday)])
    assert_rows(
        calendars.find_missing_dates(df, "at", monday, tuesday), [("day", tuesday)]
    )
    assert_rows(
        calendars.find_missing_dates(df.limit(0), "at", monday, tuesday),
        [("day", monday), ("day", tuesday)],
    )


def test_backfill_appends_only_missing_days_and_reports_remaining_gaps(spark, table):
    def count_by_day(df):
        return df.groupBy("day").count()

    days = [date(2024, 5, day) for day in (1, 2, 3, 4)]
    source_df = create_local_df(
        spark, [(days[0],), (days[1],), (days[1],), (days[3],)], "day date"
    )
    table().recreate(create_local_df(spark, [(days[0], 99)], "day date, count bigint"))
    original_files = get_input_files(table().read())
    assert calendars.backfill_gaps(
        table(), source_df, count_by_day, "day", days[0], days[2]
    ) == ([days[1]], [days[2]])
    assert calendars.backfill_gaps(
        table(), source_df, count_by_day, "day", days[0], days[2]
    ) == ([], [days[2]])
    assert_rows(table().read(), [(days[0], 99), (days[1], 2)])
    assert set(original_files) < set(get_input_files(table().read()))
