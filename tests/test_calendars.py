from bisect import bisect_left
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import day, collect_sorted_rows
from themeloom.functions.dates import snapshot_month_ends
from themeloom.operators.calendars import Calendar


@pytest.mark.parametrize(
    "days",
    [
        [],
        [day("01-05")],
        [day("01-03"), day("01-04"), day("01-09")],
        [date.min, day("01-05"), date.max],
    ],
    ids=["empty", "one day", "with a gap", "millennia apart"],
)
def test_date_maps_to_first_calendar_day_on_or_after_it(spark, days):
    input_dates = [
        None,
        *(day("01-01") + timedelta(n) for n in (-900, *range(12), 900)),
    ]
    calendar = Calendar(days)
    day_index = calendar.day_from("asked")
    dates_df = spark.createDataFrame([(value,) for value in input_dates], "asked DATE")
    expected_indices = [
        bisect_left(days, value) if value else len(days) for value in input_dates
    ]
    expected = [
        (value, index, [*days, None][index])
        for value, index in zip(input_dates, expected_indices)
    ]
    assert (
        collect_sorted_rows(
            dates_df.select("asked", day_index, calendar.date_at(day_index))
        )
        == expected
    )


def test_month_ends_stay_within_the_period():
    month_ends = Calendar.month_ends(day("12-31"), day("2024-03-30"))
    assert month_ends.days == [day("12-31"), day("2024-01-31"), day("2024-02-29")]


def test_snapshot_month_ends_include_final_month_only_after_cutoff(spark):
    expected = {
        ("01-15", "01-10"): None,
        ("01-15", "02-01"): ["01-31"],
        ("01-15", "03-04"): ["01-31", "02-28"],
        ("01-15", "03-05"): ["01-31", "02-28", "03-31"],
        ("03-01", "03-01"): ["03-31"],
        ("2024-01-15", "2024-03-04"): ["2024-01-31", "2024-02-29", "2024-03-31"],
    }
    periods_df = spark.createDataFrame(
        [(day(start), day(end)) for start, end in expected], "a DATE, b DATE"
    )
    rows = collect_sorted_rows(
        periods_df.withColumn("month_ends", snapshot_month_ends(col("a"), col("b")))
    )
    assert [row[2] for row in rows] == [
        date_strings and [*map(day, date_strings)] for date_strings in expected.values()
    ]
