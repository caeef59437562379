"""Column expressions for date ranges and month-ends."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    date_sub,
    expr,
    get,
    greatest,
    last_day,
    lit,
    months_between,
    regexp_extract,
    sequence,
    split,
    struct,
    transform,
    trunc,
    when,
)

from themeloom.functions.parsing import parse_date

DEFAULT_RANGE = "1week"
_RELATIVE_RANGE = r"\A([0-9]{1,3})(week|month|year)\z"


def parse_range(text: Column, as_of: Column) -> Column:
    """Parse a range expression into (from_date, to_date, latest_only) with inclusive bounds, or null if malformed.

    Supported formats are `all`, `<n>week`, `<n>month` and `<n>year` (ending on `as_of`), `start~end`, and
    `real` for the single latest observation up to `as_of`. Null input defaults to one week.
    """
    text = coalesce(text, lit(DEFAULT_RANGE))
    min_date = expr("DATE '0001-01-01'")
    max_date = expr("DATE '9999-12-31'")

    num_periods = regexp_extract(text, _RELATIVE_RANGE, 1).try_cast("int")
    exclusive_start = (
        when(text.endswith("week"), date_sub(as_of, num_periods * 7))
        .when(text.endswith("month"), add_months(as_of, -num_periods))
        .otherwise(add_months(as_of, -12 * num_periods))
    )
    endpoints = split(text, "~", 2)
    start = parse_date(get(endpoints, 0))
    end = parse_date(get(endpoints, 1))

    def make_range(
        from_date: Column, to_date: Column, latest_only: bool = False
    ) -> Column:
        return struct(
            from_date.alias("from_date"),
            to_date.alias("to_date"),
            lit(latest_only).alias("latest_only"),
        )

    return (
        when(text == "all", make_range(min_date, max_date))
        .when(text == "real", make_range(min_date, as_of, latest_only=True))
        .when(num_periods > 0, make_range(date_add(exclusive_start, 1), as_of))
        .when(start.isNotNull() & end.isNotNull(), make_range(start, end))
    )


def snapshot_month_ends(start: Column, end: Column) -> Column:
    """Return the month-end snapshot dates for a study period, or null if it is open-ended or reversed.

    The first month is always included. A later month is included once the period reaches 32 days past the first
    of the previous month, which falls on its 2nd to 5th day. The last month-end may therefore be after `end`.
    """
    last_month = trunc(end, "month")
    months_spanned = months_between(last_month, trunc(start, "month")).cast("int")
    include_last_month = end >= date_add(add_months(last_month, -1), 32)
    max_offset = when(include_last_month, months_spanned).otherwise(
        greatest(months_spanned - 1, lit(0))
    )
    month_offsets = sequence(lit(0), max_offset)
    return when(
        start <= end,
        transform(month_offsets, lambda offset: last_day(add_months(start, offset))),
    )
