"""Trading-day and month-end calendars that look up dates with column expressions instead of joins."""

from bisect import bisect_left
from calendar import monthrange
from collections.abc import Iterable
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    size,
)

from themeloom.functions.evaluation import literal_array

_MAX_LOOKUP_DAYS = 40_000


class Calendar:
    """A sorted, zero-indexed list of dates.

    Its size depends on the period covered rather than the data volume, so it is embedded in the query
    plan as a literal. This turns range joins against the calendar into plain projections.
    """

    def __init__(self, days: Iterable[date]):
        self.days = sorted(set(days))

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Calendar":
        """Build a calendar from the distinct non-null dates in `column`."""
        return cls(row[0] for row in df.select(column).dropna().distinct().collect())

    @classmethod
    def month_ends(cls, start: date, end: date) -> "Calendar":
        """Build a calendar of the month-ends between `start` and `end`, inclusive."""
        months = (
            (year, month)
            for year in range(start.year, end.year + 1)
            for month in range(1, 13)
        )
        last_days = (
            date(year, month, monthrange(year, month)[1]) for year, month in months
        )
        return cls(day for day in last_days if start <= day <= end)

    def __len__(self) -> int:
        return len(self.days)

    def date_at(self, day_no: Column | str) -> Column:
        """Return the date at index `day_no`, or null if it is out of range."""
        return get(self._dates, day_no)

    def day_from(self, day: Column | str) -> Column:
        """Return the index of the first date on or after `day`, or `len(self)` if there is none or `day` is null."""
        if not self.days:
            return lit(0)
        span = (self.days[-1] - self.days[0]).days + 1
        if span > _MAX_LOOKUP_DAYS:
            return len(self) - size(
                F.filter(
                    self._dates, lambda calendar_day: datediff(calendar_day, day) >= 0
                )
            )
        offset = least(datediff(day, lit(self.days[0])), lit(span))
        return get(self._numbers_by_offset, greatest(offset, lit(0)))

    def contains(self, column: str) -> Column:
        """Return whether the date in `column` is in the calendar."""
        date_literals = ", ".join(f"DATE '{day}'" for day in self.days)
        return expr(f"{column} IN ({date_literals})" if self.days else "false")

    def number(self, df: DataFrame, column: str = "trade_date") -> DataFrame:
        """Filter to rows whose date is in the calendar and add its index as `day_no`."""
        return df.filter(self.contains(column)).withColumn(
            "day_no", self.day_from(column)
        )

    def expand(self, intervals: DataFrame, output_col: str) -> DataFrame:
        """Explode each interval into one row per date of this calendar in [`valid_from`, `valid_to`)."""
        start = self.day_from("valid_from")
        stop = self.day_from("valid_to")
        return intervals.withColumn(
            output_col, explode(F.slice(self._dates, start + 1, stop - start))
        )

    @cached_property
    def _dates(self) -> Column:
        return literal_array(self.days, "DATE")

    @cached_property
    def _numbers_by_offset(self) -> Column:
        first, last = self.days[0], self.days[-1]
        indices = [
            bisect_left(self.days, first + timedelta(n))
            for n in range((last - first).days + 1)
        ]
        return literal_array([*indices, len(self)], "INT")
