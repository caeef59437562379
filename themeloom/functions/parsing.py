"""Strict parsers for the dates and numbers that the feed sends as strings."""

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, trim, when

# Spark's casts alone are too lenient: they accept "2023" as a date and "1d" or "0x1p3" as numbers.
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding. Return null for invalid input."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing surrounding spaces. Return null for invalid input."""
    value = when(text.rlike(_NUMBER), text.cast("double"))
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))


def is_finite(value: Column) -> Column:
    """Check that `value` is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(value) < math.inf


def is_missing(text: Column) -> Column:
    """Check whether a feed value is missing: null, blank or "NaN"."""
    return text.isNull() | trim(text).isin("", "NaN")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal that is independent of the system and session time zones."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
