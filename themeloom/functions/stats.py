"""Compounding and correlation of daily series."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    zip_with,
)

# Differences below this tolerance are floating-point noise, ignored when ranking rows or checking for variation.
EPSILON = 1e-9
ROUNDING_DECIMALS = 9


def round_for_ranking(value: Column | str) -> Column:
    """Round `value` so that ranking and tie-breaking do not depend on summation order."""
    return F.round(value, ROUNDING_DECIMALS)


def growth_factor(return_pct: Column) -> Column:
    """Convert a percentage return to a growth factor, capping losses at 100%."""
    return when(return_pct < -100, 0.0).otherwise(1 + return_pct / 100)


def percent_gain(growth: Column) -> Column:
    """Convert a growth factor to a percentage return."""
    return 100 * (growth - 1)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays of equal length."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def has_variation(value: Column | str) -> Column:
    """Aggregate: check whether the maximum and minimum of a series differ by at least `EPSILON`."""
    return F.max(value) - F.min(value) >= EPSILON


def correlation(x: str, y: str) -> Column:
    """Aggregate: return the Pearson correlation of two non-null columns, or null if either is constant."""
    return when(
        has_variation(x) & has_variation(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def slope(y: str, x: str) -> Column:
    """Aggregate: return the least-squares slope of `y` on `x` (both non-null), or null if either is constant."""
    return when(
        has_variation(x) & has_variation(y), try_divide(covar_pop(x, y), var_pop(x))
    )
