"""Deterministic arithmetic that is unaffected by floating-point accumulation error or row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def rounded_ratio(numerator: Column, denominator: Column, data_type: str) -> Column:
    """Divide and round half away from zero. Return null on a zero denominator or overflow.

    The operand casts make Spark keep 20 decimal places, enough that intermediate rounding in the
    division cannot affect the final result.
    """
    quotient = F.try_divide(
        numerator.cast("decimal(22,4)"), denominator.cast("decimal(19,0)")
    )
    return quotient.try_cast(data_type)


def per_100k(count: Column, population: Column, data_type: str) -> Column:
    """Return the rate per 100,000 residents, or null if the population is null or zero."""
    return rounded_ratio(count * 100_000, population, data_type)


def unrounded_mean(col_name: str) -> Column:
    """Aggregate a decimal column to its mean as a double. ``avg`` would round it to a few decimal places."""
    return F.try_divide(F.sum(col_name).cast("double"), F.count(col_name))


def total(value: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
