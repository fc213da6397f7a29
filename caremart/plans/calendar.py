"""The role-playing date dimension shared by both fact tables."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import date_array, date_key


class UnknownDateError(LookupError):
    """Raised when a date is missing from the date dimension."""


def get_year_range(*feeds: DataFrame) -> range:
    """Return the range of years spanned by the feeds' snapshot dates and insert timestamps."""
    dates_df = reduce(
        DataFrame.union,
        (feed.select("snapshot_date", "insert_timestamp") for feed in feeds),
    )
    ((min_year, max_year),) = dates_df.selectExpr(
        "least(year(min(snapshot_date)), year(min(insert_timestamp)))",
        "greatest(year(max(snapshot_date)), year(max(insert_timestamp)))",
    ).collect()
    return range(0) if min_year is None else range(min_year, max_year + 1)


def build_date_dim(spark: SparkSession, years: range) -> DataFrame:
    """Build the date dimension, with one row per day in ``years``."""
    dates = F.expr("sequence(make_date(int(id), 1, 1), make_date(int(id), 12, 31))")
    full_date = F.col("full_date")
    return (
        spark.range(years.start, years.stop, numPartitions=1)
        .select(F.explode(dates).alias("full_date"))
        .select(
            date_key(full_date).alias("date_dim_id"),
            full_date,
            F.year(full_date).alias("year"),
            F.quarter(full_date).alias("quarter"),
            F.month(full_date).alias("month"),
            F.dayofmonth(full_date).alias("day"),
        )
    )


def require_dates(date_dim: DataFrame, dates: Iterable[date]) -> dict[date, int]:
    """Map each date to its dimension key. Raise ``UnknownDateError`` if any date is missing."""
    requested_dates = set(dates)
    matched_df = date_dim.filter(
        F.array_contains(date_array(requested_dates), F.col("full_date"))
    )
    keys_by_date = dict(matched_df.select("full_date", "date_dim_id").collect())
    if missing := sorted(requested_dates - keys_by_date.keys()):
        raise UnknownDateError(
            f"not in the date dimension: {', '.join(map(str, missing))}"
        )
    return keys_by_date


def get_dates_for_keys(date_dim: DataFrame, keys: Iterable[int]) -> list[date]:
    """Return the dates for ``keys`` in ascending order. Raise ``UnknownDateError`` if any key is missing."""
    requested_keys = set(keys)
    matched_df = date_dim.filter(F.col("date_dim_id").isin(requested_keys))
    dates_by_key = dict(matched_df.select("date_dim_id", "full_date").collect())
    if missing := sorted(requested_keys - dates_by_key.keys()):
        raise UnknownDateError(
            f"not in the date dimension: {', '.join(map(str, missing))}"
        )
    return sorted(dates_by_key.values())


def with_date_role(
    df: DataFrame, date_col: str, date_dim: DataFrame, role: str, key_as: str
) -> DataFrame:
    """Add a date column's dimension key, ``<role>_year`` and ``<role>_quarter``. An unknown date fails the job."""
    role_dim = date_dim.selectExpr(
        f"full_date AS {date_col}",
        f"date_dim_id AS {key_as}",
        f"year AS {role}_year",
        f"quarter AS {role}_quarter",
    )
    return df.join(role_dim, date_col, "left").withColumn(
        key_as, F.coalesce(key_as, _raise_unknown_date(date_col))
    )


def _raise_unknown_date(date_col: str) -> Column:
    return F.raise_error(
        F.concat_ws(": ", F.lit("not in the date dimension"), date_col)
    )
