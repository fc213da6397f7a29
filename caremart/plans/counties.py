"""Transform long-format county rows into batches for the county and state dimensions."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions.scores import (
    FRACTION_THRESHOLDS,
    PovertyThresholds,
    county_bands,
)
from caremart.functions.text import is_numeric, record_hash
from caremart.operators.grouping import aggregate_with_hash_prefix, get_max_row_per_key
from caremart.operators.quarantine import get_valid_rows
from caremart.operators.scd import merge_type2, build_type1_history
from caremart.schemas import MEASURE_ATTRIBUTES, MEASURE_TYPES, MEASURES, PLACE_COLUMNS

PLACE_KEY = ("snapshot_date", *PLACE_COLUMNS)
WIDE_COLUMNS = (*PLACE_KEY, *MEASURES)
VALIDITY_COLUMNS = ("scd2_start_date", "scd2_end_date", "current_flag")
VERSION_COLUMNS = (*PLACE_COLUMNS, *MEASURES, "record_hash", *VALIDITY_COLUMNS)

# Quarantine reasons, in order of precedence.
NOT_NUMERIC = "non-numeric value found in one or more numeric fields"
UNKNOWN_STATE = "invalid state code"
OUT_OF_RANGE = "numeric value out of range"


def get_measure_value(measure: str) -> Column:
    """Return a raw row's value if it is non-empty and belongs to ``measure``, otherwise null."""
    value = F.col("value")
    return F.when(
        (F.col("attribute") == MEASURE_ATTRIBUTES[measure]) & (value != ""), value
    )


def pivot_counties(raw_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot to one wide row per location and snapshot date, with a ``dock_rows`` count and any ``extra_aggs``.

    Measures remain strings. Conflicts resolve to the lexicographic maximum, so the result does not
    depend on input order.
    """
    measures = (F.max(get_measure_value(name)).alias(name) for name in MEASURES)
    return aggregate_with_hash_prefix(
        raw_df, PLACE_KEY, *measures, F.count("*").alias("dock_rows"), *extra_aggs
    )


def has_non_numeric_measure(missing_is_bad: bool) -> Column:
    """Check whether any measure in a wide row is not a plain number."""
    checks = (
        F.coalesce(~is_numeric(F.col(name)), F.lit(missing_is_bad)) for name in MEASURES
    )
    return reduce(or_, checks)


def cast_measures() -> dict[str, Column]:
    """Cast the measures to their storage types, rounding as needed. Values that do not fit become null."""
    return {name: F.col(name).try_cast(dtype) for name, dtype in MEASURE_TYPES.items()}


def with_state_known(wide_df: DataFrame, state_map: DataFrame) -> DataFrame:
    """Add ``state_known``: whether the state code exactly matches a state map entry, current or not."""
    known_states_df = state_map.selectExpr("state_code", "true AS state_known")
    return wide_df.join(known_states_df, "state_code", "left").fillna(
        {"state_known": False}
    )


def validate_counties(wide_df: DataFrame, state_map: DataFrame) -> DataFrame:
    """Apply strict validation, adding a ``reason`` to rejected rows and a ``record_hash`` to valid rows.

    The hash uses the rounded numeric values, so formatting differences do not count as changes.
    """
    typed_cols = cast_measures().values()
    reason = (
        F.when(has_non_numeric_measure(missing_is_bad=True), NOT_NUMERIC)
        .when(~F.col("state_known"), UNKNOWN_STATE)
        .when(
            ~reduce(and_, (measure.isNotNull() for measure in typed_cols)), OUT_OF_RANGE
        )
    )
    validated_df = with_state_known(wide_df, state_map).select(
        *wide_df.columns, reason.alias("reason")
    )
    return validated_df.withColumn(
        "record_hash", F.when(F.isnull("reason"), record_hash("fips_code", *typed_cols))
    )


def validate_counties_lenient(wide_df: DataFrame) -> DataFrame:
    """Apply lenient validation, rejecting only non-numeric measures and hashing the raw string values."""
    validated_df = wide_df.withColumn(
        "reason", F.when(has_non_numeric_measure(missing_is_bad=False), NOT_NUMERIC)
    )
    return validated_df.withColumn(
        "record_hash", F.when(F.isnull("reason"), record_hash(*MEASURES))
    )


def clean_counties(raw_df: DataFrame, state_map: DataFrame) -> DataFrame:
    """Return the pivoted rows that pass strict validation.

    A location with none of the four measures cannot pass, so other attributes are filtered out at the scan.
    """
    measures_df = raw_df.filter(F.col("attribute").isin(*MEASURE_ATTRIBUTES.values()))
    return get_valid_rows(
        validate_counties(pivot_counties(measures_df).drop("dock_rows"), state_map)
    )


def merge_counties(
    dim_df: DataFrame | None,
    clean_df: DataFrame,
    thresholds: PovertyThresholds = FRACTION_THRESHOLDS,
) -> DataFrame:
    """Add bands to clean rows from any number of deliveries and merge them into the SCD Type 2 county dimension."""
    keyed_df = clean_df.filter("fips_code IS NOT NULL").select(
        *WIDE_COLUMNS, "record_hash"
    )
    batch_df = get_max_row_per_key(
        keyed_df.withColumns(cast_measures()),
        keys=["fips_code", "snapshot_date"],
        order=["record_hash", "state_code", "county_name"],
    )
    return merge_type2(
        dim_df, batch_df.withColumns(county_bands(thresholds)), "fips_code"
    )


def state_history(
    dim_df: DataFrame | None,
    clean_df: DataFrame,
    state_map: DataFrame,
    population_df: DataFrame,
) -> DataFrame:
    """Return each state's SCD Type 1 dimension row after every delivery in which it has a clean county row."""
    keys = ["state_code", "snapshot_date"]
    state_population_df = population_df.groupBy(*keys).agg(
        F.max("population").alias("population")
    )
    batch_df = (
        clean_df.select(*keys)
        .distinct()
        .join(
            state_map.select("state_code", "state_name", "census_region"), "state_code"
        )
        .join(state_population_df, keys, "left")
        .selectExpr(
            "*",
            "'Y' AS current_flag",
            "snapshot_date AS first_snapshot_date",
            "bigint(NULL) AS state_dim_id",
        )
    )
    return build_type1_history(
        dim_df,
        batch_df,
        "state_code",
        fixed=["state_dim_id", "first_snapshot_date"],
        overwritten=["state_name", "census_region", "population"],
    )


def drop_state_totals(counties_df: DataFrame) -> DataFrame:
    """Drop state-level total rows, whose FIPS codes end in 000."""
    return counties_df.filter(~F.col("fips_code").endswith("000"))


def get_current_counties(versions_df: DataFrame) -> DataFrame:
    """Return the current version of each county, excluding state totals."""
    return drop_state_totals(versions_df.filter("current_flag = 'Y'"))
