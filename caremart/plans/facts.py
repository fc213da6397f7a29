"""The hospital and state snapshot fact tables, keyed by natural keys.

A dimension *snapshot* is the full dimension as of a delivery: one row per member and ``snapshot_date``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions import scores
from caremart.functions.numbers import per_100k, rounded_ratio
from caremart.operators.grouping import aggregate_with_hash_prefix
from caremart.operators.joins import skew_safe_join
from caremart.operators.scd import get_versions_as_of
from caremart.plans.members import UNKNOWN_OWNERSHIP

HOSPITAL_MEASURES = {
    "risk_access_index": "decimal(6,2)",
    "high_risk_area": "int",
    "availability_score": "decimal(6,4)",
    "quality_score": "decimal(6,4)",
}
HOSPITAL_FACT_COLUMNS = (
    "snapshot_date",
    "facility_id",
    "fips_code",
    "county_start_date",
    "hospital_type",
    *HOSPITAL_MEASURES,
)
STATE_MEASURES = {
    "hospital_count": "bigint",
    "hospitals_per_100k": "decimal(10,2)",
    "safe_birthing_places_per_100k": "decimal(10,2)",
    "emergency_hospital_access_per_100k": "decimal(10,2)",
}

RISK_MEASURES = ("median_household_income", "poverty_rate", "deep_poverty_rate")


def build_county_lookup(
    versions_df: DataFrame, dates: Sequence[date], keep: Sequence[str] = ()
) -> DataFrame:
    """Build a lookup by state and county name as of each date, since hospitals identify counties only by name.

    Counties may share a name. ``county`` is the version with the earliest start date (then the lowest FIPS code),
    with the columns in ``keep``. ``match_count`` counts the matches, and each risk measure is their minimum.
    Deduplicating before the join prevents fan-out of hospital rows.
    """
    named_df = versions_df.filter("state_code IS NOT NULL AND county_name IS NOT NULL")
    return aggregate_with_hash_prefix(
        get_versions_as_of(named_df.withColumns(_county_join_keys()), dates),
        ["snapshot_date", *_county_join_keys()],
        F.min(F.struct("scd2_start_date", "fips_code", *keep)).alias("county"),
        F.count("*").alias("match_count"),
        *(F.min(name).alias(name) for name in RISK_MEASURES),
    )


def join_county_lookup(
    hospitals_df: DataFrame, lookup_df: DataFrame, as_of_date: Column, how: str
) -> DataFrame:
    """Join on ``state_code`` and ``county_name`` at ``as_of_date``, using a case-insensitive exact match."""
    return skew_safe_join(
        hospitals_df,
        lookup_df,
        {"snapshot_date": as_of_date, **_county_join_keys()},
        how,
    )


def hospital_access(
    hospital_snapshots: DataFrame,
    versions_df: DataFrame,
    dates: Sequence[date],
    thresholds: scores.PovertyThresholds = scores.FRACTION_THRESHOLDS,
    keep: Sequence[str] = (),
    extra_hospital_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the hospital fact, with one row per delivered hospital that has a type and a county on that date.

    ``keep`` and ``extra_hospital_cols`` list additional county and hospital columns to pass through, respectively.
    """
    lookup_df = build_county_lookup(versions_df, dates, keep).withColumns(
        {
            "risk_access_index": scores.risk_access_index(),
            "high_risk_area": scores.high_risk_area(thresholds),
        }
    )
    classified_df = hospital_snapshots.filter("hospital_type_normalized IS NOT NULL")
    emergency = F.col("emergency_flag_2025")
    birthing = F.col("birthing_friendly_flag_2025")
    return join_county_lookup(
        classified_df, lookup_df, F.col("snapshot_date"), "inner"
    ).select(
        "snapshot_date",
        "facility_id",
        "county.fips_code",
        F.col("county.scd2_start_date").alias("county_start_date"),
        F.col("hospital_type_normalized").alias("hospital_type"),
        "risk_access_index",
        "high_risk_area",
        scores.availability_score(emergency).alias("availability_score"),
        scores.quality_score(F.col("overall_rating_2025"), birthing, emergency).alias(
            "quality_score"
        ),
        *(f"county.{name}" for name in keep),
        *extra_hospital_cols,
    )


def aggregate_state_access(
    hospital_snapshots: DataFrame, state_snapshots: DataFrame, group_col: str
) -> DataFrame:
    """Compute hospitals and services per 100,000 residents by snapshot date, state and ``group_col``.

    Hospitals are aggregated before the join, so large states do not cause partition skew.
    A state without hospitals gets one row of zeros, with a null in ``group_col``.
    """
    join_keys = ["snapshot_date", "state_code"]
    counts_df = hospital_snapshots.groupBy(*join_keys, group_col).agg(
        F.count("*").alias("hospital_count"),
        F.count_if("birthing_friendly_flag_2025").alias("birthing"),
        F.count_if("emergency_flag_2025").alias("emergency"),
        F.sum("overall_rating_2025").alias("stars"),
        F.count("overall_rating_2025").alias("rated"),
    )
    count_col_by_rate = {
        "hospitals_per_100k": "hospital_count",
        "safe_birthing_places_per_100k": "birthing",
        "emergency_hospital_access_per_100k": "emergency",
    }
    rates = (
        per_100k(F.col(count_col), F.col("population"), STATE_MEASURES[rate_col]).alias(
            rate_col
        )
        for rate_col, count_col in count_col_by_rate.items()
    )
    avg_rating = rounded_ratio(F.col("stars"), F.col("rated"), "decimal(10,2)").alias(
        "average_hospital_rating"
    )
    return (
        state_snapshots.select(*join_keys, "population")
        .join(counts_df, join_keys, "left")
        .fillna(0, subset=list(count_col_by_rate.values()))
        .select(
            *join_keys, group_col, "hospital_count", *rates, avg_rating, "population"
        )
    )


def build_state_fact(
    hospital_snapshots: DataFrame, state_snapshots: DataFrame
) -> DataFrame:
    """Build the state fact. Hospitals with no ownership group, or missing from the delivery, count as ``UNKNOWN``."""
    fill = {"ownership_group": UNKNOWN_OWNERSHIP}
    return aggregate_state_access(
        hospital_snapshots.fillna(fill), state_snapshots, "ownership_group"
    ).fillna(fill)


def _county_join_keys() -> dict[str, Column]:
    return {"state_key": F.lower("state_code"), "county_key": F.lower("county_name")}
