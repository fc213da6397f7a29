"""County bands, and the risk, availability and quality scores for the hospital fact table.

The county expressions expect typed measure columns with their standard names.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremart.functions.numbers import clamp, rounded_ratio


@dataclass(frozen=True)
class PovertyThresholds:
    """Lower bounds of the poverty bands, and the deep poverty threshold for the high-risk flag."""

    high: Decimal
    medium: Decimal
    high_risk_deep: Decimal


# The default treats rates as fractions. Most counties report percentages, which need PERCENT_THRESHOLDS.
FRACTION_THRESHOLDS = PovertyThresholds(
    high=Decimal("0.20"), medium=Decimal("0.10"), high_risk_deep=Decimal("0.10")
)
PERCENT_THRESHOLDS = PovertyThresholds(
    high=Decimal(20), medium=Decimal(10), high_risk_deep=Decimal(10)
)

# Median household income thresholds: the bounds of the Average band, and the income that adds no risk points.
LOW_INCOME = 50_000
HIGH_INCOME = 80_000
RISK_FREE_INCOME = 150_000

BAND_COLUMNS = ("poverty_band", "income_band", "deep_poverty_band")
RISK_TIERS = ("very high", "high", "medium", "low")


def poverty_band(thresholds: PovertyThresholds = FRACTION_THRESHOLDS) -> Column:
    """Classify the poverty rate as High, Medium or Low."""
    rate = F.col("poverty_rate")
    return (
        F.when(rate >= thresholds.high, "High")
        .when(rate >= thresholds.medium, "Medium")
        .otherwise("Low")
    )


def county_bands(
    thresholds: PovertyThresholds = FRACTION_THRESHOLDS,
) -> dict[str, Column]:
    """Return the three band expressions by column name. A null measure gets the ``otherwise`` band."""
    income = F.col("median_household_income")
    deep_poverty_rate = F.col("deep_poverty_rate")
    return {
        "poverty_band": poverty_band(thresholds),
        "income_band": F.when(income < LOW_INCOME, "Below Average")
        .when(income <= HIGH_INCOME, "Average")
        .otherwise("Above Average"),
        "deep_poverty_band": F.when(deep_poverty_rate >= 15, "High Deep Poverty")
        .when(deep_poverty_rate >= 5, "Moderate Deep Poverty")
        .otherwise("Low Deep Poverty"),
    }


def risk_access_index() -> Column:
    """Score county risk from 1 to 10: up to 4 points for poverty, 4 for low income and 2 for deep poverty.

    The components are summed over a common denominator, so the result is divided and rounded only once.
    """
    one_percent = RISK_FREE_INCOME // 100
    poverty = clamp(F.col("poverty_rate"), 0, 100) * one_percent
    deep_poverty = clamp(F.col("deep_poverty_rate"), 0, 100) * one_percent
    income_gap = RISK_FREE_INCOME - clamp(
        F.col("median_household_income"), 0, RISK_FREE_INCOME
    )
    denominator = F.lit(RISK_FREE_INCOME)
    numerator = F.greatest(4 * poverty + 4 * income_gap + 2 * deep_poverty, denominator)
    return rounded_ratio(numerator, denominator, "decimal(6,2)")


def high_risk_area(thresholds: PovertyThresholds = FRACTION_THRESHOLDS) -> Column:
    """Return 1 if the high poverty, low income and deep poverty conditions all hold, else 0."""
    is_high_risk = (
        (F.col("poverty_rate") >= thresholds.high)
        & (F.col("median_household_income") < LOW_INCOME)
        & (F.col("deep_poverty_rate") >= thresholds.high_risk_deep)
    )
    return F.when(is_high_risk, 1).otherwise(0)


def risk_tier(index: Column) -> Column:
    """Map a rounded risk index to its tier."""
    very_high, high, medium, low = RISK_TIERS
    return (
        F.when(index >= 5, very_high)
        .when(index >= 4, high)
        .when(index >= 3, medium)
        .otherwise(low)
    )


def availability_score(has_emergency: Column) -> Column:
    """Return 1 for a hospital known to have emergency services, else 0.5."""
    return (
        F.when(has_emergency, Decimal("1.0"))
        .otherwise(Decimal("0.5"))
        .cast("decimal(6,4)")
    )


def quality_score(
    rating: Column, is_birthing_friendly: Column, has_emergency: Column
) -> Column:
    """Score quality as 0.7 per rating star, plus 0.2 if birthing-friendly and 0.1 for emergency services.

    Return null if the rating is null or so far out of range that the score overflows its type.
    """
    tenths = (
        7 * rating.cast("bigint")
        + F.when(is_birthing_friendly, 2).otherwise(0)
        + F.when(has_emergency, 1).otherwise(0)
    )
    return (tenths * Decimal("0.1")).try_cast("decimal(6,4)")
