"""Reports on economic risk by county and hospital."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions import scores
from caremart.functions.numbers import rounded_ratio, unrounded_mean
from caremart.operators.ranking import with_row_number, with_rank
from caremart.plans.counties import get_current_counties
from caremart.plans.facts import RISK_MEASURES
from caremart.plans.star import StarSchema
from caremart.sources.inputs import filter_by_snapshot_dates
from caremart.sources.scratch import materialize

_COUNTY_VERSION_KEY = ("fips_code", "county_start_date")
_COUNTY_ATTRIBUTES = (
    "county_name",
    "state_code",
    "median_household_income",
    "poverty_band",
)
_RANKING_COLUMNS = (
    "snapshot_date",
    "facility_id",
    *_COUNTY_VERSION_KEY,
    "risk_access_index",
)


def risk_by_poverty_band(star: StarSchema, snapshot: date | None = None) -> DataFrame:
    """Return the hospital distribution over the four risk tiers per poverty band, for one or all snapshots."""
    tier = scores.risk_tier(F.col("risk_access_index"))
    tier_counts = {
        name.replace(" ", "_"): F.count_if(tier == name) for name in scores.RISK_TIERS
    }
    pct_numerators = {
        **tier_counts,
        "high_or_very_high": tier_counts["high"] + tier_counts["very_high"],
    }
    hospital_count = F.count("*")
    return (
        _get_hospital_fact(star, snapshot, "poverty_band")
        .groupBy("poverty_band")
        .agg(
            hospital_count.alias("total_hospitals"),
            *(
                count.alias(f"{name}_risk_hospitals")
                for name, count in tier_counts.items()
            ),
            *(
                rounded_ratio(100 * count, hospital_count, "decimal(4,1)").alias(
                    f"pct_{name}_risk"
                )
                for name, count in pct_numerators.items()
            ),
            rounded_ratio(
                F.sum("risk_access_index"), hospital_count, "decimal(6,2)"
            ).alias("avg_risk_in_band"),
        )
        .orderBy("poverty_band")
    )


def top_risk_hospitals(
    star: StarSchema, snapshot: date | None = None, top: int = 50
) -> DataFrame:
    """Return the highest-risk fact rows, with county statistics and income relative to the poverty band mean.

    Both ranks use the same sort order, so any row ahead of a top-N row is also in the top N. The ranks
    can therefore be computed after the limit instead of over the whole fact table.
    """
    fact_df = materialize(_get_hospital_fact(star, snapshot).select(*_RANKING_COLUMNS))
    risk_window = Window.orderBy(*_risk_sort_order())
    top_risk_df = (
        fact_df.orderBy(*_risk_sort_order())
        .limit(top)
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .withColumn(
            "risk_rank_in_county",
            F.row_number().over(risk_window.partitionBy(*_COUNTY_VERSION_KEY)),
        )
    )
    versions_df = star.county_versions.withColumnRenamed(
        "scd2_start_date", "county_start_date"
    )
    return (
        top_risk_df.join(_aggregate_county_stats(fact_df), list(_COUNTY_VERSION_KEY))
        .join(versions_df, list(_COUNTY_VERSION_KEY))
        .join(poverty_band_income(star), "poverty_band")
        .selectExpr(
            "bigint(risk_rank)",
            "bigint(risk_rank_in_county)",
            "snapshot_date",
            "facility_id",
            "risk_access_index",
            "county_name",
            "state_code",
            "hospitals_in_county",
            "avg_county_risk",
            "median_household_income",
            "poverty_band",
            "avg_income",
            "median_household_income - avg_income AS income_vs_band_avg",
        )
        .orderBy("risk_rank")
    )


def county_risk_stats(star: StarSchema) -> DataFrame:
    """Return the row count and mean risk for every county version that has fact rows."""
    return _aggregate_county_stats(
        star.hospital_fact(*_COUNTY_ATTRIBUTES), *_COUNTY_ATTRIBUTES
    )


def county_risk_rank(star: StarSchema) -> DataFrame:
    """Rank every fact row by risk, within its county version and overall."""
    overall_ranked_df = with_row_number(
        star.hospital_fact().select(*_RANKING_COLUMNS),
        _risk_sort_order(),
        "overall_rank",
    )
    ranked_df = with_row_number(
        overall_ranked_df, ["overall_rank"], "county_rank", within=_COUNTY_VERSION_KEY
    )
    return ranked_df.select(*_RANKING_COLUMNS, "county_rank", "overall_rank")


def poverty_band_income(star: StarSchema, current_only: bool = False) -> DataFrame:
    """Return the county version count and mean income per poverty band, including expired versions by default."""
    versions_df = (
        star.county_versions.filter("current_flag = 'Y'")
        if current_only
        else star.county_versions
    )
    income_col = "median_household_income"
    return versions_df.groupBy("poverty_band").agg(
        F.count("*").alias("counties_in_band"),
        rounded_ratio(F.sum(income_col), F.count(income_col), "decimal(12,2)").alias(
            "avg_income"
        ),
    )


def score_counties(star: StarSchema) -> DataFrame:
    """Score every current county's risk from its own measures, whether or not it has a hospital."""
    return get_current_counties(star.county_versions).select(
        "fips_code",
        "state_code",
        "county_name",
        scores.risk_access_index().alias("risk_access_index"),
        scores.high_risk_area().alias("high_risk_area"),
    )


def county_risk_scores(star: StarSchema) -> DataFrame:
    """Return every current county's risk score, tier, national rank and state rank. Ties share a rank."""
    counties_df = materialize(score_counties(star))
    counties_df = counties_df.withColumn(
        "risk_tier", scores.risk_tier(F.col("risk_access_index"))
    )
    counties_df = with_rank(counties_df, "risk_access_index", "national_rank")
    return with_rank(
        counties_df, "risk_access_index", "state_rank", within=["state_code"]
    )


def poverty_threshold_comparison(star: StarSchema) -> DataFrame:
    """Compare poverty bands and high-risk flags under fraction and percent thresholds."""
    fact_df = star.hospital_fact(*RISK_MEASURES)
    return fact_df.groupBy(
        "snapshot_date",
        scores.poverty_band(scores.FRACTION_THRESHOLDS).alias("fraction_band"),
        scores.poverty_band(scores.PERCENT_THRESHOLDS).alias("percent_band"),
    ).agg(
        F.count("*").alias("hospitals"),
        F.count_distinct("fips_code").alias("counties"),
        F.sum(scores.high_risk_area(scores.FRACTION_THRESHOLDS)).alias(
            "high_risk_fraction"
        ),
        F.sum(scores.high_risk_area(scores.PERCENT_THRESHOLDS)).alias(
            "high_risk_percent"
        ),
    )


def risk_quality_correlation(star: StarSchema) -> DataFrame:
    """Correlate county risk with hospital quality, per snapshot and ownership group.

    Only quality scores in the range produced by ratings of one to five stars are included.
    """
    join_keys = ["snapshot_date", "facility_id"]
    risk_col = "risk_access_index"
    quality_col = "quality_score"
    rated_df = star.hospital_fact().filter("quality_score BETWEEN 0.7 AND 3.8")
    # Detect constant columns with min and max, since their floating-point variance may not be exactly zero.
    risk_variance, quality_variance = (
        F.when(F.min(name) < F.max(name), F.var_pop(name))
        for name in (risk_col, quality_col)
    )
    covariance = F.covar_pop(risk_col, quality_col)
    return (
        rated_df.join(
            star.delivered_hospitals.select(*join_keys, "ownership_group"), join_keys
        )
        .groupBy("snapshot_date", "ownership_group")
        .agg(
            F.count("*").alias("hospitals"),
            unrounded_mean(risk_col).alias("avg_risk"),
            unrounded_mean(quality_col).alias("avg_quality"),
            (covariance / F.sqrt(risk_variance * quality_variance)).alias(
                "correlation"
            ),
            (covariance / risk_variance).alias("slope"),
        )
    )


def _get_hospital_fact(
    star: StarSchema, snapshot: date | None, *county_columns: str
) -> DataFrame:
    fact_df = star.hospital_fact(*county_columns)
    return (
        fact_df if snapshot is None else filter_by_snapshot_dates(fact_df, [snapshot])
    )


def _risk_sort_order() -> list[Column]:
    return [F.desc("risk_access_index"), F.asc("facility_id"), F.asc("snapshot_date")]


def _aggregate_county_stats(fact_df: DataFrame, *extra_group_columns: str) -> DataFrame:
    return fact_df.groupBy(*_COUNTY_VERSION_KEY, *extra_group_columns).agg(
        F.count("*").alias("hospitals_in_county"),
        unrounded_mean("risk_access_index").alias("avg_county_risk"),
    )
