"""Report entry points that run directly on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from caremart.plans.hospitals import TRACKED_COLUMNS, deduplicate_per_delivery
from caremart.plans.star import FeedStarSchema
from caremart.reports import access, changes, risk, scorecard
from caremart.sources.inputs import get_snapshot_dates

# Hospital history columns that no fact table depends on.
_LARGE_COLUMNS = (
    "hospital_name",
    "address",
    "city",
    "zip_code",
    *TRACKED_COLUMNS.values(),
)


def risk_by_poverty_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospitals per risk tier within each poverty band."""
    return risk.risk_by_poverty_band(FeedStarSchema(spark, data_dir))


def top_risk_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-risk fact rows, with county statistics."""
    star = FeedStarSchema(spark, data_dir).computing_once("county_versions")
    return risk.top_risk_hospitals(star)


def county_risk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact row count and mean risk per county version."""
    return risk.county_risk_stats(FeedStarSchema(spark, data_dir))


def county_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every fact row by risk, within its county and overall."""
    return risk.county_risk_rank(FeedStarSchema(spark, data_dir))


def poverty_band_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean county income per poverty band."""
    return risk.poverty_band_income(FeedStarSchema(spark, data_dir))


def county_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every current county by risk."""
    return risk.county_risk_scores(FeedStarSchema(spark, data_dir))


def poverty_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare poverty bands under fraction and percent thresholds."""
    return risk.poverty_threshold_comparison(FeedStarSchema(spark, data_dir))


def risk_quality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate county risk with hospital quality, by ownership group."""
    star = FeedStarSchema(spark, data_dir).computing_once("delivered_hospitals")
    return risk.risk_quality_correlation(star)


def nonprofit_access_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states from fewest to most non-profit hospitals per resident."""
    star = FeedStarSchema(spark, data_dir).computing_once("state_history")
    return access.nonprofit_access_ranking(star)


def nonprofit_access_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each state's access to non-profit hospitals across snapshots."""
    return access.nonprofit_access_trend(FeedStarSchema(spark, data_dir))


def fact_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare registered and scored hospitals per date and state."""
    star = FeedStarSchema(spark, data_dir).computing_once(
        "clean_counties", "hospital_history", without=_LARGE_COLUMNS
    )
    return access.fact_drill_across(star)


def access_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hospital fact table by region, type and income band, with subtotals."""
    return access.access_cube(FeedStarSchema(spark, data_dir))


def hospital_deserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counties that lack a hospital or a hospital service."""
    star = FeedStarSchema(spark, data_dir).computing_once(
        "county_versions", "hospital_history", without=_LARGE_COLUMNS
    )
    return access.hospital_deserts(star)


def county_emergency_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counties that lost their last emergency hospital."""
    return access.county_emergency_losses(FeedStarSchema(spark, data_dir))


def income_decile_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hospital supply and quality by county income decile."""
    star = FeedStarSchema(spark, data_dir).computing_once("county_versions")
    return access.income_decile_access(star)


def hospital_prior_vs_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating changes and gained or lost services per state."""
    return changes.hospital_prior_vs_current(FeedStarSchema(spark, data_dir))


def ownership_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals that changed ownership group."""
    return changes.ownership_conversions(FeedStarSchema(spark, data_dir))


def county_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report band transitions between consecutive county versions."""
    return changes.county_band_migration(FeedStarSchema(spark, data_dir))


def county_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each hospital row's county version as of its ingestion date."""
    return changes.county_as_of_lookup(FeedStarSchema(spark, data_dir))


def hospital_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserts, updates and deletes between consecutive snapshots of the hospital register."""
    star = FeedStarSchema(spark, data_dir)
    return changes.build_hospital_change_feed(
        star.delivered_hospitals, get_snapshot_dates(star.hospital_feed)
    )


def hospital_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each facility was present in the register."""
    return changes.get_presence_intervals(FeedStarSchema(spark, data_dir).hospital_feed)


def hospital_measure_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mortality, safety and readmission outcomes by ownership group."""
    clean_df = FeedStarSchema(spark, data_dir).clean_hospitals
    return scorecard.build_measure_scorecard(
        deduplicate_per_delivery(clean_df, with_quality=True)
    )
