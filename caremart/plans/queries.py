"""Queries that apply individual load rules to a directory of input tables to show their effect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions import scores
from caremart.functions.text import normalize_zip, zip_problem
from caremart.operators.quarantine import get_valid_rows
from caremart.operators.ranking import with_row_number
from caremart.operators.text_rules import TextRules
from caremart.plans import counties, hospitals
from caremart.plans.calendar import build_date_dim, with_date_role, get_year_range
from caremart.plans.facts import RISK_MEASURES
from caremart.plans.star import FeedStarSchema

_RISK_INPUTS = ("fips_code", "scd2_start_date", *RISK_MEASURES)


def zip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospital feed rows per delivery and ZIP code error. A null ``reason`` means valid."""
    feed_df = FeedStarSchema(spark, data_dir).hospital_feed
    return _count_by(
        feed_df, "snapshot_date", zip_problem(F.col("zip_code")).alias("reason")
    )


def zip_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each hospital row's ZIP code before and after truncating long all-digit codes to five digits."""
    zip_code = F.col("zip_code")
    return FeedStarSchema(spark, data_dir).hospital_feed.select(
        "snapshot_date",
        "facility_id",
        zip_code,
        normalize_zip(zip_code).alias("zip_normalized"),
        zip_problem(zip_code).alias("reason_before"),
        zip_problem(normalize_zip(zip_code)).alias("reason_after"),
    )


def emergency_flag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct emergency services value with its mapped flag or reject reason."""
    star = FeedStarSchema(spark, data_dir)
    column = "emergency_services"
    counts_df = _count_by(star.hospital_feed, column)
    flagged_df = hospitals.with_mapped_flag(
        counts_df, column, star.lookups.emergency_map, "emergency_flag"
    )
    return flagged_df.withColumn("reason", hospitals.emergency_reject_reason())


def birthing_flag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct birthing designation value with its mapped flag or reject reason."""
    star = FeedStarSchema(spark, data_dir)
    column = "birthing_friendly_designation"
    counts_df = _count_by(star.hospital_feed, column)
    flagged_df = hospitals.with_mapped_flag(
        counts_df, column, star.lookups.birthing_map, "birthing_friendly_flag"
    )
    return flagged_df.withColumn("reason", hospitals.birthing_reject_reason())


def ownership_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ownership value with its group, the applied rule and the number of matching rules."""
    star = FeedStarSchema(spark, data_dir)
    rules = hospitals.load_ownership_rules(star.lookups)
    return _explain_rule_matches(
        star.hospital_feed, rules, "hospital_ownership", "ownership_group"
    )


def type_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw hospital type with its normalized value, the applied rule and the number of matching rules."""
    star = FeedStarSchema(spark, data_dir)
    rules = hospitals.load_type_rules(star.lookups)
    return _explain_rule_matches(
        star.hospital_feed, rules, "hospital_type", "hospital_type_normalized"
    )


def hospital_record_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change-detection hash and its input columns for each clean hospital row."""
    clean_df = FeedStarSchema(spark, data_dir).clean_hospitals
    return clean_df.select("snapshot_date", *hospitals.HASHED_COLUMNS, "record_hash")


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project clean hospital rows to the column names and types of the hospital dimension."""
    columns = (
        column.alias(name) for name, column in hospitals.dimension_values().items()
    )
    return FeedStarSchema(spark, data_dir).clean_hospitals.select(
        "snapshot_date", "facility_id", *columns
    )


def hospital_batch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean hospital rows deduplicated by facility and delivery, as used by downstream loads."""
    return FeedStarSchema(spark, data_dir).delivered_hospitals.select(
        "snapshot_date",
        "facility_id",
        "facility_name",
        "address",
        "state_code",
        "county_parish",
        "emergency_flag",
        "birthing_friendly_flag",
        "overall_rating",
        "ownership_group",
        "hospital_type_normalized",
        "record_hash",
        "insert_timestamp",
        "copies",
    )


def county_numeric_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wide county rows that fail strict validation because a measure is missing or non-numeric."""
    return _read_wide_counties(spark, data_dir).filter(
        counties.has_non_numeric_measure(missing_is_bad=True)
    )


def county_numeric_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wide county rows that fail lenient validation because a measure is non-numeric."""
    return _read_wide_counties(spark, data_dir).filter(
        counties.has_non_numeric_measure(missing_is_bad=False)
    )


def state_code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wide rows per state code in the county feed and flag whether the code is in the state map."""
    star = FeedStarSchema(spark, data_dir)
    county_keys_df = star.county_dock.select(*counties.PLACE_KEY).distinct()
    return counties.with_state_known(
        _count_by(county_keys_df, "state_code"), star.lookups.state_map
    )


def county_record_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash of the code and rounded measures for each county row that passes strict validation."""
    return FeedStarSchema(spark, data_dir).clean_counties.select(
        *counties.PLACE_KEY, "record_hash"
    )


def county_record_hash_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash of the raw measures for each county row that passes lenient validation."""
    clean_df = get_valid_rows(
        counties.validate_counties_lenient(_read_wide_counties(spark, data_dir))
    )
    return clean_df.select(*counties.PLACE_KEY, "record_hash")


def risk_access_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk index and its input measures for each county version."""
    versions_df = FeedStarSchema(spark, data_dir).county_versions
    return versions_df.select(
        *_RISK_INPUTS, scores.risk_access_index().alias("risk_access_index")
    )


def high_risk_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-risk flag and its input measures for each county version."""
    versions_df = FeedStarSchema(spark, data_dir).county_versions
    return versions_df.select(
        *_RISK_INPUTS, scores.high_risk_area().alias("high_risk_area")
    )


def availability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current availability score of every hospital, including those with no matching county."""
    score = scores.availability_score(F.col("emergency_flag_2025"))
    return FeedStarSchema(spark, data_dir).hospitals.select(
        "facility_id", score.alias("availability_score")
    )


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current quality score of every hospital, including those with no matching county."""
    score = scores.quality_score(
        F.col("overall_rating_2025"),
        F.col("birthing_friendly_flag_2025"),
        F.col("emergency_flag_2025"),
    )
    return FeedStarSchema(spark, data_dir).hospitals.select(
        "facility_id", score.alias("quality_score")
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return county and hospital surrogate keys, assigned in order of first delivery, then natural key."""
    star = FeedStarSchema(spark, data_dir)
    versions_df = star.county_versions.selectExpr(
        "'county' AS dimension",
        "fips_code AS natural_key",
        "scd2_start_date AS first_date",
    )
    hospitals_df = star.clean_hospitals.filter("facility_id IS NOT NULL")
    members_df = versions_df.union(
        hospitals_df.groupBy(F.lit("hospital"), "facility_id").agg(
            F.min("snapshot_date")
        )
    )
    return with_row_number(
        members_df, ["first_date", "natural_key"], "surrogate_id", within=["dimension"]
    )


def date_role_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by snapshot date and ingestion date, resolving both in the role-playing date dimension."""
    star = FeedStarSchema(spark, data_dir)
    hospital_df, county_df = (
        feed_df.selectExpr(
            f"'{dataset}' AS dataset",
            "snapshot_date",
            "date(insert_timestamp) AS landed_on",
        )
        for dataset, feed_df in (
            ("hospital", star.hospital_feed),
            ("county", star.county_dock),
        )
    )
    date_dim = build_date_dim(
        spark, get_year_range(star.hospital_feed, star.county_dock)
    )
    counts_df = _count_by(
        hospital_df.union(county_df), "dataset", "snapshot_date", "landed_on"
    )
    counts_df = with_date_role(
        counts_df, "snapshot_date", date_dim, "snapshot", key_as="date_dim_id"
    )
    counts_df = with_date_role(
        counts_df, "landed_on", date_dim, "insert", key_as="insert_date_dim_id"
    )
    return counts_df.select(
        "dataset",
        "date_dim_id",
        "insert_date_dim_id",
        "snapshot_year",
        "snapshot_quarter",
        "insert_year",
        "insert_quarter",
        F.datediff("landed_on", "snapshot_date").alias("lag_days"),
        "row_count",
    )


def _read_wide_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return counties.pivot_counties(FeedStarSchema(spark, data_dir).county_dock).select(
        *counties.WIDE_COLUMNS
    )


def _count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def _explain_rule_matches(
    feed_df: DataFrame, rules: TextRules, input_col: str, label_col: str
) -> DataFrame:
    matches_df = rules.explain(_count_by(feed_df, input_col), input_col, label_col)
    return matches_df.select(
        input_col, label_col, "rule_priority", "rules_matched", "row_count"
    )
