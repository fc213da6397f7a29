"""Diagnostics for the hospital-to-county join, which matches on name alone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import OPEN_END_DATE, date_literal
from caremart.operators.edit_distance import edit_distance_join
from caremart.plans.facts import build_county_lookup, join_county_lookup
from caremart.plans.star import FeedStarSchema, StarSchema
from caremart.sources.scratch import materialize


def hospital_county_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every hospital in the landed feeds against the current counties."""
    return match_counties(FeedStarSchema(spark, data_dir))


def county_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely county for each unmatched county name in the landed feeds."""
    return suggest_counties(
        FeedStarSchema(spark, data_dir).computing_once("county_versions")
    )


def match_counties(star: StarSchema) -> DataFrame:
    """Label each hospital ``unmatched``, ``matched`` or ``ambiguous``, with the county the fact table would use."""
    county_lookup = build_county_lookup(star.county_versions, [OPEN_END_DATE])
    match_count = F.zeroifnull("match_count")
    status = (
        F.when(match_count == 0, "unmatched")
        .when(match_count == 1, "matched")
        .otherwise("ambiguous")
    )
    return join_county_lookup(
        star.hospitals, county_lookup, date_literal(OPEN_END_DATE), "left"
    ).select(
        "facility_id",
        "state_code",
        "county_name",
        match_count.alias("match_count"),
        status.alias("status"),
        "county.fips_code",
    )


def suggest_counties(star: StarSchema) -> DataFrame:
    """Return each unmatched name with the closest current county in its state, if one is within two edits."""
    name_cols = ["state_code", "county_name"]
    join_keys = ["block", "text"]
    normalized_cols = {
        "block": F.lower("state_code"),
        "text": _normalize_county_name(F.col("county_name")),
    }
    unmatched = (
        match_counties(star).filter("status = 'unmatched'").dropna(subset=name_cols)
    )
    unmatched_names = materialize(
        unmatched.groupBy(*name_cols).count().withColumns(normalized_cols)
    )
    counties = star.county_versions.filter("current_flag = 'Y'").withColumns(
        normalized_cols
    )
    county_by_name = counties.groupBy("block", F.col("text").alias("known_text")).agg(
        F.min(F.struct("fips_code", "county_name")).alias("county")
    )
    best_matches = (
        edit_distance_join(unmatched_names, counties)
        .join(county_by_name, ["block", "known_text"])
        .groupBy(*join_keys)
        .agg(F.min(F.struct("edit_distance", "county")).alias("nearest"))
    )
    return unmatched_names.join(best_matches, join_keys, "left").selectExpr(
        *name_cols,
        "count AS hospitals",
        "nearest.county.fips_code AS suggested_fips",
        "nearest.county.county_name AS suggested_name",
        "nearest.edit_distance",
    )


def _normalize_county_name(name: Column) -> Column:
    without_suffix = F.regexp_replace(F.trim(F.lower(name)), r" county\z", "")
    return F.regexp_replace(without_suffix, r"\P{L}", "")
