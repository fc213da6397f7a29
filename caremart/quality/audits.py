"""Load audits: constraint violations, orphaned fact rows, row count reconciliation and stale dimension values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.operators.constraints import (
    Constraints,
    audit_constraints,
    audit_foreign_keys,
)
from caremart.operators.grouping import get_max_row_per_key
from caremart.operators.sieve import filter_candidate_matches
from caremart.plans.hospitals import (
    DESCRIPTIVE_COLUMNS,
    dimension_values,
    validate_hospitals,
    default_clean_hash,
)
from caremart.plans.star import FeedStarSchema, StarSchema
from caremart.sources.scratch import materialize
from caremart.warehouse.facts import (
    get_hospital_fact_dimension_keys,
    get_state_fact_dimension_keys,
)
from caremart.warehouse.layout import Warehouse

# Constraints the clean rows would have to satisfy if the dimensions were stored in a relational database.
HOSPITAL_CONSTRAINTS = Constraints(
    not_null=["facility_id", "facility_name"],
    max_length={
        "facility_id": 20,
        "facility_name": 255,
        "address": 255,
        "city_town": 100,
        "state_code": 2,
        "county_parish": 100,
    },
    unique=["snapshot_date", "facility_id"],
)
COUNTY_CONSTRAINTS = Constraints(
    not_null=["fips_code", "county_name"],
    max_length={"fips_code": 5, "county_name": 100},
    unique=["snapshot_date", "fips_code"],
)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the clean rows of both feeds against the dimensions' not-null, length and uniqueness constraints."""
    star = FeedStarSchema(spark, data_dir)
    hospital_audit_df = audit_constraints(star.clean_hospitals, HOSPITAL_CONSTRAINTS)
    county_audit_df = audit_constraints(star.clean_counties, COUNTY_CONSTRAINTS)
    return hospital_audit_df.selectExpr("'hospital' AS dataset", "*").union(
        county_audit_df.selectExpr("'county'", "*")
    )


def orphaned_facts(warehouse: Warehouse) -> DataFrame:
    """Audit each foreign key of both stored fact tables for rows with no matching dimension member."""
    hospital_audit_df = audit_foreign_keys(
        warehouse.hospital_fact.read(), get_hospital_fact_dimension_keys(warehouse)
    )
    state_audit_df = audit_foreign_keys(
        warehouse.state_fact.read(), get_state_fact_dimension_keys(warehouse)
    )
    return hospital_audit_df.selectExpr(
        "'hospital_access_fact' AS fact_table", "*"
    ).union(state_audit_df.selectExpr("'state_ownership_fact'", "*"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw hospital rows dropped at each stage or loaded into the fact table, per delivery and state."""
    star = FeedStarSchema(spark, data_dir, sift=True).computing_once(
        "delivered_hospitals"
    )
    group_keys = ["snapshot_date", "state_code"]
    join_keys = ["snapshot_date", "facility_id"]
    validated_df = validate_hospitals(star.hospital_feed, star.rules).select(
        *group_keys,
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("facility_id").isNull(), "keyless")
        .otherwise("keyed")
        .alias("outcome"),
    )
    deduped_df = star.delivered_hospitals.join(
        star.hospital_fact().select(*join_keys, "fips_code"), join_keys, "left"
    ).select(
        *group_keys,
        F.when(F.col("hospital_type_normalized").isNull(), "untyped")
        .when(F.col("fips_code").isNull(), "unmatched")
        .otherwise("in_fact"),
    )
    outcomes = ("rejected", "keyless", "keyed", "untyped", "unmatched", "in_fact")
    return (
        validated_df.union(deduped_df)
        .groupBy(*group_keys)
        .agg(
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            )
        )
        .selectExpr(
            *group_keys,
            "rejected + keyless + keyed AS landed",
            "rejected",
            "keyless",
            "keyed - untyped - unmatched - in_fact AS superseded",
            "untyped",
            "unmatched",
            "in_fact",
        )
    )


def hospital_dim_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospital dimension values that differ from the facility's latest delivery."""
    star = FeedStarSchema(spark, data_dir, sift=True)
    star.delivered_hospitals = materialize(
        star.delivered_hospitals, derived={"record_hash": default_clean_hash()}
    )
    return stale_hospital_values(star)


def stale_hospital_values(star: StarSchema) -> DataFrame:
    """Return one row per hospital and stale column.

    Descriptive columns go stale because they are never updated. The birthing flag and rating can
    go stale because the record hash skips nulls.
    """
    columns = (
        *DESCRIPTIVE_COLUMNS,
        "birthing_friendly_flag_2025",
        "overall_rating_2025",
    )

    def cast_to_string(name: str) -> Column:
        return (
            F.col(name)
            if name in DESCRIPTIVE_COLUMNS
            else F.col(name).cast("int").cast("string")
        )

    values = F.array(*map(cast_to_string, columns))
    delivered_df = star.delivered_hospitals
    latest_dates_df = delivered_df.groupBy("facility_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    delivered_df = filter_candidate_matches(delivered_df, latest_dates_df).withColumns(
        dimension_values()
    )
    latest_df = get_max_row_per_key(
        delivered_df.select(
            "facility_id", "snapshot_date", values.alias("latest_value")
        ),
        keys=["facility_id"],
        order=["snapshot_date"],
    )
    return (
        star.hospitals.select("facility_id", values.alias("stored_value"))
        .join(latest_df, "facility_id")
        .filter("stored_value <> latest_value")
        .withColumn("column_name", F.lit(list(columns)))
        .select(
            "facility_id",
            F.inline(F.arrays_zip("column_name", "stored_value", "latest_value")),
        )
        .filter("stored_value IS DISTINCT FROM latest_value")
    )
