"""Reports on changes between consecutive deliveries or dimension versions.

Window functions run over deduplicated rows, so each window partition has at most one row per delivery.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caremart.functions.dates import (
    latest_date_on_or_before,
    next_date_in,
    date_position,
)
from caremart.functions.scores import BAND_COLUMNS
from caremart.operators.text_rules import UNMATCHED
from caremart.plans.facts import build_county_lookup, join_county_lookup
from caremart.plans.star import StarSchema
from caremart.schemas import HOSPITAL_COLUMNS
from caremart.sources.inputs import get_snapshot_dates


def build_hospital_change_feed(
    delivered_df: DataFrame, delivery_dates: Sequence[date]
) -> DataFrame:
    """Build a CDC feed of inserts, updates and deletes by comparing consecutive full snapshots."""
    window = _facility_history_window()
    snapshot_date = F.col("snapshot_date")
    compare_cols = HOSPITAL_COLUMNS[1:]
    windowed_df = delivered_df.withColumns(
        {
            "before": F.lag(F.struct(snapshot_date, "record_hash", *compare_cols)).over(
                window
            ),
            "seen_next": F.lead(snapshot_date).over(window),
            "due_next": next_date_in(snapshot_date, delivery_dates),
        }
    )
    changed_cols = F.concat_ws(
        ",",
        *(
            F.when(~F.col(name).eqNullSafe(F.col(f"before.{name}")), name)
            for name in compare_cols
        ),
    )
    in_prev_delivery = next_date_in(
        F.col("before.snapshot_date"), delivery_dates
    ).eqNullSafe(snapshot_date)
    after_first_delivery = date_position(snapshot_date, delivery_dates) > 1
    upsert_op = F.when(in_prev_delivery, F.when(changed_cols != "", "update")).when(
        after_first_delivery, "insert"
    )
    delete_op = F.when(~F.col("seen_next").eqNullSafe(F.col("due_next")), "delete")

    changes_df = windowed_df.withColumn(
        "change_type", F.explode(F.array(upsert_op, delete_op))
    )
    is_update = F.col("change_type") == "update"
    return changes_df.filter("change_type IS NOT NULL").select(
        F.when(F.col("change_type") == "delete", F.col("due_next"))
        .otherwise(snapshot_date)
        .alias("snapshot_date"),
        "facility_id",
        "change_type",
        F.when(is_update, changed_cols).alias("changed_columns"),
        F.when(is_update, F.col("record_hash") != F.col("before.record_hash")).alias(
            "hash_changed"
        ),
    )


def get_presence_intervals(feed_df: DataFrame) -> DataFrame:
    """Return each facility's intervals of consecutive deliveries, marked ``open``, ``returned`` or ``gone``."""
    delivery_dates = get_snapshot_dates(feed_df)
    presence_df = (
        feed_df.filter("facility_id IS NOT NULL")
        .select("facility_id", "snapshot_date")
        .distinct()
    )
    # Gaps and islands: the delivery position minus the facility's row number is constant within an interval.
    island_id = date_position(
        F.col("snapshot_date"), delivery_dates
    ) - F.row_number().over(_facility_history_window())
    intervals_df = (
        presence_df.withColumn("missed", island_id)
        .groupBy("facility_id", "missed")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("deliveries"),
        )
    )
    interval_window = Window.partitionBy("facility_id").orderBy("first_date")
    end_status = (
        F.when(next_date_in(F.col("last_date"), delivery_dates).isNull(), "open")
        .when(F.lead("first_date").over(interval_window).isNotNull(), "returned")
        .otherwise("gone")
    )
    return intervals_df.select(
        "facility_id",
        F.row_number().over(interval_window).alias("spell_no"),
        "first_date",
        "last_date",
        "deliveries",
        end_status.alias("ending"),
    )


def hospital_prior_vs_current(star: StarSchema) -> DataFrame:
    """Count rating changes and services gained or lost per state, using the dimension's current and prior columns."""
    change_aliases = {
        "overall_rating": ("rating_up", "rating_down"),
        "emergency_flag": ("emergency_gained", "emergency_lost"),
        "birthing_friendly_flag": ("birthing_gained", "birthing_lost"),
    }
    count_exprs = []
    for attribute, (up_alias, down_alias) in change_aliases.items():
        current = F.col(f"{attribute}_2025")
        prior = F.col(f"{attribute}_2024")
        count_exprs += [
            F.count_if(current > prior).alias(up_alias),
            F.count_if(current < prior).alias(down_alias),
        ]
    return star.hospitals.groupBy("state_code").agg(
        F.count("*").alias("hospitals"),
        F.count("emergency_flag_2024").alias("changed"),
        *count_exprs,
    )


def ownership_conversions(star: StarSchema) -> DataFrame:
    """Return hospital transitions between known ownership groups, with the prior and latest ratings."""
    window = _facility_history_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    known_ownership_df = star.delivered_hospitals.filter(
        F.col("ownership_group") != UNMATCHED
    )
    return known_ownership_df.select(
        "facility_id",
        "snapshot_date",
        F.lag("snapshot_date").over(window).alias("previous_date"),
        F.lag("ownership_group").over(window).alias("from_group"),
        F.col("ownership_group").alias("to_group"),
        F.lag("overall_rating").over(window).alias("rating_before"),
        F.last("overall_rating").over(unbounded_window).alias("rating_latest"),
    ).filter("from_group <> to_group")


def county_band_migration(star: StarSchema) -> DataFrame:
    """Count band transitions between consecutive county versions, including unchanged bands."""
    window = Window.partitionBy("fips_code").orderBy("scd2_start_date")
    prev_version = F.lag(F.struct("median_household_income", *BAND_COLUMNS)).over(
        window
    )
    stack_args = ", ".join(f"'{band}', before.{band}, {band}" for band in BAND_COLUMNS)
    return (
        star.county_versions.withColumn("before", prev_version)
        .filter("before IS NOT NULL")
        .selectExpr(
            "scd2_start_date AS change_date",
            "median_household_income - before.median_household_income AS income_change",
            f"stack({len(BAND_COLUMNS)}, {stack_args}) AS (band_kind, from_band, to_band)",
        )
        .groupBy("change_date", "band_kind", "from_band", "to_band")
        .agg(
            F.count("*").alias("counties"),
            F.sum("income_change").cast("decimal(24,2)").alias("income_change_total"),
        )
    )


def county_as_of_lookup(star: StarSchema) -> DataFrame:
    """Look up the county version valid on each hospital row's ingestion date, and the county's current income.

    Versions start only on delivery dates, so the join uses the latest delivery on or before ingestion.
    """
    latest_first_window = Window.partitionBy("fips_code").orderBy(
        F.desc("scd2_start_date")
    )
    income = F.col("median_household_income")
    versions_df = star.county_versions.withColumns(
        {"income_then": income, "income_now": F.first(income).over(latest_first_window)}
    )
    lookup_df = build_county_lookup(
        versions_df, star.deliveries, keep=["income_then", "income_now"]
    )
    hospitals_df = star.delivered_hospitals.withColumns(
        {
            "landed_on": F.to_date("insert_timestamp"),
            "county_name": F.col("county_parish"),
        }
    )
    as_of_date = latest_date_on_or_before(F.col("landed_on"), star.deliveries)
    return join_county_lookup(hospitals_df, lookup_df, as_of_date, "left").selectExpr(
        "snapshot_date",
        "facility_id",
        "landed_on",
        "county.fips_code",
        "county.scd2_start_date AS county_start_date",
        "county.income_then",
        "county.income_now",
    )


def _facility_history_window() -> WindowSpec:
    return Window.partitionBy("facility_id").orderBy("snapshot_date")
