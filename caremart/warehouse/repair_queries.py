"""Dry runs of the repairs: each loads a temporary warehouse, repairs it, and returns the resulting changes."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.scores import BAND_COLUMNS
from caremart.operators.grouping import diff_rows
from caremart.plans.counties import VERSION_COLUMNS
from caremart.plans.hospitals import default_member_hash
from caremart.plans.star import FeedStarSchema
from caremart.schemas import LOOKUP_SCHEMAS
from caremart.sources.frames import create_local_df
from caremart.sources.scratch import materialize
from caremart.warehouse import repairs
from caremart.warehouse.audit import Load
from caremart.warehouse.queries import (
    compute_control_totals,
    build_full_warehouse,
    build_hospital_fact_warehouse,
)
from caremart.warehouse.remerge import VERSION_KEY
from caremart.warehouse.stored_star import StoredStar

# Default rules for the dry run, as (search text, label) pairs in priority order.
NEW_OWNERSHIP_RULES = (("armed forces", "MILITARY"), ("government", "GOVERNMENT"))
NEW_TYPE_RULES = (("long stay", "LONG_TERM"),)


def fact_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hospital fact without late-arriving county rows, merge them, and return the changed fact rows."""
    feeds = FeedStarSchema(spark, data_dir)
    is_late = repairs.is_late()
    star = StoredStar(
        build_hospital_fact_warehouse(feeds, feeds.county_dock.filter(~is_late))
    )
    key_columns = ["snapshot_date", "facility_id"]
    value_columns = [
        "fips_code",
        "county_start_date",
        "risk_access_index",
        "high_risk_area",
    ]
    get_fact_changes = track_hospital_fact_changes(star)
    with Load(star.warehouse, feeds.deliveries) as load:
        repairs.restate_counties(
            load,
            feeds.county_dock,
            feeds.county_dock.filter(is_late),
            feeds.lookups.state_map,
        )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("restated")
    )
    diff_columns = (
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in value_columns
        for side in ("old", "new")
    )
    before, after = (
        df.select(*key_columns, *value_columns) for df in get_fact_changes()
    )
    return _diff_rows(before, after, key_columns).select(
        *key_columns, change_type.alias("change_type"), *diff_columns
    )


def delivery_withdrawal(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Withdraw a delivery (default: the second to last) and count the rows removed, added and changed per table."""
    feeds = FeedStarSchema(spark, data_dir)
    star = StoredStar(build_full_warehouse(feeds))
    before = _snapshot_main_tables(star)
    get_fact_changes = track_hospital_fact_changes(star)
    for withdrawn_day in [day] if day else star.deliveries[-2:-1]:
        repairs.withdraw_delivery(star.warehouse, feeds.lookups, withdrawn_day)
    comparisons = {
        name: (before[name][0], df, key)
        for name, (df, key) in _snapshot_main_tables(star).items()
    }
    comparisons["hospital_access_fact"] = (
        *get_fact_changes(),
        ["snapshot_date", "facility_id"],
    )
    counts = (
        _diff_rows(*diff_args).agg(
            F.lit(name).alias("table_name"),
            F.count_if(F.isnull("new")).alias("rows_removed"),
            F.count_if(F.isnull("old")).alias("rows_added"),
            F.count_if(F.col("old") != F.col("new")).alias("rows_changed"),
        )
        for name, diff_args in comparisons.items()
    )
    return reduce(DataFrame.union, counts).join(
        compute_control_totals(star.warehouse), "table_name"
    )


def map_change_reclassification(
    spark: SparkSession,
    data_dir: str,
    ownership_rules: Sequence[tuple[str, str]] = NEW_OWNERSHIP_RULES,
    type_rules: Sequence[tuple[str, str]] = NEW_TYPE_RULES,
) -> DataFrame:
    """Apply new rules to a loaded warehouse and return changed hospital counts per state, by ownership and type."""
    star = StoredStar(build_full_warehouse(FeedStarSchema(spark, data_dir)))
    before = _count_hospitals(star)
    lookup_dfs = (
        create_local_df(
            spark,
            LOOKUP_SCHEMAS[table],
            [(priority, *rule) for priority, rule in enumerate(rules)],
        )
        for table, rules in (
            ("ownership_map", ownership_rules),
            ("type_map", type_rules),
        )
    )
    repairs.reclassify(star.warehouse, *lookup_dfs)
    key_columns = before.columns[:-1]
    counts = (
        F.zeroifnull(f"{side}.count").alias(f"{side}_count") for side in ("old", "new")
    )
    return _diff_rows(before, _count_hospitals(star), key_columns).select(
        *key_columns, *counts
    )


def track_hospital_fact_changes(
    star: StoredStar,
) -> Callable[[], tuple[DataFrame, DataFrame]]:
    """Return a function that computes the hospital fact rows removed and added since this call.

    Data files are immutable and surrogate keys are never reassigned, so snapshots with the same files are skipped.
    The rest are compared as stored, and only the rows that differ are joined to the dimensions.
    """
    fact = star.warehouse.hospital_fact
    resolve_old_keys = star.natural_keys()

    def list_files() -> dict[int, set[str]]:
        return {
            int(day): set(fact.read([day]).inputFiles()) for day in fact.partitions()
        }

    before, old_files = fact.read(), list_files()

    def get_changes() -> tuple[DataFrame, DataFrame]:
        is_unchanged = F.col("date_dim_id").isin(
            [day for day, files in list_files().items() if files == old_files.get(day)]
        )
        sides = (
            df.filter(~is_unchanged).drop("fact_insert_date_dim_id", *BAND_COLUMNS)
            for df in (before, fact.read())
        )
        changed = materialize(diff_rows(*sides))
        return resolve_old_keys(changed.filter("surplus < 0")), star.natural_keys()(
            changed.filter("surplus > 0")
        )

    return get_changes


def _diff_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ, with non-key columns in ``old`` and ``new`` structs (null if missing)."""
    values = F.struct(*(name for name in before.columns if name not in key))
    joined = before.select(*key, values.alias("old")).join(
        after.select(*key, values.alias("new")), list(key), "full"
    )
    return joined.filter("NOT old <=> new")


def _snapshot_main_tables(
    star: StoredStar,
) -> dict[str, tuple[DataFrame, Sequence[str]]]:
    """Return the current dimensions and state fact without surrogate keys, each paired with its natural key."""
    state_grain = ["snapshot_date", "state_code", "ownership_group"]
    # Null out hashes derivable from the row: they add nothing to the diff and would be a third of the shuffle size.
    hospitals = star.hospitals.withColumn(
        "record_hash", F.nullif(F.col("record_hash"), default_member_hash())
    )
    return {
        "county_scd2": (star.county_versions.select(*VERSION_COLUMNS), VERSION_KEY),
        "hospital_scd3": (
            hospitals.drop("hospital_dim_id", "first_snapshot_date"),
            ["facility_id"],
        ),
        "state_scd1": (
            star.states.drop("state_dim_id", "first_snapshot_date"),
            ["state_code"],
        ),
        "state_ownership_fact": (star.state_fact.drop("population"), state_grain),
    }


def _count_hospitals(star: StoredStar) -> DataFrame:
    group_columns = ("snapshot_date", "state_code")
    ownership_counts = star.state_fact.select(
        F.lit("ownership"), *group_columns, "ownership_group", "hospital_count"
    )
    type_counts = star.hospital_type_counts().select(F.lit("type"), "*")
    return ownership_counts.union(type_counts).toDF(
        "dimension", *group_columns, "member", "count"
    )
