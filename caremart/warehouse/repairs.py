"""Repairs to stored tables: late-arriving data, delivery withdrawal, reclassification and quarantine replay."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions.dates import date_literal
from caremart.functions.text import normalize_zip
from caremart.operators.quarantine import pack_payload, unpack_payload
from caremart.operators.sieve import filter_candidate_matches, split_candidate_matches
from caremart.operators.text_rules import TextRules
from caremart.plans.counties import clean_counties
from caremart.plans.hospitals import (
    HospitalRules,
    hospital_hash,
    validate_hospitals,
    recompute_classifications,
    mask_unvalidated_flags,
)
from caremart.schemas import HOSPITAL_FEED_SCHEMA
from caremart.session import run_concurrently
from caremart.sources.inputs import (
    Lookups,
    get_snapshot_dates,
    filter_by_snapshot_dates,
)
from caremart.sources.scratch import materialize
from caremart.warehouse import dimensions, facts
from caremart.warehouse.audit import Load, GroupedRowCounts
from caremart.warehouse.layout import Warehouse
from caremart.warehouse.remerge import (
    VERSION_KEY,
    remerge_counties,
    remerge_hospitals,
    remerge_states,
)
from caremart.warehouse.staging import build_hospital_staging_rows

# A row is late if it arrives more than this many days after its delivery date.
LATE_ARRIVAL_THRESHOLD_DAYS = 30

# Yes/no spellings that offices send but the flag maps do not list.
YES_NO_VARIANTS = {"yes": 1, "YES": 1, "no": 0, "NO": 0}


def is_late() -> Column:
    """Return a predicate for feed rows that exceed the late-arrival threshold."""
    return (
        F.datediff(F.to_date("insert_timestamp"), "snapshot_date")
        > LATE_ARRIVAL_THRESHOLD_DAYS
    )


def restate_counties(
    load: Load, landing_df: DataFrame, late_rows: DataFrame, state_map: DataFrame
) -> DataFrame:
    """Restate county history as if ``late_rows`` had arrived on time, and return the changes.

    ``landing_df`` contains all rows, including the late ones. Only counties with late rows are re-merged,
    starting from the earliest late delivery. Affected fact snapshots are reloaded.
    """
    dimension = load.warehouse.county_dim
    late_days = get_snapshot_dates(late_rows)
    with load.step("county_restatement", dimension, "scd2") as step:
        before = dimension.read()
        if late_days:
            affected_keys = materialize(late_rows.select("fips_code").distinct())
            since = late_days[0]
            affected_df = landing_df.filter(
                F.col("snapshot_date") >= date_literal(since)
            )
            affected_df = affected_df.join(affected_keys, "fips_code", "left_semi")
            remerge_counties(
                load, since, clean_counties(affected_df, state_map), affected_keys
            )
            facts.restate_facts(load, since)
        changes = diff_county_versions(before, dimension.read())
        change_counts = GroupedRowCounts(
            changes, load.deliveries, day="scd2_start_date"
        ).of()
        step.log(
            "scd2", "success", change_counts, "versions added, removed or restated"
        )
    return changes


def diff_county_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the county versions that were ``added``, ``removed`` or ``restated`` (hash or end date changed)."""
    old = before.selectExpr(
        *VERSION_KEY, "record_hash AS old_hash", "scd2_end_date AS old_end_date"
    )
    new = after.selectExpr(
        *VERSION_KEY, "record_hash AS new_hash", "scd2_end_date AS new_end_date"
    )
    change_type = (
        F.when(F.col("old_hash").isNull(), "added")
        .when(F.col("new_hash").isNull(), "removed")
        .when(
            F.expr("old_hash <> new_hash OR old_end_date <> new_end_date"), "restated"
        )
    )
    return (
        old.join(new, list(VERSION_KEY), "full")
        .withColumn("change_type", change_type)
        .filter("change_type IS NOT NULL")
        .select(
            *VERSION_KEY,
            "change_type",
            "old_hash",
            "new_hash",
            "old_end_date",
            "new_end_date",
        )
    )


def replay_quarantined_hospitals(load: Load, rules: HospitalRules) -> DataFrame:
    """Revalidate the quarantined hospitals in the load's deliveries after truncating long ZIP codes.

    Recovered rows are appended to clean staging; the rest stay quarantined with an updated reason. Returns
    every replayed row with its ``old_reason``, its ``new_reason`` and, if recovered, its ``record_hash``.
    Staged rows keep their ``infirmary_id``, so retrying an interrupted replay does not create duplicates.
    """
    quarantine = load.warehouse.hospital_infirmary
    staging = load.warehouse.hospital_clean
    with load.step("quarantine_replay", staging, "scrub") as step:
        quarantined = unpack_payload(
            quarantine.read(load.deliveries), HOSPITAL_FEED_SCHEMA
        )
        repaired = quarantined.withColumn("zip_code", normalize_zip(F.col("zip_code")))
        validated = validate_hospitals(
            repaired.withColumnRenamed("reason", "old_reason"), rules
        )

        recovered = build_hospital_staging_rows(
            validated, rules, load.clock
        ).withColumn("infirmary_id", F.col("id"))
        appended = staging.append(
            recovered.join(staging.read(load.deliveries), "infirmary_id", "left_anti")
        )
        step.log(
            "scrub",
            "success",
            GroupedRowCounts(appended, load.deliveries).of(),
            "rows recovered",
        )

        payload = pack_payload(
            [
                *HOSPITAL_FEED_SCHEMA,
                "emergency_flag",
                "birthing_friendly_flag",
                "reason",
            ]
        )
        still_invalid = mask_unvalidated_flags(
            validated.filter("reason IS NOT NULL")
        ).withColumn("row_data", payload)
        quarantine.replace(still_invalid, load.deliveries)

        result = validated.withColumn(
            "record_hash", F.when(F.col("reason").isNull(), hospital_hash(rules))
        )
        return result.withColumnRenamed("reason", "new_reason")


def withdraw_delivery(
    warehouse: Warehouse, lookups: Lookups, day: date, now: datetime | None = None
) -> None:
    """Restate dimensions and facts as if the delivery for ``day`` had never been loaded.

    Later deliveries are re-merged from clean staging, and remaining members keep their keys. The delivery's
    clean rows are deleted; its landing and quarantine rows are retained for auditing, and backfills skip it.
    Every step is idempotent, so a failed withdrawal can be retried.
    """
    with Load(warehouse, [day], now) as load, load.step(
        "delivery_withdrawal", warehouse.progress, "D"
    ) as step:
        for fact in (
            warehouse.hospital_fact,
            warehouse.state_fact,
            warehouse.state_wording_fact,
        ):
            facts.drop_snapshot(fact, day)
        later_days = [
            delivery for delivery in warehouse.county_dim.deliveries() if delivery > day
        ]
        hospitals = warehouse.hospital_clean.read(later_days)
        counties = warehouse.county_clean.read(later_days)
        # Only counties changed by this delivery need to be re-merged.
        affected_keys = (
            warehouse.county_dim.read()
            .filter(F.col("scd2_start_date") == date_literal(day))
            .select("fips_code")
        )
        remerges = {
            warehouse.county_dim: lambda: remerge_counties(
                load, day, counties, affected_keys, withdrawn=[day]
            ),
            warehouse.hospital_dim: lambda: remerge_hospitals(
                load, day, hospitals, withdrawn=[day]
            ),
            warehouse.state_dim: lambda: remerge_states(
                load, day, counties, lookups, withdrawn=[day]
            ),
        }
        if pending := [
            remerge
            for dimension, remerge in remerges.items()
            if day in dimension.deliveries()
        ]:
            run_concurrently(load.spark, *pending)
        facts.restate_facts(load, day)
        for staging in (warehouse.hospital_clean, warehouse.county_clean):
            withdrawn_counts = load.tally(staging).of()
            if withdrawn_counts.total():
                staging.replace(staging.read([]), [day])
            step.log(
                "D", "success", withdrawn_counts, f"rows withdrawn from {staging.name}"
            )


def reclassify(
    warehouse: Warehouse,
    ownership_map: DataFrame,
    type_map: DataFrame,
    now: datetime | None = None,
) -> None:
    """Apply new ownership and type rules to all stored data, with priority over existing rules.

    Values that match a new rule take its label; all others keep their current one. Dimension members are added as
    needed, and only the deliveries and snapshots that change are rewritten. Add the rules to the lookup tables as
    well, so that future loads apply them.
    """
    owner_rules = TextRules(ownership_map, "ownership_group", False)
    type_rules = TextRules(type_map, "hospital_type", True)

    def apply_rules(df: DataFrame, type_column: str) -> DataFrame:
        df = type_rules.classify(
            owner_rules.classify(df, "hospital_ownership", "_group", None),
            type_column,
            "_type",
            None,
        )
        return df.withColumns(
            {
                "moved": F.expr(
                    "_group <> ownership_group OR _type <> hospital_type_normalized"
                ),
                "ownership_group": F.coalesce("_group", "ownership_group"),
                "hospital_type_normalized": F.coalesce(
                    "_type", "hospital_type_normalized"
                ),
            }
        )

    staging = warehouse.hospital_clean
    dimension = warehouse.hospital_dim
    with Load(warehouse, dimension.deliveries(), now) as load, load.step(
        "reclassification", dimension, "U"
    ) as step:
        clean = apply_rules(staging.read(), "hospital_type")
        snapshots = apply_rules(dimension.rosters.read(), "type_wording")
        label_columns = (
            "snapshot_date",
            "hospital_type_normalized",
            "hospital_ownership",
            "ownership_group",
        )
        labels_df = clean.select(*label_columns).union(snapshots.select(*label_columns))
        staged_days, change_counts, *_ = run_concurrently(
            load.spark,
            lambda: get_snapshot_dates(clean.filter("moved")),
            lambda: GroupedRowCounts(snapshots.filter("moved"), load.deliveries).of(),
            lambda: dimensions.add_hospital_types(load, labels_df),
            lambda: dimensions.add_ownership_groups(load, labels_df, ownership_map),
        )
        if staged_days:
            staging.replace(filter_by_snapshot_dates(clean, staged_days), staged_days)
        if days := [
            day
            for day in load.deliveries
            if day >= min(+change_counts, default=date.max)
        ]:
            # Hospitals unaffected in every delivery keep their classifications, so copy them without a shuffle.
            affected_keys = materialize(
                snapshots.filter("moved").select("facility_id").distinct()
            )
            candidates, unaffected = split_candidate_matches(
                filter_by_snapshot_dates(snapshots, days), affected_keys
            )
            reclassified = recompute_classifications(
                candidates,
                filter_candidate_matches(dimension.before(days[0]), affected_keys),
                days[-1],
            )
            dimension.replace(reclassified.unionByName(unaffected), days)
        facts.restate_facts(load, date.min)
        step.log(
            "U", "success", change_counts, "hospitals moved to another type or group"
        )
