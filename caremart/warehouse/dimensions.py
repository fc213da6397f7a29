"""Steps that merge clean rows into the dimension tables.

Each step takes the clean rows of one or more deliveries in a load and applies them oldest first.
Steps are idempotent, and existing surrogate keys never change.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.dates import OPEN_END_DATE
from caremart.functions.scores import county_bands
from caremart.operators.ranking import SMALL_DIMENSION_THRESHOLD
from caremart.operators.scd import INSERTED, UPDATED, forward_fill_snapshots
from caremart.plans.calendar import build_date_dim
from caremart.plans.counties import merge_counties, state_history
from caremart.plans.hospitals import (
    nullify_redundant_descriptions,
    hospital_history,
    deduplicate_per_delivery,
    build_next_snapshot,
    build_encoded_shuffle,
    with_classifications,
)
from caremart.plans.members import (
    get_distinct_hospital_types,
    merge_ownership_groups,
    get_distinct_ownership_groups,
)
from caremart.session import run_concurrently
from caremart.sources.inputs import Lookups, filter_by_snapshot_dates
from caremart.sources.scratch import materialize, materialize_counted
from caremart.warehouse.audit import Load, WriteMetrics
from caremart.warehouse.layout import (
    HOSPITAL_DELIVERY_SCHEMA,
    Dimension,
    SnapshotDimension,
)
from caremart.warehouse.violations import ConstraintMonitor

_CHANGE_CONDITIONS = {
    "inserted": f"change = '{INSERTED}'",
    "updated": f"change = '{UPDATED}'",
}


def merge_county_dim(load: Load, clean: DataFrame) -> None:
    """SCD Type 2: close the versions whose measures changed and insert new versions with their bands."""
    dimension = load.warehouse.county_dim
    with load.step("county_scd2", dimension, "scd2") as step:
        days = dimension.due(load.deliveries)
        if not days:
            return
        merged_df = merge_counties(
            dimension.read([OPEN_END_DATE]),
            filter_by_snapshot_dates(clean, days),
            load.warehouse.thresholds,
        )
        # Check unchanged versions too, so that a rerun records violations that an interrupted load missed.
        monitor = ConstraintMonitor(dimension, merged_df, days[0])
        affected_df = monitor.rows.filter("change IS NOT NULL OR current_flag = 'N'")
        metrics = WriteMetrics(
            affected_df,
            days,
            "scd2_start_date",
            opened="change IS NOT NULL",
            **_CHANGE_CONDITIONS,
        )
        changed_df = materialize(metrics.rows).drop("change")
        closed_counts = metrics.of("updated")
        opened_counts = metrics.of("opened")

        end_dates = [OPEN_END_DATE, *(day - timedelta(days=1) for day in days)]
        unchanged_df = dimension.read(end_dates).join(
            changed_df, dimension.key, "left_anti"
        )
        versions = unchanged_df.unionByName(
            dimension.numbered(changed_df, opened_counts.total())
        )
        run_concurrently(
            load.spark,
            lambda: dimension.replace(
                versions, end_dates, dimension.marks_after(opened_counts.total(), days)
            ),
            lambda: monitor.record(load, unchanged_df.unionByName(changed_df)),
        )

        step.log("u", "success", closed_counts, "versions closed", skip_zero=True)
        step.log("i", "success", opened_counts, "versions opened", skip_zero=True)
        step.log(
            "scd2",
            "success",
            {day: closed_counts[day] + opened_counts[day] for day in days},
            "versions changed",
        )


def band_current_counties(load: Load) -> None:
    """Recompute current county versions' bands from the warehouse's thresholds. Closed versions keep theirs."""
    dimension = load.warehouse.county_dim
    with load.step("county_bands", dimension, "U") as step:
        current_df = dimension.read([OPEN_END_DATE])
        dimension.replace(
            current_df.withColumns(county_bands(load.warehouse.thresholds)),
            [OPEN_END_DATE],
        )
        step.log("U", "success", {None: current_df.count()}, "current versions banded")


def merge_hospital_dim(load: Load, clean: DataFrame) -> None:
    """SCD Type 3: move replaced service and rating values to the prior columns, and insert new hospitals."""
    dimension = load.warehouse.hospital_dim
    with load.step("hospital_scd3", dimension, "scd3") as step:
        if days := dimension.due(load.deliveries):
            clean = filter_by_snapshot_dates(clean, days)
            keys, _ = resolve_member_keys(dimension, clean, only_new=True)
            metrics = write_dimension_snapshots(
                load,
                dimension,
                build_hospital_snapshots(dimension.read(), clean, keys, days),
                days,
            )
            step.log("U", "success", metrics.of("updated"), "hospitals changed")
            step.log("I", "success", metrics.of("inserted"), "hospitals added")


def merge_state_dim(load: Load, clean_counties: DataFrame, lookups: Lookups) -> None:
    """SCD Type 1: overwrite the name, region and population of states in the input, and insert new states."""
    dimension = load.warehouse.state_dim
    with load.step("state_scd1", dimension, "scd1") as step:
        if days := dimension.due(load.deliveries):
            snapshots = build_state_snapshots(
                dimension, dimension.read(), clean_counties, lookups, days
            )
            metrics = write_dimension_snapshots(
                load, dimension, snapshots, days, recheck_all=True
            )
            step.log(
                "U", "success", metrics.of("updated"), "states changed", skip_zero=True
            )
            step.log("I", "success", metrics.of("inserted"), "states added")


def add_hospital_types(load: Load, clean: DataFrame) -> None:
    """Insert hospital types that are missing from the dimension."""
    dimension = load.warehouse.type_dim
    with load.step("hospital_type_dim", dimension, "i") as step:
        incoming_df = get_distinct_hospital_types(
            filter_by_snapshot_dates(clean, load.deliveries)
        )
        missing_df = incoming_df.join(dimension.read(), "hospital_type", "left_anti")
        metrics = _upsert_members(
            load,
            dimension,
            missing_df.withColumn(dimension.key, F.lit(None).cast("bigint")),
        )
        step.log("i", "success", metrics.of("new"), "types added")


def add_ownership_groups(
    load: Load, clean: DataFrame, ownership_map: DataFrame
) -> None:
    """Insert ownership groups that are missing from the dimension, including the reserved group.

    An existing member is rewritten only when its ``origin`` changes to an exact match.
    """
    dimension = load.warehouse.ownership_dim
    with load.step("hospital_ownership_dim", dimension, "i") as step:
        existing_df = dimension.read()
        incoming_df = get_distinct_ownership_groups(
            filter_by_snapshot_dates(clean, load.deliveries), ownership_map
        )
        changed_df = merge_ownership_groups(existing_df, incoming_df).join(
            existing_df, ["ownership_group", "origin"], "left_anti"
        )
        step.log(
            "i",
            "success",
            _upsert_members(load, dimension, changed_df).of("new"),
            "groups added",
        )


def extend_date_dim(load: Load, years: Sequence[int]) -> None:
    """Extend the date dimension to cover ``years``. Its keys are derived from the dates."""
    dimension = load.warehouse.date_dim
    current_range = dimension.mark("years", [])
    required_range = (
        [min([*current_range, *years]), max([*current_range, *years])]
        if years
        else current_range
    )
    if required_range != current_range:
        with load.step("date_dim", dimension, "I") as step:
            first_year, last_year = required_range
            dimension.replace(
                build_date_dim(load.spark, range(first_year, last_year + 1)),
                marks={"years": required_range},
            )
            step.log(
                "I",
                "success",
                {None: (date(last_year, 12, 31) - date(first_year, 1, 1)).days + 1},
                "days stored",
            )


def resolve_member_keys(
    dimension: Dimension, clean: DataFrame, only_new: bool = False
) -> tuple[DataFrame, int]:
    """Return each member's natural key, surrogate key and first date in ``clean``, plus the number of new keys."""
    members = _with_stored_keys(dimension, clean)
    is_new = F.col(dimension.key).isNull()
    members, new_count = materialize_counted(
        members.filter(is_new) if only_new else members, is_new
    )
    return (
        dimension.numbered(members, new_count).select(
            dimension.natural_key, dimension.key, dimension.first_date
        ),
        new_count,
    )


def build_hospital_snapshots(
    existing_df: DataFrame, clean: DataFrame, keys: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build a hospital snapshot for each of ``days``, starting from ``existing_df``.

    ``keys``, from ``resolve_member_keys``, must cover every hospital that is not in ``existing_df``.
    """
    incoming_df = nullify_redundant_descriptions(deduplicate_per_delivery(clean), keys)
    if len(days) == 1:
        return build_next_snapshot(existing_df, incoming_df, keys, days[0])
    history = hospital_history(
        existing_df, incoming_df, build_encoded_shuffle(existing_df, clean)
    )
    history = with_classifications(
        history.withColumn("delivered", F.col("snapshot_date").isNotNull())
    )
    return forward_fill_snapshots(
        _fill_surrogate_keys(history, keys), days, list(HOSPITAL_DELIVERY_SCHEMA)
    )


def build_state_snapshots(
    dimension: Dimension,
    existing_df: DataFrame,
    clean_counties: DataFrame,
    lookups: Lookups,
    days: Sequence[date],
) -> DataFrame:
    """Build a state snapshot for each of ``days`` from ``existing_df``. The state map bounds the number of states."""
    incoming_df = filter_by_snapshot_dates(clean_counties, days).join(
        lookups.state_map, "state_code", "left_semi"
    )
    keys = dimension.numbered(
        _with_stored_keys(dimension, incoming_df), SMALL_DIMENSION_THRESHOLD
    ).select("state_code", dimension.key)
    return forward_fill_snapshots(
        _fill_surrogate_keys(
            state_history(
                existing_df, incoming_df, lookups.state_map, lookups.state_population
            ),
            keys,
        ),
        days,
    )


def write_dimension_snapshots(
    load: Load,
    dimension: SnapshotDimension,
    snapshots: DataFrame,
    days: Sequence[date],
    withdrawn_days: Iterable[date] = (),
    recheck_all: bool = False,
) -> WriteMetrics:
    """Replace the snapshots for ``days`` and drop those for ``withdrawn_days`` in one write, counting the changes.

    Constraints are checked for new members only. Set ``recheck_all`` to check every member, for example when
    values are overwritten.
    """
    replaced_days = [*days, *withdrawn_days]
    metadata = dimension.marks_after(0, days, withdrawn_days)
    monitor = ConstraintMonitor(
        dimension, snapshots, date.min if recheck_all else min(replaced_days)
    )
    metrics = WriteMetrics(
        monitor.rows,
        days,
        new=f"{_CHANGE_CONDITIONS['inserted']} AND {dimension.key} > {metadata['last_key']}",
        **_CHANGE_CONDITIONS,
    )
    dimension.replace(
        metrics.rows,
        replaced_days,
        metadata,
        lambda _: {"last_key": metadata["last_key"] + metrics.total("new")},
    )
    monitor.record(load)
    return metrics


def _with_stored_keys(dimension: Dimension, clean: DataFrame) -> DataFrame:
    keyed_df = clean.filter(F.col(dimension.natural_key).isNotNull())
    members = keyed_df.groupBy(dimension.natural_key).agg(
        F.min("snapshot_date").alias(dimension.first_date)
    )
    return members.join(
        dimension.read().select(dimension.natural_key, dimension.key),
        dimension.natural_key,
        "left",
    )


def _fill_surrogate_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    natural_key, surrogate_key, *_ = keys.columns
    joined_df = history.join(
        keys.select(natural_key, F.col(surrogate_key).alias("_key")),
        natural_key,
        "left",
    )
    return joined_df.withColumn(surrogate_key, F.coalesce(surrogate_key, "_key")).drop(
        "_key"
    )


def _upsert_members(
    load: Load, dimension: Dimension, changed_df: DataFrame
) -> WriteMetrics:
    """Upsert new members (null surrogate key) and changed members. Skip the write if there are none."""
    monitor = ConstraintMonitor(
        dimension, changed_df, min(load.deliveries, default=date.max)
    )
    metrics = WriteMetrics(
        monitor.rows,
        load.deliveries,
        dimension.first_date,
        new=f"{dimension.key} IS NULL",
        all="true",
    )
    changed_df = materialize(metrics.rows)
    if metrics.total("all"):
        members = dimension.numbered(changed_df, metrics.total("new"))
        metadata = dimension.marks_after(metrics.total("new"), [])
        dimension.swap(
            changed_df.select(dimension.natural_key), members, marks=metadata
        )
        monitor.record(load)
    return metrics
