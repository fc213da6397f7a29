"""Load the snapshot fact tables from the dimension tables.

A load resolves its dates first, validates the keys of the written rows before committing them, and
overwrites only the snapshots for its own dates, so reruns are idempotent.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.dates import date_key, date_literal
from caremart.functions.scores import BAND_COLUMNS
from caremart.operators.constraints import Constraints, enforce_constraints
from caremart.operators.grouping import find_changed_partitions
from caremart.plans.calendar import get_dates_for_keys, require_dates
from caremart.plans.facts import (
    hospital_access,
    aggregate_state_access,
    build_state_fact,
)
from caremart.session import run_concurrently
from caremart.sources.frames import conform_to_schema
from caremart.sources.inputs import filter_by_snapshot_dates
from caremart.sources.scratch import materialize
from caremart.sources.table import Table
from caremart.warehouse.audit import Load, WriteMetrics, Step
from caremart.warehouse.dimensions import extend_date_dim
from caremart.warehouse.layout import Dimension, SnapshotDimension, Warehouse


def snapshot_hospital_fact(
    warehouse: Warehouse, *snapshot_dates: date, now: datetime | None = None
) -> None:
    """Load the hospital fact for one or more dates."""
    with Load(warehouse, snapshot_dates, now) as load:
        load_hospital_fact(load)


def snapshot_state_fact(warehouse: Warehouse, *snapshot_dates: date) -> None:
    """Load the state fact for one or more dates."""
    with Load(warehouse, snapshot_dates) as load:
        load_state_fact(load)


def load_state_raw_ownership_fact(warehouse: Warehouse, *date_keys: int) -> None:
    """Load the state fact at the grain of the raw ownership text, for one or more date keys."""
    fact = warehouse.state_wording_fact
    with (
        Load(
            warehouse, get_dates_for_keys(warehouse.date_dim.read(), date_keys)
        ) as load,
        load.step("state_ownership_fact_raw", fact, "I") as step,
    ):
        fact_df = aggregate_state_access(
            *_read_hospital_and_state_snapshots(warehouse, load.deliveries),
            "hospital_ownership",
        )
        fact_df = _with_dimension_keys(fact_df, state_code=warehouse.state_dim)
        keys_by_date = dict(zip(load.deliveries, sorted(set(date_keys)), strict=True))
        _replace_snapshots(
            step,
            fact,
            fact_df,
            keys_by_date,
            grain=["state_dim_id", "hospital_ownership"],
        )


def load_both_facts(load: Load) -> None:
    """Extend the date dimension to cover ``load.now``, then replace the load's snapshots in both fact tables."""
    extend_date_dim(load, [load.now.year])
    run_concurrently(
        load.spark, lambda: load_hospital_fact(load), lambda: load_state_fact(load)
    )


def restate_facts(load: Load, since: date, added: Sequence[date] = ()) -> None:
    """Recompute the existing snapshots on or after ``since``, and the ``added`` dates, from the dimensions.

    Unchanged snapshots keep their files and their load date.
    """

    def restate(fact: Table, load_fact: Callable[..., None]) -> None:
        if days := sorted(
            {*added, *(day for day in get_loaded_dates(fact) if day >= since)}
        ):
            load_fact(load, days, only_changed=True)

    warehouse = load.warehouse
    if added or warehouse.hospital_fact.version():
        extend_date_dim(load, [day.year for day in (*added, load.now)])
    run_concurrently(
        load.spark,
        lambda: restate(warehouse.hospital_fact, load_hospital_fact),
        lambda: restate(warehouse.state_fact, load_state_fact),
    )


def get_loaded_dates(fact: Table) -> list[date]:
    """Return the dates a fact table has been loaded for, including those that produced no rows."""
    return [date.fromisoformat(day) for day in fact.mark("snapshots", [])]


def drop_snapshot(fact: Table, day: date) -> None:
    """Delete the snapshot for ``day`` from a fact table, if it has been loaded."""
    if day in (loaded_dates := get_loaded_dates(fact)):
        fact.replace(
            fact.read([]),
            [f"{day:%Y%m%d}"],
            {
                "snapshots": [
                    str(loaded_date)
                    for loaded_date in loaded_dates
                    if loaded_date != day
                ]
            },
        )


def load_hospital_fact(
    load: Load, days: Sequence[date] | None = None, only_changed: bool = False
) -> None:
    """Load county risk and bands, availability and quality per hospital. ``days`` defaults to the load's dates."""
    warehouse, days = load.warehouse, days or load.deliveries
    fact = warehouse.hospital_fact
    with load.step("hospital_access_fact", fact, "I") as step:
        keys_by_date = require_dates(
            warehouse.date_dim.read(), [*days, load.now.date()]
        )
        earliest_date = date_literal(min(days, default=date.max))
        county_versions = warehouse.county_dim.read().filter(
            F.col("scd2_end_date") >= earliest_date
        )
        hospitals = _read_snapshots_as_of(warehouse.hospital_dim, days)
        county_columns = ["county_dim_id", *BAND_COLUMNS]
        fact_df = hospital_access(
            hospitals,
            county_versions,
            days,
            warehouse.thresholds,
            county_columns,
            ["hospital_dim_id"],
        )
        fact_df = _with_dimension_keys(fact_df, hospital_type=warehouse.type_dim)
        fact_df = fact_df.withColumn(
            "fact_insert_date_dim_id", F.lit(keys_by_date[load.now.date()])
        )
        _replace_snapshots(
            step,
            fact,
            fact_df,
            {day: keys_by_date[day] for day in days},
            ["hospital_dim_id"],
            only_changed,
        )


def load_state_fact(
    load: Load, days: Sequence[date] | None = None, only_changed: bool = False
) -> None:
    """Load hospitals and services per 100,000 residents by state and ownership group.

    ``days`` defaults to the load's dates.
    """
    warehouse = load.warehouse
    days = days or load.deliveries
    fact = warehouse.state_fact
    with load.step("state_ownership_fact", fact, "I") as step:
        keys_by_date = require_dates(warehouse.date_dim.read(), days)
        fact_df = build_state_fact(*_read_hospital_and_state_snapshots(warehouse, days))
        fact_df = _with_dimension_keys(
            fact_df,
            state_code=warehouse.state_dim,
            ownership_group=warehouse.ownership_dim,
        )
        _replace_snapshots(
            step,
            fact,
            fact_df,
            keys_by_date,
            ["state_dim_id", "hospital_ownership_dim_id"],
            only_changed,
        )


def snapshot_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for each stored hospital fact snapshot, used to verify a reload."""
    return (
        warehouse.hospital_fact.read()
        .groupBy("date_dim_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("quality_score").isNull()).alias("unscored_rows"),
            F.sum(F.col("risk_access_index").cast("decimal(10,2)")).alias("risk_total"),
        )
        .join(warehouse.date_dim.read(), "date_dim_id")
        .selectExpr(
            "full_date AS snapshot_date", "row_count", "unscored_rows", "risk_total"
        )
    )


def get_hospital_fact_dimension_keys(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the valid values for each foreign key of the hospital fact."""
    date_keys = warehouse.date_dim.read().select("date_dim_id")
    dimensions = (warehouse.hospital_dim, warehouse.county_dim, warehouse.type_dim)
    return {
        "date_dim_id": date_keys,
        "fact_insert_date_dim_id": date_keys,
        **_read_dimension_keys(dimensions),
    }


def get_state_fact_dimension_keys(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the valid values for each foreign key of the state fact."""
    date_keys = warehouse.date_dim.read().select("date_dim_id")
    return {
        "date_dim_id": date_keys,
        **_read_dimension_keys((warehouse.state_dim, warehouse.ownership_dim)),
    }


def _read_dimension_keys(dimensions: Sequence[Dimension]) -> Mapping[str, DataFrame]:
    return {
        dimension.key: dimension.read().select(dimension.key)
        for dimension in dimensions
    }


def _read_hospital_and_state_snapshots(
    warehouse: Warehouse, days: Sequence[date]
) -> list[DataFrame]:
    return [
        _read_snapshots_as_of(dimension, days)
        for dimension in (warehouse.hospital_dim, warehouse.state_dim)
    ]


def _read_snapshots_as_of(
    dimension: SnapshotDimension, days: Sequence[date]
) -> DataFrame:
    """Read the dimension snapshot as of each date, using the latest delivery on or before that date."""
    snapshot_table = dimension.rosters
    delivery_dates = dimension.deliveries()
    source_dates = {
        day: max(
            (delivery for delivery in delivery_dates if delivery <= day), default=None
        )
        for day in days
    }
    snapshots = snapshot_table.read(day for day in days if source_dates[day] == day)
    for day, source_date in source_dates.items():
        if source_date and source_date != day:
            snapshots = snapshots.unionByName(
                snapshot_table.read([source_date]).withColumn(
                    "snapshot_date", date_literal(day)
                )
            )
    return snapshots


def _with_dimension_keys(df: DataFrame, **dimensions: Dimension) -> DataFrame:
    """Add the date key and look up each dimension's surrogate key by its natural key.

    Left joins ensure that rows with a missing member fail the key check instead of being dropped.
    """
    for natural_key, dimension in dimensions.items():
        df = df.join(
            dimension.read().select(natural_key, dimension.key), natural_key, "left"
        )
    return df.withColumn("date_dim_id", date_key(F.col("snapshot_date")))


def _replace_snapshots(
    step: Step,
    fact: Table,
    fact_df: DataFrame,
    keys_by_date: Mapping[date, int],
    grain: Sequence[str],
    only_changed: bool = False,
) -> None:
    """Write snapshots for the given dates, committing only if no foreign key is null and the primary key is unique."""
    loaded_dates = get_loaded_dates(fact)
    if only_changed and not keys_by_date.keys().isdisjoint(loaded_dates):
        fact_df = materialize(
            conform_to_schema(fact_df, {"snapshot_date": "date", **fact.schema})
        )
        compared_columns = [
            name for name in fact.schema if name != "fact_insert_date_dim_id"
        ]
        changed_keys = find_changed_partitions(
            fact.read(keys_by_date.values()).select(compared_columns),
            fact_df.select(compared_columns),
            "date_dim_id",
        )
        keys_by_date = {
            day: key
            for day, key in keys_by_date.items()
            if key in changed_keys or day not in loaded_dates
        }
        fact_df = filter_by_snapshot_dates(fact_df, keys_by_date)
    if keys_by_date:
        constraints = Constraints(
            [name for name in fact.schema if name.endswith("_dim_id")],
            unique=["date_dim_id", *grain],
        )
        metrics = WriteMetrics(fact_df, list(keys_by_date), stored="true")
        metadata = {"snapshots": sorted(map(str, {*loaded_dates, *keys_by_date}))}
        fact.replace(
            metrics.rows,
            keys_by_date.values(),
            metadata,
            lambda written_df: enforce_constraints(written_df, constraints),
        )
        step.log("I", "success", metrics.of("stored"), "snapshot rows stored")
