"""Slowly changing dimensions (SCD) of types 1, 2 and 3.

A *batch* holds at most one row per key and ``snapshot_date`` and may span any number of snapshots.
Each operator processes a key's existing row and its batch rows in one window, so backfilling a year
takes a single shuffle, like merging one snapshot, and gives the same result as merging the snapshots
sequentially. A window holds at most one row per snapshot. Pass ``None`` for an empty dimension.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caremart.functions.dates import (
    OPEN_END_DATE,
    date_array,
    date_literal,
    date_position,
)

# Values of the ``change`` column, which is null for unchanged rows.
INSERTED = "insert"
UPDATED = "update"


def merge_type2(
    dimension_df: DataFrame | None, batch_df: DataFrame, key: str
) -> DataFrame:
    """Merge a batch into a type 2 dimension. Each ``record_hash`` change closes one version and opens the next.

    ``change`` marks new versions as ``insert`` for a new key or ``update`` for an existing one.
    Dimension-only columns, such as the surrogate key, are null on new versions.
    """
    candidates_df = batch_df.withColumn("scd2_start_date", F.col("snapshot_date"))
    current_df = (
        None if dimension_df is None else dimension_df.filter("current_flag = 'Y'")
    )
    next_start = F.lead("scd2_start_date").over(_history_window(key))
    versions_df = (
        _build_change_timeline(current_df, candidates_df, key, F.col("record_hash"))
        .filter("snapshot_date IS NULL OR change IS NOT NULL")
        .withColumns(
            {
                "scd2_end_date": F.coalesce(
                    F.date_sub(next_start, 1), date_literal(OPEN_END_DATE)
                ),
                "current_flag": F.when(next_start.isNull(), "Y").otherwise("N"),
            }
        )
        .drop("snapshot_date", "next_date")
    )
    if dimension_df is None:
        return versions_df
    return versions_df.unionByName(
        dimension_df.filter("current_flag = 'N'"), allowMissingColumns=True
    )


def rollback_type2(versions_df: DataFrame, snapshot_date: date) -> DataFrame:
    """Roll the dimension back to before ``snapshot_date`` so that snapshots from that date on can be replayed."""
    was_current = F.col("scd2_end_date") >= date_literal(
        snapshot_date - timedelta(days=1)
    )
    return versions_df.filter(
        F.col("scd2_start_date") < date_literal(snapshot_date)
    ).withColumns(
        {
            "scd2_end_date": F.when(was_current, date_literal(OPEN_END_DATE)).otherwise(
                F.col("scd2_end_date")
            ),
            "current_flag": F.when(was_current, "Y").otherwise("N"),
        }
    )


def get_versions_as_of(
    versions_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Explode each type 2 version into one row per requested ``snapshot_date`` on which it is valid.

    This turns a lookup by validity range into an equi-join.
    """
    start = F.col("scd2_start_date")
    end = F.col("scd2_end_date")
    valid_dates = F.filter(
        date_array(snapshot_dates), lambda day: day.between(start, end)
    )
    return versions_df.withColumn("snapshot_date", F.explode(valid_dates))


def build_type3_history(
    dimension_df: DataFrame | None,
    batch_df: DataFrame,
    key: str,
    fixed: Sequence[str],
    tracked: Mapping[str, str],
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each member's type 3 state after each batch row, plus its existing state (null ``snapshot_date``).

    ``tracked`` maps current to prior columns. A ``record_hash`` change shifts all of them at once; an unchanged
    hash preserves them regardless of the incoming values. ``fixed`` columns keep the member's first value.
    ``repartition_fn`` can partition existing and batch rows by ``key`` more cheaply than a plain shuffle.
    """
    window = _history_window(key)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_existing = F.col("snapshot_date").isNull()
    null_priors = {
        prior: F.lit(None).cast(batch_df.schema[name].dataType)
        for name, prior in tracked.items()
    }
    existing_priors = F.struct(
        *(F.col(prior).alias(name) for name, prior in tracked.items())
    )

    last_applied = F.last(
        F.when(is_existing | F.col("change").isNotNull(), F.struct(*tracked)),
        ignorenulls=True,
    )
    prior_values = F.when(is_existing, existing_priors).when(
        F.col("change") == UPDATED, F.col("_before")
    )
    return (
        _build_change_timeline(
            dimension_df,
            batch_df.withColumns(null_priors),
            key,
            F.col("record_hash"),
            fixed,
            repartition_fn,
        )
        .withColumns(
            {
                "_current": last_applied.over(running_window),
                "_before": last_applied.over(preceding_window),
            }
        )
        .withColumn(
            "_prior", F.last(prior_values, ignorenulls=True).over(running_window)
        )
        .withColumns(
            {name: F.col(f"_current.{name}") for name in tracked}
            | {prior: F.col(f"_prior.{name}") for name, prior in tracked.items()}
        )
        .drop("_current", "_before", "_prior")
    )


def with_latest_values(
    states_df: DataFrame,
    key: str,
    sources: Mapping[str, str],
    priors: Mapping[str, str],
) -> DataFrame:
    """Set each column in ``sources`` to its source value in the member's latest ``delivered`` row, even if null.

    ``priors`` maps some of these columns to a column holding the value before the last actual change, regardless
    of the record hash. The existing row (null ``snapshot_date``) supplies the initial values for all of them.
    This takes two passes over a member's rows for any number of columns.
    """
    window = _history_window(key)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_existing = F.col("snapshot_date").isNull()

    def wrap_in_struct(name: str) -> Column:
        # A null inside a struct compares like any other value and is not skipped by ignorenulls.
        return F.struct(
            (F.col(name) if name in states_df.columns else F.lit(None)).alias("value")
        )

    def get_latest_value(name: str, frame: WindowSpec) -> Column:
        value = F.when(is_existing, wrap_in_struct(name)).when(
            F.col("delivered"), wrap_in_struct(sources[name])
        )
        return F.last(value, ignorenulls=True).over(frame)

    def get_prior_value(name: str) -> Column:
        previous = F.col(f"_before_{name}")
        value = F.when(is_existing, wrap_in_struct(priors[name])).when(
            previous != F.col(f"_now_{name}"), previous
        )
        return F.last(value, ignorenulls=True).over(running_window)["value"]

    helper_cols = {
        f"_now_{name}": get_latest_value(name, running_window) for name in sources
    }
    helper_cols |= {
        f"_before_{name}": get_latest_value(name, preceding_window) for name in priors
    }
    output_cols = {name: F.col(f"_now_{name}.value") for name in sources}
    output_cols |= {prior: get_prior_value(name) for name, prior in priors.items()}
    return (
        states_df.withColumns(helper_cols).withColumns(output_cols).drop(*helper_cols)
    )


def build_type1_history(
    dimension_df: DataFrame | None,
    batch_df: DataFrame,
    key: str,
    fixed: Sequence[str],
    overwritten: Sequence[str],
) -> DataFrame:
    """Return each member's type 1 state after each batch row, plus its existing state (null ``snapshot_date``).

    ``overwritten`` columns take the incoming values, including nulls, and ``times_updated`` counts how
    often they actually changed. ``fixed`` columns keep the member's first value.
    """
    batch_df = batch_df.withColumn("times_updated", F.lit(0).cast("bigint"))
    update_count = F.col("times_updated") + F.when(
        F.col("change") == UPDATED, 1
    ).otherwise(0)
    states_df = _build_change_timeline(
        dimension_df, batch_df, key, F.struct(*overwritten), fixed
    )
    return states_df.withColumn(
        "times_updated", F.sum(update_count).over(_history_window(key))
    )


def get_latest_states(states_df: DataFrame) -> DataFrame:
    """Return each member's latest state, giving the dimension after the whole batch is applied."""
    return states_df.filter("next_date IS NULL").drop(
        "snapshot_date", "next_date", "change"
    )


def forward_fill_snapshots(
    states_df: DataFrame,
    snapshot_dates: Sequence[date],
    per_snapshot_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the full dimension as of each of ``snapshot_dates``, which must include all dates in the batch.

    A member missing from a snapshot is forward-filled, with null in ``change`` and in
    ``per_snapshot_cols``, which describe an incoming row rather than the member.
    """
    start_pos = F.coalesce(
        date_position(F.col("snapshot_date"), snapshot_dates), F.lit(1)
    )
    end_pos = F.coalesce(
        date_position(F.col("next_date"), snapshot_dates),
        F.lit(len(snapshot_dates) + 1),
    )
    is_in_snapshot = F.col("_day") == F.col("snapshot_date")
    return (
        states_df.withColumn(
            "_day",
            F.explode(
                F.slice(date_array(snapshot_dates), start_pos, end_pos - start_pos)
            ),
        )
        .withColumns(
            {
                name: F.when(is_in_snapshot, F.col(name))
                for name in ("change", *per_snapshot_cols)
            }
        )
        .drop("snapshot_date", "next_date")
        .withColumnRenamed("_day", "snapshot_date")
    )


def _history_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy(F.asc_nulls_first("snapshot_date"))


def _build_change_timeline(
    existing_df: DataFrame | None,
    batch_df: DataFrame,
    key: str,
    fingerprint: Column,
    fixed: Sequence[str] = (),
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Union existing and batch rows, adding ``next_date``, the date of the key's next row.

    ``change`` is set where a batch row changes the fingerprint.
    """
    combined_df = (
        batch_df
        if existing_df is None
        else batch_df.unionByName(existing_df, allowMissingColumns=True)
    )
    combined_df = repartition_fn(combined_df) if repartition_fn else combined_df
    window = _history_window(key)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous_fingerprint = F.lag(fingerprint).over(window)
    change = (
        F.when(F.col("snapshot_date").isNull(), None)
        .when(previous_fingerprint.isNull(), INSERTED)
        .when(previous_fingerprint != fingerprint, UPDATED)
    )
    first_values = {name: F.first(name).over(running_window) for name in fixed}
    return combined_df.withColumns(
        {
            "change": change,
            "next_date": F.lead("snapshot_date").over(window),
            **first_values,
        }
    )
