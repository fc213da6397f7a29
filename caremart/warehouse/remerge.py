"""Roll a dimension back to before a given delivery and re-merge clean rows from that point.

Shared by late-arriving data, streaming and delivery withdrawal. The load's deliveries are added to the dimension's
merged deliveries, and ``withdrawn`` ones are removed. Remaining members keep their surrogate keys, and each step is
idempotent. When ``touched`` limits the merge to some natural keys, only the files containing them are rewritten.
"""

from bisect import bisect
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.dates import date_array, date_literal
from caremart.operators.grouping import diff_rows
from caremart.operators.scd import rollback_type2
from caremart.operators.sieve import filter_candidate_matches
from caremart.plans.counties import merge_counties
from caremart.sources.frames import conform_to_schema
from caremart.sources.inputs import Lookups
from caremart.sources.scratch import materialize, materialize_counted
from caremart.warehouse.audit import Load
from caremart.warehouse.dimensions import (
    build_hospital_snapshots,
    resolve_member_keys,
    build_state_snapshots,
    write_dimension_snapshots,
)
from caremart.warehouse.layout import Dimension
from caremart.warehouse.violations import ConstraintMonitor

VERSION_KEY = ("fips_code", "scd2_start_date")


def remerge_counties(
    load: Load,
    since: date,
    clean: DataFrame,
    touched: DataFrame,
    withdrawn: Sequence[date] = (),
) -> None:
    """Rebuild the SCD2 versions of the ``touched`` counties and write only those that changed.

    A rebuilt version reuses the surrogate key of the stored version with the same start date. If several match,
    for example after two changes on one day, the latest key is used.
    """
    dimension = load.warehouse.county_dim
    # Versions that ended more than one day before `since` cannot be affected.
    candidate_versions = dimension.read().filter(
        F.col("scd2_end_date") >= F.date_sub(date_literal(since), 1)
    )
    stored, clean = (
        df.join(touched, "fips_code", "left_semi") for df in (candidate_versions, clean)
    )
    stored = materialize(stored)
    rebuilt = merge_counties(
        rollback_type2(stored, since), clean, load.warehouse.thresholds
    ).drop(dimension.key)
    existing_keys = stored.groupBy(*VERSION_KEY).agg(
        F.max(dimension.key).alias(dimension.key)
    )
    rebuilt = conform_to_schema(
        rebuilt.join(existing_keys, list(VERSION_KEY), "left"), dimension.schema
    )

    monitor = ConstraintMonitor(dimension, diff_rows(stored, rebuilt), since)
    changed, new_member_count = materialize_counted(
        monitor.rows, F.col(dimension.key).isNull()
    )
    marks = dimension.marks_after(new_member_count, load.deliveries, withdrawn)
    if marks != dimension.marks_after(0, []) or not changed.isEmpty():
        stale_keys = changed.filter("surplus < 0").select(dimension.key)
        dimension.swap(
            stale_keys,
            dimension.numbered(changed.filter("surplus > 0"), new_member_count),
            marks=marks,
        )
    monitor.record(load)


def remerge_hospitals(
    load: Load,
    since: date,
    clean: DataFrame,
    touched: DataFrame | None = None,
    withdrawn: Sequence[date] = (),
    until: date = date.max,
) -> None:
    """Rebuild snapshots from ``since`` onward for all or only ``touched`` facilities, starting from the prior one.

    New deliveries after ``until`` are deferred to a later call, and ``clean`` must not contain their rows.
    """
    dimension = load.warehouse.hospital_dim
    stored = dimension.before(since)
    days = [
        day
        for day in _get_delivery_dates_since(load, dimension, since, withdrawn)
        if day <= until
    ]
    if touched is None:
        keys, _ = resolve_member_keys(dimension, clean)
        write_dimension_snapshots(
            load,
            dimension,
            build_hospital_snapshots(stored, clean, keys, days),
            days,
            withdrawn,
        )
        return

    keys, new_member_count = resolve_member_keys(
        dimension, clean.join(touched, "facility_id", "left_semi")
    )
    # Run the exact join after the merge to reuse its shuffle; joining first would shuffle full rows twice.
    stored, clean = (filter_candidate_matches(df, touched) for df in (stored, clean))
    snapshots = build_hospital_snapshots(stored, clean, keys, days).join(
        touched.distinct(), "facility_id"
    )
    merged_days = dimension.deliveries()
    for _, day_group in groupby(
        (day for day in days if day not in merged_days), partial(bisect, merged_days)
    ):
        new_days = list(day_group)
        prior = dimension.before(new_days[0])
        prior = filter_candidate_matches(
            prior, prior.select("facility_id").join(touched, "facility_id", "left_anti")
        )
        carried_forward = prior.join(touched, "facility_id", "left_anti")
        carried_forward = carried_forward.withColumn(
            "snapshot_date", F.explode(date_array(new_days))
        )
        snapshots = snapshots.unionByName(carried_forward, allowMissingColumns=True)
    monitor = ConstraintMonitor(dimension, snapshots, since)
    dimension.swap(
        touched, monitor.rows, days, dimension.marks_after(new_member_count, days)
    )
    monitor.record(load)


def remerge_states(
    load: Load,
    since: date,
    clean_counties: DataFrame,
    lookups: Lookups,
    withdrawn: Sequence[date] = (),
) -> None:
    """Rebuild the snapshots of all states from ``since`` onward, starting from the prior snapshot."""
    dimension = load.warehouse.state_dim
    days = _get_delivery_dates_since(load, dimension, since, withdrawn)
    snapshots = build_state_snapshots(
        dimension, dimension.before(since), clean_counties, lookups, days
    )
    write_dimension_snapshots(
        load, dimension, snapshots, days, withdrawn, recheck_all=True
    )


def _get_delivery_dates_since(
    load: Load, dimension: Dimension, since: date, withdrawn: Sequence[date]
) -> list[date]:
    return sorted(
        day
        for day in {*dimension.deliveries(), *load.deliveries} - {*withdrawn}
        if day >= since
    )
