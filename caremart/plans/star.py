"""The star schema interface used by reports, and an implementation derived directly from the raw feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from caremart.operators.scd import forward_fill_snapshots, get_latest_states
from caremart.plans.counties import clean_counties, merge_counties, state_history
from caremart.plans.facts import hospital_access, build_state_fact
from caremart.plans.hospitals import (
    HospitalRules,
    clean_hospitals,
    hospital_history,
    deduplicate_per_delivery,
)
from caremart.session import run_concurrently
from caremart.sources.inputs import (
    Lookups,
    get_snapshot_dates,
    filter_by_snapshot_dates,
    read_input,
)
from caremart.sources.scratch import materialize, materialize_counted


class StarSchema(Protocol):
    """Dimension and fact tables keyed by natural keys, whether stored or derived on the fly."""

    deliveries: list[date]
    county_versions: DataFrame
    hospitals: DataFrame
    states: DataFrame
    regions: DataFrame
    delivered_hospitals: DataFrame
    state_fact: DataFrame

    def hospital_fact(self, *county_columns: str) -> DataFrame:
        """Return the hospital fact table with the given columns from each row's county version."""

    def latest_hospital_fact(self) -> DataFrame:
        """Return the latest non-empty snapshot of the hospital fact table."""


class FeedStarSchema:
    """A ``StarSchema`` over all deliveries in an input directory, for analysis without a stored warehouse.

    Every table is a lazy plan, so a report reads only the columns it needs. ``sift`` is passed to
    ``deduplicate_per_delivery``; it suits workloads that read ``delivered_hospitals`` only once.
    """

    def __init__(self, spark: SparkSession, data_dir: str, sift: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.sift = sift
        self.lookups = Lookups(spark, data_dir)

    def computing_once(
        self, *tables: str, without: Sequence[str] = ()
    ) -> FeedStarSchema:
        """Materialize the named tables for repeated reads, dropping the columns in ``without``."""
        dfs = [getattr(self, table).drop(*without) for table in tables]
        materialized_dfs = run_concurrently(
            self.spark, *(partial(materialize, df) for df in dfs)
        )
        vars(self).update(zip(tables, materialized_dfs, strict=True))
        return self

    @cached_property
    def hospital_feed(self) -> DataFrame:
        """The raw hospital feed."""
        return read_input(self.spark, self.data_dir, "hospital_feed")

    @cached_property
    def county_dock(self) -> DataFrame:
        """The raw county measures feed."""
        return read_input(self.spark, self.data_dir, "county_dock")

    @cached_property
    def rules(self) -> HospitalRules:
        """The rules used to clean the hospital feed."""
        return HospitalRules.from_lookups(self.lookups)

    @cached_property
    def deliveries(self) -> list[date]:
        """The snapshot dates present in either feed."""
        return get_snapshot_dates(self.hospital_feed, self.county_dock)

    @cached_property
    def clean_counties(self) -> DataFrame:
        """Wide county rows that pass strict validation."""
        return clean_counties(self.county_dock, self.lookups.state_map)

    @cached_property
    def clean_hospitals(self) -> DataFrame:
        """Hospital rows that pass validation."""
        return clean_hospitals(self.hospital_feed, self.rules)

    @cached_property
    def delivered_hospitals(self) -> DataFrame:
        """Clean hospital rows, deduplicated by facility and delivery."""
        return deduplicate_per_delivery(self.clean_hospitals, sift=self.sift)

    @cached_property
    def county_versions(self) -> DataFrame:
        """The SCD Type 2 county dimension, including band columns."""
        return merge_counties(None, self.clean_counties).drop("change")

    @cached_property
    def hospital_history(self) -> DataFrame:
        """Each hospital's dimension row as of each delivery it appears in."""
        return hospital_history(None, self.delivered_hospitals)

    @cached_property
    def hospitals(self) -> DataFrame:
        """The SCD Type 3 hospital dimension."""
        return get_latest_states(self.hospital_history)

    @cached_property
    def state_history(self) -> DataFrame:
        """Each state's dimension row as of each delivery it appears in."""
        return state_history(
            None,
            self.clean_counties,
            self.lookups.state_map,
            self.lookups.state_population,
        )

    @cached_property
    def states(self) -> DataFrame:
        """The SCD Type 1 state dimension."""
        return get_latest_states(self.state_history)

    @cached_property
    def regions(self) -> DataFrame:
        """The census region of each state."""
        return self.lookups.state_map.select("state_code", "census_region")

    @cached_property
    def state_fact(self) -> DataFrame:
        """The state fact table, including the ``population`` used to compute its rates."""
        return build_state_fact(
            forward_fill_snapshots(
                self.hospital_history, self.deliveries, ["ownership_group"]
            ),
            forward_fill_snapshots(self.state_history, self.deliveries),
        )

    def hospital_fact(self, *county_columns: str) -> DataFrame:
        """Return the hospital fact table with the given columns from each row's county version."""
        history_df = self.hospital_history
        versions_df = self.county_versions
        return hospital_access(
            history_df, versions_df, self.deliveries, keep=county_columns
        )

    def latest_hospital_fact(self) -> DataFrame:
        """Return the latest non-empty snapshot of the hospital fact table."""
        for snapshot_date in reversed(self.deliveries):
            hospitals_df = filter_by_snapshot_dates(
                self.hospital_history, [snapshot_date]
            )
            fact_df, row_count = materialize_counted(
                hospital_access(hospitals_df, self.county_versions, [snapshot_date])
            )
            if row_count:
                return fact_df
        return self.hospital_fact()
