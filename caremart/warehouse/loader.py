"""Orchestrate end-to-end loads from files or landed feeds into staging, dimensions and both fact tables."""

from collections.abc import Callable
from datetime import date, datetime
from enum import StrEnum
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from caremart.plans.calendar import get_year_range
from caremart.plans.hospitals import HospitalRules
from caremart.session import run_concurrently
from caremart.sources.csv_files import HeaderMap
from caremart.sources.inputs import (
    Lookups,
    get_snapshot_dates,
    filter_by_snapshot_dates,
)
from caremart.warehouse import dimensions, facts, staging
from caremart.warehouse.audit import Load, utc_now
from caremart.warehouse.ingest import load_files, filter_latest_file_versions
from caremart.warehouse.layout import Warehouse


class Stage(StrEnum):
    """Load stages in execution order. Completed stages are recorded in the progress table."""

    STAGING = "staging"
    DIMENSIONS = "dimensions"
    FACTS = "facts"


class LoadStopped(RuntimeError):
    """Raised when a backfill is stopped on request. Rerun the backfill to resume it."""


def refresh_warehouse(
    spark: SparkSession,
    feed_folder: str,
    warehouse_folder: str,
    snapshot_date: date,
    lookup_folder: str,
) -> None:
    """Load one delivery of CSV files into a warehouse folder using the default rules."""
    loader = Loader(Warehouse(spark, warehouse_folder), Lookups(spark, lookup_folder))
    loader.refresh(feed_folder, snapshot_date)


class Loader:
    """Loads deliveries into a warehouse.

    Table writes are atomic and steps are idempotent, so any failed call is safe to retry.
    ``lenient`` enables lenient county validation; ``now`` overrides the current time.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        lookups: Lookups,
        lenient: bool = False,
        now: datetime | None = None,
    ):
        self.warehouse = warehouse
        self.lookups = lookups
        self.rules = HospitalRules.from_lookups(lookups)
        self.lenient = lenient
        self.now = now

    def refresh(self, feed_folder: str, snapshot_date: date) -> None:
        """Load a new delivery from its CSV files, or reload the latest one."""
        warehouse = self.warehouse
        snapshot_dates = [snapshot_date]
        with (
            Load(warehouse, snapshot_dates, self.now) as load,
            load.step("refresh", warehouse.progress, "I"),
        ):
            if not warehouse.hospital_dim.due(snapshot_dates):
                raise ValueError(
                    f"{snapshot_date} has been loaded and is no longer the latest delivery"
                )
            load_files(load, feed_folder, HeaderMap(self.lookups.header_map))
            self.stage(
                load,
                warehouse.hospital_staging.read(),
                filter_latest_file_versions(warehouse.county_dock.read(snapshot_dates)),
            )
            run_concurrently(
                load.spark,
                lambda: self.merge_dimensions(load),
                lambda: staging.mark_dock_processed(load),
            )
            facts.load_both_facts(load)
            self._note_finished(load, *Stage)

    def backfill(
        self,
        hospital_feed: DataFrame,
        county_dock: DataFrame,
        stop_before: Callable[[date, Stage], bool] | None = None,
    ) -> None:
        """Load landed feeds one delivery at a time, skipping stages already recorded as complete.

        All deliveries are staged in one pass over the feeds. ``stop_before`` is checked before each
        subsequent stage, so a backfill can be limited to a maintenance window.
        """
        completed_stages = self.finished_stages()
        snapshot_dates = get_snapshot_dates(hospital_feed, county_dock)
        if unstaged_dates := [
            day
            for day in snapshot_dates
            if (day, Stage.STAGING) not in completed_stages
        ]:
            with Load(self.warehouse, unstaged_dates, self.now) as load:
                self.stage(load, hospital_feed, county_dock)
                self._note_finished(load, Stage.STAGING)
        stage_handlers = {
            Stage.DIMENSIONS: self.merge_dimensions,
            Stage.FACTS: facts.load_both_facts,
        }
        for snapshot_date, stage in product(snapshot_dates, stage_handlers):
            if (snapshot_date, stage) in completed_stages:
                continue
            with (
                Load(self.warehouse, [snapshot_date], self.now) as load,
                load.step(f"backfill_{stage}", self.warehouse.progress, "I"),
            ):
                if stop_before and stop_before(snapshot_date, stage):
                    raise LoadStopped(f"stopped before the {stage} of {snapshot_date}")
                stage_handlers[stage](load)
                self._note_finished(load, stage)

    def catch_up(self, hospital_feed: DataFrame, county_dock: DataFrame) -> None:
        """Load all pending deliveries in one batch, giving the same result as ``backfill`` with fewer writes."""
        completed_stages = self.finished_stages()
        snapshot_dates = get_snapshot_dates(hospital_feed, county_dock)
        if pending_dates := [
            day for day in snapshot_dates if (day, Stage.FACTS) not in completed_stages
        ]:
            with Load(self.warehouse, pending_dates, self.now) as load:
                self.stage(load, hospital_feed, county_dock)
                self.merge_dimensions(load)
                facts.load_both_facts(load)
                self._note_finished(load, *Stage)

    def finished_stages(self) -> set[tuple[date, Stage]]:
        """Return the completed ``(snapshot_date, stage)`` pairs from the progress table."""
        return {
            (row.snapshot_date, Stage(row.stage))
            for row in self.warehouse.progress.read().collect()
        }

    def stage(
        self, load: Load, hospital_feed: DataFrame, county_dock: DataFrame
    ) -> None:
        """Validate the feed rows for the load's deliveries and route them to clean staging or quarantine."""
        hospitals, counties = (
            filter_by_snapshot_dates(feed, load.deliveries)
            for feed in (hospital_feed, county_dock)
        )

        def stage_counties() -> None:
            staging.stage_counties(load, counties)
            staging.clean_county_staging(
                load, None if self.lenient else self.lookups.state_map
            )

        def extend_date_dim() -> None:
            load_years = [day.year for day in (*load.deliveries, load.now)]
            dimensions.extend_date_dim(
                load, [*load_years, *get_year_range(hospitals, counties)]
            )

        run_concurrently(
            load.spark,
            lambda: staging.clean_hospital_feed(load, hospitals, self.rules),
            stage_counties,
            extend_date_dim,
        )

    def merge_dimensions(self, load: Load) -> None:
        """Merge the load's deliveries from clean staging into all dimensions."""
        hospitals = self.warehouse.hospital_clean.read(load.deliveries)
        counties = self.warehouse.county_clean.read(load.deliveries)
        run_concurrently(
            load.spark,
            lambda: dimensions.merge_hospital_dim(load, hospitals),
            lambda: dimensions.merge_county_dim(load, counties),
            lambda: dimensions.merge_state_dim(load, counties, self.lookups),
            lambda: dimensions.add_hospital_types(load, hospitals),
            lambda: dimensions.add_ownership_groups(
                load, hospitals, self.lookups.ownership_map
            ),
        )

    def _note_finished(self, load: Load, *stages: Stage) -> None:
        rows = [
            (day, stage.value, utc_now()) for day in load.deliveries for stage in stages
        ]
        self.warehouse.progress.append_few(rows)
