"""Streaming jobs that keep the warehouse tables up to date.

Rows may arrive months late and must not be dropped, so a watermark cannot bound Spark's state
store. State is persisted in tables partitioned by snapshot date instead. A micro-batch reads no
snapshot older than its own earliest, and rewrites only the files that contain its keys.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caremart.functions.dates import date_literal, timestamp_ntz_literal
from caremart.operators.grouping import aggregate_with_hash_prefix
from caremart.operators.joins import skew_safe_join
from caremart.operators.quarantine import get_valid_rows
from caremart.plans import counties, hospitals
from caremart.plans.hospitals import STANDARDIZED_COLUMNS, HospitalRules
from caremart.schemas import COUNTY_COLUMNS, HOSPITAL_COLUMNS, MEASURES, string_schema
from caremart.session import cached, run_concurrently
from caremart.sources.csv_files import COUNTY_CSV, HOSPITAL_CSV, HeaderMap, parse_files
from caremart.sources.feed_folder import find_empty_files, watch_feed_folder
from caremart.sources.inputs import Lookups, get_snapshot_dates
from caremart.sources.scratch import materialize, materialize_counted
from caremart.sources.table import Table
from caremart.streaming.sinks import MicroBatch, for_each_batch
from caremart.warehouse import dimensions, facts
from caremart.warehouse.audit import Load, utc_now
from caremart.warehouse.ingest import build_landing_rows, log_files
from caremart.warehouse.layout import (
    COUNTY_WIDE_SCHEMA,
    HOSPITAL_STAGING_SCHEMA,
    Warehouse,
)
from caremart.warehouse.remerge import (
    remerge_counties,
    remerge_hospitals,
    remerge_states,
)
from caremart.warehouse.staging import build_hospital_staging_rows

# Columns that record when each measure of a wide row first received a non-null value.
FIRST_LANDED_COLUMNS = {measure: f"{measure}_landed" for measure in MEASURES}
COUNTY_RECORD_KEY = ("snapshot_date", *COUNTY_COLUMNS)
_COUNTY_STREAM_COLUMNS = (*COUNTY_RECORD_KEY, "insert_timestamp")
_HOSPITAL_STREAM_COLUMNS = ("snapshot_date", "insert_timestamp", *HOSPITAL_COLUMNS)

ASSEMBLED_COUNTIES_SCHEMA = {
    **COUNTY_WIDE_SCHEMA,
    **dict.fromkeys(FIRST_LANDED_COLUMNS.values(), "timestamp_ntz"),
}
DISTINCT_COUNTY_RECORDS_SCHEMA = {
    "snapshot_date": "date",
    **string_schema(COUNTY_COLUMNS),
    "first_landed": "timestamp_ntz",
}
EMPTY_FILES_SCHEMA = {
    "snapshot_date": "date",
    **string_schema(["dataset", "file_name"]),
}
STREAMED_HOSPITALS_SCHEMA = {
    "snapshot_date": "date",
    "insert_timestamp": "timestamp_ntz",
    **string_schema(HOSPITAL_COLUMNS),
    **STANDARDIZED_COLUMNS,
}


class StreamingLoads:
    """Builds the streaming jobs for a warehouse. Each method returns a writer; set a trigger and start it.

    Checkpoints are stored in the warehouse folder, so a rebuilt stream resumes on restart. A dimension
    maintained by a stream must receive all its rows through that stream, including historical snapshots.
    """

    def __init__(self, warehouse: Warehouse, lookups: Lookups):
        self.warehouse = warehouse
        self.lookups = lookups
        self.spark = warehouse.spark

        make_table = partial(
            Table, self.spark, warehouse.root, partition_by="snapshot_date"
        )
        derived = {"record_hash": hospitals.default_clean_hash()}
        self.hospital_dock = make_table("dock.hospital", HOSPITAL_STAGING_SCHEMA)
        self.distinct_figures = make_table(
            "dock.county_distinct", DISTINCT_COUNTY_RECORDS_SCHEMA
        )
        self.assembled_counties = make_table(
            "staging.county_assembled", ASSEMBLED_COUNTIES_SCHEMA
        )
        self.streamed_hospitals = make_table(
            "staging.hospital_streamed", STREAMED_HOSPITALS_SCHEMA, derived=derived
        )
        self.logged_empty_files = make_table("etl.empty_files", EMPTY_FILES_SCHEMA)

    def ingest_files(self, feed_folder: str) -> DataStreamWriter:
        """Append the records of each incoming CSV file to its dataset's landing table, and log the file."""
        header_map = HeaderMap(self.lookups.header_map)

        def process_batch(batch: MicroBatch) -> None:
            logged = self.logged_empty_files.read()
            new_empty_files = find_empty_files(self.spark, feed_folder).join(
                logged, logged.columns, "left_anti"
            )
            files, empty_count = materialize_counted(
                batch.rows.unionByName(new_empty_files), F.col("length") == 0
            )
            parsed_hospitals, parsed_counties = (
                parse_files(
                    files.filter(F.col("dataset") == csv_spec.dataset),
                    csv_spec,
                    header_map,
                )
                for csv_spec in (HOSPITAL_CSV, COUNTY_CSV)
            )
            with cached(parsed_hospitals), cached(parsed_counties), Load(
                self.warehouse, deliveries=[]
            ) as load:
                run_concurrently(
                    self.spark,
                    lambda: batch.append(
                        self.hospital_dock,
                        build_landing_rows(parsed_hospitals, HOSPITAL_CSV),
                    ),
                    lambda: batch.append(
                        self.warehouse.county_dock,
                        build_landing_rows(parsed_counties, COUNTY_CSV),
                    ),
                )
                if batch.is_new_to(self.warehouse.log):
                    log_files(load, [parsed_hospitals, parsed_counties], batch.marks)
            if empty_count:
                batch.append(self.logged_empty_files, files.filter("length = 0"))

        return self._writer(
            watch_feed_folder(self.spark, feed_folder), "ingest_files", process_batch
        )

    def drop_resent_figures(self, county_feed: DataFrame) -> DataStreamWriter:
        """Deduplicate county records, however late a duplicate arrives. Records with different values are distinct."""

        def process_batch(batch: MicroBatch) -> None:
            incoming = batch.rows.groupBy(*COUNTY_RECORD_KEY).agg(
                F.min("insert_timestamp").alias("first_landed")
            )
            existing = self.distinct_figures.read(get_snapshot_dates(batch.rows))
            batch.append(
                self.distinct_figures,
                skew_safe_join(incoming, existing, COUNTY_RECORD_KEY, "left_anti"),
            )

        return self._writer(
            county_feed.select(*_COUNTY_STREAM_COLUMNS),
            "drop_resent_figures",
            process_batch,
        )

    def scrub_hospitals(self, feed: DataFrame) -> DataStreamWriter:
        """Validate each hospital row and route it to the clean staging table or the quarantine table."""
        rules = HospitalRules.from_lookups(self.lookups)

        def process_batch(batch: MicroBatch) -> None:
            processed_at = timestamp_ntz_literal(utc_now())
            clean_rows = build_hospital_staging_rows(batch.rows, rules, processed_at)
            rejected_rows = hospitals.build_hospital_quarantine_rows(
                batch.rows, processed_at
            )
            run_concurrently(
                self.spark,
                lambda: batch.append(self.warehouse.hospital_clean, clean_rows),
                lambda: batch.append(self.warehouse.hospital_infirmary, rejected_rows),
            )

        return self._writer(
            hospitals.validate_hospitals(feed, rules), "scrub_hospitals", process_batch
        )

    def pivot_counties(self, county_feed: DataFrame) -> DataStreamWriter:
        """Pivot county attribute rows into wide rows. ``merge_counties`` also does this, so run only one of them."""

        def process_batch(batch: MicroBatch) -> None:
            self._assemble(batch, batch.rows, get_snapshot_dates(batch.rows))

        return self._writer(
            county_feed.select(*_COUNTY_STREAM_COLUMNS), "pivot_counties", process_batch
        )

    def merge_counties(self, county_feed: DataFrame) -> DataStreamWriter:
        """Maintain the county dimension so it matches a batch load of all rows received so far.

        Each micro-batch rolls the affected counties back to its earliest snapshot and replays the merges from there.
        """

        def process_batch(batch: MicroBatch) -> None:
            if snapshot_dates := get_snapshot_dates(batch.rows):
                self._assemble(batch, batch.rows, snapshot_dates)
                with Load(self.warehouse, snapshot_dates) as load:
                    self._merge_counties(load, batch.rows)

        return self._writer(
            county_feed.select(*_COUNTY_STREAM_COLUMNS), "merge_counties", process_batch
        )

    def merge_hospitals(self, feed: DataFrame) -> DataStreamWriter:
        """Maintain the hospital dimension so it matches a batch load of all rows received so far.

        Each micro-batch replays the merges for the affected facilities from their state before its earliest snapshot.
        """
        rules = HospitalRules.from_lookups(self.lookups)

        def process_batch(batch: MicroBatch) -> None:
            if snapshot_dates := get_snapshot_dates(batch.rows):
                clean_rows = batch.append(
                    self.streamed_hospitals,
                    hospitals.clean_hospitals(batch.rows, rules),
                )
                with Load(self.warehouse, snapshot_dates) as load:
                    self._merge_hospitals(load, clean_rows)

        return self._writer(
            feed.select(*_HOSPITAL_STREAM_COLUMNS), "merge_hospitals", process_batch
        )

    def keep_warehouse(
        self, feed: DataFrame, county_feed: DataFrame
    ) -> DataStreamWriter:
        """Maintain all dimensions and both fact tables for reporting, matching a batch load of all rows so far.

        The feeds share one checkpoint because each table allows a single writer. Run this instead of
        ``merge_counties`` and ``merge_hospitals``. Snapshots unchanged by a micro-batch are not rewritten.
        """
        rules = HospitalRules.from_lookups(self.lookups)
        lookups = self.lookups

        def process_batch(batch: MicroBatch) -> None:
            if not (snapshot_dates := get_snapshot_dates(batch.rows)):
                return
            hospital_rows = batch.rows.filter("is_hospital").select(
                *_HOSPITAL_STREAM_COLUMNS
            )
            county_rows = batch.rows.filter("is_hospital IS NULL")
            clean_rows, _ = run_concurrently(
                self.spark,
                lambda: batch.append(
                    self.streamed_hospitals,
                    hospitals.clean_hospitals(hospital_rows, rules),
                ),
                lambda: self._assemble(batch, county_rows, snapshot_dates),
            )
            with Load(self.warehouse, snapshot_dates) as load:
                run_concurrently(
                    self.spark,
                    lambda: self._merge_hospitals(load, clean_rows),
                    lambda: self._merge_counties(load, county_rows),
                    lambda: remerge_states(
                        load,
                        snapshot_dates[0],
                        self._clean_counties(snapshot_dates[0]),
                        lookups,
                    ),
                    lambda: dimensions.add_hospital_types(load, clean_rows),
                    lambda: dimensions.add_ownership_groups(
                        load, clean_rows, lookups.ownership_map
                    ),
                )
                facts.restate_facts(load, snapshot_dates[0], added=snapshot_dates)

        hospital_feed = feed.select(
            *_HOSPITAL_STREAM_COLUMNS, F.lit(True).alias("is_hospital")
        )
        combined_feed = hospital_feed.unionByName(
            county_feed.select(*_COUNTY_STREAM_COLUMNS), allowMissingColumns=True
        )
        return self._writer(combined_feed, "keep_warehouse", process_batch)

    def _assemble(
        self, batch: MicroBatch, figures: DataFrame, days: list[date]
    ) -> None:
        """Pivot a micro-batch's county records and upsert the wide rows. ``days`` lists their snapshot dates."""
        first_landed_aggs = (
            F.min(
                F.when(
                    counties.get_measure_value(measure).isNotNull(),
                    F.col("insert_timestamp"),
                )
            ).alias(name)
            for measure, name in FIRST_LANDED_COLUMNS.items()
        )
        table = self.assembled_counties
        key = counties.PLACE_KEY
        existing = skew_safe_join(
            table.read(days), figures.select(*key).distinct(), key, "left_semi"
        )
        batch.upsert(
            table,
            _merge_wide_rows(
                existing.unionByName(
                    counties.pivot_counties(figures, *first_landed_aggs)
                )
            ),
            key,
            days,
        )

    def _clean_counties(self, start_date: date) -> DataFrame:
        return get_valid_rows(
            counties.validate_counties(
                _since(self.assembled_counties, start_date), self.lookups.state_map
            )
        )

    def _merge_counties(self, load: Load, figures: DataFrame) -> None:
        start_date = load.deliveries[0]
        affected_keys = materialize(figures.select("fips_code").distinct())
        remerge_counties(
            load, start_date, self._clean_counties(start_date), affected_keys
        )

    def _merge_hospitals(self, load: Load, clean_rows: DataFrame) -> None:
        """Merge late rows before new snapshots, which list every facility and would otherwise force a full rollback."""
        first_date = load.deliveries[0]
        last_date = load.deliveries[-1]
        latest_merged = max(
            self.warehouse.hospital_dim.deliveries(), default=first_date
        )
        is_late = F.col("snapshot_date") < date_literal(latest_merged)
        passes = [(clean_rows, first_date, date.max)]
        if first_date < latest_merged < last_date:
            passes = [
                (clean_rows.filter(is_late), first_date, latest_merged),
                (clean_rows.filter(~is_late), latest_merged, date.max),
            ]
        for rows, since, until in passes:
            affected_keys = materialize(rows.select("facility_id").distinct())
            remerge_hospitals(
                load,
                since,
                _since(self.streamed_hospitals, since, until),
                affected_keys,
                until=until,
            )

    def _writer(
        self,
        stream: DataFrame,
        name: str,
        process_batch: Callable[[MicroBatch], object],
    ) -> DataStreamWriter:
        return for_each_batch(
            stream, f"{self.warehouse.root}/checkpoints/{name}", process_batch
        )


def _since(table: Table, day: date, until: date = date.max) -> DataFrame:
    return table.read(
        value
        for value in table.partitions()
        if day.isoformat() <= value <= until.isoformat()
    )


def _merge_wide_rows(partial_rows: DataFrame) -> DataFrame:
    return aggregate_with_hash_prefix(
        partial_rows,
        counties.PLACE_KEY,
        F.sum("dock_rows").alias("dock_rows"),
        *(F.max(name).alias(name) for name in MEASURES),
        *(F.min(name).alias(name) for name in FIRST_LANDED_COLUMNS.values()),
    )
