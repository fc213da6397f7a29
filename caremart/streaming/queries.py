"""Queries that replay each stream from a folder of input tables into a temporary warehouse.

A replay stops the stream after every wave and resumes it from its checkpoint. The result is read
back from storage.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caremart.plans.counties import VERSION_COLUMNS, WIDE_COLUMNS
from caremart.plans.hospitals import TRACKED_COLUMNS, HospitalRules
from caremart.schemas import HOSPITAL_COLUMNS, LINEAGE_SCHEMA
from caremart.session import run_concurrently
from caremart.sources.feed_folder import read_archive
from caremart.sources.inputs import Lookups, read_input
from caremart.streaming.loads import (
    COUNTY_RECORD_KEY,
    FIRST_LANDED_COLUMNS,
    StreamingLoads,
)
from caremart.streaming.monitors import Monitors
from caremart.streaming.replay import Replay
from caremart.warehouse.layout import Warehouse
from caremart.warehouse.staging import read_hospital_validation_results
from caremart.warehouse.stored_star import StoredStar

_EVENT_TIME_COLUMN = "insert_timestamp"


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each arriving CSV file exactly once and count the records per dataset, delivery and state."""
    archive = read_archive(spark, data_dir)
    loads = _create_streaming_loads(spark, data_dir)
    replay = Replay(spark, "received_at", archive)
    feed_folder = replay.folder_of(archive)
    replay.run(lambda: loads.ingest_files(feed_folder))
    hospitals, counties = (
        landing_table.read().select(
            F.lit(dataset).alias("dataset"), "state_code", *LINEAGE_SCHEMA
        )
        for dataset, landing_table in (
            ("hospital", loads.hospital_dock),
            ("county", loads.warehouse.county_dock),
        )
    )
    return (
        hospitals.union(counties)
        .groupBy("dataset", "snapshot_date", "state_code")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.max(_EVENT_TIME_COLUMN).alias("last_received"),
        )
    )


def stream_scrub_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate hospital rows as they arrive, and return each with the table it was routed to."""
    loads = _replay_history(
        data_dir,
        read_input(spark, data_dir, "hospital_feed"),
        StreamingLoads.scrub_hospitals,
    )
    sink = F.when(F.col("reason").isNull(), "staging").otherwise("infirmary")
    return read_hospital_validation_results(loads.warehouse).select(
        sink.alias("sink"), "*"
    )


def stream_county_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally pivot county attributes into wide rows and report when each row became complete."""
    loads = _replay_history(
        data_dir, _read_county_records(spark, data_dir), StreamingLoads.pivot_counties
    )
    landing_times = [F.col(name) for name in FIRST_LANDED_COLUMNS.values()]
    is_complete = reduce(and_, (time.isNotNull() for time in landing_times))
    return loads.assembled_counties.read().select(
        *WIDE_COLUMNS,
        F.col("dock_rows").alias("rows_seen"),
        F.when(is_complete, F.greatest(*landing_times)).alias("completed_at"),
    )


def stream_county_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 county dimension, repairing history when rows of earlier deliveries arrive late."""
    loads = _replay_history(
        data_dir, _read_county_records(spark, data_dir), StreamingLoads.merge_counties
    )
    return loads.warehouse.county_dim.read().select(*VERSION_COLUMNS)


def stream_hospital_scd3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain current and prior hospital values (SCD Type 3), handling corrections and late rows."""
    loads = _replay_history(
        data_dir, _read_hospital_feed(spark, data_dir), StreamingLoads.merge_hospitals
    )
    descriptive_columns = ("facility_id", "hospital_name", "state_code", "county_name")
    return loads.warehouse.hospital_dim.read().select(
        *descriptive_columns, *TRACKED_COLUMNS, *TRACKED_COLUMNS.values(), "record_hash"
    )


def stream_warehouse_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dimensions and both fact tables from both feeds, and return the union of the fact tables."""
    hospital_feed = _read_hospital_feed(spark, data_dir)
    county_feed = _read_county_records(spark, data_dir)
    loads = _create_streaming_loads(spark, data_dir)
    _replay_both_feeds(hospital_feed, county_feed, loads.keep_warehouse)
    star = StoredStar(loads.warehouse)
    hospitals = star.hospital_fact().select(
        F.lit("hospital_access_fact").alias("fact_table"), "*"
    )
    states = star.state_fact.drop("population").withColumn(
        "fact_table", F.lit("state_ownership_fact")
    )
    return hospitals.unionByName(states, allowMissingColumns=True)


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent county records while keeping corrections."""
    loads = _replay_history(
        data_dir,
        _read_county_records(spark, data_dir),
        StreamingLoads.drop_resent_figures,
    )
    return loads.distinct_figures.read()


def stream_reject_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the reject rate of hospital rows per state over seven-day sliding windows, and flag alerts."""
    validated_columns = (
        "zip_code",
        "emergency_services",
        "birthing_friendly_designation",
    )
    hospital_feed = read_input(spark, data_dir, "hospital_feed").select(
        _EVENT_TIME_COLUMN, "state_code", *validated_columns
    )
    monitors = Monitors(Warehouse.temporary(spark))
    rules = HospitalRules.from_lookups(Lookups(spark, data_dir))
    replay = Replay(spark, _EVENT_TIME_COLUMN, hospital_feed)
    stream = replay.stream_of(hospital_feed)
    replay.run(lambda: monitors.watch_reject_rates(stream, rules))
    return monitors.reject_rates.read()


def stream_hospital_income_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the hospital stream to the county income stream on county and delivery."""
    join_columns = ("snapshot_date", "state_code", "county_parish")
    hospital_feed = read_input(spark, data_dir, "hospital_feed").select(
        _EVENT_TIME_COLUMN, "facility_id", *join_columns
    )
    monitors = Monitors(Warehouse.temporary(spark))
    _replay_both_feeds(
        hospital_feed, _read_county_records(spark, data_dir), monitors.pair_incomes
    )
    return monitors.income_pairs.read()


def _read_hospital_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "hospital_feed").select(
        "snapshot_date", _EVENT_TIME_COLUMN, *HOSPITAL_COLUMNS
    )


def _read_county_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "county_dock").select(
        *COUNTY_RECORD_KEY, _EVENT_TIME_COLUMN
    )


def _create_streaming_loads(spark: SparkSession, data_dir: str) -> StreamingLoads:
    return StreamingLoads(Warehouse.temporary(spark), Lookups(spark, data_dir))


def _replay_history(
    data_dir: str,
    history: DataFrame,
    build_writer: Callable[[StreamingLoads, DataFrame], DataStreamWriter],
) -> StreamingLoads:
    loads = _create_streaming_loads(history.sparkSession, data_dir)
    replay = Replay(history.sparkSession, _EVENT_TIME_COLUMN, history)
    stream = replay.stream_of(history)
    replay.run(lambda: build_writer(loads, stream))
    return loads


def _replay_both_feeds(
    hospital_feed: DataFrame,
    county_feed: DataFrame,
    build_writer: Callable[[DataFrame, DataFrame], DataStreamWriter],
) -> None:
    replay = Replay(
        hospital_feed.sparkSession, _EVENT_TIME_COLUMN, hospital_feed, county_feed
    )
    streams = run_concurrently(
        hospital_feed.sparkSession,
        lambda: replay.stream_of(hospital_feed),
        lambda: replay.stream_of(county_feed),
    )
    replay.run(lambda: build_writer(*streams))
