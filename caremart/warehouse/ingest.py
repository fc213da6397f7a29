"""Ingest CSV files from a feed folder into hospital staging and the county landing table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.session import cached, run_concurrently
from caremart.sources.csv_files import (
    COUNTY_CSV,
    HOSPITAL_CSV,
    CsvFormat,
    HeaderMap,
    file_outcomes,
    extract_records,
    parse_files,
)
from caremart.sources.feed_folder import read_feed_folder
from caremart.sources.locations import Location
from caremart.sources.scratch import materialize_counted
from caremart.sources.table import CommitMetadata
from caremart.warehouse.audit import Load
from caremart.warehouse.layout import Warehouse


def load_files(load: Load, feed_folder: str, header_map: HeaderMap) -> None:
    """Load the files of one delivery and record each in the audit log.

    Hospital staging is overwritten with this delivery. The county landing table is append-only; a rerun
    skips files that were already ingested. A failed file does not block the others.
    """
    warehouse, (snapshot_date,) = load.warehouse, load.deliveries
    staging = warehouse.hospital_staging
    landing = warehouse.county_dock
    with load.step("load_files", staging, "I"):
        if not Location(load.spark, f"{feed_folder}/{snapshot_date}").exists():
            raise FileNotFoundError(f"{feed_folder} has no delivery of {snapshot_date}")
        hospital_files = read_feed_folder(
            load.spark, feed_folder, HOSPITAL_CSV.dataset, snapshot_date
        )
        county_files = read_feed_folder(
            load.spark, feed_folder, COUNTY_CSV.dataset, snapshot_date
        )
        if snapshot_date.isoformat() in landing.partitions():
            file_versions = (
                landing.read([snapshot_date])
                .select("source_file", "insert_timestamp")
                .distinct()
            )
            ingested_files = file_versions.toDF("file_name", "received_at")
            county_files = county_files.join(
                ingested_files, ingested_files.columns, "left_anti"
            )
        with (
            cached(parse_files(hospital_files, HOSPITAL_CSV, header_map)) as hospitals,
            cached(parse_files(county_files, COUNTY_CSV, header_map)) as counties,
        ):
            run_concurrently(
                load.spark,
                lambda: staging.replace(build_landing_rows(hospitals, HOSPITAL_CSV)),
                lambda: landing.append(build_landing_rows(counties, COUNTY_CSV)),
            )
            log_files(load, [hospitals, counties])


def filter_latest_file_versions(landing_df: DataFrame) -> DataFrame:
    """Filter one delivery's landing rows to the most recently received version of each source file."""
    version_key = ["source_file", "insert_timestamp"]
    latest_timestamp = F.max("insert_timestamp").over(Window.partitionBy("source_file"))
    file_versions = (
        landing_df.select(version_key).distinct().withColumn("newest", latest_timestamp)
    )
    superseded, superseded_count = materialize_counted(
        file_versions.filter("insert_timestamp < newest")
    )
    return (
        landing_df.join(superseded, version_key, "left_anti")
        if superseded_count
        else landing_df
    )


def build_landing_rows(parsed_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Extract records from parsed files, add lineage columns and flag them as unprocessed."""
    return extract_records(parsed_df, csv_format).selectExpr(
        *csv_format.columns,
        "snapshot_date",
        "file_name AS source_file",
        "received_at AS insert_timestamp",
        "0 AS processed_flag",
        "CAST(NULL AS TIMESTAMP_NTZ) AS processed_date",
    )


def log_files(
    load: Load,
    parsed_dfs: Sequence[DataFrame],
    commit_metadata: CommitMetadata | None = None,
) -> None:
    """Append one audit log event per file, with its record count or error message."""
    outcomes = reduce(DataFrame.union, map(file_outcomes, parsed_dfs))
    load.log_all(
        _build_file_events(outcomes, load.warehouse, load.clock), commit_metadata
    )


def _build_file_events(
    outcomes: DataFrame, warehouse: Warehouse, log_timestamp: Column
) -> DataFrame:
    is_loaded = F.col("error").isNull()
    target_table = F.when(
        F.col("dataset") == HOSPITAL_CSV.dataset, warehouse.hospital_staging.name
    )
    return outcomes.select(
        "snapshot_date",
        F.format_string("insert %s into %s", "file_name", "dataset").alias(
            "process_name"
        ),
        target_table.otherwise(warehouse.county_dock.name).alias("target_table"),
        F.when(is_loaded, "I").otherwise("E").alias("action_type"),
        F.col("record_count").alias("rows_processed"),
        F.when(is_loaded, "success").otherwise("error").alias("status"),
        F.coalesce("error", F.lit("records loaded")).alias("message"),
        F.col("file_name").alias("source_file"),
        log_timestamp.alias("log_tms"),
    )
