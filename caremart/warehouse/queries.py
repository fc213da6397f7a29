"""Standalone load jobs that run against a folder of input tables.

Each job runs its load steps against a temporary warehouse and reads the result back from storage.
Use them to dry-run new feeds or rules, or as usage examples for the steps.
"""

from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.numbers import total
from caremart.functions.scores import BAND_COLUMNS
from caremart.operators.quarantine import unpack_payload
from caremart.plans.calendar import get_year_range
from caremart.plans.counties import VERSION_COLUMNS, WIDE_COLUMNS, clean_counties
from caremart.plans.facts import HOSPITAL_MEASURES
from caremart.plans.hospitals import (
    CLASSIFICATION_COLUMNS,
    STANDARDIZED_COLUMNS,
    default_clean_hash,
)
from caremart.plans.star import FeedStarSchema
from caremart.schemas import HOSPITAL_COLUMNS, string_schema
from caremart.session import run_concurrently
from caremart.sources.csv_files import (
    COUNTY_CSV,
    HOSPITAL_CSV,
    CsvFormat,
    HeaderMap,
    extract_records,
    parse_files,
)
from caremart.sources.feed_folder import read_archive, read_feed_folder, unpack_archive
from caremart.sources.inputs import Lookups, get_snapshot_dates, read_input
from caremart.sources.scratch import materialize, scratch_scope
from caremart.warehouse import dimensions, facts, repairs, staging, violations
from caremart.warehouse.audit import Load
from caremart.warehouse.ingest import load_files, log_files
from caremart.warehouse.layout import Warehouse
from caremart.warehouse.loader import Loader, LoadStopped, Stage, refresh_warehouse
from caremart.warehouse.stored_star import StoredStar


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from CSV files one delivery at a time and return the denormalized hospital fact."""
    feed_folder, snapshot_dates = _restore_feed_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for snapshot_date in snapshot_dates:
        refresh_warehouse(
            spark, feed_folder, warehouse.root, snapshot_date, lookup_folder=data_dir
        )

    star = StoredStar(warehouse)
    state_keys = ["snapshot_date", "state_code"]
    state_totals = star.state_fact.groupBy(*state_keys).agg(
        F.sum("hospital_count").alias("state_hospital_count")
    )
    return (
        star.hospital_fact("state_code", "poverty_band", "income_band")
        .join(star.hospitals.select("facility_id", "hospital_name"), "facility_id")
        .join(state_totals, state_keys, "left")
        .select(
            "snapshot_date",
            "facility_id",
            "hospital_name",
            "fips_code",
            "poverty_band",
            "income_band",
            "hospital_type",
            *HOSPITAL_MEASURES,
            "state_hospital_count",
        )
    )


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop a backfill before its last fact load, resume it and return control totals."""
    feeds = FeedStarSchema(spark, data_dir)
    root = Warehouse.temporary(spark).root

    def is_last_fact_stage(snapshot_date: date, stage: Stage) -> bool:
        return snapshot_date == feeds.deliveries[-1] and stage is Stage.FACTS

    with suppress(LoadStopped):
        initial_loader = Loader(Warehouse(spark, root), feeds.lookups)
        initial_loader.backfill(
            feeds.hospital_feed, feeds.county_dock, stop_before=is_last_fact_stage
        )
    warehouse = Warehouse(spark, root)
    Loader(warehouse, feeds.lookups).backfill(feeds.hospital_feed, feeds.county_dock)
    return compute_control_totals(warehouse)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute a row count and a control total for each main table, for reconciling warehouses."""
    controls = {
        "county_scd2": (warehouse.county_dim, F.count_if(F.col("current_flag") == "Y")),
        "hospital_scd3": (warehouse.hospital_dim, total("overall_rating_2024")),
        "state_scd1": (
            warehouse.state_dim,
            total(F.col("population").cast("decimal(20,0)")),
        ),
        "hospital_access_fact": (warehouse.hospital_fact, total("risk_access_index")),
        "state_ownership_fact": (warehouse.state_fact, total("hospital_count")),
    }
    table_totals = (
        table.read().agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total_expr.cast("decimal(24,2)").alias("control_total"),
        )
        for name, (table, total_expr) in controls.items()
    )
    return reduce(DataFrame.union, table_totals)


def staging_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and return each file's audit log entry with its retained row count."""
    warehouse = _load_all_files(spark, data_dir)
    hospitals = warehouse.hospital_staging
    counties = warehouse.county_dock
    stored_df = (
        hospitals.read()
        .select("source_file")
        .union(counties.read().select("source_file"))
    )
    dataset = F.when(F.col("target_table") == hospitals.name, "hospital").otherwise(
        "county"
    )
    return (
        warehouse.log.read()
        .filter("source_file IS NOT NULL")
        .join(stored_df.groupBy("source_file").count(), "source_file", "left")
        .select(
            F.col("source_file").alias("file_name"),
            dataset.alias("dataset"),
            "snapshot_date",
            "process_name",
            "action_type",
            "status",
            "rows_processed",
            F.zeroifnull("count").alias("rows_kept"),
            "message",
        )
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hospital files with strict parsing. Failed files are logged with their error."""
    return _read_files(spark, data_dir, HOSPITAL_CSV)


def csv_ingest_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county files, dropping overlong records. Failed files are logged with their error."""
    return _read_files(spark, data_dir, COUNTY_CSV)


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and return every county landing row, unprocessed and with lineage columns."""
    return _load_all_files(spark, data_dir).county_dock.read()


def staging_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and return hospital staging, which retains only the last delivery."""
    return _load_all_files(spark, data_dir).hospital_staging.read()


def county_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the county landing rows into staging, with one wide row per place and snapshot date."""
    landing_df = read_input(spark, data_dir, "county_dock")
    with _create_initial_load(spark, landing_df) as load:
        staging.stage_counties(load, landing_df)
    return load.warehouse.county_staging.read().select(*WIDE_COLUMNS)


def incremental_processing(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2026, 7, 1)
) -> DataFrame:
    """Stage only the unprocessed rows from a copy of the county landing table. The second run is a no-op."""
    warehouse = Warehouse.temporary(spark)
    warehouse.county_dock.append(read_input(spark, data_dir, "county_dock"))
    for _ in range(2):
        pending_df = warehouse.county_dock.read().filter("processed_flag = 0")
        with Load(warehouse, get_snapshot_dates(pending_df), now) as load:
            staging.stage_pending_counties(load)
    return warehouse.county_staging.read().selectExpr(
        *WIDE_COLUMNS, "dock_rows AS rows_marked", "insert_timestamp AS processed_date"
    )


def scrub_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict county validation and return each wide row with its quarantine reason or record hash."""
    landing_df = read_input(spark, data_dir, "county_dock")
    with _create_initial_load(spark, landing_df) as load:
        _pivot_and_clean_counties(load, landing_df, Lookups(spark, data_dir).state_map)
    return staging.read_county_validation_results(load.warehouse)


def scrub_counties_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run lenient county validation, which allows missing measures and unknown states."""
    landing_df = read_input(spark, data_dir, "county_dock")
    with _create_initial_load(spark, landing_df) as load:
        _pivot_and_clean_counties(load, landing_df, state_map=None)
    return staging.read_county_validation_results(load.warehouse)


def scrub_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate hospitals and return each row with its quarantine reason or its flags, classifications and hash."""
    feeds = FeedStarSchema(spark, data_dir)
    with _create_initial_load(spark, feeds.hospital_feed) as load:
        staging.clean_hospital_feed(load, feeds.hospital_feed, feeds.rules)
    return staging.read_hospital_validation_results(load.warehouse)


def quarantine_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quarantined hospital and county rows as JSON, with their rejection reason, key and name."""
    feeds = FeedStarSchema(spark, data_dir)
    with _create_initial_load(spark, feeds.hospital_feed, feeds.county_dock) as load:
        run_concurrently(
            spark,
            lambda: staging.clean_hospital_feed(load, feeds.hospital_feed, feeds.rules),
            lambda: _pivot_and_clean_counties(
                load, feeds.county_dock, feeds.lookups.state_map
            ),
        )
    quarantine_tables = (
        ("hospital", load.warehouse.hospital_infirmary, "facility_id", "facility_name"),
        ("county", load.warehouse.county_infirmary, "fips_code", "county_name"),
    )
    hospitals, counties = (
        unpack_payload(
            table.read(), string_schema([key_column, name_column])
        ).selectExpr(
            f"'{dataset}' AS dataset",
            "snapshot_date",
            f"{key_column} AS record_key",
            f"{name_column} AS record_name",
            "reason",
            "row_data",
        )
        for dataset, table, key_column, name_column in quarantine_tables
    )
    return hospitals.union(counties)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate hospitals, then replay quarantined rows, truncating ZIP+4 codes and accepting yes/no variants."""
    feeds = FeedStarSchema(spark, data_dir)
    with _create_initial_load(spark, feeds.hospital_feed) as load:
        staging.clean_hospital_feed(load, feeds.hospital_feed, feeds.rules)
        replayed_df = repairs.replay_quarantined_hospitals(
            load, feeds.rules.accepting(repairs.YES_NO_VARIANTS)
        )
    return replayed_df.select(
        "snapshot_date",
        "facility_id",
        "zip_code",
        "old_reason",
        "new_reason",
        "record_hash",
    )


def county_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery into the SCD2 county dimension and return all versions."""
    clean_df = FeedStarSchema(spark, data_dir).clean_counties
    warehouse = _merge_deliveries_sequentially(clean_df, dimensions.merge_county_dim)
    return warehouse.county_dim.read().select("county_dim_id", *VERSION_COLUMNS)


def county_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poverty, income and deep-poverty bands of every stored county version."""
    feeds = FeedStarSchema(spark, data_dir)
    with _create_initial_load(spark, feeds.county_dock) as load:
        dimensions.merge_county_dim(load, feeds.clean_counties)
        dimensions.band_current_counties(load)
    return load.warehouse.county_dim.read().select(
        "fips_code", "scd2_start_date", "current_flag", *BAND_COLUMNS
    )


def late_rows_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build county history from on-time rows, restate it with late-arriving rows and return the changes."""
    landing_df = read_input(spark, data_dir, "county_dock")
    state_map = Lookups(spark, data_dir).state_map
    is_late = repairs.is_late()
    with _create_initial_load(spark, landing_df) as load:
        dimensions.merge_county_dim(
            load, clean_counties(landing_df.filter(~is_late), state_map)
        )
        return repairs.restate_counties(
            load, landing_df, landing_df.filter(is_late), state_map
        )


def hospital_scd3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery into the SCD3 hospital dimension and return its current and prior values."""
    clean_df = FeedStarSchema(spark, data_dir).clean_hospitals
    clean_df = clean_df.select(
        "snapshot_date", "insert_timestamp", *HOSPITAL_COLUMNS, *STANDARDIZED_COLUMNS
    )
    warehouse = _merge_deliveries_sequentially(
        clean_df, dimensions.merge_hospital_dim, {"record_hash": default_clean_hash()}
    )
    return warehouse.hospital_dim.read().drop(
        "first_snapshot_date", *CLASSIFICATION_COLUMNS
    )


def state_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery into the SCD1 state dimension and return the result."""
    feeds = FeedStarSchema(spark, data_dir)
    states_by_date = feeds.clean_counties.select(
        "snapshot_date", "state_code"
    ).distinct()
    warehouse = _merge_deliveries_sequentially(
        states_by_date, partial(dimensions.merge_state_dim, lookups=feeds.lookups)
    )
    return warehouse.state_dim.read().drop("first_snapshot_date")


def hospital_type_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the insert-only hospital type dimension."""
    feeds = FeedStarSchema(spark, data_dir)
    with _create_initial_load(spark, feeds.hospital_feed) as load:
        dimensions.add_hospital_types(load, feeds.clean_hospitals)
    return load.warehouse.type_dim.read()


def hospital_ownership_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the insert-only ownership group dimension."""
    feeds = FeedStarSchema(spark, data_dir)
    with _create_initial_load(spark, feeds.hospital_feed) as load:
        dimensions.add_ownership_groups(
            load, feeds.clean_hospitals, feeds.lookups.ownership_map
        )
    return load.warehouse.ownership_dim.read()


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering all years in which a feed was delivered or landed."""
    feeds = FeedStarSchema(spark, data_dir)
    with Load(Warehouse.temporary(spark), deliveries=[]) as load:
        dimensions.extend_date_dim(
            load, get_year_range(feeds.hospital_feed, feeds.county_dock)
        )
    return load.warehouse.date_dim.read()


def hospital_access_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hospital fact table for all deliveries."""
    return StoredStar(
        build_hospital_fact_warehouse(FeedStarSchema(spark, data_dir))
    ).hospital_fact()


def warehouse_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital fact row's bands with the hospital's latest type and current and prior ownership."""
    warehouse = build_hospital_fact_warehouse(FeedStarSchema(spark, data_dir))
    dates = warehouse.date_dim.read().selectExpr(
        "date_dim_id", "full_date AS snapshot_date"
    )
    fact = warehouse.hospital_fact.read().join(dates, "date_dim_id")
    hospitals = warehouse.hospital_dim.read().join(fact, "hospital_dim_id", "left")
    return hospitals.select(
        "facility_id", "snapshot_date", *BAND_COLUMNS, *CLASSIFICATION_COLUMNS
    )


def dimension_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimensions and return the recorded constraint violations with their offending values."""
    feeds = FeedStarSchema(spark, data_dir)
    with _create_initial_load(spark, feeds.hospital_feed, feeds.county_dock) as load:
        loader = Loader(load.warehouse, feeds.lookups)
        loader.stage(load, feeds.hospital_feed, feeds.county_dock)
        loader.merge_dimensions(load)
    return violations.read_recorded_violations(load.warehouse)


def build_full_warehouse(feeds: FeedStarSchema) -> Warehouse:
    """Build a temporary warehouse by running a full load of the landed feeds."""
    warehouse = Warehouse.temporary(feeds.spark)
    Loader(warehouse, feeds.lookups).catch_up(feeds.hospital_feed, feeds.county_dock)
    return warehouse


def build_hospital_fact_warehouse(
    feeds: FeedStarSchema, landing_df: DataFrame | None = None
) -> Warehouse:
    """Build a temporary warehouse with the hospital fact and its dimensions. ``landing_df`` overrides the county feed."""
    spark = feeds.spark
    counties = clean_counties(
        feeds.county_dock if landing_df is None else landing_df, feeds.lookups.state_map
    )
    with _create_initial_load(spark, feeds.hospital_feed, feeds.county_dock) as load:
        hospitals = feeds.clean_hospitals
        run_concurrently(
            spark,
            lambda: dimensions.merge_hospital_dim(load, hospitals),
            lambda: dimensions.merge_county_dim(load, counties),
            lambda: dimensions.add_hospital_types(load, hospitals),
            lambda: dimensions.extend_date_dim(
                load, [day.year for day in (*load.deliveries, load.now)]
            ),
        )
    facts.snapshot_hospital_fact(load.warehouse, *load.deliveries, now=load.now)
    return load.warehouse


def state_ownership_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state fact table for all deliveries, aggregated by ownership group."""
    load = _load_state_dimensions(FeedStarSchema(spark, data_dir))
    facts.snapshot_state_fact(load.warehouse, *load.deliveries)
    return StoredStar(load.warehouse).state_fact.drop("population")


def state_ownership_fact_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state fact table for all deliveries, aggregated by raw ownership value."""
    load = _load_state_dimensions(FeedStarSchema(spark, data_dir))
    facts.load_state_raw_ownership_fact(
        load.warehouse, *(int(f"{day:%Y%m%d}") for day in load.deliveries)
    )
    return StoredStar(load.warehouse).state_wording_fact


def etl_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed feeds and return each step's outcome per delivery from the audit log."""
    audit_log = (
        build_full_warehouse(FeedStarSchema(spark, data_dir))
        .log.read()
        .filter(F.col("process_name") != violations.PROCESS)
    )
    outcomes = audit_log.filter("status <> 'started' AND snapshot_date IS NOT NULL")
    return outcomes.selectExpr(
        "snapshot_date",
        "process_name AS step",
        "action_type",
        "status",
        "rows_processed",
        "message",
    )


def _restore_feed_folder(spark: SparkSession, data_dir: str) -> tuple[str, list[date]]:
    archive = read_archive(spark, data_dir)
    return unpack_archive(archive), get_snapshot_dates(archive)


def _load_all_files(spark: SparkSession, data_dir: str) -> Warehouse:
    feed_folder, snapshot_dates = _restore_feed_folder(spark, data_dir)
    header_map = HeaderMap(Lookups(spark, data_dir).header_map)
    warehouse = Warehouse.temporary(spark)
    for snapshot_date in snapshot_dates:
        with Load(warehouse, [snapshot_date]) as load:
            load_files(load, feed_folder, header_map)
    return warehouse


def _read_files(spark: SparkSession, data_dir: str, csv_format: CsvFormat) -> DataFrame:
    feed_folder = unpack_archive(read_archive(spark, data_dir, (csv_format.dataset,)))
    header_map = HeaderMap(Lookups(spark, data_dir).header_map)
    parsed_df = materialize(
        parse_files(
            read_feed_folder(spark, feed_folder, csv_format.dataset),
            csv_format,
            header_map,
        )
    )
    with Load(Warehouse.temporary(spark), deliveries=[]) as load:
        log_files(load, [parsed_df])
    return extract_records(parsed_df, csv_format).select(
        "file_name", "snapshot_date", *csv_format.columns
    )


def _create_initial_load(spark: SparkSession, *feeds: DataFrame) -> Load:
    return Load(Warehouse.temporary(spark), get_snapshot_dates(*feeds))


def _pivot_and_clean_counties(
    load: Load, landing_df: DataFrame, state_map: DataFrame | None
) -> None:
    staging.stage_counties(load, landing_df)
    staging.clean_county_staging(load, state_map)


def _merge_deliveries_sequentially(
    clean_df: DataFrame,
    merge_fn: Callable[[Load, DataFrame], None],
    derived: Mapping[str, Column] | None = None,
) -> Warehouse:
    """Merge each delivery in a separate load, as in daily operation, while scanning the feed only once."""
    warehouse = Warehouse.temporary(clean_df.sparkSession)
    with scratch_scope():
        staged_df = materialize(clean_df, partition_by="snapshot_date", derived=derived)
        for snapshot_date in get_snapshot_dates(staged_df):
            with Load(warehouse, [snapshot_date]) as load:
                merge_fn(load, staged_df)
    return warehouse


def _load_state_dimensions(feeds: FeedStarSchema) -> Load:
    with _create_initial_load(
        feeds.spark, feeds.hospital_feed, feeds.county_dock
    ) as load:
        hospitals = feeds.clean_hospitals
        run_concurrently(
            feeds.spark,
            lambda: dimensions.merge_hospital_dim(load, hospitals),
            lambda: dimensions.merge_state_dim(
                load, feeds.clean_counties, feeds.lookups
            ),
            lambda: dimensions.add_ownership_groups(
                load, hospitals, feeds.lookups.ownership_map
            ),
            lambda: dimensions.extend_date_dim(
                load, [day.year for day in load.deliveries]
            ),
        )
    return load
