"""Load steps that populate clean staging and the two quarantine tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions.text import ZIP_REASONS
from caremart.operators.quarantine import (
    get_valid_rows,
    build_quarantine_rows,
    unpack_payload,
)
from caremart.plans.counties import (
    WIDE_COLUMNS,
    validate_counties,
    validate_counties_lenient,
    pivot_counties,
)
from caremart.plans.hospitals import (
    BIRTHING_UNMAPPED,
    EMERGENCY_UNMAPPED,
    STANDARDIZED_COLUMNS,
    HospitalRules,
    build_hospital_quarantine_rows,
    validate_hospitals,
    standardize_hospitals,
)
from caremart.schemas import string_schema
from caremart.session import run_concurrently
from caremart.sources.table import Table
from caremart.warehouse.audit import Load, GroupedRowCounts
from caremart.warehouse.layout import COUNTY_WIDE_SCHEMA, Warehouse


def stage_counties(load: Load, landing_df: DataFrame) -> None:
    """Pivot the landing rows of the load's deliveries into county staging, overwriting those deliveries."""
    staging = load.warehouse.county_staging
    with load.step("county_pivot", staging, "scrub") as step:
        staging.replace(
            pivot_counties(landing_df).withColumn("insert_timestamp", load.clock),
            load.deliveries,
        )
        step.log("scrub", "success", load.tally(staging).of(), "wide rows made")


def stage_pending_counties(load: Load) -> None:
    """Pivot only the unprocessed landing rows, append them to staging, then mark them as processed.

    Staging records the landing table version and deliveries it consumed, so retrying a run that failed between
    the two writes does not append duplicates.
    """
    staging = load.warehouse.county_staging
    landing = load.warehouse.county_dock
    with load.step("county_pivot", staging, "scrub") as step:
        if not load.deliveries:
            return
        checkpoint = [landing.version(), *map(str, load.deliveries)]
        if staging.mark("pivoted") != checkpoint:
            pending = landing.read(load.deliveries).filter("processed_flag = 0")
            wide_df = pivot_counties(pending).withColumn("insert_timestamp", load.clock)
            appended = staging.append(wide_df, {"pivoted": checkpoint})
            step.log(
                "scrub",
                "success",
                GroupedRowCounts(appended, load.deliveries).of(),
                "wide rows made",
            )
        mark_dock_processed(load)


def mark_dock_processed(load: Load) -> None:
    """Set the processed flag and date on pending landing rows in the load's deliveries; others are unchanged."""
    landing = load.warehouse.county_dock
    is_pending = F.col("processed_flag") == 0
    updates = {
        name: F.when(is_pending, value).otherwise(F.col(name))
        for name, value in _build_processed_columns(load.clock).items()
    }
    landing.replace(landing.read(load.deliveries).withColumns(updates), load.deliveries)


def clean_county_staging(load: Load, state_map: DataFrame | None) -> None:
    """Split county staging into clean and quarantined rows. Uses lenient validation if ``state_map`` is None."""
    warehouse = load.warehouse
    with load.step("scrub_counties", warehouse.county_clean, "scrub") as step:
        wide_df = warehouse.county_staging.read(load.deliveries)
        validated = (
            validate_counties_lenient(wide_df)
            if state_map is None
            else validate_counties(wide_df, state_map)
        )
        outputs = {
            warehouse.county_clean: get_valid_rows(validated).withColumns(
                _build_processed_columns(load.clock)
            ),
            warehouse.county_infirmary: build_quarantine_rows(
                validated, wide_df.columns, load.clock
            ),
        }
        valid_counts, rejected_counts = _write_and_reconcile(load, wide_df, outputs)
        step.log(
            "scrub", "warning", rejected_counts.of(), "rows quarantined", skip_zero=True
        )
        step.log("scrub", "success", valid_counts.of(), "clean rows")


def clean_hospital_feed(load: Load, feed: DataFrame, rules: HospitalRules) -> None:
    """Split the hospital feed for the load's deliveries into clean and quarantined rows.

    Validation needs no shuffle, so scanning the feed once per output is cheaper than caching it.
    """
    warehouse = load.warehouse
    with load.step("scrub_hospitals", warehouse.hospital_clean, "scrub") as step:
        validated = validate_hospitals(feed, rules)
        outputs = {
            warehouse.hospital_clean: build_hospital_staging_rows(
                validated, rules, load.clock
            ),
            warehouse.hospital_infirmary: build_hospital_quarantine_rows(
                validated, load.clock
            ),
        }
        valid_counts, rejected_counts = _write_and_reconcile(load, feed, outputs)
        reasons_by_rule = {
            "ZIP code": ZIP_REASONS,
            "emergency": [EMERGENCY_UNMAPPED],
            "birthing": [BIRTHING_UNMAPPED],
        }
        for rule_name, reasons in reasons_by_rule.items():
            message = f"rows quarantined by the {rule_name} rule"
            step.log(
                "scrub",
                "warning",
                rejected_counts.of(*reasons),
                message,
                skip_zero=True,
            )
        step.log("scrub", "success", valid_counts.of(), "clean rows")


def build_hospital_staging_rows(
    validated: DataFrame, rules: HospitalRules, processed_at: Column
) -> DataFrame:
    """Convert valid rows to the clean staging schema. ``infirmary_id`` is null here; only recovered rows get one."""
    null_quarantine_id = {"infirmary_id": F.lit(None).cast("string")}
    return standardize_hospitals(validated, rules).withColumns(
        _build_processed_columns(processed_at) | null_quarantine_id
    )


def read_county_validation_results(warehouse: Warehouse) -> DataFrame:
    """Return all county rows from clean staging and quarantine, with their record hash or rejection reason."""
    clean = warehouse.county_clean.read().select(*WIDE_COLUMNS, "record_hash")
    rejected = unpack_payload(
        warehouse.county_infirmary.read(), COUNTY_WIDE_SCHEMA
    ).select(*WIDE_COLUMNS, "reason")
    return rejected.unionByName(clean, allowMissingColumns=True)


def read_hospital_validation_results(warehouse: Warehouse) -> DataFrame:
    """Return all hospital rows from clean staging and quarantine, with standardized values or a rejection reason."""
    common_schema = string_schema(["facility_id", "zip_code"])
    clean = warehouse.hospital_clean.read().select(
        "snapshot_date", *common_schema, *STANDARDIZED_COLUMNS
    )
    rejected = unpack_payload(warehouse.hospital_infirmary.read(), common_schema)
    return rejected.select("snapshot_date", *common_schema, "reason").unionByName(
        clean, allowMissingColumns=True
    )


def _build_processed_columns(processed_at: Column) -> dict[str, Column]:
    return {"processed_flag": F.lit(1), "processed_date": processed_at}


def _write_and_reconcile(
    load: Load, source_df: DataFrame, outputs: dict[Table, DataFrame]
) -> list[GroupedRowCounts]:
    """Write the clean and rejected outputs, and verify that their row counts add up to the source row count."""

    def write(table: Table) -> GroupedRowCounts:
        table.replace(outputs[table], load.deliveries)
        return load.tally(table, "reason" if "reason" in table.schema else None)

    *output_counts, source_counts = run_concurrently(
        load.spark,
        *(partial(write, table) for table in outputs),
        lambda: GroupedRowCounts(source_df, load.deliveries),
    )
    rows_read = source_counts.of().total()
    rows_written = sum(counts.of().total() for counts in output_counts)
    if rows_read != rows_written:
        raise RuntimeError(
            f"{rows_read} rows were read but {rows_written} stored; did the input change meanwhile?"
        )
    return output_counts
