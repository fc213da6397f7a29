"""Tests for loading, reloading, resuming and repairing a persisted warehouse."""

import json
import os
import shutil
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caremart.definitions import build_sql_definition
from caremart.functions.dates import OPEN_END_DATE
from caremart.functions.scores import PERCENT_THRESHOLDS
from caremart.functions.text import ZIP_WRONG_LENGTH
from caremart.operators.constraints import ConstraintViolation
from caremart.plans.calendar import UnknownDateError, build_date_dim, with_date_role
from caremart.plans.counties import NOT_NUMERIC, VERSION_COLUMNS, clean_counties
from caremart.plans.hospitals import BIRTHING_UNMAPPED, EMERGENCY_UNMAPPED
from caremart.plans.star import FeedStarSchema
from caremart.quality.audits import orphaned_facts
from caremart.schemas import LOOKUP_SCHEMAS
from caremart.sources.frames import create_local_df
from caremart.warehouse import (
    dimensions,
    facts,
    queries,
    repair_queries,
    repairs,
    staging,
    violations,
)
from caremart.warehouse.audit import Load
from caremart.warehouse.layout import Warehouse
from caremart.warehouse.loader import Loader, LoadStopped, Stage, refresh_warehouse
from caremart.warehouse.stored_star import StoredStar
from tests.building import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_county_rows,
    to_csv_bytes,
    write_feed_file,
    make_hospital_row,
    read_inputs,
    write_inputs,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
)
from tests.plain_csv import read_dataset

NOW = datetime(2025, 1, 15, 6, 30)
DIMENSIONS = ("county_dim", "hospital_dim", "state_dim", "type_dim", "ownership_dim")
STAR_TABLES = (*DIMENSIONS, "hospital_fact", "state_fact")

# Two synthetic deliveries with changed records, missing records, and invalid rows for each rule to reject.
HOSPITALS = [
    make_hospital_row("010"),
    make_hospital_row(
        "020",
        county_parish="BIRCH",
        emergency_services="No",
        hospital_ownership="Proprietary group",
    ),
    make_hospital_row("030", zip_code="1234", facility_name='A "B",\nC\\ 🏥'),
    make_hospital_row("010", DAY_2, hospital_overall_rating="2", address="MOVED"),
    make_hospital_row(
        "005", DAY_2, hospital_type="Spa", hospital_ownership="proprietary"
    ),
    make_hospital_row("040", DAY_2, zip_code="012345678", emergency_services="yes"),
    make_hospital_row("050", DAY_2, zip_code="012345678", emergency_services="Maybe"),
    make_hospital_row("060", DAY_2, birthing_friendly_designation="Maybe"),
]
COUNTIES = [
    *make_county_rows("1001"),
    *make_county_rows("1003", figures=["90000", "5", "6", "2"], county_name="Birch"),
    *make_county_rows("1005", figures=["12A", "5", "6"], county_name="Cedar"),
    *make_county_rows("1001", DAY_2, figures=["60000", "25", "30", "12"]),
    *make_county_rows(
        "1003", DAY_2, figures=["90000.001", "5.0", "+6", "02"], county_name="Renamed"
    ),
]
POPULATION = [("AL", DAY_1, 200_000), ("AL", DAY_2, None)]


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> FeedStarSchema:
    tables = {
        "hospital_feed": HOSPITALS,
        "county_dock": COUNTIES,
        "state_population": POPULATION,
    }
    return FeedStarSchema(
        spark, write_inputs(tmp_path_factory.mktemp("feeds"), **tables)
    )


@pytest.fixture(scope="module")
def loaded(spark, feeds, tmp_path_factory) -> Warehouse:
    """Return a warehouse backfilled one delivery at a time, shared by read-only tests."""
    return run_backfill(Warehouse(spark, tmp_path_factory.mktemp("warehouse")), feeds)


@pytest.fixture
def warehouse(spark, loaded, tmp_path) -> Warehouse:
    """Return a copy of the loaded warehouse for tests that modify it."""
    return Warehouse(spark, shutil.copytree(loaded.root, tmp_path / "copy"))


def run_backfill(warehouse: Warehouse, feeds: FeedStarSchema, **options) -> Warehouse:
    Loader(warehouse, feeds.lookups, now=NOW).backfill(
        feeds.hospital_feed, feeds.county_dock, **options
    )
    return warehouse


def collect_star_tables(warehouse: Warehouse) -> dict[str, list]:
    return {
        name: sorted(getattr(warehouse, name).read().collect(), key=repr)
        for name in STAR_TABLES
    }


def crash(*arguments, **options):
    raise OSError("the disk is gone")


def test_dimensions_after_two_deliveries(loaded):
    version_columns = (
        "county_dim_id",
        "fips_code",
        "county_name",
        "scd2_start_date",
        "scd2_end_date",
    )
    assert collect_sorted_rows(
        loaded.county_dim.read(), *version_columns, "income_band"
    ) == [
        (1, "1001", "Alder", DAY_1, DAY_2 - timedelta(days=1), "Below Average"),
        (2, "1003", "Birch", DAY_1, OPEN_END_DATE, "Above Average"),
        (3, "1001", "Alder", DAY_2, OPEN_END_DATE, "Average"),
    ]
    hospital_columns = (
        "hospital_dim_id",
        "facility_id",
        "address",
        "overall_rating_2025",
        "overall_rating_2024",
    )
    assert collect_sorted_rows(loaded.hospital_dim.read(), *hospital_columns) == [
        (1, "010", "010 MAIN STREET", 2, 4),
        (2, "020", "020 MAIN STREET", 4, None),
        (3, "005", "005 MAIN STREET", 4, None),
    ]
    states = collect_sorted_rows(
        loaded.state_dim.read(), "state_name", "population", "times_updated"
    )
    assert states == [("Alabama", None, 1)]
    assert collect_sorted_rows(
        loaded.ownership_dim.read(), *loaded.ownership_dim.schema
    ) == [
        (-1, "UNKNOWN", "reserved", None),
        (1, "FOR_PROFIT", "exact", DAY_1),
        (2, "NON_PROFIT", "scrubbed", DAY_1),
    ]


def test_facts_reference_both_date_keys_and_point_in_time_county_version(loaded):
    assert collect_sorted_rows(
        loaded.hospital_fact.read(), *list(loaded.hospital_fact.schema)[:6]
    ) == [
        (20240430, 20250115, 1, 1, 1, Decimal("4.17")),
        (20240430, 20250115, 2, 2, 1, Decimal("1.84")),
        (20240831, 20250115, 1, 3, 1, Decimal("3.64")),
        (20240831, 20250115, 3, 3, 2, Decimal("3.64")),
    ]
    state_fact = loaded.state_fact.read()
    assert collect_sorted_rows(
        state_fact, "date_dim_id", "hospital_ownership_dim_id", "hospitals_per_100k"
    ) == [
        (20240430, 1, Decimal("0.50")),
        (20240430, 2, Decimal("0.50")),
        (20240831, -1, None),
        (20240831, 1, None),
        (20240831, 2, None),
    ]
    assert collect_sorted_rows(orphaned_facts(loaded), "orphan_rows") == [(0,)] * 8


def test_tables_can_be_queried_with_sql(spark, loaded):
    loaded.create_views()
    joined_df = spark.sql(
        "SELECT facility_id FROM hospital_fact JOIN hospital_dim USING (hospital_dim_id)"
    )
    assert collect_sorted_rows(joined_df, "facility_id") == [
        ("005",),
        ("010",),
        ("010",),
        ("020",),
    ]


def test_catch_up_matches_incremental_backfill(spark, feeds, loaded):
    warehouse = Warehouse.temporary(spark)
    Loader(warehouse, feeds.lookups, now=NOW).catch_up(
        feeds.hospital_feed, feeds.county_dock
    )
    assert collect_star_tables(warehouse) == collect_star_tables(loaded)


def test_every_row_is_staged_or_quarantined_with_full_payload(loaded):
    assert (
        collect_sorted_rows(
            loaded.hospital_clean.read(), "processed_flag", "processed_date"
        )
        == [(1, NOW)] * 4
    )
    hospital_rejects = loaded.hospital_infirmary.read().collect()
    assert len({row.id for row in hospital_rejects}) == len(HOSPITALS) - 4
    assert {row.created_at for row in hospital_rejects} == {NOW}

    payloads = {
        payload["facility_id"]: payload
        for payload in (json.loads(row.row_data) for row in hospital_rejects)
    }
    assert payloads["030"]["facility_name"] == HOSPITALS[2]["facility_name"]
    assert [payloads["030"][name] for name in ("reason", "emergency_flag")] == [
        ZIP_WRONG_LENGTH,
        None,
    ]
    assert [payloads["060"][name] for name in ("reason", "emergency_flag")] == [
        BIRTHING_UNMAPPED,
        1,
    ]

    (county_reject,) = loaded.county_infirmary.read().collect()
    payload = json.loads(county_reject.row_data)
    assert (county_reject.reason, payload["median_household_income"]) == (
        NOT_NUMERIC,
        "12A",
    )
    assert payload["deep_poverty_rate"] is None and "reason" not in payload


def test_stopped_backfill_resumes_without_repeating_completed_stages(
    spark, feeds, loaded
):
    warehouse = Warehouse.temporary(spark)
    with pytest.raises(LoadStopped):
        run_backfill(
            warehouse,
            feeds,
            stop_before=lambda day, stage: (day, stage) == (DAY_2, Stage.FACTS),
        )
    assert warehouse.hospital_fact.partitions() == ["20240430"]
    log_before = set(warehouse.log.read().collect())
    version_before = warehouse.hospital_dim.version()
    assert [row.message for row in log_before if row.status == "error"] == [
        "LoadStopped: stopped before the facts of 2024-08-31"
    ]

    resumed = run_backfill(Warehouse(spark, warehouse.root), feeds)
    assert collect_star_tables(resumed) == collect_star_tables(loaded)
    assert resumed.hospital_dim.version() == version_before
    log = resumed.log.read().collect()
    assert log_before < set(log) and sorted(row.log_id for row in log) == list(
        range(1, len(log) + 1)
    )


@pytest.mark.parametrize(
    ("method", "table"), [("backfill", "hospital_dim"), ("catch_up", "state_fact")]
)
def test_failure_between_table_writes_is_logged_and_rerun_recovers(
    spark, feeds, loaded, method, table
):
    def run_load(warehouse: Warehouse) -> None:
        getattr(Loader(warehouse, feeds.lookups, now=NOW), method)(
            feeds.hospital_feed, feeds.county_dock
        )

    failing_warehouse = Warehouse.temporary(spark)
    getattr(failing_warehouse, table).replace = crash
    with pytest.raises(OSError):
        run_load(failing_warehouse)
    errors = collect_sorted_rows(
        failing_warehouse.log.read().filter("status = 'error'"),
        "target_table",
        "message",
    )
    assert (
        getattr(failing_warehouse, table).name,
        "OSError: the disk is gone",
    ) in errors

    recovered_warehouse = Warehouse(spark, failing_warehouse.root)
    run_load(recovered_warehouse)
    assert collect_star_tables(recovered_warehouse) == collect_star_tables(loaded)


def test_file_refresh_can_be_rerun_only_for_latest_delivery(
    spark, feeds, loaded, tmp_path
):
    for dataset, rows in (("hospital", HOSPITALS), ("county", COUNTIES)):
        for day in (DAY_1, DAY_2):
            content = to_csv_bytes(
                dataset, (row for row in rows if row["snapshot_date"] == day)
            )
            write_feed_file(tmp_path / "feed", day, dataset, "rows.csv", content)
    write_feed_file(
        tmp_path / "feed", DAY_2, "hospital", "broken.csv", b"no,such,header"
    )

    def refresh(day: date) -> Warehouse:
        refresh_warehouse(
            spark, tmp_path / "feed", tmp_path / "warehouse", day, feeds.data_dir
        )
        return Warehouse(spark, tmp_path / "warehouse")

    refresh(DAY_1)
    tables_before = collect_star_tables(refresh(DAY_2))
    warehouse = refresh(DAY_2)
    assert collect_star_tables(warehouse) == tables_before
    assert collect_sorted_rows(warehouse.county_dock.read(), "processed_flag") == [
        (1,)
    ] * len(COUNTIES)
    assert_same_rows(
        *(StoredStar(wh).hospital_fact().collect() for wh in (warehouse, loaded))
    )
    for stale_day in (DAY_1, DAY_1 + timedelta(days=1)):
        with pytest.raises(ValueError, match=str(stale_day)):
            refresh(stale_day)
    with pytest.raises(FileNotFoundError, match="2042-08-31"):
        refresh(date(2042, 8, 31))
    assert collect_star_tables(warehouse) == tables_before


def test_unknown_date_fails_before_writing_facts(warehouse):
    versions_before = warehouse.hospital_fact.version(), warehouse.state_fact.version()
    with pytest.raises(UnknownDateError, match="1999-01-01"):
        facts.snapshot_state_fact(warehouse, date(1999, 1, 1))
    with pytest.raises(UnknownDateError, match="2031-05-05"):
        facts.snapshot_hospital_fact(warehouse, DAY_1, now=datetime(2031, 5, 5))
    with pytest.raises(UnknownDateError, match="20240431"):
        facts.load_state_raw_ownership_fact(warehouse, 20240431)
    assert (
        warehouse.hospital_fact.version(),
        warehouse.state_fact.version(),
    ) == versions_before
    assert warehouse.log.read().filter("status = 'error'").count() == 2


def test_snapshots_support_past_dates_and_dates_between_deliveries(warehouse):
    tables_before = collect_star_tables(warehouse)
    facts.snapshot_hospital_fact(warehouse, DAY_1, now=NOW)
    facts.snapshot_state_fact(warehouse, DAY_1)
    assert collect_star_tables(warehouse) == tables_before

    facts.snapshot_hospital_fact(warehouse, date(2024, 6, 1), now=NOW)
    interim_df, first_df = (
        warehouse.hospital_fact.read([key]).drop("date_dim_id")
        for key in (20240601, 20240430)
    )
    assert_same_rows(interim_df.collect(), first_df.collect())


def test_missing_or_duplicate_dimension_keys_fail_fact_load(warehouse):
    version_before = warehouse.hospital_fact.version()
    types_df = warehouse.type_dim.read()
    warehouse.type_dim.replace(types_df.filter("hospital_type <> 'OTHER'"))
    with pytest.raises(
        ConstraintViolation, match="hospital_type_dim_id breaks not_null"
    ):
        facts.snapshot_hospital_fact(warehouse, DAY_2, now=NOW)
    assert ("hospital_type_dim_id", 1) in collect_sorted_rows(
        orphaned_facts(warehouse), "key_column", "orphan_rows"
    )

    warehouse.type_dim.replace(types_df.union(types_df))
    with pytest.raises(ConstraintViolation, match="hospital_dim_id breaks unique"):
        facts.snapshot_hospital_fact(warehouse, DAY_2, now=NOW)
    assert warehouse.hospital_fact.version() == version_before


def test_new_thresholds_and_deliveries_do_not_rewrite_closed_versions(
    spark, feeds, warehouse
):
    closed_partitions = [DAY_2 - timedelta(days=1)]
    files_before = warehouse.county_dim.read(closed_partitions).inputFiles()
    reverted_df = feeds.clean_counties.filter(F.col("snapshot_date") == DAY_1)
    with Load(Warehouse(spark, warehouse.root, PERCENT_THRESHOLDS), [DAY_3]) as load:
        dimensions.merge_county_dim(
            load, reverted_df.withColumn("snapshot_date", F.lit(DAY_3))
        )
        dimensions.band_current_counties(load)
    bands = collect_sorted_rows(
        warehouse.county_dim.read(), "county_dim_id", "current_flag", "poverty_band"
    )
    assert bands == [
        (1, "N", "High"),
        (2, "Y", "Low"),
        (3, "N", "High"),
        (4, "Y", "High"),
    ]
    assert warehouse.county_dim.read(closed_partitions).inputFiles() == files_before


def test_second_same_day_change_leaves_version_with_empty_validity_range(
    feeds, warehouse
):
    reverted_df = feeds.clean_counties.filter(F.col("snapshot_date") == DAY_1)
    with Load(warehouse, [DAY_2], NOW) as load:
        dimensions.merge_county_dim(
            load, reverted_df.withColumn("snapshot_date", F.lit(DAY_2))
        )
        facts.load_hospital_fact(load)
    empty_range_df = warehouse.county_dim.read().filter(
        "scd2_end_date < scd2_start_date"
    )
    assert collect_sorted_rows(empty_range_df, "county_dim_id") == [(3,)]
    assert collect_sorted_rows(
        StoredStar(warehouse).county_versions, "county_dim_id"
    ) == [(1,), (2,), (4,)]
    assert collect_sorted_rows(
        warehouse.hospital_fact.read([20240831]), "county_dim_id"
    ) == [(4,), (4,)]

    with Load(warehouse, [DAY_2], NOW) as load:
        repairs.restate_counties(
            load, feeds.county_dock, feeds.county_dock, feeds.lookups.state_map
        )
    assert collect_sorted_rows(warehouse.county_dim.read(), "county_dim_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_restatement_removing_version_leaves_no_orphans(
    spark, feeds, warehouse, tmp_path
):
    late_dir = write_inputs(
        tmp_path, county_dock=make_county_rows("1001", DAY_2, figures=["withheld"])
    )
    late_df = FeedStarSchema(spark, late_dir).county_dock
    with Load(warehouse, [DAY_2], NOW) as load:
        changes_df = repairs.restate_counties(
            load, feeds.county_dock.union(late_df), late_df, feeds.lookups.state_map
        )
    assert collect_sorted_rows(changes_df, "scd2_start_date", "change_type") == [
        (DAY_1, "restated"),
        (DAY_2, "removed"),
    ]
    assert collect_sorted_rows(
        warehouse.hospital_fact.read([20240831]), "county_dim_id"
    ) == [(1,), (1,)]


def test_lenient_mode_loads_incomplete_counties(spark, tmp_path):
    county_rows = make_county_rows("1001", figures=[None, "25", "30", "120"])
    feeds = FeedStarSchema(
        spark,
        write_inputs(
            tmp_path, hospital_feed=[make_hospital_row("010")], county_dock=county_rows
        ),
    )
    warehouse = Warehouse.temporary(spark)
    Loader(warehouse, feeds.lookups, lenient=True).catch_up(
        feeds.hospital_feed, feeds.county_dock
    )
    assert collect_sorted_rows(
        warehouse.hospital_fact.read(), "risk_access_index", "high_risk_area"
    ) == [(5, 0)]


def test_interrupted_replay_recovers_each_row_exactly_once(spark, feeds, warehouse):
    rules = feeds.rules.accepting(repairs.YES_NO_VARIANTS)
    original_ids = {row.id for row in warehouse.hospital_infirmary.read().collect()}
    warehouse.hospital_infirmary.replace = crash
    with pytest.raises(OSError), Load(warehouse, [DAY_1, DAY_2]) as load:
        repairs.replay_quarantined_hospitals(load, rules)
    warehouse = Warehouse(spark, warehouse.root)
    with Load(warehouse, [DAY_1, DAY_2]) as load:
        repairs.replay_quarantined_hospitals(load, rules)

    recovered_df = warehouse.hospital_clean.read().filter("facility_id = '040'")
    assert collect_sorted_rows(recovered_df, "zip_code", "insert_timestamp") == [
        ("01234", HOSPITALS[5]["insert_timestamp"])
    ]
    quarantined_df = warehouse.hospital_infirmary.read()
    assert collect_sorted_rows(
        quarantined_df, "get_json_object(row_data, '$.facility_id')", "reason"
    ) == [
        ("030", ZIP_WRONG_LENGTH),
        ("050", EMERGENCY_UNMAPPED),
        ("060", BIRTHING_UNMAPPED),
    ]
    assert {row.id for row in quarantined_df.collect()} < original_ids


def test_interrupted_replay_can_be_rerun_with_relaxed_rules(spark, feeds, warehouse):
    warehouse.hospital_infirmary.replace = crash
    with pytest.raises(OSError), Load(warehouse, [DAY_2]) as load:
        repairs.replay_quarantined_hospitals(load, feeds.rules.accepting({"yes": 1}))
    with Load(Warehouse(spark, warehouse.root), [DAY_2]) as load:
        repairs.replay_quarantined_hospitals(
            load, feeds.rules.accepting({"yes": 1, "Maybe": 0})
        )
    recovered_df = warehouse.hospital_clean.read().filter("infirmary_id IS NOT NULL")
    assert collect_sorted_rows(recovered_df, "facility_id") == [
        ("040",),
        ("050",),
        ("060",),
    ]
    assert warehouse.hospital_infirmary.read([DAY_2]).isEmpty()


def test_pending_landing_rows_are_staged_exactly_once_after_crash(spark, tmp_path):
    prior_run_time = datetime(2024, 5, 2)
    county_rows = [
        *make_county_rows(
            "1001", figures=["9"], processed_flag=1, processed_date=prior_run_time
        ),
        *make_county_rows("1001"),
    ]
    warehouse = Warehouse.temporary(spark)
    warehouse.county_dock.append(
        FeedStarSchema(
            spark, write_inputs(tmp_path, county_dock=county_rows)
        ).county_dock
    )
    warehouse.county_dock.replace = crash
    with pytest.raises(OSError), Load(warehouse, [DAY_1], NOW) as load:
        staging.stage_pending_counties(load)
    for hours_later in (0, 1):
        with Load(
            Warehouse(spark, warehouse.root),
            [DAY_1],
            NOW + timedelta(hours=hours_later),
        ) as load:
            staging.stage_pending_counties(load)
    assert collect_sorted_rows(
        warehouse.county_staging.read(), "median_household_income", "dock_rows"
    ) == [("40000", 4)]
    processing_statuses = collect_sorted_rows(
        warehouse.county_dock.read(), "processed_flag", "processed_date"
    )
    assert processing_statuses == [(1, prior_run_time), *[(1, NOW)] * 4]


def copy_inputs_as_on_time(data_dir: str, output_dir: Path) -> str:
    tables = read_inputs(data_dir)
    county_rows = tables["county_dock"]
    on_time_rows = [
        row
        for row in county_rows
        if (row["insert_timestamp"].date() - row["snapshot_date"]).days <= 30
    ]
    return write_inputs(output_dir, **(tables | {"county_dock": on_time_rows}))


def test_restatement_lists_versions_changed_by_late_rows(spark, odd_dir, tmp_path):
    before, after = (
        {
            (row["fips_code"], row["scd2_start_date"]): (
                row["record_hash"],
                row["scd2_end_date"],
            )
            for row in run_reference_sql(data_dir, "county_scd2")
        }
        for data_dir in (copy_inputs_as_on_time(odd_dir, tmp_path), odd_dir)
    )
    expected = []
    for key in before.keys() | after.keys():
        old = before.get(key, (None, None))
        new = after.get(key, (None, None))
        if old != new:
            change_type = (
                "added"
                if key not in before
                else "removed" if key not in after else "restated"
            )
            expected.append((*key, change_type, old[0], new[0], old[1], new[1]))
    assert {row[2] for row in expected} == {"added", "removed", "restated"}
    assert_same_rows(queries.late_rows_restatement(spark, odd_dir).collect(), expected)


def test_restated_history_matches_rebuild_and_preserves_surrogate_keys(
    spark, odd_dir, tmp_path
):
    feeds = FeedStarSchema(spark, odd_dir)
    on_time_df = FeedStarSchema(
        spark, copy_inputs_as_on_time(odd_dir, tmp_path)
    ).county_dock
    state_map = feeds.lookups.state_map
    key_columns = (*repairs.VERSION_KEY, "county_dim_id")
    with Load(Warehouse.temporary(spark), feeds.deliveries) as load:
        county_dim = load.warehouse.county_dim
        dimensions.merge_county_dim(load, clean_counties(on_time_df, state_map))
        old_keys = {
            row[:2]: row[2]
            for row in collect_sorted_rows(county_dim.read(), *key_columns)
        }
        repairs.restate_counties(
            load, feeds.county_dock, feeds.county_dock.exceptAll(on_time_df), state_map
        )

    rebuilt_rows = (
        [row[name] for name in VERSION_COLUMNS]
        for row in run_reference_sql(odd_dir, "county_scd2")
    )
    assert_same_rows(county_dim.read().select(*VERSION_COLUMNS).collect(), rebuilt_rows)
    new_keys = {
        row[:2]: row[2] for row in collect_sorted_rows(county_dim.read(), *key_columns)
    }
    assert len(set(new_keys.values())) == len(new_keys)
    for version, key in new_keys.items():
        assert key == old_keys[version] if version in old_keys else key > len(old_keys)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_file_refresh_matches_load_of_parsed_records(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    tables = read_inputs(data_dir)
    tables["hospital_feed"] = read_dataset(tables, "hospital")
    tables["county_dock"] = read_dataset(tables, "county")
    parsed_dir = write_inputs(tmp_path, **tables)
    result_df = queries.warehouse_refresh(spark, data_dir)
    assert_matches_sql(
        result_df, parsed_dir, build_sql_definition("hospital_fact_with_state_totals")
    )


def test_audit_log_records_row_counts_per_step(spark, odd_dir):
    events_df = queries.etl_audit_log(spark, odd_dir).drop("message")
    assert_matches_sql(events_df, odd_dir, build_sql_definition("audit_event_counts"))


def test_quarantine_tables_contain_exactly_the_rejected_rows(spark, odd_dir):
    rejected_df = queries.quarantine_sink(spark, odd_dir).drop("row_data")
    assert_matches_sql(
        rejected_df, odd_dir, build_sql_definition("quarantined_records")
    )


def test_date_role_lookup_fails_for_date_outside_dimension(spark):
    df = spark.sql("SELECT DATE'2023-12-31' AS day")
    with pytest.raises(PySparkException, match="not in the date dimension: 2023-12-31"):
        with_date_role(
            df,
            "day",
            build_date_dim(spark, range(2024, 2025)),
            "snapshot",
            key_as="key",
        ).collect()


def test_redelivered_county_file_replaces_earlier_rows(spark, empty_dir, tmp_path):
    write_feed_file(
        tmp_path / "feed",
        DAY_1,
        "hospital",
        "h.csv",
        to_csv_bytes("hospital", [make_hospital_row("010")]),
    )
    for mtime_offset, income in enumerate(("90000", "45000")):
        content = to_csv_bytes(
            "county", make_county_rows("1001", figures=[income, "25", "30", "12"])
        )
        os.utime(
            write_feed_file(tmp_path / "feed", DAY_1, "county", "c.csv", content),
            (0, 1_714_600_000 + mtime_offset),
        )
        refresh_warehouse(
            spark, tmp_path / "feed", tmp_path / "warehouse", DAY_1, empty_dir
        )
    fact_df = StoredStar(Warehouse(spark, tmp_path / "warehouse")).hospital_fact(
        "median_household_income"
    )
    assert collect_sorted_rows(
        fact_df, "median_household_income", "high_risk_area"
    ) == [(45000, 1)]


def test_load_logs_start_immediately_and_full_error_message_on_failure(spark):
    warehouse = Warehouse.temporary(spark)
    error_message = "a very long cause\n" * 100
    with pytest.raises(OSError), Load(warehouse, [DAY_1]) as load, load.step(
        "work", warehouse.county_dim, "I"
    ):
        assert collect_sorted_rows(warehouse.log.read(), "status") == [("started",)]
        raise OSError(error_message)
    assert collect_sorted_rows(
        warehouse.log.read().filter("status = 'error'"), "message"
    ) == [(f"OSError: {error_message}",)]


def test_existing_ownership_groups_do_not_rewrite_dimension(feeds, warehouse):
    version_before = warehouse.ownership_dim.version()
    with Load(warehouse, [DAY_1, DAY_2]) as load:
        dimensions.add_ownership_groups(
            load, feeds.clean_hospitals, feeds.lookups.ownership_map
        )
    assert warehouse.ownership_dim.version() == version_before


def test_repeated_load_applies_scd3_ownership_change_and_reports_violations_once(
    spark, warehouse, tmp_path
):
    hospital_rows = [
        make_hospital_row("010", DAY_3, hospital_ownership="Proprietary"),
        make_hospital_row("9" * 21, DAY_3, facility_name=None),
    ]
    for _ in range(2):
        with Load(warehouse, [DAY_3]) as load:
            clean_df = FeedStarSchema(
                spark, write_inputs(tmp_path / "more", hospital_feed=hospital_rows)
            ).clean_hospitals
            dimensions.merge_hospital_dim(load, clean_df)
    ownership_rows = collect_sorted_rows(
        warehouse.hospital_dim.read(),
        "facility_id",
        "ownership_group_2025",
        "ownership_group_2024",
    )
    assert ("010", "FOR_PROFIT", "NON_PROFIT") in ownership_rows and (
        "9" * 21,
        "NON_PROFIT",
        None,
    ) in ownership_rows
    hospital_violations = [("facility_id", "max_length"), ("hospital_name", "not_null")]
    assert (
        collect_sorted_rows(
            violations.read_recorded_violations(warehouse), "column_name", "rule"
        )
        == hospital_violations
    )
    assert (DAY_3, 2) in collect_sorted_rows(
        warehouse.log.read().filter("action_type = 'check'"),
        "snapshot_date",
        "rows_processed",
    )

    warehouse.county_dim.append(
        warehouse.county_dim.read().limit(1).withColumn("current_flag", F.lit("?"))
    )
    county_violations = [("county_dim_id", "unique")] * 2 + [
        ("current_flag", "allowed")
    ]
    assert (
        collect_sorted_rows(
            violations.check_warehouse(warehouse), "column_name", "rule"
        )
        == county_violations + hospital_violations
    )


def test_rerun_after_crash_records_missing_county_violations(
    spark, warehouse, tmp_path, monkeypatch
):
    clean_df = FeedStarSchema(
        spark,
        write_inputs(tmp_path / "more", county_dock=make_county_rows("1234567", DAY_3)),
    ).clean_counties
    with monkeypatch.context() as patch, pytest.raises(OSError), Load(
        warehouse, [DAY_3]
    ) as load:
        patch.setattr(warehouse.county_dim.violations, "replace", crash)
        dimensions.merge_county_dim(load, clean_df)
    assert DAY_3 in warehouse.county_dim.deliveries()
    for _ in range(2):
        with Load(warehouse, [DAY_3]) as load:
            dimensions.merge_county_dim(load, clean_df)
        assert collect_sorted_rows(
            warehouse.county_dim.violations.read(), "natural_key", "rule"
        ) == [("1234567", "max_length")]


def get_reference_rows_by_key(
    data_dir: str, name: str, *key_columns: str
) -> dict[tuple, dict]:
    """Return a reference query's rows indexed by the key columns, excluding surrogate keys."""
    return {
        tuple(row[column] for column in key_columns): {
            column: row[column] for column in row if not column.endswith("_dim_id")
        }
        for row in run_reference_sql(data_dir, name)
    }


def test_fact_restatement_lists_facts_changed_by_late_county_rows(
    spark, odd_dir, tmp_path
):
    before, after = (
        get_reference_rows_by_key(
            data_dir, "hospital_access_fact", "snapshot_date", "facility_id"
        )
        for data_dir in (copy_inputs_as_on_time(odd_dir, tmp_path), odd_dir)
    )
    expected = []
    compared_columns = (
        "fips_code",
        "county_start_date",
        "risk_access_index",
        "high_risk_area",
    )
    for key in before.keys() | after.keys():
        values = [
            rows_by_key.get(key, {}).get(name)
            for name in compared_columns
            for rows_by_key in (before, after)
        ]
        if values[::2] != values[1::2]:
            change_type = (
                "added"
                if key not in before
                else "removed" if key not in after else "restated"
            )
            expected.append((*key, change_type, *values))
    assert {"added", "restated"} <= {row[2] for row in expected}
    assert_same_rows(
        repair_queries.fact_restatement(spark, odd_dir).collect(), expected
    )


def test_withdrawal_matches_load_without_withdrawn_delivery(spark, odd_dir, tmp_path):
    tables = read_inputs(odd_dir)
    for feed in ("hospital_feed", "county_dock"):
        tables[feed] = [row for row in tables[feed] if row["snapshot_date"] != DAY_2]
    filtered_dir = write_inputs(tmp_path, **tables)
    key_columns = {
        "county_scd2": repairs.VERSION_KEY,
        "hospital_scd3": ["facility_id"],
        "state_scd1": ["state_code"],
        "hospital_access_fact": ["snapshot_date", "facility_id"],
        "state_ownership_fact": ["snapshot_date", "state_code", "ownership_group"],
    }
    expected = []
    for name, count, total in map(
        dict.values, run_reference_sql(filtered_dir, "warehouse_restart")
    ):
        old, new = (
            get_reference_rows_by_key(data_dir, name, *key_columns[name])
            for data_dir in (odd_dir, filtered_dir)
        )
        changed_count = sum(old[key] != new[key] for key in old.keys() & new.keys())
        expected.append(
            (
                name,
                len(old.keys() - new),
                len(new.keys() - old),
                changed_count,
                count,
                total,
            )
        )
    assert_same_rows(
        repair_queries.delivery_withdrawal(spark, odd_dir, DAY_2).collect(), expected
    )


@pytest.mark.parametrize(
    ("day", "keys"),
    [(DAY_1, [(1, "010"), (3, "005")]), (DAY_2, [(1, "010"), (2, "020")])],
)
def test_withdrawal_preserves_keys_leaves_no_orphans_and_is_idempotent(
    feeds, warehouse, day, keys
):
    repairs.withdraw_delivery(warehouse, feeds.lookups, day, NOW)
    assert (
        collect_sorted_rows(
            warehouse.hospital_dim.read(), "hospital_dim_id", "facility_id"
        )
        == keys
    )
    assert collect_sorted_rows(orphaned_facts(warehouse), "orphan_rows") == [(0,)] * 8
    assert facts.get_loaded_dates(warehouse.state_fact) == sorted(
        {DAY_1, DAY_2} - {day}
    )

    versions_before = [getattr(warehouse, name).version() for name in STAR_TABLES]
    repairs.withdraw_delivery(warehouse, feeds.lookups, day, NOW)
    assert [
        getattr(warehouse, name).version() for name in STAR_TABLES
    ] == versions_before


def test_reclassification_matches_load_with_extended_mappings(spark, odd_dir, tmp_path):
    ownership_rules = [("army", "MILITARY"), ("ment", "STATE")]
    type_rules = [("SPA", "RESORT")]
    tables = read_inputs(odd_dir)
    for name, rules in (("ownership_map", ownership_rules), ("type_map", type_rules)):
        tables[name] += [(priority, *rule) for priority, rule in enumerate(rules, -9)]

    def count_hospitals_by_group(data_dir: str) -> Counter:
        state_facts = get_reference_rows_by_key(
            data_dir,
            "state_ownership_fact",
            "snapshot_date",
            "state_code",
            "ownership_group",
        )
        counts = Counter(
            {
                ("ownership", *key): row["hospital_count"]
                for key, row in state_facts.items()
            }
        )
        county_versions = get_reference_rows_by_key(
            data_dir, "county_scd2", *repairs.VERSION_KEY
        )
        for row in run_reference_sql(data_dir, "hospital_access_fact"):
            state_code = county_versions[row["fips_code"], row["county_start_date"]][
                "state_code"
            ]
            counts["type", row["snapshot_date"], state_code, row["hospital_type"]] += 1
        return counts

    old = count_hospitals_by_group(odd_dir)
    new = count_hospitals_by_group(write_inputs(tmp_path, **tables))
    expected = [(*key, old[key], new[key]) for key in old | new if old[key] != new[key]]
    assert {row[0] for row in expected} == {"ownership", "type"}
    assert_same_rows(
        repair_queries.map_change_reclassification(
            spark, odd_dir, ownership_rules, type_rules
        ).collect(),
        expected,
    )


def test_reclassification_restates_dimension_ownership_and_is_idempotent(
    spark, warehouse
):
    ownership_map = create_local_df(
        spark, LOOKUP_SCHEMAS["ownership_map"], [(1, "group", "CHAIN")]
    )
    repairs.reclassify(
        warehouse,
        ownership_map,
        create_local_df(spark, LOOKUP_SCHEMAS["type_map"]),
        NOW,
    )
    hospitals = collect_sorted_rows(
        warehouse.hospital_dim.read(),
        "hospital_dim_id",
        "ownership_group_2025",
        "overall_rating_2024",
    )
    assert hospitals == [
        (1, "NON_PROFIT", 4),
        (2, "CHAIN", None),
        (3, "FOR_PROFIT", None),
    ]

    versions_before = [getattr(warehouse, name).version() for name in STAR_TABLES]
    repairs.reclassify(
        warehouse,
        ownership_map,
        create_local_df(spark, LOOKUP_SCHEMAS["type_map"]),
        NOW,
    )
    assert [
        getattr(warehouse, name).version() for name in STAR_TABLES
    ] == versions_before
