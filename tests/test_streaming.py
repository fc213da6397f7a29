"""Test streaming guarantees beyond the final output: progress after each micro-batch and exactly-once writes."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from caremart.plans.hospitals import HospitalRules
from caremart.plans.star import FeedStarSchema
from caremart.reports.access import nonprofit_access_ranking
from caremart.reports.risk import risk_by_poverty_band, top_risk_hospitals
from caremart.schemas import INPUT_SCHEMAS, to_ddl
from caremart.sources.feed_folder import LARGE_FILE_BYTES
from caremart.sources.inputs import Lookups
from caremart.streaming import loads as streaming_loads
from caremart.streaming.loads import StreamingLoads
from caremart.streaming.monitors import Monitors
from caremart.streaming.replay import Replay
from caremart.streaming.sinks import for_each_batch
from caremart.warehouse.layout import Warehouse
from caremart.warehouse.loader import Loader
from caremart.warehouse.stored_star import StoredStar
from tests.building import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_county_rows,
    to_csv_bytes,
    write_feed_file,
    make_hospital_row,
    landed,
    write_inputs,
)
from tests.comparing import collect_sorted_rows


class ManualStreamSources:
    """Hospital and county file streams whose input is written explicitly by each test."""

    def __init__(self, spark, folder):
        self._folder = folder
        self._arrivals = 0
        self.land()
        self.hospitals, self.counties = (
            spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table])).parquet(
                f"{folder}/*/{table}.parquet"
            )
            for table in ("hospital_feed", "county_dock")
        )

    def land(self, **tables) -> None:
        self._arrivals += 1
        write_inputs(self._folder / str(self._arrivals), **tables)


@pytest.fixture
def feeds(spark, tmp_path) -> ManualStreamSources:
    return ManualStreamSources(spark, tmp_path / "arrivals")


@pytest.fixture
def loads(spark, empty_dir) -> StreamingLoads:
    return StreamingLoads(Warehouse.temporary(spark), Lookups(spark, empty_dir))


def run_until_drained(writer):
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def test_partially_written_batch_is_retried_without_duplicates(
    feeds, loads, monkeypatch
):
    def fail_append(*args):
        raise OSError("the disk is gone")

    feeds.land(
        hospital_feed=[
            make_hospital_row("010"),
            make_hospital_row("020", zip_code=None),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the disk is gone"
    ):
        patch.setattr(loads.warehouse.hospital_infirmary, "append", fail_append)
        run_until_drained(loads.scrub_hospitals(feeds.hospitals))
    assert loads.warehouse.hospital_clean.read().count() == 1

    feeds.land(hospital_feed=[make_hospital_row("030")])
    run_until_drained(loads.scrub_hospitals(feeds.hospitals))
    assert collect_sorted_rows(
        loads.warehouse.hospital_clean.read(), "facility_id"
    ) == [("010",), ("030",)]
    assert loads.warehouse.hospital_infirmary.read().count() == 1


def test_late_county_rows_complete_and_invalidate_scd2_versions(feeds, loads):
    def merge_and_get_versions(*rows) -> list[tuple]:
        feeds.land(county_dock=rows)
        run_until_drained(loads.merge_counties(feeds.counties))
        return collect_sorted_rows(
            loads.warehouse.county_dim.read(),
            "county_dim_id",
            "scd2_start_date",
            "current_flag",
        )

    day1_rows = make_county_rows("1001")
    day2_rows = make_county_rows("1001", DAY_2, figures=["50000", "25", "30", "12"])
    assert merge_and_get_versions(
        *day1_rows[:3], *day2_rows, *make_county_rows("1003", DAY_3)
    ) == [(1, DAY_2, "Y"), (2, DAY_3, "Y")]
    assert merge_and_get_versions(day1_rows[3]) == [
        (1, DAY_2, "Y"),
        (2, DAY_3, "Y"),
        (3, DAY_1, "N"),
    ]
    assert merge_and_get_versions(day2_rows[0] | {"value": "withheld"}) == [
        (2, DAY_3, "Y"),
        (3, DAY_1, "Y"),
    ]


def test_hospital_scd3_follows_snapshot_order_and_discards_superseded_rows(
    feeds, loads
):
    def merge_and_get_ratings(*rows) -> list[tuple]:
        feeds.land(hospital_feed=rows)
        run_until_drained(loads.merge_hospitals(feeds.hospitals))
        columns = ("hospital_dim_id", "overall_rating_2025", "overall_rating_2024")
        return collect_sorted_rows(loads.warehouse.hospital_dim.read(), *columns)

    assert merge_and_get_ratings(make_hospital_row("010", DAY_2)) == [(1, 4, None)]
    assert merge_and_get_ratings(
        make_hospital_row("010", DAY_1, hospital_overall_rating="1")
    ) == [(1, 4, 1)]
    assert merge_and_get_ratings(
        make_hospital_row("010", DAY_1, insert_timestamp=landed(DAY_3))
    ) == [(1, 4, None)]


def test_retry_of_fully_written_batch_is_idempotent(feeds, loads, monkeypatch):
    dimension = loads.warehouse.hospital_dim

    def swap_then_fail(*args, original_swap=dimension.swap):
        original_swap(*args)
        raise OSError("the cluster is gone")

    ratings = {DAY_1: "1", DAY_2: "2", DAY_3: "1"}
    feeds.land(
        hospital_feed=[
            make_hospital_row("010", day, hospital_overall_rating=r)
            for day, r in ratings.items()
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(dimension, "swap", swap_then_fail)
        run_until_drained(loads.merge_hospitals(feeds.hospitals))
    rows_before_retry = dimension.read().collect()
    run_until_drained(loads.merge_hospitals(feeds.hospitals))
    assert dimension.version() == 2 and dimension.read().collect() == rows_before_retry


def test_streaming_load_keeps_unrelated_files_and_matches_batch_reports(
    spark, feeds, loads, tmp_path
):
    warehouse = loads.warehouse
    updated_measures = ["60000", "25", "30", "12"]
    hospital_rows = [
        make_hospital_row("010"),
        make_hospital_row("010", DAY_2),
        make_hospital_row("020", DAY_2, county_parish="BIRCH"),
    ]
    county_rows = [
        *make_county_rows("1001"),
        *make_county_rows("1001", DAY_2, updated_measures),
    ]
    feeds.land(hospital_feed=hospital_rows, county_dock=county_rows)
    run_until_drained(loads.keep_warehouse(feeds.hospitals, feeds.counties))
    tables = (
        warehouse.county_dim,
        warehouse.hospital_roster,
        loads.assembled_counties,
        warehouse.ownership_dim,
    )
    files_before = [set(table.read().inputFiles()) for table in tables]
    first_snapshot_files = warehouse.hospital_fact.read([20240430]).inputFiles()

    late_rows = {
        "county_dock": make_county_rows("1003", county_name="Birch"),
        "hospital_feed": [make_hospital_row("030", DAY_3)],
    }
    for table, rows in late_rows.items():
        feeds.land(**{table: rows})
        run_until_drained(loads.keep_warehouse(feeds.hospitals, feeds.counties))
    assert all(
        files <= set(table.read().inputFiles())
        for files, table in zip(files_before, tables, strict=True)
    )
    assert warehouse.hospital_fact.read([20240430]).inputFiles() == first_snapshot_files

    all_inputs = {
        "hospital_feed": hospital_rows + late_rows["hospital_feed"],
        "county_dock": county_rows + late_rows["county_dock"],
    }
    batch_star = FeedStarSchema(spark, write_inputs(tmp_path / "all", **all_inputs))
    for report in (nonprofit_access_ranking, top_risk_hospitals, risk_by_poverty_band):
        assert (
            report(StoredStar(warehouse)).collect()
            == report(batch_star).collect()
            != []
        )


def test_income_join_matches_late_rows_across_batches(feeds, loads):
    monitors = Monitors(loads.warehouse)
    in_window, out_of_window = (
        make_county_rows(f"{days}", insert_timestamp=landed(DAY_1, days))
        for days in (15, 15.00001)
    )
    for tables in (
        {"hospital_feed": [make_hospital_row("010"), make_hospital_row("020", DAY_3)]},
        {"county_dock": in_window + out_of_window},
    ):
        feeds.land(**tables)
        run_until_drained(monitors.pair_incomes(feeds.hospitals, feeds.counties))
    assert collect_sorted_rows(
        monitors.income_pairs.read(), "facility_id", "fips_code"
    ) == [("010", "15")]
    assert collect_sorted_rows(
        loads.warehouse.log.read().filter("status = 'warning'"), "rows_processed"
    ) == [(2,)]


def test_row_three_weeks_late_is_counted_in_its_windows_and_logged(feeds, loads):
    monitors = Monitors(loads.warehouse)
    rules = HospitalRules.from_lookups(loads.lookups)
    on_time_rows = [
        make_hospital_row("010"),
        make_hospital_row("020", insert_timestamp=landed(DAY_1, 22)),
    ]
    for rows in (on_time_rows, [make_hospital_row("030", zip_code=None)]):
        feeds.land(hospital_feed=rows)
        run_until_drained(monitors.watch_reject_rates(feeds.hospitals, rules))
    assert (
        collect_sorted_rows(monitors.reject_rates.read(), "landed", "rejected")
        == [(1, 0)] * 7 + [(2, 1)] * 7
    )
    assert collect_sorted_rows(
        loads.warehouse.log.read().filter("status = 'warning'"), "rows_processed"
    ) == [(1,)]


def test_file_stream_logs_each_file_once_including_empty_files(loads, tmp_path):
    write_feed_file(tmp_path, DAY_1, "county", "empty.csv", b"")
    run_until_drained(loads.ingest_files(str(tmp_path)))
    write_feed_file(
        tmp_path,
        DAY_1,
        "county",
        "good.csv",
        to_csv_bytes("county", make_county_rows("1001")),
    )
    write_feed_file(tmp_path, DAY_1, "county", "_SUCCESS", b"")
    shutil.copytree(tmp_path / str(DAY_1), tmp_path / "not a delivery")
    run_until_drained(loads.ingest_files(str(tmp_path)))
    log_rows = collect_sorted_rows(
        loads.warehouse.log.read(), "source_file", "status", "rows_processed"
    )
    assert log_rows == [("empty.csv", "error", 0), ("good.csv", "success", 4)]


def test_backfill_from_file_stream_staging_tables(loads, tmp_path):
    write_feed_file(
        tmp_path,
        DAY_1,
        "hospital",
        "register.csv",
        to_csv_bytes("hospital", [make_hospital_row("010")]),
    )
    write_feed_file(
        tmp_path,
        DAY_1,
        "county",
        "incomes.csv",
        to_csv_bytes("county", make_county_rows("1001")),
    )
    run_until_drained(loads.ingest_files(str(tmp_path)))
    warehouse = loads.warehouse
    Loader(warehouse, loads.lookups).backfill(
        loads.hospital_dock.read(), warehouse.county_dock.read()
    )
    assert collect_sorted_rows(
        warehouse.hospital_fact.read(), "hospital_dim_id", "county_dim_id"
    ) == [(1, 1)]


def test_file_stream_ingests_files_over_large_file_threshold(loads, tmp_path):
    rows = [
        make_hospital_row(str(i), facility_name="LONG,\n" * 5_000) for i in range(600)
    ]
    path = write_feed_file(
        tmp_path, DAY_1, "hospital", "large.csv", to_csv_bytes("hospital", rows)
    )
    assert path.stat().st_size > LARGE_FILE_BYTES
    run_until_drained(loads.ingest_files(str(tmp_path)))
    assert collect_sorted_rows(loads.hospital_dock.read(), "int(facility_id)") == [
        (i,) for i in range(600)
    ]
    assert collect_sorted_rows(
        loads.warehouse.log.read(), "source_file", "rows_processed"
    ) == [("large.csv", 600)]


def test_replay_emits_three_ordered_batches_with_skewed_timestamps(spark, tmp_path):
    timestamp_expr = "timestampadd(HOUR, least(id, 60), TIMESTAMP_NTZ'2024-05-01') AS insert_timestamp"
    staging_df = spark.range(100).selectExpr(timestamp_expr)
    batches = []
    replay = Replay(spark, "insert_timestamp", staging_df)
    stream = replay.stream_of(staging_df)
    replay.run(
        lambda: for_each_batch(
            stream,
            str(tmp_path),
            lambda batch: batches.append(
                collect_sorted_rows(batch.rows, "insert_timestamp")
            ),
        )
    )
    assert len(batches) == 3 and all(batches)
    assert [row for batch in batches for row in batch] == collect_sorted_rows(
        staging_df, "insert_timestamp"
    )


def test_late_row_does_not_roll_back_hospitals_in_new_snapshot(
    feeds, loads, monkeypatch
):
    remerge_calls = []
    original_remerge = streaming_loads.remerge_hospitals

    def spy_remerge(load, since, clean, touched, **kwargs):
        remerge_calls.append((since, collect_sorted_rows(touched, "facility_id")))
        original_remerge(load, since, clean, touched, **kwargs)

    feeds.land(
        hospital_feed=[make_hospital_row("010", DAY_1), make_hospital_row("010", DAY_2)]
    )
    run_until_drained(loads.merge_hospitals(feeds.hospitals))
    monkeypatch.setattr(streaming_loads, "remerge_hospitals", spy_remerge)
    new_snapshot = [
        make_hospital_row("010", DAY_3, hospital_overall_rating="2"),
        make_hospital_row("020", DAY_3),
    ]
    feeds.land(hospital_feed=[*new_snapshot, make_hospital_row("030", DAY_1)])
    run_until_drained(loads.merge_hospitals(feeds.hospitals))

    assert remerge_calls == [(DAY_1, [("030",)]), (DAY_2, [("010",), ("020",)])]
    dimension = loads.warehouse.hospital_dim
    columns = (
        "hospital_dim_id",
        "facility_id",
        "overall_rating_2025",
        "overall_rating_2024",
    )
    assert collect_sorted_rows(dimension.read([DAY_2]), *columns) == [
        (1, "010", 4, None),
        (2, "030", 4, None),
    ]
    assert collect_sorted_rows(dimension.read(), *columns) == [
        (1, "010", 2, 4),
        (2, "030", 4, None),
        (3, "020", 4, None),
    ]
