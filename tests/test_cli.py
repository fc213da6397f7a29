"""End-to-end CLI tests: lookup initialisation, file ingestion, quarantine replay and reports."""

import pytest

from caremart import cli
from caremart.plans.star import FeedStarSchema
from caremart.warehouse.layout import Warehouse
from caremart.warehouse.stored_star import StoredStar
from tests.building import (
    DAY_1,
    make_county_rows,
    to_csv_bytes,
    write_feed_file,
    make_hospital_row,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

STORED_TABLE_ONLY_REPORTS = (
    "orphaned_facts",
    "broken_constraints",
    "snapshot_totals",
    "log",
)


def test_end_to_end_from_feed_files_to_reports(spark, tmp_path, capsys):
    hospital_rows = [
        make_hospital_row("010"),
        make_hospital_row("020", zip_code="012345678"),
    ]
    write_feed_file(
        tmp_path / "feed",
        DAY_1,
        "hospital",
        "register.csv",
        to_csv_bytes("hospital", hospital_rows),
    )
    write_feed_file(
        tmp_path / "feed",
        DAY_1,
        "county",
        "incomes.csv",
        to_csv_bytes("county", make_county_rows("1001")),
    )
    lookups_arg = f"--lookups={tmp_path}/lookups"
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"

    cli.main(["init-lookups", lookups_arg])
    cli.main(
        [
            "refresh",
            warehouse_arg,
            lookups_arg,
            f"--feed={tmp_path}/feed",
            f"--date={DAY_1}",
        ]
    )
    cli.main(["snapshot", warehouse_arg, "--date=2024-05-31"])
    cli.main(["replay-quarantine", warehouse_arg, lookups_arg])
    cli.main(
        [
            "report",
            warehouse_arg,
            "snapshot_totals",
            f"--output={tmp_path}/totals",
            "--format=csv",
        ]
    )
    totals_df = spark.read.csv(f"{tmp_path}/totals", header=True)
    assert collect_sorted_rows(totals_df, "snapshot_date", "row_count") == [
        ("2024-04-30", "2"),
        ("2024-05-31", "1"),
    ]

    cli.main(["report", warehouse_arg, "log", "--rows=500"])
    assert "insert register.csv into hospital" in capsys.readouterr().out


@pytest.fixture(scope="module")
def stored(spark, odd_dir) -> StoredStar:
    warehouse = Warehouse.temporary(spark)
    path_args = (
        f"--warehouse={warehouse.root}",
        f"--lookups={odd_dir}",
        f"--landed={odd_dir}",
    )
    cli.main(["backfill", "--at-once", *path_args])
    return StoredStar(warehouse)


@pytest.fixture(scope="module")
def derived(spark, odd_dir) -> FeedStarSchema:
    return FeedStarSchema(spark, odd_dir).computing_once(
        "delivered_hospitals", "county_versions", "state_history"
    )


@pytest.mark.parametrize(
    "name", [name for name in cli.REPORTS if name not in STORED_TABLE_ONLY_REPORTS]
)
def test_warehouse_report_matches_feed_derived_report(stored, derived, name):
    report = cli.REPORTS[name]
    assert_same_rows(report(stored).collect(), report(derived).collect())
