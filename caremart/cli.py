"""The command line: load a stored warehouse, repair it and report from it."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caremart.functions.scores import FRACTION_THRESHOLDS, PERCENT_THRESHOLDS
from caremart.matching import counties, facilities
from caremart.quality import audits
from caremart.reports import access, changes, risk
from caremart.session import build_session
from caremart.sources.inputs import Lookups, read_input
from caremart.sources.seeds import write_seed_lookups
from caremart.warehouse import facts, repairs, violations
from caremart.warehouse.audit import Load
from caremart.warehouse.layout import Warehouse
from caremart.warehouse.loader import Loader
from caremart.warehouse.stored_star import StoredStar

REPORTS: dict[str, Callable[[StoredStar], DataFrame]] = {
    "nonprofit_access_ranking": access.nonprofit_access_ranking,
    "nonprofit_access_trend": access.nonprofit_access_trend,
    "fact_drill_across": access.fact_drill_across,
    "access_cube": access.access_cube,
    "hospital_deserts": access.hospital_deserts,
    "county_emergency_losses": access.county_emergency_losses,
    "income_decile_access": access.income_decile_access,
    "risk_by_poverty_band": risk.risk_by_poverty_band,
    "top_risk_hospitals": risk.top_risk_hospitals,
    "county_risk_stats": risk.county_risk_stats,
    "county_risk_rank": risk.county_risk_rank,
    "county_risk_scores": risk.county_risk_scores,
    "poverty_band_income": risk.poverty_band_income,
    "poverty_threshold_comparison": risk.poverty_threshold_comparison,
    "risk_quality_correlation": risk.risk_quality_correlation,
    "hospital_prior_vs_current": changes.hospital_prior_vs_current,
    "ownership_conversions": changes.ownership_conversions,
    "county_band_migration": changes.county_band_migration,
    "county_as_of_lookup": changes.county_as_of_lookup,
    "hospital_county_match": counties.match_counties,
    "county_name_suggestions": counties.suggest_counties,
    "hospital_dim_drift": audits.stale_hospital_values,
    "facility_golden_records": lambda star: facilities.master_records(
        star.delivered_hospitals
    ),
    "orphaned_facts": lambda star: audits.orphaned_facts(star.warehouse),
    "broken_constraints": lambda star: violations.check_warehouse(star.warehouse),
    "snapshot_totals": lambda star: facts.snapshot_totals(star.warehouse),
    "log": lambda star: star.warehouse.log.read().orderBy("log_id", ascending=False),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _init_lookups(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write starter lookup tables, leaving existing ones alone."""
    write_seed_lookups(spark, options.lookups)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one delivery of CSV files."""
    _create_loader(spark, options).refresh(options.feed, options.date)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all unfinished deliveries of landed feeds."""
    loader = _create_loader(spark, options)
    feed_dfs = (
        read_input(spark, options.landed, table)
        for table in ("hospital_feed", "county_dock")
    )
    (loader.catch_up if options.at_once else loader.backfill)(*feed_dfs)


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load both facts for a date from the stored dimensions."""
    with Load(_create_warehouse(spark, options), [options.date]) as load:
        facts.load_both_facts(load)


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retry the latest delivery's quarantined hospitals under the current lookups, and load the recovered."""
    loader = _create_loader(spark, options)
    with Load(
        loader.warehouse, loader.warehouse.hospital_dim.deliveries()[-1:]
    ) as load:
        repairs.replay_quarantined_hospitals(load, loader.rules)
        loader.merge_dimensions(load)
        facts.load_both_facts(load)


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take a faulty delivery back out of the dimensions and facts."""
    repairs.withdraw_delivery(
        _create_warehouse(spark, options), Lookups(spark, options.lookups), options.date
    )


def _reclassify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply new ownership and type rules to all stored deliveries."""
    rules = Lookups(spark, options.rules)
    repairs.reclassify(
        _create_warehouse(spark, options), rules.ownership_map, rules.type_map
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a report of the stored warehouse, or write it to a new folder."""
    report_df = REPORTS[options.name](StoredStar(_create_warehouse(spark, options)))
    if options.output:
        report_df.write.options(header="true", escape='"').save(
            options.output, format=options.format
        )
    else:
        report_df.show(options.rows, truncate=False)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        options.warehouse,
        PERCENT_THRESHOLDS if options.percent_thresholds else FRACTION_THRESHOLDS,
    )


def _create_loader(spark: SparkSession, options: argparse.Namespace) -> Loader:
    return Loader(
        _create_warehouse(spark, options),
        Lookups(spark, options.lookups),
        options.lenient,
    )


def _build_parser() -> argparse.ArgumentParser:
    lookup_args, warehouse_args, validation_args, date_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lookup_args.add_argument("--lookups", required=True, help="folder of lookup tables")
    warehouse_args.add_argument("--warehouse", required=True, help="warehouse folder")
    warehouse_args.add_argument(
        "--percent-thresholds", action="store_true", help="band poverty at 10 and 20"
    )
    validation_args.add_argument(
        "--lenient", action="store_true", help="let incomplete county rows through"
    )
    date_args.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="snapshot date, as YYYY-MM-DD",
    )

    parser = argparse.ArgumentParser(prog="caremart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("init-lookups", _init_lookups, lookup_args)
    refresh = add_command(
        "refresh", _refresh, warehouse_args, lookup_args, validation_args, date_args
    )
    refresh.add_argument(
        "--feed", required=True, help="folder holding <date>/hospital and <date>/county"
    )
    backfill = add_command(
        "backfill", _backfill, warehouse_args, lookup_args, validation_args
    )
    backfill.add_argument(
        "--landed", required=True, help="folder holding hospital_feed and county_dock"
    )
    backfill.add_argument(
        "--at-once", action="store_true", help="merge all deliveries in one pass"
    )
    add_command("snapshot", _snapshot, warehouse_args, date_args)
    add_command(
        "replay-quarantine", _replay, warehouse_args, lookup_args, validation_args
    )
    add_command("withdraw", _withdraw, warehouse_args, lookup_args, date_args)
    reclassify = add_command("reclassify", _reclassify, warehouse_args)
    reclassify.add_argument(
        "--rules",
        required=True,
        help="folder holding the new ownership_map and type_map",
    )
    report = add_command("report", _report, warehouse_args)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=f"one of: {', '.join(REPORTS)}"
    )
    report.add_argument("--rows", type=int, default=60, help="rows to show")
    report.add_argument("--output", help="folder to write the whole report to")
    report.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    return parser
