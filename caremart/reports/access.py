"""Reports on access to care: hospital coverage by area and hospital type."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.dates import next_date_in
from caremart.functions.numbers import per_100k, total, unrounded_mean
from caremart.operators.ranking import with_row_number
from caremart.operators.scd import get_versions_as_of
from caremart.plans.counties import drop_state_totals
from caremart.plans.star import StarSchema
from caremart.reports.risk import score_counties
from caremart.sources.inputs import get_snapshot_dates, filter_by_snapshot_dates
from caremart.sources.scratch import materialize

NON_PROFIT = "NON_PROFIT"


def nonprofit_access_ranking(
    star: StarSchema, snapshot: date | None = None
) -> DataFrame:
    """Rank states by non-profit hospitals per 100,000 residents, ascending, using current population.

    States with none are omitted. The window holds one row per state and snapshot, regardless of feed size.
    """
    fact_df = (
        star.state_fact
        if snapshot is None
        else filter_by_snapshot_dates(star.state_fact, [snapshot])
    )
    count = F.col("hospital_count")
    population = F.col("population")
    rank_window = Window.orderBy(
        F.try_divide(count, population).asc_nulls_last(), "state_code", "snapshot_date"
    )
    return (
        fact_df.filter(F.col("ownership_group") == NON_PROFIT)
        .drop("population")
        .join(star.states, "state_code")
        .select(
            F.row_number().over(rank_window).cast("bigint").alias("rank"),
            "snapshot_date",
            "state_code",
            "state_name",
            count.alias("non_profit_hospital_count"),
            population,
            per_100k(count, population, "decimal(20,2)").alias(
                "non_profit_hospitals_per_100k"
            ),
        )
        .orderBy("rank")
    )


def nonprofit_access_trend(star: StarSchema) -> DataFrame:
    """Compute the change in each state's non-profit hospitals per 100,000 residents between snapshots."""
    rate, change = F.col("per_100k"), F.col("change")
    state_window = Window.partitionBy("state_code").orderBy("snapshot_date")
    direction = (
        F.when(change > 0, "improving")
        .when(change < 0, "worsening")
        .when(change == 0, "flat")
    )
    return (
        star.state_fact.groupBy("snapshot_date", "state_code")
        .agg(
            _count_non_profit_hospitals().alias("non_profit_hospital_count"),
            per_100k(
                _count_non_profit_hospitals(), F.max("population"), "decimal(20,2)"
            ).alias("per_100k"),
        )
        .withColumn("change", rate - F.lag(rate).over(state_window))
        .withColumn("direction", direction)
    )


def fact_drill_across(star: StarSchema) -> DataFrame:
    """Join both fact tables on snapshot date and state, aggregating each first to avoid join fan-out."""
    join_keys = ["snapshot_date", "state_code"]
    registered_df = star.state_fact.groupBy(*join_keys).agg(
        F.sum("hospital_count").alias("registered_hospitals"),
        _count_non_profit_hospitals().alias("non_profit_hospitals"),
    )
    scored_df = (
        star.hospital_fact("state_code")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("scored_hospitals"),
            F.sum("high_risk_area").alias("high_risk_hospitals"),
            unrounded_mean("risk_access_index").alias("avg_risk"),
        )
    )
    return (
        registered_df.join(scored_df, join_keys, "left")
        .fillna(0, subset=["scored_hospitals", "high_risk_hospitals"])
        .withColumn(
            "scored_share", F.try_divide("scored_hospitals", "registered_hospitals")
        )
    )


def access_cube(star: StarSchema) -> DataFrame:
    """Aggregate the hospital fact table per snapshot by region, type and income band, with all subtotals.

    ``totalled`` is a bitmask of the rolled-up dimensions: region (4), type (2) and income band (1). Rows are
    pre-aggregated by county, so only those aggregates are replicated across the eight grouping sets.
    """
    dimensions = ("census_region", "hospital_type", "income_band")
    county_totals_df = (
        star.hospital_fact("state_code", "income_band")
        .groupBy(
            "snapshot_date", "state_code", "hospital_type", "income_band", "fips_code"
        )
        .agg(
            F.sum("high_risk_area").alias("high_risk"),
            F.sum("risk_access_index").alias("risk"),
            *_supply_aggregates()
        )
        .join(star.regions, "state_code", "left")
    )
    subsets = (
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    )
    grouping_sets = [["snapshot_date", *subset] for subset in subsets]
    cube_df = county_totals_df.groupingSets(
        grouping_sets, "snapshot_date", *dimensions
    ).agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.sum("hospitals").alias("hospitals"),
        F.count_distinct("fips_code").alias("counties"),
        F.sum("high_risk").alias("high_risk_hospitals"),
        (F.sum("risk").cast("double") / F.sum("hospitals")).alias("avg_risk"),
        _mean_quality(),
    )
    leading_cols = ("snapshot_date", "totalled")
    return cube_df.select(
        *leading_cols, *(name for name in cube_df.columns if name not in leading_cols)
    )


def hospital_deserts(star: StarSchema) -> DataFrame:
    """Return counties lacking any hospital, emergency services or birthing-friendly care in the latest snapshot."""
    count_exprs = {
        "hospitals": F.count("*"),
        "emergency_hospitals": F.count_if("emergency_flag_2025"),
        "birthing_hospitals": F.count_if("birthing_friendly_flag_2025"),
    }
    supply_df = (
        star.latest_hospital_fact()
        .join(star.hospitals, "facility_id")
        .groupBy("fips_code")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    gap = (
        F.when(F.col("hospitals") == 0, "no hospital")
        .when(F.col("emergency_hospitals") == 0, "no emergency")
        .when(F.col("birthing_hospitals") == 0, "no birthing")
    )
    return (
        score_counties(star)
        .drop("high_risk_area")
        .join(supply_df, "fips_code", "left")
        .fillna(0, subset=list(count_exprs))
        .withColumn("gap", gap)
        .filter("gap IS NOT NULL")
    )


def county_emergency_losses(star: StarSchema) -> DataFrame:
    """Return counties that lost their last emergency hospital between snapshots, and when coverage was restored."""
    supply_df = _aggregate_county_supply(star)
    window = Window.partitionBy("fips_code").orderBy("snapshot_date")
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    snapshot_date = F.col("snapshot_date")
    has_emergency = F.col("emergency_hospitals") > 0
    next_snapshot = next_date_in(snapshot_date, get_snapshot_dates(supply_df))
    next_hospital_count = F.when(
        F.lead(snapshot_date).over(window) == next_snapshot,
        F.lead("hospitals").over(window),
    )
    return (
        supply_df.select(
            "fips_code",
            next_snapshot.alias("snapshot_date"),
            F.col("emergency_hospitals").alias("emergency_before"),
            next_hospital_count.otherwise(0).alias("hospitals_left"),
            F.min(F.when(has_emergency, snapshot_date))
            .over(following_window)
            .alias("restored_on"),
        )
        .filter("emergency_before > 0 AND snapshot_date IS NOT NULL")
        .filter("restored_on IS DISTINCT FROM snapshot_date")
    )


def income_decile_access(star: StarSchema) -> DataFrame:
    """Aggregate hospital supply and quality by snapshot and county income decile (1 is the lowest income)."""
    supply_df = _aggregate_county_supply(star)
    join_keys = ["snapshot_date", "fips_code"]
    income_col = "median_household_income"
    county_df = get_versions_as_of(
        drop_state_totals(star.county_versions), get_snapshot_dates(supply_df)
    )
    ranked_df = with_row_number(
        county_df.select(*join_keys, income_col),
        [income_col, "fips_code"],
        "position",
        ["snapshot_date"],
        size_as="ranked",
    )
    return (
        ranked_df.join(supply_df, join_keys, "left")
        .groupBy(
            "snapshot_date",
            F.expr("int(10 * (position - 1) DIV ranked + 1)").alias("decile"),
        )
        .agg(
            F.count("*").alias("counties"),
            F.min(income_col).alias("min_income"),
            F.max(income_col).alias("max_income"),
            total("hospitals").alias("hospitals"),
            total("emergency_hospitals").alias("emergency_hospitals"),
            F.count_if(F.col("hospitals").isNull()).alias("counties_without_hospital"),
            _mean_quality(),
        )
    )


def _count_non_profit_hospitals() -> Column:
    return total(
        F.when(F.col("ownership_group") == NON_PROFIT, F.col("hospital_count"))
    )


def _aggregate_county_supply(star: StarSchema) -> DataFrame:
    return materialize(
        star.hospital_fact()
        .groupBy("snapshot_date", "fips_code")
        .agg(*_supply_aggregates())
    )


def _supply_aggregates() -> list[Column]:
    """Return additive aggregates of fact rows that can be rolled up further."""
    return [
        F.count("*").alias("hospitals"),
        F.count_if(F.col("availability_score") == 1).alias("emergency_hospitals"),
        F.sum("quality_score").alias("quality"),
        F.count("quality_score").alias("with_quality"),
    ]


def _mean_quality() -> Column:
    return F.try_divide(F.sum("quality").cast("double"), F.sum("with_quality")).alias(
        "avg_quality"
    )
