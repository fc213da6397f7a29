"""Approximate data profiles. Each uses a single scan and shuffles only fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.numbers import total
from caremart.functions.text import as_double
from caremart.session import coalesce_partitions
from caremart.sources.inputs import read_input

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

DOMINANCE_COLUMNS = (
    "county_parish",
    "zip_code",
    "telephone_number",
    "hospital_type",
    "hospital_ownership",
)
DOMINANT_SHARE = 0.0015
# This many counters keep the count error below 0.025% of the row count.
MAX_TRACKED_VALUES = 10_000


def approx_distinct_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct facilities per state and delivery, per state, per delivery and overall with HyperLogLog.

    Coarser levels merge the finest level's sketches, which avoids replicating feed rows per grouping set.
    """
    feed_df = _scan(spark, data_dir, "hospital_feed")
    keys = ["state_code", "snapshot_date"]
    sketches_df = feed_df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("facility_id", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    agg_exprs = (
        total("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("facilities"),
    )
    level = F.get(
        F.lit(["state_snapshot", "state", "snapshot"]), F.grouping_id().cast("int")
    )
    subtotals_df = sketches_df.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        level.alias("level"), *agg_exprs
    )
    total_df = sketches_df.agg(F.lit("all").alias("level"), *agg_exprs)
    return subtotals_df.unionByName(total_df, allowMissingColumns=True).select(
        "level", *keys, "row_count", "facilities"
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each county attribute per delivery, as a basis for band thresholds."""
    county_df = _scan(spark, data_dir, "county_dock")
    numeric_df = county_df.select(
        "snapshot_date", "attribute", as_double(F.col("value")).alias("number")
    ).dropna()
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summary_df = numeric_df.groupBy("snapshot_date", "attribute").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx("number", probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    return summary_df.select(
        "*", F.explode(by_percentile).alias("percentile", "estimate")
    ).select("snapshot_date", "attribute", "percentile", "value_count", "estimate")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in hospital feed columns, such as skewed join keys, placeholders and common labels."""
    feed_df = _scan(spark, data_dir, "hospital_feed")
    values_df = feed_df.unpivot(
        [], list(DOMINANCE_COLUMNS), "column_name", "value"
    ).dropna()
    max_candidates = int(1 / DOMINANT_SHARE) + 1
    summary_df = values_df.groupBy("column_name").agg(
        F.expr(f"approx_top_k(value, {max_candidates}, {MAX_TRACKED_VALUES})").alias(
            "top"
        ),
        F.count("*").alias("non_null_rows"),
    )
    candidates_df = summary_df.select(
        "column_name",
        F.inline("top").alias("column_value", "estimated_count"),
        "non_null_rows",
    )
    return candidates_df.filter(
        F.col("estimated_count") >= DOMINANT_SHARE * F.col("non_null_rows")
    )


def _scan(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and coalesce its partitions, since one reducer merges a group's sketches from every task."""
    return coalesce_partitions(read_input(spark, data_dir, table))
