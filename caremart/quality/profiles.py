"""Exact data profiles of the raw feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.numbers import total
from caremart.functions.text import is_blank, is_numeric
from caremart.operators.grouping import most_frequent
from caremart.operators.joins import skew_safe_join
from caremart.operators.ranking import compute_exact_medians
from caremart.plans.counties import PLACE_KEY, cast_measures
from caremart.plans.star import FeedStarSchema
from caremart.schemas import COUNTY_COLUMNS, MEASURES, REGISTER_COLUMNS
from caremart.sources.inputs import read_input
from caremart.sources.scratch import materialize

# Outlier threshold in median absolute deviations (MAD), and the minimum group size it applies to.
OUTLIER_DEVIATIONS = 5
MIN_GROUP_SIZE = 5


def numeric_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric, non-numeric and null values per county attribute and delivery, with the top invalid value."""
    county_df = read_input(spark, data_dir, "county_dock")
    group_keys = ["snapshot_date", "attribute"]
    numeric, count = F.col("numeric"), F.col("count")
    counts_df = (
        county_df.withColumn("numeric", is_numeric(F.col("value")))
        .groupBy(*group_keys, numeric, F.when(~numeric, F.col("value")).alias("junk"))
        .count()
    )
    return counts_df.groupBy(*group_keys).agg(
        total(F.when(numeric, count)).alias("numeric_count"),
        total(F.when(~numeric, count)).alias("non_numeric_count"),
        total(F.when(numeric.isNull(), count)).alias("null_count"),
        most_frequent("junk", "count", among=~numeric).alias("commonest_bad_value"),
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of both feeds per delivery to detect drift before a load."""
    hospital_profile_df, county_profile_df = (
        profile_text(read_input(spark, data_dir, table), columns).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, columns in (
            ("hospital_feed", REGISTER_COLUMNS),
            ("county_dock", COUNTY_COLUMNS),
        )
    )
    return hospital_profile_df.union(county_profile_df)


def profile_text(feed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank and distinct counts, max length and most frequent value per delivery and column.

    All metrics derive from (column, value) counts computed in a single scan. Columns are shuffled
    as positional indexes and mapped back to names at the end.
    """
    unpivoted_df = feed_df.select(
        "snapshot_date", F.posexplode(F.array(*columns)).alias("column", "value")
    )
    counts_df = unpivoted_df.groupBy("snapshot_date", "column", "value").count()
    value, count = F.col("value"), F.col("count")
    return (
        counts_df.groupBy("snapshot_date", "column")
        .agg(
            F.sum(count).alias("row_count"),
            total(F.when(value.isNull(), count)).alias("null_count"),
            total(F.when(is_blank(value), count)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent("value", "count", among=value.isNotNull()).alias("top_value"),
            F.max(F.when(value.isNotNull(), count)).alias("top_count"),
        )
        .withColumn("column", F.get(F.lit(list(columns)), "column"))
        .withColumnRenamed("column", "column_name")
    )


def county_measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return county measures that pass validation but are outliers in their state, such as sentinels or fractions."""
    return find_measure_outliers(FeedStarSchema(spark, data_dir).clean_counties)


def find_measure_outliers(clean_df: DataFrame) -> DataFrame:
    """Find outliers in clean county rows using the median absolute deviation per delivery, state and measure."""
    group_keys = ["snapshot_date", "state_code", "measure"]
    county_keys = ["fips_code", "county_name"]
    typed_df = materialize(
        clean_df.withColumns(cast_measures()).select(*PLACE_KEY, *MEASURES)
    )
    measures_df = typed_df.unpivot(
        list(PLACE_KEY), list(MEASURES), "measure", "measure_value"
    )

    medians_df = compute_exact_medians(
        measures_df, group_keys, "measure_value", county_keys, "state_median"
    )
    medians_df = materialize(
        medians_df.filter(F.col("group_size") >= MIN_GROUP_SIZE).drop("group_size")
    )
    deviations_df = skew_safe_join(measures_df, medians_df, group_keys).withColumn(
        "deviation", F.abs(F.col("measure_value") - F.col("state_median"))
    )
    mad_df = compute_exact_medians(
        deviations_df, group_keys, "deviation", county_keys, "mad"
    ).filter("mad > 0")
    return (
        skew_safe_join(deviations_df, mad_df, group_keys)
        .filter(F.col("deviation") > OUTLIER_DEVIATIONS * F.col("mad"))
        .selectExpr(
            *PLACE_KEY,
            "measure",
            "double(measure_value)",
            "double(state_median)",
            "double(mad)",
        )
    )
