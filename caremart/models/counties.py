"""County models: nearest peers, k-means segments, a deprivation index and income imputation."""

import math
from datetime import date
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import date_literal
from caremart.functions.numbers import clamp
from caremart.functions.scores import risk_access_index
from caremart.functions.text import as_double
from caremart.models.features import (
    feature_array,
    standardize_columns,
    with_linear_prediction,
    with_missing_indicator,
)
from caremart.operators.joins import skew_safe_join
from caremart.operators.neighbours import find_nearest_neighbours
from caremart.plans.counties import get_current_counties
from caremart.plans.star import FeedStarSchema
from caremart.schemas import MEASURE_ATTRIBUTES, MEASURES
from caremart.session import run_concurrently
from caremart.sources.inputs import get_snapshot_dates, read_input
from caremart.sources.scratch import materialize

NUM_PEERS = 5
NUM_SEGMENTS = 6
SEGMENT_ATTEMPTS = 3

# Feed attributes used to predict median household income, and the valid income range.
OTHER_INCOME_COLUMNS = ("MedHHInc", "PerCapitaInc")
POVERTY_RATE_COLUMNS = (
    "PCTPOVALL",
    "PCTPOV017",
    "Poverty_Rate_ACS",
    "Poverty_Rate_0_17_ACS",
    "Deep_Pov_All",
    "Deep_Pov_Children",
)
INCOME_RANGE = (1, 1_000_000)


def county_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five economically similar counties for every county, as benchmarks for its access to care."""
    return find_nearest_peers(FeedStarSchema(spark, data_dir).county_versions)


def county_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counties into six economic segments, as an alternative to manually defined bands."""
    return segments(FeedStarSchema(spark, data_dir).county_versions)


def county_deprivation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a PCA deprivation score from the four measures, alongside the manually weighted risk index."""
    return compute_deprivation_index(FeedStarSchema(spark, data_dir).county_versions)


def county_income_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict income for each FIPS code in the latest delivery, to impute missing or invalid values."""
    return impute_incomes(read_input(spark, data_dir, "county_dock"))


def find_nearest_peers(versions: DataFrame, n_peers: int = NUM_PEERS) -> DataFrame:
    """Find each current county's exact nearest neighbours on the standardized measures."""
    points = _standardize_counties(versions).selectExpr("fips_code AS id", "position")
    return find_nearest_neighbours(points, n_peers).toDF(
        "fips_code", "peer_rank", "peer_fips", "distance"
    )


def segments(versions: DataFrame, n_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each current county's k-means segment and its distance to that segment's centroid.

    Sentinel values can trap k-means in a poor local optimum, so the lowest-cost model from several seeds is kept.
    There are fewer than ``n_segments`` segments only if there are fewer distinct feature vectors.
    """
    counties = _standardize_counties(versions).withColumn(
        "features", array_to_vector(F.col("position"))
    )
    n_segments = counties.select("position").distinct().limit(n_segments).count()
    if n_segments < 2:
        return counties.selectExpr(
            "fips_code", "state_code", "0 AS segment", "0D AS distance"
        )
    estimators = (
        KMeans(k=n_segments, seed=seed, maxIter=200, tol=1e-3, predictionCol="segment")
        for seed in range(SEGMENT_ATTEMPTS)
    )
    models = run_concurrently(
        versions.sparkSession,
        *(partial(estimator.fit, counties) for estimator in estimators),
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        counties
    )

    coordinates = _coordinate_columns()
    centroids = assignments.groupBy("segment").agg(
        F.array(*map(F.avg, coordinates)).alias("centre")
    )
    distance = F.sqrt(
        sum(
            (value - F.col("centre")[axis]) ** 2
            for axis, value in enumerate(coordinates)
        )
    )
    return skew_safe_join(assignments, centroids, ["segment"]).select(
        "fips_code", "state_code", "segment", distance.alias("distance")
    )


def compute_deprivation_index(versions: DataFrame) -> DataFrame:
    """Score each current county on the first principal component, oriented to increase with poverty."""
    counties = _standardize_counties(versions)
    coordinates = _coordinate_columns()
    covariances = counties.agg(
        *(F.zeroifnull(F.avg(a * b)) for a in coordinates for b in coordinates)
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.array(list(covariances)).reshape(len(coordinates), len(coordinates))
    )

    score = explained_share = F.lit(None).cast("double")
    if eigenvalues[-1] > 0:
        weights = eigenvectors[:, -1] * math.copysign(
            1, eigenvectors[MEASURES.index("poverty_rate"), -1]
        )
        score = sum(
            value * weight
            for value, weight in zip(coordinates, weights.tolist(), strict=True)
        )
        explained_share = F.lit(float(eigenvalues[-1] / eigenvalues.sum()))
    return counties.select(
        "fips_code",
        risk_access_index().alias("risk_access_index"),
        score.alias("deprivation"),
        explained_share.alias("explained_share"),
    )


def impute_incomes(county_feed: DataFrame) -> DataFrame:
    """Regress log income on the other attributes in past deliveries, and predict the latest delivery."""
    target = MEASURE_ATTRIBUTES["median_household_income"]
    parsed = county_feed.filter("fips_code IS NOT NULL").withColumn(
        "figure", as_double(F.col("value"))
    )
    pivoted = parsed.groupBy("snapshot_date", "fips_code").agg(
        *(
            F.max(F.when(F.col("attribute") == attribute, F.col("figure"))).alias(
                attribute
            )
            for attribute in (target, *OTHER_INCOME_COLUMNS, *POVERTY_RATE_COLUMNS)
        )
    )
    reported_income = _within(target, *INCOME_RANGE)
    examples = pivoted.select(
        "snapshot_date",
        "fips_code",
        reported_income.alias("reported_income"),
        F.log(reported_income).alias("label"),
        _income_features(),
    )
    return with_linear_prediction(
        examples,
        LinearRegression(regParam=1e-5, solver="normal"),
        train=F.col("snapshot_date")
        < date_literal(max(get_snapshot_dates(county_feed), default=date.min)),
        response=lambda log_income: clamp(F.exp(log_income), *INCOME_RANGE),
        name="predicted_income",
    ).select("fips_code", "reported_income", "predicted_income")


def _standardize_counties(versions: DataFrame) -> DataFrame:
    counties = materialize(
        get_current_counties(versions).select("fips_code", "state_code", *MEASURES)
    )
    return counties.withColumn("position", standardize_columns(counties, MEASURES))


def _coordinate_columns() -> list[Column]:
    return [F.col("position")[axis] for axis in range(len(MEASURES))]


def _within(attribute: str, low: float, high: float) -> Column:
    return F.when(F.col(attribute).between(low, high), F.col(attribute))


def _income_features() -> Column:
    """Build log features from in-range values. A rate below 1 is most likely a fraction and counts as missing.

    Fallback features repeat a predictor where a better one is missing, so it can get more weight in those rows.
    """
    household, per_capita = (
        F.log(_within(name, 1_000, INCOME_RANGE[1]) / 50_000)
        for name in OTHER_INCOME_COLUMNS
    )
    poverty_rates = [F.log(_within(name, 1, 100) / 10) for name in POVERTY_RATE_COLUMNS]
    fallbacks = [
        F.when(household.isNull(), per_capita),
        F.when(per_capita.isNull(), household),
        F.when(household.isNull() & per_capita.isNull(), poverty_rates[0]),
    ]
    values = (household, per_capita, *poverty_rates, *fallbacks)
    return feature_array(
        feature for value in values for feature in with_missing_indicator(value)
    )
