"""Hospital models: expected ratings, rating predictions for unrated hospitals, and exit probabilities."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.functions.dates import date_literal, next_date_in, date_position
from caremart.functions.numbers import clamp
from caremart.models.features import (
    feature_array,
    one_hot,
    with_linear_prediction,
    with_missing_indicator,
)
from caremart.models.fixed_effects import with_fixed_effects_fit
from caremart.plans.hospitals import (
    HospitalRules,
    clean_hospitals,
    deduplicate_per_delivery,
)
from caremart.plans.star import FeedStarSchema, StarSchema
from caremart.reports.scorecard import measure_count
from caremart.schemas import COMPARED_GROUPS, OUTCOMES
from caremart.sources.inputs import get_snapshot_dates, filter_by_snapshot_dates

STAR_RATINGS = range(1, 6)


def hospital_expected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hospital's expected rating from its county, ownership and type, for fair comparison."""
    return fit_expected_ratings(FeedStarSchema(spark, data_dir))


def hospital_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings from quality measure counts, so that unrated hospitals can be scored."""
    star = FeedStarSchema(spark, data_dir)
    return predict_ratings(star.hospital_feed, star.rules)


def hospital_exit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each hospital's probability of missing the next delivery, as an early warning of closures."""
    star = FeedStarSchema(spark, data_dir)
    return predict_exits(star.hospital_feed, star.rules)


def fit_expected_ratings(star: StarSchema) -> DataFrame:
    """Fit the latest snapshot's ratings by least squares on county, ownership group and hospital type."""
    join_keys = ["snapshot_date", "facility_id"]
    factors = ["ownership_group", "hospital_type"]
    latest_fact = star.latest_hospital_fact()
    delivered = filter_by_snapshot_dates(
        star.delivered_hospitals, get_snapshot_dates(latest_fact)
    )
    rated = delivered.filter(_valid_star_rating().isNotNull()).drop("hospital_type")
    ratings = latest_fact.join(rated, join_keys).select(
        "facility_id", "fips_code", *factors, "overall_rating"
    )
    return with_fixed_effects_fit(
        ratings, "overall_rating", "fips_code", factors, "expected_rating"
    )


def predict_ratings(feed: DataFrame, rules: HospitalRules) -> DataFrame:
    """Regress past ratings on how measures compare with the benchmark, and predict the latest delivery."""
    features = _hospital_category_features(rules)
    for group in COMPARED_GROUPS:
        better, same, worse = (measure_count(group, outcome) for outcome in OUTCOMES)
        # Additive smoothing shrinks the shares of hospitals with few measures towards "no different".
        smoothed_total = better + same + worse + 2
        features += [
            better / smoothed_total,
            *with_missing_indicator(worse / smoothed_total),
        ]
    cleaned = clean_hospitals(feed, rules).filter("facility_id IS NOT NULL")
    examples = deduplicate_per_delivery(cleaned, with_quality=True).select(
        "snapshot_date",
        "facility_id",
        _valid_star_rating().alias("label"),
        feature_array(features),
    )
    return with_linear_prediction(
        examples,
        LinearRegression(regParam=1e-4, solver="normal"),
        train=F.col("snapshot_date")
        < _nth_latest_delivery(get_snapshot_dates(cleaned), 1),
        response=lambda rating: clamp(rating, STAR_RATINGS[0], STAR_RATINGS[-1]),
        name="predicted_rating",
    ).selectExpr("facility_id", "label AS rating", "predicted_rating")


def predict_exits(feed: DataFrame, rules: HospitalRules) -> DataFrame:
    """Fit a logistic regression for absence from the next delivery, and score the last two deliveries.

    The second-to-last delivery is held out, so its known outcomes can be used to evaluate the model.
    """
    delivery_dates = get_snapshot_dates(feed)
    join_keys = ["facility_id", "snapshot_date"]
    snapshot_date = F.col("snapshot_date")
    facility_window = Window.partitionBy("facility_id").orderBy(snapshot_date)
    next_date = next_date_in(snapshot_date, delivery_dates)
    delivery_number = date_position(snapshot_date, delivery_dates)
    facility_snapshots = feed.select(*join_keys).dropna().distinct()
    presence_flags = facility_snapshots.withColumns(
        {
            "exited": F.when(
                next_date.isNotNull(),
                ~F.lead(snapshot_date).over(facility_window).eqNullSafe(next_date),
            ),
            "newcomer": (F.row_number().over(facility_window) == 1)
            & (delivery_number > 1),
            "returned": delivery_number - F.lag(delivery_number).over(facility_window)
            > 1,
        }
    )
    tenure_features = [F.col("newcomer"), F.col("returned")]
    features = feature_array(
        [
            *_hospital_category_features(rules),
            *one_hot("overall_rating", STAR_RATINGS),
            *tenure_features,
        ]
    )
    examples = (
        deduplicate_per_delivery(clean_hospitals(feed, rules))
        .join(presence_flags, join_keys)
        .select(
            *join_keys,
            "exited",
            F.col("exited").cast("double").alias("label"),
            features
        )
    )
    return with_linear_prediction(
        examples,
        LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4, family="binomial"),
        train=snapshot_date < _nth_latest_delivery(delivery_dates, 2),
        response=lambda log_odds: 1 / (1 + F.exp(-log_odds)),
        name="exit_probability",
    ).select("snapshot_date", "facility_id", "exited", "exit_probability")


def _valid_star_rating() -> Column:
    rating = F.col("overall_rating")
    return F.when(rating.between(STAR_RATINGS[0], STAR_RATINGS[-1]), rating)


def _nth_latest_delivery(delivery_dates: Sequence[date], n: int) -> Column:
    """Return the earliest of the last ``n`` delivery dates as a literal."""
    return date_literal(min(delivery_dates[-n:], default=date.min))


def _hospital_category_features(rules: HospitalRules) -> list[Column]:
    return [
        F.col("emergency_flag"),
        *with_missing_indicator(F.col("birthing_friendly_flag")),
        *one_hot("ownership_group", rules.ownership.labels),
        *one_hot("hospital_type_normalized", rules.types.labels),
    ]
