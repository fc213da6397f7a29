"""Helpers for feature engineering and fitting MLlib estimators."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.sources.scratch import materialize_counted


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array of the columns' z-scores, using 0 for constant columns."""
    values = [F.col(name).cast("double") for name in columns]
    stats = df.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in values)
    ).first()
    return F.array(
        *(
            (value - mean) / stddev if has_variance else F.lit(0.0)
            for value, (mean, stddev, has_variance) in zip(values, stats, strict=True)
        )
    )


def with_missing_indicator(value: Column) -> list[Column]:
    """Return the value and a null indicator, so that a linear model can learn the effect of a missing value."""
    return [value, value.isNull()]


def one_hot(column: str, labels: Iterable) -> list[Column]:
    """One-hot encode a column as one boolean feature per label."""
    return [F.col(column) == label for label in labels]


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into a ``features`` array of doubles, filling nulls with 0."""
    zero = F.lit(0.0)
    return F.array(
        *(F.coalesce(feature.cast("double"), zero) for feature in features)
    ).alias("features")


def with_linear_prediction(
    examples: DataFrame,
    estimator: LinearRegression | LogisticRegression,
    train: Column,
    response: Callable[[Column], Column],
    name: str,
) -> DataFrame:
    """Fit a linear model on the labelled rows matching ``train``; return the held-out rows with predictions.

    ``examples`` has a ``label`` and a ``features`` array, and is materialized once. ``response`` maps the
    linear predictor to the prediction, which is null if there are no training rows. The predictor is a plain
    column expression, so scoring runs in generated code and no model object is serialized to the executors.
    """
    is_training_row = train & F.col("label").isNotNull()
    materialized, training_count = materialize_counted(examples, is_training_row)
    if not training_count:
        return materialized.filter(~train).withColumn(name, F.lit(None).cast("double"))
    features = F.col("features")
    model = estimator.fit(
        materialized.filter(is_training_row).withColumn(
            "features", array_to_vector(features)
        )
    )
    terms = (
        features[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return materialized.filter(~train).withColumn(
        name, response(sum(terms, F.lit(model.intercept)))
    )
