"""Score document quality with gradient-boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from caremart.llm.batches import to_list_array, apply_text_udf
from caremart.llm.boosted_trees import (
    BoostingConfig,
    BoostedTreesModel,
    train_boosted_trees,
)
from caremart.llm.sampling import limit_by_hash, sample_labelled_texts
from caremart.llm.text_statistics import compute_text_counts, count_ratio

MIN_SCORE = 0.3

# Ratio features used alongside the word count, as (numerator, denominator) pairs.
_RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_stops", "n_words"),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_stutters", "n_words"),
    ("n_repeat_words", "n_words"),
)
_NUM_FEATURES = 1 + len(_RATIO_FEATURES)


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> BoostedTreesModel:
    """Train a binary classifier on documents labelled 0 or 1, using only features of their full text.

    Features are extracted on the executors for at most ``max_rows`` labelled documents, so the texts are never
    collected to the driver. Null labels are ignored. If there are no labels, the model scores every text 0.5.
    """
    sample_df = sample_labelled_texts(
        docs_df, labels_df, label_col, max_rows, key_col, text_col
    )
    features_df = sample_df.select(
        "key",
        "label",
        apply_text_udf(_extract_feature_lists, "array<double>", "text").alias("row"),
    )
    table = limit_by_hash(features_df, max_rows).toArrow()
    features = (
        table["row"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    )
    return train_boosted_trees(features, table["label"].to_numpy(), config)


def score_quality(
    docs_df: DataFrame, model: BoostedTreesModel, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite the ``score`` column with the probability that each document is high quality.

    Rows are scored independently, without a shuffle. Null text is treated as empty.
    """
    return docs_df.withColumn("score", _score_column(model, text_col))


def filter_by_quality_score(
    docs_df: DataFrame,
    model: BoostedTreesModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving the input schema."""
    return docs_df.filter(_score_column(model, text_col) >= min_score)


def _score_column(model: BoostedTreesModel, text_col: str) -> Column:
    return apply_text_udf(
        lambda texts: pa.array(model.probabilities(_extract_features(texts))),
        "double",
        text_col,
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = compute_text_counts(texts)
    return np.column_stack(
        [
            np.log1p(counts["n_words"]),
            *(count_ratio(counts, *pair) for pair in _RATIO_FEATURES),
        ]
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        _extract_features(texts).ravel(), np.full(len(texts), _NUM_FEATURES)
    )
