"""Quality rules without labels: two fixed rules, then robust outliers within each language and source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.batches import apply_text_udf, to_struct_array
from caremart.llm.columns import unique_column_name
from caremart.llm.robust_covariance import (
    chi_squared_quantile,
    estimate_robust_covariance,
    squared_mahalanobis_distance,
)
from caremart.llm.text_statistics import COUNT_METRICS, compute_text_counts
from caremart.sources.scratch import materialize, materialize_counted

# Norms take under a kilobyte each. More than this many are joined by shuffle.
MAX_BROADCAST_BASELINES = 10_000

# The shares in a document's vector, beside its length and word length: a count, and what it is a part of.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_stutters", "n_words"),
)
# The difference that means nothing, in each transformed statistic. Good prose quotes numbers and repeats lines.
_NOISE_SCALES = {
    "n_words": 0.75,
    "word_chars": 0.08,
    "n_digits": 0.15,
    "n_dup_lines": 0.25,
    "n_repeat_words": 0.2,
}
_RATIO_NOISE_SCALE = 0.05
_NUM_FEATURES = 2 + len(_RATIO_FEATURES)


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet.

    It needs ``min_words``, and at most ``max_repeat_percent`` of them may lie in repeated windows. It is then
    held against the norm of its group: the outermost ``outlier_share`` of a normal population would fail.
    A group with fewer than ``min_group`` different documents borrows the norm of the next wider one: that of
    its language, or else of the corpus. No task fits more than about ``shard_rows`` documents.
    """

    groups: Sequence[str] = ("lang", "source")
    min_words: int = 20
    max_repeat_percent: int = 30
    outlier_share: float = 0.0001
    min_group: int = 50
    shard_rows: int = 20_000


def evaluate_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per row: its key, the ``COUNTS`` of its text, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` tells whether a fixed rule fails; such documents shape no norm. ``distance`` is the
    Mahalanobis distance from the group's minimum-covariance-determinant estimate. It is null, and only the
    fixed rules decide, if the whole corpus is too small for an estimate. A null text has no words, a null
    language or source is a group like any other, and repeated rows get the same verdict each.
    """
    measured = materialize(
        docs.select(
            F.col(key).alias("key"),
            _scope_keys(rules).alias("scopes"),
            _text_counts_column(text).alias("counts"),
        )
    )
    counts = F.col("counts")
    judged = measured.join(
        _estimate_baselines(measured, rules),
        F.col("scopes")[0] == F.col("scope"),
        "left",
    ).select(
        "key",
        "counts.*",
        _fails_base_rules(counts, rules).alias("base_failed"),
        _build_feature_vector(counts).alias("vector"),
        "whitening",
    )
    judged = judged.withColumn(
        "distance", _mahalanobis_distance(F.col("vector"), F.col("whitening"))
    )
    kept = _passes_rules(F.col("base_failed"), F.col("distance"), rules)
    return judged.select(
        F.col("key").alias(key),
        *COUNT_METRICS,
        "base_failed",
        "distance",
        kept.alias("kept"),
    )


def filter_by_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """The rows that ``judge_documents`` keeps, with their columns as they were.

    Texts are measured a second time on their way out, which costs less than shuffling them to their verdicts.
    """
    norms = _estimate_baselines(
        materialize(
            docs.select(
                _scope_keys(rules).alias("scopes"),
                _text_counts_column(text).alias("counts"),
            )
        ),
        rules,
    )
    scope, whitening, counts, vector = (
        unique_column_name(docs, name) for name in (*norms.columns, "counts", "vector")
    )
    normed = docs.join(
        norms.toDF(scope, whitening), _scope_keys(rules)[0] == F.col(scope), "left"
    )
    # Behind a generator, the vector is computed once instead of being inlined into every term of the distance.
    measured = normed.withColumn(counts, _text_counts_column(text)).withColumn(
        vector, F.explode(F.array(_build_feature_vector(F.col(counts))))
    )
    kept = _passes_rules(
        _fails_base_rules(F.col(counts), rules),
        _mahalanobis_distance(F.col(vector), F.col(whitening)),
        rules,
    )
    return measured.filter(kept).drop(scope, whitening, counts, vector)


def _estimate_baselines(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """For the ``scope`` of each group, the ``whitening`` of the narrowest scope that has an estimate."""
    passed = measured.filter(~_fails_base_rules(F.col("counts"), rules))
    vectors = passed.select(
        F.explode("scopes").alias("scope"),
        _build_feature_vector(F.col("counts")).alias("vector"),
    )
    estimates = estimate_robust_covariance(
        vectors, _NUM_FEATURES, rules.min_group, rules.shard_rows
    )
    groups = measured.select("scopes").distinct()
    offers = groups.select(
        F.col("scopes")[0].alias("group"),
        F.posexplode("scopes").alias("breadth", "scope"),
    )
    chosen = (
        offers.join(estimates, "scope")
        .groupBy("group")
        .agg(F.min_by("whitening", "breadth"))
    )
    norms, count = materialize_counted(chosen.toDF("scope", "whitening"))
    return F.broadcast(norms) if count <= MAX_BROADCAST_BASELINES else norms


def _scope_keys(rules: QualityRules) -> Column:
    """Names for a row's group and for each wider one, up to the corpus."""
    values = [F.col(name).cast("string") for name in rules.groups]
    return F.array(
        *(F.to_json(F.array(*values[:size])) for size in range(len(values), 0, -1)),
        F.lit("[]"),
    )


def _text_counts_column(text: str) -> Column:
    fields = ", ".join(f"{name}: bigint" for name in COUNT_METRICS)
    return apply_text_udf(
        lambda texts: to_struct_array(**compute_text_counts(texts)),
        f"struct<{fields}>",
        text,
    )


def _build_feature_vector(counts: Column) -> Column:
    """Logarithms for sizes and arcsine roots for shares, which are then about normal, in units of noise."""

    def ratio(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    statistics = {
        "n_words": F.log1p(counts["n_words"]),
        "word_chars": F.log1p(ratio("word_chars", "n_words")),
        **{part: F.asin(F.sqrt(ratio(part, whole))) for part, whole in _RATIO_FEATURES},
    }
    return F.array(
        *(
            (value / _NOISE_SCALES.get(name, _RATIO_NOISE_SCALE)).cast("float")
            for name, value in statistics.items()
        )
    )


def _fails_base_rules(counts: Column, rules: QualityRules) -> Column:
    repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    return (counts["n_words"] < rules.min_words) | repetitive


def _mahalanobis_distance(vector: Column, whitening: Column) -> Column:
    return F.sqrt(squared_mahalanobis_distance(vector, whitening, _NUM_FEATURES))


def _passes_rules(base_failed: Column, distance: Column, rules: QualityRules) -> Column:
    limit = chi_squared_quantile(1 - rules.outlier_share, _NUM_FEATURES) ** 0.5
    return ~base_failed & F.coalesce(distance <= limit, F.lit(True))
