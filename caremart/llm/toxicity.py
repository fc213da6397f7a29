"""Toxic passage detection and document toxicity scoring, trained on document-level labels.

Tokens are scored by log-odds, and a linear scan finds every maximal scoring segment. In clean text of n tokens,
the expected number of segments scoring at least S is about E = K n exp(-lambda S) (Karlin and Altschul, 1990), so
the top score follows an extreme value distribution. A segment with a small E-value is a significant passage,
regardless of document length. A document's evidence is the sum of -log E over its passages, which is log-scaled
and converted to a probability by logistic regression.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.batches import to_list_array, apply_text_udf, sanitize_text
from caremart.llm.boosted_trees import sigmoid
from caremart.llm.columns import unique_column_name
from caremart.llm.sampling import limit_by_hash, sample_labelled_texts
from caremart.llm.toxic_lexicon import (
    MIN_LOG_ODDS,
    SEGMENTS_SCHEMA,
    Lexicon,
    count_stems,
)
from caremart.llm.words import TokenizedTexts
from caremart.operators.joins import skew_safe_join
from caremart.sources.scratch import materialize, scratch_scope

_NUM_MINHASHES = 4
# Prior intercept and slope. The logistic fit is regularized towards these values.
_DEFAULT_LOGISTIC_PARAMS = (-3.0, 3.0)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings for the toxicity model.

    Training uses at most ``max_rows`` labelled documents and keeps at most ``max_stems`` stems. A stem needs a
    log-likelihood ratio of at least ``min_evidence`` under a Dirichlet prior of ``prior`` pseudo-counts.
    Calibration scans each of the ``folds`` folds with a lexicon fitted on the others. A passage is significant
    if its E-value is at most ``max_expected``.
    """

    max_rows: int = 100_000
    max_stems: int = 50_000
    prior: float = 1.0
    min_evidence: float = 7.5
    folds: int = 4
    max_expected: float = 0.05


@dataclass(frozen=True)
class ExtremeValueParams:
    """Distribution parameters (log K and lambda) for segment scores in clean text, and the E-value threshold."""

    log_rate: float
    decay: float
    max_expected: float

    def passages(self, scan: Column) -> Column:
        """Return the significant segments of a scan, each with a ``surprise`` field equal to -log E."""

        def with_surprise(segment: Column) -> Column:
            surprise = (
                self.decay * segment["log_odds"]
                - self.log_rate
                - F.log(scan["n_tokens"])
            )
            return segment.withField("surprise", surprise)

        segments = F.transform(scan["segments"], with_surprise)
        return F.filter(
            segments,
            lambda segment: segment["surprise"] >= -math.log(self.max_expected),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, its segment score distribution in clean text, and logistic calibration coefficients."""

    lexicon: Lexicon
    extremes: ExtremeValueParams
    intercept: float
    slope: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on the full text of documents labelled 1 (toxic) or 0 (clean). Null labels are ignored.

    Duplicates and near-duplicates share the weight of one document, so that a heavily duplicated toxic text does
    not inflate the scores of its benign words. A model trained without toxic examples finds no passages.
    """
    with scratch_scope():
        sample = sample_labelled_texts(
            docs, labels, label_col, config.max_rows, key_col, text_col
        )
        sample = _assign_weights_and_folds(
            sample.withColumn("text", sanitize_text("text")), config.folds
        )
        stem_counts = count_stems(sample, config.folds, config.max_stems)
        lexicon, *fold_lexicons = (
            stem_counts.lexicon(config.prior, config.min_evidence, fold)
            for fold in (None, *range(config.folds))
        )
        scan = apply_text_udf(
            lambda texts, folds: _scan_by_fold(texts, folds, fold_lexicons),
            SEGMENTS_SCHEMA,
            "text",
            F.col("fold"),
        )
        scans = materialize(sample.select("key", "label", "weight", scan.alias("scan")))
        extreme_params = _fit_extreme_values(
            scans.filter("label = 0"), config.max_expected
        )
        evidence = _evidence_score(extreme_params.passages(F.col("scan"))).alias(
            "evidence"
        )
        calibration_data = limit_by_hash(
            scans.select("key", evidence, "label", "weight"), config.max_rows
        ).toArrow()
    return ToxicityModel(
        lexicon,
        extreme_params,
        *_fit_logistic_curve(
            *(column.to_numpy() for column in calibration_data.columns[1:])
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``passages`` and ``score``, the probability that a document is toxic, replacing columns of those names.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``surprise``. Texts with no
    passages, including null and empty texts, get the minimum score. Each row is scanned independently and in full.
    """
    scan_col = unique_column_name(docs, "scan")
    scanned = docs.withColumn(
        scan_col, apply_text_udf(model.lexicon.segments, SEGMENTS_SCHEMA, text_col)
    )
    with_passages = scanned.withColumn(
        "passages", model.extremes.passages(F.col(scan_col))
    ).drop(scan_col)
    return with_passages.withColumn(
        "score",
        1
        / (
            1
            + F.exp(-model.intercept - model.slope * _evidence_score(F.col("passages")))
        ),
    )


def _assign_weights_and_folds(sample: DataFrame, n_folds: int) -> DataFrame:
    """Add a ``weight`` (inverse bucket size) and a ``fold`` based on each text's largest MinHash bucket."""
    signatures = sample.select(
        "key",
        apply_text_udf(_compute_minhashes, "array<bigint>", "text").alias("signatures"),
    )
    bucket_members = materialize(
        signatures.select("key", F.posexplode("signatures").alias("place", "signature"))
    )
    bucket_sizes = skew_safe_join(
        bucket_members,
        bucket_members.groupBy("place", "signature").count(),
        ["place", "signature"],
    )
    largest_bucket = F.max(F.struct("count", "signature"))
    weights = bucket_sizes.groupBy("key").agg(
        (1 / largest_bucket["count"]).alias("weight"),
        F.pmod(F.xxhash64(largest_bucket["signature"]), n_folds).alias("fold"),
    )
    # Safe to broadcast: there is one row per key, and the sample size is bounded.
    return sample.join(F.broadcast(materialize(weights)), "key")


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature over shingles of up to three words."""
    words = TokenizedTexts(texts)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64).view(
        np.int64
    )[words.codes]
    shingle_hashes = word_hashes
    has_previous_word = np.diff(words.owner, prepend=-1) == 0
    for _ in range(2):
        shingle_hashes = (
            word_hashes + 31 * np.roll(shingle_hashes, 1) * has_previous_word
        )
    minhashes = np.full((_NUM_MINHASHES, len(texts)), np.iinfo(np.int64).max)
    for values, multiplier in zip(
        minhashes,
        np.random.default_rng(0).integers(2**63, size=_NUM_MINHASHES) | 1,
        strict=True,
    ):
        np.minimum.at(values, words.owner, shingle_hashes * multiplier)
    return to_list_array(minhashes.T.ravel(), np.full(len(texts), _NUM_MINHASHES))


def _scan_by_fold(
    texts: pa.Array, folds: pa.Array, lexicons: list[Lexicon]
) -> pa.Array:
    """Scan each text with the lexicon for its fold, preserving input order."""
    folds = folds.to_numpy()
    scans = pa.concat_arrays(
        [
            lexicon.segments(texts.filter(folds == fold))
            for fold, lexicon in enumerate(lexicons)
        ]
    )
    return scans.take(np.argsort(np.argsort(folds, kind="stable")))


def _fit_extreme_values(
    clean_scans: DataFrame, max_expected: float
) -> ExtremeValueParams:
    """Fit a peaks-over-threshold model by maximum likelihood, with one pseudo-observation in case of no peaks."""
    excess = F.aggregate(
        "scan.segments",
        F.lit(0.0),
        lambda acc, peak: acc + peak["log_odds"] - MIN_LOG_ODDS,
    )
    sum_exprs = (
        F.sum(F.col("weight") * value)
        for value in (F.col("scan.n_tokens"), F.size("scan.segments"), excess)
    )
    n_tokens, n_peaks, total_excess = (
        (total or 0) + 1 for total in clean_scans.agg(*sum_exprs).first()
    )
    decay = n_peaks / total_excess
    return ExtremeValueParams(
        math.log(n_peaks / n_tokens) + decay * MIN_LOG_ODDS, decay, max_expected
    )


def _evidence_score(passages: Column) -> Column:
    return F.log1p(
        F.aggregate(
            passages, F.lit(0.0), lambda acc, passage: acc + passage["surprise"]
        )
    )


def _fit_logistic_curve(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope with damped Newton steps, regularized towards the defaults.

    The slope is clipped at zero so that more evidence never lowers a score.
    """
    features = np.column_stack([np.ones(len(evidence)), evidence])
    params = np.array(_DEFAULT_LOGISTIC_PARAMS)
    for _ in range(50):
        probs = sigmoid(features @ params)
        gradient = features.T @ (weights * (labels - probs)) - (
            params - _DEFAULT_LOGISTIC_PARAMS
        )
        step = np.linalg.solve(
            (features.T * weights * probs * (1 - probs)) @ features + np.eye(2),
            gradient,
        )
        params += step / max(1, 2 * np.abs(step).max())
    return float(params[0]), max(float(params[1]), 0.0)
