"""Tests for text statistics, the boosted-tree classifier and outlier rules. Low-quality samples are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings

from caremart.llm import queries
from caremart.llm.boosted_trees import BoostingConfig, train_boosted_trees, sigmoid
from caremart.llm.quality_classifier import (
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from caremart.llm.quality_rules import (
    QualityRules,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from caremart.llm.robust_covariance import find_mcd_subset
from caremart.llm.text_statistics import compute_text_counts
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    edge_case_texts,
    make_document_row,
    make_dataframe,
    generate_text,
    read_rows,
    split_words,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(edge_case_texts)
def test_batch_counts_match_per_text_reference(texts):
    counts = compute_text_counts(pa.array(["sliced off", *texts])[1:])
    assert list(zip(*(counts[name] for name in BASE_COUNTS), strict=True)) == list(
        map(plain_counts, texts)
    )
    word_counters = [Counter(split_words(text)) for text in texts]
    assert counts["n_distinct_words"].tolist() == list(map(len, word_counters))
    assert counts["n_top_word"].tolist() == [
        max(counter.values(), default=0) for counter in word_counters
    ]


def test_boosted_trees_learn_xor_and_predictions_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.4)).astype(int)
    model = train_boosted_trees(
        features[:2000], labels[:2000], BoostingConfig(trees=30, depth=3)
    )
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97

    def get_leaf_value(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return model.leaves[8 * tree + node - 7]
        goes_right = (
            row[model.features[7 * tree + node]] > model.thresholds[7 * tree + node]
        )
        return get_leaf_value(row, tree, 2 * node + 1 + goes_right)

    expected = [
        sigmoid(model.prior + sum(get_leaf_value(row, tree) for tree in range(30)))
        for row in features[:20]
    ]
    assert np.allclose(model.probabilities(features[:20]), expected)


def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    scores = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert confusion[1, 1] >= 50 * confusion[1, 0] and confusion[0, 0] >= max(
        5, 9 * confusion[0, 1]
    )


def test_edge_case_scores_depend_only_on_text(spark, odd_docs, odd_rows):
    label_rows = [(doc_id, 1, 0) for doc_id in range(40)] + [
        (104, 0, 0),
        (103, None, 0),
        (None, 0, 0),
        (1, 1, 0),
    ]
    model = train_quality_model(
        odd_docs, make_dataframe(spark, "labels", label_rows), max_rows=30
    )
    scored_rows = collect_sorted_rows(
        score_quality(odd_docs, model), "coalesce(text, '')", "score"
    )
    assert len(scored_rows) == len(odd_rows) and len(set(scored_rows)) == len(
        dict(scored_rows)
    )
    assert all(0 < score < 1 for _, score in scored_rows)
    filtered_df = filter_by_quality_score(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns and filtered_df.count() == sum(
        score >= 0.3 for _, score in scored_rows
    )


def test_mcd_subset_excludes_clustered_outliers_at_one_third_contamination():
    rng = np.random.default_rng(0)
    mixing_matrix = np.array([[9, 8, 0], [0, 2, 0], [0, 0, 3]])
    samples = np.vstack(
        [
            rng.normal(size=(200, 3)) @ mixing_matrix,
            rng.normal(size=(100, 3)) + [20, -20, 0],
        ]
    )
    assert find_mcd_subset(samples).max() < 200


def test_outliers_are_detected_per_group_regardless_of_sharding(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(60, 200)) for _ in range(404)]
    rows = [make_document_row(i, text) for i, text in enumerate(texts[:300])]
    rows += [
        make_document_row(300 + i, text.upper(), source="telegrams")
        for i, text in enumerate(texts[300:400])
    ]
    rows += [
        make_document_row(1000 + i, texts[400].replace(" ", " ### "))
        for i in range(400)
    ]
    rows += [
        make_document_row(-1, texts[401].upper()),
        make_document_row(-2, texts[402], source="telegrams"),
    ]
    rows += [
        make_document_row(-3, texts[403].replace(" ", " | "), "xx", "tiny"),
        make_document_row(500, texts[403], None, None),
    ]
    results_df = evaluate_quality_rules(
        make_dataframe(spark, "documents", rows), QualityRules(shard_rows=100)
    )
    assert collect_sorted_rows(results_df.filter("NOT kept"), "doc_id") == [
        (key,) for key in (-3, -2, -1, *range(1000, 1400))
    ]


def test_edge_case_counts_match_reference_and_filter_matches_rule_results(
    odd_docs, odd_rows
):
    expected = []
    for doc_id, text, *_ in odd_rows:
        n_words, *_, n_repeat_words = counts = plain_counts(text)
        base_failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
        expected.append((doc_id, *counts, base_failed))
    results = (
        evaluate_quality_rules(odd_docs)
        .select("doc_id", *BASE_COUNTS, "base_failed", "kept")
        .collect()
    )
    assert_same_rows((row[:-1] for row in results), expected)
    assert (
        not any(row.kept and row.base_failed for row in results)
        and sum(row.kept for row in results) >= 70
    )

    filtered_df = filter_by_quality_rules(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df.select("doc_id").collect(), (row[:1] for row in results if row.kept)
    )
