"""Tests for PII patterns, the character tagger and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caremart.llm import queries
from caremart.llm.char_tagger import CharTagger
from caremart.llm.personal_data import (
    MARGIN_CHARS,
    WINDOW_CHARS,
    bootstrap_tagger,
    find_personal_data,
    reconcile_spans,
    redact_personal_data,
)
from caremart.llm.personal_patterns import Span, find_pattern_spans
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_document_row, make_dataframe, generate_text, read_rows
from tests.llm.gradients import assert_gradients

PII_EDGE_CASES = {
    "jane.doe [at] example [dot] org": "email",
    "bob at example dot com": "email",
    "2001:db8:85a3::370:7334": "ip",
    "192[.]168[.]1[.]20": "ip",
    "3782 822463 10005": "card",
    "(415) 555-0134": "phone",
    "415-555-0199": "phone",
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                digits[-1::-2]
                + [[0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2]]
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]


def score_tag_paths(tagger: CharTagger, symbols: np.ndarray) -> dict[tuple, np.ndarray]:
    """Score every possible path over a three-tag set, for each window."""
    emissions = tagger.emissions(symbols)
    transitions = tagger.weights["transition"]
    return {
        path: emissions[range(len(path)), path].sum(axis=0)
        + sum(transitions[tag_pair] for tag_pair in pairwise(path))
        for path in product(range(3), repeat=len(symbols))
    }


@pytest.fixture
def untrained() -> CharTagger:
    tagger = CharTagger(n_tags=3, hidden=4, embedding=3, seed=0)
    rng = np.random.default_rng(0)
    tagger.weights = {
        name: values + rng.normal(0, 0.4, values.shape)
        for name, values in tagger.weights.items()
    }
    tagger.weights["transition"] = rng.normal(0, 0.1, (3, 3)) + np.diag([0.3, 0, 0])
    return tagger


@pytest.fixture(scope="module")
def tagger(odd_docs) -> CharTagger:
    return bootstrap_tagger(odd_docs)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._-+ (😀1",
                "b.c",
                "0255.",
                "256",
                "1.2.3",
                "4111 1111 1111 1111",
                "+1 555 0100",
            ]
        )
    )
)
def test_pattern_spans_match_reference(parts):
    assert find_pattern_spans(pa.array(["".join(parts)])) == [
        reference_spans("".join(parts))
    ]


def test_pattern_matching_runs_in_linear_time_on_long_inputs():
    text = f"{'a' * 300_000} {'0' * 300_000}1.2.3.4 {'7' * 300_000} a@b.co"
    assert [span.kind for span in find_pattern_spans(pa.array([text]))[0]] == [
        "email",
        "ip",
    ]


def test_gradients_match_finite_differences_of_brute_force_likelihood(untrained):
    symbols = np.array([[65, 1], [48, 2], [32, 65], [65, 9]])
    tags = np.array([[0, 2], [1, 2], [1, 0], [0, 1]])

    def compute_loss() -> float:
        path_scores = score_tag_paths(untrained, symbols)
        gold_scores = [
            path_scores[tuple(path)][window_index]
            for window_index, path in enumerate(tags.T)
        ]
        return np.mean(np.logaddexp.reduce(list(path_scores.values())) - gold_scores)

    assert_gradients(
        untrained.weights, untrained.gradients(symbols, tags), compute_loss
    )


def test_decode_returns_highest_scoring_path(untrained):
    symbols = np.random.default_rng(0).integers(0, 129, (5, 200))
    path_scores = score_tag_paths(untrained, symbols)
    best_paths = np.array(list(path_scores))[
        np.argmax(list(path_scores.values()), axis=0)
    ]
    assert (untrained.decode(symbols).T == best_paths).all() and 0 < best_paths.any(
        axis=1
    ).mean() < 1


def test_reconcile_merges_spans_across_windows_and_preserves_pattern_spans():
    text = "call 415-555-0199 or +1 415 555 0100 now"
    pattern_spans = [Span("phone", 21, 36)]
    predicted_spans = [
        Span("phone", 5, 14),
        Span("phone", 9, 17),
        Span("phone", 24, 36),
        Span("card", 5, 17),
    ]
    assert reconcile_spans(text, pattern_spans, predicted_spans) == [
        ("phone", 5, 17),
        ("phone", 21, 36),
    ]


def test_detects_unusual_formats_across_window_boundaries_and_ignores_hard_negatives(
    spark, tagger
):
    rng = random.Random(3)
    boundary = WINDOW_CHARS - 2 * MARGIN_CHARS
    expected = {}
    for (value, kind), start in product(
        PII_EDGE_CASES.items(), range(boundary - 40, boundary + 30, 5)
    ):
        text = f"{('😀 ' + generate_text(rng, 90))[: start - 1]} {value} {generate_text(rng, 90)}"
        expected[text] = [(kind, start, start + len(value))]
    non_pii_text = "On 2024-05-17 at 10:30 we sold 1,234,567 of v1.2.3 to 4111 1111 1111 1112 at 300.1.1.1. Look at the dot."
    docs_df = make_dataframe(
        spark,
        "documents",
        (make_document_row(1, text) for text in [*expected, non_pii_text]),
    )
    actual = dict(find_personal_data(docs_df, tagger).select("text", "spans").collect())
    assert (
        actual[non_pii_text] == []
        and np.mean([actual[text] == spans for text, spans in expected.items()]) >= 0.9
    )


def test_redaction_changes_only_texts_with_personal_data(odd_docs, odd_rows, tagger):
    redacted_df = redact_personal_data(odd_docs, tagger, length="n_chars")
    assert redacted_df.dtypes == odd_docs.dtypes
    expected = [
        make_document_row(107, "mail [EMAIL] 😀 ▁\r\n") if row[0] == 107 else row
        for row in odd_rows
    ]
    assert_same_rows((row[:5] for row in redacted_df.collect()), expected)


def test_sample_corpus_base_spans_match_reference_and_clean_documents_have_no_spans(
    spark, medium_dir
):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_dir).collect()
    }
    for doc in read_rows(medium_dir, "documents"):
        spans, row = reference_spans(doc["text"]), rows_by_id.pop(doc["doc_id"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
    assert not rows_by_id
