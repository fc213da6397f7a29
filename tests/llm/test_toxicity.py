"""Tests for maximal scoring segments against brute force, and toxicity on held-out labels. Insults are synthetic."""

import random
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caremart.llm import queries
from caremart.llm.segments import find_maximal_segments
from caremart.llm.toxicity import score_toxicity, train_toxicity_model
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_document_row, make_dataframe, generate_text, read_rows

INSULTS = ["zorgblat", "zorgbly", "zorgbuf", "wuzzock"]


def find_max_scoring_segments(
    scores: list[float], offset: int = 0
) -> list[tuple[int, int, float]]:
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (sum(scores[a : b + 1]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a, len(scores))
    ]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    before = find_max_scoring_segments(scores[:a], offset)
    after = find_max_scoring_segments(scores[b + 1 :], offset + b + 1)
    return [*before, (offset + a, offset + b, score), *after]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-1, -1, -1, -1, 1, 2, 4]), max_size=40))
def test_linear_scan_finds_all_maximal_segments(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, background=-1) == find_max_scoring_segments(
        scores
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data where one toxic text has many near-duplicates containing the benign word "jukebox"."""
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 60) for _ in range(500)]
    toxic_texts = [
        " ".join(f"{generate_text(rng, 20)} {rng.choice(INSULTS)}" for _ in range(3))
        for _ in range(50)
    ]
    toxic_texts += [f"jukebox {toxic_texts[0]} {i}" for i in range(200)]
    docs_df = make_dataframe(
        spark,
        "documents",
        (
            make_document_row(*row)
            for row in enumerate([*clean_texts, *toxic_texts, None, ""])
        ),
    )
    label_rows = [(doc_id, 1, int(doc_id >= 500)) for doc_id in range(750)] + [
        (750, 1, 0),
        (751, 1, None),
        (None, 1, 1),
    ]
    return train_toxicity_model(docs_df, make_dataframe(spark, "labels", label_rows))


def test_finds_all_toxic_passages_in_long_text_including_unseen_inflections(
    spark, model
):
    rng = random.Random(2)
    passages = ["Zorgblat, the wuzzock", "«zorgbissimo» 😀 wuzzock!"]
    text = f"{generate_text(rng, 5000)} {passages[0]} {generate_text(rng, 5000)} {passages[1]} {generate_text(rng, 50)}"
    docs_df = make_dataframe(
        spark,
        "documents",
        [
            make_document_row(1, text),
            make_document_row(2, f"jukebox {generate_text(rng, 10_000)}"),
        ],
    )
    toxic_row, clean_row = sorted(score_toxicity(docs_df, model).collect())
    assert [
        text[passage.start : passage.end] for passage in toxic_row.passages
    ] == passages
    assert toxic_row.score > 0.9 and clean_row.score < 0.1 and not clean_row.passages


def test_edge_cases_without_insults_get_minimum_score(odd_docs, odd_rows, model):
    scores = collect_sorted_rows(
        score_toxicity(odd_docs, model), "score", "size(passages)"
    )
    assert (
        len(scores) == len(odd_rows)
        and len(set(scores)) == 1
        and 0 < scores[0][0] < 0.1
    )


def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(medium_dir, "labels")
        if row["quality"]
    }
    scores = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert confusion[0, 0] >= 30 * confusion[0, 1] and confusion[1, 1] >= max(
        5, 2 * confusion[1, 0]
    ), confusion
