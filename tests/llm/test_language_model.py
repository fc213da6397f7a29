"""Tests for the GRU against finite differences and enumeration, and for document scores against unigram counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from caremart.llm import gru, queries
from caremart.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_document_row,
    make_dataframe,
    split_lowercase_words,
    read_rows,
)
from tests.llm.gradients import assert_gradients

END_TOKEN = "\n"


@pytest.fixture
def weights() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(np.ones((3, 4)), embedding=3, hidden=5, seed=0)
    return {
        name: values + rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }


def reference_unigram_scores(
    train_texts: list[str | None], docs: list[tuple]
) -> list[tuple]:
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_lowercase_words(text), END_TOKEN]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = []
    for doc_id, text, *_ in docs:
        token_counts = [
            counts[token] for token in [*split_lowercase_words(text), END_TOKEN]
        ]
        rows.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts),
            )
        )
    return [
        (doc_id, n_tokens, int(n_known), score)
        for doc_id, n_tokens, n_known, score in rows
    ]


def test_truncated_backpropagation_matches_finite_differences(weights):
    symbols = np.array([3, 7, 7, 0, 11, 0, 5, 2, 9, 1, 4, 0])
    lengths = np.array([4, 2, 6])
    inputs, targets = (
        stream.reshape(2, 6).T for stream in (np.roll(symbols, 1), symbols)
    )
    _, gradients = gru.compute_window_gradients(
        weights, np.ones((5, 2)), inputs, targets, np.ones((6, 2), bool)
    )
    assert_gradients(
        weights,
        gradients,
        lambda: -gru.compute_log_likelihoods(weights, symbols, lengths).sum() / 12,
    )


def test_forward_pass_matches_gru_equations(weights):
    symbols = np.array([3, 7, 7, 11, 5, 2, gru.END_SYMBOL])
    state = np.zeros(5)
    expected = 0.0
    for prev_symbol, symbol in zip(np.roll(symbols, 1), symbols, strict=True):
        input_proj = (
            weights["input"] @ weights["embedding"][prev_symbol] + weights["bias"][:, 0]
        ).reshape(3, -1)
        hidden_proj = (weights["recurrent"] @ state).reshape(3, -1)
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, 4)
        for output_weights, target in (
            (weights["classes"], class_id),
            (weights["members"][class_id], member_id),
        ):
            exp_logits = np.exp(output_weights @ [*state, 1])
            expected += math.log(exp_logits[target] / exp_logits.sum())
    assert gru.compute_log_likelihoods(
        weights, symbols, np.array([len(symbols)])
    ) == pytest.approx([expected])


def test_gradients_are_correct_when_class_spans_multiple_matmuls(weights):
    targets = np.random.default_rng(0).integers(1, 12, (3, 500))
    targets[-1] = gru.END_SYMBOL
    inputs = np.roll(targets, 1, axis=0)
    symbols = targets.T.ravel()
    lengths = np.full(500, 3)
    _, gradients = gru.compute_window_gradients(
        weights, np.zeros((5, 500)), inputs, targets, np.ones((3, 500), bool)
    )
    assert_gradients(
        weights,
        gradients,
        lambda: -gru.compute_log_likelihoods(weights, symbols, lengths).sum() / 1500,
    )


def test_factored_softmax_sums_to_one(weights):
    # END_SYMBOL also acts as the start symbol, so every second position is scored as the start of a sequence.
    symbols = np.array([[symbol, gru.END_SYMBOL] for symbol in range(12)]).ravel()
    assert np.exp(
        gru.compute_log_likelihoods(weights, symbols, np.ones(24, int))[::2]
    ).sum() == pytest.approx(1)


def test_log_likelihoods_are_independent_of_windowing_and_batching(weights):
    rng = np.random.default_rng(0)
    sequences = [
        np.append(rng.integers(1, 12, length), gru.END_SYMBOL)
        for length in (300, 0, *rng.integers(0, 40, 600))
    ]
    batched = gru.compute_log_likelihoods(
        weights, np.concatenate(sequences), np.array([len(seq) for seq in sequences])
    )
    unbatched = [
        gru.compute_log_likelihoods(weights, seq, np.array([len(seq)]))[0]
        for seq in sequences[:5]
    ]
    assert batched[:5] == pytest.approx(unbatched)


def test_counts_match_reference_and_model_beats_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    train_docs = {
        doc_id: text for doc_id, text in docs if zlib.crc32(b"%d" % doc_id) % 5 != 1
    }
    scores = queries.language_model_scores(spark, medium_dir).collect()
    expected = reference_unigram_scores(list(train_docs.values()), docs)
    assert_same_rows(
        ((row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores),
        expected,
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if row.doc_id in train_docs)
    }

    held_out = [row for row in scores if row.held_out]
    assert len(held_out) == len(docs) - len(train_docs)
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_shard_averaged_model_learns_word_order_and_scores_edge_cases_via_join(
    spark, odd_docs, odd_rows
):
    rng = random.Random(0)
    cycle = [f"w{index}" for index in range(10)] * 5
    cyclic_rows = [
        make_document_row(1000 + index, " ".join(cycle[rng.randrange(10) :]))
        for index in range(600)
    ]
    train_df = odd_docs.unionByName(
        make_dataframe(spark, "documents", cyclic_rows), allowMissingColumns=True
    )
    model = train_language_model(
        train_df,
        TrainingConfig(rates=(0.02, 0.01), shard_tokens=12_000),
        local_words=30,
    )

    eval_rows = [
        make_document_row(-1, " ".join(cycle)),
        make_document_row(-2, " ".join(cycle[::-1])),
        make_document_row(-3, "never seen"),
    ]
    eval_df = odd_docs.unionByName(
        make_dataframe(spark, "documents", eval_rows), allowMissingColumns=True
    )
    scores = score_documents(eval_df, model).collect()
    expected = reference_unigram_scores(
        [text for _, text, *_ in odd_rows + cyclic_rows], odd_rows + eval_rows
    )
    assert_same_rows((row[:-1] for row in scores), expected)
    assert all(-math.inf < row.score < 0 for row in scores)
    scores_by_id = {row.doc_id: row.score for row in scores}
    assert scores_by_id[-1] > scores_by_id[-2] + 30 and scores_by_id[
        100
    ] == pytest.approx(scores_by_id[101])
