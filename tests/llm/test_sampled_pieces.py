"""Tests for subword sampling: the distribution against exhaustive enumeration, and lossless round trips."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from caremart.llm import queries
from caremart.llm.piece_lattice import PieceVocabulary
from caremart.llm.sampled_pieces import decode_pieces, encode_sampled
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import edge_case_texts, read_rows, get_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary(get_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(queries.PIECE_MODEL))


@settings(deadline=None)
@given(edge_case_texts | st.lists(st.text(), min_size=1, max_size=4))
def test_any_text_round_trips_and_ids_are_independent_of_batch(vocabulary, texts):
    ids = vocabulary.sample(pa.array(texts), np.arange(len(texts)), alpha=0.1)
    assert [
        text_bytes.decode() for text_bytes in vocabulary.decode(ids).to_pylist()
    ] == texts
    assert (
        vocabulary.sample(pa.array(texts[-1:]), np.array([len(texts) - 1]), alpha=0.1)[
            0
        ]
        == ids[-1]
    )


@pytest.mark.parametrize("alpha", [0, 0.2, 5])
def test_sampled_segmentations_match_exact_distribution(vocabulary, library, alpha):
    def list_segmentations(text: str) -> list[tuple[int, ...]]:
        prefixes = [
            (size, library.piece_to_id(text[:size])) for size in range(1, len(text) + 1)
        ]
        return (
            [
                (piece_id, *tail)
                for size, piece_id in prefixes
                if piece_id
                for tail in list_segmentations(text[size:])
            ]
            if text
            else [()]
        )

    weights = {
        ids: np.exp(alpha * vocabulary.log_probabilities[list(ids)].sum())
        for ids in list_segmentations("▁the▁the")
    }
    samples = vocabulary.sample(
        pa.array(["the the"] * 30_000), np.arange(30_000), alpha
    )
    counts = Counter(map(tuple, samples.to_pylist()))
    assert counts.keys() <= weights.keys()
    assert (
        sum(
            abs(counts[ids] / 30_000 - weight / sum(weights.values()))
            for ids, weight in weights.items()
        )
        < 0.05
    )


def test_sentencepiece_decodes_sampled_ids_to_original_corpus(
    spark, small_dir, library
):
    encoded_rows = queries.sampled_segmentations(spark, small_dir).collect()
    assert all(row.lossless and row.n_pieces == len(row.ids) for row in encoded_rows)
    expected = (
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
    )
    assert_same_rows(
        ((row.doc_id, library.decode(row.ids)) for row in encoded_rows), expected
    )


def test_edge_cases_round_trip_and_sampling_is_deterministic_per_key_and_seed(
    odd_docs, vocabulary
):
    encoded_df = encode_sampled(odd_docs, vocabulary)
    decoded_df = decode_pieces(
        encoded_df.withColumnRenamed("text", "given"), vocabulary
    )
    assert set(
        collect_sorted_rows(decoded_df, "text = coalesce(given, '')", "lossless")
    ) == {(True, True)}

    sample_hashes = collect_sorted_rows(encoded_df, "doc_id", "hash(ids)")
    assert (
        collect_sorted_rows(
            encode_sampled(odd_docs.repartition(3), vocabulary), "doc_id", "hash(ids)"
        )
        == sample_hashes
    )
    assert (
        len(
            {
                *collect_sorted_rows(
                    encode_sampled(odd_docs, vocabulary, seed=1), "doc_id", "hash(ids)"
                )
            }
            & {*sample_hashes}
        )
        < 8
    )
    assert (
        dict(sample_hashes)[0] != dict(sample_hashes)[106]
    ), "a copy under another key gets a draw of its own"


def test_decode_tolerates_invalid_ids_and_malformed_utf8(spark, vocabulary, library):
    id_lists = [
        None,
        [],
        [
            None,
            1,
            -7,
            10**6,
            library.piece_to_id("▁the"),
            library.piece_to_id("<0xFF>"),
        ],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(zip(id_lists), "ids array<int>"), vocabulary
    )
    assert collect_sorted_rows(decoded_df, "text") == [("",), ("",), ("the�",)]
