"""Tests for token pieces against the reference tokenizer, and for packing against its invariants and lower bound."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caremart.llm import queries
from caremart.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    pack_sequences,
)
from caremart.llm.token_pieces import TextEncoder, tokenize_into_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpus import edge_case_texts, read_rows, get_tokenizer_path


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request) -> tuple[TextEncoder, Tokenizer]:
    return TextEncoder(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk := ids[start : start + capacity]),
                    chunk.tobytes(),
                )
            )
    return pieces


def validate_and_count_tokens(packed_rows: list, capacity: int) -> dict[int, int]:
    """Return each sequence's token count, asserting that its pieces are contiguous from 0 and within capacity."""
    token_counts = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length or 0
    assert max(token_counts.values()) <= capacity
    return token_counts


@settings(deadline=None)
@example(["a<|endoftext|>b. it's don't. 12, a'. ..., É! x.y", ""])
@given(edge_case_texts | st.lists(st.text(), min_size=1, max_size=4))
def test_encoder_matches_reference_tokenizer(tokenizers, texts):
    encoder, reference_tokenizer = tokenizers
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_best_fit_selects_fullest_bin_that_fits():
    assert pack_best_fit([7, 6, 5, 4, 3, 2], capacity=10) == (
        [0, 1, 2, 1, 0, 2],
        [0, 0, 0, 6, 7, 5],
    )
    with pytest.raises(ValueError, match="length 11"):
        pack_best_fit([11], capacity=10)


def test_sample_corpus_pieces_match_reference_and_packing_is_near_optimal(
    spark, small_dir
):
    packed_rows = queries.packed_sequences(spark, small_dir).collect()
    pieces = reference_pieces(
        [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")],
        2048,
    )
    assert_same_rows(
        (row[:5] for row in packed_rows),
        ((*piece[:4], zlib.crc32(piece[4])) for piece in pieces),
    )
    token_counts = validate_and_count_tokens(packed_rows, 2048)
    assert len(token_counts) <= math.ceil(sum(token_counts.values()) / 2048) + 1


@pytest.mark.parametrize(
    ("shortest", "longest", "most_sequences"), [(1, 9, 32), (51, 60, 600)]
)
def test_packing_merges_partial_bins_across_groups_and_stops_when_none_fit(
    spark, shortest, longest, most_sequences
):
    rng = random.Random(0)
    lengths = [None, 0, *(rng.randint(shortest, longest) for _ in range(600))]
    pieces_df = spark.createDataFrame(
        [(length, "mine", "mine") for length in lengths], ["length", "item", "offset"]
    )
    packed_rows = pack_sequences(
        pieces_df, PackingConfig(capacity=100, group_items=25)
    ).collect()
    assert_same_rows(
        ((row.length, row.item) for row in packed_rows),
        ((length, "mine") for length in lengths),
    )
    assert len(validate_and_count_tokens(packed_rows, 100)) <= most_sequences


def test_edge_case_rows_round_trip_through_assembled_sequences(odd_docs, odd_rows):
    encoder = TextEncoder(get_tokenizer_path(queries.PACKING_TOKENIZER))
    packed_df = pack_sequences(
        tokenize_into_pieces(odd_docs, encoder, capacity=256, end_id=0),
        PackingConfig(capacity=256),
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    unpacked_pieces = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(unpacked_pieces, reference_pieces(odd_rows, 256))
