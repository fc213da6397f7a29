"""Tests for SimHash near-duplicate grouping against a brute-force reference implementation."""

import random
from contextlib import redirect_stdout
from io import StringIO
from itertools import combinations

import numpy as np
import pytest
import xxhash

from caremart.llm import queries
from caremart.llm.hamming import find_pairs_within_radius, find_spanning_edges
from caremart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from caremart.session import session_settings
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_document_row,
    make_dataframe,
    split_lowercase_words,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


def reference_groups(fingerprints, radius: int = 2) -> set[frozenset]:
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations({*fingerprints}, 2)
            if ((a ^ b) % 2**64).bit_count() <= radius
        ),
    )


def expected_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    group_by_fingerprint = {
        fp: group
        for group in reference_groups([fp for _, fp in fingerprints])
        for fp in group
    }
    min_id_by_group = {}
    for doc_id, fp in sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    ):
        min_id_by_group[group_by_fingerprint[fp]] = doc_id
    return [
        (doc_id, fp, min_id_by_group.get(group_by_fingerprint[fp]))
        for doc_id, fp in fingerprints
    ]


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints, most within a few bits of one centre, to produce skewed buckets."""
    rng = random.Random(count)
    centres = [rng.getrandbits(64)] * 20 + [rng.getrandbits(64) for _ in range(10)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(count)
    )
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_comparison_matches_brute_force_within_each_bucket(radius):
    fingerprints = generate_clustered_fingerprints(200) * 2
    bucket_ends = [
        next(end for end in (1, 3, 70, 128, len(fingerprints)) if end > i)
        for i in range(len(fingerprints))
    ]
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), np.array(bucket_ends), radius
    )
    actual = [
        pair
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    ]
    candidates = (
        (i, j) for i in range(len(fingerprints)) for j in range(i + 1, bucket_ends[i])
    )
    assert (
        sorted(actual)
        == [
            (i, j)
            for i, j in candidates
            if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
        ]
        != []
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = (
        np.array(generate_clustered_fingerprints(400), np.uint64)
        .view(np.int64)
        .tolist()
    )
    edges = find_spanning_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"),
        radius=2,
        max_bucket=40,
    ).collect()
    assert find_connected_components(fingerprints, edges) == reference_groups(
        fingerprints
    )
    assert len(reference_groups(fingerprints)) < len(fingerprints) - 20


def test_sample_corpus_groups_match_brute_force(spark, medium_dir):
    expected = expected_rows(
        [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    )
    expected_hex = [(doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in expected]
    assert_same_rows(queries.simhash_groups(spark, medium_dir).collect(), expected_hex)


def test_edge_cases_are_grouped_and_deduplicated_to_one_intact_row_per_group(
    spark, odd_rows
):
    words = generate_text(random.Random(1), 640).split()
    rows = odd_rows + [
        make_document_row(200 + offset, " ".join(words[offset : offset + 600]))
        for offset in range(40)
    ]
    docs_df = with_conflicting_columns(make_dataframe(spark, "documents", rows))
    expected = expected_rows(rows)
    assert len({min_id for *_, min_id in expected}) + 5 < len(
        {fp for _, fp, _ in expected}
    )
    groups = find_near_duplicate_groups(docs_df).collect()
    assert_same_rows(
        [(doc_id, fp % 2**64, min_id) for doc_id, fp, min_id in groups], expected
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    canonical_rows = {
        row[:2]
        for row, (doc_id, _, min_id) in zip(rows, expected, strict=True)
        if doc_id == min_id
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), canonical_rows)


def test_deduplication_shuffles_texts_and_canonical_keys_once_each(spark, small_dir):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), redirect_stdout(StringIO()) as plan:
        drop_near_duplicates(
            queries.read_table(spark, small_dir, "documents")
        ).explain()
    assert plan.getvalue().count("Exchange") == 2
