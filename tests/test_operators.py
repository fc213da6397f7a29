"""Test the generic operators against brute-force references on synthetic, skewed data."""

import random
import re
import statistics
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caremart.functions.dates import OPEN_END_DATE
from caremart.operators import ranking, scd
from caremart.operators.components import connected_components, build_shared_key_edges
from caremart.operators.constraints import (
    Constraints,
    ConstraintViolation,
    audit_foreign_keys,
    enforce_constraints,
)
from caremart.operators.edit_distance import edit_distance_join
from caremart.operators.neighbours import find_nearest_neighbours, split_into_cells
from caremart.operators.similarity import find_similar_pairs
from caremart.operators.text_rules import TextRules
from caremart.session import session_settings
from caremart.sources.frames import create_local_df
from caremart.sources.scratch import materialize
from tests.brute_force import edit_distance, jaccard
from tests.comparing import assert_same_rows, collect_sorted_rows

DAYS = [date(2024, 1, 1) + timedelta(days=10 * step) for step in range(5)]


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing, since running these small inputs in one partition would hide bugs."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def pick() -> random.Random:
    return random.Random(5)


@pytest.fixture
def skewed(spark, pick):
    rows = [
        (n, pick.choice(["hot", "hot", None, str(n % 20)]), pick.randrange(-9, 30))
        for n in range(901)
    ]
    return create_local_df(
        spark, {"id": "int", "team": "string", "score": "decimal(6,2)"}, rows
    ).repartition(5)


@pytest.mark.parametrize("within", [[], ["team"]])
def test_row_numbers_match_window_function(skewed, within):
    order_by = [F.desc("score"), "id"]
    window = Window.partitionBy(*within)
    expected_df = skewed.select(
        "id", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    numbered_df = ranking.with_row_number(
        skewed, order_by, "position", within, size_as="size"
    )
    assert_same_rows(
        numbered_df.select("id", "position", "size").collect(), expected_df.collect()
    )


def test_medians_are_exact(skewed):
    scores_by_team = {}
    for row in skewed.collect():
        scores_by_team.setdefault(row.team, []).append(row.score)
    medians = ranking.compute_exact_medians(
        skewed, ["team"], "score", ["id"], "median"
    ).collect()
    assert {row.team: row.median for row in medians} == {
        t: statistics.median(v) for t, v in scores_by_team.items()
    }
    assert any(row.median % 1 == Decimal("0.5") for row in medians)


@pytest.mark.parametrize("new_members", [None, 3])
def test_surrogate_keys_continue_from_last_key(spark, new_members):
    rows = [(None, "2001"), (7, "5"), (None, "10001"), (None, "é")]
    members_df = create_local_df(
        spark, {"key": "bigint", "code": "string"}, rows
    ).repartition(3)
    keyed_df = ranking.assign_keys(
        members_df, "key", ["code"], last_key=9, new_members=new_members
    )
    assert collect_sorted_rows(keyed_df, "key", "code") == [
        (7, "5"),
        (10, "10001"),
        (11, "2001"),
        (12, "é"),
    ]


@pytest.fixture
def batches(spark, pick):
    """Build snapshots whose keys appear, disappear, change and revert. A value may change without its hash changing."""
    rows = [
        (
            f"k{key}",
            day,
            pick.choice("AAB"),
            pick.choice([None, 1, 2]),
            pick.choice([None, "x", "y"]),
        )
        for key in range(40)
        for day in DAYS
        if pick.random() < 0.7
    ]
    schema = {"key": "string", "snapshot_date": "date", "record_hash": "string"}
    return rows, create_local_df(spark, schema | {"now": "int", "name": "string"}, rows)


@pytest.mark.parametrize("cuts", [[0, 5], [0, 1, 2, 3, 4, 5], [0, 2, 5]])
def test_scd2_is_independent_of_batch_boundaries(batches, cuts):
    rows, df = batches
    expected, current = [], {}
    for key, day, record_hash, value, _ in rows:
        if key not in current or current[key][1] != record_hash:
            if key in current:
                current[key][-2:] = day - timedelta(days=1), "N"
            current[key] = [key, record_hash, value, day, OPEN_END_DATE, "Y"]
            expected.append(current[key])

    dim_df = None
    for start, stop in [*pairwise(cuts), (4, 5)]:
        batch_df = df.filter(F.col("snapshot_date").isin(DAYS[start:stop]))
        dim_df = materialize(scd.merge_type2(dim_df, batch_df, "key").drop("change"))
    columns = (
        "key",
        "record_hash",
        "now",
        "scd2_start_date",
        "scd2_end_date",
        "current_flag",
    )
    assert_same_rows(dim_df.select(*columns).collect(), expected)


def test_scd2_rollback_restores_earlier_state(batches):
    _, df = batches
    expected_df = scd.merge_type2(
        None, df.filter(F.col("snapshot_date") < DAYS[2]), "key"
    )
    rolled_back_df = scd.rollback_type2(scd.merge_type2(None, df, "key"), DAYS[2])
    assert_same_rows(rolled_back_df.collect(), expected_df.collect())


@pytest.mark.parametrize("cuts", [[0, 5], [0, 1, 2, 3, 4, 5], [0, 2, 5]])
def test_scd3_is_independent_of_batch_boundaries(batches, cuts):
    rows, df = batches
    expected = {}
    for key, _, record_hash, value, name in rows:
        if key not in expected:
            expected[key] = (key, name, record_hash, value, None)
        elif expected[key][2] != record_hash:
            expected[key] = (
                key,
                expected[key][1],
                record_hash,
                value,
                expected[key][3],
            )

    dim_df = None
    for start, stop in [*pairwise(cuts), (4, 5)]:
        batch_df = df.filter(F.col("snapshot_date").isin(DAYS[start:stop]))
        history_df = scd.build_type3_history(
            dim_df, batch_df, "key", fixed=["name"], tracked={"now": "before"}
        )
        dim_df = materialize(scd.get_latest_states(history_df))
    actual_df = dim_df.select("key", "name", "record_hash", "now", "before")
    assert_same_rows(actual_df.collect(), expected.values())


def test_text_rules_follow_sql_like_semantics(spark, pick):
    patterns = {
        "a_c": "a.c",
        "a%c": "a.*c",
        "\\%": "%",
        "\\_": "_",
        "\\\\": r"\\",
        "b\\c": "bc",
        "(.": r"\(\.",
        "_🏥_": ".🏥.",
        "é%\n": "é.*\n",
        "A": "A",
        "c\\": r"c\\",
    }
    values = sorted(
        {
            "".join(pick.choices("abcA%_\\(.é🏥\n", k=pick.randrange(1, 7)))
            for _ in range(400)
        }
    )
    schema = {"priority": "bigint", "match_text": "string", "label": "string"}
    rules = TextRules(
        create_local_df(spark, schema, [(n, p, p) for n, p in enumerate(patterns)]),
        "label",
        False,
    )

    expected = [(None, None, 0), (" ", None, 0)]
    for value in values:
        matches = [
            p
            for p, regex in patterns.items()
            if re.search(regex, value.lower(), re.DOTALL)
        ]
        expected.append((value, matches[0] if matches else "OTHER", len(matches)))
    df = create_local_df(spark, {"value": "string"}, [row[:1] for row in expected])
    assert_same_rows(
        rules.explain(df, "value", "label").drop("rule_priority").collect(), expected
    )


def test_constraint_error_lists_each_violation(spark):
    rows = [(1, "Y"), (1, "Yes"), (None, "N"), (None, None)]
    df = create_local_df(spark, {"id": "int", "flag": "string"}, rows)
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(
            df, Constraints(["id"], {"flag": 1}, {"flag": ["Y", "N"]}, unique=["id"])
        )
    assert str(exc_info.value).split("; ") == [
        "id breaks not_null 2 times",
        "flag breaks max_length 1 times",
        "flag breaks allowed 1 times",
        "id breaks unique 1 times",
    ]


def test_orphans_are_counted_per_foreign_key(spark):
    fact_df = create_local_df(
        spark, {"a": "int", "b": "int"}, [(0, 5), (1, 5), (1, 6), (None, 1)]
    )
    audit_df = audit_foreign_keys(fact_df, {"a": spark.range(2), "b": spark.range(2)})
    assert collect_sorted_rows(audit_df, *audit_df.columns) == [
        ("a", 4, 0, 0),
        ("b", 4, 3, 2),
    ]


@pytest.mark.parametrize("batch_edges", ["3", "10000"])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, pick, batch_edges
):
    nodes = pick.sample(range(10_000), 500)
    chain = nodes[:298]
    star = nodes[298:498]
    pair = nodes[498:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), pair, pair[::-1]]
    pick.shuffle(edges)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_edges}
    ):
        labels_df = connected_components(
            create_local_df(spark, {"a": "int", "b": "int"}, edges)
        )
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in components) == sorted(
        map(sorted, (chain, star, pair))
    )


def test_shared_key_edge_count_is_linear_in_group_size(spark):
    df = spark.range(1_000).selectExpr("id", "if(id < 900, -1, id) AS phone")
    assert build_shared_key_edges(df, "id", ["phone"]).count() == 899


@pytest.mark.parametrize("few_texts", [0, 20, 1_000])
def test_edit_distance_join_matches_brute_force(spark, pick, few_texts):
    def apply_random_edits(text: str) -> str:
        for _ in range(pick.randrange(4)):
            pos = pick.randrange(len(text) + 1)
            text = (
                text[:pos]
                + pick.choice(["", "a", "ñ", "🏥"])
                + text[pos + pick.randrange(2) :]
            )
        return text

    lengths = [0, 1, 2, 3, 8, 24, *range(60, 69), 100] * 3
    references = [
        (pick.choice("xxy"), "".join(pick.choices("abñ🏥", k=length)))
        for length in lengths
    ]
    probes = [(block, apply_random_edits(text)) for block, text in references * 4]
    expected = {
        (block, text, ref_text, distance)
        for block, text in probes
        for ref_block, ref_text in references
        if block == ref_block and (distance := edit_distance(text, ref_text)) <= 2
    }
    dfs = (
        create_local_df(spark, {"block": "string", "text": "string"}, rows)
        for rows in (probes, references)
    )
    assert_same_rows(edit_distance_join(*dfs, few_texts).collect(), expected)


@pytest.mark.parametrize("slice_texts", [1_000, 2])
def test_similar_pairs_match_brute_force(spark, pick, slice_texts):
    streets = [
        "".join(pick.choices("abcdefghijklmnopqrstuvwxyz🏥", k=24)) for _ in range(150)
    ]
    variants = {
        f"{street[:pos]}#{street[pos + 1 :]}"
        for street in streets
        for pos in pick.sample(range(24), 2)
    }
    texts = [f"the same chain of hospitals {street}" for street in sorted(variants)]
    texts += sorted(
        {"".join(pick.choices("ab", k=pick.randrange(3, 14))) for _ in range(150)}
    )
    expected = {
        (a, b): similarity
        for a, b in combinations(range(len(texts)), 2)
        if (similarity := jaccard(texts[a], texts[b])) >= 0.7
    }
    schema = {"id": "int", "block": "string", "text": "string"}
    df = create_local_df(
        spark, schema, [(n, "one", text) for n, text in enumerate(texts)]
    )
    assert len(expected) > 100
    assert_same_rows(
        find_similar_pairs(df, 0.7, slice_texts).collect(),
        ((*pair, s) for pair, s in expected.items()),
    )


@pytest.mark.parametrize("size", [1, 4, 700])
def test_nearest_neighbours_are_exact_with_duplicates_and_outliers(spark, size):
    positions = np.random.default_rng(0).normal(size=(size, 3)).round(1) + 0.0
    positions[: size // 3] = positions[0]
    positions[-1] *= 1_000
    expected = []
    for point_id, position in enumerate(positions):
        distances = np.sqrt(
            sum((positions[:, axis] - position[axis]) ** 2 for axis in range(3))
        )
        neighbours = [
            other_id
            for other_id in np.argsort(distances, kind="stable").tolist()
            if other_id != point_id
        ]
        expected += [
            (point_id, rank, other_id, distances[other_id])
            for rank, other_id in enumerate(neighbours[:5], 1)
        ]
    points_df = spark.createDataFrame(
        enumerate(positions.tolist()), "id int, position array<double>"
    )
    assert_same_rows(
        find_nearest_neighbours(points_df, 5, points_per_cell=8).collect(), expected
    )


def test_cell_size_is_bounded_for_large_inputs(spark):
    df = spark.range(20_000).selectExpr(
        "id", "array(pow(rand(1), 9), double(id % 3)) AS position", "1 AS copy"
    )
    assignments_df, passes = split_into_cells(df, points_per_cell=20)
    sizes = [size for _, size in assignments_df.groupBy("cell").count().collect()]
    assert len(passes) >= 2 and max(sizes) <= 20 and sum(sizes) == 20_000


def test_large_rule_set_on_distinct_values_matches_small_rule_set(spark):
    schema = {"priority": "bigint", "match_text": "string", "label": "string"}
    matching_rules = [(900, "t_n", "TEN"), (901, "o%e", "ONE")]
    non_matching_rules = [
        (priority, f"never%{priority}", "NEVER") for priority in range(100)
    ]
    values_df = create_local_df(
        spark, {"value": "string"}, [("Ten",), ("one",), ("six",), (" ",), (None,)] * 2
    )
    expected_df, actual_df = (
        TextRules(create_local_df(spark, schema, rules), "label", False).classify(
            values_df, "value", "label"
        )
        for rules in (matching_rules, non_matching_rules + matching_rules)
    )
    assert collect_sorted_rows(actual_df, "value", "label") == collect_sorted_rows(
        expected_df, "value", "label"
    )
    assert set(collect_sorted_rows(actual_df, "label")) == {
        (None,),
        ("ONE",),
        ("OTHER",),
        ("TEN",),
    }
