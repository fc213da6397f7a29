"""Test that approximate profiling statistics stay within their error bounds of the exact values."""

import re
from collections import Counter, defaultdict

import pytest

from caremart.quality import sketches
from tests.building import read_inputs


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_facilities(spark, data_dir):
    ids_by_group = defaultdict(list)
    for row in read_inputs(data_dir)["hospital_feed"]:
        state = row["state_code"]
        day = row["snapshot_date"]
        group_keys = (
            ("state_snapshot", state, day),
            ("state", state, None),
            ("snapshot", None, day),
        )
        for key in (*group_keys, ("all", None, None)):
            ids_by_group[key].append(row["facility_id"])
    estimates = sketches.approx_distinct_facilities(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(ids_by_group.keys())
    for row in estimates:
        ids = ids_by_group[row[:3]]
        assert row.row_count == len(ids)
        assert row.facilities == pytest.approx(len(set(ids) - {None}), rel=0.05, abs=2)


def test_measure_quantiles(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in read_inputs(data_dir)["county_dock"]:
        if row["attribute"] is not None and re.fullmatch(
            r"[+-]?[0-9]+(\.[0-9]+)?", row["value"] or ""
        ):
            values_by_group[row["snapshot_date"], row["attribute"]].append(
                float(row["value"])
            )
    estimates = sketches.approx_measure_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == dict.fromkeys(
        values_by_group, len(sketches.PERCENTILES)
    )
    for row in estimates:
        values = values_by_group[row[:2]]
        assert row.value_count == len(values) and row.estimate in values
        assert 100 * sum(value < row.estimate for value in values) <= (
            row.percentile + 1
        ) * len(values)
        assert 100 * sum(value <= row.estimate for value in values) >= (
            row.percentile - 1
        ) * len(values)


def test_frequent_values(spark, data_dir):
    feed = read_inputs(data_dir)["hospital_feed"]
    estimates = sketches.approx_frequent_values(spark, data_dir).collect()
    for column in sketches.DOMINANCE_COLUMNS:
        exact_counts = Counter(row[column] for row in feed if row[column] is not None)
        actual = {
            row.column_value: row for row in estimates if row.column_name == column
        }
        assert {
            value
            for value, count in exact_counts.items()
            if count >= 0.002 * exact_counts.total()
        } <= actual.keys()
        for value, row in actual.items():
            assert (
                row.non_null_rows == exact_counts.total()
                and exact_counts[value] >= 0.001 * exact_counts.total()
            )
            assert (
                abs(row.estimated_count - exact_counts[value])
                <= 0.001 * exact_counts.total()
            )
