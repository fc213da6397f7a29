"""Test the three main reports against hand-calculated results for a synthetic hospital feed.

Expected values for the risk index 4 P/100 + 4 (1 - I/150,000) + 2 D/100:

    Alder, AL    I = 30,000   P = 40     D = 20      1.6 + 3.2 + 0.4     = 5.2            49 hospitals
    Birch, AK    I = 75,000   P = 25     D = 0.25    1.0 + 2.0 + 0.005   = 3.005 -> 3.01   2 hospitals
    Cedar, WY    I = 150,000  P = 0.05   D = 0       0.002, clamped to 1 = 1               1 hospital
"""

from decimal import Decimal

import pytest
from pytest import approx

from caremart.plans.star import FeedStarSchema
from caremart.reports.access import nonprofit_access_ranking
from caremart.reports.risk import risk_by_poverty_band, top_risk_hospitals
from tests.building import DAY_1, make_county_rows, make_hospital_row, write_inputs


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory) -> FeedStarSchema:
    hospital_rows = [make_hospital_row(f"A{i:02}") for i in range(49)]
    hospital_rows += [
        make_hospital_row(key, state_code="AK", county_parish="BIRCH")
        for key in ("B2", "B1")
    ]
    hospital_rows += [make_hospital_row("C1", state_code="WY", county_parish="CEDAR")]
    county_rows = [
        *make_county_rows("1001", figures=["30000", "40", "1", "20"]),
        *make_county_rows(
            "2001",
            figures=["75000", "25", "1", "0.25"],
            state_code="AK",
            county_name="Birch",
        ),
        *make_county_rows(
            "56001",
            figures=["150000", "0.05", "1", "0"],
            state_code="WY",
            county_name="Cedar",
        ),
    ]
    population_rows = [
        ("AL", DAY_1, 0),
        ("AK", DAY_1, 1_600_000),
        ("WY", DAY_1, 50_000),
    ]
    tables = {
        "hospital_feed": hospital_rows,
        "county_dock": county_rows,
        "state_population": population_rows,
    }
    return FeedStarSchema(
        spark, write_inputs(tmp_path_factory.mktemp("reports"), **tables)
    )


def parse_decimals(text: str) -> list[Decimal]:
    return [Decimal(token) for token in text.split()]


def test_access_ranking_rounds_half_up_and_ranks_zero_population_last(star):
    assert nonprofit_access_ranking(star).collect() == [
        (1, DAY_1, "AK", "Alaska", 2, 1_600_000, Decimal("0.13")),
        (2, DAY_1, "WY", "Wyoming", 1, 50_000, Decimal("2.00")),
        (3, DAY_1, "AL", "Alabama", 49, 0, None),
    ]


def test_top_risk_breaks_tie_at_rank_50_by_lowest_id(star):
    *_, second_last, last = rows = top_risk_hospitals(star).collect()
    assert len(rows) == 50
    alder, birch = parse_decimals("5.20 3.01")
    assert second_last == (
        49,
        49,
        DAY_1,
        "A48",
        alder,
        "Alder",
        "AL",
        49,
        approx(5.2),
        30_000,
        "High",
        52_500,
        -22_500,
    )
    assert last == (
        50,
        1,
        DAY_1,
        "B1",
        birch,
        "Birch",
        "AK",
        2,
        approx(3.01),
        75_000,
        "High",
        52_500,
        22_500,
    )


def test_tier_counts_percentages_and_mean_risk_by_poverty_band(star):
    # 49 / 51 = 96.08 %, 2 / 51 = 3.92 %, and (49 * 5.20 + 2 * 3.01) / 51 = 5.114.
    assert risk_by_poverty_band(star).collect() == [
        ("High", 51, 49, 0, 2, 0, *parse_decimals("96.1 0 3.9 0 96.1 5.11")),
        ("Low", 1, 0, 0, 0, 1, *parse_decimals("0 0 0 100 0 1")),
    ]
