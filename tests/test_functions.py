"""Tests for column expressions against hand-calculated expected values."""

import hashlib
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caremart.functions import dates, numbers, scores, text
from caremart.session import session_settings
from caremart.sources.frames import create_local_df

COUNTY_MEASURES = {
    "median_household_income": "decimal(12,2)",
    "poverty_rate": "decimal(6,4)",
    "deep_poverty_rate": "decimal(6,4)",
}


def evaluate(spark, expression, schema, rows) -> list:
    return [
        row[0]
        for row in create_local_df(spark, schema, rows).select(expression).collect()
    ]


def assert_text_results(spark, function, expected: dict) -> None:
    results = evaluate(
        spark,
        function(F.col("text")),
        {"text": "string"},
        [(value,) for value in expected],
    )
    assert dict(zip(expected, results, strict=True)) == expected


def test_only_plain_decimals_are_numeric(spark):
    valid = dict.fromkeys(["0", "+5", "-1.50", "007", "9" * 50], True)
    invalid = dict.fromkeys(
        ["", ".5", "5.", "1e3", " 5", "5 ", "5\n", "1.2.3", "７", "12A"], False
    )
    assert_text_results(spark, text.is_numeric, valid | invalid | {None: None})


def test_count_parsing_accepts_only_digits_within_int_range(spark):
    expected = {
        "03": 3,
        "2147483647": 2147483647,
        "2147483648": None,
        "4.0": None,
        "-1": None,
        " 3": None,
    }
    assert_text_results(spark, text.as_count, expected)


def test_trigrams_use_unicode_code_points(spark):
    assert_text_results(
        spark,
        text.trigrams,
        {"a🏥\n🏥b": ["a🏥\n", "🏥\n🏥", "\n🏥b"], "aaaa": ["aaa"], "🏥🏥": []},
    )


def test_zip_validation_errors_follow_precedence_order(spark):
    expected = {
        "01234": None,
        None: text.ZIP_MISSING,
        "1234": text.ZIP_WRONG_LENGTH,
        "01234\n": text.ZIP_WRONG_LENGTH,
        " 01234": text.ZIP_NOT_DIGITS,
        "ABCDE": text.ZIP_NOT_DIGITS,
    }
    assert_text_results(spark, text.zip_problem, expected)


def test_normalize_zip_truncates_only_all_digit_values(spark):
    unchanged = {
        value: value for value in ["01234", "0123", "01234-5678", "012345\n", None]
    }
    assert_text_results(spark, text.normalize_zip, {"012345678": "01234"} | unchanged)


def test_record_hash_skips_nulls_unless_given_a_marker(spark):
    schema = {"a": "int", "b": "int"}
    rows = [(None, 1), (1, None)]
    assert (
        evaluate(spark, text.record_hash("a", "b"), schema, rows)
        == [hashlib.sha256(b"1").hexdigest()] * 2
    )
    hashes_with_marker = evaluate(
        spark, text.record_hash("a", "b", null_marker="~"), schema, rows
    )
    assert hashes_with_marker == [
        hashlib.sha256(payload).hexdigest() for payload in (b"~|1", b"1|~")
    ]


def test_risk_index_is_rounded_before_tier_assignment(spark):
    expected = {
        (36422, 26.4719, 12.827): ("4.34", "high", 1),
        (62660, 13.5785, 6.2502): ("3.00", "medium", 0),
        (64346, 9.2049, 4.0434): ("2.73", "low", 0),
        (75000, 0.125, 0): ("2.01", "low", 0),
        (900000, -5, 0): ("1.00", "low", 0),
        (-1, 99.9999, 99.9999): ("10.00", "very high", 1),
        (None, None, None): ("4.00", "high", 0),
    }
    risk_index = scores.risk_access_index()
    scores_struct = F.struct(
        risk_index.cast("string"), scores.risk_tier(risk_index), scores.high_risk_area()
    )
    assert evaluate(spark, scores_struct, COUNTY_MEASURES, list(expected)) == list(
        expected.values()
    )


def test_band_boundaries(spark):
    rows = [
        (49999.99, 0.2, 15),
        (50000, 0.1999, 14.9999),
        (80000, 10, 5),
        (80000.01, 0.0999, 4.9999),
    ]
    assert evaluate(
        spark, F.struct(*scores.county_bands().values()), COUNTY_MEASURES, rows
    ) == [
        ("High", "Below Average", "High Deep Poverty"),
        ("Medium", "Average", "Moderate Deep Poverty"),
        ("High", "Average", "Moderate Deep Poverty"),
        ("Low", "Above Average", "Low Deep Poverty"),
    ]
    percent_bands = evaluate(
        spark, scores.poverty_band(scores.PERCENT_THRESHOLDS), COUNTY_MEASURES, rows
    )
    assert percent_bands == ["Low", "Low", "Medium", "Low"]


def test_hospital_scores(spark):
    schema = {"rating": "int", "birthing": "boolean", "emergency": "boolean"}
    expected = {
        (4, True, True): (Decimal("3.1"), 1),
        (3, None, False): (Decimal("2.1"), 0.5),
        (None, False, True): (None, 1),
        (143, False, None): (None, 0.5),
    }
    scores_struct = F.struct(
        scores.quality_score(*map(F.col, schema)),
        scores.availability_score(F.col("emergency")),
    )
    assert evaluate(spark, scores_struct, schema, list(expected)) == list(
        expected.values()
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**15)),
        min_size=50,
        max_size=50,
    )
)
def test_ratios_are_rounded_half_away_from_zero(spark, pairs):
    pairs = [*pairs, (1005, 1000), (-1005, 1000), (10**15 - 1, 2 * 10**17)]
    ratio = numbers.rounded_ratio(F.col("n"), F.col("d"), "decimal(20,2)")
    with localcontext(prec=60):
        expected = [
            (Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP) for n, d in pairs
        ]
    assert evaluate(spark, ratio, {"n": "bigint", "d": "bigint"}, pairs) == expected


def test_rates_are_null_on_zero_or_missing_population_or_overflow(spark):
    rate = numbers.per_100k(F.col("n"), F.col("d"), "decimal(10,2)")
    rows = [(3, 5_000_000), (3, 0), (3, None), (1_000, 1)]
    assert evaluate(spark, rate, {"n": "bigint", "d": "bigint"}, rows) == [
        Decimal("0.06"),
        None,
        None,
        None,
    ]


def test_timestamp_ntz_literal_ignores_session_time_zone(spark):
    dst_gap_datetime = datetime(2024, 3, 10, 2, 30, 0, 1)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        timestamp = dates.timestamp_ntz_literal(dst_gap_datetime)
        result = spark.range(1).select(timestamp, F.to_date(timestamp)).collect()
    assert result == [(dst_gap_datetime, date(2024, 3, 10))]
