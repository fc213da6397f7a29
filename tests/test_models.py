"""Tests for models against dense linear algebra where the solution is unique, and on holdout snapshots otherwise."""

import numpy as np
import pytest

from caremart.models import counties, hospitals, wordings
from caremart.schemas import MEASURES
from caremart.sources.frames import create_local_df
from tests.brute_force import edit_distance
from tests.building import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_county_rows,
    make_hospital_row,
    read_inputs,
    write_inputs,
)
from tests.comparing import run_reference_sql, collect_sorted_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_standardized_county_features(data_dir: str) -> tuple[list[str], np.ndarray]:
    current_rows = [
        row
        for row in run_reference_sql(data_dir, "county_scd2")
        if row["current_flag"] == "Y" and not row["fips_code"].endswith("000")
    ]
    current_rows.sort(key=lambda row: row["fips_code"])
    measures = np.array(
        [[row[name] for name in MEASURES] for row in current_rows], dtype=float
    )
    return [row["fips_code"] for row in current_rows], (
        measures - measures.mean(axis=0)
    ) / measures.std(axis=0)


def test_county_peers_are_the_five_nearest_neighbors(spark, data_dir):
    fips_codes, features = get_standardized_county_features(data_dir)
    distances = np.linalg.norm(features[:, None] - features, axis=2) + np.diag(
        [np.inf] * len(fips_codes)
    )
    peers = sorted(counties.county_nearest_peers(spark, data_dir).collect())
    assert [row[:2] for row in peers] == [
        (code, rank) for code in fips_codes for rank in range(1, 6)
    ]
    actual_distances = [row.distance for row in peers]
    assert np.allclose(actual_distances, np.sort(distances)[:, :5].ravel())
    assert np.allclose(
        actual_distances,
        [
            distances[fips_codes.index(row[0]), fips_codes.index(row.peer_fips)]
            for row in peers
        ],
    )


def test_county_segments_are_compact_and_converged(spark, data_dir):
    fips_codes, features = get_standardized_county_features(data_dir)
    rows = sorted(counties.county_segments(spark, data_dir).collect())
    assert [row.fips_code for row in rows] == fips_codes
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(6))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert np.allclose([row.distance for row in rows], assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert (assigned_distances**2).sum() <= 0.3 * (features**2).sum()


def test_deprivation_is_the_first_principal_component(spark, data_dir):
    _, features = get_standardized_county_features(data_dir)
    _, singular_values, components = np.linalg.svd(features, full_matrices=False)
    rows = sorted(counties.county_deprivation_index(spark, data_dir).collect())
    weights = components[0] * np.sign(components[0, 1])
    assert np.allclose([row.deprivation for row in rows], features @ weights)
    assert np.allclose(
        [row.explained_share for row in rows],
        singular_values[0] ** 2 / (singular_values**2).sum(),
    )


def test_identical_counties_have_one_segment_and_null_deprivation(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, county_dock=[*make_county_rows("1001"), *make_county_rows("1003")]
    )
    assert (
        collect_sorted_rows(
            counties.county_segments(spark, data_dir), "segment", "distance"
        )
        == [(0, 0.0)] * 2
    )
    scores_df = counties.county_deprivation_index(spark, data_dir)
    assert (
        collect_sorted_rows(scores_df, "deprivation", "explained_share")
        == [(None, None)] * 2
    )


def test_expected_ratings_match_least_squares_fit(spark, data_dir):
    rows = hospitals.hospital_expected_ratings(spark, data_dir).collect()
    fact_rows = run_reference_sql(data_dir, "hospital_access_fact")
    latest_date = max(row["snapshot_date"] for row in fact_rows)
    rated_ids = {
        row["facility_id"]
        for row in run_reference_sql(data_dir, "hospital_batch_dedup")
        if row["snapshot_date"] == latest_date and row["overall_rating"] in range(1, 6)
    }
    ids_in_fact = {
        row["facility_id"] for row in fact_rows if row["snapshot_date"] == latest_date
    }
    assert sorted(row.facility_id for row in rows) == sorted(rated_ids & ids_in_fact)

    levels = {
        (name, row[name])
        for row in rows
        for name in ("fips_code", "ownership_group", "hospital_type")
    }
    design_matrix = np.array(
        [[row[name] == level for name, level in levels] for row in rows], dtype=float
    )
    coefficients, *_ = np.linalg.lstsq(
        design_matrix, [row.overall_rating for row in rows]
    )
    assert np.allclose(
        [row.expected_rating for row in rows],
        design_matrix @ coefficients,
        rtol=0,
        atol=1e-9,
    )


def test_income_imputation_has_low_median_relative_error_on_holdout(spark, medium_dir):
    rows = counties.county_income_imputation(spark, medium_dir).collect()
    errors = [
        abs(row.predicted_income / row.reported_income - 1)
        for row in rows
        if row.reported_income
    ]
    assert len(errors) >= 100 and np.median(errors) <= 0.05


def test_rating_model_rmse_beats_mean_baseline_on_holdout(spark, medium_dir):
    rows = [
        row
        for row in hospitals.hospital_rating_model(spark, medium_dir).collect()
        if row.rating
    ]
    ratings, predictions = np.array(
        [(row.rating, row.predicted_rating) for row in rows]
    ).T
    assert (
        len(rows) >= 500
        and np.sqrt(np.mean((predictions - ratings) ** 2)) <= 0.7 * ratings.std()
    )


def test_exit_model_meets_auc_threshold_on_holdout(spark, medium_dir):
    rows = hospitals.hospital_exit_model(spark, medium_dir).collect()
    holdout_date, latest_date = sorted({row.snapshot_date for row in rows})
    feed_rows = read_inputs(medium_dir)["hospital_feed"]
    active_ids = {
        row["facility_id"] for row in feed_rows if row["snapshot_date"] == latest_date
    }
    for row in rows:
        assert row.exited == (
            row.facility_id not in active_ids
            if row.snapshot_date == holdout_date
            else None
        )

    positive_scores, negative_scores = (
        np.array([row.exit_probability for row in rows if row.exited is label])
        for label in (True, False)
    )
    roc_auc = np.mean(np.sign(positive_scores[:, None] - negative_scores)) / 2 + 0.5
    assert len(positive_scores) >= 100 and roc_auc >= 0.66


@pytest.mark.parametrize(
    ("query", "low", "high"),
    [
        (counties.county_income_imputation, 1, 1_000_000),
        (hospitals.hospital_rating_model, 1, 5),
        (hospitals.hospital_exit_model, 0, 1),
        (wordings.ownership_group_suggestions, 0, 1),
    ],
)
def test_predictions_stay_in_range_on_dirty_data_and_are_null_without_training_data(
    spark, odd_dir, tmp_path, query, low, high
):
    predictions = [row[-1] for row in query(spark, odd_dir).collect()]
    assert predictions and all(low <= prediction <= high for prediction in predictions)

    feed_rows = [make_hospital_row("010", hospital_ownership="Guild")]
    single_snapshot_dir = write_inputs(
        tmp_path, hospital_feed=feed_rows, county_dock=make_county_rows("1001")
    )
    assert [row[-1] for row in query(spark, single_snapshot_dir).collect()] == [None]


def test_latest_snapshot_does_not_leak_into_training(spark, small_dir, tmp_path):
    tables = read_inputs(small_dir)
    latest_date = max(row["snapshot_date"] for row in tables["county_dock"])
    for row in tables["county_dock"]:
        if (
            row["snapshot_date"] == latest_date
            and row["attribute"] == "Median_HH_Inc_ACS"
        ):
            row["value"] = "7"
    baseline_predictions, perturbed_predictions = (
        dict(
            collect_sorted_rows(
                counties.county_income_imputation(spark, data_dir),
                "fips_code",
                "predicted_income",
            )
        )
        for data_dir in (small_dir, write_inputs(tmp_path, **tables))
    )
    assert perturbed_predictions == pytest.approx(baseline_predictions)


def test_misspelled_ownership_maps_to_group_of_correct_spelling(spark, medium_dir):
    matched_rows = [
        row
        for row in run_reference_sql(medium_dir, "ownership_classification")
        if row["rules_matched"]
    ]
    is_correct = []
    for row in wordings.ownership_group_suggestions(spark, medium_dir).collect():
        candidate_groups = {
            candidate["ownership_group"]
            for candidate in matched_rows
            if edit_distance(
                row.hospital_ownership.lower(), candidate["hospital_ownership"].lower()
            )
            <= 2
        }
        if len(candidate_groups) == 1:
            is_correct.append(row.suggested_group in candidate_groups)
    assert len(is_correct) >= 20 and np.mean(is_correct) >= 0.92


def test_trigram_scores_alone_classify_holdout_ownership_values(spark, medium_dir):
    matched_rows = [
        row
        for row in run_reference_sql(medium_dir, "ownership_classification")
        if row["rules_matched"]
    ]
    examples = sorted(
        {
            (row["hospital_ownership"].lower(), row["ownership_group"])
            for row in matched_rows
        }
    )
    holdout = dict(examples[::3])
    train = sorted(set(examples) - set(examples[::3]))
    scores_df = wordings.score_groups_by_trigrams(
        create_local_df(spark, {"text": "string"}, [(text,) for text in holdout]),
        create_local_df(spark, {"text": "string", "suggested_group": "string"}, train),
    )
    predicted_groups = {
        text: group
        for text, _, group in collect_sorted_rows(
            scores_df, "text", "confidence", "suggested_group"
        )
    }
    assert (
        len(holdout) >= 20
        and np.mean(
            [predicted_groups[text] == group for text, group in holdout.items()]
        )
        >= 0.9
    )


def test_ownership_with_no_similar_value_falls_back_to_most_frequent_group(
    spark, tmp_path
):
    ownership_values = [
        "Proprietary",
        "Voluntary non-profit",
        "Voluntary non-profit",
        "Zzq",
    ]
    feed_rows = [
        make_hospital_row(str(i), hospital_ownership=ownership)
        for i, ownership in enumerate(ownership_values)
    ]
    suggestions_df = wordings.ownership_group_suggestions(
        spark, write_inputs(tmp_path, hospital_feed=feed_rows)
    )
    assert suggestions_df.collect() == [("Zzq", 1, "NON_PROFIT", 0.0)]


def test_rating_model_ignores_later_snapshot_with_only_rejected_rows(spark, tmp_path):
    feed_rows = [
        make_hospital_row(str(i), day) for i in range(10) for day in (DAY_1, DAY_2)
    ]
    feed_rows += [
        make_hospital_row("1", DAY_3, zip_code=None),
        make_hospital_row(None, DAY_3),
    ]
    assert (
        hospitals.hospital_rating_model(
            spark, write_inputs(tmp_path, hospital_feed=feed_rows)
        ).count()
        == 10
    )
