"""Tests that queries expressible in plain SQL return exactly the same results as their reference SQL."""

import pytest

from caremart.definitions import build_sql_definition
from caremart.matching import counties as county_matching
from caremart.matching import facilities as facility_matching
from caremart.plans import queries as rules
from caremart.quality import audits, profiles
from caremart.reports import queries as reports
from caremart.streaming import queries as streams
from caremart.warehouse import queries as warehouse
from tests.comparing import assert_matches_sql

QUERIES_WITH_REFERENCE_SQL = [
    warehouse.warehouse_restart,
    warehouse.county_pivot,
    warehouse.incremental_processing,
    warehouse.scrub_counties,
    warehouse.scrub_counties_lenient,
    warehouse.scrub_hospitals,
    warehouse.quarantine_replay,
    warehouse.county_scd2,
    warehouse.county_bands,
    warehouse.hospital_scd3,
    warehouse.state_scd1,
    warehouse.hospital_type_dim,
    warehouse.hospital_ownership_dim,
    warehouse.date_dim,
    warehouse.hospital_access_fact,
    warehouse.state_ownership_fact,
    warehouse.state_ownership_fact_raw,
    warehouse.warehouse_declared_columns,
    warehouse.dimension_constraint_checks,
    rules.zip_validation,
    rules.zip_normalization,
    rules.emergency_flag_lookup,
    rules.birthing_flag_lookup,
    rules.ownership_classification,
    rules.type_classification,
    rules.hospital_record_hash,
    rules.typed_projection,
    rules.hospital_batch_dedup,
    rules.county_numeric_strict,
    rules.county_numeric_lenient,
    rules.state_code_validation,
    rules.county_record_hash,
    rules.county_record_hash_raw,
    rules.risk_access_index,
    rules.high_risk_area,
    rules.availability_score,
    rules.quality_score,
    rules.surrogate_keys,
    rules.date_role_lookup,
    reports.risk_by_poverty_band,
    reports.top_risk_hospitals,
    reports.county_risk_stats,
    reports.county_risk_rank,
    reports.poverty_band_income,
    reports.county_risk_scores,
    reports.poverty_threshold_comparison,
    reports.risk_quality_correlation,
    reports.nonprofit_access_ranking,
    reports.nonprofit_access_trend,
    reports.fact_drill_across,
    reports.access_cube,
    reports.hospital_deserts,
    reports.county_emergency_losses,
    reports.income_decile_access,
    reports.hospital_prior_vs_current,
    reports.ownership_conversions,
    reports.county_band_migration,
    reports.county_as_of_lookup,
    reports.hospital_change_capture,
    reports.hospital_presence_spells,
    reports.hospital_measure_scorecard,
    audits.constraint_audit,
    audits.load_reconciliation,
    audits.hospital_dim_drift,
    profiles.numeric_validation,
    profiles.feed_profile,
    profiles.county_measure_outliers,
    county_matching.hospital_county_match,
    county_matching.county_name_suggestions,
    facility_matching.facility_identity_clusters,
    streams.stream_scrub_hospitals,
    streams.stream_county_pivot,
    streams.stream_county_scd2,
    streams.stream_hospital_scd3,
    streams.stream_warehouse_facts,
    streams.stream_resend_dedup,
    streams.stream_reject_rate_windows,
    streams.stream_hospital_income_join,
]

# Together, these queries cover every pipeline layer.
END_TO_END_QUERIES = [
    warehouse.hospital_access_fact,
    warehouse.state_ownership_fact,
    reports.nonprofit_access_ranking,
    reports.top_risk_hospitals,
    reports.risk_by_poverty_band,
    audits.constraint_audit,
    profiles.county_measure_outliers,
    county_matching.county_name_suggestions,
    facility_matching.facility_identity_clusters,
    streams.stream_county_scd2,
]


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", END_TO_END_QUERIES, ids=name_of)
def test_matches_reference_sql_on_sample_feeds(spark, medium_dir, query):
    assert_matches_sql(
        query(spark, medium_dir), medium_dir, build_sql_definition(name_of(query))
    )


@pytest.mark.parametrize("query", END_TO_END_QUERIES, ids=name_of)
def test_matches_reference_sql_on_empty_feeds(spark, empty_dir, query):
    assert_matches_sql(
        query(spark, empty_dir),
        empty_dir,
        build_sql_definition(name_of(query)),
        may_be_empty=True,
    )


def test_unknown_definition_raises_lookup_error():
    with pytest.raises(LookupError, match="no_such_query"):
        build_sql_definition("no_such_query")
