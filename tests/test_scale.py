"""Test the physical plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.models.wordings import score_groups_by_trigrams
from caremart.operators.joins import skew_safe_join
from caremart.plans.star import FeedStarSchema
from caremart.session import session_settings
from caremart.sources import inputs
from caremart.sources.frames import create_local_df
from caremart.sources.table import Table
from caremart.streaming.monitors import income_pairs

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    **NO_AUTO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        df.explain()
    return capsys.readouterr().out


@pytest.fixture
def star(spark, small_dir):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        yield FeedStarSchema(spark, small_dir)


def test_hospital_cleaning_does_not_shuffle(star, capsys):
    assert not re.search(r"\bExchange", get_query_plan(star.clean_hospitals, capsys))


def test_lookup_over_size_limit_is_not_broadcast(star, capsys, monkeypatch):
    monkeypatch.setattr(inputs, "BROADCAST_LIMIT_BYTES", 100)
    assert "Broadcast" not in get_query_plan(star.clean_hospitals, capsys)


def test_fact_plans_avoid_python_udfs_cross_joins_and_single_partitions(star, capsys):
    for fact_df in (star.hospital_fact(), star.state_fact):
        plan = get_query_plan(fact_df, capsys)
        assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
        assert (
            plan.count("hospital_feed.parquet")
            == plan.count("county_dock.parquet")
            == 1
        )


def test_scans_prune_columns_and_push_down_attribute_filter(star, capsys):
    plan = get_query_plan(star.hospital_fact(), capsys)
    assert "mort_better" not in plan and "source_file" not in plan
    assert re.search(r"PushedFilters: \[.*In\(attribute", plan)


def test_deduplication_partially_aggregates_before_shuffle(star, capsys):
    plan = get_query_plan(star.delivered_hospitals, capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_max")


def test_filter_on_stored_table_prunes_partitions(spark, tmp_path, capsys):
    table = Table(
        spark,
        tmp_path,
        "fact.example",
        {"day": "int", "value": "int"},
        partition_by="day",
    )
    for day in (1, 2):
        table.append(create_local_df(spark, table.schema, [(day, 0)]))
    assert re.search(
        r"PartitionFilters: \[.*day#\d+ = 2",
        get_query_plan(table.read().filter("day = 2"), capsys),
    )


def test_join_to_aggregate_splits_skewed_partition(spark, capsys):
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        df = spark.range(20_000, numPartitions=8).selectExpr(
            "id", "if(id % 10 = 0, id, -1) AS key"
        )
        joined_df = skew_safe_join(
            df, df.groupBy("key").agg(F.count("*").alias("size")), ["key"]
        )
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in get_query_plan(joined_df, capsys)


def test_trigram_join_splits_skewed_partition(spark, capsys):
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        texts_df = spark.range(20_000, numPartitions=8).selectExpr("'a' AS text")
        reference_df = spark.sql("SELECT 'a' AS text, 'A' AS suggested_group")
        scores_df = score_groups_by_trigrams(texts_df, reference_df)
        assert len(scores_df.collect()) == 1 and "skew=true" in get_query_plan(
            scores_df, capsys
        )


def test_income_join_splits_skewed_county_partition(spark, capsys):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "DATE'2024-04-30' AS snapshot_date",
        "'al' AS state",
        "if(id % 10 = 1, string(id), 'hot') AS county",
        "id > 0 AS is_hospital",
        *(
            f"string(id) AS {name}"
            for name in ("facility_id", "fips_code", "income_text")
        ),
        "TIMESTAMP_NTZ'2024-05-01' AS insert_timestamp",
    )
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        pairs_df = income_pairs(df, df)
        assert len(pairs_df.collect()) == 17_999 and "skew=true" in get_query_plan(
            pairs_df, capsys
        )
