"""Tests that shuffle and storage optimizations reduce data volume without changing results. All data is synthetic."""

import random
import re
from hashlib import sha256
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from caremart.matching import facilities
from caremart.models.hospitals import hospital_rating_model
from caremart.operators import grouping, sieve
from caremart.operators.joins import skew_safe_join
from caremart.operators.similarity import find_similar_pairs
from caremart.plans import hospitals
from caremart.plans.star import FeedStarSchema
from caremart.quality.audits import hospital_dim_drift
from caremart.reports.queries import hospital_measure_scorecard
from caremart.schemas import LOOKUP_SCHEMAS
from caremart.session import session_settings
from caremart.sources import table as tables
from caremart.sources.frames import create_local_df
from caremart.sources.inputs import get_snapshot_dates
from caremart.sources.scratch import materialize
from caremart.streaming.sinks import MicroBatch
from caremart.warehouse import dimensions, repair_queries, repairs
from caremart.warehouse.audit import Load
from caremart.warehouse.layout import Warehouse
from caremart.warehouse.queries import hospital_scd3, build_hospital_fact_warehouse
from caremart.warehouse.stored_star import StoredStar
from tests.brute_force import jaccard
from tests.building import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_county_rows,
    make_hospital_row,
    landed,
    write_inputs,
)
from tests.comparing import assert_same_rows

DAYS = [DAY_1, DAY_2, DAY_3]
NUM_FACILITIES = 500
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_random_hex(seed: object, num_digests: int = 1) -> str:
    return "".join(
        sha256(f"{seed} {i}".encode()).hexdigest() for i in range(num_digests)
    )


def measure_shuffle_bytes(df: DataFrame, column: str | None = None) -> int:
    """Execute the plan and return its shuffle write bytes, optionally only for exchanges that include `column`."""

    def sum_shuffle_bytes(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        is_matching_exchange = name == "Exchange" and (
            column is None or column in node.schema().fieldNames()
        )
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if is_matching_exchange
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def open_parquet_files(table: tables.Table) -> list[pq.ParquetFile]:
    return [pq.ParquetFile(path) for path in Path(table.path).rglob("part-*.parquet")]


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory) -> FeedStarSchema:
    """Build three snapshots with high-entropy, 640-character addresses and footnotes, plus one correction record."""
    rows = [
        make_hospital_row(
            str(n),
            day,
            address=generate_random_hex(n, 10),
            rating_footnote=generate_random_hex((n, day), 10),
        )
        for day in DAYS
        for n in range(NUM_FACILITIES)
    ]
    rows.append(
        make_hospital_row(
            "0",
            DAY_2,
            hospital_overall_rating="none",
            insert_timestamp=landed(DAY_2, 2),
        )
    )
    data_dir = write_inputs(
        tmp_path_factory.mktemp("register"),
        hospital_feed=rows,
        county_dock=make_county_rows("01001"),
    )
    return FeedStarSchema(spark, data_dir)


@pytest.fixture(scope="module")
def stored(register) -> Warehouse:
    return build_hospital_fact_warehouse(register)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written to Parquet during a test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_similarity_join_is_exact_for_any_text_length_without_shuffling_trigrams(
    spark, threshold
):
    rng = random.Random(0)
    base_texts = [
        "".join(rng.choices("abcdefgh🏥", k=length))
        for length in (3, 4, 6, 30, 66, 72, 140, 700)
    ]
    texts = sorted(
        {
            base[: max(3, len(base) * tenths // 10)]
            for base in base_texts
            for tenths in range(3, 11)
        }
    )
    texts += ["aaa", "aaaa"]
    schema = {"id": "int", "block": "string", "text": "string"}
    pairs_df = find_similar_pairs(
        create_local_df(
            spark, schema, [(n, "one", text) for n, text in enumerate(texts)]
        ),
        threshold,
        30,
    )
    scored_pairs = (
        (a, b, jaccard(texts[a], texts[b]))
        for a, b in combinations(range(len(texts)), 2)
    )
    assert_same_rows(
        pairs_df.collect(), (pair for pair in scored_pairs if pair[2] >= threshold)
    )
    assert (
        measure_shuffle_bytes(pairs_df, "gram") == 0 < measure_shuffle_bytes(pairs_df)
    )


def test_micro_batch_append_returns_stored_rows_without_a_second_copy(spark, tmp_path):
    table = tables.Table(spark, tmp_path, "example", {"id": "bigint"})
    df = spark.range(3)
    batch = MicroBatch(df, "stream", 0)
    assert sorted(batch.append(table, df).inputFiles()) == sorted(
        table.read().inputFiles()
    )
    assert batch.append(table, df).count() == table.read().count() == 3


def test_recompute_classifications_shuffles_each_address_once(stored):
    dimension = stored.hospital_dim
    snapshots_df = dimension.rosters.read(DAYS[1:]).withColumn(
        "ownership_group", F.col("snapshot_date").cast("string")
    )
    previous_df = dimension.before(DAY_2)
    baseline_df = hospitals.with_classifications(
        snapshots_df.unionByName(previous_df, allowMissingColumns=True)
    ).dropna(subset="snapshot_date")
    optimized_df = hospitals.recompute_classifications(
        snapshots_df, previous_df, DAY_3
    ).select(baseline_df.columns)
    assert_same_rows(optimized_df.collect(), baseline_df.collect())
    assert measure_shuffle_bytes(optimized_df) < 1.5 * 640 * NUM_FACILITIES


def test_fact_change_tracking_joins_only_changed_rows_to_point_in_time_dimensions(
    spark, stored, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    for name in (
        "date_dim",
        "county_dim",
        "type_dim",
        "hospital_roster",
        "hospital_fact",
    ):
        getattr(warehouse, name).replace(
            getattr(stored, name).read(), marks={"deliveries": list(map(str, DAYS))}
        )
    get_changes = repair_queries.track_hospital_fact_changes(StoredStar(warehouse))
    fact_table = warehouse.hospital_fact
    last_partition = fact_table.partitions()[-1:]
    fact_table.replace(
        fact_table.read(last_partition).filter("hospital_dim_id > 1"), last_partition
    )
    warehouse.hospital_roster.replace(
        warehouse.hospital_roster.read().filter("hospital_dim_id > 1")
    )
    removed_df, added_df = get_changes()
    assert (
        removed_df.select("snapshot_date", "facility_id").collect() == [(DAY_3, "0")]
        and added_df.isEmpty()
    )


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
def test_large_upsert_preserves_unmatched_rows_at_any_bloom_filter_saturation(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(tables, "FEW_SWAPPED", 10)
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    table = tables.Table(
        spark, tmp_path, "example", {"key": "bigint", "value": "string"}
    )
    table.append(spark.range(1000).selectExpr("nullif(id, 0) AS key", "'old' AS value"))
    keys_df = spark.range(1, 900).toDF("key")
    table.swap(keys_df, keys_df.withColumn("value", F.lit("new")))
    assert_same_rows(
        table.read().collect(),
        ((n or None, "new" if 0 < n < 900 else "old") for n in range(1000)),
    )


def test_changed_partitions_are_detected_despite_checksum_collisions(spark):
    schema = {"day": "int", "a": "int", "b": "int"}
    before_df = create_local_df(
        spark, schema, [(1, 1, 1), (2, 1, 1), (3, None, 1), (4, 1, 1), (5, 1, 1)]
    )
    after_df = create_local_df(
        spark,
        schema,
        [(1, 1, 1), (2, 1, 2), (3, 1, None), (4, 1, 1), (4, 1, 1), (6, 1, 1)],
    )
    assert grouping.find_changed_partitions(before_df, after_df, "day") == {
        2,
        3,
        4,
        5,
        6,
    }


def test_partition_written_by_one_task_has_multiple_row_groups_for_parallel_reads(
    spark, tmp_path
):
    table = tables.Table(
        spark, tmp_path, "example", {"day": "int", "value": "string"}, "day"
    )
    table.append(
        spark.range(200_000, numPartitions=1).selectExpr(
            "1 AS day", "sha2(string(id), 512) AS value"
        )
    )
    assert [file.num_row_groups > 2 for file in open_parquet_files(table)] == [True]


def test_hospital_snapshots_store_only_non_derivable_hashes(register, stored):
    hashes = [
        value
        for file in open_parquet_files(stored.hospital_roster)
        for value in file.read()["record_hash"].to_pylist()
    ]
    assert list(filter(None, hashes)) == [sha256(b"0|1|1|none").hexdigest()]
    columns = ["facility_id", "snapshot_date", "record_hash"]
    expected_df = register.delivered_hospitals.select(columns)
    assert_same_rows(
        stored.hospital_roster.read().select(columns).collect(), expected_df.collect()
    )


def test_scorecard_shuffles_only_duplicate_rows(spark, register):
    assert measure_shuffle_bytes(
        hospital_measure_scorecard(spark, register.data_dir)
    ) < 64 * NUM_FACILITIES * len(DAYS)
    optimized_df, baseline_df = (
        hospitals.deduplicate_per_delivery(register.clean_hospitals, True, prefilter)
        for prefilter in (True, False)
    )
    assert_same_rows(optimized_df.collect(), baseline_df.collect())


def test_rating_model_builds_examples_without_shuffling_full_feed(
    spark, register, written
):
    assert hospital_rating_model(spark, register.data_dir).count() == NUM_FACILITIES
    assert measure_shuffle_bytes(written[0]) < 64 * NUM_FACILITIES * len(DAYS)


def test_golden_records_prune_unused_input_columns(
    spark, register, written, monkeypatch
):
    monkeypatch.setattr(facilities, "master_records", lambda df: df)
    input_df = facilities.facility_golden_records(spark, register.data_dir)
    assert input_df.columns == [
        "facility_id",
        "snapshot_date",
        *facilities.MASTER_COLUMNS,
    ]
    assert measure_shuffle_bytes(written[0]) < 64 * NUM_FACILITIES * len(DAYS)


def test_hashes_are_recomputed_instead_of_shuffled(stored):
    dimension_df = stored.hospital_dim.read([DAY_2]).withColumn(
        "address", F.lit("1 MAIN STREET")
    )
    optimized_df = hospitals.by_facility(dimension_df)
    baseline_df = dimension_df.repartition("facility_id")
    assert_same_rows(optimized_df.collect(), baseline_df.collect())
    assert (
        measure_shuffle_bytes(optimized_df)
        < measure_shuffle_bytes(baseline_df) - 50 * NUM_FACILITIES
    )


def test_clean_staging_omits_derivable_hashes_and_restores_them_on_read(
    spark, register, tmp_path
):
    table = Warehouse(spark, tmp_path).hospital_clean
    df = register.clean_hospitals.withColumn(
        "record_hash", F.expr("if(facility_id = '1', 'other', record_hash)")
    )
    df = df.unionByName(table.read(), allowMissingColumns=True).select(*table.schema)
    assert_same_rows(table.append(df).collect(), df.collect())
    assert {
        value
        for file in open_parquet_files(table)
        for value in file.read()["record_hash"].to_pylist()
    } == {None, "other"}


def test_partitioned_write_uses_concurrent_writers_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    values_during_write = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        values_during_write.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    table = tables.Table(
        spark, tmp_path, "example", {"day": "int", "id": "bigint"}, "day"
    )
    assert (
        table.append(
            spark.range(100, numPartitions=1).selectExpr("id % 20 AS day", "id")
        ).count()
        == 100
    )
    assert values_during_write[0] > 1 and spark.conf.get(conf_key) == "0"


def test_fact_joins_type_dimension_after_county_and_hospital_shuffles(stored, capsys):
    StoredStar(stored).hospital_fact().explain()
    reverse_join_order = re.findall(r"Join \[(\w+)#", capsys.readouterr().out)
    assert reverse_join_order == [
        "date_dim_id",
        "hospital_type_dim_id",
        "hospital_dim_id",
        "county_dim_id",
    ]


def test_multi_snapshot_merge_shuffles_each_address_once_without_truncation(
    spark, register, tmp_path
):
    dimension = Warehouse(spark, tmp_path).hospital_dim
    clean_df = register.clean_hospitals
    keys_df, _ = dimensions.resolve_member_keys(dimension, clean_df)
    snapshots_df = dimensions.build_hospital_snapshots(
        dimension.read(), clean_df, keys_df, DAYS
    )
    assert measure_shuffle_bytes(snapshots_df) < 2 * 640 * NUM_FACILITIES
    assert [
        row.address == generate_random_hex(row.facility_id, 10)
        for row in snapshots_df.collect()
    ] == [True] * NUM_FACILITIES * len(DAYS)


def test_scd3_update_preserves_address_and_prior_ownership_in_one_shuffle(
    register, stored
):
    dimension = stored.hospital_dim
    clean_df = register.clean_hospitals.filter(
        F.col("snapshot_date") == DAY_3
    ).withColumn("ownership_group", F.lit("NEW"))
    keys_df, _ = dimensions.resolve_member_keys(dimension, clean_df, only_new=True)
    snapshots_df = dimensions.build_hospital_snapshots(
        dimension.before(DAY_3), clean_df, keys_df, [DAY_3]
    )
    assert measure_shuffle_bytes(snapshots_df) < 2 * 640 * NUM_FACILITIES
    expected = (
        dimension.before(DAY_3)
        .selectExpr("address", "'NEW'", "ownership_group_2025")
        .collect()
    )
    assert_same_rows(
        snapshots_df.select(
            "address", "ownership_group_2025", "ownership_group_2024"
        ).collect(),
        expected,
    )


def test_hospital_facts_and_snapshots_use_zstd_compression(stored):
    files = [
        *open_parquet_files(stored.hospital_fact),
        *open_parquet_files(stored.hospital_roster),
    ]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }


def test_drift_audit_reads_snapshots_without_shuffling_full_feed(
    spark, register, written
):
    assert hospital_dim_drift(spark, register.data_dir).isEmpty()
    assert measure_shuffle_bytes(written[0]) < 64 * NUM_FACILITIES * len(DAYS)


def test_reclassify_shuffles_only_affected_hospitals(
    spark, stored, tmp_path, written, monkeypatch
):
    # Skip materialization: the plan is re-executed below, after the load has deleted its temporary files.
    monkeypatch.setattr(repairs, "materialize", lambda df: df)
    warehouse = Warehouse(spark, tmp_path)
    ownership_expr = F.expr("if(facility_id = '1', 'Armed Forces', hospital_ownership)")
    snapshots_df = stored.hospital_roster.read().withColumn(
        "hospital_ownership", ownership_expr
    )
    warehouse.hospital_roster.replace(
        snapshots_df, marks={"deliveries": list(map(str, DAYS))}
    )
    rules_df = create_local_df(
        spark, LOOKUP_SCHEMAS["ownership_map"], [(0, "armed forces", "MILITARY")]
    )
    repairs.reclassify(
        warehouse, rules_df, create_local_df(spark, LOOKUP_SCHEMAS["type_map"])
    )
    group_columns = ("ownership_group", "ownership_group_2025")
    expected_df = snapshots_df.withColumns(
        {
            name: F.expr(f"if(facility_id = '1', 'MILITARY', {name})")
            for name in group_columns
        }
    )
    assert_same_rows(warehouse.hospital_roster.read().collect(), expected_df.collect())
    assert (
        measure_shuffle_bytes([df for df in written if "address" in df.columns][-1])
        < 64 * NUM_FACILITIES
    )


def test_hospital_diff_omits_derivable_hashes_but_compares_non_derivable_ones(
    spark, stored, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    snapshots_df = stored.hospital_roster.read().withColumn(
        "address", F.lit("1 MAIN STREET")
    )
    versions = []
    for df in (
        snapshots_df,
        snapshots_df.withColumn(
            "record_hash", F.expr("if(facility_id = '1', 'other', record_hash)")
        ),
    ):
        warehouse.hospital_roster.replace(
            df, marks={"deliveries": list(map(str, DAYS))}
        )
        versions.append(
            repair_queries._snapshot_main_tables(StoredStar(warehouse))[
                "hospital_scd3"
            ][0]
        )
    changed_df = repair_queries._diff_rows(*versions, ["facility_id"])
    full_df = StoredStar(warehouse).hospitals
    assert [row.facility_id for row in changed_df.collect()] == ["1"]
    optimized_df, baseline_df = (
        df.select(versions[1].columns).repartition("facility_id")
        for df in (versions[1], full_df)
    )
    assert (
        measure_shuffle_bytes(optimized_df)
        < measure_shuffle_bytes(baseline_df) - 50 * NUM_FACILITIES
    )


def test_large_upsert_does_not_shuffle_unmatched_rows(
    spark, tmp_path, monkeypatch, written
):
    monkeypatch.setattr(tables, "FEW_SWAPPED", 10)
    table = tables.Table(
        spark, tmp_path, "example", {"key": "bigint", "value": "string"}
    )
    table.append(
        spark.range(2000, numPartitions=1).selectExpr(
            "id AS key", "sha2(concat(id, ' 0'), 256) AS value"
        )
    )
    keys_df = spark.range(20).toDF("key")
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        table.swap(keys_df, keys_df.withColumn("value", F.lit("new")))
        assert measure_shuffle_bytes(written[-1]) < 10 * 2000
    assert_same_rows(
        table.read().collect(),
        ((n, "new" if n < 20 else generate_random_hex(n)) for n in range(2000)),
    )


def test_skew_safe_join_has_low_row_overhead_and_handles_hash_collisions(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, id DIV 2, NULL) AS a", "if(id % 2 = 1, id DIV 2, NULL) AS b"
    )
    summary_df = df.filter("a = 1").withColumn("total", F.lit(7))
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = skew_safe_join(df, summary_df, ["a", "b"])
        assert joined_df.collect() == [(1, None, 7)]
        hash64_df = df.withColumns(
            {"hash": F.xxhash64("a", "b"), "key": F.struct("a", "b")}
        )
        assert (
            measure_shuffle_bytes(joined_df)
            < measure_shuffle_bytes(hash64_df.repartition("hash", "key")) - 20_000
        )


def test_names_are_shuffled_only_for_contacts_shared_by_multiple_facilities(
    spark, written
):
    contacts_df = spark.range(2000).selectExpr(
        "string(id) AS facility_id",
        "sha2(string(greatest(id, 1)), 256) AS name",
        "name AS text",
        "concat('site:', greatest(id, 1)) AS block",
    )
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        edges_df = facilities._build_match_edges(
            contacts_df, contacts_df.withColumn("zip_code", F.lit("01234"))
        )
        assert edges_df.collect() == [("1", "0")]
        assert (
            measure_shuffle_bytes(
                next(df for df in written if "name" in df.columns), "name"
            )
            < 10 * 2000
        )


def test_text_shuffle_volume_does_not_grow_with_slices_per_block(spark):
    texts = [generate_random_hex(n // 2, 2) + "x" * (n % 2) for n in range(120)]
    df = create_local_df(
        spark, {"id": "int", "text": "string"}, list(enumerate(texts))
    ).withColumn("block", F.lit("one"))
    few_slices_df, many_slices_df = (
        find_similar_pairs(df, 0.7, slice_size) for slice_size in (31, 10)
    )
    expected = [(n, n + 1, jaccard(texts[n], texts[n + 1])) for n in range(0, 120, 2)]
    assert_same_rows(few_slices_df.collect(), expected)
    assert_same_rows(many_slices_df.collect(), expected)
    assert measure_shuffle_bytes(
        many_slices_df, "meeting"
    ) < 1.15 * measure_shuffle_bytes(few_slices_df, "meeting")


def test_single_snapshot_merge_avoids_window_and_matches_bulk_merge(
    spark, odd_dir, tmp_path, written
):
    clean_df = materialize(FeedStarSchema(spark, odd_dir).clean_hospitals)
    daily_warehouse = Warehouse(spark, tmp_path / "daily")
    bulk_warehouse = Warehouse(spark, tmp_path)
    days = get_snapshot_dates(clean_df)
    for day in days:
        with Load(daily_warehouse, [day]) as load:
            dimensions.merge_hospital_dim(load, clean_df)
    merge_plans = [
        df._jdf.queryExecution().analyzed().toString()
        for df in written
        if "delivered" in df.columns
    ]
    assert ["windowspecdefinition(facility_id" in plan for plan in merge_plans] == [
        False
    ] * len(days)
    with Load(bulk_warehouse, days) as load:
        dimensions.merge_hospital_dim(load, clean_df)
    assert_same_rows(
        daily_warehouse.hospital_roster.read().collect(),
        bulk_warehouse.hospital_roster.read().collect(),
    )


def test_rows_staged_for_daily_merge_omit_derivable_hashes(spark, register, written):
    dimension_df = hospital_scd3(spark, register.data_dir)
    assert written[0].select("record_hash").distinct().collect() == [(None,)]
    columns = ["facility_id", "record_hash", "overall_rating_2024"]
    assert_same_rows(
        dimension_df.select(columns).collect(),
        register.hospitals.select(columns).collect(),
    )


def test_drift_audit_shuffles_only_latest_values_and_omits_derivable_hashes(
    spark, register, written
):
    with session_settings(
        spark, {**NO_AUTO_BROADCAST_CONF, "spark.sql.files.maxRecordsPerFile": "100"}
    ):
        drift_df = hospital_dim_drift(spark, register.data_dir)
        assert 0 < measure_shuffle_bytes(drift_df, "max") < 1.5 * 640 * NUM_FACILITIES
    assert written[0].select("record_hash").distinct().collect() == [(None,)]


def test_multi_snapshot_merge_dictionary_encodes_common_values_for_shuffle(
    spark, register, tmp_path
):
    ownership_expr = F.expr("concat(sha2(facility_id, 512), sha2(facility_id, 384))")
    clean_df = register.clean_hospitals.withColumns(
        {"address": F.lit("1 MAIN STREET"), "hospital_ownership": ownership_expr}
    )
    dimension = Warehouse(spark, tmp_path).hospital_dim
    columns = ["facility_id", "snapshot_date", "hospital_ownership"]
    snapshots_df = dimensions.build_hospital_snapshots(
        dimension.read(),
        clean_df,
        dimensions.resolve_member_keys(dimension, clean_df)[0],
        DAYS,
    )
    assert measure_shuffle_bytes(snapshots_df) < 128 * NUM_FACILITIES * len(DAYS)
    assert_same_rows(
        snapshots_df.select(columns).collect(),
        clean_df.select(columns).distinct().collect(),
    )


def test_bloom_filter_with_three_keys_per_word_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1024)
    candidates_df = sieve.filter_candidate_matches(
        spark.range(103_000), spark.range(3000)
    )
    assert candidates_df.filter("id < 3000").count() == 3000
    assert candidates_df.filter("id >= 3000").count() < 2000
