"""Test that packed shuffles preserve every row. All test data is synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from caremart.operators import shuffles
from caremart.sources.frames import create_local_df
from tests.comparing import assert_same_rows

SCHEMA = {
    "key": "int",
    "kind": "string",
    "owner": "string",
    "name": "string",
    "beds": "int",
}


@pytest.mark.parametrize("entries", [0, 2, shuffles.CODEBOOK_ENTRIES])
def test_preserves_nulls_duplicates_and_values_missing_from_dictionary(
    spark, monkeypatch, entries
):
    monkeypatch.setattr(shuffles, "CODEBOOK_ENTRIES", entries)
    texts = [None, "", "a", "é" * (shuffles.MAX_ENTRY_LENGTH + 1)]
    rows = list(product([None, 1, 1], texts, texts, [None, ""], [None, 0]))
    df = create_local_df(spark, SCHEMA, rows)
    dictionary_df = shuffles.build_encoding_dictionary(df.select("kind", "owner"))
    shuffled_df = shuffles.repartition_packed(
        df, "key", dictionary_df, [("name", "beds")], len(rows)
    )
    assert dictionary_df.count() == min(entries, 9) and shuffled_df.dtypes == df.dtypes
    assert_same_rows(shuffled_df.collect(), rows)


@pytest.mark.parametrize("count", [2000, 6000])
def test_partition_count_scales_with_rows_and_keys_stay_colocated(
    spark, monkeypatch, count
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 200)
    df = spark.range(count).selectExpr("id DIV 2 AS key", "'general' AS kind")
    shuffled_df = shuffles.repartition_packed(
        df, "key", shuffles.build_encoding_dictionary(df.select("kind")), [], count
    )
    key_partitions = set(
        shuffled_df.select("key", F.spark_partition_id().alias("task")).collect()
    )
    assert (
        len(key_partitions) == count // 2
        and len({row.task for row in key_partitions}) == count // 200
    )
