"""Members of the two insert-only dimensions. Cardinality is bounded by the labels in the rule tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reserved member for a missing ownership group, so every state fact row has a dimension key.
UNKNOWN_OWNERSHIP = "UNKNOWN"
UNKNOWN_OWNERSHIP_KEY = -1


def get_distinct_hospital_types(clean_df: DataFrame) -> DataFrame:
    """Return each normalized hospital type in the clean rows with its earliest snapshot date."""
    with_type_df = clean_df.filter("hospital_type_normalized IS NOT NULL")
    return with_type_df.groupBy(
        F.col("hospital_type_normalized").alias("hospital_type")
    ).agg(F.min("snapshot_date").alias("first_snapshot_date"))


def get_distinct_ownership_groups(
    clean_df: DataFrame, ownership_map: DataFrame
) -> DataFrame:
    """Return each ownership group in the clean rows with its earliest snapshot date.

    ``origin`` is ``exact`` if any raw value equals the text of one of the group's rules, ignoring
    case, and ``scrubbed`` if the group was only assigned by substring matching during cleaning.
    """
    raw_values_df = clean_df.groupBy(
        F.lower("hospital_ownership").alias("wording"), "ownership_group"
    ).agg(F.min("snapshot_date").alias("snapshot_date"))
    rules_df = ownership_map.selectExpr(
        "lower(match_text) AS wording", "ownership_group AS exact_group"
    )
    matches_df = raw_values_df.join(rules_df, "wording", "left").selectExpr(
        "snapshot_date",
        "stack(2, exact_group, true, ownership_group, false) AS (ownership_group, exact)",
    )
    return (
        matches_df.filter(F.col("ownership_group") != UNKNOWN_OWNERSHIP)
        .groupBy("ownership_group")
        .agg(
            F.when(F.bool_or("exact"), "exact").otherwise("scrubbed").alias("origin"),
            F.min("snapshot_date").alias("first_snapshot_date"),
        )
    )


def merge_ownership_groups(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge existing, incoming and reserved members. New members have no surrogate key yet.

    Existing members keep their key and date; only ``origin`` can change, from ``scrubbed`` to ``exact``.
    """
    reserved_df = existing_df.sparkSession.sql(
        f"SELECT {UNKNOWN_OWNERSHIP_KEY} AS hospital_ownership_dim_id,"
        f" '{UNKNOWN_OWNERSHIP}' AS ownership_group, 'reserved' AS origin"
    )
    existing_date = F.when(
        F.col("hospital_ownership_dim_id").isNotNull(), F.col("first_snapshot_date")
    )
    return (
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .unionByName(reserved_df, allowMissingColumns=True)
        .groupBy("ownership_group")
        .agg(
            F.max("hospital_ownership_dim_id").alias("hospital_ownership_dim_id"),
            F.min("origin").alias("origin"),
            F.coalesce(F.min(existing_date), F.min("first_snapshot_date")).alias(
                "first_snapshot_date"
            ),
        )
    )
