"""Suggest ownership groups for ownership descriptions that match no rule, mostly because of typos."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.functions.text import trigrams
from caremart.operators.edit_distance import edit_distance_join
from caremart.operators.grouping import get_max_row_per_key
from caremart.plans.queries import ownership_classification
from caremart.sources.scratch import materialize


def ownership_group_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a group for each ownership description in the register that is classified as ``OTHER``."""
    return suggest_groups(ownership_classification(spark, data_dir))


def suggest_groups(classified_df: DataFrame) -> DataFrame:
    """Suggest a group for each unmatched description, using rule-matched descriptions as labelled examples.

    A description within two edits of a known one gets the group of the closest match. Otherwise it falls
    back to character trigram voting, a weaker signal that gives a lower ``confidence``. A description that
    shares no trigram with any known one gets the most frequent group, with a confidence of 0.
    """
    descriptions_df = materialize(
        classified_df.filter("ownership_group IS NOT NULL").withColumn(
            "text", F.lower("hospital_ownership")
        )
    )
    unmatched_df = descriptions_df.filter("rules_matched = 0")
    known_df = (
        descriptions_df.filter("rules_matched > 0")
        .groupBy("text", F.col("ownership_group").alias("suggested_group"))
        .agg(F.sum("row_count").alias("support"))
    )
    texts_df = unmatched_df.select("text").distinct()
    default_group_df = known_df.groupBy("suggested_group").agg(
        F.sum("support").alias("support")
    )
    default_group_df = (
        default_group_df.orderBy(F.desc("support"), "suggested_group")
        .select("suggested_group")
        .limit(1)
    )
    candidates_df = _suggest_by_edit_distance(texts_df, known_df).unionByName(
        score_groups_by_trigrams(texts_df, known_df)
    )
    best_df = get_max_row_per_key(
        candidates_df, ["text"], ["is_typo", "confidence", "support"]
    )
    suggestions_df = unmatched_df.join(best_df, "text", "left").withColumn(
        "suggested_group", F.coalesce("suggested_group", default_group_df.scalar())
    )
    confidence = F.when(
        F.isnotnull("suggested_group"), F.zeroifnull("confidence")
    ).alias("confidence")
    return suggestions_df.select(
        "hospital_ownership", "row_count", "suggested_group", confidence
    )


def _suggest_by_edit_distance(texts_df: DataFrame, known_df: DataFrame) -> DataFrame:
    matches_df = edit_distance_join(
        texts_df.withColumn("block", F.lit(0)), known_df.withColumn("block", F.lit(0))
    )
    return matches_df.join(
        known_df.withColumnRenamed("text", "known_text"), "known_text"
    ).selectExpr(
        "text",
        "suggested_group",
        "true AS is_typo",
        "1 - edit_distance / greatest(length(text), length(known_text)) AS confidence",
        "support",
    )


def score_groups_by_trigrams(texts_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Compute a ``confidence`` for each ``text`` and ``suggested_group`` by trigram voting.

    Each trigram's vote is split by its relative frequency within each group to correct for class imbalance.
    The shares are squared so that distinctive trigrams outweigh those common to many groups. Votes are
    materialized before the join so Spark can broadcast them if small, or split skewed trigram partitions if not.
    """
    group_sizes_df = known_df.groupBy("suggested_group").agg(
        F.count("*").alias("support")
    )
    prevalence = F.col("count") / F.col("support")
    votes_df = (
        _explode_trigrams(known_df)
        .groupBy("gram", "suggested_group")
        .count()
        .join(group_sizes_df, "suggested_group")
        .withColumn(
            "vote",
            (prevalence / F.sum(prevalence).over(Window.partitionBy("gram"))) ** 2,
        )
    )
    return (
        _explode_trigrams(texts_df)
        .join(materialize(votes_df), "gram")
        .groupBy("text", "suggested_group", "support", F.lit(False).alias("is_typo"))
        .agg(F.round(F.sum(F.col("vote") / F.col("size")), 6).alias("confidence"))
    )


def _explode_trigrams(df: DataFrame) -> DataFrame:
    padded_text = F.concat(F.lit(" "), "text", F.lit(" "))
    trigrams_df = df.withColumn("grams", trigrams(padded_text))
    return trigrams_df.select(
        *df.columns, F.size("grams").alias("size"), F.explode("grams").alias("gram")
    )
