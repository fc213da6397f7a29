"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. All but the last
preserve their input columns. Every stage handles nulls, duplicate rows and empty input; see the underlying
operator for how each case is treated.
"""

from pyspark.sql import DataFrame, SparkSession

from caremart.llm.personal_data import bootstrap_tagger, redact_personal_data
from caremart.llm.quality_classifier import filter_by_quality_score
from caremart.llm.quality_rules import filter_by_quality_rules
from caremart.llm.queries import build_packing_plan, quality_model, read_table
from caremart.llm.simhash import drop_near_duplicates
from caremart.sources.scratch import materialized


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``. Null text counts as empty."""
    return filter_by_quality_score(docs, quality_model(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short or too repetitive, and outliers within their language and source."""
    return filter_by_quality_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars``. All rows and all other text are preserved."""
    return redact_personal_data(docs, bootstrap_tagger(docs), length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text becomes one end-of-document token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage)(spark, docs, sf_dir)
    return docs
