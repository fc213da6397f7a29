"""Queries that run each operator on a directory of corpus tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Tokenizer
files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.boosted_trees import BoostedTreesModel
from caremart.llm.html_text import extract_main_text
from caremart.llm.language_model import score_documents, train_language_model
from caremart.llm.packing import PackingConfig, pack_sequences
from caremart.llm.personal_data import bootstrap_tagger, find_personal_data
from caremart.llm.personal_patterns import PII_RECOGNIZERS
from caremart.llm.piece_lattice import PieceVocabulary
from caremart.llm.quality_classifier import (
    MIN_SCORE,
    score_quality,
    train_quality_model,
)
from caremart.llm.quality_rules import evaluate_quality_rules
from caremart.llm.sampled_pieces import encode_sampled
from caremart.llm.sampling import assign_fold
from caremart.llm.simhash import find_near_duplicate_groups
from caremart.llm.token_pieces import TextEncoder, tokenize_into_pieces
from caremart.llm.toxicity import score_toxicity, train_toxicity_model
from caremart.llm.vector_search import find_nearest_neighbours
from caremart.sources.inputs import input_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(input_path(data_dir, table_name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. A fifth of the labels is held out for evaluation."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored_df.select(*_prediction_columns(_is_quality_holdout(), MIN_SCORE))


def quality_model(spark: SparkSession, data_dir: str) -> BoostedTreesModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~_is_quality_holdout()
    )
    return train_quality_model(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, return the top 20 other embeddings by inner product."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one sampled SentencePiece encoding per document and whether it decodes losslessly."""
    vocabulary = PieceVocabulary(_resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL))
    encoded_df = encode_sampled(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), "lossless"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus, plus a unigram baseline."""
    docs_df = read_table(spark, data_dir, "documents")
    is_holdout = assign_fold("doc_id", 5) == 1
    model = train_language_model(docs_df.filter(~is_holdout))
    return score_documents(docs_df, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and toxic passage count. A third of the labels is held out."""
    docs_df = read_table(spark, data_dir, "documents")
    is_holdout = assign_fold("doc_id", 3) == 1
    model = train_toxicity_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    n_passages = F.size("passages").cast("long").alias("n_passages")
    return score_toxicity(docs_df, model).select(
        *_prediction_columns(is_holdout, TOXICITY_THRESHOLD), n_passages
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's token ids with their CRC-32 checksum."""
    config = PackingConfig()
    encoder = TextEncoder(_resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER))
    pieces_df = tokenize_into_pieces(
        docs_df, encoder, config.capacity, END_OF_DOCUMENT_ID
    )
    return pack_sequences(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), config
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, a digest of those matches, and all spans as "kind:start:end"."""
    docs_df = read_table(spark, data_dir, "documents")

    def serialize_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(docs_df, bootstrap_tagger(docs_df)).select(
        "doc_id",
        *map(count_base_spans, PII_RECOGNIZERS),
        F.sha2(serialize_spans("base_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language/source outlier check."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = evaluate_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def _is_quality_holdout() -> Column:
    return assign_fold("doc_id", 5) == 0


def _prediction_columns(is_holdout: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
