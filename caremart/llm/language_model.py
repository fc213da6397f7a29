"""Document scoring with a GRU language model trained on the full corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. The network reads and predicts
*symbols*: one for the end token, one for each of the most frequent words, and hash buckets for all other words,
keyed on their first two characters. Within a bucket, probability is proportional to the smoothed word count:

    P(word | history) = P(class | history) P(symbol | class, history) (count + 1/2) / smoothed_count(symbol).

Each bucket reserves a pseudocount of 1/2 for an unknown word. The word count table grows with the corpus.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm import gru
from caremart.llm.adam import Adam, Weights
from caremart.llm.batches import (
    to_binary_array,
    raise_malloc_threshold,
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
    to_struct_array,
    text_slices,
    get_utf8_buffers,
    sanitize_text,
)
from caremart.llm.words import TokenizedTexts, lookup_word_indices
from caremart.sources.scratch import materialize, scratch_scope

SMOOTHING = 0.5
# Limits on the number and byte length of frequent words whose counts are shipped to tasks; all others are joined.
MAX_LOCAL_WORDS = 250_000
_LOCAL_WORD_BYTES = 64
_END_WORD = ""
_SLICE_BYTES = 4 * 2**20
# Score many documents at once to keep the network's batches full.
_SCORING_SLICE_BYTES = 32 * 2**20
_MIN_STEPS = 200
_BATCH_SIZE_RANGE = (4, 256)


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    There are ``classes`` times ``members`` symbols, of which ``buckets`` are hash buckets for rarer words. The
    corpus is partitioned into one part per learning rate. For each part in turn, every shard of about
    ``shard_tokens`` tokens trains a model replica, with gradients truncated after ``window`` tokens, and the
    replicas are averaged. Each token is therefore used once.
    """

    classes: int = 32
    members: int = 32
    buckets: int = 384
    embedding: int = 16
    hidden: int = 24
    window: int = 16
    rates: tuple[float, ...] = (0.02, 0.01, 0.005, 0.002)
    shard_tokens: int = 1_000_000
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words and their counts, in descending order, with the word-to-symbol mapping."""

    words: pa.Array
    counts: np.ndarray
    buckets: int
    symbols: int

    def read(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the tokenized texts, each distinct word's count (0 if out of vocabulary), and the symbol stream."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        ranks = lookup_word_indices(words.vocabulary, self.words)
        prefixes = pc.utf8_slice_codeunits(words.vocabulary, 0, 2).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(prefix.encode()) for prefix in prefixes.dictionary.to_pylist()],
            np.int64,
        )
        symbols = 1 + np.where(
            ranks < self.named,
            self.buckets + ranks,
            hashes[prefixes.indices] % self.buckets,
        )
        stream = np.insert(
            symbols.astype(np.uint16)[words.codes],
            np.cumsum(words.counts),
            gru.END_SYMBOL,
        )
        return words, np.append(self.counts, 0)[ranks], stream

    @property
    def named(self) -> int:
        """The number of words with a dedicated symbol."""
        return min(len(self.words), self.symbols - self.buckets - 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds every ``word`` in the corpus with its ``count``."""

    counts: DataFrame
    vocabulary: Vocabulary
    masses: np.ndarray
    weights: Weights
    n_documents: int
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    local_words: int = MAX_LOCAL_WORDS,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Count words and train on every token. Null text yields only an end token; duplicate rows count each time."""
    partial_counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_end = F.col("word") == _END_WORD
    n_tokens, n_distinct, n_documents = (
        value or 0
        for value in counts.agg(
            F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
        ).first()
    )

    # Words below this frequency are not hot join keys, so filter them out before the sort.
    is_frequent = (F.col("count") * 100 * local_words >= n_tokens) & (
        F.octet_length("word") <= _LOCAL_WORD_BYTES
    )
    top_words = (
        counts.filter(is_frequent & ~is_end)
        .orderBy(F.desc("count"), "word")
        .limit(local_words)
        .toArrow()
    )
    n_symbols = config.classes * config.members
    vocabulary = Vocabulary(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        config.buckets,
        n_symbols,
    )
    symbol_counts = _smoothed_symbol_counts(
        counts.filter(~is_end), vocabulary, n_documents
    )

    counts_by_class = symbol_counts.reshape(config.classes, config.members)
    weights = gru.init_weights(
        counts_by_class, config.embedding, config.hidden, config.seed
    )
    n_shards = max(1, math.ceil(n_tokens / len(config.rates) / config.shard_tokens))
    with scratch_scope():
        streams = materialize(
            _build_symbol_streams(
                docs, vocabulary, len(config.rates), n_shards, key_col, text_col
            ),
            "part",
        )
        for part, learning_rate in enumerate(config.rates):
            weights = _train_and_average(
                weights,
                streams.filter(F.col("part") == part),
                config.window,
                learning_rate,
            )
    return LanguageModel(
        counts, vocabulary, symbol_counts, weights, n_documents, n_tokens, n_distinct
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's key, ``n_tokens``, ``n_known`` (tokens seen in training), and two log10 probabilities.

    ``score`` is the model's log-probability of the whole text. ``base_score`` is a unigram baseline using the
    same counts. Null and empty texts both score as a single end token. Each duplicate row gets its own result.
    """
    vocabulary = model.vocabulary
    symbol_counts = model.masses
    weights = model.weights
    return_type = "struct<n_tokens: bigint, n_known: bigint, log_counts: double, rest: double, rare: array<string>>"
    local_scores = apply_text_udf(
        lambda texts: _compute_local_scores(texts, vocabulary, symbol_counts, weights),
        return_type,
        text_col,
        slice_bytes=_SCORING_SLICE_BYTES,
    )
    scores = docs.select(F.col(key_col).alias("key"), local_scores.alias("local"))
    scores = materialize(
        scores.select("key", "local.*", F.monotonically_increasing_id().alias("row"))
    )

    # Local scoring treats rare words as unknown; join their counts to correct the score.
    rare_words_by_row = (
        scores.select("row", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
    )
    corrections = rare_words_by_row.agg(
        F.count("*").alias("n_found"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
    )
    scores = scores.join(corrections, "row", "left").fillna(0, ["n_found", "gain"])
    log_counts = (
        F.col("log_counts") + F.col("gain") + math.log10(model.n_documents + SMOOTHING)
    )
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return scores.select(
        F.col("key").alias(key_col),
        "n_tokens",
        (F.col("n_known") + F.col("n_found") + int(model.n_documents > 0)).alias(
            "n_known"
        ),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("rest")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        words = [pa.array([_END_WORD], texts.type)]
        counts = [[len(texts)]]
        for chunk in text_slices(texts, _SLICE_BYTES):
            tokenized = TokenizedTexts(pc.ascii_lower(texts[chunk]))
            words.append(tokenized.vocabulary)
            counts.append(np.bincount(tokenized.codes))
        merged = pa.concat_arrays(words).dictionary_encode()
        totals = np.bincount(merged.indices, np.concatenate(counts)).astype(np.int64)
        yield pa.record_batch({"word": merged.dictionary, "count": totals})


def _smoothed_symbol_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, n_documents: int
) -> np.ndarray:
    """Return the smoothed count of every symbol."""
    symbol_counts = np.full(vocabulary.symbols, SMOOTHING)
    symbol_counts[gru.END_SYMBOL] += n_documents
    symbol_counts[1 + vocabulary.buckets :][: vocabulary.named] += vocabulary.counts[
        : vocabulary.named
    ]
    bucket = F.crc32(F.substring("word", 1, 2)) % vocabulary.buckets
    for index, bucket_total in (
        word_counts.groupBy(bucket).agg(F.sum(F.col("count") + SMOOTHING)).collect()
    ):
        symbol_counts[1 + index] += bucket_total
    for word, count in zip(
        vocabulary.words[: vocabulary.named].to_pylist(),
        vocabulary.counts,
        strict=False,
    ):
        symbol_counts[1 + zlib.crc32(word[:2].encode()) % vocabulary.buckets] -= (
            count + SMOOTHING
        )
    return symbol_counts


def _build_symbol_streams(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_parts: int,
    n_shards: int,
    key_col: str,
    text_col: str,
) -> DataFrame:
    def encode_texts(texts: pa.Array) -> pa.Array:
        words, _, stream = vocabulary.read(texts)
        return to_binary_array(stream, sizes_to_offsets(words.counts + 1))

    symbols = apply_text_udf(encode_texts, "binary", text_col, slice_bytes=_SLICE_BYTES)
    streams = docs.select(
        F.xxhash64(key_col, text_col).alias("lot"), symbols.alias("symbols")
    )
    return streams.withColumns(
        {"shard": F.pmod(F.xxhash64("lot"), n_shards), "part": F.pmod("lot", n_parts)}
    )


def _train_and_average(
    weights: Weights, streams: DataFrame, window: int, learning_rate: float
) -> Weights:
    """Train one model replica per shard and average their parameters, weighted by token count."""

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raise_malloc_threshold()
        optimizer = Adam({name: values.copy() for name, values in weights.items()})
        n_tokens = 0
        for batch in batches:
            symbols = get_utf8_buffers(batch.sort_by("lot")["symbols"])[0].view(
                np.uint16
            )
            batch_size = int(
                np.clip(len(symbols) // (window * _MIN_STEPS), *_BATCH_SIZE_RANGE)
            )
            gru.train_on_stream(optimizer, symbols, batch_size, window, learning_rate)
            n_tokens += len(symbols)
        flat_weights = np.concatenate(
            [values.ravel() for values in optimizer.weights.values()]
        )
        yield pa.record_batch({"tokens": [n_tokens], "weights": [flat_weights]})

    replicas = streams.groupBy("shard").applyInArrow(
        train_replica, "tokens bigint, weights array<float>"
    )
    by_position = replicas.select(
        "tokens", F.posexplode("weights").alias("place", "weight")
    ).groupBy("place")
    means = by_position.agg(
        (
            F.sum(F.col("weight").cast("double") * F.col("tokens")) / F.sum("tokens")
        ).alias("mean")
    )
    flat_weights = (
        means.toArrow().sort_by("place")["mean"].to_numpy().astype(np.float32)
    )
    if not len(flat_weights):
        return weights
    parts = np.split(
        flat_weights, np.cumsum([values.size for values in weights.values()])[:-1]
    )
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(weights.items(), parts, strict=True)
    }


def _compute_local_scores(
    texts: pa.Array, vocabulary: Vocabulary, symbol_counts: np.ndarray, weights: Weights
) -> pa.Array:
    """Compute the score terms that need no join. ``rest`` is the model's score excluding the word count terms."""
    streams, summaries = [], []
    for chunk in text_slices(texts, _SLICE_BYTES):
        words, counts, stream = vocabulary.read(texts[chunk])
        is_rare = (counts == 0)[words.codes]
        n_rare = words.count(is_rare)
        streams.append(stream)
        summaries.append(
            to_struct_array(
                n_tokens=words.counts + 1,
                n_known=words.counts - n_rare,
                log_counts=words.total(np.log10(counts + SMOOTHING)[words.codes]),
                rest=-np.add.reduceat(
                    np.log10(symbol_counts)[stream],
                    sizes_to_offsets(words.counts + 1)[:-1],
                ),
                rare=to_list_array(words.flat.filter(is_rare), n_rare),
            )
        )
    summary = pa.concat_arrays(summaries)
    fields = {field.name: summary.field(field.name) for field in summary.type}
    log_likelihoods = gru.compute_log_likelihoods(
        weights, np.concatenate(streams), fields["n_tokens"].to_numpy()
    )
    return to_struct_array(
        **{**fields, "rest": fields["rest"].to_numpy() + log_likelihoods / math.log(10)}
    )
