"""Bloom filter for pruning rows before a join or aggregation shuffles them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words in the broadcast bitmap, one per row. Each key sets two bits in one word, giving a
# false positive rate of about 0.2% for one million keys and 7% for ten million.
SIEVE_WORDS = 2**20


def with_candidate_flag(
    rows: DataFrame, key_hash: Column, hashes_df: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column indicating whether ``key_hash`` may be in the single-column ``hashes_df``.

    The rows are not shuffled, and the broadcast size is bounded regardless of the number of hashes. There are no
    false negatives, but false positives are possible, so flagged rows still need an exact check.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 6), SIEVE_WORDS)

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(value, 64).cast("int")
        )

    def key_mask(value: Column) -> Column:
        return bit_mask(value).bitwiseOR(bit_mask(F.shiftright(value, 58)))

    hash_col = F.col(hashes_df.columns[0])
    bitmap = hashes_df.groupBy(word_index(hash_col).alias("_word")).agg(
        F.bit_or(key_mask(hash_col)).alias("_bits")
    )
    probe = F.col("_sought")
    is_candidate = key_mask(probe).bitwiseAND(F.bitwise_not(F.zeroifnull("_bits"))) == 0
    joined = rows.withColumn("_sought", key_hash).join(
        F.broadcast(bitmap), word_index(probe) == F.col("_word"), "left"
    )
    return joined.withColumn(name, is_candidate).drop("_sought", "_word", "_bits")


def filter_candidate_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match ``keys`` on all its columns, plus some false positives. Column types must match."""
    return split_candidate_matches(rows, keys)[0]


def split_candidate_matches(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and definite non-matches. Rows with equal keys stay together."""
    key_hash = F.xxhash64(*keys.columns)
    flagged_df = with_candidate_flag(
        rows, key_hash, keys.select(key_hash.alias("hash")), "_hit"
    )
    return flagged_df.filter("_hit").drop("_hit"), flagged_df.filter("NOT _hit").drop(
        "_hit"
    )
