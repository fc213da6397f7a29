"""SentencePiece encoding with reproducible subword sampling, and lossless decoding."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.batches import (
    SLICE_BYTES,
    apply_text_udf,
    slice_by_size,
    to_struct_array,
)
from caremart.llm.columns import with_struct_fields
from caremart.llm.piece_lattice import PieceVocabulary


def encode_sampled(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    alpha: float = 0.2,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``ids``, a sampled segmentation, and ``lossless``, whether the ids decode to the original text.

    A segmentation is sampled in proportion to its probability raised to ``alpha``: 0 samples uniformly, and a
    large value selects the most likely one. Sampling depends only on the text, the row's key and ``seed``, so
    task retries are deterministic, duplicate rows get the same ids, and each training epoch can use its own seed.
    Null keys are treated like any other key. Null and empty texts produce no ids. Existing ``ids`` and
    ``lossless`` columns are replaced.
    """

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = vocabulary.sample(texts, seeds.to_numpy(), alpha)
        return to_struct_array(
            ids=ids, lossless=pc.equal(vocabulary.decode(ids), texts.cast(pa.binary()))
        )

    row_seed = F.xxhash64(F.lit(seed).cast("long"), key_col)
    return with_struct_fields(
        docs,
        apply_text_udf(
            encode, "struct<ids: array<int>, lossless: boolean>", text_col, row_seed
        ),
    )


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a ``text`` column, replacing any existing column of that name.

    A null list decodes to an empty string. Null, special and unknown ids are skipped, and byte pieces that are
    not valid UTF-8 become U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(batch).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield vocabulary.decode(batch[row_slice])

    return df.withColumn(
        "text",
        F.make_valid_utf8(decode(F.col(ids_col).cast("array<int>")).cast("string")),
    )
