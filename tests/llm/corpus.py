"""Builders for small test corpora. All texts, names and numbers are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
# Names of the output and intermediate columns that the operators create.
CONFLICTING_COLUMN_NAMES = (
    "id key place fingerprint score scope scopes whitening counts vector fields ids scan passages spans redacted "
    "item length offset label weight row"
).split()

_FRAGMENTS = [
    "a",
    "The",
    "é",
    "İ",
    "ß",
    "é",
    "😀",
    "▁",
    "7",
    "'s",
    ".",
    ",",
    "#",
    "|",
    "\0",
    "\xa0",
    "\x1c",
]
edge_case_texts = st.lists(
    st.lists(
        st.sampled_from([*_FRAGMENTS, *" \t\n\v\f\r", " ", " a ", "a b " * 5]),
        max_size=40,
    ).map("".join),
    min_size=1,
    max_size=6,
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return [word.encode().lower().decode() for word in split_words(text)]


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "etaoinshrdlu"
) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""

    def generate_word() -> str:
        word_rng = random.Random(int(1000 ** rng.random()))
        return "".join(word_rng.choices(alphabet, k=word_rng.randint(2, 8)))

    return " ".join(
        generate_word() + rng.choice([""] * 14 + [",", ".", ".\n"])
        for _ in range(n_words)
    ).replace("\n ", "\n")


def make_document_row(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    """Build a row for the ``documents`` table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def generate_edge_case_documents() -> list[tuple]:
    """Generate regular documents plus nulls in every column, empty and very long texts, and duplicate texts and rows."""
    rng = random.Random(0)
    regular_rows = [
        make_document_row(doc_id, generate_text(rng, rng.randint(30, 90)))
        for doc_id in range(70)
    ]
    texts = [
        None,
        "",
        " \n\t",
        "é",
        "x" * 20_000,
        generate_text(rng, 12_000),
        regular_rows[0][1],
        "mail jo@example.org 😀 ▁\r\n",
    ]
    edge_case_rows = [
        make_document_row(100 + index, text) for index, text in enumerate(texts)
    ]
    rows_with_nulls = [
        make_document_row(None, generate_text(rng, 40)),
        make_document_row(-5, generate_text(rng, 40), None, None),
        (None,) * 5,
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        *rows_with_nulls,
        regular_rows[1],
        make_document_row(2, generate_text(rng, 40)),
    ]


def make_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the named corpus table's schema."""
    schema = pa.schema(TABLES[table])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from rows, coalesced to two partitions."""
    return spark.createDataFrame(make_arrow_table(table, rows)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for every name the operators use, to test column name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty."""
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a corpus table as a list of row dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
