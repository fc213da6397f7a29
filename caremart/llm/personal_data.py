"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regexes match the standard formats. A character-level tagger scans each text in overlapping windows to detect
formats the regexes miss, such as "name [at] host [dot] org", IPv6 addresses or national phone numbers.
"""

from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.batches import apply_text_udf, to_struct_array, sanitize_text
from caremart.llm.char_tagger import CharTagger
from caremart.llm.columns import unique_column_name, with_struct_fields
from caremart.llm.personal_examples import generate_training_windows
from caremart.llm.personal_patterns import PII_RECOGNIZERS, Span, find_pattern_spans
from caremart.llm.sampling import limit_by_hash, sample_by_key

WINDOW_CHARS = 288
MARGIN_CHARS = 24

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class TaggerConfig:
    """Model size and training hyperparameters for the tagger.

    At most ``max_excerpts`` labelled excerpts of ``width`` characters are collected to the driver. They are
    augmented into ``windows`` examples, on which the tagger is trained for ``steps`` batches.
    """

    hidden: int = 16
    embedding: int = 8
    max_excerpts: int = 8000
    width: int = 72
    windows: int = 24_000
    steps: int = 900
    batch: int = 32
    rate: float = 0.02
    seed: int = 0


def train_tagger(
    labelled_df: DataFrame,
    config: TaggerConfig = TaggerConfig(),
    text_col: str = "text",
    spans_col: str = "spans",
) -> CharTagger:
    """Train the tagger on texts labelled with (kind, start, end) spans in ``spans_col``.

    Excerpts are taken around each span and at one pseudorandom offset per text. Null spans and unknown kinds are
    ignored. If the input is empty, the tagger is trained on synthetic examples only.
    """
    valid_spans = F.filter(
        spans_col,
        lambda span: span["kind"].isin(*PII_RECOGNIZERS)
        & (span["start"] < span["end"]),
    )
    cleaned_df = labelled_df.select(
        sanitize_text(text_col).alias("text"),
        F.coalesce(valid_spans, F.array()).alias("spans"),
    )
    random_offset = F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - config.width, F.lit(0)) + 1
    )
    span_offsets = F.transform(
        "spans",
        lambda span: F.greatest(
            span["start"].cast("long") - config.width // 4, F.lit(0)
        ),
    )
    offset = F.col("at")
    excerpt_spans = F.filter(
        "spans",
        lambda span: (span["end"] > offset) & (span["start"] < offset + config.width),
    )
    excerpts_df = cleaned_df.withColumn(
        "at", F.explode(F.array_append(span_offsets, random_offset))
    ).select(
        F.substring("text", offset.cast("int") + 1, config.width).alias("text"),
        F.transform(
            excerpt_spans,
            lambda span: F.struct(
                span["kind"], span["start"] - offset, span["end"] - offset
            ),
        ).alias("spans"),
    )
    sample = limit_by_hash(excerpts_df, config.max_excerpts).collect()
    symbols, tags = generate_training_windows(
        sample, config.windows, config.width, config.seed
    )
    tagger = CharTagger(
        len(PII_RECOGNIZERS) + 1, config.hidden, config.embedding, config.seed
    )
    tagger.fit(symbols, tags, config.steps, config.batch, config.rate, config.seed)
    return tagger


def bootstrap_tagger(
    docs_df: DataFrame,
    config: TaggerConfig = TaggerConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> CharTagger:
    """Train the tagger on an unlabelled corpus, using regex matches in a document sample as weak labels."""
    sample_df = sample_by_key(docs_df, key_col, config.max_excerpts).select(
        F.col(text_col).alias("text")
    )
    labels = apply_text_udf(
        lambda texts: pa.array(find_pattern_spans(texts), _SPANS_ARROW_TYPE),
        _SPANS_SCHEMA,
        "text",
    )
    return train_tagger(sample_df.withColumn("spans", labels), config)


def find_personal_data(
    docs_df: DataFrame, tagger: CharTagger, text_col: str = "text"
) -> DataFrame:
    """Add the columns ``base_spans`` (regex matches) and ``spans`` (regex matches plus tagger predictions).

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Spans are sorted by kind, then start.
    Null and empty texts have no spans. Existing columns with these names are overwritten. Each row is processed
    independently and without truncation.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        base_spans = find_pattern_spans(texts)
        spans = _with_tagged_spans(texts, base_spans, tagger)
        return to_struct_array(
            base_spans=pa.array(base_spans, _SPANS_ARROW_TYPE),
            spans=pa.array(spans, _SPANS_ARROW_TYPE),
        )

    return with_struct_fields(
        docs_df,
        apply_text_udf(
            detect_spans,
            f"struct<base_spans: {_SPANS_SCHEMA}, spans: {_SPANS_SCHEMA}>",
            text_col,
        ),
    )


def redact_personal_data(
    docs_df: DataFrame,
    tagger: CharTagger,
    text_col: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace each PII span in ``text_col`` with a placeholder such as "[EMAIL]", merging overlapping spans.

    If ``length`` names a column, it is recomputed for redacted rows. All other values, including null texts, are
    unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = _with_tagged_spans(texts, find_pattern_spans(texts), tagger)
        redacted_texts = [
            _redact_spans(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(spans_by_row)
        ]
        return pa.array(redacted_texts, pa.string())

    redacted_col = unique_column_name(docs_df, "redacted")
    updates: dict[str, Column] = {text_col: F.coalesce(redacted_col, text_col)}
    if length:
        updates[length] = F.coalesce(F.length(redacted_col), length)
    return (
        docs_df.withColumn(redacted_col, apply_text_udf(redact, "string", text_col))
        .withColumns(updates)
        .drop(redacted_col)
    )


def reconcile_spans(
    text: str, base_spans: list[Span], predicted_spans: list[Span]
) -> list[Span]:
    """Combine a text's regex matches with the tagger's per-window predictions.

    Overlapping predictions of the same kind are merged, since they are one span detected in several windows. A
    merged span must be plausible for its kind and must not start or end mid-word. Regex matches are always kept;
    remaining conflicts are resolved in favour of the longest span.
    """
    merged_spans: list[Span] = []
    for span in sorted(predicted_spans):
        if (
            merged_spans
            and merged_spans[-1].kind == span.kind
            and span.start <= merged_spans[-1].end
        ):
            merged_spans[-1] = merged_spans[-1]._replace(
                end=max(merged_spans[-1].end, span.end)
            )
        else:
            merged_spans.append(span)

    spans = list(base_spans)
    covered_mask = bytearray(len(text))
    for _, start, end in base_spans:
        covered_mask[start:end] = b"\1" * (end - start)
    for kind, start, end in sorted(
        merged_spans, key=lambda span: span.start - span.end
    ):
        on_word_boundaries = (
            not text[start - 1 : start].isalnum() and not text[end : end + 1].isalnum()
        )
        if (
            on_word_boundaries
            and 1 not in covered_mask[start:end]
            and PII_RECOGNIZERS[kind].plausible(text[start:end])
        ):
            covered_mask[start:end] = b"\1" * (end - start)
            spans.append(Span(kind, start, end))
    return sorted(
        spans, key=lambda span: (list(PII_RECOGNIZERS).index(span.kind), span.start)
    )


def _with_tagged_spans(
    texts: pa.Array, base_spans: list[list[Span]], tagger: CharTagger
) -> list[list[Span]]:
    kinds = list(PII_RECOGNIZERS)
    predicted_spans = defaultdict(list)
    for row, tag, start, end in tagger.tagged_runs(
        texts, WINDOW_CHARS, MARGIN_CHARS
    ).tolist():
        predicted_spans[row].append(Span(kinds[tag - 1], start, end))
    return [
        (
            reconcile_spans(texts[row].as_py(), spans, predicted_spans[row])
            if row in predicted_spans
            else spans
        )
        for row, spans in enumerate(base_spans)
    ]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
