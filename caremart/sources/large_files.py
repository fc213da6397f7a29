"""Split CSV files that are too large for a single task into self-contained CSV chunks.

Spark's text source splits the files and reads them by line. A newline terminates a record only outside a quoted
field, which depends on all preceding lines. Each line's ending quote state is therefore computed for both possible
starting states: outside and inside a quoted field. Window functions compose these state transitions, first across
the lines of each split and then across the splits of each file.
"""

import re

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caremart.operators.joins import skew_safe_join
from caremart.sources.csv_grammar import first_record, has_unclosed_quote
from caremart.sources.scratch import materialize

CHUNK_BYTES = 8 * 1024 * 1024

# This encoding maps bytes to characters one-to-one, regardless of the file's actual encoding.
_RAW_ENCODING = "ISO-8859-1"
_BYTE_ORDER_MARK = "\xef\xbb\xbf"
_SPLIT_KEY = ["path", "split"]


def split_into_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each file (``path``, ``length``) into rows whose ``content`` is the header plus a chunk of records."""
    lines = materialize(_read_lines(files))
    base_offset = F.col("base")
    record_start = F.coalesce(
        base_offset + _select_by_quote_state("earlier_end"), "earlier_end", F.lit(0)
    )
    record_lines = (
        lines.join(materialize(_summarize_splits(lines)), _SPLIT_KEY).withColumns(
            {"start": base_offset + F.col("start"), "record": record_start}
        )
        # The first line of an unterminated quoted field is enough to make the file fail parsing.
        .filter("record < last_end OR record = start")
    )
    text = F.concat_ws(
        "\n", F.sort_array(F.collect_list(F.struct("start", "line")))["line"], F.lit("")
    )
    headers = (
        record_lines.filter("record = header_start")
        .groupBy("path")
        .agg(text.alias("header"))
    )
    bodies = record_lines.filter("record > header_start").groupBy(
        "path", F.floor(F.col("record") / chunk_bytes)
    )

    # The text source strips the byte-order mark, so detect it by comparing bytes read with the file length.
    bytes_read = lines.groupBy("path").agg(
        F.sum(F.col("end") - F.col("start")).alias("read")
    )
    bom = F.when(F.col("read") < F.col("length"), _BYTE_ORDER_MARK)
    file_headers = materialize(
        files.join(headers, "path", "left").join(bytes_read, "path", "left")
    )
    chunks = skew_safe_join(bodies.agg(text.alias("body")), file_headers, ["path"])
    content = F.encode(F.concat_ws("", bom, "header", "body"), _RAW_ENCODING).alias(
        "content"
    )
    return file_headers.unionByName(chunks, allowMissingColumns=True).select(
        *files.columns, content
    )


def _read_lines(files: DataFrame) -> DataFrame:
    """Read each ``line`` with its split-relative ``start`` and ``end``, tracking quotes for both starting states."""
    folder = F.regexp_replace("path", "/[^/]*$", "")
    folders, min_size, max_size = files.agg(
        F.collect_set(folder), F.min("length"), F.max("length")
    ).first()
    text = files.sparkSession.read.text(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name) for name in folders], lineSep="\n"
    )
    lines = text.filter(
        F.col("_metadata.file_size").between(min_size, max_size)
    ).select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "path"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("number"),
        F.decode(F.col("value").cast("binary"), _RAW_ENCODING).alias("line"),
    )
    line = F.col("line")
    line_bytes = F.length("line") + 1
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("number")
    lines = lines.join(files, "path", "left_semi").withColumns(
        {
            "end": F.sum(line_bytes).over(split_window),
            "if_outside": line.contains('"') & has_unclosed_quote(first_record(line)),
            "if_inside": ~line.contains('"')
            | has_unclosed_quote(first_record(F.concat(F.lit('"'), line))),
        }
    )
    preceding = split_window.rowsBetween(Window.unboundedPreceding, -1)
    ends = {
        f"earlier_end_{state}": _last_record_end(state).over(preceding)
        for state in ("if_outside", "if_inside")
    }
    return _accumulate_quote_state(lines, split_window).withColumns(
        {"start": F.col("end") - line_bytes, **ends}
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return each split's ``base`` offset, starting quote state (``starts_inside``) and file-level record offsets."""
    summaries = lines.groupBy(*_SPLIT_KEY).agg(
        F.max("end").alias("size"),
        F.min(F.when(~F.col("line").isin("", "\r"), F.col("start"))).alias(
            "first_text"
        ),
        *(F.max_by(state, "end").alias(state) for state in ("if_outside", "if_inside")),
        *(
            _last_record_end(state).alias(f"end_{state}")
            for state in ("if_outside", "if_inside")
        ),
    )
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("split")
    base_offset = F.col("base")
    splits = (
        _accumulate_quote_state(summaries, ordered_window)
        .withColumn("base", F.sum("size").over(ordered_window) - F.col("size"))
        .withColumn("starts_inside", F.lag("if_outside", 1, False).over(ordered_window))
    )
    record_end = F.max(base_offset + _select_by_quote_state("end"))
    return splits.select(
        *_SPLIT_KEY,
        "base",
        "starts_inside",
        record_end.over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ).alias("earlier_end"),
        record_end.over(file_window).alias("last_end"),
        F.min(base_offset + F.col("first_text"))
        .over(file_window)
        .alias("header_start"),
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the per-row ``if_outside`` and ``if_inside`` transitions cumulatively over ``window``.

    A transition preserves the quote state, toggles it, or resets it to a constant. The cumulative state is the
    value of the last reset (or the starting state if there is none), inverted once for each subsequent toggle.
    """
    outside = F.col("if_outside")
    inside = F.col("if_inside")
    parity = F.col("_odd")
    return (
        transitions.withColumn(
            "_odd", F.count_if(outside & ~inside).over(window) % 2 == 1
        )
        .withColumn(
            "_settled",
            F.last(F.when(outside == inside, outside != parity), ignorenulls=True).over(
                window
            ),
        )
        .withColumn("if_outside", F.coalesce("_settled", F.lit(False)) != parity)
        .withColumn("if_inside", F.coalesce("_settled", F.lit(True)) != parity)
        .drop("_odd", "_settled")
    )


def _select_by_quote_state(prefix: str) -> Column:
    """Select the column variant that matches the split's actual starting quote state."""
    return F.expr(f"if(starts_inside, {prefix}_if_inside, {prefix}_if_outside)")


def _last_record_end(state_column: str) -> Column:
    """Return an aggregate expression for the end offset of the last line that terminates a record."""
    return F.max(F.when(~F.col(state_column), F.col("end")))
