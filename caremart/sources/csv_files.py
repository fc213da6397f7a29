"""Parse CSV files as text, resolving columns from each file's own header.

Spark's CSV source binds all files to one schema by position, cannot distinguish a record with too many fields
from one with empty extra fields, and cannot reject one file while loading the rest. These feeds need all
three, so files are parsed with built-in string functions instead, which run in the JVM without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.operators.joins import skew_safe_join
from caremart.schemas import COUNTY_COLUMNS, HOSPITAL_COLUMNS
from caremart.sources.csv_grammar import (
    fields_of,
    first_record,
    has_unclosed_quote,
    split_records,
)
from caremart.sources.frames import collect_bounded
from caremart.sources.large_files import CHUNK_BYTES, split_into_chunks
from caremart.sources.scratch import materialize

# Field values treated as null, whether or not they are quoted.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
MAX_HEADER_MAPPINGS = 10_000
FILE_COLUMNS = ("file_name", "dataset", "snapshot_date", "received_at")
# The number of file validation checks in _parse_content.
_MAX_REPORTED_ERRORS = 5


@dataclass(frozen=True)
class CsvFormat:
    """A dataset's CSV format. A record with too many fields fails the file if ``strict``, and is skipped otherwise."""

    dataset: str
    columns: tuple[str, ...]
    encoding: str
    strict: bool


HOSPITAL_CSV = CsvFormat("hospital", HOSPITAL_COLUMNS, "UTF-8", strict=True)
COUNTY_CSV = CsvFormat("county", COUNTY_COLUMNS, "ISO-8859-1", strict=False)


class HeaderMap:
    """Active header-to-column mappings. On conflict, the mapping with the highest id takes precedence."""

    def __init__(self, mappings_df: DataFrame):
        active_rows = collect_bounded(
            mappings_df.filter("is_active"), MAX_HEADER_MAPPINGS, "header map"
        )
        self._rows = sorted(active_rows, key=lambda row: row.id)

    def sources(self, csv_format: CsvFormat) -> dict[str, str]:
        """Return the source header for each mapped target column."""
        return {
            row.target_column: row.source_column
            for row in self._rows
            if row.target_table == csv_format.dataset
            and row.target_column in csv_format.columns
        }

    def targets(self, csv_format: CsvFormat) -> dict[str, str]:
        """Return the target column for each mapped source header."""
        return {
            row.source_column: row.target_column
            for row in self._rows
            if row.target_table == csv_format.dataset
        }


def parse_files(
    files_df: DataFrame,
    csv_format: CsvFormat,
    header_map: HeaderMap,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Parse and validate feed files, producing the input for ``extract_records`` and ``file_outcomes``.

    A large file is parsed in parallel chunks and fails as a whole if any chunk fails. Its rows and
    outcome do not depend on the chunk boundaries.
    """
    parsed = _parse_content(files_df.filter("NOT is_large"), csv_format, header_map)
    large_files_df = files_df.filter("is_large").drop("content")
    if not large_files_df.isEmpty():
        chunks_df = materialize(
            _parse_content(
                split_into_chunks(large_files_df, chunk_bytes), csv_format, header_map
            )
        )
        merged_errors = F.array(
            *(F.max(F.col("problems")[i]) for i in range(_MAX_REPORTED_ERRORS))
        ).alias("problems")
        file_errors_df = chunks_df.groupBy(*FILE_COLUMNS).agg(merged_errors)
        parsed = parsed.unionByName(
            skew_safe_join(
                chunks_df.drop("problems"), materialize(file_errors_df), FILE_COLUMNS
            )
        )
    return parsed.withColumn("error", F.get(F.array_compact("problems"), 0)).drop(
        "problems"
    )


def extract_records(parsed: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return one row per record from the valid files. Short records are padded with nulls."""
    records_df = parsed.select(
        *FILE_COLUMNS, F.inline(F.when(F.isnull("error"), F.col("records")))
    )
    null_tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    value_exprs = (
        f"if(`{name}` IN ({null_tokens_sql}), NULL, `{name}`) AS `{name}`"
        for name in csv_format.columns
    )
    return records_df.selectExpr(*FILE_COLUMNS, *value_exprs)


def file_outcomes(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its ``error``, if any, and its ``record_count`` (0 for failed files)."""
    loaded_count = F.when(F.isnull("error"), F.col("record_count")).otherwise(0)
    return parsed.groupBy(*FILE_COLUMNS, "error").agg(
        F.sum(loaded_count).alias("record_count")
    )


def compare_headers(
    files_df: DataFrame, csv_format: CsvFormat, header_map: HeaderMap
) -> DataFrame:
    """Return a status per file and header: ``mapped``, ``missing`` from the file, or ``ignored`` by the map."""
    header_to_column = header_map.targets(csv_format)
    mapped_headers = _string_array(list(header_to_column))
    headers_df = (
        files_df.select(
            "file_name", first_record(_decode_content(csv_format)).alias("_record")
        )
        .select(
            "file_name",
            F.coalesce(fields_of(F.col("_record")), _string_array([])).alias("_names"),
        )
        .withColumn("header", F.explode(F.array_union("_names", mapped_headers)))
    )
    position = F.nullifzero(F.array_position("_names", F.col("header")).cast("int"))
    target = F.try_element_at(
        F.map_from_arrays(
            mapped_headers, _string_array(list(header_to_column.values()))
        ),
        "header",
    )
    status = (
        F.when(position.isNull(), "missing")
        .when(target.isNull(), "ignored")
        .otherwise("mapped")
    )
    return headers_df.select(
        "file_name",
        "header",
        status.alias("status"),
        position.alias("field_position"),
        target.alias("target_column"),
    )


def _parse_content(
    files_df: DataFrame, csv_format: CsvFormat, header_map: HeaderMap
) -> DataFrame:
    """Parse and validate file content. Each step is a separate projection, so it runs per file, not per record."""
    column_to_header = header_map.sources(csv_format)
    expected_headers = _string_array(
        [column_to_header.get(name) for name in csv_format.columns]
    )
    rows, header = F.col("rows"), F.get("rows", 0)

    missing_headers = F.array_except(F.array_compact(expected_headers), header)
    has_extra_fields = F.array_max(F.transform(rows, F.size)) > F.size(header)
    has_invalid_encoding = F.lit(csv_format.encoding == "UTF-8") & ~F.is_valid_utf8(
        F.col("content").cast("string")
    )
    errors = F.array(
        F.when(
            has_unclosed_quote(F.try_element_at("lines", F.lit(-1))),
            "a quoted field is never closed",
        ),
        F.when(has_invalid_encoding, f"not valid {csv_format.encoding}"),
        F.when(F.size(rows) == 0, "the file is empty"),
        F.when(
            F.size(missing_headers) > 0,
            F.concat(F.lit("missing columns: "), F.array_join(missing_headers, ", ")),
        ),
        F.when(
            F.lit(csv_format.strict) & has_extra_fields,
            "a record has more fields than the header",
        ),
    )

    def to_record_struct(fields: Column) -> Column:
        columns = (
            F.get(fields, F.get("indexes", i)).alias(name)
            for i, name in enumerate(csv_format.columns)
        )
        return F.struct(*columns)

    indexes = F.transform(
        expected_headers, lambda name: F.array_position(header, name).cast("int") - 1
    )
    valid_rows = F.filter(
        rows,
        lambda fields, row_index: (row_index > 0) & (F.size(fields) <= F.size(header)),
    )
    return (
        files_df.withColumn("lines", split_records(_decode_content(csv_format)))
        .withColumn("rows", F.transform("lines", fields_of))
        .withColumn("indexes", indexes)
        .select(
            *FILE_COLUMNS,
            errors.alias("problems"),
            F.transform(valid_rows, to_record_struct).alias("records"),
        )
        .withColumn("record_count", F.size("records"))
    )


def _decode_content(csv_format: CsvFormat) -> Column:
    """Decode the file content, stripping the byte-order mark from UTF-8 files."""
    if csv_format.encoding == "UTF-8":
        return F.regexp_replace(
            F.make_valid_utf8(F.col("content").cast("string")), r"^\x{FEFF}", ""
        )
    return F.decode("content", csv_format.encoding)


def _string_array(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")
