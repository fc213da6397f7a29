"""The CSV grammar used to parse all files, regardless of size.

A record ends at LF or CRLF; a lone CR is a literal character. A quote opens a quoted field only as the field's
first character, and is literal anywhere else. Within a quoted field, a doubled quote is an escaped quote, and
commas and line breaks are literal. Empty lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear. An unclosed quoted field extends to the end of the text.
_FIELD = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into records, without line terminators."""
    return F.regexp_extract_all(_append_newline(text), F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first CSV record, or null if there is none."""
    return F.regexp_substr(_append_newline(text), F.lit(_RECORD))


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record has an unclosed quoted field, which consumes the trailing newline."""
    return F.coalesce(record.endswith("\n"), F.lit(False))


def fields_of(record: Column) -> Column:
    """Split a record into unquoted field values."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _append_newline(text: Column) -> Column:
    return F.concat(text, F.lit("\n"))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)
