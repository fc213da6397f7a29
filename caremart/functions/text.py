"""Validation and conversion expressions for raw string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor patterns with \z because $ also matches before a trailing newline.
_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Matches before each code point (never inside a surrogate pair) and captures the next three code points.
_TRIGRAM_PATTERN = r"(?s)(?![\uDC00-\uDFFF])(?=(...))"

ZIP_MISSING = "zip code is null"
ZIP_WRONG_LENGTH = "zip code must be exactly 5 characters"
ZIP_NOT_DIGITS = "zip code must contain only digits"
ZIP_REASONS = (ZIP_MISSING, ZIP_WRONG_LENGTH, ZIP_NOT_DIGITS)


def is_numeric(text: Column) -> Column:
    """Check whether the whole string is a plain decimal; reject ``.5``, ``5.``, ``1e3`` and padded values."""
    return text.rlike(_NUMBER_PATTERN)


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or only spaces. Return null for null input."""
    return F.trim(text) == ""


def as_double(text: Column) -> Column:
    """Parse a plain decimal string as a double. Return null for any other input."""
    return F.when(is_numeric(text), text.try_cast("double"))


def as_count(text: Column, max_digits: int | None = None) -> Column:
    """Parse an all-digit string as an int. Return null on invalid input or overflow."""
    return F.when(
        text.rlike(rf"^[0-9]{{1,{max_digits or ''}}}\z"), text.try_cast("int")
    )


def trigrams(text: Column) -> Column:
    """Return the distinct trigrams (substrings of three code points)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_TRIGRAM_PATTERN), 1))


def zip_problem(zip_code: Column) -> Column:
    """Return the first validation error for a ZIP code, or null if it is exactly five digits."""
    return (
        F.when(zip_code.isNull(), ZIP_MISSING)
        .when(F.length(F.trim(zip_code)) != 5, ZIP_WRONG_LENGTH)
        .when(~zip_code.rlike(r"^[0-9]{5}\z"), ZIP_NOT_DIGITS)
    )


def normalize_zip(zip_code: Column) -> Column:
    """Truncate an all-digit ZIP+4 to its first five digits, leaving other values unchanged."""
    return F.when(
        zip_code.rlike(r"^[0-9]{5,}\z"), F.substring(zip_code, 1, 5)
    ).otherwise(zip_code)


def record_hash(*cols: Column | str, null_marker: str | None = None) -> Column:
    """Return the SHA-256 hash of the columns joined with ``|``, for change detection.

    Nulls are skipped, so ``(null, 1)`` and ``(1, null)`` collide. Pass ``null_marker`` to distinguish
    them; doing so changes the hash of every row that contains a null.
    """
    if null_marker is not None:
        cols = tuple(
            F.nvl2(col, F.concat_ws("", col), F.lit(null_marker)) for col in cols
        )
    return F.sha2(F.concat_ws("|", *cols), 256)
