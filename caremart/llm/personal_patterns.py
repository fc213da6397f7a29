"""PII recognizers: a regex for the standard format of each kind of PII, plus validators for candidate spans."""

import ipaddress
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

_OBFUSCATED_AT_PATTERN = re.compile(r" ?[\[({<] ?at ?[\])}>] ?| at | @ ", re.IGNORECASE)
_OBFUSCATED_DOT_PATTERN = re.compile(
    r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot ", re.IGNORECASE
)


class Span(NamedTuple):
    """A PII span from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class PiiRecognizer:
    """The regex and validators for one kind of PII.

    ``pattern`` matches the standard format, ``valid`` rejects false positives, and ``plausible`` validates
    candidates in other formats. If ``pattern`` fails at the start of a ``run`` match, it fails at every position
    within it, so the run is skipped to keep the search linear.
    """

    pattern: str
    run: str
    valid: Callable[[str], bool]
    plausible: Callable[[str], bool]


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str, shortest: int = 16) -> bool:
    return shortest <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(
        digits
    )


def _is_phone(text: str, shortest: int = 8) -> bool:
    return shortest <= len(_extract_digits(text)) <= 15


def _is_number(text: str) -> bool:
    return bool(re.fullmatch(r"[0-9(+][0-9 ()./+-]*[0-9]", text))


def _is_plausible_email(text: str) -> bool:
    return bool(
        re.fullmatch(
            r"[\w.%+-]+@[\w-]+(\.[\w-]+)+",
            _OBFUSCATED_DOT_PATTERN.sub(".", _OBFUSCATED_AT_PATTERN.sub("@", text)),
        )
    )


def _is_plausible_ip(text: str) -> bool:
    try:
        ipaddress.ip_address(_OBFUSCATED_DOT_PATTERN.sub(".", text))
    except ValueError:
        return False
    return len(_extract_digits(text)) >= 4


PII_RECOGNIZERS = {
    "email": PiiRecognizer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        r"[A-Za-z0-9._%+-]+",
        bool,
        _is_plausible_email,
    ),
    "ip": PiiRecognizer(
        r"[0-9]+(?:\.[0-9]+){3}", r"[0-9]+", _is_ipv4, _is_plausible_ip
    ),
    "card": PiiRecognizer(
        r"[0-9](?:[ -]?[0-9])+",
        r"[0-9]",
        _is_card,
        lambda text: _is_number(text) and _is_card(text, 14),
    ),
    "phone": PiiRecognizer(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        _is_phone,
        lambda text: _is_number(text) and _is_phone(text, 10),
    ),
}


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's leftmost regex matches per kind that pass validation, ordered by kind, then start."""
    spans = [[] for _ in range(len(texts))]
    for kind, recognizer in PII_RECOGNIZERS.items():
        regex = re.compile(f"({recognizer.pattern})|{recognizer.run}")
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.pattern)
        ).to_pylist():
            matches = (
                match for match in regex.finditer(texts[row].as_py()) if match[1]
            )
            spans[row] += [
                Span(kind, *match.span())
                for match in matches
                if recognizer.valid(match[1])
            ]
    return spans
