"""Generate training windows for the PII tagger by augmenting labelled excerpts with synthetic values.

Real labels are scarce and mostly cover standard formats. Synthetic values add alternative and obfuscated
formats, and hard negatives add strings that only resemble PII.
"""

import re
import string
from random import Random

import numpy as np
import pyarrow as pa

from caremart.llm.char_tagger import encode_characters
from caremart.llm.personal_patterns import PII_RECOGNIZERS, Span

# Template placeholders: # is a digit, ^ a number up to 255, % a group of hex digits, ~ a word and * a random character.
_PII_TEMPLATES = {
    "ip": (
        "^.^.^.^",
        "^.^.^.^",
        "^[.]^[.]^[.]^",
        "^.^.^[.]^",
        "%:%:%:%:%:%:%:%",
        "2001:%:%::%:%",
        "fe80::%:%:%:%",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "###############",
        "#### ###### #####",
        "####-######-#####",
        "#### ###### ####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## # ## ## ## ##",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "(###) ### ####",
        "###-###-####",
        "###.###.####",
        "### ### ####",
        "1-###-###-####",
        "0## #### ####",
        "0# ## ## ## ##",
        "(+##) ### ### ###",
    ),
}
_MAILBOX_TEMPLATES = ("~", "~", "~.~", "~_~", "~##", "~.##", "~-~", "~+~")
_DOMAIN_TEMPLATES = (
    "~.com",
    "~.org",
    "~.net",
    "~.de",
    "~.~.edu",
    "~.co.uk",
    "~#.~.com",
    "~-~.fr",
    "~.~",
)
_EMAIL_SEPARATORS = (
    ("@", "."),
    ("@", "."),
    (" at ", " dot "),
    (" [at] ", " [dot] "),
    ("[at]", "[dot]"),
    (" (at) ", " (dot) "),
    ("(at)", "."),
    (" [at] ", "."),
    (" AT ", " DOT "),
    (" @ ", "."),
)
_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "####",
    "######",
    "##########",
    "#.#",
    "#.##.#",
    "v#.#.#",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "####-##-## ##:##",
    "##:##:##",
    "$#,###.##",
    "#,###,###,###",
    "# ### ###",
    "####-####",
    "#####-####",
    "(####)",
    "978-#-###-#####-#",
    "##.######",
    "## ## ##",
    "%%%%%%",
    "%%-%-%-%%",
    "https://~.~.com/~/####",
    "www.~.org",
    "~.txt",
    "@~",
    "at ~",
    "at ~. ~",
    "~ dot ~",
    "~=%%%%",
    "~::~",
    "[#]",
    "(~)",
    "*",
    "***",
    "~***",
    "********",
)
_CONTEXT_TEMPLATES = (
    *(" {} ",) * 6,
    " {}. ",
    " {}, ",
    "\n{} ",
    " {}\n",
    "\n{}\n",
    " {}.\n",
    ": {} ",
    " ({}) ",
    " <{}> ",
    ' "{}" ',
)
_KIND_TO_TAG = {kind: tag for tag, kind in enumerate(PII_RECOGNIZERS, 1)}
_LETTERS = string.ascii_lowercase * 3 + "aeiou" * 6 + "éü"


def generate_training_windows(
    excerpts: list[tuple[str, list[Span]]], num_windows: int, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbol and tag arrays with one column per window. Without excerpts, all text is synthetic."""
    rng = Random(seed)
    texts, tags = [], []
    for index in range(num_windows):
        use_excerpt = excerpts and index % 8
        text, spans = (
            rng.choice(excerpts)
            if use_excerpt
            else (_fill_template("~ " * (width // 4), rng), [])
        )
        char_tags = bytearray(len(text))
        for kind, start, end in spans:
            start = max(start, 0)
            end = max(min(end, len(text)), 0)
            char_tags[start:end] = [_KIND_TO_TAG[kind]] * (end - start)
        for _ in range(rng.choice((0, 1, 1, 2, 2))):
            text, char_tags = _insert_synthetic_value(text, char_tags, width, rng)
        # Randomly crop and pad so that some windows start mid-value and others at the beginning of a text.
        crop_start = rng.choice((0, 0, rng.randrange(max(len(text) - width, 0) + 1)))
        left_padding = rng.choice((0, 0, 0, rng.randrange(width // 3)))
        texts.append(
            ("\n" * left_padding + text[crop_start:]).ljust(width, "\n")[:width]
        )
        tags.append(
            (bytes(left_padding) + char_tags[crop_start:]).ljust(width, b"\0")[:width]
        )
    symbols, _ = encode_characters(pa.array(texts))
    return (
        symbols.reshape(num_windows, width).T,
        np.frombuffer(b"".join(tags), np.uint8).reshape(num_windows, width).T,
    )


def _insert_synthetic_value(
    text: str, char_tags: bytearray, width: int, rng: Random
) -> tuple[str, bytearray]:
    """Insert a synthetic PII value or hard negative in place of an unlabelled space, or at the start of the text."""
    kind = rng.choice((*PII_RECOGNIZERS, "email", "phone", None, None, None))
    if kind == "email":
        at, dot = rng.choice(_EMAIL_SEPARATORS)
        template = (
            rng.choice(_MAILBOX_TEMPLATES)
            + at
            + rng.choice(_DOMAIN_TEMPLATES).replace(".", dot)
        )
    else:
        template = rng.choice(_PII_TEMPLATES.get(kind, _NEGATIVE_TEMPLATES))
    value, (prefix, suffix) = _fill_template(template, rng), rng.choice(
        _CONTEXT_TEMPLATES
    ).split("{}")
    unlabelled_spaces = [
        space.span()
        for space in re.finditer(" ", text[: width * 2 // 3])
        if not char_tags[space.start()]
    ]
    start, end = rng.choice([(0, 0), *unlabelled_spaces])
    inserted_tags = (
        bytes(len(prefix))
        + bytes([_KIND_TO_TAG.get(kind, 0)]) * len(value)
        + bytes(len(suffix))
    )
    return (
        text[:start] + prefix + value + suffix + text[end:],
        char_tags[:start] + inserted_tags + char_tags[end:],
    )


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        match placeholder[0]:
            case "#":
                return rng.choice(string.digits)
            case "^":
                return str(rng.randrange(rng.choice((10, 256, 256))))
            case "%":
                return f"{rng.randrange(16 ** rng.choice((2, 3, 4, 4))):x}"
            case "*":
                return rng.choice(string.punctuation + string.ascii_uppercase + "\t\r")
        word = "".join(rng.choices(_LETTERS, k=rng.randint(2, 9)))
        return rng.choice(
            (word, word, word, word, word, word.title(), word.title(), word.upper())
        )

    return re.sub(r"[#^%~*]", expand_placeholder, template)
