"""Main text extraction from web pages using line-block text density.

Markup is stripped so that each paragraph becomes a line and each container boundary an empty line. Text
lengths are then summed over a sliding window of lines. An article appears as a high-density region, bounded
by low-density regions of layout containers and links.
"""

import html
import re
import string
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from caremart.llm.batches import apply_text_udf

# Standard HTML elements, grouped by their role in a page.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|iframe|noscript|noembed|noframes"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol p pre "
    "summary td th tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section table".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
# Keywords in a role, class or id that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar sponsor sponsored "
    "subscribe toolbar widget".split()
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_PATTERN = re.compile(
    rf"<!--.*?(?:-->|\Z)"
    rf"|<({_RAW_TEXT_TAG_PATTERN})(?![^\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    rf"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Names such as "has-sidebar" or "tag-cookies" describe an element's surroundings or topic.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Content levels from semantic markup, in increasing order of specificity.
_MAIN, _ARTICLE = 1, 2
# Use a content level only if it covers at least this fraction of the page's text; less is likely a teaser.
_MARKED_CONTENT_RATIO = 0.1


@dataclass(frozen=True)
class LineBlockConfig:
    """Thresholds for separating content regions from noise.

    Density is the text length summed over ``window`` lines. A region must reach a density of ``surge``
    characters, or the page's maximum if that is lower, and contain at least ``min_share`` times the text of
    the largest such region.
    """

    window: int = 3
    surge: int = 80
    min_share: float = 0.25


class _ElementContext(NamedTuple):
    """Parsing context that text inherits from its enclosing elements."""

    tag: str = ""
    block: str = ""
    furniture: bool = False
    content: int = 0
    link: bool = False


class _Line(NamedTuple):
    text: str = ""
    length: int = 0
    content: int = 0


def extract_main_text(
    pages: DataFrame,
    config: LineBlockConfig = LineBlockConfig(),
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with the main text of each page, replacing any existing column of that name.

    Character references are decoded, and blocks are joined in page order with whitespace collapsed to single
    spaces. A null, empty or boilerplate-only page yields an empty string. Malformed markup never raises: an
    unmatched end tag is ignored, and an unclosed element ends with its parent. Rows are processed
    independently, in time linear in their size.
    """

    def extract(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, config) for page in documents.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_udf(extract, "string", html_col))


def extract_page_text(page: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Return a page's text from the start of its first content region to the end of its last."""
    lines = _strip_markup(page)
    # If semantic markup identifies the content, exclude all other text from the density.
    totals = [
        sum(line.length for line in lines if line.content >= level)
        for level in (0, _MAIN, _ARTICLE)
    ]
    level = max(
        level
        for level, total in enumerate(totals)
        if total >= _MARKED_CONTENT_RATIO * totals[0]
    )
    lines = [line if line.content >= level else _Line() for line in lines]
    start, end = find_content_bounds([line.length for line in lines], config)
    return " ".join(line.text for line in lines[start:end] if line.text)


def find_content_bounds(lengths: list[int], config: LineBlockConfig) -> tuple[int, int]:
    """Return the half-open line range spanning all content regions, or (0, 0) if there are none."""
    density = [
        sum(lengths[line : line + config.window]) for line in range(len(lengths))
    ]
    threshold = min(config.surge, max(density, default=0))
    regions = []
    for has_text, run in groupby(range(len(density)), lambda line: density[line] > 0):
        lines = list(run)
        if has_text and max(density[line] for line in lines) >= threshold:
            start = next(line for line in lines if lengths[line])
            regions.append((start, lines[-1] + 1, sum(lengths[line] for line in lines)))
    min_length = config.min_share * max((length for _, _, length in regions), default=0)
    regions = [region for region in regions if region[2] >= min_length]
    return (regions[0][0], regions[-1][1]) if regions else (0, 0)


def _strip_markup(page: str) -> list[_Line]:
    writer = _LineWriter()
    leading_text, *parts = _MARKUP_PATTERN.split(page.removeprefix("\ufeff"))
    writer.write(leading_text)
    for closing, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if closing:
            writer.close(tag.lower())
        elif tag:
            writer.open(tag.lower(), attributes)
        writer.write(text)
    writer.end_line()
    return writer.lines


class _LineWriter:
    """Builds lines from tags and text, dropping boilerplate.

    Link text counts toward line length only inside main or article content.
    """

    def __init__(self):
        self.lines: list[_Line] = []
        self._places = [_ElementContext()]
        self._open: dict[str, int] = {}
        self._parts: list[str] = []
        self._length = 0

    def open(self, tag: str, attributes: str) -> None:
        self._break_at(tag)
        block = self._places[-1].block
        if (block == "p" and tag in _BLOCK_TAGS and tag != "br") or (
            block == tag and tag in _SIBLING_CLOSED_TAGS
        ):
            self.close(block)
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._places.append(_build_child_context(self._places[-1], tag, attributes))
            self._open[tag] = self._open.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        self._break_at(tag)
        closed_tag = None if self._open.get(tag) else tag
        while closed_tag != tag:
            closed_tag = self._places.pop().tag
            self._open[closed_tag] -= 1

    def write(self, text: str) -> None:
        context = self._places[-1]
        if text and not context.furniture:
            # Truncate numeric entities to avoid Python's integer parsing limit; eight digits already exceed Unicode.
            text = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
            self._parts.append(text)
            if context.content or not context.link:
                self._length += len(text.strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                _Line(text, min(self._length, len(text)), self._places[-1].content)
            )
        self._parts, self._length = [], 0

    def _break_at(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag in _CONTAINER_TAGS and not self._open.get("article"):
                self.lines.append(_Line())


def _build_child_context(
    parent: _ElementContext, tag: str, raw_attributes: str
) -> _ElementContext:
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    if tag in ("html", "body"):
        return _ElementContext(tag, tag)
    if tag == "main" or attributes.get("role") == "main":
        return _ElementContext(tag, tag, content=max(parent.content, _MAIN))
    return _ElementContext(
        tag,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        furniture=parent.furniture
        or _is_boilerplate(tag, attributes, in_content=parent.content > 0),
        content=_ARTICLE if tag == "article" else parent.content,
        link=parent.link or (tag == "a" and "href" in attributes),
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_content: bool) -> bool:
    # Ignore heading ids, which repeat the heading text.
    keys = ("role", "class") if tag[1:].isdigit() else ("role", "class", "id")
    names = [
        name
        for key in keys
        for name in attributes.get(key, "").split()
        if not _MODIFIER_CLASS_PATTERN.search(name)
    ]
    words = {
        word.rstrip(string.digits) for name in names for word in re.split("[-_]", name)
    }
    return (
        tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
        or ("header" in (tag, *words) and not in_content)
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
