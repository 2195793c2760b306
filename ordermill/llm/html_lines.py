"""Parse a page into lines of text with the standard library's streaming HTML parser."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p"}
CONTAINER_TAGS = frozenset(
    "article aside dialog div footer form header main menu nav section td".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address blockquote body br caption center dd details dl dt fieldset figcaption figure hgroup hr li ol p pre "
        "summary table tbody tfoot th thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
WORD_CHARACTER = re.compile(r"\w")
UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")
# The parser fails on character references with thousands of digits; browsers show the replacement character.
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{1000,};?")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element, with its nearest enclosing `block` and `container` and outermost `article` (possibly itself).

    `names` holds its classes, id and role. The last four fields are aggregates over the lines it contains.
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    names: str = ""
    is_article: bool = False
    is_unseen: bool = False
    first_line: int = 0
    line_count: int = 0
    own_chars: int = 0
    has_prose: bool = False

    def __post_init__(self):
        self.block: Element = (
            self if self.tag in BLOCK_TAGS or not self.parent else self.parent.block
        )
        self.container: Element = (
            self
            if self.tag in CONTAINER_TAGS or not self.parent
            else self.parent.container
        )
        self.article: Element | None = (
            self.parent and self.parent.article or (self if self.is_article else None)
        )

    @property
    def kind(self) -> tuple:
        """Return a grouping key shared by siblings with the same tag and classes."""
        return self.parent, self.tag, self.classes

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent

    def count_in(
        self, first_line: int, line_count: int, own_chars: int, has_prose: bool
    ) -> None:
        self.first_line = (
            min(self.first_line, first_line) if self.line_count else first_line
        )
        self.line_count += line_count
        self.own_chars += own_chars
        self.has_prose |= has_prose


@dataclass
class Line:
    """The text between two block boundaries, its non-link character count, and the tag count since the last line."""

    text: str
    own_chars: int
    tags: int
    block: Element


class PageLines(HTMLParser):
    """Parser that collects a page's `lines` and `elements` in document order. The first element is the page root."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("")]
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces = []
        self._own_pieces = []
        self._tags = 0
        self._in_link = False
        self.feed(OVERLONG_REFERENCE.sub("\ufffd", html))
        # close() would emit a truncated tag or comment at the end of the page as text.
        if not UNFINISHED_MARKUP.match(self.rawdata):
            self.close()
        self._end_line()
        for child in reversed(self.elements):
            if child.parent and child.line_count:
                child.parent.count_in(
                    child.first_line, child.line_count, child.own_chars, child.has_prose
                )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not (
            self._current.is_unseen and not self._current.block.is_unseen
        ):
            self._end_line()
            while tag != "br" and self._current.block.tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._current.block.tag)
        self._tags += 1
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        self._current = _build_element(tag, dict(attrs), self._current)
        self.elements.append(self._current)
        self._open_tags[tag] += 1
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._in_link &= tag != "a"
        if tag in BLOCK_TAGS and not self._current.is_unseen:
            self._end_line()
        if self._open_tags[tag] and (
            tag in BLOCK_TAGS
            or tag in HIDDEN_TAGS
            or self._current is not self._current.block
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._pieces.append(data)
            if not self._in_link:
                self._own_pieces.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base implementation raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag. An inline end tag never closes a block element."""
        while (
            tag in BLOCK_TAGS
            or tag in HIDDEN_TAGS
            or self._current is not self._current.block
        ):
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            self._in_link &= closed.tag != "a"
            if closed.tag == tag:
                return

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block, own_text = self._current.block, text
                if len(self._own_pieces) < len(self._pieces):
                    # Separators between links, such as pipes and commas, do not count as non-link text.
                    own_text = " ".join(
                        "".join(filter(WORD_CHARACTER.search, self._own_pieces)).split()
                    )
                block.count_in(
                    len(self.lines),
                    1,
                    len(own_text),
                    block.tag in PROSE_TAGS or block.tag in ("td", "th"),
                )
                self.lines.append(Line(text, len(own_text), self._tags, block))
                self._tags = 0
            self._pieces, self._own_pieces = [], []


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    is_hidden = parent.is_unseen or tag in HIDDEN_TAGS
    if not attributes.keys() - {"href"}:
        return Element(tag, parent, is_article=tag == "article", is_unseen=is_hidden)
    # Ignore names on headings, whose ids are generated from the heading text.
    names = (
        ""
        if tag in HEADING_TAGS
        else " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    )
    is_article = (
        "article" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    )
    is_hidden = (
        is_hidden
        or "hidden" in attributes
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
    return Element(
        tag, parent, attributes.get("class") or "", names, is_article, is_hidden
    )
