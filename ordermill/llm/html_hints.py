"""Markup heuristics for a page's elements, expressed as weights that scale the text density of their lines.

No hint excludes text outright. The threshold adapts to the weighted densities, so text under a misleading name is still
selected if the page has nothing denser.
"""

import re
from collections import Counter

from ordermill.llm.html_lines import PROSE_TAGS, Element, PageLines

# Weights for a boilerplate tag, a boilerplate name, and an ambiguous name that could also be a topic.
FURNITURE_TAG = 0.02
FURNITURE_NAME = 0.125
DOUBTFUL_NAME = 0.6
# Weights for repeated entries with a byline, such as comments, and for text in a container that is mostly links.
SIGNED_ENTRY, AMONG_LINKS = 0.2, 0.4
# Weights for lines outside the declared content and, if the page declares none, for lines before the title.
OUTSIDE, BEFORE_TITLE = 0.1, 0.2

BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alertdialog breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies footer gdpr header masthead menu menubar modal nav navbar navigation newsletter pager "
    "pagination popup promo sidebar signup sponsored subscribe toolbar topbar".split()
)
# Words that indicate boilerplate only at the end of a name: `post-share` is boilerplate, but `share-price` may not be.
AMBIGUOUS_WORDS = frozenset(
    "advertising alert banner consent copyright dialog disclaimer foot notice notices recommended related replies "
    "reply share sharing social sponsor widget".split()
)
# A class such as `has-sidebar` or `tag-social` describes the page, not the element.
MODIFIER_CLASS_PATTERN = re.compile(r"(?:has|no|with|without|tag|category)[-_]")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MAX_BYLINE_LENGTH = 40


class Hints:
    """A page's per-line weights (`shifts`), its `title` line index, and the elements `declared` as its main content.

    `zone_of` maps each element to its nearest enclosing boilerplate element, or the root. `doubt_of` maps it to its
    nearest enclosing ambiguous group: either a link-only element or all elements that share an ambiguous name.
    """

    def __init__(self, page: PageLines):
        root, *descendants = self._elements = [
            element for element in page.elements if element.line_count
        ]
        self._named = {element: _shift_by_name(element) for element in self._elements}
        # An element that contains most of the text plus the title or article is a wrapper, regardless of its name.
        dominant = {
            e
            for e in descendants
            if 2 * e.own_chars > root.own_chars and e.tag not in BOILERPLATE_TAGS
        }
        content_elements = {
            e for e, zone in self._zones(dominant).items() if zone is root
        }
        headings = [
            (line.block.tag, n)
            for n, line in enumerate(page.lines)
            if line.block in content_elements
        ]
        _, self.title = min(
            (heading for heading in headings if heading[0] in ("h1", "h2")),
            default=(None, None),
        )
        titles = [] if self.title is None else [page.lines[self.title].block]
        self.declared = self._declared(page, titles)
        self._wrappers = {
            ancestor
            for element in (*titles, *self.declared)
            for ancestor in element.lineage()
        }
        self._named |= dict.fromkeys(self._wrappers, 1)

        self.zone_of, self.doubt_of, self.inside = (
            self._zones(set()),
            {root: None},
            set(self.declared),
        )
        byline_entries = _find_byline_entries(page, descendants)
        weights = {root: 1}
        for element in descendants:
            weights[element] = weights[element.parent] * self._named[element]
            weights[element] *= SIGNED_ENTRY if element in byline_entries else 1
            self.doubt_of[element] = (
                self._doubt(element) or self.doubt_of[element.parent]
            )
            if element.parent in self.inside:
                self.inside.add(element)
        self.shifts = [
            weights[line.block] * weight
            for line, weight in zip(page.lines, self._shifts_by_place(page))
        ]

    def _zones(self, exempt: set[Element]) -> dict[Element, Element]:
        zone_of = {}
        for element in self._elements:
            is_boilerplate = (
                self._named[element] <= FURNITURE_NAME and element not in exempt
            )
            zone_of[element] = (
                element
                if is_boilerplate or not element.parent
                else zone_of[element.parent]
            )
        return zone_of

    def _declared(self, page: PageLines, titles: list[Element]) -> list[Element]:
        """Return the articles with an `h1`, else the only article if there is no `h1` title elsewhere, else `main`."""
        zone_of, boilerplate = self._zones(set()), set()
        for element in page.elements:
            if element.tag in BOILERPLATE_TAGS or element.parent in boilerplate:
                boilerplate.add(element)
        if (
            h1_articles := {
                line.block.article for line in page.lines if line.block.tag == "h1"
            }
            - boilerplate
            - {None}
        ):
            return list(h1_articles)
        root = page.elements[0]
        articles = [
            e
            for e in page.elements
            if e.article is e and zone_of.get(e.parent, root) is root
        ]
        if len(articles) == 1 and not any(title.tag == "h1" for title in titles):
            return articles
        return [
            element
            for element in page.elements
            if element.tag == "main" and element not in boilerplate
        ]

    def _doubt(self, element: Element) -> Element | str | None:
        if (
            element.tag in ("ul", "ol", "div")
            and not element.own_chars
            and not element.has_prose
        ):
            return element
        return element.names if self._named[element] == DOUBTFUL_NAME else None

    def _shifts_by_place(self, page: PageLines) -> list[float]:
        if self.declared:
            return [1 if line.block in self.inside else OUTSIDE for line in page.lines]
        link_counts = Counter(
            line.block.container for line in page.lines if not line.own_chars
        )
        link_lists = {
            e for e, count in link_counts.items() if 2 * count > e.line_count
        } - self._wrappers
        body_start = (
            self.title if self.title and page.lines[self.title].block.tag == "h1" else 0
        )
        body_weights = (
            AMONG_LINKS if line.block.container in link_lists else 1
            for line in page.lines[body_start:]
        )
        return [*[BEFORE_TITLE] * body_start, *body_weights]


def _shift_by_name(element: Element) -> float:
    # An article's own header contains its title and lead, so it is not boilerplate.
    allowed = (
        {"header"}
        if element.article or element.container.tag in ("main", "section")
        else set()
    )
    if element.tag in BOILERPLATE_TAGS - allowed:
        return FURNITURE_TAG
    if element.tag == "form":
        return FURNITURE_NAME
    weight = 1
    for name in element.names.split():
        words = [
            word
            for word in map(str.lower, NAME_WORD.findall(name))
            if word not in allowed
        ]
        if words and not MODIFIER_CLASS_PATTERN.match(name):
            if words[-1] in AMBIGUOUS_WORDS or not BOILERPLATE_WORDS.isdisjoint(words):
                return FURNITURE_NAME
            weight = weight if AMBIGUOUS_WORDS.isdisjoint(words) else DOUBTFUL_NAME
    return weight


def _find_byline_entries(page: PageLines, elements: list[Element]) -> set[Element]:
    """Return the elements that start with a byline (a name or date, not prose) and have a similar sibling that does."""

    def has_byline(element: Element) -> bool:
        first_line = page.lines[element.first_line]
        is_prose = first_line.block.tag in PROSE_TAGS and (
            first_line.own_chars or first_line.block.tag != "p"
        )
        return len(first_line.text) <= MAX_BYLINE_LENGTH and not is_prose

    candidates = [
        e
        for e in elements
        if e.tag in ("article", "div", "li") and e.line_count > 1 and has_byline(e)
    ]
    kind_counts = Counter(e.kind for e in candidates)
    return {e for e in candidates if kind_counts[e.kind] > 1}
