"""Extract the main text of web pages by scoring the DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. Each
container's score is discounted by its link density. The highest-scoring container is kept along
with its related siblings. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pandas_udf

# HTML tags, grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd caption figcaption address summary".split()
)
GROUP_TAGS = frozenset(
    "ul ol dl blockquote table thead tbody tfoot tr figure hgroup".split()
)
LANDMARK_TAGS = frozenset("main article".split())
CONTAINER_TAGS = LANDMARK_TAGS | set(
    "body section div form td th center details".split()
)
BOILERPLATE_TAGS = frozenset("nav menu footer aside fieldset dialog".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS | GROUP_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | {"header", "hr"}
)
IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio button select"
    " textarea".split()
)
# Optional end tags: start tag -> (tags it implicitly closes, tags that bound the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# Words in a class, id or role that indicate boilerplate, comments or article content.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# A class such as "has-sidebar" or "comments-open" describes the layout and not the element.
LAYOUT_CLASS = re.compile(
    r"(?i)(?:has|with|without|no|tag|category)[-_].*|.*[-_](?:open|closed|enabled|disabled)"
)
# A comment section heading, such as "Comments (3)" or "Leave a reply".
COMMENT_HEADING = re.compile(
    r"(?i)(?:[0-9]+ |readers?'? |user |leave a )?"
    r"(?:comments?|replies|reply|kommentare?|commentaires?|comentarios?):?(?: \(?[0-9]+\)?)?"
)

# The parser would raise an error on these, and on unknown sections that begin with "<![".
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,}")
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")

CHARS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
FULL_PARAGRAPH_CHARS = 25
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_FACTOR = 2
SIBLING_SHARE = 0.2
SIBLING_PARAGRAPH_CHARS = 80
MAX_SIBLING_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8
WRAPPING_FORM_SHARE = 0.9


def extract_main_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the article's blocks in page order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. A null, empty or
    boilerplate-only page yields an empty string. Malformed markup is parsed on a best-effort
    basis, with no limit on length or depth. Ties go to the first container. Duplicate rows are
    preserved.
    """
    extract_udf = pandas_udf(_main_texts, "string")
    return pages.withColumn("text", extract_udf(coalesce(html, lit(""))))


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = _PageParser(html)
    _mark_comments(page.blocks)
    _propagate_boilerplate(page.elements)
    blocks = [
        (element, text) for element, text in page.blocks if not element.is_furniture
    ]
    for element, text in blocks:
        _score_ancestors(element, text)
    best = _expand_to_article(max(page.elements, key=lambda element: element.score))
    _keep_with_siblings(
        best, [node for node in page.elements if node.parent is best.parent]
    )
    for element in page.elements[1:]:
        if element.parent.kept:
            element.kept = not element.is_menu
    paragraphs = [text for element, text in blocks if element.kept]
    # The comment section's heading may precede its container.
    if len(paragraphs) > 1 and COMMENT_HEADING.fullmatch(paragraphs[-1]):
        paragraphs.pop()
    return "\n\n".join(paragraphs)


@dataclass(eq=False)
class _Element:
    """A block-level element whose character counts include its descendants.

    ``first_block`` is the index of its first text block. ``is_furniture`` flags boilerplate.
    """

    tag: str
    parent: _Element | None
    is_content: bool = False
    is_furniture: bool = False
    words: frozenset[str] = frozenset()
    first_block: int = 0
    in_article: bool = False
    is_comment: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    kept: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def prose_chars(self) -> int:
        return self.chars - self.link_chars

    @property
    def heads_article(self) -> bool:
        is_header = self.tag == "header" or "header" in self.words
        no_other_boilerplate = self.words & BOILERPLATE_WORDS <= {"header"}
        return (
            is_header and no_other_boilerplate and (self.is_content or self.in_article)
        )

    @property
    def score(self) -> float:
        return (
            self.points
            * (1 - self.link_density)
            * (CONTENT_FACTOR if self.is_content else 1)
        )

    @property
    def is_menu(self) -> bool:
        return (
            self.tag in ("ul", "ol", "div", "section")
            and self.link_density > MENU_LINK_DENSITY
        )


def _mark_comments(blocks: list[tuple[_Element, str]]) -> None:
    """Flag containers that follow the first paragraph and start with a comment section heading."""
    seen_paragraph = False
    for block_index, (element, text) in enumerate(blocks):
        if element.tag not in HEADING_TAGS:
            seen_paragraph |= (
                len(text) >= SIBLING_PARAGRAPH_CHARS and not element.is_furniture
            )
        elif seen_paragraph and element.tag != "h1" and COMMENT_HEADING.fullmatch(text):
            while (element := element.parent).first_block == block_index:
                element.is_furniture = element.is_comment = True


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants, except for an article's headline.

    Some sites wrap the whole page in a form or in a container named like a sidebar. Such a wrapper
    is unflagged if it holds a landmark with more prose than the page has outside of boilerplate.
    """
    boilerplate = set()
    content_chars = elements[0].prose_chars
    for element in elements[1:]:
        element.is_comment |= element.parent.is_comment
        if element.is_furniture or element.parent in boilerplate:
            boilerplate.add(element)
            content_chars -= 0 if element.parent in boilerplate else element.prose_chars
    landmarks = [
        node for node in elements if node.tag in LANDMARK_TAGS and not node.is_comment
    ]
    wrapper = max(landmarks, key=lambda element: element.chars, default=None)
    if wrapper and wrapper.prose_chars > content_chars:
        while wrapper:
            wrapper.is_furniture, wrapper = False, wrapper.parent
    for element in elements[1:]:
        if (
            not landmarks
            and element.tag in CONTAINER_TAGS
            and (form := element.parent).tag == "form"
        ):
            form.is_furniture = form.chars < WRAPPING_FORM_SHARE * elements[0].chars
    for element in elements[1:]:
        is_headline = element.tag in HEADING_TAGS and element.parent.heads_article
        ancestor = element.parent.parent if is_headline else element.parent
        element.is_furniture |= ancestor.is_furniture


def _score_ancestors(element: _Element, text: str) -> None:
    """Add a block's score to its enclosing containers, with a lower weight at each level."""
    points = (
        min(len(text) / FULL_PARAGRAPH_CHARS, 1)
        + min(len(text) / CHARS_PER_POINT, MAX_LENGTH_POINTS)
        + sum(map(text.count, ",，、،"))
    )
    for weight in ANCESTOR_WEIGHTS:
        while element and element.tag not in CONTAINER_TAGS:
            element = element.parent
        if element is None:
            return
        element.points += weight * points
        element = element.parent


def _expand_to_article(best: _Element) -> _Element:
    """Expand to the enclosing ``article`` element, or else through wrappers that add no text."""
    ancestor = best
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while not best.is_content and best.parent and best.parent.chars == best.chars:
        best = best.parent
    return best


def _keep_with_siblings(best: _Element, siblings: list[_Element]) -> None:
    """Mark ``best``, its related siblings and any short paragraphs between them as kept."""
    related_indices = [
        i
        for i, node in enumerate(siblings)
        if node is best or _is_related_sibling(node, best)
    ]
    for index in related_indices:
        siblings[index].kept = True
    for sibling in siblings[related_indices[0] : related_indices[-1]]:
        sibling.kept |= (
            sibling.tag not in CONTAINER_TAGS
            and sibling.link_density <= MENU_LINK_DENSITY
        )


def _is_related_sibling(sibling: _Element, best: _Element) -> bool:
    if sibling.link_density > MAX_SIBLING_LINK_DENSITY:
        return False
    if sibling.heads_article:
        return True
    if sibling.tag in CONTAINER_TAGS:
        has_same_markup = (sibling.tag, sibling.words) == (best.tag, best.words)
        is_continuation = has_same_markup and (
            bool(best.words) or best.tag == "section"
        )
        return is_continuation or sibling.score >= SIBLING_SHARE * best.score
    return sibling.tag in HEADING_TAGS or sibling.chars >= SIBLING_PARAGRAPH_CHARS


class _PageParser(HTMLParser):
    """Parse block-level ``elements`` (parents first) and text ``blocks``, skipping boilerplate."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [_Element("body", None)]
        self.blocks: list[tuple[_Element, str]] = []
        # Stack of open tags, each with the element that receives its text (None in boilerplate).
        self._open: list[tuple[str, _Element | None]] = [("", self.elements[0])]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        # The trailing <br> flushes pending text without emitting markup truncated at end of input.
        self.feed(
            _OVERLONG_CHAR_REFERENCE.sub("&#0", html).replace("<![", "<!-[") + "<br>"
        )
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close({"p"}, CONTAINER_TAGS | IGNORED_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        element = self._open[-1][1]
        in_article = self._depths["article"] > 0
        # In a code block, a class such as "comment" is only syntax highlighting.
        in_code = self._depths["pre"] or self._depths["code"]
        words = (
            frozenset()
            if in_code and tag not in BLOCK_TAGS
            else _extract_hint_words(tag, attrs)
        )
        is_content = tag in LANDMARK_TAGS or bool(words & CONTENT_WORDS)
        if tag in HEADING_TAGS and (in_article or is_content):
            words -= {"header"}
        maybe_boilerplate = tag in ("form", "header") or bool(words & BOILERPLATE_WORDS)
        may_hold_article = tag in CONTAINER_TAGS or (
            tag == "header" and (in_article or is_content)
        )
        should_skip = (
            tag in BOILERPLATE_TAGS
            or tag in IGNORED_TAGS
            or words & COMMENT_WORDS
            or _is_hidden(attrs)
        )
        if should_skip or (maybe_boilerplate and not may_hold_article):
            element = None
        elif element and tag in BLOCK_TAGS:
            first_block = len(self.blocks)
            element = _Element(
                tag,
                element,
                is_content,
                maybe_boilerplate,
                words,
                first_block,
                in_article,
            )
            self.elements.append(element)
        self._open.append((tag, element))
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())

    def handle_data(self, data: str) -> None:
        if element := self._open[-1][1]:
            self._parts.append(data)
            element.chars += (chars := len(data.strip()))
            element.link_chars += chars if self._depths["a"] else 0

    def _close(self, tags: set[str], boundary_tags: set[str]) -> None:
        """Pop through the innermost open tag in ``tags``, unless a boundary tag comes first."""
        if not any(self._depths[tag] for tag in tags):
            return
        innermost = next(
            tag
            for tag, _ in reversed(self._open)
            if tag in tags or tag in boundary_tags
        )
        closed_tag = None
        while innermost in tags and closed_tag != innermost:
            if self._open[-1][0] in BLOCK_TAGS:
                self._end_block()
            closed_tag, _ = self._open.pop()
            self._depths[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._parts and (element := self._open[-1][1]):
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append((element, text))
            self._parts.clear()


def _extract_hint_words(
    tag: str, attrs: list[tuple[str, str | None]]
) -> frozenset[str]:
    """Tokenise an element's hint attributes; "sideBar" yields "side", "bar" and "sidebar".

    A heading's id is ignored because it is generated from the heading text.
    """
    words = []
    for attribute, value in attrs:
        if value and attribute in _HINT_ATTRIBUTES:
            for name in (
                () if attribute == "id" and tag in HEADING_TAGS else value.split()
            ):
                if not LAYOUT_CLASS.fullmatch(name):
                    words += re.findall("[A-Za-z]+", name) + re.findall(
                        "[A-Z]?[a-z]+", name
                    )
    return frozenset(map(str.lower, words))


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    if not attrs:
        return False
    values = dict(attrs)
    style = (values.get("style") or "").replace(" ", "").lower()
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    return hidden_by_style or "hidden" in values or values.get("aria-hidden") == "true"
