"""Single-pass parser that splits HTML into a flat list of text blocks and tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "script style title textarea noscript iframe noembed noframes".split()
)
_IGNORED_TAGS = set(
    "template svg select datalist button canvas object audio video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_SIBLING_CLOSED_TAGS = set("li dt dd td th tr option a".split())
_CONTAINER_TAGS = set("div section article main td center".split())
_NON_BLOCK_TAGS = _INLINE_TAGS | _RAW_TEXT_TAGS | _IGNORED_TAGS | {""}

# Tags and keywords in class names, ids and roles that identify page sections.
_BOILERPLATE_TAGS = set("nav header footer aside menu dialog form".split())
_ADVERT_WORDS = set("ad ads adsense advert adverts advertisement advertising".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion foot footer gdpr header legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Boilerplate markers that can also wrap a whole page, either as a layout name or on an unclosed element.
_LAYOUT_MARKERS = set(
    "form header masthead menu nav navbar navigation side sidebar topbar".split()
)
_ARTICLE_WORDS = set("article articlebody content entry main post story".split())
# Modifier classes, such as "has-sidebar", that describe the page or topic rather than the element itself.
_MODIFIER_CLASS = re.compile(
    r"\b(?:has|with|no|is|category|tag|layout|and)[-_]|-(?:open|closed|enabled)\b"
)

_MARKUP = re.compile(
    r"""
    < (/?) ([a-zA-Z][^\s/>]*+) ( (?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>=]++ | = )*+ ) >?
    | <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < [!?/] [^>]*+ >?
    """,
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")
# Thai, Lao, kana and Han are written without spaces, so count every two characters as one word.
_UNSPACED_WORD = re.compile(r"[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]{2}")


class Block(NamedTuple):
    """The text between two block-level tags, with features derived from its enclosing elements.

    `box_weight` is the unlinked word count of the block's nearest shared container, divided by the page's maximum.
    `in_furniture` flags boilerplate such as navigation, footers and adverts.
    """

    text: str
    words: int
    link_density: float
    box_weight: float
    heading: bool
    in_paragraph: bool
    in_article: bool
    in_furniture: bool


@dataclass(eq=False)
class _Container:
    """A container element and its block count, capped at two."""

    parent: _Container | None = None
    blocks: int = 0

    def count_block(self) -> None:
        container = self
        while container and container.blocks < 2:
            container.blocks, container = container.blocks + 1, container.parent

    def shared(self) -> _Container:
        container = self
        while container.blocks < 2 and container.parent:
            container = container.parent
        return container


class _Element(NamedTuple):
    """Parser state for an open element. `firm_marks` excludes layout markers that wrap an article."""

    tag: str
    box: _Container
    unseen: bool = False
    link: bool = False
    heading: bool = False
    paragraph: bool = False
    article: bool = False
    furniture: bool = False
    firm_marks: frozenset[str] = frozenset()


class _RawBlock(NamedTuple):
    """A block before page-level features are computed, with the element containing its longest text run."""

    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    raw_blocks = list(_iter_raw_blocks(html))
    boilerplate_flags = _flag_boilerplate(raw_blocks)
    weights = Counter()
    for block, is_boilerplate in zip(raw_blocks, boilerplate_flags):
        weights[block.element.box.shared()] += (
            0 if is_boilerplate else block.unlinked_words
        )
    max_weight = max(weights.values(), default=0) or 1
    return [
        Block(
            *fields,
            weights[elem.box.shared()] / max_weight,
            elem.heading,
            elem.paragraph,
            elem.article,
            is_boilerplate,
        )
        for (*fields, elem), is_boilerplate in zip(raw_blocks, boilerplate_flags)
    ]


def _iter_raw_blocks(html: str) -> Iterator[_RawBlock]:
    for runs in _iter_block_runs(html):
        if words := "".join(text for text, _ in runs).split():
            run_sizes = [(len(text.strip()), elem) for text, elem in runs]
            link_density = sum(size for size, elem in run_sizes if elem.link) / sum(
                size for size, _ in run_sizes
            )
            dominant_elem = max(run_sizes, key=lambda run: run[0])[1]
            dominant_elem.box.count_block()
            text = " ".join(words)
            unspaced_count = 0 if text.isascii() else len(_UNSPACED_WORD.findall(text))
            yield _RawBlock(
                text, len(words) + unspaced_count, link_density, dominant_elem
            )


def _flag_boilerplate(blocks: list[_RawBlock]) -> list[bool]:
    """Flag boilerplate blocks, ignoring layout markers that would exclude the only article and most of the text."""
    content = [block for block in blocks if not block.element.furniture]
    ambiguous = [
        block
        for block in blocks
        if block.element.furniture and not block.element.firm_marks
    ]
    content_words, ambiguous_words = (
        sum(block.unlinked_words for block in group) for group in (content, ambiguous)
    )
    if ambiguous_words > content_words and not any(
        block.element.article for block in content
    ):
        return [bool(block.element.firm_marks) for block in blocks]
    return [block.element.furniture for block in blocks]


def _iter_block_runs(html: str) -> Iterator[list[tuple[str, _Element]]]:
    """Yield each block's text runs, paired with their innermost enclosing elements."""
    stack = [_Element("", _Container())]
    open_tags = Counter()
    runs = []

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            popped_tag = stack.pop().tag
            open_tags[popped_tag] -= 1
            if popped_tag == tag:
                break

    for text, is_closing, tag, attributes in _tokenize_html(html):
        if text and not stack[-1].unseen:
            runs.append(
                (
                    (
                        unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    stack[-1],
                )
            )
        if tag == "br":
            runs.append((" ", stack[-1]))
        ends_block = tag not in _NON_BLOCK_TAGS and not stack[-1].unseen
        if ends_block and runs:
            yield runs
            runs = []
        if is_closing:
            close_tag(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag in _IGNORED_TAGS and attributes.endswith("/"))
        ):
            if ends_block:
                close_tag("p")
            if tag == stack[-1].tag and tag in _SIBLING_CLOSED_TAGS:
                close_tag(tag)
            stack.append(_open_element(stack[-1], tag, attributes))
            open_tags[tag] += 1
    yield runs


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, closing flag, tag name, attributes) for each tag. Comments have an empty tag name."""
    position = 0
    while match := _MARKUP.search(html, position):
        closing, tag, attributes = match.groups("")
        yield html[position : match.start()], bool(closing), (
            tag := tag.lower()
        ), attributes
        position = match.end()
        if tag in _RAW_TEXT_TAGS and not closing and not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).start()
    yield html[position:], False, "", ""


def _open_element(parent: _Element, tag: str, attribute_text: str) -> _Element:
    """Build the parser state for an opening tag.

    Descendants inherit the boilerplate flag, but the page's main element resets it. Inline adverts are dropped.
    """
    keywords = set()
    is_hidden = False
    is_main = tag == "main"
    if attribute_text and tag not in ("html", "body"):
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(attribute_text)
        }
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_main |= attributes.get("role") == "main"
        if tag not in _HEADING_TAGS:
            labels = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            if (
                tag not in _INLINE_TAGS
                and (aria_label := attributes.get("aria-label", "")).isalpha()
            ):
                labels += f" {aria_label}"
            labels = " ".join(
                label for label in labels.split() if not _MODIFIER_CLASS.search(label)
            )
            keywords = {part.lower() for part in _NAME_PART.findall(labels)}

    is_article = is_main or tag == "article" or not keywords.isdisjoint(_ARTICLE_WORDS)
    markers = (keywords & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if parent.article or not keywords.isdisjoint(_ARTICLE_WORDS - {"main", "content"}):
        # An article's header contains its title, so it is not boilerplate.
        markers.discard("header")
    ambiguous_markers = (
        _LAYOUT_MARKERS if tag == "article" else {"form"} if is_article else set()
    )
    return _Element(
        tag,
        box=_Container(parent.box) if tag in _CONTAINER_TAGS else parent.box,
        unseen=parent.unseen
        or is_hidden
        or tag in _IGNORED_TAGS
        or (tag in _INLINE_TAGS and bool(markers & _ADVERT_WORDS)),
        link=parent.link or (tag == "a" and "href" in attribute_text.lower()),
        heading=tag in _HEADING_TAGS or (parent.heading and tag in _INLINE_TAGS),
        paragraph=parent.paragraph or tag == "p",
        article=parent.article or is_article,
        furniture=not is_main and (parent.furniture or bool(markers)),
        firm_marks=(
            frozenset()
            if is_main
            else (parent.firm_marks - ambiguous_markers) | markers
        ),
    )
