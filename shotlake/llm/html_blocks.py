"""Split an HTML page into text blocks and classify each as article content, boilerplate or unknown.

Parsing is as lenient as a browser's: tags may be unclosed, unmatched or truncated.
"""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from string import digits
from typing import NamedTuple

# Block zones: main article content, boilerplate, or unclassified because the markup is inconclusive.
ARTICLE = "article"
FURNITURE = "furniture"
UNMARKED = "unmarked"

# Tags grouped by the HTML standard's categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("blockquote caption dd dt figcaption li p pre".split())
_GROUPING_TAGS = frozenset(
    "dl figure header hgroup ol section table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form hr legend main menu nav summary td th".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_TAGS = HEADINGS | PARAGRAPHS | _GROUPING_TAGS | _CONTAINER_TAGS
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS} | dict.fromkeys(
    HEADINGS, HEADINGS | {"p"}
)

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    byline comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_HEADER_WORDS = frozenset({"head", "header"})
_ARTICLE_WORDS = frozenset({"article", "entry", "main", "post", "story"})

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s>])(?![^>]*/>).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's context or topic, not its purpose.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_LONG_BLOCK_CHARS = 70


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element spanning the block range ``[first, end)``. Some fields are inherited from its parent."""

    tag: str
    parent: "_Element | None" = None
    first: int = 0
    end: int = 0
    classes: str = ""
    block_tag: str = ""
    is_article: bool = False
    is_furniture: bool = False
    in_content: bool = False
    in_link: bool = False
    is_unread: bool = False
    box: "_Element | None" = None

    def __post_init__(self):
        self.box = (
            self
            if self.parent is None or self.tag in _CONTAINER_TAGS
            else self.parent.box
        )

    def kind(self) -> tuple:
        """Return a grouping key for siblings with the same tag and classes."""
        return self.parent, self.tag, self.classes

    def share(self, prefix_sums: list[int]) -> int:
        """Sum a per-block metric over this element's blocks, given its prefix sums."""
        return prefix_sums[self.end] - prefix_sums[self.first]


class Block(NamedTuple):
    """The text between block-level tags. ``link_chars`` counts the characters inside links."""

    text: str
    tag: str
    link_chars: int
    zone: str = UNMARKED


def parse_blocks(source: str) -> list[Block]:
    """Parse a page into blocks in document order, decoding character references and collapsing whitespace.

    Scripts, styles, controls and hidden elements are skipped. One ``<br>`` becomes a space; two in a row end a block.
    """
    page, pos = _PageParser(), 0
    for markup in _MARKUP.finditer(source):
        page.add_text(source[pos : markup.start()])
        pos = markup.end()
        if markup["end"]:
            page.close(markup["tag"].lower())
        elif markup["tag"]:
            page.open(markup["tag"].lower(), markup["attributes"])
    page.add_text(source[pos:])
    page.finish()
    return [
        block._replace(zone=zone)
        for block, zone in zip(page.blocks, _assign_zones(page))
    ]


class _PageParser:
    """Collects text ``blocks``, the innermost container of each (``boxes``), and all block-level ``elements``."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.boxes: list[_Element] = []
        self.elements: list[_Element] = []
        self._current = _Element("body", block_tag="body")
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, source: str) -> None:
        if source and not self._current.is_unread:
            text = (
                html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", source))
                if "&" in source
                else source
            )
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if self._current.in_link:
                self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block_tag, ()):
            self.close(self._current.block_tag)
        is_self_closing = tag in _VOID_TAGS or (tag != "a" and attributes.endswith("/"))
        if not is_self_closing and tag not in ("html", "head", "body"):
            self._current = _create_child_element(
                self._current, tag, attributes, len(self.blocks)
            )
            self._open[tag] += 1
            if tag in _BLOCK_TAGS:
                self.elements.append(self._current)

    def close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._leave()
        if tag == "p":
            self._end_block()

    def finish(self) -> None:
        self._end_block()
        while self._current:
            self._leave()

    def _leave(self) -> None:
        if self._current.tag in _BLOCK_TAGS:
            self._end_block()
        self._open[self._current.tag] -= 1
        self._current.end, self._current = len(self.blocks), self._current.parent

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(text, self._current.block_tag, self._link_chars))
            self.boxes.append(self._current.box)
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _create_child_element(
    parent: _Element, tag: str, raw_attributes: str, first_block: int
) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    words = {
        tag,
        *(
            word.lower().rstrip(digits)
            for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
        ),
    }
    in_content = parent.in_content or bool(words & _ARTICLE_WORDS)
    is_page_header = (
        bool(words & _HEADER_WORDS)
        and not parent.in_content
        and not words & (_ARTICLE_WORDS - {"main"})
    )
    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )
    return _Element(
        tag,
        parent,
        first_block,
        classes=attributes.get("class", ""),
        block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
        is_article=tag == "article" or attributes.get("role") == "article",
        is_furniture=tag in _BOILERPLATE_TAGS
        or bool(words & _BOILERPLATE_WORDS)
        or is_page_header,
        in_content=in_content,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        is_unread=parent.is_unread or tag in _IGNORED_TAGS or is_hidden,
    )


def _assign_zones(page: _PageParser) -> list[str]:
    """Return each block's zone. An article can only continue in later siblings with the same tag and classes."""
    boilerplate_mask = _coverage_mask(
        [*_find_marked_boilerplate(page), *_find_comment_threads(page)],
        len(page.blocks),
    )
    link_heavy_mask = [2 * block.link_chars > len(block.text) for block in page.blocks]
    weights = [
        (
            0
            if is_boilerplate or is_link_heavy
            else len(block.text) * (10 if len(block.text) >= _LONG_BLOCK_CHARS else 1)
        )
        for block, is_boilerplate, is_link_heavy in zip(
            page.blocks, boilerplate_mask, link_heavy_mask
        )
    ]
    if not any(weights):
        return [
            FURNITURE if is_boilerplate else UNMARKED
            for is_boilerplate in boilerplate_mask
        ]
    # A heading followed by a menu is the site name, not the article title.
    title_indices = [
        i for i, block in enumerate(page.blocks) if block.tag == "h1" and weights[i]
    ]
    title_indices = [
        i for i in title_indices if sum(link_heavy_mask[i + 1 : i + 5]) < 3
    ]
    article = _find_article(page, weights, title_indices)

    # Without article markup, start at the title. A leading unmarked menu means the element wraps the whole page.
    start, zone = article.first, ARTICLE
    if not article.is_article:
        start = next(
            (i for i in title_indices if article.first <= i < article.end), start
        )
        prose_start = next(
            (
                i
                for i in range(start, article.end)
                if weights[i] and _is_prose(page.blocks[i])
            ),
            start,
        )
        if any(
            link_heavy_mask[i] and not boilerplate_mask[i]
            for i in range(article.first, prose_start)
        ):
            zone = UNMARKED
    siblings = [
        other
        for other in page.elements
        if other.classes and other.first > start and other.kind() == article.kind()
    ]
    zones = [
        UNMARKED if in_sibling else FURNITURE
        for in_sibling in _coverage_mask(siblings, len(boilerplate_mask))
    ]
    zones[start : article.end] = [zone] * (article.end - start)
    return [
        FURNITURE if is_boilerplate else zone
        for is_boilerplate, zone in zip(boilerplate_mask, zones)
    ]


def _is_prose(block: Block) -> bool:
    return (
        block.tag in HEADINGS
        or block.tag == "p"
        or len(block.text) >= _LONG_BLOCK_CHARS
    )


def _is_sentence(block: Block) -> bool:
    return len(block.text) >= _LONG_BLOCK_CHARS or block.text[-1] in ".!?"


def _coverage_mask(elements: Iterable[_Element], num_blocks: int) -> list[bool]:
    """Return a mask of the blocks contained in any of the elements."""
    depth_deltas = [0] * (num_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _find_marked_boilerplate(page: _PageParser) -> Iterator[_Element]:
    """Yield elements marked as boilerplate, except any that wrap the title and most of the text."""
    cum_chars = [0, *accumulate(len(block.text) for block in page.blocks)]
    cum_titles = [0, *accumulate(block.tag == "h1" for block in page.blocks)]
    cum_paragraphs = [0, *accumulate(block.tag == "p" for block in page.blocks)]
    for element in filter(lambda element: element.is_furniture, page.elements):
        num_chars, num_titles, num_paragraphs = map(
            element.share, (cum_chars, cum_titles, cum_paragraphs)
        )
        if not (
            0 < num_titles == cum_titles[-1]
            and 2 * num_chars > cum_chars[-1]
            and 2 * num_paragraphs > cum_paragraphs[-1]
        ):
            yield element


def _find_comment_threads(page: _PageParser) -> Iterator[_Element]:
    """Yield unmarked comments: similar siblings after the body text, each with a name or date followed by prose."""
    cum_long_blocks = [
        0,
        *accumulate(len(block.text) >= _LONG_BLOCK_CHARS for block in page.blocks),
    ]
    cum_titles = [0, *accumulate(block.tag == "h1" for block in page.blocks)]
    sibling_groups = defaultdict(list)
    cum_sentences = [
        0,
        *accumulate(block.tag != "li" and _is_sentence(block) for block in page.blocks),
    ]
    for element in page.elements:
        if element.tag in ("article", "div", "li") and element.end > element.first:
            sibling_groups[element.kind()].append(element)

    def is_post(element: _Element) -> bool:
        first_block = page.blocks[element.first]
        has_byline = first_block.tag not in HEADINGS and not _is_sentence(first_block)
        return (
            has_byline
            and element.share(cum_sentences) > 0
            and not element.share(cum_titles)
        )

    for posts in sibling_groups.values():
        if (
            len(posts) > 1
            and cum_long_blocks[posts[0].first]
            and all(map(is_post, posts))
        ):
            section = posts[0].parent
            has_only_posts = section.share(cum_long_blocks) == sum(
                post.share(cum_long_blocks) for post in posts
            )
            yield from (
                [section] if has_only_posts and not section.share(cum_titles) else posts
            )


def _find_article(
    page: _PageParser, weights: list[int], title_indices: list[int]
) -> _Element:
    """Return the explicitly marked article, falling back to the smallest container with enough body text.

    The fallback walks up from the title or, if there is none, from the container with the most direct text.
    A title with two complete paragraphs counts as an article regardless of length.
    """
    body_weights = [
        weight * (block.tag not in HEADINGS)
        for weight, block in zip(weights, page.blocks)
    ]
    cum_weights = [0, *accumulate(body_weights)]
    container_weights = Counter()
    for container, weight in zip(page.boxes, body_weights):
        container_weights[container] += weight
    cum_sentences = [
        0,
        *accumulate(block.tag == "p" and _is_sentence(block) for block in page.blocks),
    ]
    container = max(container_weights, key=container_weights.get)
    title_index = max(
        (i for i in title_indices if i < container.end),
        default=min(title_indices, default=-1),
    )
    min_weight = (
        (cum_weights[-1] - cum_weights[title_index]) / 4
        if title_indices
        else cum_weights[-1] / 3
    )

    def rank(element: _Element) -> tuple[bool, int]:
        return element.first <= title_index < element.end, element.share(cum_weights)

    def is_complete_article(element: _Element) -> bool:
        has_title_and_paragraphs = (
            bool(title_indices) and element.share(cum_sentences) > 1
        )
        has_enough_text = (
            element.share(cum_weights) >= min_weight and element.end - element.first > 1
        )
        return element.tag == "main" or has_title_and_paragraphs or has_enough_text

    if candidates := [
        element
        for element in page.elements
        if element.is_article and rank(element) > (False, min_weight)
    ]:
        return max(candidates, key=rank)
    container = page.boxes[title_index] if title_indices else container
    while container.parent and not is_complete_article(container):
        container = container.parent.box
    return container
