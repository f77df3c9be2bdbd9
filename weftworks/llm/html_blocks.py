"""Parses HTML, including malformed markup, into a flat list of visible text blocks."""

import re
from collections import Counter
from functools import reduce
from html.parser import HTMLParser
from operator import and_
from typing import NamedTuple

# Inline elements continue the current text block. All other visible elements end it.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio canvas datalist iframe noscript object script select style svg template textarea title
    video""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure text rather than page layout. They inherit their parent's container.
_TEXT_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies search share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
# Maps elements whose end tag may be omitted to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_HIDDEN, _LINK, _HEADING, _ARTICLE, _FURNITURE = (1 << bit for bit in range(5))
# Matches Unicode whitespace, except single ASCII spaces, which need no replacement.
_COLLAPSIBLE_WHITESPACE = re.compile(r"[^\S\x1c-\x1f]{2,}|[^\S\x1c-\x20]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S*")
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies|responses|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """The text between two block-level tags, with features from the surrounding markup.

    ``in_furniture`` flags boilerplate. The main container is the one with the most non-link words.
    """

    text: str
    words: int
    link_density: float
    is_heading: bool
    in_article: bool
    in_furniture: bool
    in_main_container: bool = False


def flatten(html: str) -> list[Block]:
    """Return text blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    parser.close()
    parser.end_block()

    word_counts = Counter()
    for container, block in parser.blocks:
        word_counts[container] += (
            block.words * (1 - block.link_density) * (not block.in_furniture)
        )
    main_containers = {container for container, _ in (+word_counts).most_common(1)}
    return [
        Block(*block[:-1], container in main_containers)
        for container, block in parser.blocks
    ]


class _Element(NamedTuple):
    """An open element, its bit flags, and its nearest enclosing block-level element and container."""

    tag: str
    marks: int
    block: str
    container: tuple[int, int]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[tuple[int, int], Block]] = []
        self._comments_have_begun = False
        self._runs: list[tuple[str, int]] = []
        self._open = [_Element("", 0, "", (0, 0))]
        self._open_count = Counter()

    def handle_starttag(self, tag, attrs):
        if _ends_block(tag):
            self.end_block()
            while (
                open_block := self._open[-1].block
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_block, ()):
                self._close(open_block)
        elif tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._close(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            _, flags, block, container = self._open[-1]
            if tag not in _INLINE_TAGS:
                block = tag
                container = container if tag in _TEXT_BLOCK_TAGS else self.getpos()
            self._open.append(
                _Element(tag, _compute_flags(tag, dict(attrs), flags), block, container)
            )
            self._open_count[tag] += 1

    def handle_endtag(self, tag):
        if _ends_block(tag):
            self.end_block()
        if self._open_count[tag] and (
            tag not in _INLINE_TAGS or not self._has_block_inside(tag)
        ):
            self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].marks & _HIDDEN:
            self._runs.append((data, self._open[-1].marks))

    def end_block(self):
        if not self._runs or self._open[-1].block in _INVISIBLE_TAGS:
            return
        runs, self._runs = self._runs, []
        visible = [
            (len(data.strip()), flags) for data, flags in runs if not data.isspace()
        ]
        if not all(flags & _FURNITURE for _, flags in visible):
            runs = [
                (" " if flags & _FURNITURE else data, flags) for data, flags in runs
            ]
        text = "".join(data for data, _ in runs)
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        if text := text.strip(" "):
            link_chars = sum(length for length, flags in visible if flags & _LINK)
            self._add_block(
                text, link_chars, reduce(and_, (flags for _, flags in visible or runs))
            )

    def _add_block(self, text: str, link_chars: int, flags: int):
        # Inside article markup, require a count to tell user comments from a section titled "Comments".
        if flags & _HEADING and self.blocks and _COMMENTS_HEADING.fullmatch(text):
            self._comments_have_begun |= not flags & _ARTICLE or any(
                map(str.isdigit, text)
            )
        block = Block(
            text,
            words=text.count(" ") + 1,
            link_density=min(link_chars / len(text), 1),
            is_heading=bool(flags & _HEADING),
            in_article=bool(flags & _ARTICLE),
            in_furniture=bool(flags & _FURNITURE) or self._comments_have_begun,
        )
        self.blocks.append((self._open[-1].container, block))

    def _has_block_inside(self, tag: str) -> bool:
        """Return whether an inline end tag is misnested and must not close the open block."""
        return tag != "a" and self._open[-1].tag not in _INLINE_TAGS

    def _close(self, tag: str):
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._open_count[closed_tag] -= 1


def _ends_block(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS


def _compute_flags(
    tag: str, attributes: dict[str, str | None], parent_flags: int
) -> int:
    """Compute an element's bit flags from its tag, its attributes and its parent's flags."""
    is_hidden = tag in _INVISIBLE_TAGS
    is_boilerplate = tag in _BOILERPLATE_TAGS
    is_main = tag == "main"
    is_header = tag == "header"
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        words = {
            word.lower() for word in _NAME_WORD.findall(_STATE_NAME.sub("", names))
        }
        is_boilerplate |= not words.isdisjoint(_BOILERPLATE_WORDS)
        is_header |= "header" in words
        is_main |= (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        style = attributes.get("style") or ""
        is_hidden |= "hidden" in attributes or bool(_HIDDEN_STYLE.search(style))
    # A header inside an article holds the headline, so it is not boilerplate. Main content clears
    # the inherited boilerplate flag because some sites wrap the whole page in a form.
    is_boilerplate |= is_header and not parent_flags & _ARTICLE
    return (
        parent_flags & ~(_FURNITURE * is_main)
        | _HIDDEN * is_hidden
        | _LINK * (tag == "a" and "href" in attributes)
        | _HEADING * (tag in _HEADING_TAGS)
        | _ARTICLE * (is_main or tag == "article")
        | _FURNITURE * is_boilerplate
    )
