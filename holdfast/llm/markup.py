"""Parse a web page into a stream of tag and word tokens, with the words grouped into text blocks.

The stream ends with the page's *outline*: a copy of its block tags, and one placeholder for each block. Outlines
repeat across a host's pages even when their text differs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate, batched

# Elements that end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements without content, and elements implicitly closed by the next start tag of the same name.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
ITEM_TAGS = frozenset("dd dt li td th tr".split())
# Elements that mark up inline text within a block.
INLINE_TAGS = frozenset(
    "a abbr b cite code em font i ins label mark q s small span strong sub sup time u".split()
)
# Tags, and class, id or role keywords, that mark content as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)
# Layout-only keywords. Combined with any other word, as in "comments-open", a boilerplate keyword is only a hint.
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box button buttons container inner item items left link links list main page panel "
    "posts primary right secondary section site slot top unit widget wrap wrapper".split()
)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>?""",
    re.DOTALL | re.IGNORECASE,
)
_LABEL = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
_HIDDEN = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b(?!-)"""
)
# A class such as "has-sidebar" or "tag-social" describes the article's surroundings or subject.
_DESCRIPTIVE = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S+")

_MAIN = 1
_ARTICLE = 2
_FURNITURE = 4
_FORM = 8
_LINK = 16
_HEADLINE = 32
_CONTENT = _MAIN | _ARTICLE
# How strongly an element's labels (class, id or role) indicate boilerplate.
_UNNAMED, _HINTED, _NAMED = range(3)
_PLACEHOLDER = "< >"
_TAG_FLAGS = {"article": _ARTICLE, "form": _FORM, "a": _LINK, "h1": _HEADLINE}


@dataclass(slots=True)
class Element:
    """An element spanning blocks ``[first, end)``. Its start tag is at index ``place`` in the outline."""

    naming: int
    place: int
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """A paragraph, heading, list item or similar, with word count ``words`` and a placeholder at outline index ``place``.

    ``marked`` ranks how strongly the markup indicates content: 0, 1 in a main element, 2 in an article, 3 in both. ``hint``
    is the outline index of an ancestor whose label hints at boilerplate, or -1.
    """

    marked: int
    headline: bool
    place: int
    words: int = 0
    linked_words: int = 0
    hint: int = -1


def _classify_label(label: str) -> int:
    words = set() if _DESCRIPTIVE.match(label) else set(re.findall("[a-z]+", label))
    if not words & BOILERPLATE_NAMES:
        return _UNNAMED
    return _NAMED if words <= BOILERPLATE_NAMES | LAYOUT_NAMES else _HINTED


@lru_cache(maxsize=4096)
def _classify_element(name: str, attributes: str) -> tuple[int, int, str, bool]:
    """Return an element's content flags, its boilerplate label level, its outline token, and whether it is a header."""
    attributes = attributes.lower()
    if name in ("html", "body"):
        return 0, _UNNAMED, f"< {name} ", False
    if name == "main" or re.search(r"""\brole\s*=\s*["']?main\b""", attributes):
        return _MAIN, _UNNAMED, f"< {name} ", False
    labels = " ".join("".join(groups) for groups in _LABEL.findall(attributes)).split()
    hints = re.sub(
        "[0-9]+",
        "",
        " ".join(label for label in labels if _classify_label(label) == _HINTED),
    )
    flags = (
        _FURNITURE
        if name in BOILERPLATE_TAGS or _HIDDEN.search(attributes)
        else _TAG_FLAGS.get(name, 0)
    )
    words = re.findall(
        "[a-z]+", " ".join(label for label in labels if not _DESCRIPTIVE.match(label))
    )
    return (
        flags,
        max(map(_classify_label, labels), default=_UNNAMED),
        f"< {name} {hints}",
        "header" in (name, *words),
    )


def _find_outermost_elements(
    elements: list[Element], num_blocks: int
) -> list[Element | None]:
    """Return each block's outermost ancestor among ``elements``, which must be in document order."""
    ancestors: list[Element | None] = [None] * num_blocks
    for element in elements:
        if element.first < element.end and ancestors[element.first] is None:
            ancestors[element.first : element.end] = [element] * (
                element.end - element.first
            )
    return ancestors


class Page:
    """A parsed page: ``tokens`` in document order, outline tokens from ``outline_start``, and the blocks' token ``runs``.

    A run is a (start, end, block index) tuple. Runs exclude tags and any words that the markup identifies as
    boilerplate. Scripts, styles and HTML comments produce no tokens. Malformed markup is parsed leniently: an end
    tag closes everything still open inside its element, and an unmatched one is ignored. ``glued`` lists the indices
    of tokens that continue a word split by a tag.
    """

    def __init__(self, html: str) -> None:
        self.tokens: list[str] = []
        self.runs: list[tuple[int, int, int]] = []
        self.glued: list[int] = []
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._outline: list[str] = []
        # Stack of open elements: (tag name, flags, nearest block tag including itself, Element record).
        self._open: list[tuple[str, int, str, Element | None]] = [("", 0, "", None)]
        self._open_names: dict[str, int] = {}
        self._in_block = self._in_word = self._has_main = False

        *parts, trailing_text = _MARKUP.split(html)
        for text, _, closing_slash, name, attributes in batched(
            parts, 1 + _MARKUP.groups
        ):
            if text:
                self._text(text)
            if closing_slash:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name.lower(), attributes)
        self._text(trailing_text)
        while len(self._open) > 1:
            self._close(self._open[-1][0])

        self._apply_names()
        self.outline_start = len(self.tokens)
        self.tokens += self._outline

    def _apply_names(self) -> None:
        """Drop blocks inside elements labelled as boilerplate, and record hints on the remaining blocks.

        An element is exempt if it contains the page's main content: the article's headline, a headline together
        with most of the words, or the longest remaining block.
        """
        blocks = self.blocks
        block_indices = range(len(self.blocks))
        cum_words = [0, *accumulate(block.words for block in blocks)]
        cum_headlines = [0, *accumulate(block.headline for block in blocks)]

        def exclude_ancestors(
            elements: list[Element], protected_blocks: list[int]
        ) -> list[Element]:
            return [
                element
                for element in elements
                if not any(element.first <= i < element.end for i in protected_blocks)
            ]

        def contains_main_content(element: Element) -> bool:
            first, end = element.first, element.end
            return (
                cum_headlines[first] < cum_headlines[end]
                and 2 * (cum_words[end] - cum_words[first]) > cum_words[-1]
            )

        candidates = [
            element
            for element in self.elements
            if element.naming and not contains_main_content(element)
        ]
        candidates = exclude_ancestors(
            candidates,
            [i for i in block_indices if blocks[i].headline and blocks[i].marked][:1],
        )
        if not candidates or not blocks:
            return
        boilerplate = _find_outermost_elements(
            [element for element in candidates if element.naming == _NAMED], len(blocks)
        )
        longest = max(
            block_indices,
            key=lambda i: (not boilerplate[i], blocks[i].marked, blocks[i].words),
        )
        if not boilerplate[longest] or blocks[longest].marked:
            candidates = exclude_ancestors(candidates, [longest])

        boilerplate, hinted = (
            _find_outermost_elements(
                [e for e in candidates if e.naming == level], len(blocks)
            )
            for level in (_NAMED, _HINTED)
        )
        for block, element in zip(blocks, hinted, strict=True):
            block.hint = element.place if element else -1
        new_indices = [0, *accumulate(int(element is None) for element in boilerplate)]
        self.blocks = [blocks[i] for i in block_indices if not boilerplate[i]]
        self.runs = [
            (start, end, new_indices[i])
            for start, end, i in self.runs
            if not boilerplate[i]
        ]
        for element in self.elements:
            element.first, element.end = (
                new_indices[element.first],
                new_indices[element.end],
            )

    def _end_tag(self, name: str) -> None:
        self.tokens.append(f"</ {name}")
        if name in BLOCK_TAGS:
            self._in_block = self._in_word = False
            self._outline.append(f"</ {name} ")
        self._close(name)

    def _start_tag(self, name: str, attributes: str) -> None:
        self.tokens.append(f"< {name}")
        if name in BLOCK_TAGS:
            self._in_block = self._in_word = False
            if self._open[-1][2] == "p" and name != "br":
                self._close("p")
        if name == "a" or name in ITEM_TAGS and self._open[-1][2] == name:
            self._close(name)
        if name in VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return

        _, inherited_flags, enclosing_tag, _ = self._open[-1]
        flags, label_level, token, is_header = _classify_element(name, attributes)
        if is_header and not inherited_flags & _CONTENT:
            flags = flags | _FURNITURE * (name == "header")
            label_level = _NAMED
        if flags & _CONTENT:
            # Some sites wrap the whole page in a form, or in a layout element named after its sidebar.
            if flags & _MAIN and not self._has_main:
                self._has_main = True
                for ancestor in filter(None, (entry[-1] for entry in self._open)):
                    ancestor.naming = _UNNAMED
            inherited_flags &= ~(_FORM | _FURNITURE if flags & _MAIN else _FORM)

        element = None
        if label_level == _NAMED and name in INLINE_TAGS:
            flags |= _FURNITURE
        elif name in BLOCK_TAGS or label_level and name not in INLINE_TAGS:
            self._in_block = self._in_word = False
            self.elements.append(
                element := Element(label_level, len(self._outline), len(self.blocks))
            )
            self._outline.append(token)
        self._open.append(
            (
                name,
                inherited_flags | flags,
                name if name in BLOCK_TAGS else enclosing_tag,
                element,
            )
        )
        self._open_names[name] = self._open_names.get(name, 0) + 1

    def _close(self, name: str) -> None:
        closed_tag = None if self._open_names.get(name) else name
        while closed_tag != name:
            closed_tag, _, _, element = self._open.pop()
            self._open_names[closed_tag] -= 1
            if element:
                element.end = len(self.blocks)
                self._in_block = self._in_word = False

    def _text(self, raw: str) -> None:
        # A decimal character reference with thousands of digits is invalid, and too long to parse as an integer.
        text = unescape(re.sub(r"&#\d{100,};?", "�", raw)) if "&" in raw else raw
        words = text.split()
        flags = self._open[-1][1]
        start = len(self.tokens)
        self.tokens += words
        if flags & (_FURNITURE | _FORM) or not words:
            self._in_word = self._in_word and not text
            return
        if not self._in_block:
            self.blocks.append(
                Block(flags & _CONTENT, bool(flags & _HEADLINE), len(self._outline))
            )
            self._outline.append(_PLACEHOLDER)
        block = self.blocks[-1]
        continues_word = self._in_word and not text[0].isspace()
        if continues_word:
            self.glued.append(start)
        self.runs.append((start, len(self.tokens), len(self.blocks) - 1))
        block.words += len(words) - continues_word
        block.linked_words += len(words) - continues_word if flags & _LINK else 0
        self._in_block, self._in_word = True, not text[-1].isspace()
