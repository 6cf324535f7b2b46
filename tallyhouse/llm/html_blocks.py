"""A lenient HTML parser that splits a page into leaf text blocks, each with flags describing its tag path."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from tallyhouse.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Tags that end a text block, keyed by the flag they set on the path of all their descendants.
_BLOCK_TAGS = {
    "article": "article",
    "main": "main",
    "section": "section",
    "navigation": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside",
    "notice": "dialog",
    "form": "form fieldset",
    "control": "button label legend option",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "paragraph": "p",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr th td",
    "quote": "blockquote pre",
    "figure": "figure figcaption",
    "division": "div center details hgroup",
}

# Keywords in a class, id or role attribute, keyed by the flag they set.
_ATTRIBUTE_HINTS = {
    "content": "article content entry main post story",
    "navigation": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "header": "header masthead topbar",
    "footer": "contentinfo copyright foot footer legal",
    "aside": "aside complementary popular rail recommended related share sharing side sidebar social tags widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "form": "form login newsletter search signup subscribe",
}

BLOCK_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate(
        dict.fromkeys([*_BLOCK_TAGS, *_ATTRIBUTE_HINTS, "link", "hidden"])
    )
}
CONTENT_MASK = BLOCK_FLAGS["article"] | BLOCK_FLAGS["main"] | BLOCK_FLAGS["content"]

_TAG_FLAGS = {
    tag: BLOCK_FLAGS[name] for name, tags in _BLOCK_TAGS.items() for tag in tags.split()
}
_HINT_FLAGS = {
    word: BLOCK_FLAGS[name]
    for name, words in _ATTRIBUTE_HINTS.items()
    for word in words.split()
}
_BREAK_TAGS = {"br", "hr", "body", "html"}
_VOID_TAGS = set(
    "area base col embed head img input link meta param source track wbr".split()
)
_NON_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "iframe noscript script select style svg template textarea title".split()
}
_IMPLICITLY_CLOSED_TAGS = {"li", "dt", "dd", "td", "th", "option"}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL,
)
_HINT_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HINT_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(r"""\shidden(?![\w-])|display\s*:\s*none""", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """An open element, with flags for its full `path` and for the path from the nearest content element (`near`)."""

    tag: str
    path: int
    near: int
    parent: "Element | None"
    characters: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. `closed` and `opened` count the block tags since the previous block."""

    text: str
    path: int
    near: int
    link_share: float
    closed: int
    opened: int
    container: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in page order, with character references decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BREAK_TAGS:
            parser.end_block()
        elif closing_slash:
            parser.close(tag)
        elif tag in _NON_TEXT_END_PATTERNS:
            if not attributes.endswith("/"):
                end_tag = _NON_TEXT_END_PATTERNS[tag].search(html, position)
                position = end_tag.end() if end_tag else len(html)
        elif tag not in _VOID_TAGS:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._current = Element("", 0, 0, None)
        self._holders = [self._current]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, Element]] = []
        self._closed = self._opened = 0

    def add_text(self, text: str) -> None:
        self._runs.append((_unescape(text), self._current))

    def open(self, tag: str, attributes: str) -> None:
        flags = _TAG_FLAGS.get(tag, 0)
        if flags:
            self.close("p")
            if (
                tag in _IMPLICITLY_CLOSED_TAGS
                and self._holders[-1].tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close(self._holders[-1].tag)
            self._opened += 1
        elif tag == "a":
            flags = BLOCK_FLAGS["link"]
        if attributes:
            flags |= _get_attribute_flags(attributes)
        parent = self._current
        self._current = Element(
            tag,
            parent.path | flags,
            flags if flags & CONTENT_MASK else parent.near | flags,
            parent,
        )
        self._open_tags[tag] += 1
        if tag in _TAG_FLAGS:
            self._holders.append(self._current)

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag and its descendants. Inline tags never close block elements."""
        is_block = tag in _TAG_FLAGS
        if is_block:
            self.end_block()
        while self._open_tags[tag]:
            element = self._current
            if element.tag in _TAG_FLAGS:
                if not is_block:
                    return
                self._holders.pop()
                self._closed += 1
            self._current = element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def end_block(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        raw_text = "".join([run for run, _ in runs])
        if not (text := " ".join(raw_text.split())):
            return
        path, near, link_chars = -1, -1, 0
        for run, element in runs:
            if run.strip():
                path = path & element.path
                near = near & element.near
                link_chars += len(run) * bool(element.path & BLOCK_FLAGS["link"])
        container = self._holders[-min(2, len(self._holders))]
        container.characters += len(text)
        self.blocks.append(
            Block(
                text,
                path,
                near,
                link_chars / len(raw_text),
                self._closed,
                self._opened,
                container,
            )
        )
        self._closed = self._opened = 0


def _get_attribute_flags(attributes: str) -> int:
    flags = BLOCK_FLAGS["hidden"] if _HIDDEN_PATTERN.search(attributes) else 0
    for value in _HINT_ATTRIBUTE_PATTERN.findall(attributes):
        for word in _HINT_WORD_PATTERN.findall(value):
            flags |= _HINT_FLAGS.get(word.lower(), 0)
    return flags


def _unescape(text: str) -> str:
    if "&" not in text:
        return text
    # A numeric reference with thousands of digits exceeds Python's int conversion limit and is not a valid character.
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))
