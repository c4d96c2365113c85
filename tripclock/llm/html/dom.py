"""Parse arbitrary, possibly malformed HTML into a tree of visible blocks in linear time."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import product
from typing import NamedTuple

# Block-level tags, grouped by node kind.
TAGS_BY_KIND = {
    "text": "",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "quote": "blockquote pre",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "figure": "figure figcaption",
    "fold": "details",
    "box": "div section center hgroup address",
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form fieldset legend search",
}
# Keywords in attribute values and custom tag names, grouped by the role they hint at.
HINT_KEYWORDS = {
    "content": "article blog body content entry main post prose story text",
    "navigation": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip",
    "header": "banner brand head header logo masthead toolbar top topbar",
    "footer": "bottom colophon contentinfo copyright disclaimer foot footer imprint legal",
    "sidebar": "aside complementary more popular rail recommended related share sharing side "
    "sidebar social tags teaser trending widget",
    "notice": "alert consent cookie cookies dialog gdpr login modal newsletter notice overlay "
    "paywall popup privacy search signup subscribe",
    "advert": "ad ads adsbygoogle adslot adv advert advertisement advertising promo promoted "
    "sponsor sponsored",
    "comment": "comment commentlist comments discussion disqus feedback replies reply respond "
    "responses thread",
}
# Keywords that carry no hint but form compounds with hint keywords, as in "cookiebar".
_NEUTRAL_KEYWORDS = (
    "area bar block box container left list page panel reader right site unit user wrap"
)
_HINT_ATTRIBUTES = (
    "class",
    "id",
    "role",
    "itemprop",
    "aria-label",
    "data-component",
    "data-testid",
)

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(TAGS_BY_KIND.values()) for tag in tags.split()
}
_BIT_BY_HINT = {hint: 1 << bit for bit, hint in enumerate(HINT_KEYWORDS)}
_KEYWORD_BITS = dict.fromkeys(["", *_NEUTRAL_KEYWORDS.split()], 0) | {
    word: _BIT_BY_HINT[hint]
    for hint, words in HINT_KEYWORDS.items()
    for word in words.split()
}
_HINT_BITS_BY_WORD = {
    prefix + suffix: _KEYWORD_BITS[prefix] | _KEYWORD_BITS[suffix]
    for prefix, suffix in product(_KEYWORD_BITS, _KEYWORD_BITS)
} | _KEYWORD_BITS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas label noscript object select svg template video".split()
)
_FORM_CONTROL_TAGS = {"button", "input", "select", "textarea"}
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE)
    for tag in ("iframe", "script", "style", "textarea", "title")
}
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
# Open elements that each start tag implicitly closes. Every block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("p", *_HEADING_TAGS), {"p", *_HEADING_TAGS}),
}

_MARKUP_RE = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | [!?][^>]*+>?
        | (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE_RE = re.compile(
    "|".join([*_HINT_ATTRIBUTES, "data-ad", "style", "hidden"]), re.IGNORECASE
)
# A trailing slash in an unquoted attribute value is part of that value.
_SELF_CLOSING_RE = re.compile(r"""(?<![^\s"'])/\Z""")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_RE = re.compile(r"(?<![^\W_])[^\W\d_]*+\d++[^\W\d_][^\W_]*+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A block in a page's node list, which is stored in pre-order. Only leaves have text.

    Leaves share a ``line`` when an inline ad, which is also a node, splits their text.
    """

    parent: int
    kind: int = 0
    hints: int = 0
    descendants: int = 0
    text: str = ""
    line: int = 0
    link_chars: int = 0
    tags: int = 0
    controls: int = 0


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack, with the index of the node that owns its text."""

    tag: str
    node: int
    is_node: bool
    hidden: bool
    in_link: bool
    inline: bool = False


def _extract_hints(name: str) -> int:
    hints = 0
    for word in _NAME_WORD_RE.findall(_GENERATED_NAME_RE.sub("", name)):
        hints |= _HINT_BITS_BY_WORD.get(word.lower(), 0)
    return hints


def _parse_attributes(source: str) -> tuple[int, bool]:
    """Return an element's ``HINT_KEYWORDS`` bitmask and whether the element is hidden."""
    hints, hidden = 0, False
    for name, *value_groups in (
        _ATTRIBUTE_RE.findall(source) if _RELEVANT_ATTRIBUTE_RE.search(source) else ()
    ):
        name, value = name.lower(), "".join(value_groups)
        if name in _HINT_ATTRIBUTES:
            hints |= _extract_hints(value)
        elif f"{name}-".startswith("data-ad-"):
            hints |= _BIT_BY_HINT["advert"]
        hidden |= name == "hidden" or (
            name == "style" and bool(_HIDDEN_STYLE_RE.search(value))
        )
    return hints, hidden


# Only short attribute strings are cached, since a long one may embed an entire image.
_parse_attributes_cached = lru_cache(maxsize=4096)(_parse_attributes)


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(parent=0, kind=_KIND_BY_TAG["div"])]
        self._stack = [_OpenElement("", 0, True, False, False)]
        self._open = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._line = 0

    def add_text(self, source: str) -> None:
        current = self._stack[-1]
        if not current.hidden:
            text = (
                unescape(_LONG_CHARREF_RE.sub(r"&#\1", source))
                if "&" in source
                else source
            )
            self._run.append(text)
            if current.in_link:
                self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        # Treat a custom element, such as <cookie-banner>, as a block if it has a non-content hint.
        tag_hints = _extract_hints(tag) & ~_BIT_BY_HINT["content"] if "-" in tag else 0
        kind = _KIND_BY_TAG.get("div" if tag_hints else tag)
        if kind is not None:
            self._end_implied(_IMPLIED_END_TAGS.get(tag, {"p"}))
        elif tag == "a" and self._stack[-1].tag == "a":
            self._pop()
        current = self._stack[-1]
        self.nodes[current.node].tags += 1
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[current.node].controls += 1
        if tag in _VOID_TAGS or (
            tag not in _KIND_BY_TAG and attributes.endswith("/") and tag != "a"
        ):
            if tag in ("br", "hr") and not current.hidden:
                self._flush(current.node)
            return
        parse = _parse_attributes_cached if len(attributes) < 200 else _parse_attributes
        hints, hidden = parse(attributes)
        hidden = hidden or current.hidden or tag in _SKIPPED_TAGS
        in_link = "href" in attributes.lower() if tag == "a" else current.in_link
        inline = kind is None
        if not hidden and (not inline or hints & _BIT_BY_HINT["advert"]):
            self._flush(current.node, inline=inline)
            kind = _KIND_BY_TAG["div"] if inline else kind
            self._push(_OpenElement(tag, len(self.nodes), True, False, in_link, inline))
            self.nodes.append(Node(current.node, kind, hints | tag_hints))
        elif hidden or tag == "a" or self._open[tag]:
            self._push(
                _OpenElement(
                    tag, current.node, False, hidden, in_link, inline and not hidden
                )
            )

    def end(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._flush(self._stack[-1].node)

    def finish(self) -> list[Node]:
        while len(self._stack) > 1:
            self._pop()
        self._flush(0)
        self.nodes[0].descendants = len(self.nodes) - 1
        return self.nodes

    def _end_implied(self, tags: set[str]) -> None:
        stack = self._stack
        while stack[-1].tag in tags or (stack[-1].inline and stack[-2].tag in tags):
            self._pop()

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open[element.tag] += 1

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element.is_node:
            node = self.nodes[element.node]
            self._flush(
                element.node, node if node is self.nodes[-1] else None, element.inline
            )
            node.descendants = len(self.nodes) - 1 - element.node
            if not node.text and not node.descendants:
                self.nodes[self.nodes.pop().parent].controls += node.controls
        return element.tag

    def _flush(
        self, parent: int, target: Node | None = None, inline: bool = False
    ) -> None:
        """Flush buffered inline text to ``target``, or to a new leaf if no target is given."""
        line = self._line
        self._line += not inline
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            if target is None:
                self.nodes.append(target := Node(parent))
            target.text, target.line, target.link_chars = (
                text,
                line,
                min(self._link_chars, len(text)),
            )
        self._run, self._link_chars = [], 0


def parse_blocks(html: str) -> list[Node]:
    """Parse a page into blocks in document order, starting with the root node.

    Character references are decoded and whitespace is collapsed. A line break ends a block.
    Scripts, styles, form controls, hidden elements and blocks without text are omitted.
    """
    builder = _TreeBuilder()
    position = int(html.startswith("\ufeff"))
    while markup := _MARKUP_RE.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if closing:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.start(tag, attributes)
        elif not _SELF_CLOSING_RE.search(attributes):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.add_text(html[position:])
    return builder.finish()
