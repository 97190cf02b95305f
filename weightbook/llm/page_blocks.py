"""Parse an HTML page into a sequence of leaf text blocks and a tree of enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

CONTENT = "content"

# The page role implied by each semantic tag.
_TAG_ROLES = {
    "article": CONTENT,
    "main": CONTENT,
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
    "button": "form",
    "label": "form",
    "select": "form",
    "textarea": "form",
}

# Keywords that commonly identify each role in class, id and role attributes.
ROLE_WORDS = {
    CONTENT: "article content main post entry story text prose".split(),
    "menu": "nav navigation menu breadcrumb breadcrumbs pagination pager toolbar tags".split(),
    "header": "header masthead topbar logo branding byline dateline meta".split(),
    "footer": "footer foot contentinfo copyright legal colophon bio".split(),
    "sidebar": "sidebar side aside complementary widget related recommended share social".split(),
    "notice": "notice cookie cookies consent gdpr alert banner popup modal dialog".split()
    + "disclaimer paywall".split(),
    "advert": "ad ads adsbygoogle advert adverts advertisement sponsor sponsored promo".split(),
    "form": "form newsletter subscribe signup login search".split(),
    "comments": "comment comments reply replies discussion respond responses disqus".split(),
}

_BLOCK_TAGS = frozenset(_TAG_ROLES) | frozenset(
    "address blockquote caption center dd details div dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hgroup legend li ol option p pre section summary table td th tr ul".split()
)
CONTAINER_TAGS = frozenset(_TAG_ROLES) | {"body", "center", "div", "section", "td"}
_BOX_TAGS = frozenset({"ins", "span"})

# End-tag patterns for elements whose content is not rendered as text.
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "script style title noscript template svg iframe object canvas audio video".split()
}

# Matches a comment, declaration or tag. As in browsers, an unclosed one consumes the rest of the
# page. The standard library's parser retries at every "<" instead, which can take hours.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | (?:[!?]|/[^a-zA-Z>])[^>]*+>?
           | (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

_WORD_ROLES = {word: role for role, words in ROLE_WORDS.items() for word in words}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier names such as "has-comments" or "category-social" do not indicate an element's role.
_MODIFIER = re.compile(
    r"(?<!\S)(?:(?:has|no|with|tag|category|text)[-_]\S*|\S*[-_](?:open|closed|enabled)(?!\S))"
)
# Prefixes and suffixes attached to a role keyword, as in "sitefooter" or "commentlist".
_AFFIX = re.compile(
    r"^(?:site|page|main|top|left|right)|(?:area|bar|box|links|list|wrap)$"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """A block-level element spanning the block indices ``[first, stop)``."""

    tag: str
    roles: frozenset[str]
    parent: "Element | None"
    first: int
    stop: int = 0
    class_name: str = ""

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index < self.stop


@dataclass
class Block:
    """The text between two block-level tags, with whitespace collapsed."""

    text: str
    link_chars: int
    element: Element


class Page:
    """A page's ``blocks`` and ``elements`` in document order. Malformed HTML is tolerated."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("body", frozenset(), None, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._hidden_spans = 0
        pos = 0
        while match := _MARKUP.search(html, pos):
            self._add_text(html[pos : match.start()])
            pos = match.end()
            tag = (match["tag"] or "").lower()
            if match["end"]:
                self._end_tag(tag)
            elif tag in _NON_RENDERED_END_PATTERNS and not match["attributes"].endswith(
                "/"
            ):
                pos = _NON_RENDERED_END_PATTERNS[tag].search(html, pos).start()
            else:
                self._start_tag(tag, match["attributes"])
        self._add_text(html[pos:])
        self._end_block()
        while self._current:
            self._end_element()

    def _add_text(self, text: str) -> None:
        if text and not self._hidden_spans and (self._pieces or not text.isspace()):
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            if self._in_link:
                self._link_chars += len(text.strip())

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._current.tag == "p" or self._current.tag in _IMPLIED_ENDS.get(
                tag, ()
            ):
                self._end_element()
            attrs = _parse_attributes(raw_attrs)
            self._start_element(tag, _infer_roles(tag, attrs), attrs.get("class", ""))
        elif tag == "span" and (
            self._hidden_spans or _is_hidden(_parse_attributes(raw_attrs))
        ):
            self._hidden_spans += 1
        elif (
            tag in _BOX_TAGS
            and self._current.tag in CONTAINER_TAGS
            and not self._pieces
        ):
            # Between paragraphs, treat an inline element with a boilerplate role as block-level.
            if roles := _infer_roles(tag, _parse_attributes(raw_attrs)) - {CONTENT}:
                self._start_element(tag, roles)
        elif tag == "a":
            self._in_link = "href" in raw_attrs.lower()
        elif tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag == "span" and self._hidden_spans:
            self._hidden_spans -= 1
        elif tag in _BLOCK_TAGS or self._open[tag]:
            self._end_block()
            while self._open[tag] and self._end_element() != tag:
                pass

    def _start_element(
        self, tag: str, roles: frozenset[str], class_name: str = ""
    ) -> None:
        self._current = Element(
            tag, roles, self._current, len(self.blocks), class_name=class_name
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _end_element(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.stop = len(self.blocks)
        self._open[closed.tag] -= 1
        return closed.tag

    def _end_block(self) -> None:
        self._hidden_spans = 0
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._link_chars, self._current))
            self._pieces, self._link_chars = [], 0


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))


def _infer_roles(tag: str, attrs: dict[str, str]) -> frozenset[str]:
    roles = {_TAG_ROLES.get(tag)}
    for name, value in attrs.items():
        if (
            name in ("class", "id", "role", "itemprop")
            or name == "aria-label"
            and " " not in value
        ):
            for word in map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", value))):
                roles.add(
                    _WORD_ROLES.get(word) or _WORD_ROLES.get(_AFFIX.sub("", word))
                )
    if attrs and (_is_hidden(attrs) or attrs.get("aria-hidden") == "true"):
        roles.add("notice")
    roles.discard(None)
    # Boilerplate roles take precedence over content, as in "comment-text" or "main-menu".
    return frozenset(roles - {CONTENT} or roles)
