"""Tokenize an HTML page into a flat sequence of tag and text tokens with model features.

A feature combines the token kind with the page zone that contains the token, such as
`word/article` or `container/furniture`. There are fewer than fifty distinct features.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

CONTENT_START = "<!--content-->"
CONTENT_END = "<!--/content-->"
# Text that the site marks as a menu, ad or similar is treated as markup and never extracted.
BOILERPLATE_ZONES = ("furniture", "inset")

# HTML elements grouped by their effect on text flow. All other elements are inline.
_ELEMENTS_BY_KIND = {
    "link": "a",
    "break": "br",
    "paragraph": "p pre blockquote h1 h2 h3 h4 h5 h6 hr figure figcaption address",
    "list": "ul ol li dl dt dd table caption thead tbody tfoot tr th td",
    "container": "html body div section main article header footer nav aside menu form fieldset "
    "dialog details summary center hgroup",
}
_KIND_BY_ELEMENT = {
    name: kind for kind, names in _ELEMENTS_BY_KIND.items() for name in names.split()
}
_BLOCK_KINDS = {"paragraph", "list", "container"}
_VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": {name for name, kind in _KIND_BY_ELEMENT.items() if kind in _BLOCK_KINDS},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Elements and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_ELEMENTS = set(
    "aside button dialog footer form menu nav noscript select svg".split()
)
_BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    share sidebar signup social sponsor sponsored subscribe topbar trending""".split()
)
# Site headers require an exact name match because an article can have its own header.
_SITE_HEADERS = {"header", "site-header"}
# A class such as `has-sidebar` or `tag-social` describes the layout or topic of the content.
_CONTENT_PREFIXES = ("has-", "with-", "no-", "category-", "tag-")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|template|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Eight digits already exceed the Unicode range, and Python rejects integers with thousands.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_PARTS = re.compile(r"[a-z]+")


class Token(NamedTuple):
    """A tag or the text between two tags. `size` is 1 for a tag and the word count for text."""

    kind: str
    zone: str
    size: int
    text: str
    labelled_content: bool

    @property
    def ends_block(self) -> bool:
        """Whether this token is a block boundary."""
        return self.kind in _BLOCK_KINDS


def _is_boilerplate(name: str, attributes: str) -> bool:
    if name in _BOILERPLATE_ELEMENTS:
        return True
    if not attributes or name in ("html", "body", "main", "a"):
        return False
    for key, *value_groups in _ATTRIBUTE.findall(attributes.lower()):
        value = "".join(value_groups)
        if (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "")
        ):
            return True
        if key in ("class", "id", "role"):
            names = [
                name for name in value.split() if not name.startswith(_CONTENT_PREFIXES)
            ]
            parts = _NAME_PARTS.findall(" ".join(names))
            if _BOILERPLATE_NAMES.intersection(parts) or _SITE_HEADERS.intersection(
                names
            ):
                return True
    return False


def _resolve_child_zone(zone: str, name: str, attributes: str) -> str:
    """Return `page`, `main` or `article`, or for boilerplate `furniture` (`inset` in an article).

    A `main` element does not inherit a boilerplate zone, e.g. from a form wrapping the whole page.
    """
    if zone in BOILERPLATE_ZONES and name != "main":
        return zone
    if _is_boilerplate(name, attributes) or name == "header" and zone == "page":
        return "inset" if zone == "article" else "furniture"
    return name if name in ("article", "main") and zone != "article" else zone


class _OpenElementStack:
    """Stack of open elements at the current parse position. Unmatched end tags are ignored.

    A boilerplate element's tags belong to its own zone; an article's tags to the parent zone.
    """

    def __init__(self) -> None:
        self._stack = [("", "page")]
        self._depths = Counter()

    @property
    def zone(self) -> str:
        return self._stack[-1][1]

    def start(self, name: str, attributes: str) -> str:
        """Open an element and return the zone of its start tag."""
        while name in _IMPLICITLY_CLOSED_BY.get(self._stack[-1][0], ()):
            self.end(self._stack[-1][0])
        parent_zone = self.zone
        zone = _resolve_child_zone(self.zone, name, attributes)
        if name not in _VOID_ELEMENTS and not attributes.endswith(('"/', "'/", " /")):
            self._stack.append((name, zone))
            self._depths[name] += 1
        return zone if zone in BOILERPLATE_ZONES else parent_zone

    def end(self, name: str) -> str:
        """Close an element and any open descendants, and return the zone of its end tag."""
        zone, depth = self.zone, self._depths[name]
        while depth and self._depths[name] == depth:
            closed_name, zone = self._stack.pop()
            self._depths[closed_name] -= 1
        return zone if zone in BOILERPLATE_ZONES else self.zone


def _find_article_start(page: str) -> int:
    start_tags = (tag for tag in _MARKUP.finditer(page) if tag[3] and not tag[2])
    return next((tag.start() for tag in start_tags if tag[3].lower() == "article"), 0)


def tokenize_page(page: str) -> list[Token]:
    """Tokenize a page in document order and linear time, skipping scripts, styles and comments.

    If every word is in a boilerplate zone (e.g. after an unclosed menu), tokenization restarts at
    the page's first `article` element.
    """
    tokens, elements, in_content, position = [], _OpenElementStack(), False, 0

    def add_text(raw: str) -> None:
        text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        tokens.append(Token("word", elements.zone, len(text.split()), text, in_content))

    for match in _MARKUP.finditer(page):
        if match.start() > position:
            add_text(page[position : match.start()])
        position = match.end()
        _, closing, name, attributes = match.groups()
        if name:
            name = name.lower()
            zone = elements.end(name) if closing else elements.start(name, attributes)
            kind = _KIND_BY_ELEMENT.get(name, "inline")
            tokens.append(
                Token(kind, zone, 1, " " if kind == "break" else "", in_content)
            )
        elif match[0] in (CONTENT_START, CONTENT_END):
            in_content = match[0] == CONTENT_START
    add_text(page[position:])

    zones = {token.zone for token in tokens if token.kind == "word" and token.size}
    if zones.issubset(BOILERPLATE_ZONES) and (start := _find_article_start(page)):
        return tokenize_page(page[start:])
    # If the page marks its main content explicitly, being outside that content is also a feature.
    outer_zones = (
        {"page", "main"} if "article" in zones else {"page"} if "main" in zones else ()
    )
    return [
        token._replace(zone="beside") if token.zone in outer_zones else token
        for token in tokens
    ]
