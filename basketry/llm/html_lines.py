"""Strip the markup from an HTML page, producing one line per text block. Runs in linear time on any input."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by their effect on the surrounding text.
_LAYOUT_TAGS = frozenset("article body center div form html main section td".split())
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 "
    "header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}
_CAPTION_TAGS = _HEADING_TAGS | {"caption", "th", "thead", "tr"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS}

# Tags, and keywords in a class, id or role, that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer "
    "gdpr header masthead menu modal nav navigation newsletter notice pager pagination popup promo related replies "
    "reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Suffixes often appended to a boilerplate keyword, as in "navbar" and "commentlist".
_NAME_SUFFIX_RE = re.compile(
    r"(?:area|bar|box|buttons|container|form|links|list|section|slot|wrap|wrapper)$"
)
# Class names that contain a boilerplate keyword but describe the article itself, like "has-sidebar" and "post-header".
_IGNORED_NAME_RE = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no|tag|category)[-_]\S+|(?:article|entry|post|story)[-_]+header"
    r"|(?:ads|comments)[-_](?:open|closed|enabled|disabled)|content[-_]sidebar[-_]wrap\S*|layout[-_]sidebar[-_]\S+)"
)
# Ad labels in English, German, Spanish and French, either alone or followed by a colon.
_AD_LABEL_RE = re.compile(
    r"\W*(?:advert|advertisement|sponsored(?: content| links?)?|anzeige|werbung|publicidad|publicité)"
    r"(?:\W*$|(?P<colon> ?:))",
    re.IGNORECASE,
)
# Comment section headings in English, German, Spanish and French, with or without a count.
_COMMENTS_HEADING_RE = re.compile(
    r"(?:\d+ |reader |readers' |user )?(?:comments|(?:leser)?kommentare|comentarios|commentaires)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|reply|replies|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

_MARKUP_RE = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:(?:[^>]*[\s"'])?/>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    tag: str
    classes: str = ""
    parent: Element | None = None
    is_furniture: bool = False
    is_link: bool = False
    is_paid: bool = False
    # True inside an article or section header, where only headings count as content.
    in_title: bool = False
    depth: int = 0
    # Elements are numbered in document order, so this element's subtree covers the range [number, end).
    number: int = 0
    end: float = math.inf
    # The nearest block element and the nearest element marked as page content. Either may be this element.
    block: Element | None = None
    content: Element | None = None
    # The nearest layout element with multiple lines. Lines that share a container form a group.
    container: Element | None = None
    lines: int = 0
    chars: int = 0
    has_headline: bool = False

    @property
    def is_page(self) -> bool:
        return self.tag in ("", "html", "body")

    def holds(self, other: Element) -> bool:
        return self.number <= other.number < self.end


class Line(NamedTuple):
    text: str
    element: Element
    is_links: bool

    @property
    def is_prose(self) -> bool:
        return self.element.tag in _PROSE_TAGS


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's text blocks in order, excluding scripts, styles, hidden elements, link lists and boilerplate."""
    parser, position = _HtmlLineParser(), 0
    for markup in _MARKUP_RE.finditer(page):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.text(page[position:])
    return parser.finish()


class _HtmlLineParser:
    """A parser that tracks the stack of open elements and tolerates missing or unmatched end tags."""

    def __init__(self) -> None:
        root = Element("")
        root.block = root.container = root
        self._open = [root]
        self._elements = []
        self._open_tags = Counter()
        self._lines: list[Line] = []
        self._parts: list[str] = []
        self._linked = 0
        self._paid = 0
        self._after_break = False

    def text(self, text: str) -> None:
        element = self._open[-1]
        if element.is_furniture and element is not element.block:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", text))
        self._parts.append(text)
        self._linked += len(text.strip()) if element.is_link else 0
        self._paid += len(text.strip()) if element.is_paid else 0
        self._after_break = self._after_break and text.isspace()

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block.tag, ()):
                self._close_from(self._open[-1].block.depth)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and not (
            raw_attrs.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            self._push(tag, raw_attrs)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if not self._open_tags[tag]:
            return
        depth = len(self._open) - 1
        while self._open[depth].tag != tag:
            depth -= 1
        if depth < self._open[-1].block.depth:
            self._end_line()
        self._close_from(depth)

    def finish(self) -> list[Line]:
        self._end_line()
        self._close_from(1)
        for element in self._elements:
            # A wrapper that contains an h1 and most of the text is not boilerplate, regardless of its name.
            is_wrapper = (
                element.tag in _LAYOUT_TAGS
                and element.has_headline
                and element.lines > 2
            )
            if is_wrapper and 2 * element.chars > self._open[0].chars:
                element.is_furniture = False
            element.is_furniture |= element.parent.is_furniture
            in_article = (
                element.content is not None and element.content.tag == "article"
            )
            is_container = (
                element.tag in _LAYOUT_TAGS and element.lines > 1 and not in_article
            )
            element.container = (
                element
                if is_container or element is element.content
                else element.parent.container
            )
        return list(_skip_comment_sections(filter(_is_content_line, self._lines)))

    def _push(self, tag: str, raw_attrs: str) -> None:
        parent = self._open[-1]
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        if tag in _HEADING_TAGS:
            # A heading's id is generated from its text, so it does not indicate its role.
            attrs.pop("id", None)
        if tag == "span" and (self._open_tags["pre"] or self._open_tags["code"]):
            # Syntax highlighting uses classes such as "comment", which would be mistaken for boilerplate.
            attrs.pop("class", None)
        elif "class" in attrs and tag in _CAPTION_TAGS and parent.content is not None:
            attrs["class"] = attrs["class"].replace("header", "")
        element = Element(
            tag,
            attrs.get("class", ""),
            parent,
            depth=len(self._open),
            number=len(self._elements) + 1,
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attrs)
        element.is_paid = parent.is_paid or "sponsored" in attrs.get("rel", "")
        element.block = element if tag in _BLOCK_TAGS else parent.block
        is_main = tag == "main" or attrs.get("role") == "main"
        element.content = element if is_main or tag == "article" else parent.content
        is_content_header = tag == "header" and (
            parent.content is not None or parent.tag == "section"
        )
        element.in_title = is_content_header or parent.in_title
        if not (is_main or is_content_header or element.is_page):
            in_inline_boilerplate = parent.is_furniture and parent is not parent.block
            element.is_furniture = (
                in_inline_boilerplate
                or tag in _BOILERPLATE_TAGS
                or bool(attrs and _has_boilerplate_marker(attrs))
            )
        if is_main or tag == "h1":
            self._unmark_wrappers(element)
        self._open.append(element)
        self._elements.append(element)
        self._open_tags[tag] += 1

    def _unmark_wrappers(self, element: Element) -> None:
        """Clear the boilerplate flag on ancestors that wrap the main content, except ``aside`` elements.

        Some pages put everything in a form, or never close their menu.
        """
        for ancestor in self._open[-32:]:
            if ancestor.tag == "form" or (
                element.content is not None and ancestor.depth <= element.content.depth
            ):
                ancestor.is_furniture = ancestor.tag == "aside"

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self._elements) + 1
            element.parent.lines += element.lines
            element.parent.chars += element.chars
            element.parent.has_headline |= element.has_headline or element.tag == "h1"
            self._open_tags[element.tag] -= 1

    def _end_line(self) -> None:
        if (text := " ".join("".join(self._parts).split())) and not self._is_advert(
            text
        ):
            block = self._open[-1].block
            block.lines, block.chars = block.lines + 1, block.chars + len(text)
            self._lines.append(Line(text, block, 2 * self._linked > len(text)))
        self._parts, self._linked, self._paid, self._after_break = [], 0, 0, False

    def _is_advert(self, text: str) -> bool:
        """Return whether the line is mostly sponsored link text, an ad label, or an ad label followed by a link."""
        label_match = self._open[-1].block.tag in ("p", "div") and _AD_LABEL_RE.match(
            text
        )
        return 2 * self._paid > len(text) or bool(
            label_match and (self._linked or not label_match["colon"])
        )


def _has_boilerplate_marker(attrs: dict[str, str]) -> bool:
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    ):
        return True
    names = _IGNORED_NAME_RE.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    tokens = map(str.lower, _NAME_TOKEN_RE.findall(names))
    return any(
        token in _BOILERPLATE_KEYWORDS
        or _NAME_SUFFIX_RE.sub("", token) in _BOILERPLATE_KEYWORDS
        for token in tokens
    )


def _is_content_line(line: Line) -> bool:
    element = line.element
    if element.is_furniture:
        return False
    return (
        element.tag in _HEADING_TAGS
        if element.in_title
        else line.is_prose or not line.is_links
    )


def _skip_comment_sections(lines: Iterable[Line]) -> Iterator[Line]:
    """Skip each comment section heading and the lines that follow it in the same element, up to the next h1."""
    comment_section = None
    for line in lines:
        element = line.element
        if comment_section is not None and (
            element.tag == "h1" or not comment_section.holds(element)
        ):
            comment_section = None
        if (
            comment_section is None
            and element.tag in _HEADING_TAGS - {"h1"}
            and _COMMENTS_HEADING_RE.fullmatch(line.text)
        ):
            comment_section = (
                element.parent.parent
                if element.parent.tag == "header"
                else element.parent
            )
        if comment_section is None:
            yield line
