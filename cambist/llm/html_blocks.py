"""Split an HTML page into text blocks annotated with features from their markup.

Parsing takes a single linear-time pass and tolerates malformed HTML: end tags may be missing or
unmatched, and an unclosed comment, script or tag extends to the end of the page.
"""

import html
import re
from collections import Counter
from typing import NamedTuple


def _parse_names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Block-level elements, void elements, and elements implicitly closed by the next tag of their type.
_BLOCK_TAGS = _parse_names(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul"""
)
_VOID_TAGS = _parse_names(
    "area base br col embed hr img input link meta param source track wbr"
)
_AUTO_CLOSE_TAGS = _parse_names("a dd dt li option td th tr")

# Elements whose content is excluded from text extraction.
_NON_TEXT_TAGS = _parse_names(
    "audio button canvas datalist object select svg template video"
)

# Tags, roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _parse_names("aside dialog footer form header menu nav")
_BOILERPLATE_WORDS = _parse_names(
    """ad ads advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply search share sidebar signup social sponsor sponsored subscribe
    teaser toolbar widget"""
)
# Some keywords indicate boilerplate even as substrings, as in "commentlist".
_BOILERPLATE_PATTERN = re.compile("advert|comment(?!ary)|cookie|footer|menu|sidebar")
# Markers of article content and their confidence scores.
_ARTICLE_MARKER_SCORES = {"article": 3, "articlebody": 3, "main": 2}
_ARTICLE_WORDS = _parse_names("article content entry main post story")

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_MODIFIER_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\bcomments[-_](?:open|closed)\b"
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Truncate decimal character references to eight digits, which still exceeds the maximum code point.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An open element and its inherited state. Elements are identified by their offset in the page."""

    tag: str = ""
    block_tag: str = ""
    block_no: int = 0
    parent_no: int = 0
    furniture_no: int = 0
    article_no: int = 0
    article_mark: int = 0
    in_link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """Unescaped, whitespace-normalized text with its link density and enclosing element."""

    text: str
    link_density: float
    element: Element


def split_blocks(page: str) -> list[Block]:
    """Return the non-empty text blocks in order. Two consecutive ``<br>`` tags also end a block."""
    parser, offset = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > offset:
            parser.add_text(page[offset : markup.start()])
        offset = markup.end()
        _, is_end_tag, tag, raw_attributes = markup.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attributes, offset)
    parser.add_text(page[offset:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._element: Element | None = None
        self._link_chars, self._after_break = 0, False

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.unseen:
            return
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._parts.append(text)
        if text and not text.isspace():
            self._after_break = False
            if element.in_link:
                self._link_chars += len(" ".join(text.split()))
            # A block is boilerplate only if all of its text is boilerplate.
            if self._element is None or self._element.furniture_no:
                self._element = element

    def end_block(self) -> None:
        if self._element:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(Block(text, self._link_chars / len(text), self._element))
        self._parts, self._element, self._link_chars = [], None, 0

    def open(self, tag: str, raw_attributes: str, offset: int) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].block_tag == "p":
            self.close("p")
        if tag in _AUTO_CLOSE_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].block_tag,
        ):
            self.close(tag)
        if not self._open[-1].unseen:
            if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
                self.end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not raw_attributes.endswith("/")
        ):
            self._open.append(
                _build_child_element(self._open[-1], tag, raw_attributes, offset)
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()


def _build_child_element(
    parent: Element, tag: str, raw_attributes: str, offset: int
) -> Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    labels = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    words = set()
    if labels and tag not in ("html", "body", "h1", "h2", "h3", "h4", "h5", "h6"):
        words = {
            word.lower()
            for word in _LABEL_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", labels))
        }
        words.update(_BOILERPLATE_PATTERN.findall(" ".join(words)))

    boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    # A header inside an article contains the headline, so it does not count as boilerplate.
    is_boilerplate = (
        boilerplate_markers - {"header"}
        if parent.article_mark > 1
        else boilerplate_markers
    )
    names = (tag, attributes.get("role"), attributes.get("itemprop", "").lower())
    article_score = max(_ARTICLE_MARKER_SCORES.get(name, 0) for name in names) or int(
        bool(words & _ARTICLE_WORDS)
    )
    begins_article = article_score > parent.article_mark and not is_boilerplate
    block_fields = (tag, offset, parent.block_no) if tag in _BLOCK_TAGS else parent[1:4]
    return Element(
        tag,
        *block_fields,
        furniture_no=(
            0 if "main" in names else offset if is_boilerplate else parent.furniture_no
        ),
        article_no=offset if begins_article else parent.article_no,
        article_mark=article_score if begins_article else parent.article_mark,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        unseen=parent.unseen
        or tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(
            "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        ),
    )
