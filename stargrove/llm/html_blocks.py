"""Split an HTML page into text blocks, each with the hash of its enclosing element's subtree.

The parser is single-pass and never fails: it tolerates missing, unmatched and misnested end tags.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import xxhash

# Page regions, ordered by how strongly the markup signals main content.
UNMARKED, MAIN, ARTICLE = range(3)

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End-tag patterns for raw text elements, whose content is neither markup nor page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Elements whose text is a control label or fallback content that is not rendered.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies search share "
    "sharing sidebar social sponsor sponsored subscribe".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """The text between two block-level tags.

    ``subtree`` is a hash of the tag path and contents of the innermost enclosing block element.
    ``is_furniture`` is true if the page's markup identifies the block as boilerplate.
    """

    text: str
    subtree: int
    region: int
    is_furniture: bool


def extract_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser, pos = _PageParser(), 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            parser.add_text(html[pos : markup.start()])
        (is_end_tag, tag, raw_attributes), pos = markup.groups(), markup.end()
        if is_end_tag:
            parser.end_tag(tag.lower())
        elif tag and (end_pattern := _RAW_TEXT_END_PATTERNS.get(tag.lower())):
            pos = (
                pos
                if raw_attributes.endswith("/")
                else end_pattern.search(html, pos).end()
            )
        elif tag:
            parser.start_tag(tag.lower(), raw_attributes)
    parser.add_text(html[pos:])
    return parser.finish()


@dataclass
class _Element:
    """An open block element, or one whose text is skipped. Other inline elements are untracked."""

    tag: str
    is_muted: bool
    region: int
    path: int
    first_text: int
    is_labelled: bool = False
    holds_title: bool = False
    contents: list[str] = field(default_factory=list)
    subtree: int = 0


class _PageParser:
    """Parser state for one page: the stack of open elements and the text extracted so far."""

    def __init__(self) -> None:
        self.open = [_Element("", False, UNMARKED, 0, 0)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link = self.has_plain_text = False
        self.texts: list[tuple[str, _Element, bool]] = []
        self.labelled: list[tuple[_Element, int]] = []

    def add_text(self, text: str) -> None:
        if not self.open[-1].is_muted:
            self.pieces.append(unescape(text))
            if not (self.in_link or self.has_plain_text):
                self.has_plain_text = any(map(str.isalnum, self.pieces[-1]))

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag in _BLOCK_TAGS:
            while self.open[-1].tag == "p" or self.open[
                -1
            ].tag in _IMPLICIT_CLOSE_RULES.get(tag, ()):
                self._close()
            self._end_text()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = "href" in attributes
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and raw_attributes.endswith("/")
        ):
            return
        skip_text = (
            self.open[-1].is_muted or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        )
        if skip_text or tag in _BLOCK_TAGS:
            self._open(tag, attributes, skip_text)

    def end_tag(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if self.open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag == "p":
            self._end_text()

    def finish(self) -> list[Block]:
        while self.open:
            self._close()
        offsets = [0, *accumulate(len(text) for text, _, _ in self.texts)]
        depth_deltas = [0] * len(offsets)
        for element, end in self.labelled:
            # A form or a "with-sidebar" layout may wrap the whole content.
            contains_most_text = (
                2 * (offsets[end] - offsets[element.first_text]) > offsets[-1]
            )
            if not (
                contains_most_text and element.holds_title and element.tag != "header"
            ):
                depth_deltas[element.first_text] += 1
                depth_deltas[end] -= 1
        return [
            Block(text, element.subtree, element.region, bool(depth) or is_menu)
            for (text, element, is_menu), depth in zip(
                self.texts, accumulate(depth_deltas)
            )
        ]

    def _open(self, tag: str, attributes: dict[str, str], skip_text: bool) -> None:
        parent = self.open[-1]
        tag_and_role = (tag, attributes.get("role"))
        region = (
            ARTICLE
            if "article" in tag_and_role
            else MAIN if "main" in tag_and_role else UNMARKED
        )
        path_hash = xxhash.xxh3_64_intdigest(tag, parent.path)
        element = _Element(
            tag, skip_text, max(region, parent.region), path_hash, len(self.texts)
        )
        element.is_labelled = _is_boilerplate_element(tag, attributes, element.region)
        element.holds_title = tag == "h1" or region == MAIN
        self.open.append(element)
        self.open_tags[tag] += 1

    def _close(self) -> _Element:
        self._end_text()
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        element.subtree = (
            xxhash.xxh3_64_intdigest("\n".join(element.contents), element.path) >> 1
        )
        if element.is_labelled:
            self.labelled.append((element, len(self.texts)))
        if self.open and element.contents:
            self.open[-1].contents.append(str(element.subtree))
            self.open[-1].holds_title |= element.holds_title
        return element

    def _end_text(self) -> None:
        element = self.open[-1]
        if self.pieces and not element.is_muted:
            if text := " ".join("".join(self.pieces).split()):
                is_link_only = not self.has_plain_text and any(map(str.isalnum, text))
                self.texts.append(
                    (text, element, is_link_only and element.region == UNMARKED)
                )
                element.contents.append(text)
            self.pieces, self.has_plain_text = [], False


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _is_boilerplate_element(tag: str, attributes: dict[str, str], region: int) -> bool:
    """Return whether an element's tag, class, id or role marks it as boilerplate.

    Headers inside a content region are exempt because they contain the title.
    """
    if tag in ("html", "body") or not (attributes or tag in _BOILERPLATE_TAGS):
        return False
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    )
    markers = _BOILERPLATE_TAGS & {tag} | _BOILERPLATE_WORDS & set(
        map(str.lower, _WORD.findall(attribute_text))
    )
    return bool(markers if region == UNMARKED else markers - {"header"})
