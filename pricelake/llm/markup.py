"""Web page parsing: extract the host, declared language, element tree and visible text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, regexp_extract

# HTML tags grouped by role.
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hr li ol p pre summary table td th tr ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | PROSE_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Keywords in class, id or role attributes that indicate an element's purpose.
ADVERT_HINTS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_HINTS = ADVERT_HINTS | frozenset(
    """alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright crumbs dialog disclaimer discussion disqus foot footer gdpr masthead menu modal nav navbar navigation
    newsletter notice overlay pager pagination paywall popular popup rail recommended related replies reply respond
    share sharing side sidebar signup social subscribe toolbar topbar trending widget""".split()
)
CONTENT_HINTS = frozenset("article content entry post story".split())
# Headings of comment, advert and related-link sections in English, German, French and Spanish.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"\W*\d*\s?(?:(?:reader )?comments?|kommentare|commentaires|comentarios|leave a (?:comment|reply)"
    r"|advertisement|anzeige|publicité|publicidad|related (?:articles|posts|stories)|most read)[\W\d]*",
    re.IGNORECASE,
)

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(iframe|noscript|script|style|textarea|title)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Class names such as "has-sidebar" or "tag-cookies" do not describe the element itself.
QUALIFIER_PATTERN = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
HINT_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_][0-9]+")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host name, or an empty string if there is none."""
    host = regexp_extract(
        url, r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:\s]*)", 1
    )
    return coalesce(lower(btrim(host, lit("."))), lit(""))


def declared_language(page: Column | str) -> Column:
    """Return the language code (without region) from the ``html`` or a ``meta`` tag, or an empty string if absent."""
    html_pattern = r"<html\b[^<>]*?\blang"
    meta_pattern = r"<meta\b[^<>]*?\bcontent-language[\"']?\s+content"
    code = regexp_extract(
        page,
        rf"(?i)(?:{html_pattern}|{meta_pattern})\s*=\s*[\"']?([a-z]{{2,3}})(?![a-z])",
        1,
    )
    return coalesce(lower(code), lit(""))


@dataclass(slots=True)
class Element:
    """A block-level element. Elements are indexed in document order, with the root at index 0."""

    parent: int
    tag: str
    signature: str
    names_content: bool = False


@dataclass(slots=True)
class Block:
    """A run of visible text between two block-level tags."""

    element: int
    link_chars: int
    text: str


@dataclass(slots=True)
class _OpenTag:
    tag: str
    element: int
    is_muted: bool = False
    is_link: bool = False
    in_content: bool = False


def parse_page(page: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements and text blocks, dropping blocks that the markup identifies as boilerplate.

    Accepts any string and runs in linear time. Unclosed tags end with their parent; unmatched end tags are ignored.
    """
    parser = _PageParser()
    parts = MARKUP_PATTERN.split(page.removeprefix("\ufeff"))
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(parts[-1])
    parser.end_block()
    return parser.elements, parser.without_furniture()


class _PageParser:
    def __init__(self):
        self.elements = [Element(0, "body", "")]
        self._blocks = []
        self._open = [_OpenTag("", 0)]
        self._n_open = Counter()
        self._furniture, self._suspects = set(), set()
        self._pieces = []
        self._link_chars = 0
        self._holder = 0

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if not parent.is_muted:
            text = (
                html.unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if parent.is_link else 0
            self._holder = parent.element

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append(
                    Block(self._holder, min(self._link_chars, len(text)), text)
                )
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        if tag == "br":
            self.add_text(" ")
        if (
            tag in VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        classes, hints, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", frozenset(), False)
        )
        parent = self._open[-1]
        skip_text = (
            is_hidden
            or tag in CONTROL_TAGS
            or (tag not in BLOCK_TAGS and not hints.isdisjoint(ADVERT_HINTS))
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        open_tag = _OpenTag(
            tag,
            parent.element,
            parent.is_muted or skip_text,
            is_link,
            parent.in_content,
        )
        if tag in BLOCK_TAGS:
            self._add_element(open_tag, classes, hints)
        self._open.append(open_tag)
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def _add_element(
        self, open_tag: _OpenTag, classes: str, hints: frozenset[str]
    ) -> None:
        tag, index = open_tag.tag, len(self.elements)
        is_content = (
            tag in ("article", "main")
            or hints == {"main"}
            or not hints.isdisjoint(CONTENT_HINTS)
        )
        self.elements.append(Element(open_tag.element, tag, tag + classes, is_content))
        open_tag.element = index
        if tag == "body":
            return
        open_tag.in_content |= is_content
        is_site_header = (
            tag == "header" or "header" in hints
        ) and not open_tag.in_content
        if tag in BOILERPLATE_TAGS or (tag == "header" and is_site_header):
            self._furniture.add(index)
        elif tag == "form" or is_site_header or not hints.isdisjoint(BOILERPLATE_HINTS):
            self._suspects.add(index)

    def without_furniture(self) -> list[Block]:
        for block in self._blocks:
            node = self.elements[block.element]
            starts_section = node.parent == block.element - 1 and self.elements[
                node.parent
            ].tag in ("div", "section")
            if (
                starts_section
                and node.tag in HEADING_TAGS
                and BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
            ):
                self._suspects.add(node.parent)
        boilerplate = self._furniture | (self._suspects - self._frames())
        for index, element in enumerate(self.elements):
            if element.parent in boilerplate:
                boilerplate.add(index)
        return [block for block in self._blocks if block.element not in boilerplate]

    def _frames(self) -> set[int]:
        """Find boilerplate candidates that are page wrappers: they contain ``main``, or an ``h1`` and most prose."""
        has_main, has_h1 = (
            [element.tag == tag for element in self.elements] for tag in ("main", "h1")
        )
        prose_chars = [0] * len(self.elements)
        for block in self._blocks:
            prose_chars[block.element] += (
                0 if has_h1[block.element] else len(block.text) - block.link_chars
            )
        has_main, has_h1, prose_chars = (
            _subtree_sums(self.elements, values)
            for values in (has_main, has_h1, prose_chars)
        )
        return {
            i
            for i in self._suspects
            if has_main[i] or (has_h1[i] and 2 * prose_chars[i] > prose_chars[0])
        }


def _subtree_sums(elements: list[Element], values: list[float]) -> list[float]:
    """Sum ``values`` over each element and all of its descendants."""
    sums = list(values)
    for index in range(len(elements) - 1, 0, -1):
        sums[elements[index].parent] += sums[index]
    return sums


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's classes without numeric suffixes, its role hint keywords, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    style = values.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in values or "display:none" in style or "visibility:hidden" in style
    )
    hint_text = " ".join(
        values[name] for name in ("class", "id", "role") if name in values
    )
    if not hint_text:
        return "", frozenset(), is_hidden
    classes = "".join(
        f".{name}"
        for name in NUMERIC_SUFFIX_PATTERN.sub(
            "", values.get("class") or values.get("id", "")
        ).split()
    )
    return (
        classes,
        frozenset(
            word.lower()
            for word in HINT_WORD_PATTERN.findall(QUALIFIER_PATTERN.sub("", hint_text))
        ),
        is_hidden,
    )
