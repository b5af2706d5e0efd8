"""Parse HTML into a tree of block-level elements with visible text blocks as leaves."""

import re
from collections import defaultdict
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple


class NodeKind(IntEnum):
    """Structural type of a node."""

    (
        TEXT,
        BOX,
        ARTICLE,
        MAIN,
        HEADLINE,
        HEADING,
        PARAGRAPH,
        LIST,
        ITEM,
        TABLE,
        CELL,
        FIGURE,
        FORM,
        MARGIN,
    ) = range(14)


class SemanticHint(IntEnum):
    """An element's purpose, inferred from its tag, class, id or role. The highest matching value takes precedence."""

    NONE, CONTENT, HEADER, FURNITURE = range(4)


def _build_word_lookup(groups: dict) -> dict:
    return {word: value for value, words in groups.items() for word in words.split()}


# HTML elements that start a new block.
BLOCK_TAG_KINDS = _build_word_lookup(
    {
        NodeKind.BOX: "div section center details fieldset hgroup header",
        NodeKind.ARTICLE: "article",
        NodeKind.MAIN: "main",
        NodeKind.HEADLINE: "h1",
        NodeKind.HEADING: "h2 h3 h4 h5 h6 summary legend caption",
        NodeKind.PARAGRAPH: "p pre blockquote address",
        NodeKind.LIST: "ul ol dl",
        NodeKind.ITEM: "li dt dd",
        NodeKind.TABLE: "table tr",
        NodeKind.CELL: "td th",
        NodeKind.FIGURE: "figure figcaption",
        NodeKind.FORM: "form",
        NodeKind.MARGIN: "nav aside footer menu dialog",
    }
)
# Keywords commonly used to name page sections. FURNITURE marks boilerplate.
HINTS = _build_word_lookup(
    {
        SemanticHint.CONTENT: "article body content entry main post prose story text",
        SemanticHint.HEADER: "header hdr head masthead top",
        SemanticHint.FURNITURE: """
            nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs crumbs pager pagination skip
            footer foot ftr contentinfo copyright legal aside sidebar side rail widget complementary
            ad ads adv advert adverts advertisement advertising adsbygoogle banner promo sponsor sponsored
            cookie cookies consent gdpr notice alert dialog modal popup overlay paywall
            form search login signup newsletter subscribe share sharing social tags related recommended popular trending
            comment comments commentlist discussion disqus reply replies respond responses feedback
        """,
    }
)
VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_ELEMENTS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
CONTROLS = {"button", "input", "select", "textarea"}
# For optional end tags: maps a start tag to the open elements it closes and the containers that limit its scope.
IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
    "tr": (["td", "th", "tr"], ["table"]),
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits. Eight digits already exceed the maximum code point.
LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Node(NamedTuple):
    """An element or a text block. Parents precede their children in document order; the root is its own parent.

    Within a page, elements with the same tag and class share a ``style`` id.
    """

    parent: int
    depth: int
    kind: int
    hint: int
    style: int = 0
    chars: int = 0
    link_chars: int = 0
    ends_sentence: bool = False


class _OpenElement(NamedTuple):
    tag: str
    node: int
    unseen: bool
    linked: bool


@lru_cache(maxsize=4096)
def _infer_hint(name: str) -> int:
    return max(
        (
            HINTS.get(word.lower(), SemanticHint.NONE)
            for word in NAME_WORD_PATTERN.findall(name)
        ),
        default=SemanticHint.NONE,
    )


def normalise_ascii_whitespace(text: str) -> str:
    """Collapse runs of ASCII whitespace to a single space and trim both ends."""
    return b" ".join(text.encode(errors="replace").split()).decode()


class Outline(HTMLParser):
    """HTML parser that collects ``nodes`` in document order, text ``blocks`` by node, and nodes with form ``controls``.

    Unclosed, stray and misnested tags are repaired much as in a browser. A single line break becomes a space, and
    two consecutive line breaks end a block.
    """

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [Node(0, 0, NodeKind.BOX, SemanticHint.NONE)]
        self.blocks: dict[int, str] = {}
        self.controls: list[int] = []
        self.title = ""
        self._open = [_OpenElement("", 0, False, False)]
        self._places, self._styles = defaultdict(list), {}
        self._pieces = []
        self._link_chars = 0
        self._after_break = False
        self.feed(LONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
        if self.rawdata.startswith("<") and len(self.rawdata) > 1:
            # Discard an unterminated tag or comment at the end of the input.
            self.rawdata = ""
        self.close()
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, because the base class can fail on it."""
        return self.parse_bogus_comment(i, report)

    def _add(self, *fields) -> int:
        parent = self._open[-1].node
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, *fields))
        return len(self.nodes) - 1

    def _end_block(self) -> None:
        if self._pieces:
            text = normalise_ascii_whitespace("".join(self._pieces))
            if text and not text.isspace():
                link_chars = min(self._link_chars, len(text))
                self.blocks[
                    self._add(
                        NodeKind.TEXT,
                        SemanticHint.NONE,
                        0,
                        len(text),
                        link_chars,
                        text[-1] in ".!?。",
                    )
                ] = text
            self._pieces, self._link_chars = [], 0
        self._after_break = False

    def _place(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this tag, or 0 if there is none."""
        stack_indices = self._places.get(tag)
        return stack_indices[-1] if stack_indices else 0

    def _close_from(self, stack_index: int) -> None:
        if self._open[stack_index - 1].node != self._open[-1].node:
            self._end_block()
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()

    def _close_implied(self, tag: str) -> None:
        if (stack_index := self._place("p")) and self._open[
            stack_index
        ].unseen == self._open[-1].unseen:
            self._close_from(stack_index)
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        for open_tag in tags_to_close:
            if (stack_index := self._place(open_tag)) and stack_index > max(
                map(self._place, scope_tags)
            ):
                self._close_from(stack_index)

    def _break_line(self, is_horizontal_rule: bool) -> None:
        if is_horizontal_rule or self._after_break:
            self._end_block()
        else:
            self._pieces.append(" ")
            self._after_break = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAG_KINDS:
            self._close_implied(tag)
        _, node, is_hidden, in_link = self._open[-1]
        if tag in CONTROLS:
            self.controls.append(node)
        if tag in ("br", "hr") and not is_hidden:
            self._break_line(tag == "hr")
        if tag in VOID_ELEMENTS or tag in ("html", "head", "body"):
            return
        hint = _infer_hint(tag)
        for name, value in attrs:
            if value and name in ("class", "id", "role", "itemprop"):
                hint = max(hint, _infer_hint(value))
            elif name == "hidden" or (
                name == "style" and HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_hidden = True
        is_hidden = is_hidden or tag in SKIPPED_ELEMENTS
        if tag not in BLOCK_TAG_KINDS:
            in_link = (
                in_link
                or hint == SemanticHint.FURNITURE
                or (tag == "a" and any(name == "href" for name, _ in attrs))
            )
        elif not is_hidden:
            self._end_block()
            style_id = self._styles.setdefault(
                (tag, dict(attrs).get("class")), len(self._styles) + 1
            )
            node = self._add(BLOCK_TAG_KINDS[tag], hint, style_id)
        self._places[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, node, is_hidden, in_link))

    def handle_endtag(self, tag: str) -> None:
        stack_index = self._place(tag)
        # An inline element's end tag never closes a block that was opened inside it.
        if stack_index and (
            tag in BLOCK_TAG_KINDS
            or self._open[stack_index].node == self._open[-1].node
        ):
            self._close_from(stack_index)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        tag, _, is_hidden, in_link = self._open[-1]
        if not is_hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if in_link else 0
            self._after_break = self._after_break and data.isspace()
        elif tag == "title" and not self.title:
            self.title = normalise_ascii_whitespace(data)
