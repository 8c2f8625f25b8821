"""A lenient HTML tree builder that infers the tags the HTML standard makes optional.

It runs in linear time without recursion, so it can handle malformed and deeply nested pages.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field


def tag_set(names: str) -> frozenset[str]:
    """Parse space-separated tag names into a set."""
    return frozenset(names.split())


# Element categories used by the HTML standard's parsing rules.
VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "script style title textarea xmp iframe noembed noframes noscript plaintext"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("ul ol menu dir")
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption"
    ),
    tag_set(
        "figure footer form header hgroup hr li listing main nav p plaintext pre search section"
    ),
    tag_set("summary table xmp"),
)
ROW_GROUPS = tag_set("thead tbody tfoot")
CELLS = tag_set("td th")
TABLE_PART_TAGS = ROW_GROUPS | CELLS | tag_set("tr caption colgroup")

# Scope boundaries: a tag inside one of these cannot close an element outside it.
_SCOPE_TAGS = tag_set("table td th caption template object marquee")
_PARAGRAPH_SCOPE_TAGS = _SCOPE_TAGS | {"button"}
# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _SCOPE_TAGS | LIST_TAGS),
    "dt": (tag_set("dt dd"), _SCOPE_TAGS | {"dl"}),
    "dd": (tag_set("dt dd"), _SCOPE_TAGS | {"dl"}),
    "option": (tag_set("option"), tag_set("select datalist")),
    "optgroup": (tag_set("option optgroup"), tag_set("select")),
    "rt": (tag_set("rt rp"), tag_set("ruby")),
    "rp": (tag_set("rt rp"), tag_set("ruby")),
    "button": (tag_set("button"), _SCOPE_TAGS),
    "table": (tag_set("table"), _SCOPE_TAGS - {"table"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: =\s*"[^"]*" | =\s*'[^']*' | [^>=]+ | = )*) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]* >? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{8})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element with its attributes and its text and element children in document order."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    holds_table: bool = False


def parse(markup: str) -> Element:
    """Parse a page into an implied ``html`` root whose only child, ``body``, holds all content."""
    builder, pos = _TreeBuilder(), 0
    root = Element("html", children=[builder.open[0]])
    implied_elements = {"html": root, "head": Element("head"), "body": builder.open[0]}
    markup = (
        markup.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while match := _MARKUP_PATTERN.search(markup, pos):
        builder.add_text(unescape(markup[pos : match.start()]))
        pos, (is_end_tag, name, attribute_text) = match.end(), match.groups()
        if not name:
            continue
        tag = name.lower()
        if is_end_tag:
            builder.end(tag)
            continue
        attribute_matches = reversed(_ATTRIBUTE_PATTERN.findall(attribute_text))
        attributes = {key.lower(): "".join(value) for key, *value in attribute_matches}
        if tag in implied_elements:
            implied_elements[tag].attributes = (
                implied_elements[tag].attributes or attributes
            )
            continue
        builder.start(tag, attributes, attribute_text.endswith("/"))
        if tag in RAW_TEXT_TAGS and builder.open[-1].tag == tag:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(markup, pos)
                .start()
            )
            builder.add_text(
                unescape(markup[pos:end]) if tag == "textarea" else markup[pos:end]
            )
            pos = end
    builder.add_text(unescape(markup[pos:]))
    return root


def unescape(text: str) -> str:
    """Decode character references, first truncating numbers too long to be valid code points."""
    return (
        html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


class _TreeBuilder:
    """Maintains the stack of open elements, indexing depths by tag to avoid scanning it."""

    def __init__(self) -> None:
        self.open = [Element("body")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._overdue: set[Element] = set()

    def add_text(self, text: str) -> None:
        if text:
            self.open[-1].children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], is_self_closing: bool = False
    ) -> None:
        if tag in TABLE_PART_TAGS and not self._enter_table(tag):
            return
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in BLOCK_TAGS:
            self._close(["p"], _PARAGRAPH_SCOPE_TAGS)
        if tag == "a" or (tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS):
            self.end(tag)
        if tag == "table":
            self.open[self._innermost(["table"])].holds_table = True

        element = Element(tag, attributes)
        self.open[-1].children.append(element)
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS or tag in TABLE_PART_TAGS:
            self._block_depths.append(len(self.open))
        self._depths[tag].append(len(self.open))
        self.open.append(element)
        if is_self_closing and self._innermost(["svg", "math"]):
            self._cut(len(self.open) - 1)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag == "p":
            if not self._close(["p"], _PARAGRAPH_SCOPE_TAGS):
                self.open[-1].children.append(Element("p"))
        elif tag in TABLE_PART_TAGS or tag in ("table", "template"):
            self._close(
                [tag], ["template", "template" if tag == "template" else "table"]
            )
        elif tag in BLOCK_TAGS or tag in _PARAGRAPH_SCOPE_TAGS:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else [tag], _SCOPE_TAGS)
        elif (depth := self._innermost([tag])) > self._block_depths[-1]:
            self._cut(depth)
        elif depth > self._innermost(_SCOPE_TAGS):
            # An inline element cannot close inside a block it contains; defer until the block ends.
            self._overdue.add(self.open[depth])

    def _enter_table(self, tag: str) -> bool:
        """Make a table part's required parent the current element; return False outside a table."""
        if not (table_depth := self._innermost(["table", "template"])):
            return False
        parent_tags = (
            ["tr"] if tag in CELLS else ["tbody", *ROW_GROUPS] if tag == "tr" else []
        )
        if parent_tags and self._innermost(parent_tags) < table_depth:
            self.start(parent_tags[0], {})
        self._cut(max(table_depth, self._innermost(parent_tags)) + 1)
        return True

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost element matching ``tags`` if in scope; return whether it closed."""
        depth = self._innermost(tags)
        if is_in_scope := depth > 0 and depth >= self._innermost(scope_tags):
            self._cut(depth)
        return is_in_scope

    def _cut(self, depth: int) -> None:
        while len(self.open) > depth or self.open[-1] in self._overdue:
            self._depths[self.open.pop().tag].pop()
            if self._block_depths[-1] == len(self.open):
                self._block_depths.pop()
