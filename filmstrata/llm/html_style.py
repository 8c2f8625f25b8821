"""Resolve element styles from browser defaults, the page's CSS rules and HTML attributes."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from filmstrata.llm.html_selectors import (
    CompoundSelector,
    get_selector_keys,
    parse_selectors,
)
from filmstrata.llm.html_tree import (
    BLOCK_TAGS,
    LIST_TAGS,
    TABLE_PART_TAGS,
    Element,
    tag_set,
)

# Defaults for a browser with scripting and media playback enabled.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video"
)
_DISPLAY_BLOCK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | tag_set("legend optgroup option")
PREFORMATTED_TAGS = tag_set("listing plaintext pre textarea xmp")
_HIDDEN_VALUES = ("none", "hidden", "collapse")
# Maps the HTML ``type`` attribute to its CSS list style.
_LIST_TYPES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}

_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align|list-style)(?:-type)?"
    r"\s*:\s*([a-z-]+)\s*(!\s*important)?",
    re.IGNORECASE,
)
_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_ALL_SCREENS_PATTERN = re.compile(
    r"@layer\b[^{]*|@media(?:\s+(?:only\s+)?(?:all|screen))?"
)
_NON_SCREEN_PATTERN = re.compile(r"@media\s+(?:only\s+)?(?:print|speech)\b[^,]*")


class _Declaration(NamedTuple):
    """A CSS declaration. The highest priority wins; uncertain declarations can only unhide."""

    priority: tuple
    name: str
    value: str
    is_certain: bool


class _SelectorTrieNode:
    """A node in a trie of compound selectors, with the declarations of rules that end here."""

    def __init__(self) -> None:
        self.declared: dict[tuple[str, bool], _Declaration] = {}
        self.further: dict[str, dict[CompoundSelector, _SelectorTrieNode]] = (
            defaultdict(lambda: defaultdict(_SelectorTrieNode))
        )

    def after(self, compound: CompoundSelector) -> _SelectorTrieNode:
        """Get or create the child node for ``compound``, indexed by its id or class if present."""
        return self.further[min(compound.needs - {"*"}, default="*")][compound]

    def taken_by(
        self, element_keys: set[str], is_child: bool
    ) -> Iterator[_SelectorTrieNode]:
        """Yield the child nodes matching an element whose ancestor matched this node."""
        for key in self.further.keys() & element_keys:
            for (must_be_child, required, excluded), node in self.further[key].items():
                if (
                    (is_child or not must_be_child)
                    and required <= element_keys
                    and element_keys.isdisjoint(excluded)
                ):
                    yield node


class Styles:
    """A page's CSS rules for visibility, whitespace, alignment and list markers.

    Supports tag, class, id and attribute selectors, their negations, and child and descendant
    combinators. A rule that also depends on siblings or screen-specific media queries never hides
    content, but can unhide what a lower-priority rule hides, so ambiguous text stays visible.
    """

    def __init__(self, root: Element) -> None:
        self._start = _SelectorTrieNode()
        self._declared: dict[Element, list[_Declaration]] = {}
        rules = (
            rule
            for stylesheet in _iter_stylesheets(root)
            for rule in _parse_rules(stylesheet)
        )
        for order, rule in enumerate(rules):
            self._add_rule(order, *rule)
        if self._start.further:
            self._match(root)

    def of(self, element: Element) -> dict[str, str]:
        """Return the element's ``display`` and other properties, excluding inherited values."""
        tag, attributes = element.tag, element.attributes
        if tag in _HIDDEN_TAGS:
            return {"display": "none"}
        style = {"display": "block" if tag in _DISPLAY_BLOCK_TAGS else "inline"}
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style["display"] = "none"
        if tag in PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        elif tag in ("ol", "li") and attributes.get("type") in _LIST_TYPES:
            style["list-style"] = _LIST_TYPES[attributes["type"]]
        elif tag in LIST_TAGS:
            style["list-style"] = "decimal" if tag == "ol" else "disc"
        elif tag == "table":
            style["text-align"] = "left"
        elif tag in TABLE_PART_TAGS and "align" in attributes:
            style["text-align"] = attributes["align"].lower()

        inline_declarations = _parse_declarations(
            attributes.get("style", ""), math.inf, order=0, is_certain=True
        )
        for _, name, value, is_certain in sorted(
            inline_declarations + self._declared.get(element, [])
        ):
            if is_certain or style.get(name) in _HIDDEN_VALUES or value == "visible":
                style[name] = value
        return style

    def _add_rule(
        self, order: int, selectors: str, body: str, always_applies: bool
    ) -> None:
        for compounds, specificity, is_exact in parse_selectors(selectors):
            node = self._start
            for compound in compounds:
                node = node.after(compound)
            for declaration in _parse_declarations(
                body, specificity, order, always_applies and is_exact
            ):
                key = declaration.name, declaration.is_certain
                node.declared[key] = max(
                    declaration, node.declared.get(key, declaration)
                )

    def _match(self, root: Element) -> None:
        """Match all selectors in one traversal, propagating ancestor and parent matches."""
        stack = [(root, {self._start}, set())]
        while stack:
            element, ancestor_nodes, parent_nodes = stack.pop()
            element_keys = get_selector_keys(element)
            matched_nodes = [
                node
                for ancestor in ancestor_nodes
                for node in ancestor.taken_by(element_keys, ancestor in parent_nodes)
            ]
            self._declared[element] = [
                declaration
                for node in matched_nodes
                for declaration in node.declared.values()
            ]
            active_nodes = {node for node in matched_nodes if node.further}
            ancestor_nodes = (
                ancestor_nodes
                if active_nodes <= ancestor_nodes
                else ancestor_nodes | active_nodes
            )
            stack += [
                (c, ancestor_nodes, active_nodes)
                for c in element.children
                if isinstance(c, Element)
            ]


def _iter_stylesheets(root: Element) -> Iterator[str]:
    """Yield stylesheets in document order, each wrapped in an ``@media`` block for its media."""
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag == "style":
            stylesheet = "".join(
                child for child in element.children if isinstance(child, str)
            )
            yield f"@media {element.attributes.get('media', '')} {{{stylesheet}}}"
        elif element.tag != "template":
            stack += [c for c in reversed(element.children) if isinstance(c, Element)]


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selectors, body, always_applies)`` for each rule that can apply on a screen."""
    # Each open block holds its prelude, whether its rules can apply, and whether they always do.
    blocks = [("", True, True)]
    tokens = re.split("([{}])", _COMMENT_PATTERN.sub(" ", stylesheet))
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            (_, can_apply, always_applies), prelude = (
                blocks[-1],
                text.rpartition(";")[2].strip(),
            )
            can_apply = can_apply and not _NON_SCREEN_PATTERN.fullmatch(prelude.lower())
            blocks.append(
                (
                    prelude,
                    can_apply,
                    always_applies
                    and bool(_ALL_SCREENS_PATTERN.fullmatch(prelude.lower())),
                )
            )
        elif len(blocks) > 1:
            (prelude, *_), (_, can_apply, always_applies) = blocks.pop(), blocks[-1]
            if (
                can_apply
                and not prelude.startswith("@")
                and _DECLARATION_PATTERN.search(text)
            ):
                yield prelude, text, always_applies


def _parse_declarations(
    text: str, specificity: float, order: int, is_certain: bool
) -> list[_Declaration]:
    return [
        _Declaration(
            (bool(important), specificity, order, position), name, value, is_certain
        )
        for position, (name, value, important) in enumerate(
            _DECLARATION_PATTERN.findall(text.lower())
        )
        if is_certain or value not in _HIDDEN_VALUES
    ]
