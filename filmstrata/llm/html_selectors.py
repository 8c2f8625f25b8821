"""Parse CSS selectors into required and excluded keys for an element and its ancestors.

Keys use selector syntax: ``*``, ``tag``, ``.class``, ``#id``, ``[name]``, ``[name=x]``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

from filmstrata.llm.html_tree import Element

_NAME_PATTERN = re.compile(r"[.#]?(?:[\w-]|\\.)+|\*")
_ATTRIBUTE_PATTERN = re.compile(
    r"""\[\s*([\w-]+)\s*(?:(\]$)|=\s*["']?([^"'\s\]]*)["']?\]$)?"""
)
_TOKEN_PATTERN = re.compile(
    rf"\s*[,>+~]\s*|\s+|{_NAME_PATTERN.pattern}|\[[^\[\]]*\]|::?[\w-]+(?:\((?:[^()]|\([^()]*\))*\))?|."
)
# Pseudo-elements, and pseudo-classes that only apply after user interaction.
_IGNORED_PSEUDO_PATTERN = re.compile(
    r"::|:(?:before|after|first-l|hover|focus|active|target)", re.IGNORECASE
)
# Specificity of a simple selector, keyed by its first character. Type selectors count as 1.
_SPECIFICITY_WEIGHTS = {"#": 2**20, ".": 2**10, "[": 2**10, ":": 2**10, "*": 0}


class CompoundSelector(NamedTuple):
    """Conditions on one element, which is a child or descendant of the previous compound's match."""

    is_child: bool
    needs: frozenset[str]
    shuns: frozenset[str]


class Selector(NamedTuple):
    """A parsed selector. If not ``is_exact``, ``compounds`` omits conditions and may overmatch."""

    compounds: list[CompoundSelector]
    weight: int
    is_exact: bool


def get_selector_keys(element: Element) -> set[str]:
    """Return all selector keys that match the element."""
    attributes = element.attributes
    keys = {"*", element.tag, f"#{attributes.get('id', '')}"}
    keys.update(f".{name}" for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        keys.update((f"[{name}]", f"[{name}={value}]"))
    return keys


def parse_selectors(text: str) -> Iterator[Selector]:
    """Parse comma-separated selectors, skipping those for pseudo-elements or interactive states."""
    tokens = map(str.strip, _TOKEN_PATTERN.findall(text.strip()))
    for is_comma, group in groupby(tokens, key=",".__eq__):
        if not is_comma and not any(
            map(_IGNORED_PSEUDO_PATTERN.match, parts := list(group))
        ):
            yield _parse_selector(parts)


def _parse_selector(tokens: Iterable[str]) -> Selector:
    """Parse one selector, ignoring sibling conditions. An empty token is a descendant combinator."""
    compounds, specificity, is_exact = [], 0, True
    is_child, required, excluded = False, {"*"}, set()
    for token in [*tokens, ""]:
        if token in ("", ">"):
            compounds.append(
                CompoundSelector(is_child, frozenset(required), frozenset(excluded))
            )
            is_child = token == ">"
            required = {"*"}
            excluded = set()
        elif token in ("+", "~"):
            required, excluded, is_exact = {"*"}, set(), False
        else:
            is_negated = token.startswith(":not(")
            part = token[len(":not(") : -1].strip() if is_negated else token
            key, is_exact_key = _parse_selector_key(part)
            if is_exact_key or not is_negated:
                (excluded if is_negated else required).add(key)
            specificity = specificity + _SPECIFICITY_WEIGHTS.get(part[:1], 1)
            is_exact = is_exact and is_exact_key
    return Selector(compounds, specificity, is_exact)


def _parse_selector_key(part: str) -> tuple[str, bool]:
    """Return a key shared by all elements matching ``part``, and whether it matches only those."""
    if _NAME_PATTERN.fullmatch(part):
        return part.replace("\\", "") if part[0] in ".#" else part.lower(), True
    if match := _ATTRIBUTE_PATTERN.match(part):
        name, is_presence_check, value = match.groups()
        if value is not None:
            return f"[{name.lower()}={value}]", True
        return f"[{name.lower()}]", bool(is_presence_check)
    return "*", False
