"""Extract the visible text of web pages, formatted as a text browser would render it.

Boilerplate is not removed: menus and footers are visible too, and are left to the quality rules.
Paragraphs are separated by a blank line, lists get markers and indentation, and table cells are
padded into columns.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from filmstrata.llm.corpus import sanitize_text
from filmstrata.llm.html_markers import list_marker
from filmstrata.llm.html_style import PREFORMATTED_TAGS, Styles
from filmstrata.llm.html_tree import (
    CELLS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse,
    tag_set,
    unescape,
)
from filmstrata.operators.columns import require_columns

_MARGIN_TAGS = HEADING_TAGS | LIST_TAGS | tag_set("blockquote dl figure hr p pre table")
_ROW_GROUP_ORDER = {"thead": 0, "tbody": 1, "tfoot": 2}
_INPUTS_WITHOUT_TEXT = tag_set("checkbox color file hidden image password radio range")
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
# Soft hyphens are only visible at line wraps, and this renderer never wraps.
_SOFT_HYPHEN = "\xad"

_COLUMN_GAP = 2
# Fraction of a cell's unused width that becomes left padding, by alignment.
_LEFT_PADDING_RATIOS = {"center": 0.5, "right": 1, "end": 1}
# These limits only cap added whitespace. Text in wider cells and deeper lists is never truncated.
_MAX_COLUMN_WIDTH = 80
_MAX_TABLE_WIDTH = 400
_MAX_SPAN = 100
_MAX_INDENT = 60


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` with a rendered ``text`` column, overwriting any existing ``text``.

    Null or empty pages, and pages with no visible content, produce an empty string. Each row is
    rendered independently and in full, without a shuffle. Duplicate rows are preserved, and empty
    input returns no rows.
    """
    require_columns(pages, [html_col], "text extraction")
    return pages.withColumn("text", visible_text(col(html_col))).drop(
        *{html_col} - {"text"}
    )


def visible_text(html: Column) -> Column:
    """Return a column expression that applies :func:`render` to ``html``."""

    @arrow_udf("string")
    def render_udf(pages: pa.Array) -> pa.Array:
        return pa.array([render(page.as_py()) for page in pages], pa.string())

    return render_udf(sanitize_text(html))


def render(html: str) -> str:
    """Render one HTML page as formatted plain text."""
    root, buffer = parse(html), _TextBuffer()
    # Ignore the body's own style: pages only hide the entire body until their scripts have run.
    (body,) = root.children
    # Each generator yields its children's generators, avoiding recursion on deeply nested pages.
    stack = [_render_children(body.children, _RenderContext(buffer, Styles(root)))]
    while stack:
        if child_generator := next(stack[-1], None):
            stack.append(child_generator)
        else:
            stack.pop()
    return buffer.text()


class _TextBuffer:
    """An output buffer that defers spaces, line breaks and list markers until text follows."""

    def __init__(self) -> None:
        self.indent = self.marker = ""
        self.n_breaks = 0
        self._parts: list[str] = []
        self._is_spaced = False

    def part(self, n_breaks: int) -> None:
        """Request at least ``n_breaks`` line breaks, collapsing those of adjacent blocks."""
        self.n_breaks = max(self.n_breaks, n_breaks)

    def write(self, text: str, white_space: str) -> None:
        text = text.replace(_SOFT_HYPHEN, "")
        for line_index, line in enumerate(
            text.split("\n") if "pre" in white_space else [text]
        ):
            self.n_breaks += line_index > 0
            if white_space in ("pre", "pre-wrap"):
                self._put(line)
            else:
                line = _WHITESPACE_PATTERN.sub(" ", line)
                self._is_spaced |= line.startswith(" ")
                self._put(line.strip(" "))
                self._is_spaced |= line.endswith(" ")

    def text(self) -> str:
        return "".join(self._parts)

    def _put(self, text: str) -> None:
        if not text:
            return
        if self.n_breaks or not self._parts:
            self._parts.append("\n" * self.n_breaks * bool(self._parts))
            self._parts.append(self.marker or self.indent)
        elif self._is_spaced:
            self._parts.append(" ")
        self._parts.append(text)
        self.n_breaks, self._is_spaced, self.marker = 0, False, ""


class _RenderContext(NamedTuple):
    """The output buffer and inherited state used to render an element."""

    page: _TextBuffer
    styles: Styles
    is_visible: bool = True
    white_space: str = "normal"
    alignment: str = "left"
    list_style: str = "disc"
    numbering: _ListNumbering | None = None

    def within(self, style: dict[str, str]) -> _RenderContext:
        if len(style) == 1:
            return self
        visibility_flags = {"visible": True, "hidden": False, "collapse": False}
        return self._replace(
            is_visible=visibility_flags.get(style.get("visibility"), self.is_visible),
            white_space=style.get("white-space", self.white_space),
            alignment=style.get("text-align", self.alignment),
            list_style=style.get("list-style", self.list_style),
        )


class _ListNumbering:
    """Tracks item numbers and generates markers for one list."""

    def __init__(self, parent: Element) -> None:
        self._is_ordered = parent.tag == "ol"
        self._step = -1 if "reversed" in parent.attributes else 1
        n_items = sum(_is_tag(child, "li") for child in parent.children)
        self._next = _get_int_attribute(
            parent, "start", 1 if self._step > 0 else n_items
        )

    def marker(self, item: Element, list_style: str) -> str:
        number = _get_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return list_marker(list_style, number, self._is_ordered)


class _Cell(NamedTuple):
    page: _TextBuffer
    n_columns: int
    n_rows: int
    alignment: str


class _PlacedCell(NamedTuple):
    """The rendered lines of a cell spanning columns ``start:end``."""

    start: int
    end: int
    lines: list[str]
    alignment: str


def _render_children(
    children: list[Element | str], context: _RenderContext
) -> Iterator:
    for child in children:
        if isinstance(child, Element):
            yield _render_element(child, context)
        else:
            context.page.write(
                *((child, context.white_space) if context.is_visible else (" ", ""))
            )


def _render_element(element: Element, parent_context: _RenderContext) -> Iterator:
    style = parent_context.styles.of(element)
    if style["display"] == "none":
        return
    context = parent_context.within(style)
    tag = element.tag
    buffer = parent_context.page
    is_block = not style["display"].startswith(("inline", "contents"))
    is_sublist = tag in LIST_TAGS and parent_context.numbering
    margin = is_block + (is_block and tag in _MARGIN_TAGS and not is_sublist)
    indent = buffer.indent

    buffer.part(margin)
    if tag == "br":
        buffer.n_breaks += 1
    elif tag in LIST_TAGS:
        context = context._replace(numbering=_ListNumbering(element))
    elif tag == "li" and is_block:
        marker = (context.numbering or _ListNumbering(element)).marker(
            element, context.list_style
        )
        buffer.marker = (buffer.marker or indent)[:_MAX_INDENT] + marker
        buffer.indent = " " * len(buffer.marker)
    elif tag in ("blockquote", "dd") and is_block:
        buffer.indent = indent[:_MAX_INDENT] + "  "

    # Treat a table containing another table as a layout table and render its cells sequentially.
    is_grid = tag == "table" and not element.holds_table
    yield (
        _render_table(element, context)
        if is_grid
        else _render_children(_visible_children(element), context)
    )
    # Discard an empty item's pending marker, but keep any marker from an enclosing item.
    buffer.indent, buffer.marker = indent, buffer.marker[: len(indent)]
    buffer.part(margin)


def _visible_children(element: Element) -> list[Element | str]:
    tag = element.tag
    attributes = element.attributes
    children = element.children
    if tag == "details" and "open" not in attributes:
        return [child for child in children if _is_tag(child, "summary")][:1]
    if (
        tag == "input"
        and attributes.get("type", "").lower() not in _INPUTS_WITHOUT_TEXT
    ):
        return [f" {unescape(attributes.get('value', ''))} "]
    if tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _render_table(table: Element, context: _RenderContext) -> Iterator:
    """Render captions and text outside cells first, then the header, body and footer rows."""
    row_groups: list[list[list[_Cell]]] = []

    def collect_cells(parent: Element, parent_context: _RenderContext) -> Iterator:
        for child in sorted(parent.children, key=_row_group_order):
            if not _is_tag(child, "tr", *CELLS, *_ROW_GROUP_ORDER):
                yield _render_children([child], parent_context)
            elif (style := parent_context.styles.of(child))["display"] == "none":
                continue
            elif child.tag in CELLS:
                cell_context = parent_context.within(style)._replace(page=_TextBuffer())
                row_groups[-1][-1].append(
                    _Cell(
                        cell_context.page,
                        *_get_cell_spans(child),
                        cell_context.alignment,
                    )
                )
                yield _render_children(child.children, cell_context)
            else:
                (row_groups[-1] if child.tag == "tr" else row_groups).append([])
                yield collect_cells(child, parent_context.within(style))

    yield collect_cells(table, context)
    for line in _aligned_lines(
        [row for row_group in row_groups for row in _place_cells(row_group) if row]
    ):
        context.page.part(1)
        context.page.write(line, "pre")


def _get_cell_spans(cell: Element) -> list[int]:
    """Return the clamped colspan and rowspan; a rowspan of 0 means the rest of the row group."""
    spans = (
        _get_int_attribute(cell, "colspan", 1),
        _get_int_attribute(cell, "rowspan", 1) or _MAX_SPAN,
    )
    return [min(max(span, 1), _MAX_SPAN) for span in spans]


def _place_cells(row_group: list[list[_Cell]]) -> Iterator[list[_PlacedCell]]:
    """Assign each cell to the first free column in its row. Spans never cross row groups."""
    next_free_row = Counter()
    for row_index, row in enumerate(row_group):
        placed_cells, end = [], 0
        for cell in row:
            start = next(
                column for column in count(end) if next_free_row[column] <= row_index
            )
            end = start + cell.n_columns
            for column in range(start, min(end, _MAX_TABLE_WIDTH)):
                next_free_row[column] = row_index + cell.n_rows
            if text := cell.page.text():
                placed_cells.append(
                    _PlacedCell(start, end, text.split("\n"), cell.alignment)
                )
        yield placed_cells


def _aligned_lines(grid: list[list[_PlacedCell]]) -> Iterator[str]:
    """Yield each row's text, with cells padded to column offsets shared by all rows."""
    offsets = [0]
    for start, end, lines, _ in sorted(
        chain.from_iterable(grid), key=lambda cell: cell.end
    ):
        offsets += offsets[-1:] * (end + 1 - len(offsets))
        required_offset = (
            offsets[start]
            + min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH)
            + _COLUMN_GAP
        )
        offsets[end] = max(offsets[end], min(required_offset, _MAX_TABLE_WIDTH))

    for row in grid:
        line_parts = [[] for _ in range(max(len(cell.lines) for cell in row))]
        line_widths = Counter()
        for start, end, lines, alignment in row:
            for line_index, line in enumerate(lines):
                if line:
                    width = _display_width(line)
                    unused_width = max(
                        offsets[end] - offsets[start] - _COLUMN_GAP - width, 0
                    )
                    text_offset = offsets[start] + int(
                        unused_width * _LEFT_PADDING_RATIOS.get(alignment, 0)
                    )
                    padding = max(
                        text_offset - line_widths[line_index],
                        _COLUMN_GAP * bool(line_parts[line_index]),
                    )
                    line_parts[line_index] += [" " * padding, line]
                    line_widths[line_index] += padding + width
        yield "\n".join(map("".join, line_parts))


def _display_width(line: str) -> int:
    """Return the width of a line in terminal columns."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _is_tag(child: Element | str, *tags: str) -> bool:
    return isinstance(child, Element) and child.tag in tags


def _row_group_order(child: Element | str) -> int:
    return _ROW_GROUP_ORDER.get(child.tag, 1) if isinstance(child, Element) else 1


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*([-+]?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
