"""Extract the visible text of web pages, laid out as in a text-mode browser."""

import re
import unicodedata
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from tagtide.llm.columns import per_row
from tagtide.llm.html_style import Path, Styles
from tagtide.llm.html_tree import CELLS, HEADINGS, ROW_GROUPS, Element, parse

# Cap the column width so one long cell does not pad every row. Longer cells are not truncated.
MAX_COLUMN_WIDTH = 80

_LIST_TAGS = frozenset("dir menu ol ul".split())
_BLANK_LINE_TAGS = (
    HEADINGS | _LIST_TAGS | frozenset("blockquote dl figure hr p pre table".split())
)
_INDENTED_TAGS = frozenset("blockquote dd".split())
_INLINE_DISPLAY_VALUES = ("inline", "contents", "ruby")
_PRESERVE_WHITESPACE_VALUES = ("pre", "pre-wrap", "break-spaces")
_COLUMN_GAP = 2
_MAX_COLUMN_SPAN = 64
_SPACES = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

# Roman numerals keyed by value.
_ROMAN = dict(
    zip(
        (1, 4, 5, 9, 10, 40, 50, 90, 100, 400, 500, 900, 1000),
        "I IV V IX X XL L XC C CD D CM M".split(),
    )
)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of ``html``. Requires no shuffle.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks start a
    new line. List items get a bullet or number and a hanging indent, table cells are aligned in
    columns, and preformatted text keeps its whitespace. Scripts, comments, the title and content
    hidden by attributes or styles are omitted; navigation and footers are visible, so are kept.

    Null HTML yields null, and a page with no visible content yields an empty string. Malformed
    markup is repaired as in browsers. Rows render independently, so duplicates get the same text.
    """
    render_udf = per_row(lambda html: None if html is None else render(html), "string")
    return pages.withColumn("text", render_udf("html"))


def render(html: str) -> str:
    """Return the visible text of one page."""
    root, stylesheets = parse(html)
    styles = Styles(stylesheets)
    return "\n".join(_render_lines(root, _Context(styles, styles.path_to(root))))


class _Context(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    styles: Styles
    path: Path
    visible: bool = True
    white_space: str = "normal"
    in_list: bool = False

    def entering(self, element: Element) -> tuple[str, "_Context"]:
        """Return the ``display`` value of ``element`` and the context for its children."""
        path = self.styles.path_to(element, self.path)
        style = self.styles.of(element, path)
        context = self._replace(path=path) if path else self
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            context = context._replace(visible=style["visibility"] == "visible")
        if "white-space" in style:
            context = context._replace(white_space=style["white-space"])
        return style.get("display", "inline"), context

    def shown(self, elements: list[Element]) -> list[tuple[Element, "_Context"]]:
        resolved = ((element, *self.entering(element)) for element in elements)
        return [
            (element, context)
            for element, display, context in resolved
            if display != "none"
        ]


class _TextLayout:
    """Line buffer that collapses whitespace and gaps between blocks, and trims both ends."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._words: list[str] = []
        self._space = self._gap = False

    def write(self, text: str, white_space: str) -> None:
        preserve_whitespace = white_space in _PRESERVE_WHITESPACE_VALUES
        lines = (
            text.split("\n")
            if preserve_whitespace or white_space == "pre-line"
            else [text]
        )
        for i, line in enumerate(lines):
            if i:
                self.break_line()
            if preserve_whitespace:
                self._append(line)
                continue
            line = _SPACES.sub(" ", line)
            self._space |= line.startswith(" ")
            self._append(line.strip(" "))
            self._space |= line.endswith(" ")

    def break_line(self) -> None:
        line, self._words = "".join(self._words), []
        self.add([line.replace("\xa0", " ").rstrip()])

    def end_block(self, needs_gap: bool = False) -> None:
        if self._words:
            self.break_line()
        self._gap |= needs_gap

    def add(self, lines: list[str], first_prefix: str = "") -> None:
        """Append lines, with ``first_prefix`` on the first and a hanging indent on the rest."""
        for i, line in enumerate(lines):
            if self._gap and self.lines and self.lines[-1]:
                self.lines.append("")
            self._gap = False
            prefix = " " * len(first_prefix) if i else first_prefix
            if line or self.lines:
                self.lines.append(line and prefix + line)

    def finish(self) -> list[str]:
        self.end_block()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines

    def _append(self, text: str) -> None:
        if text:
            self._words.append(f" {text}" if self._space and self._words else text)
            self._space = False


def _render_lines(element: Element, context: _Context) -> list[str]:
    layout = _TextLayout()
    _render_children(element, context, layout)
    return layout.finish()


def _render_children(parent: Element, context: _Context, layout: _TextLayout) -> None:
    """Write the content of ``parent`` to ``layout``."""
    children = parent.children
    if parent.tag == "details" and "open" not in parent.attributes:
        children = parent.elements({"summary"})[:1]
    number, step = (
        _get_list_numbering(parent, context) if parent.tag == "ol" else (0, 0)
    )
    for child in children:
        if isinstance(child, str):
            layout.write(child if context.visible else " ", context.white_space)
            continue
        display, child_context = context.entering(child)
        if display == "none" or child.tag in ROW_GROUPS:
            continue
        if child.tag == "br":
            layout.break_line()
        elif display.startswith(_INLINE_DISPLAY_VALUES) and child.tag != "table":
            _render_children(child, child_context, layout)
        else:
            needs_gap = child.tag in _BLANK_LINE_TAGS and not (
                child.tag in _LIST_TAGS and context.in_list
            )
            layout.end_block(needs_gap)
            if child.tag == "li":
                number = _parse_int_attribute(child, "value", number)
                marker = (
                    f"{_format_ordinal(number, parent.attributes.get('type'))}. "
                    if step
                    else "* "
                )
                layout.add(
                    _render_lines(child, child_context._replace(in_list=True)), marker
                )
                number += step
            elif child.tag in _INDENTED_TAGS:
                layout.add(_render_lines(child, child_context), "    ")
            else:
                _render_children(child, child_context, layout)
            if child.tag == "table":
                layout.end_block()
                layout.add(_render_table(child, child_context))
            layout.end_block(needs_gap)


def _get_list_numbering(ordered_list: Element, context: _Context) -> tuple[int, int]:
    """Return the starting number and step of an ordered list."""
    if "reversed" in ordered_list.attributes:
        return (
            _parse_int_attribute(
                ordered_list, "start", len(context.shown(ordered_list.elements({"li"})))
            ),
            -1,
        )
    return _parse_int_attribute(ordered_list, "start", 1), 1


def _format_ordinal(number: int, list_type: str | None) -> str:
    if list_type in ("i", "I") and 0 < number < 4000:
        value, numeral = next(
            pair for pair in reversed(_ROMAN.items()) if pair[0] <= number
        )
        suffix = _format_ordinal(number - value, list_type) if number > value else ""
        return (numeral if list_type == "I" else numeral.lower()) + suffix
    if list_type not in ("a", "A") or number < 1:
        return str(number)
    quotient, offset = divmod(number - 1, 26)
    return (_format_ordinal(quotient, list_type) if quotient else "") + chr(
        ord(list_type) + offset
    )


class _Cell(NamedTuple):
    column: int
    span: int
    align: str
    lines: list[str]


def _render_table(table: Element, context: _Context) -> list[str]:
    groups = sorted(
        table.elements(ROW_GROUPS), key=lambda g: (g.tag != "thead", g.tag == "tfoot")
    )
    rows = [
        row
        for group, group_context in context.shown(groups)
        for row in _build_cell_grid(group, group_context)
    ]
    cells = sorted(
        (cell for row in rows for cell in row if cell.lines), key=lambda c: c.span
    )
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for column, span, _, lines in cells:
        required_width = (
            min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[column + span - 1] += max(
            required_width - sum(widths[column : column + span]), 0
        )
    offsets = [0, *accumulate(widths)]
    return [line for row in rows for line in _render_row(row, offsets)]


def _build_cell_grid(group: Element, context: _Context) -> list[list[_Cell]]:
    """Assign each row's cells to columns, skipping those occupied by an earlier ``rowspan``."""
    rows, next_free_row = [], {}
    for row_index, (row, row_context) in enumerate(
        context.shown(group.elements({"tr"}))
    ):
        rows.append([])
        column = 0
        for cell, cell_context in row_context.shown(row.elements(CELLS)):
            while next_free_row.get(column, 0) > row_index:
                column += 1
            colspan = min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            rowspan = _parse_int_attribute(cell, "rowspan", 1) or len(group.children)
            next_free_row.update(
                dict.fromkeys(range(column, column + colspan), row_index + rowspan)
            )
            align = _get_alignment(cell, cell_context) or _get_alignment(
                row, row_context
            )
            rows[-1].append(
                _Cell(column, colspan, align, _render_lines(cell, cell_context))
            )
            column += colspan
    return rows


def _get_alignment(element: Element, context: _Context) -> str:
    style = context.styles.of(element, context.path)
    return style.get("text-align", element.attributes.get("align", "").lower())


def _render_row(row: list[_Cell], offsets: list[int]) -> list[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    line_parts = [[] for _ in range(height)]
    line_widths = [0] * height
    for column, span, align, lines in row:
        for i, line in enumerate(lines):
            width = _display_width(line)
            free_width = max(
                offsets[column + span] - offsets[column] - _COLUMN_GAP - width, 0
            )
            start = offsets[column] + {
                "right": free_width,
                "center": free_width // 2,
            }.get(align, 0)
            padding = max(start - line_widths[i], _COLUMN_GAP if line_parts[i] else 0)
            line_parts[i].append(" " * padding + line)
            line_widths[i] += padding + width
    return ["".join(line).rstrip() for line in line_parts]


def _display_width(line: str) -> int:
    """Return the number of columns that ``line`` occupies in a monospace font."""
    if line.isascii():
        return len(line)
    n_wide = sum(unicodedata.east_asian_width(char) in "WF" for char in line)
    return len(line) + n_wide - sum(unicodedata.combining(char) > 0 for char in line)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
