"""Plain text of HTML pages as a browser would lay it out.

The page is read tag by tag. Open elements form the current branch of the
document tree; end tags that HTML lets authors leave out are implied, and an
element hidden by its tag, its attributes or its inline style hides what it holds.
Visible text flows into lines: blocks start new lines, paragraphs, lists and tables
have blank lines around them, list items carry markers, and the cells of a
table column line up.
"""

from __future__ import annotations

import re
import textwrap
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.batches import text_slices
from panelkit.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript title datalist iframe object audio video canvas".split())
#: Parts of drawings and formulas that are not shown.
UNSEEN |= set("metadata desc defs annotation annotation-xml".split())
#: Any other element, or text, ends a head whose end tag is left out.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset".split())
BLOCKS = SPACED | set(
    "address article aside body caption dd details dialog div dt figcaption footer form header hgroup hr html legend li "
    "main nav option optgroup search section summary".split()
)
#: A start tag ends an open element of the first set, unless one of the second set lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "option": ({"option"}, {"select", "table"}),
    "optgroup": ({"option", "optgroup"}, {"select", "table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "body": ({"head"}, set()),
} | dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}))
HIDDEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
#: Longer lines of a cell are wrapped unless nothing stands to their right, so one long cell cannot widen every row.
WIDEST_CELL = 60
#: A cell spans at most so many columns and rows, as HTML says.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
COLUMN_GAP = "  "
#: A tag that begins here but has no end; the rest of the page belongs to it.
OPEN_TAG = re.compile(r"<[a-zA-Z/!?]")
WIDEST_INDENT = 40


class Flow:
    """Text of the page, or of one table cell, broken into lines."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.indent = self.marker = ""
        self.gap = self.space = False

    def text(self, data: str, keep_space: bool = False) -> None:
        if keep_space:
            first, *rest = data.split("\n")
            self._add(first)
            for line in rest:
                self.end_line(keep_empty=True)
                self._add(line)
            return
        words = data.split()
        if words and (data[0].isspace() or self.space) and self.parts:
            self.parts.append(" ")
        self.space = data[-1:].isspace() or (self.space and not words)
        self._add(" ".join(words))

    def _add(self, text: str) -> None:
        if text:
            if not self.parts:
                if self.gap and self.lines:
                    self.lines.append("")
                self.gap = False
                self.parts = [self.marker or self.indent]
                self.marker = ""
            self.parts.append(text)

    def end_line(self, keep_empty: bool = False) -> None:
        if self.parts:
            self.lines.append("".join(self.parts).rstrip())
        elif keep_empty and self.lines:
            self.lines.append("")
        self.parts, self.space = [], False

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.gap |= spaced

    def add_lines(self, lines: list[str]) -> None:
        for line in lines:
            self._add(line)
            self.end_line(keep_empty=True)

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


@dataclass
class Cell:
    """Lines of text that span so many columns and rows from ``column`` on."""

    columns: int
    rows: int
    lines: list[str] = field(default_factory=list)
    column: int = 0


def place(rows: list[list[Cell]]) -> int:
    """Give each cell its first column that no cell above reaches into; returns the number of columns."""
    taken: dict[int, int] = {}
    width = 0
    for row in rows:
        at = 0
        for cell in row:
            while at in taken:
                at += 1
            cell.column = at
            if cell.rows > 1:
                taken |= dict.fromkeys(range(at, at + cell.columns), cell.rows)
            at += cell.columns
            width = max(width, at)
        taken = {column: left - 1 for column, left in taken.items() if left > 1}
    return width


def wrapped(line: str) -> list[str]:
    if len(line) <= WIDEST_CELL:
        return [line]
    return textwrap.wrap(
        line, WIDEST_CELL, expand_tabs=False, replace_whitespace=False, break_long_words=False, break_on_hyphens=False
    )


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Lines of a table; cells of a column begin at the same place, also below and beside cells that span several."""
    n_columns = place(rows)
    widths = [0] * n_columns
    for row in rows:
        for cell in row:
            if cell.column + cell.columns < n_columns:
                cell.lines = [part for line in cell.lines for part in wrapped(line)]
            if cell.columns == 1:
                widths[cell.column] = max(widths[cell.column], min(WIDEST_CELL, max(map(len, cell.lines), default=0)))
    for cell in (cell for row in rows for cell in row if cell.columns > 1):
        last = cell.column + cell.columns - 1
        room = sum(width + len(COLUMN_GAP) for width in widths[cell.column : last] if width) + widths[last]
        widths[last] += max(0, min(WIDEST_CELL, max(map(len, cell.lines), default=0)) - room)
    starts = [0, *accumulate(width + len(COLUMN_GAP) if width else 0 for width in widths)]
    lines = []
    for row in rows:
        for k in range(max((len(cell.lines) for cell in row), default=0)):
            text = ""
            for cell in row:
                if k < len(cell.lines) and cell.lines[k]:
                    gap = COLUMN_GAP if text else ""
                    text = (text + gap).ljust(starts[cell.column]) + cell.lines[k]
            lines.append(text.rstrip())
    return lines


def span(value: str | None, most: int) -> int:
    """The number in a ``colspan`` or ``rowspan`` attribute; 1 if it is none."""
    return min(most, int(value)) if value and re.fullmatch("0*[1-9][0-9]{0,8}", value.strip()) else 1


class LayoutParser(HTMLParser):
    """Keeps the open elements as ``(tag, hidden, preformatted)`` and writes visible text to flows."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool, bool]] = [("", False, False)]
        self.open: Counter = Counter()
        self.flows, self.tables, self.lists = [Flow()], [], []

    def handle_starttag(self, tag, attrs):
        if self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self._close({"head"}, set())
        ends, limits = IMPLIED_ENDS.get(tag, (set(), set()))
        self._close(ends, limits)
        if tag in BLOCKS:
            self._close({"p"}, {"table", "td", "th", "button", "caption"})
        attributes = dict(attrs)
        _, hidden, pre = self.stack[-1]
        hidden = (
            hidden
            or tag in UNSEEN
            or "hidden" in attributes
            or bool(HIDDEN_STYLE.search(attributes.get("style") or ""))
            or (tag == "dialog" and "open" not in attributes)
        )
        if not hidden:
            self._begin(tag, attributes)
        if tag not in VOID:
            self.stack.append((tag, hidden, pre or tag in ("pre", "textarea")))
            self.open[tag] += 1

    def _begin(self, tag: str, attributes: dict) -> None:
        flow = self.flows[-1]
        if tag == "br":
            flow.end_line(keep_empty=True)
        elif tag == "text":  # a label of a drawing stands by itself
            flow.space = True
        elif tag in BLOCKS:
            flow.block(tag in SPACED and not (tag in ("ul", "ol") and self.lists))
        if tag in ("ul", "ol"):
            start = attributes.get("start") or ""
            number = int(start) if tag == "ol" and re.fullmatch(r"-?\d{1,9}", start) else 1
            self.lists.append([number if tag == "ol" else None, flow.indent])
        elif tag == "li":
            number, indent = self.lists[-1] if self.lists else (None, "")
            marker = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1][0] += 1
            flow.marker = indent + marker
            if self.lists and len(indent) < WIDEST_INDENT:
                flow.indent = indent + " " * len(marker)
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            spans = span(attributes.get("colspan"), MOST_COLUMNS), span(attributes.get("rowspan"), MOST_ROWS)
            self.tables[-1][-1].append(Cell(*spans))
            self.flows.append(Flow())

    def _close(self, tags: set[str], limits: set[str]) -> None:
        """End the innermost open element of ``tags`` and all inside it, if no limit lies between."""
        if not any(self.open[tag] for tag in tags):
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[depth][0]
            if tag in tags:
                while len(self.stack) > depth:
                    self._end(*self.stack.pop()[:2])
                return
            if tag in limits:
                return

    def _end(self, tag: str, hidden: bool) -> None:
        self.open[tag] -= 1
        if hidden:
            return
        if tag in ("td", "th") and self.tables:
            self.tables[-1][-1][-1].lines = self.flows.pop().finished()
        elif tag == "table":
            lines = aligned(self.tables.pop())
            self.flows[-1].add_lines(lines)
        elif tag in ("ul", "ol"):
            self.flows[-1].end_line()
            self.flows[-1].indent, self.flows[-1].marker = self.lists.pop()[1], ""
        if tag in BLOCKS:
            self.flows[-1].block(tag in SPACED and not (tag in ("ul", "ol") and self.lists))
            if tag == "li":
                self.flows[-1].marker = ""

    def handle_endtag(self, tag):
        self._close({tag}, set() if tag in ("table", "body", "html") else {"table"} - {tag})

    def handle_data(self, data):
        if self.stack[-1][0] == "head" and data.strip():
            self._close({"head"}, set())
        _, hidden, pre = self.stack[-1]
        if not hidden and data:
            self.flows[-1].text(data, pre)

    def result(self) -> str:
        self.close()
        while len(self.stack) > 1:
            self._end(*self.stack.pop()[:2])
        return "\n".join(self.flows[0].finished())


def visible_text(html: str) -> str:
    """The text a reader of the page sees."""
    parser = LayoutParser()
    # Without this cut, the parser reads the rest once more for each tag that has no end.
    unfinished = OPEN_TAG.search(html, html.rfind(">") + 1)
    parser.feed(html[: unfinished.start()] if unfinished else html)
    return parser.result().strip("\n")


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id`` and visible ``text`` of every row.

    A null or empty page and one without visible text give an empty text. Repeated
    rows are repeated in the result, an empty table gives an empty one, and other
    columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, pages in text_slices(batches):
            texts = pa.array([visible_text(page) for page in pages], pa.string())
            yield pa.record_batch([pa.array(ids, pa.int64()), texts], names=["page_id", "text"])

    return pages.select(F.col(id_col).cast("long"), F.col(html_col)).mapInArrow(extract, "page_id long, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of all ``pages``."""
    return extract_text(read_table(spark, tables_dir, "pages"))
