"""Visible text of web pages, laid out as a browser would place it.

Tags are read in order into a stack of open elements. Missing end tags are
implied as in HTML: a new list item ends the last one, a block ends an open
paragraph. An element that has a layout of its own (list item, table cell,
quotation) collects its lines and hands them to its parent when it closes.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
                  r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s/][^\s/=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|(\S*+)))?")
_MAY_HIDE = re.compile(r"hidden|display|visibility", re.I)
_NOT_DISPLAYED = re.compile(r"(?<![\w-])display\s*:\s*none(?![\w-])", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)(?![\w-])", re.I)
_SPAN = re.compile(r"\s*(\d{1,3})")
_NUMBER = re.compile(r"\s*(-?\d{1,9})")

NEVER_SHOWN = frozenset("head title script style template noscript noframes iframe object audio video canvas "
                        "datalist".split())
#: Parts of drawings and formulas that aren't displayed, and those that hold HTML.
_NOT_DRAWN = frozenset("annotation annotation-xml defs desc metadata symbol clippath mask pattern marker".split())
_DRAWINGS = frozenset({"svg", "math"})
_HTML_INSIDE = frozenset("foreignobject mi mo mn ms mtext".split())
#: Labels and matrix cells are drawn apart from each other.
_APART = frozenset({"text", "mtd"})
_RAW = frozenset("script style textarea title noscript noframes iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_IN_HEAD = frozenset("head html meta link title style script base noscript template".split())
#: Blocks with a blank line around them, and plain blocks.
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol menu dl table blockquote pre hr figure fieldset".split())
_BLOCKS = _SPACED | frozenset("html body div section article header footer nav aside main address form li dt dd "
                              "caption figcaption details summary center dir legend option search".split())
_LISTS = frozenset({"ul", "ol", "menu"})
_OWN_LAYOUT = frozenset("li dd blockquote pre td th table caption".split())
#: What a start tag ends, and the elements it doesn't look beyond.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "caption"}, {"table"}),
         "thead": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}), "option": ({"option"}, {"select"})}
_ENDS["tbody"] = _ENDS["tfoot"] = _ENDS["thead"]
_CELLS = frozenset({"td", "th", "caption", "table"})
#: Layouts inside each other at most. Elements deeper inside still start and end
#: lines, but aren't indented or aligned any further.
MAX_DEPTH = 256
#: Cells are padded to the widest of their column, up to this width.
MAX_PADDING = 40


def _attributes(text: str) -> dict[str, str]:
    """Values by name in lower case; of equal names the first counts."""
    return {name.lower(): a or b or c for name, a, b, c in reversed(_ATTRIBUTE.findall(text))}


#: How an element is hidden. What is inside an invisible one can be made visible again.
_SHOWN, _INVISIBLE, _ABSENT = range(3)


def _hidden(text: str, outer: int) -> int:
    """How an element with these attributes is hidden inside a displayed one."""
    if not _MAY_HIDE.search(text):
        return outer
    attributes = _attributes(text)
    style = attributes.get("style", "")
    if "hidden" in attributes or _NOT_DISPLAYED.search(style):
        return _ABSENT
    said = _VISIBILITY.findall(style)
    return outer if not said else _SHOWN if said[-1].lower() == "visible" else _INVISIBLE


def _count(pattern: re.Pattern, value: str | None, default: int) -> int:
    found = pattern.match(value or "")
    return int(found[1]) if found else default


class _Flow:
    """Lines of a part of the page, ``depth`` layouts inside it. ``gap`` asks for a
    blank line before the next."""

    __slots__ = ("lines", "text", "gap", "rows", "keep_space", "depth", "table", "row", "held")

    def __init__(self, keep_space: bool = False, depth: int = 0, table: bool = False):
        self.lines: list[str] = []
        self.text: list[str] = []
        self.rows: list[list[list[str]]] = []
        self.gap, self.keep_space = False, keep_space
        self.depth, self.table = depth, table
        #: number of the last row, and for columns that a cell above reaches into, the
        #: first row below that cell
        self.row, self.held = 0, {}

    def end_line(self) -> None:
        if self.text:
            text = "".join(self.text)
            self.text.clear()
            lines = text.strip("\n").split("\n") if self.keep_space else [" ".join(text.split())]
            if text.strip():
                self.add(lines, False)

    def end_rows(self) -> None:
        rows, self.rows, self.row, self.held = self.rows, [], 0, {}
        self.add(_aligned(rows), False)

    def end_row(self) -> None:
        if self.rows and not self.rows[-1]:
            self.row += 1  # a row without cells counts for those that reach into it
        self.rows.append([])

    def add_cell(self, lines: list[str], columns: int, rows: int) -> None:
        """Put a cell into the last row, in the first column that is free."""
        self.rows = self.rows or [[]]
        row = self.rows[-1]
        self.row += not row
        while self.held.get(len(row), 0) > self.row:
            row.append([])
        if rows != 1:  # 0 means all rows below
            self.held |= dict.fromkeys(range(len(row), len(row) + columns), self.row + (rows or 1 << 30))
        row += [lines] + [[]] * (columns - 1)

    def add(self, lines: list[str], spaced: bool) -> None:
        if lines:
            if self.rows and not self.table:  # cells without a table keep their place
                self.end_rows()
            if (self.gap or spaced) and self.lines:
                self.lines.append("")
            self.lines += lines
            self.gap = spaced


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    """Table rows with their columns at the same place. Cells of several lines
    stand side by side if all lines are short, else one below the other, so
    that columns of running text aren't mixed."""
    widths: Counter[int] = Counter()
    below = [any(len(cell) > 1 for cell in row) and any(len(x) > MAX_PADDING for cell in row for x in cell)
             for row in rows]
    for row, apart in zip(rows, below):
        for i, cell in enumerate(() if apart else row):
            widths[i] = max(widths[i], min(max(map(len, cell), default=0), MAX_PADDING))
    lines: list[str] = []
    after = False  # whether the last row had its cells below each other
    for row, apart in zip(rows, below):
        if apart:
            for cell in filter(None, row):
                lines += [""] * bool(lines) + cell
        elif any(row):
            lines += [""] * after + ["  ".join(x.ljust(widths[i]) for i, x in enumerate(line)).rstrip()
                      for line in zip_longest(*row, fillvalue="")]
        after = apart or after and not any(row)
    return lines


class _Page:
    def __init__(self) -> None:
        self.root = _Flow()
        #: tag, flow its content goes to, whether it is hidden, attributes
        self.open: list[tuple[str, _Flow, int, str]] = [("", self.root, _SHOWN, "")]
        #: next number of each open list
        self.numbers: list[int] = []
        #: where the open elements of each tag stand in ``open``
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def innermost(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element of these tags, 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def close(self) -> None:
        tag, flow, hidden, attributes = self.open.pop()
        self.places[tag].pop()
        if tag in _LISTS:
            self.numbers.pop()
        outer = self.open[-1][1]
        if tag in _BLOCKS or tag in _CELLS:
            flow.end_line()
        if flow is not outer:
            flow.end_rows()
        if flow is outer or hidden:
            if tag in _SPACED and not hidden:
                flow.gap = True
            elif tag == "tr" and not hidden:
                flow.end_row()
            elif tag in _APART and not hidden:
                flow.text.append(" ")
            return
        if tag == "table":
            outer.end_line()
            outer.add(flow.lines, True)
        elif tag in ("td", "th"):
            spans = _attributes(attributes) if attributes else {}
            outer.add_cell(flow.lines, max(_count(_SPAN, spans.get("colspan"), 1), 1), _count(_SPAN, spans.get("rowspan"), 1))
        elif tag == "li":
            mark = "- "
            if self.innermost(["ol"]) > self.innermost(["ul", "menu"]):
                number = _count(_NUMBER, _attributes(attributes).get("value") if attributes else None, self.numbers[-1])
                mark, self.numbers[-1] = f"{number}. ", number + 1
            outer.end_line()
            outer.add([(" " * len(mark) if i else mark) + x if x else "" for i, x in enumerate(flow.lines)], False)
        else:
            outer.end_line()
            indent = "  " if tag in ("dd", "blockquote") else ""
            outer.add([indent + x if x else "" for x in flow.lines], tag in _SPACED)

    def close_until(self, tags: set[str] | frozenset[str], fence: set[str] | frozenset[str]) -> None:
        """End the innermost of ``tags`` and all inside it, unless a fence is met."""
        depth = self.innermost(tags)
        if depth > self.innermost(fence):
            while len(self.open) > depth:
                self.close()

    def in_drawing(self) -> bool:
        return self.innermost(_DRAWINGS) > self.innermost(_HTML_INSIDE)

    def start(self, tag: str, attributes: str) -> None:
        if self.places["head"] and tag not in _IN_HEAD:
            self.close_until({"head"}, frozenset())
        if tag in _ENDS:
            ended, fence = _ENDS[tag]
            for _ in ended if tag in ("thead", "tbody", "tfoot", "tr") else (1,):
                self.close_until(ended, fence)
        if tag in _BLOCKS:
            if self.in_drawing():  # a block ends a drawing that was left open
                self.close_until(_DRAWINGS, _HTML_INSIDE)
            self.close_until({"p"}, _CELLS)
        _, flow, hidden, _ = self.open[-1]
        if tag in _VOID:
            if tag == "br" and not hidden:
                flow.text.append("\n") if flow.keep_space else flow.end_line()
            elif tag == "hr" and not hidden:
                flow.end_line()
                flow.gap = True
            return
        if hidden == _ABSENT or tag in NEVER_SHOWN or tag in _NOT_DRAWN and self.in_drawing():
            hidden = _ABSENT
        else:
            hidden = _hidden(attributes, hidden)
        if tag in _LISTS:
            self.numbers.append(_count(_NUMBER, _attributes(attributes).get("start") if attributes else None, 1))
        if not hidden:
            if tag in _BLOCKS or tag in _CELLS:
                flow.end_line()
                flow.gap = flow.gap or tag in _SPACED
            if tag in _APART:
                flow.text.append(" ")
            if tag == "tr":
                flow.rows.append([])
            if tag in _OWN_LAYOUT and (flow.depth < MAX_DEPTH or tag == "pre" and not flow.keep_space):
                flow = _Flow(tag == "pre" or flow.keep_space, flow.depth + 1, tag == "table")
        self.places[tag].append(len(self.open))
        self.open.append((tag, flow, hidden, attributes))

    def say(self, text: str) -> None:
        if self.places["head"] and self.open[-1][0] == "head" and text.strip():
            self.close_until({"head"}, frozenset())
        _, flow, hidden, _ = self.open[-1]
        if not hidden:
            flow.text.append(unescape(text) if "&" in text else text)


def visible_text(html: str) -> str:
    """The text a reader sees, one line per line of the layout."""
    page, at = _Page(), 0
    while True:
        found = _TAG.search(html, at)
        if found is None:
            break
        if found.start() > at:
            page.say(html[at:found.start()])
        at = found.end()
        tag = found[2] or found[5]
        if tag is None:
            continue
        tag = tag.lower()
        if found[1] or found[4]:
            if tag == "br":
                page.start("br", "")
            else:
                page.close_until({tag}, frozenset() if tag in ("table", "html", "body") else _CELLS - {tag})
            continue
        attributes = found[3] or found[6] or ""
        if attributes.endswith("/") and (tag in _DRAWINGS or page.in_drawing()):
            continue  # an element without content; HTML's own have no such form
        page.start(tag, attributes)
        if tag in _RAW:  # no tags inside, whatever it looks like
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
            stop = end.start() if end else len(html)
            page.say(html[at:stop])
            at = stop
    page.say(html[at:])
    while len(page.open) > 1:
        page.close()
    page.root.end_line()
    page.root.end_rows()
    return "\n".join(page.root.lines)


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the visible text of every page. A null page has null text, an empty
    one or one without visible text an empty text. All rows and columns stay; a
    column named ``into`` is replaced."""
    @F.arrow_udf("string")
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if x is None else visible_text(x) for x in batch.to_pylist()], pa.string())

    return pages.withColumn(into, render(F.col(html)))


def page_text_report(spark, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).select("page_id", "url", "text")
