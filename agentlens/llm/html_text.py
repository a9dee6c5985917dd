"""Visible text of HTML pages, laid out as a browser would: blocks apart, lists marked, table cells aligned.

Tags are read in order and build a tree of open elements, with the end tags that HTML lets authors leave
out. What is not shown, such as scripts and hidden elements, is passed over. Each element that
needs a layout of its own (list items, table cells, preformatted text) gathers its text and
hands it to the one around it when it closes.
"""

from __future__ import annotations

import re
import textwrap
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A quote opens a value only right after an equals sign; elsewhere, as in title=it's, it is a letter.
TAG = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z))""", re.S)
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = set("head script style template title noembed noframes iframe datalist audio video canvas object defs desc metadata".split())
#: Lines to leave free before and after an element; 0: only a new line.
SPACED = dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl menu table blockquote pre figure fieldset".split(), 1) | dict.fromkeys(
    "address article aside body center dd details dialog div dt figcaption footer form header hgroup hr html legend li main nav "
    "optgroup option search section summary tr caption text".split(), 0)
#: Elements that end an open one by starting, and where the search for it stops.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "thead": ({"caption"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"optgroup"}, {"select"}), "body": ({"head"}, {"html"}),
}
P_ENDERS = {name for name in SPACED if name not in ("body", "html", "li", "dd", "dt", "tr", "option", "optgroup", "legend", "caption")}
#: Lines of cells beside others are wrapped to this width where they have spaces.
WIDEST_CELL = 60
#: The most columns and rows that a cell spans in HTML.
MOST_SPANNED = {"colspan": 1000, "rowspan": 65534}


@dataclass
class Item:
    """Where a list item begins, and again where it ends. Its mark is written before its first line, and indents the others."""

    mark: str
    begun: bool = False


@dataclass
class Box:
    """What gathers text: pieces of text, numbers for line ends with so many free lines, finished lines with their indent, and list items."""

    parts: list[str | int | tuple[int, str] | Item] = field(default_factory=list)
    rows: list[list[str]] | None = None
    #: For each column the last row that a cell from above reaches into.
    covered: dict[int, int] = field(default_factory=dict)

    def lines(self) -> list[tuple[int, str]]:
        """Indent and text of each line, with white space as browsers collapse it."""
        lines: list[tuple[int, str]] = []
        line: list[str] = []
        gap, indent = -1, 0
        #: Open items, those without a line yet, and the free lines that were due before the first of these.
        items: list[Item] = []
        bare: list[Item] = []

        def emit(within: int, text: str) -> None:
            nonlocal gap, indent
            lines.extend([(0, "")] * (gap if lines else 0))
            if bare:
                lines.append((indent, "".join([*(item.mark for item in bare), " " * within, text])))
                indent += sum(len(item.mark) for item in bare)
                bare.clear()
            else:
                lines.append((indent + within if text else 0, text))
            gap = 0

        def end() -> None:
            joined = SPACE.sub(" ", "".join(line)).strip(" ")
            line.clear()
            if joined.strip():
                emit(0, joined)

        for part in self.parts:
            if isinstance(part, str):
                line.append(part)
                continue
            end()
            if isinstance(part, tuple):
                emit(*part)
            elif isinstance(part, int):
                # Free lines at the start of an item are left out, and so are those at its end.
                gap = gap if bare else max(gap, part)
            elif items and items[-1] is part:
                items.pop()
                if bare:
                    bare.pop()
                else:
                    indent, gap = indent - len(part.mark), 0
            else:
                items.append(part)
                bare.append(part)
        end()
        return lines

    def text(self) -> str:
        return "\n".join(" " * indent + text for indent, text in self.lines())

    def add_cell(self, text: str, columns: int, rows: int) -> None:
        """Put a cell into the first free column of the current row."""
        if not self.rows:
            self.rows.append([])
        at, row = len(self.rows) - 1, self.rows[-1]
        while self.covered.get(len(row), -1) >= at:
            row.append("")
        if rows > 1:
            self.covered |= dict.fromkeys(range(len(row), len(row) + columns), at + rows - 1)
        row += [text, *[""] * (columns - 1)]


def wrapped(line: str) -> list[str]:
    """A line cut at spaces into lines that fit a cell. Longer words stay whole."""
    if len(line) <= WIDEST_CELL:
        return [line]
    return textwrap.wrap(line, WIDEST_CELL, break_long_words=False, break_on_hyphens=False, replace_whitespace=False, expand_tabs=False)


def table_text(rows: list[list[str]]) -> list[str]:
    """The lines of a table with its columns aligned. A cell alone in its row is no part of a column and stays as wide as it is."""
    width: dict[int, int] = {}
    laid_out = []
    for row in rows:
        alone = sum(map(bool, row)) < 2
        cells = [cell.split("\n") if alone else [part for line in cell.split("\n") for part in wrapped(line)] for cell in row]
        laid_out.append(cells)
        for i, cell in enumerate(cells):
            if not alone:
                width[i] = max(width.get(i, 0), *map(len, cell))
    out = []
    for cells in laid_out:
        for k in range(max(map(len, cells), default=0)):
            out.append("  ".join((cell[k] if k < len(cell) else "").ljust(width.get(i, 0)) for i, cell in enumerate(cells)).rstrip())
    return [line for line in out if line]


@dataclass
class Element:
    """An open element. ``gone`` elements take no part in the page; an invisible one can hold visible ones."""

    name: str
    gone: bool
    invisible: bool
    box: Box
    number: int | None = None
    item: Item | None = None
    spans: tuple[int, int] = (1, 1)


def verbatim(part: str | int | tuple[int, str] | Item) -> str:
    """What a part of preformatted text adds to it."""
    if isinstance(part, Item):
        part.begun = not part.begun
        return part.mark if part.begun else ""
    if isinstance(part, int):
        return "\n" if part < 0 else ""
    return part if isinstance(part, str) else " " * part[0] + part[1] + "\n"


class Page:
    """The open elements from the outermost in, and how many there are of each name."""

    def __init__(self) -> None:
        self.open = [Element("", False, False, Box())]
        self.count: Counter[str] = Counter()

    def add(self, text: str) -> None:
        inner = self.open[-1]
        if not (inner.gone or inner.invisible) and text and not (inner.name in ("table", "tr", "tbody", "thead", "tfoot") and not text.strip()):
            inner.box.parts.append(text)

    def nearest(self, names: set[str]) -> Element | None:
        """The innermost open element of ``names``."""
        if not any(self.count[n] for n in names):
            return None
        return next(e for e in reversed(self.open) if e.name in names)

    def end_open(self, names: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``names``, unless one of ``within`` is met first."""
        if not any(self.count[n] for n in names):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].name in names:
                while len(self.open) > at:
                    self.close()
                return
            if self.open[at].name in within:
                return

    def start(self, name: str, attributes: dict[str, str]) -> None:
        if name in ENDS:
            self.end_open(*ENDS[name])
        if name in P_ENDERS:
            self.end_open({"p"}, {"td", "th", "li", "table", "button", "caption", "object"})
        around, style = self.open[-1], attributes.get("style", "")
        gone = around.gone or name in UNSEEN or "hidden" in attributes or bool(NO_DISPLAY.search(style))
        if name in VOID:
            if not gone and name in ("br", "hr"):
                around.box.parts.append(-1 if name == "br" else 0)
            return
        if name in SPACED and not gone:
            around.box.parts.append(SPACED[name])
        visibility = VISIBILITY.search(style)
        own = Box(rows=[] if name == "table" else None) if name in ("td", "th", "table", "pre", "textarea") else around.box
        element = Element(name, gone, visibility[1].lower() != "visible" if visibility else around.invisible, own)
        if name == "ol":
            number = attributes.get("start", "1")
            element.number = int(number) if re.fullmatch(r"-?\d{1,9}", number) else 1
        if name == "li" and not gone:
            owner, mark = self.nearest({"ul", "ol", "menu"}), "- "
            if owner and owner.number is not None:
                mark, owner.number = f"{owner.number}. ", owner.number + 1
            element.item = Item(mark)
            own.parts.append(element.item)
        if name in ("td", "th"):
            given = {k: attributes.get(k, "1") for k in MOST_SPANNED}
            element.spans = tuple(min(int(v) or MOST_SPANNED[k], MOST_SPANNED[k]) if re.fullmatch(r"[0-9]{1,9}", v) else 1 for k, v in given.items())
        self.open.append(element)
        self.count[name] += 1
        if name == "tr" and not gone and (table := self.nearest({"table"})):
            table.box.rows.append([])

    def close(self) -> None:
        element = self.open.pop()
        name, box, around = element.name, element.box, self.open[-1].box
        self.count[name] -= 1
        if element.gone:
            return
        if box is not around:
            if name in ("td", "th") and (table := self.nearest({"table"})):
                table.box.add_cell(box.text(), *element.spans)
                return
            if name in ("pre", "textarea"):
                text = "".join(map(verbatim, box.parts)).strip("\n")
                lines = [(0, line) for line in text.split("\n")] if text.strip() else []
            else:
                lines = box.lines() + [(0, line) for line in table_text(box.rows or [])]
            if lines:
                around.parts += [SPACED.get(name, 0), *lines, 0]
        if element.item:
            around.parts.append(element.item)
        if name in SPACED:
            around.parts.append(SPACED[name])


def visible_text(html: str | None) -> str:
    """The text that a reader of the page sees."""
    html, page, at = html or "", Page(), 0
    while at < len(html):
        tag = TAG.search(html, at)
        if not tag:
            page.add(unescape(html[at:]))
            break
        page.add(unescape(html[at:tag.start()]))
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if name == "p" and not page.count["p"]:
                page.start("p", {})
            page.end_open({name}, set() if name in ("table", "body", "html") else {"table"} if name in SPACED else {"td", "th", "table"})
            continue
        page.start(name, {k.lower(): unescape((v or "").strip("\"'")) for k, v in ATTRIBUTE.findall(tag[3])} if tag[3] else {})
        if name in RAW:
            end = re.compile(rf"</{name}[\s/>]", re.I).search(html, at)
            end = end.start() if end else len(html)
            page.add(unescape(html[at:end]) if name in ("textarea", "title") else "")
            at = end
    while len(page.open) > 1:
        page.close()
    return page.open[0].box.text()


def page_text(html: Column) -> Column:
    """The visible text of each whole page. Null and empty pages have an empty text. Only the page is read."""
    @F.pandas_udf("string")
    def rendered(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text, na_action=None)

    return rendered(html)
