"""Visible text of web pages, laid out as a reader sees it.

A tree is built from the tags as browsers do: some elements end where others begin, and some never have
content. Hidden elements are left out. The rest is written top to bottom: blocks on lines of their own,
paragraphs apart, lists with marks and indents, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript title meta link datalist iframe object audio video canvas svg".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr form".split())
BLOCKS = APART | set("address article aside body center details dd div dt fieldset figcaption footer header html li "
                     "legend main menu nav option section summary tr caption".split())
# An element of the first kind ends an open one of the second, unless one of the third stands between.
IMPLIED = [
    (set("address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
         "header hr main menu nav ol p pre section table ul".split()), {"p"}, {"table", "td", "th", "button", "li"}),
    ({"li"}, {"li"}, {"ul", "ol", "menu", "table"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl", "table"}),
    ({"td", "th"}, {"td", "th"}, {"tr", "table"}),
    ({"tr"}, {"tr"}, {"table"}),
    ({"thead", "tbody", "tfoot"}, {"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    ({"option", "optgroup"}, {"option"}, {"select", "datalist"}),
    ({"body"}, {"head"}, set()),
]
CLOSES = {tag: [(ends, stops) for begins, ends, stops in IMPLIED if tag in begins]
          for tag in set().union(*(begins for begins, _, _ in IMPLIED))}
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
INDENT = 200    # lists nested deeper keep their marks, but move no further to the right
WIDEST = 40     # columns are aligned up to this many characters; longer cells run on
INVISIBLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def visible(self) -> bool:
        a = self.attributes
        return not (self.tag in HIDDEN or "hidden" in a or INVISIBLE.search(a.get("style") or "")
                    or self.tag == "input" and (a.get("type") or "").lower() == "hidden")

    def number(self, name: str, default: int) -> int:
        value = self.attributes.get(name) or ""
        return int(value) if re.fullmatch("[0-9]{1,9}", value) else default


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}  # where in ``open`` the elements of each tag are

    def _last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def _close(self, place: int) -> None:
        """End the element at a place and all within it."""
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def handle_starttag(self, tag, attributes):
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        for ends, stops in CLOSES.get(tag, ()):
            place = self._last(ends)
            if place > self._last(stops):
                self._close(place)
        element = Element(tag, dict(attributes))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)  # "/>" means nothing in HTML, save in drawings
        if self.open[-1].tag == tag and self._last(("svg", "math")):
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag):
        place = self._last((tag,))
        if place and (tag in ("tr", "table", "tbody", "thead", "tfoot") or place >= self._last(("td", "th", "table"))):
            self._close(place)

    def handle_data(self, data):
        if self.open[-1].tag == "head" and SPACE.sub("", data):
            self._close(len(self.open) - 1)
        self.open[-1].children.append(data)


class Page:
    """Lines of text as they are written."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.indent, self.mark, self.gap, self.space = "", "", False, False
        self.parts, self.fresh = 0, True    # blocks with text so far; whether the next line begins one

    def write(self, text: str) -> None:
        """Text that flows on in the current line; white space counts once."""
        words = SPACE.sub(" ", text)
        if words.strip(" "):
            if self.line and (self.space or words[0] == " "):
                self.line.append(" ")
            self.space = words[-1] == " "
            self._start()
            self.line.append(words.strip(" "))
        elif words:
            self.space = True

    def _start(self) -> None:
        if not self.line:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.parts, self.fresh = self.parts + self.fresh, False
            self.line.append(self.indent[:len(self.indent) - len(self.mark)] + self.mark)
            self.mark = ""

    def end(self, apart: bool = False, within: bool = False) -> None:
        """End the line if something is in it; ``apart`` leaves a blank line before what follows, and after
        a break ``within`` a block the block goes on."""
        self.fresh = self.fresh or not within
        if self.line:
            self.lines.append("".join(self.line).rstrip())
        self.line, self.space = [], False
        self.gap = self.gap or apart

    def exact(self, text: str) -> None:
        """A line as it is."""
        self._start()
        self.line.append(text)
        self.end()


def run_steps(first: Generator) -> None:
    """Run a generator and those that it yields, each to its end before the one that yielded it goes on.

    They call each other like functions, but however deep a page is nested, Python's own stack is not.
    """
    running = [first]
    while running:
        inner = next(running[-1], None)
        if inner is None:
            running.pop()
        else:
            running.append(inner)


def layout(element: Element, page: Page) -> Generator:
    """Steps that write an element's visible text."""
    tag, block = element.tag, element.tag in BLOCKS
    if tag == "br":
        page.end(within=True)
        return
    if tag == "img":
        page.write(element.attributes.get("alt") or "")
        return
    if block:
        page.end(apart=tag in APART and not (tag in ("ul", "ol") and page.indent))
    if tag == "table":
        yield _table(element, page)
    elif tag == "pre":
        for line in _plain(element).strip("\n").split("\n"):
            page.exact(line)
    else:
        number = element.number("start", 1)
        for child in element.children:
            if isinstance(child, str):
                page.write(child)
            elif child.visible():
                if child.tag == "li":
                    mark = f"{number}. " if tag == "ol" else "- "
                    number += 1
                    before = page.indent
                    page.end()
                    page.indent, page.mark = (before + " " * len(mark))[:max(INDENT, len(mark))], mark
                    yield layout(child, page)
                    page.end()
                    page.indent, page.mark = before, ""
                else:
                    yield layout(child, page)
    if block:
        page.end(apart=tag in APART and not (tag in ("ul", "ol") and page.indent))


def _plain(element: Element) -> str:
    parts, left = [], element.children[::-1]
    while left:
        child = left.pop()
        if isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append("\n")
        elif child.visible():
            left += child.children[::-1]
    return "".join(parts)


def _table(table: Element, page: Page) -> Generator:
    """Captions first, then a line for each row, its cells below those of the same column.

    A row with a cell of several blocks, as in tables that arrange a page, is written cell after cell.
    """
    rows: list[list[tuple[int, Page]]] = []     # each cell with its column
    widths: dict[int, int] = {}

    def collect(element: Element) -> Generator:
        cells, column = [], 0
        for child in element.children:
            if isinstance(child, str):
                if not child.strip():
                    continue
                child = Element("td", children=[child])  # stray text counts as a cell
            if not child.visible():
                continue
            if child.tag == "caption":
                yield layout(child, page)
            elif child.tag in ("tr", "tbody", "thead", "tfoot"):
                yield collect(child)
            else:
                cell, span = Page(), min(max(child.number("colspan", 1), 1), 1000)  # browsers stop there too
                yield layout(child, cell)
                cell.end()
                if cell.parts <= 1:
                    cell.lines = [" ".join(x for x in map(str.strip, cell.lines) if x)]
                    if span == 1 and len(cell.lines[0]) <= WIDEST:
                        widths[column] = max(widths.get(column, 0), len(cell.lines[0]))
                cells.append((column, cell))
                column += span
        if cells:
            rows.append(cells)

    yield collect(table)
    page.end()
    places, place = {}, 0
    for column in sorted({column for row in rows for column, _ in row}):
        places[column] = place
        place += widths.get(column, 0) + 2
    for row in rows:
        if any(cell.parts > 1 for _, cell in row):
            for _, cell in row:
                page.end(apart=True)
                for line in cell.lines if cell.parts else ():
                    page.exact(line)
            page.end(apart=True)
            continue
        line = ""
        for column, cell in row:
            line = (line and line + "  ").ljust(places[column]) + cell.lines[0]
        if line.strip():
            page.exact(line.rstrip())


def visible_text(html: str) -> str:
    """The text that a page shows."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    page = Page()
    run_steps(layout(builder.root, page))
    page.end()
    return "\n".join(page.lines).replace("\xa0", " ")


def extract_text(df: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Add the visible text of each page.

    Null stays null; an empty page, or one without visible text, gives an empty text. Broken and very
    long pages are read to their end; a tag that never ends is text. All rows and all other columns stay; ``output`` replaces a column
    of that name.
    """
    ship_package(df.sparkSession)
    schema = df.drop(output).withColumn(output, F.lit(None).cast("string")).schema
    kept = [n for n in df.columns if n != output]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if page is None else visible_text(page) for page in batch.column(html).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(texts, pa.string())],
                                             [*kept, output])

    return df.mapInArrow(run, schema)
