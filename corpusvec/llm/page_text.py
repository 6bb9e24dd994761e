"""Visible text of web pages, laid out as a reader sees it.

A page's markup becomes a tree (closing tags may be missing), invisible parts are
dropped, and the rest is written with its block spacing: paragraphs apart,
list items marked and indented, table cells aligned in columns. A cell keeps its
own paragraphs, lists and tables.
"""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from corpusvec.llm.batches import slices

#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text for a program or shown only elsewhere.
UNSEEN = frozenset("head title style script noscript template iframe object audio video canvas svg math datalist noframes".split())
#: Elements whose content runs to their end tag, whatever it holds.
RAW = frozenset("style script textarea title iframe noframes".split())
#: Elements set apart by a line break, and those set apart by a blank line.
LINES = frozenset("address article aside body dd details dialog div dt fieldset figcaption footer form header hgroup html li main nav section summary legend option tr center".split())
PARAGRAPHS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
#: A start tag ends these open elements, if they are open inside the nearest of the listed ancestors.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
#: Elements that a head can hold; any other, or text, ends it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Parts of a table with the elements that can hold them, and elements that hold nothing but such parts.
SECTIONS = frozenset({"table", "thead", "tbody", "tfoot"})
PARTS = dict.fromkeys(("caption", "col", "colgroup", "thead", "tbody", "tfoot"), frozenset({"table"})) | {"tr": SECTIONS} | dict.fromkeys(("td", "th"), SECTIONS | {"tr"})
FRAMES = SECTIONS | {"tr"}
#: Elements that a paragraph cannot hold; an end tag never reaches beyond the nearest of BOUNDS.
ENDS_PARAGRAPH = (LINES | PARAGRAPHS) - {"tr", "dd", "dt", "li", "option", "legend", "summary", "html", "body"} | {"li", "dd", "dt"}
BOUNDS = frozenset({"table", "td", "th", "html"})

#: Elements nest this deep at most; what is deeper stays beside its parent, as in browsers.
MAX_DEPTH = 512
#: Columns are aligned up to this width; a row with wider text and several lines in a cell is written cell by cell.
WIDE = 80
#: Columns and rows that a cell can span, as in browsers.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
ATTRIBUTE = re.compile(r"([^\s/=][^\s/=]*+)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")
MAY_HIDE = re.compile(r"hidden|style", re.I)
UNSHOWN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")


def values_of(attributes: str) -> dict[str, str]:
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    return values


def span(value: str, most: int) -> int:
    """The number of columns or rows that an attribute gives; 1 without one."""
    digits = re.match(r"\s*\+?([0-9]{1,9})", value)
    return min(int(digits[1]), most) if digits else 1


def hides(attributes: str) -> bool:
    """The attributes of a start tag hide its element; values of other attributes may hold any words."""
    if not MAY_HIDE.search(attributes):
        return False
    values = values_of(attributes)
    return "hidden" in values or values.get("aria-hidden", "").strip().lower() == "true" or bool(UNSHOWN.search(html.unescape(values.get("style", ""))))


class Node:
    """``columns`` and ``rows`` are those that a cell spans; ``rows`` 0 means all that follow. ``chosen`` options are shown."""

    __slots__ = ("children", "chosen", "columns", "hidden", "rows", "tag")

    def __init__(self, tag: str, hidden: bool = False, attributes: str = ""):
        self.tag, self.hidden, self.children = tag, hidden, []
        self.columns, self.rows, self.chosen = 1, 1, False
        if tag in ("td", "th") and attributes:
            values = values_of(attributes)
            self.columns, self.rows = max(span(values.get("colspan", ""), MOST_COLUMNS), 1), span(values.get("rowspan", ""), MOST_ROWS)
        elif tag in ("option", "select"):
            self.chosen = ("selected" if tag == "option" else "multiple") in values_of(attributes)
        elif tag == "dialog":
            self.hidden |= "open" not in values_of(attributes)


def parse(markup: str) -> Node:
    """The page as a tree of nodes and text, with the end tags that the markup leaves out.

    What stands in a table outside its cells and caption moves in front of the table, as in browsers.
    """
    root = Node("html")
    open_nodes, at, end = [root], 0, len(markup)

    def close(tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        """Close the outermost open element of ``tags`` that lies inside the nearest of ``within``."""
        cut = 0
        for i in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[i].tag in tags:
                cut = i
            elif open_nodes[i].tag in within:
                break
        if cut:
            del open_nodes[cut:]

    def open_table() -> int:
        """The place of the innermost open table, or 0."""
        for i in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[i].tag == "table":
                return i
            if open_nodes[i].tag in ("template", "noscript"):
                break
        return 0

    def add(child: Node | str) -> None:
        if open_nodes[-1].tag in FRAMES and (table := open_table()):
            open_nodes[table - 1].children.insert(-1, child)  # an open table is the last child
        else:
            open_nodes[-1].children.append(child)

    while at < end:
        found = TOKEN.search(markup, at)
        if text := html.unescape(markup[at : found.start() if found else end]):
            if SPACE.fullmatch(text):
                open_nodes[-1].children.append(text)
            else:
                if open_nodes[-1].tag == "head":
                    open_nodes.pop()
                add(text)
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag == "br":
                add(Node("br"))
            else:
                for i in range(len(open_nodes) - 1, 0, -1):
                    if open_nodes[i].tag == tag:
                        del open_nodes[i:]
                        break
                    if open_nodes[i].tag in BOUNDS and tag not in ("body", "html") and (open_nodes[i].tag == "table" or tag not in FRAMES):
                        break
            continue
        if open_nodes[-1].tag == "head" and tag not in IN_HEAD:
            open_nodes.pop()
        table = open_table() if tag in PARTS or tag == "table" or open_nodes[-1].tag in FRAMES else 0
        if table and tag == "table" and not any(x.tag in ("td", "th", "caption") for x in open_nodes[table:]):
            del open_nodes[table:]
        if tag in ENDS_PARAGRAPH:
            close({"p"}, BOUNDS)
        node = Node(tag, tag in UNSEEN or hides(found[3]), found[3])
        if table and tag in PARTS:
            while open_nodes[-1].tag not in PARTS[tag]:
                open_nodes.pop()
            if tag in ("td", "th") and open_nodes[-1].tag != "tr":
                row = Node("tr")
                open_nodes[-1].children.append(row)
                open_nodes.append(row)
            open_nodes[-1].children.append(node)
            if tag not in ("col", "colgroup"):
                open_nodes.append(node)
            continue
        if table and tag == "form" and open_nodes[-1].tag in FRAMES:
            continue  # such a form holds nothing
        if tag in IMPLIED_END:
            close(*IMPLIED_END[tag])
        add(node)
        if tag in RAW:
            stop = re.compile(rf"</{tag}\s*>", re.I).search(markup, at)
            if tag == "textarea":
                node.children.append(html.unescape(markup[at : stop.start() if stop else end]))
            at = stop.end() if stop else end
        elif tag not in EMPTY and len(open_nodes) < MAX_DEPTH:
            open_nodes.append(node)
    return root


def width(text: str) -> int:
    """Columns that a text takes: wide characters take two, combining marks none."""
    return len(text) if text.isascii() else sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Page:
    """Collects lines; ``gap`` is the number of line breaks due before the next text."""

    def __init__(self):
        self.lines, self.line, self.gap, self.prefix = [], "", 0, ""

    def text(self, text: str) -> None:
        text = SPACE.sub(" ", text)
        if text == " " and not self.line or not text:
            return
        if not self.line:
            text = text.lstrip(" ")
        elif self.line.endswith(" "):
            text = text.removeprefix(" ")
        self.line += text

    def end_line(self) -> None:
        if line := self.line.rstrip(" "):
            if self.lines and self.gap > 1:
                self.lines.append("")
            self.lines.append(self.prefix + line)
            self.gap, self.prefix = 0, " " * len(self.prefix)
        self.line = ""

    def apart(self, breaks: int) -> None:
        self.end_line()
        self.gap = max(self.gap, breaks)

    def block(self, lines: list[str]) -> None:
        """Ready lines, such as those of a table."""
        if lines:
            if self.lines and self.gap > 1:
                self.lines.append("")
            self.lines += [self.prefix + x for x in lines]
            self.gap, self.prefix = 0, " " * len(self.prefix)


def rows_of(table: Node) -> list[list[Node]]:
    """The cells of each row; rows of tables inside a cell are not among them."""
    rows, stack = [], [table]
    while stack:
        node = stack.pop()
        if node.tag == "tr":
            rows.append([c for c in node.children if isinstance(c, Node) and c.tag in ("td", "th") and not c.hidden])
        elif node is table or node.tag in ("thead", "tbody", "tfoot"):
            stack += [c for c in reversed(node.children) if isinstance(c, Node) and not c.hidden]
    return rows


def laid_out(table: Node) -> list[str]:
    """The lines of a table; each column begins at the same place in all rows."""
    rows, taken, placed = rows_of(table), {}, []
    for r, row in enumerate(rows):
        at, cells = 0, []
        for cell in row:
            while taken.get(at, -1) >= r:
                at += 1
            if text := render(cell):
                cells.append((at, cell.columns, text.split("\n")))
            if cell.rows != 1:
                taken |= dict.fromkeys(range(at, at + cell.columns), r + cell.rows - 1 if cell.rows else len(rows))
            at += cell.columns
        placed.append(cells)
    columns = sorted({at for cells in placed for at, *_ in cells})
    widths = dict.fromkeys(columns, 0)
    # Cells of one column come first, so that a heading over several only adds what they lack.
    for at, across, lines in sorted((c for cells in placed for c in cells), key=lambda c: c[1]):
        under = columns[bisect_left(columns, at) : bisect_left(columns, at + across)]
        have = sum(widths[c] + 2 for c in under) - 2
        widths[under[-1]] += max(max((w for x in lines if (w := width(x)) <= WIDE), default=0) - have, 0)
    begins = dict(zip(columns, accumulate((widths[c] + 2 for c in columns), initial=0)))
    out = []
    for cells in placed:
        if len(cells) > 1 and any(len(x) > 1 for *_, x in cells) and any(width(y) > WIDE for *_, x in cells for y in x):
            for *_, lines in cells:
                out += ["", *lines] if out else lines
            continue
        for i in range(max((len(x) for *_, x in cells), default=0)):
            parts, end = [], 0
            for at, _, lines in cells:
                if i < len(lines) and lines[i]:
                    gap = max(begins[at] - end, 2 if parts else 0)
                    parts.append(" " * gap + lines[i])
                    end += gap + width(lines[i])
            out.append("".join(parts))
    return out


def shown_option(select: Node) -> Node | None:
    """The option that a closed list shows: the last one that is selected, or the first."""
    options, stack = [], [select]
    while stack:
        node = stack.pop()
        if node.tag == "option":
            options.append(node)
        else:
            stack += [c for c in reversed(node.children) if isinstance(c, Node) and not c.hidden]
    return next((o for o in reversed(options) if o.chosen), options[0] if options else None)


def render(root: Node) -> str:
    """Visible text below ``root``; works through a stack, so deep pages need no deep recursion outside tables."""
    page = Page()
    steps: list[tuple[str, object]] = [("node", c) for c in reversed(root.children)]
    lists: list[int | None] = []
    raw = 0
    while steps:
        kind, item = steps.pop()
        if kind == "leave":
            page.apart(1 if item in LINES or len(lists) > 1 and item in ("ul", "ol", "menu") else 2)
            if item in ("ul", "ol", "menu"):
                lists.pop()
            raw -= item == "pre"
            if item == "li":
                page.prefix = "  " * max(len(lists) - 1, 0)
            if not lists:
                page.prefix = ""
        elif isinstance(item, str):
            for i, line in enumerate(item.split("\n") if raw else [item]):
                if i:
                    page.end_line()
                if raw:
                    page.line += line
                else:
                    page.text(line)
        elif item.hidden:
            continue
        elif item.tag == "br":
            page.end_line()
        elif item.tag == "select" and not item.chosen:
            if option := shown_option(item):
                steps += [("node", c) for c in reversed(option.children)]
        elif item.tag == "table" and rows_of(item):
            page.apart(2)
            for c in item.children:
                if isinstance(c, Node) and c.tag == "caption" and not c.hidden:
                    page.block([x for x in render(c).split("\n") if x])
            page.end_line()
            page.block(laid_out(item))
            page.apart(2)
        else:
            if item.tag in LINES or item.tag in PARAGRAPHS:
                page.apart(1 if item.tag in LINES or lists and item.tag in ("ul", "ol", "menu") else 2)
                steps.append(("leave", item.tag))
            if item.tag in ("ul", "ol", "menu"):
                lists.append(0 if item.tag == "ol" else None)
            elif item.tag == "li":
                if lists and lists[-1] is not None:
                    lists[-1] += 1
                page.prefix = "  " * max(len(lists) - 1, 0) + (f"{lists[-1]}. " if lists and lists[-1] else "- ")
            elif item.tag in ("td", "th"):
                page.text(" ")
            raw += item.tag == "pre"
            steps += [("node", c) for c in reversed(item.children)]
    page.end_line()
    return "\n".join(page.lines)


def visible_text(markup: str | None) -> str:
    return render(parse(markup)) if markup else ""


def extract_page_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(page_id, text)`` for every page: all visible text. Null or empty markup gives an empty text; equal rows stay separate. A very long page is worked through whole, in memory of about its own size."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [visible_text(x) for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    rows = pages.select(pages[id_col].cast("bigint").alias("page_id"), pages[html_col].cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id bigint, text string")
