"""Visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)", re.S)
#: A name, in which quotes are plain characters, and a value that is quoted only if it starts with a quote.
_ATTRIBUTE = re.compile(r"[\s/]*(=?[^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)(\"|\Z)|'([^']*)('|\Z)|([^\s>]*)))?", re.S)
_SPACE = re.compile(r"[ \t\n\f\r]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that are never shown.
UNSEEN = frozenset("head script style title template noscript iframe noembed noframes object audio video canvas svg "
                   "datalist select".split())
#: Elements that start and end a line of their own.
BLOCKS = frozenset("html body address article aside blockquote center details dialog dd div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section "
                   "summary table caption tr ul thead tbody tfoot".split())
#: Blocks with an empty line before and after them.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
#: A start tag closes an open element of these kinds, unless one of the second set lies between.
_CLOSES = {tag: (frozenset(closed.split()), frozenset(limits.split())) for tags, closed, limits in (
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("tr", "tr td th caption", "table"),
    ("td th", "td th", "table tr"), ("thead tbody tfoot", "thead tbody tfoot tr td th caption", "table"),
    ("option", "option", "select"),
    (" ".join(sorted(BLOCKS - {"html", "body", "tr", "thead", "tbody", "tfoot", "caption"})), "p", "td th table button"),
) for tag in tags.split()}

#: Parts of a table that hold no text themselves, and what may stand in them; browsers move all else before the table.
TABLE_PARTS = frozenset("table thead tbody tfoot tr".split())
_CELLS_AND_PARTS = TABLE_PARTS | {"td", "th", "caption"}
IN_TABLE = frozenset("caption colgroup col thead tbody tfoot tr td th style script template".split())


class Node:
    """An element; ``children`` are elements and texts, ``across`` and ``down`` the columns and rows of a cell."""

    __slots__ = ("tag", "hidden", "children", "start", "across", "down", "lines")

    def __init__(self, tag: str, hidden: bool = False, start: int = 1, across: int = 1, down: int = 1) -> None:
        self.tag, self.hidden, self.start, self.across, self.down = tag, hidden, start, across, down
        self.children: list[Node | str] = []
        #: What a table looks like, once it was laid out.
        self.lines: list[str] | None = None


def _attributes(html: str, at: int) -> tuple[dict[str, str], int]:
    """The attributes of a tag whose name ends at ``at``, and where the tag ends; the first of a name counts."""
    found: dict[str, str] = {}
    while at < len(html):
        if html[at] == ">":
            return found, at + 1
        m = _ATTRIBUTE.match(html, at)
        if m.end() == at:
            at += 1
            continue
        if m[1]:
            found.setdefault(m[1].lower(), m[2] or m[4] or m[6] or "")
        at = m.end()
    return found, at


def _number(text: str, default: int, most: int) -> int:
    text = text.strip()
    return min(max(int(text), 1), most) if text.isascii() and text.isdigit() and len(text) < 9 else default


def _element(tag: str, found: dict[str, str]) -> Node:
    hidden = (tag in UNSEEN or "hidden" in found or tag == "input" or bool(_HIDDEN_STYLE.search(found.get("style", ""))))
    start = found.get("start", "")
    start = int(start) if tag == "ol" and start.isascii() and start.isdigit() and len(start) < 9 else 1
    return Node(tag, hidden, start, _number(found.get("colspan", ""), 1, 1000), _number(found.get("rowspan", ""), 1, 65534))


class _Open:
    """The open elements, with the places of each tag among them, so that no search walks through them all."""

    def __init__(self, root: Node) -> None:
        self.nodes = [root]
        self.places: dict[str, list[int]] = {}

    def push(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def cut(self, place: int) -> None:
        """Close the element at ``place`` and all in it."""
        while len(self.nodes) > place:
            self.places[self.nodes.pop().tag].pop()

    def last(self, tags: Iterable[str]) -> int:
        """The place of the innermost element with one of ``tags``; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def first_after(self, tags: Iterable[str], limit: int) -> int | None:
        """The outermost element with one of ``tags`` inside of the one at ``limit``."""
        after = [places[k] for tag in tags if (places := self.places.get(tag)) and (k := bisect_right(places, limit)) < len(places)]
        return min(after, default=None)


def parse(html: str) -> Node:
    """The page as a tree. Missing end tags are implied and stray ones are ignored."""
    root = Node("html")
    stack, at = _Open(root), 0

    def moved(child: Node | str) -> None:
        """Add loose content of a table to what holds the table, before it."""
        place = stack.last(["table"])
        if place:
            stack.nodes[place - 1].children.insert(-1, child)
        else:
            stack.nodes[-1].children.append(child)

    while at < len(html):
        m = _TOKEN.search(html, at)
        text = html[at:m.start() if m else len(html)]
        if text and stack.nodes[-1].tag in TABLE_PARTS and unescape(text).strip(" \t\n\f\r"):
            moved(unescape(text))
        elif text:
            stack.nodes[-1].children.append(unescape(text))
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        found, at = _attributes(html, at)
        if m[1]:
            place = stack.last([tag])
            if place and place >= stack.last(["table"]):
                stack.cut(place)
            continue
        if tag in ("html", "body"):
            continue
        closed, limits = _CLOSES.get(tag, ((), ()))
        place = stack.first_after(closed, stack.last(limits))
        if place is not None:
            stack.cut(place)
        if stack.nodes[-1].tag == "head" and tag not in ("title", "meta", "link", "style", "script", "base", "noscript", "template"):
            stack.cut(len(stack.nodes) - 1)
        if tag in _CELLS_AND_PARTS:
            # What was moved before the table ends where the table goes on.
            place = stack.last(_CELLS_AND_PARTS)
            if stack.nodes[place].tag in TABLE_PARTS:
                stack.cut(place + 1)
                if tag == "table":
                    # A table can't stand between the cells of another one, which ends here.
                    stack.cut(stack.last(["table"]))
        if tag in ("td", "th") and stack.nodes[-1].tag in ("table", "thead", "tbody", "tfoot"):
            stack.nodes[-1].children.append(Node("tr"))
            stack.push(stack.nodes[-1].children[-1])
        node = _element(tag, found)
        if stack.nodes[-1].tag in TABLE_PARTS and tag not in IN_TABLE:
            if tag == "form":
                # It is closed at once, so that the cells after it stay in their row.
                continue
            moved(node)
        else:
            stack.nodes[-1].children.append(node)
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>?", re.I).search(html, at)
            text = html[at:end.start() if end else len(html)]
            node.children.append(unescape(text) if tag in ("textarea", "title") else text)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            stack.push(node)
    return root


class _Page:
    """Lines of text with collapsed white space, list markers and the wanted gaps between them."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        self.marker = ""

    def text(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if text != " " or self.line:
            self.line.append(text)

    def end_line(self, gap: bool = False, keep_empty: bool = False) -> None:
        line = _SPACE.sub(" ", "".join(self.line)).strip(" ")
        self.line = []
        if line or keep_empty:
            self.put(line)
        self.gap |= gap

    def put(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(self.marker + line)
        self.marker = ""


def _rows(table: Node) -> list[list[Node]]:
    rows, todo = [], [table]
    while todo:
        node = todo.pop()
        if node.tag == "tr" and not node.hidden:
            rows.append([c for c in node.children if isinstance(c, Node) and c.tag in ("td", "th") and not c.hidden])
        elif node is table or (node.tag in ("thead", "tbody", "tfoot") and not node.hidden):
            todo += [c for c in reversed(node.children) if isinstance(c, Node)]
    return [r for r in rows if r]


def _tables(root: Node) -> list[Node]:
    """All tables that are shown, each before those in it."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if not node.hidden:
            if node.tag == "table":
                found.append(node)
            todo += [child for child in node.children if isinstance(child, Node)]
    return found


def _lay_out(table: Node) -> list[str]:
    """A table's lines: cells in aligned columns, two spaces apart, with all their lines. What stands outside of cells comes first."""
    page = _Page()
    for child in table.children:
        if isinstance(child, str):
            page.text(child)
        elif child.tag not in ("tr", "thead", "tbody", "tfoot"):
            _render(page, child)
    page.end_line()
    rows: list[list[tuple[int, int, list[str]]]] = []
    taken: dict[int, int] = {}  # Columns that a cell from above still covers, and for how many rows.
    for row in _rows(table):
        column, cells, below = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for cell in row:
            while column in taken:
                column += 1
            cells.append((column, cell.across, _lines(cell)))
            if cell.down > 1:
                below |= dict.fromkeys(range(column, column + cell.across), cell.down - 1)
            column += cell.across
        rows.append(cells)
        taken = below
    if all(column == 0 for cells in rows for column, _, _ in cells):
        # One column only lays out a page; its lines stay as they are.
        for cells in rows:
            for _, _, lines in cells:
                page.lines += lines
        return page.lines
    widths: dict[int, int] = {}
    for cells in rows:
        for column, across, lines in cells:
            if across == 1:
                widths[column] = max(widths.get(column, 0), max(map(len, lines), default=0))
    used = sorted(widths.keys() | {column for cells in rows for column, _, _ in cells})
    left = dict(zip(used, accumulate((widths.get(c, 0) + 2 for c in used), initial=0)))
    for cells in rows:
        for k in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for column, _, lines in cells:
                if k < len(lines) and lines[k]:
                    # A cell across several columns may reach past the next one's place.
                    line = line.ljust(max(left[column], len(line) + 2 if line else 0)) + lines[k]
            page.lines.append(line)
    return page.lines


def _render(page: _Page, root: Node, depth: int = 0) -> None:
    """Walk the tree with a stack of its own, as pages may nest deeply."""
    todo: list[tuple[Node | str, str]] = [(root, "open")]
    lists: list[list] = []
    verbatim = 0
    while todo:
        node, step = todo.pop()
        if isinstance(node, str):
            if verbatim:
                *lines, last = node.split("\n")
                for line in lines:
                    page.put("".join(page.line) + line.rstrip("\r"))
                    page.line = []
                page.line.append(last)
            else:
                page.text(node)
            continue
        tag = node.tag
        if step == "close":
            if tag in ("ul", "ol", "menu"):
                lists.pop()
            if tag == "pre":
                verbatim -= 1
                if "".join(page.line).strip():
                    page.put("".join(page.line).rstrip())
                page.line = []
            page.end_line(gap=tag in SPACED and not (lists and tag in ("ul", "ol")))
            continue
        if node.hidden:
            continue
        if tag == "br":
            page.end_line(keep_empty=bool(page.line) or not page.gap)
        elif tag in BLOCKS:
            page.end_line(gap=tag in SPACED and not (lists and tag in ("ul", "ol")))
            if tag == "table":
                for number, line in enumerate(node.lines or []):
                    # Its empty lines are its own.
                    page.put(line) if number == 0 else page.lines.append(line)
                page.gap = True
                continue
            if tag in ("ul", "ol", "menu"):
                lists.append([tag, node.start])
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 1]
                page.marker = "  " * (len(lists) - 1) + (f"{kind[1]}. " if kind[0] == "ol" else "- ")
                kind[1] += 1
            verbatim += tag == "pre"
            todo.append((node, "close"))
            todo += [(child, "open") for child in reversed(node.children)]
        else:
            todo += [(child, "open") for child in reversed(node.children)]
            if tag in ("td", "th"):
                page.text(" ")


def _lines(node: Node) -> list[str]:
    page = _Page()
    _render(page, node)
    page.end_line()
    lines = page.lines
    while lines and not lines[-1]:
        lines.pop()
    start = next((k for k, line in enumerate(lines) if line), 0)
    return lines[start:] if start else lines


def render(root: Node) -> str:
    """The text of a page. Inner tables are laid out before those around them, so nesting costs no recursion."""
    for table in reversed(_tables(root)):
        table.lines = _lay_out(table)
        table.children = []
    return "\n".join(_lines(root))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """All visible text of each page: page_id, text. One row per row of ``pages``.

    Blocks stand on lines of their own, paragraphs, lists and tables after an
    empty line, list items behind a dash or number, table cells in columns. A
    null or empty page gives an empty text; broken mark-up is read as browsers
    do, as far as it concerns the text. Other columns are not read.
    """
    schema = f"page_id {pages.schema[id_col].dataType.simpleString()}, text string"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [render(parse(str(html))) if html.is_valid else "" for html in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html")).mapInArrow(extract, schema)
