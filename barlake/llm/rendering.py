"""Text of HTML pages as a reader sees it: blocks, lists and tables laid out in plain text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not shown as text.
UNSEEN = frozenset("audio canvas datalist head iframe noscript object script style svg template title video".split())
HEAD_ONLY = frozenset("base link meta noscript script style template title".split())
#: Elements on lines of their own; those in SPACED have an empty line around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend main menu nav ol option p pre section summary table ul".split()
)
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
#: Elements whose spaces and line breaks stand as they are.
AS_TYPED = frozenset("pre textarea".split())
SECTIONS = frozenset("thead tbody tfoot".split())
#: Elements laid out on their own before they join the text around them.
LAYERED = AS_TYPED | {"li", "td", "th"}
#: What a start tag closes, and the elements beyond which it does not look.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption"}, {"table"})),
}
#: An end tag does not close elements outside these.
WALLS = frozenset("table td th caption".split())
P_WALLS = WALLS | {"button", "li"}
#: Table columns are padded within so many characters of a line, and cells of several lines laid out in so many columns.
PADDED, COLUMNS = 200, 100
#: List items and cells nested deeper than this are plain lines in the text around them.
LAYERS = 12
_STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Verbatim(str):
    """Text whose spaces and line breaks stand as they are."""


class Box:
    """Collects the content of a page, a list item or a table cell: text, and breaks of 1 or 2 line ends."""

    def __init__(self) -> None:
        self.pieces: list[str | int] = []

    def text(self) -> str:
        out: list[str] = []
        line: list[str] = []
        gap = 0

        def end_line() -> None:
            nonlocal gap
            if words := _SPACE.sub(" ", "".join(line)).strip(" "):
                out.extend(("\n" * gap if out else "", words))
                gap = 1
            line.clear()

        for piece in self.pieces:
            if isinstance(piece, int):
                end_line()
                gap = max(gap, piece)
            elif isinstance(piece, Verbatim):
                end_line()
                if piece.strip():
                    out.extend(("\n" * max(gap, 1) if out else "", piece.strip("\n")))
                    gap = 1
            else:
                line.append(piece)
        end_line()
        return "".join(out)


class Element:
    __slots__ = ("tag", "box", "gone", "unseen", "closed", "layers", "rows", "number", "down", "spans")

    def __init__(self, tag: str, box: Box, gone: bool = False, unseen: bool = False, layers: int = 0) -> None:
        #: ``gone`` takes all content out of the page; what is in an ``unseen`` element may be shown again.
        self.tag, self.box, self.gone, self.unseen, self.layers = tag, box, gone, unseen, layers
        #: Only a summary is shown.
        self.closed = False
        self.rows: list[list[str]] = []
        self.number = 0
        #: Rows below that a cell reaches into; of a table, the last row that each column is taken in from above.
        self.down, self.spans = 0, dict[int, int]()


def aligned(rows: list[list[str]]) -> str:
    """Rows of cells in columns two spaces apart; cells of several lines go on below within their row.

    Longer cells than ``PADDED``, and what stands to the right of it, are not padded.
    """
    lines: list[list[str]] = []
    for row in rows:
        first, *more = map(list, zip_longest(*(cell.split("\n") for cell in row[:COLUMNS]), fillvalue=""))
        lines += [first + [cell.replace("\n", " ") for cell in row[COLUMNS:]], *more]
    widths: dict[int, int] = defaultdict(int)
    for line in lines:
        for i, cell in enumerate(line):
            if widths[i] < len(cell) <= PADDED:
                widths[i] = len(cell)
    edge = 0
    for i in sorted(widths):
        edge += widths[i] + 2
        if edge > PADDED + 2:
            widths[i] = 0
    return "\n".join("  ".join(cell.ljust(widths[i]) for i, cell in enumerate(line)).rstrip() for line in lines)


class Renderer(HTMLParser):
    """Keeps the open elements, closing those whose end tags are left out, and lays each out when it ends."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Box()
        self.open = [Element("", self.page)]
        #: Where elements of each tag stand among the open ones, so that no search goes through all of them.
        self.places: dict[str, list[int]] = defaultdict(list)

    def innermost(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element of these tags, 0 if there is none."""
        place = 0
        for tag in tags:
            if (found := self.places[tag]) and found[-1] > place:
                place = found[-1]
        return place

    def nearest(self, *tags: str) -> Element | None:
        place = self.innermost(tags)
        return self.open[place] if place else None

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.places[element.tag].pop()
            self.finish(element)

    def close_nearest(self, tags: set[str], walls: frozenset[str] | set[str]) -> None:
        place = self.innermost(tags)
        if place and place >= self.innermost(walls):
            self.close_to(place)

    def gap(self, tag: str) -> int:
        return 2 if tag in SPACED and not (tag in ("ul", "ol") and self.places["li"]) else 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_ONLY:
            self.close_to(len(self.open) - 1)
        if tag in CLOSES:
            self.close_nearest(*CLOSES[tag])
        elif tag in BLOCKS:
            self.close_nearest({"p"}, P_WALLS)
        parent, given = self.open[-1], dict(attrs)
        style = {name.lower(): value.lower() for name, value in _STYLE.findall(given["style"] or "")} if "style" in given else {}
        folded = "hidden" in given or (tag == "dialog" and "open" not in given)
        gone = parent.gone or tag in UNSEEN or style.get("display", "none" if folded else "") == "none"
        if parent.closed:
            gone = gone or tag != "summary" or parent.number > 0
            parent.number += tag == "summary"
        unseen = style["visibility"] in ("hidden", "collapse") if style.get("visibility", "inherit") != "inherit" else parent.unseen
        if not gone and (tag in BLOCKS or tag == "br"):
            parent.box.pieces.append(self.gap(tag))
        if tag in VOID:
            return
        own = tag in LAYERED and parent.layers < LAYERS
        if not gone and not own and tag in ("li", "tr", "td", "th") and parent.layers >= LAYERS:
            parent.box.pieces.append(" " if tag in ("td", "th") else 1)
        element = Element(tag, Box() if gone or own else parent.box, gone, unseen, parent.layers + own)
        element.closed = tag == "details" and "open" not in given
        if tag == "ol" and re.fullmatch(r"-?\d{1,9}", given.get("start") or ""):
            element.number = int(given["start"]) - 1
        if tag in ("td", "th") and re.fullmatch(r"\d{1,3}", given.get("colspan") or ""):
            element.number = max(int(given["colspan"]) - 1, 0)
        if tag in ("td", "th") and re.fullmatch(r"\d{1,5}", given.get("rowspan") or ""):
            # 0 stands for all rows of the section.
            element.down = (int(given["rowspan"]) or 1 << 16) - 1
        if tag in SECTIONS and (table := self.nearest("table")):
            table.spans.clear()
        if tag == "tr" and not gone and (table := self.nearest("table")):
            table.rows.append([])
        self.places[tag].append(len(self.open))
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self.close_nearest({tag}, WALLS - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.close_to(len(self.open) - 1)
        element = self.open[-1]
        if not (element.gone or element.unseen or element.closed):
            element.box.pieces.append(Verbatim(data) if element.tag in AS_TYPED else data)

    def finish(self, element: Element) -> None:
        if element.gone:
            return
        tag, around = element.tag, self.open[-1].box
        if element.box is around and tag in LAYERED:
            around.pieces.append(" " if tag in ("td", "th") else 1)
        elif tag == "li":
            kind = self.nearest("ol", "ul", "menu")
            mark = "- "
            if kind is not None and kind.tag == "ol":
                kind.number += 1
                mark = f"{kind.number}. "
            if text := element.box.text():
                around.pieces += [1, Verbatim(mark + text.replace("\n", "\n" + " " * len(mark)))]
        elif tag in ("td", "th"):
            table = self.nearest("table")
            if table is None:
                around.pieces += [" ", element.box.text(), " "]
            else:
                if not table.rows:
                    table.rows.append([])
                row, at = table.rows[-1], len(table.rows) - 1
                while table.spans.get(len(row), -1) >= at:
                    row.append("")
                # Cells far to the right do not reach into others' columns.
                wide = min(element.number, max(COLUMNS - len(row) - 1, 0))
                if element.down and len(row) < COLUMNS:
                    table.spans |= dict.fromkeys(range(len(row), len(row) + wide + 1), at + element.down)
                row += [element.box.text(), *[""] * wide]
        elif tag == "table":
            around.pieces.append(Verbatim(aligned([r for r in element.rows if any(r)])))
        elif tag in SECTIONS and (table := self.nearest("table")):
            table.spans.clear()
        elif tag in AS_TYPED:
            around.pieces.append(Verbatim("".join(p if isinstance(p, str) else "\n" for p in element.box.pieces)))
        if tag in BLOCKS:
            around.pieces.append(self.gap(tag))


def render(html: str | None) -> str:
    """The visible text of a page; broken markup is read as a browser would, as far as it matters for text."""
    renderer = Renderer()
    renderer.feed(html or "")
    renderer.close()
    renderer.close_to(1)
    return renderer.page.text()


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the visible text of each page as column ``into``, which must be new.

    Null and empty pages give empty texts.  Repeated rows are rendered each on their own.
    """
    ship_package(pages.sparkSession)
    if into.lower() in {c.lower() for c in pages.columns}:
        raise ValueError(f"column {into!r} exists already")

    def compute(column: pa.Array) -> pa.Array:
        return pa.array([render(x.as_py()) for x in column], pa.string())

    return pages.withColumn(into, F.arrow_udf(compute, "string")(html))
