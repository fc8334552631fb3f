"""Visible text of web pages, laid out as a browser would show it."""

from __future__ import annotations

import re
from html import unescape
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_SPACE = re.compile(r"[ \t\n\f\r]+")
_UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title datalist iframe object canvas audio video".split())
#: Elements whose content is text alone, up to their own end tag.
RAW = frozenset("script style title textarea iframe noscript".split())
#: Blocks with an empty line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
PLAIN = frozenset(
    "html body div section article aside header footer nav main address form fieldset li dt dd figcaption "
    "details summary legend tr caption center hgroup search".split()
)
#: Form fields and drawn texts start a new line too, but may stand in a paragraph.
FIELDS = frozenset("select optgroup option".split())
DRAWN_TEXTS = frozenset("text foreignobject".split())
#: Parts of a drawing that are not shown where they stand.
UNDRAWN = frozenset("defs symbol clippath mask pattern marker metadata desc".split())
#: Start tags that end a drawing whose end tag is missing.
NOT_DRAWN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr "
    "ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
TABLE_PARTS = frozenset("thead tbody tfoot tr td th caption".split())
#: Start tags that end an open element, and the elements beyond which they don't look for it.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th", "caption"}, {"table", "tr"}),
    "th": ({"td", "th", "caption"}, {"table", "tr"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "optgroup": ({"optgroup"}, {"select"}),
}
#: Tables within so many others are laid out as plain blocks.
MAX_NESTED_TABLES = 8


class Element:
    __slots__ = ("tag", "children", "unseen", "span", "start", "label", "drawing", "mute")

    def __init__(self, tag: str, unseen: bool = False, span: int = 1, start: int = 1):
        self.tag, self.unseen, self.span, self.start = tag, unseen, span, start
        self.children: list[Element | str] = []
        self.label = ""
        #: Whether the content is a drawing's, and whether text that stands directly in it is not shown.
        self.drawing = self.mute = False


def _number(value: str | None, default: int, most: int) -> int:
    return min(most, int(value)) if value and value.isdecimal() else default


def _element(tag: str, attributes: str) -> Element:
    if not attributes:
        return Element(tag, tag in UNSEEN)
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    unseen = tag in UNSEEN or "hidden" in found or bool(_UNSEEN_STYLE.search(found.get("style", "")))
    element = Element(tag, unseen, max(1, _number(found.get("colspan"), 1, 1000)), _number(found.get("start"), 1, 10**9))
    element.label = unescape(found.get("label", ""))
    return element


def _closes_itself(attributes: str) -> bool:
    """Whether a tag ends in a slash that is not the end of an unquoted value."""
    if not attributes.endswith("/"):
        return False
    last = None
    for last in _ATTRIBUTE.finditer(attributes):
        pass
    return not (last and last[4] and last.end() == len(attributes))


def parse(html: str) -> Element:
    """Tree of a page's blocks, tables, lists and unseen elements; missing end tags are supplied.

    Inline elements that hide nothing leave no node, only their text.
    """
    root = Element("html")
    open_elements, at = [root], 0

    def end(tags: set[str] | frozenset[str], within: set[str]) -> None:
        for i in range(len(open_elements) - 1, 0, -1):
            if open_elements[i].tag in tags:
                del open_elements[i:]
                return
            if open_elements[i].tag in within or open_elements[i].tag == "foreignobject":
                return

    def add(text: str) -> None:
        if not open_elements[-1].mute:
            open_elements[-1].children.append(unescape(text))

    while found := _TOKEN.search(html, at):
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        block = tag in SPACED or tag in PLAIN or tag in TABLE_PARTS
        if found[1]:
            end({tag}, {"table"} if tag not in TABLE_PARTS and tag != "table" else set())
            continue
        if tag in NOT_DRAWN:
            while open_elements[-1].drawing:
                open_elements.pop()
        around = open_elements[-1]
        if tag == "svg" or around.drawing:
            element = _element(tag, found[3])
            element.unseen |= tag in UNDRAWN
            element.drawing = tag != "foreignobject"
            element.mute = tag == "svg" or around.mute and tag not in DRAWN_TEXTS
            if not _closes_itself(found[3]):
                around.children.append(element)
                open_elements.append(element)
            continue
        if tag == "optgroup":
            end({"option"}, {"select", "optgroup"})
        if tag in IMPLIED_ENDS:
            end(*IMPLIED_ENDS[tag])
        elif block:
            end({"p", "head"}, {"table", "td", "th", "li", "div", "body"})
        element = _element(tag, found[3])
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}[\s/>]", re.IGNORECASE).search(html, at)
            start, at = at, close.start() if close else len(html)
            if tag == "textarea" and html[start:at].strip():
                element.children.append(unescape(html[start:at]))
                open_elements[-1].children.append(element)
        elif tag in VOID:
            if tag in ("br", "hr"):
                open_elements[-1].children.append(element)
        elif block or element.unseen or tag in FIELDS:
            if tag in ("option", "optgroup") and element.label:
                element.children.append(element.label + " ")
                element.mute = tag == "option"  # its label is shown in place of its text
            open_elements[-1].children.append(element)
            open_elements.append(element)
    if at < len(html):
        add(html[at:])
    return root


class Lines:
    """Text lines under construction, with the empty lines that blocks ask for between them."""

    def __init__(self):
        self.done: list[str] = []
        self.line, self.prefix, self.gap = "", "", 0

    def text(self, value: str, indent: str) -> None:
        value = _SPACE.sub(" ", value)
        if not self.line:
            value = value.lstrip(" ")
            if not value:
                return
            if self.done:
                self.done += [""] * self.gap
            self.gap = 0
            self.line = (self.prefix or indent) + value
            self.prefix = ""
        else:
            self.line += value[1:] if self.line[-1] == " " and value[:1] == " " else value

    def end_line(self, gap: int = 0) -> None:
        if self.line:
            self.done.append(self.line.rstrip(" "))
            self.line = ""
        self.gap = max(self.gap, gap)

    def whole(self, line: str, indent: str) -> None:
        """A line that keeps its spaces."""
        self.end_line()
        if self.done:
            self.done += [""] * self.gap
        self.gap = 0
        self.done.append((self.prefix or indent) + line.rstrip())
        self.prefix = ""


#: Characters that the cells of a column are padded to at most.
WIDEST = 120


def _table(table: Element, depth: int) -> list[str]:
    """Lines of a table: cells padded to their column's width, two spaces apart; captions above.

    No column is padded beyond WIDEST; a longer cell is shown in full and moves what follows it.
    """
    captions, rows, todo = [], [], list(reversed(table.children))
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            if part.strip():
                captions += [_SPACE.sub(" ", part).strip()]
        elif part.unseen:
            continue
        elif part.tag == "tr":
            rows.append([])
            todo += [cell for cell in reversed(part.children) if not isinstance(cell, str) or cell.strip()]
        elif part.tag in ("td", "th"):
            if not rows:
                rows.append([])
            rows[-1].append((render(part, depth + 1), part.span))
        elif part.tag in ("thead", "tbody", "tfoot"):
            todo += reversed(part.children)
        else:
            captions += render(part, depth + 1)
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for lines, span in row:
            if span == 1:
                widths[column] = max(widths.get(column, 0), *(min(len(line), WIDEST) for line in lines), 0)
            column += span
    out = captions
    for row in rows:
        for parts in zip_longest(*(lines for lines, _ in row), fillvalue=""):
            line, column = "", 0
            for part, (_, span) in zip(parts, row):
                width = sum(widths.get(column + i, 0) for i in range(span)) + 2 * (span - 1)
                line += part.ljust(width) + "  "
                column += span
            out.append(line.rstrip())
    return out


def render(root: Element, depth: int = 0) -> list[str]:
    """Lines of an element's visible text."""
    out = Lines()
    # Each entry: what to do, the indent, the kind and next number of the list around it.
    todo: list[tuple] = [(child, "", None) for child in reversed(root.children)]
    while todo:
        node, indent, within = todo.pop()
        if isinstance(node, str):
            out.text(node, indent)
        elif isinstance(node, int):
            out.end_line(node)
        elif node.unseen:
            continue
        elif node.tag == "br":
            if not out.line:
                out.gap += bool(out.done)
            out.end_line()
        elif node.tag in ("pre", "textarea"):
            gap = int(node.tag == "pre")
            out.end_line(gap)
            for line in "".join(_texts(node)).strip("\r\n").split("\n"):
                out.whole(line, indent)
            out.end_line(gap)
        elif node.tag in FIELDS or node.tag in DRAWN_TEXTS:
            out.end_line()
            todo.append((0, indent, within))
            todo += [(child, indent, within) for child in reversed(node.children)]
        elif node.tag == "table" and depth < MAX_NESTED_TABLES:
            out.end_line(1)
            for line in _table(node, depth):
                out.whole(line, indent)
            out.end_line(1)
        elif node.tag in SPACED or node.tag in PLAIN or node.tag in TABLE_PARTS:
            in_list = node.tag in ("ul", "ol", "dl") and within is not None
            gap = int(node.tag in SPACED and not in_list)
            out.end_line(gap)
            inner, around = indent, within
            if node.tag in ("ul", "ol"):
                around = [node.tag, node.start]
            elif node.tag == "li":
                kind = within or ["ul", 1]
                mark = f"{kind[1]}. " if kind[0] == "ol" else "- "
                kind[1] += 1
                out.prefix, inner = indent + mark, indent + " " * len(mark)
            elif node.tag in ("blockquote", "dd"):
                inner = indent + "  "
            todo.append((gap, indent, within))
            todo += [(child, inner, around) for child in reversed(node.children)]
        else:
            todo += [(child, indent, within) for child in reversed(node.children)]
    out.end_line()
    return out.done


def _texts(node: Element) -> list[str]:
    """All visible text under a node, as it stands."""
    found, todo = [], [node]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            found.append(part)
        elif part.tag == "br":
            found.append("\n")
        elif not part.unseen:
            todo += reversed(part.children)
    return found


def page_text(html: str | None) -> str:
    """Visible text of one page; a null page has none."""
    return "\n".join(render(parse(html or "")))


def visible_text(html: Column) -> Column:
    """Visible text of a column of pages.

    All text that a browser would show without scripts: navigation and footers too,
    but no scripts, styles, titles, comments or hidden elements.  Paragraphs are set
    apart by empty lines, list items are marked, nested ones indented, and the cells of
    a table are aligned.  Any input gives a text, broken markup included; null gives an
    empty one.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(page_text)

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``); other columns are ignored."""
    return pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return page_texts(read_table(spark, data_dir, "pages"))
