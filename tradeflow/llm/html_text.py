"""Render web pages to the text that a reader sees.

The page is read into a tree the way browsers do it, with tags that authors
leave out put in. Invisible parts are skipped, and the rest is laid out: blocks
on lines of their own, paragraphs apart, list items with their marks, and table
cells in aligned columns.
"""

from __future__ import annotations

import html
import re
import sys
from textwrap import wrap

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, declarations and tags. A tag that never ends takes the rest of the
#: page, as in browsers, so no part of a page is searched twice.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*+)?+)*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*))?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")

#: Tags without content, and tags whose content is never shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title datalist iframe object audio video canvas "
                   "desc metadata defs annotation annotation-xml".split())
#: Content that runs to the closing tag whatever stands in it.
RAW = frozenset("script style title textarea iframe noscript".split())
#: What can stand in the head of a page; anything else ends it.
IN_HEAD = frozenset("title meta link base style script noscript template".split())
#: Blocks with a blank line around them, and blocks that only start a line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body div article section nav aside header footer main address form li dt dd tr td th hr "
    "thead tbody tfoot caption figcaption details summary center menu".split())
#: An opening tag ends the open elements of its set, up to the nearest border.
ENDS = {"li": {"li"}, "option": {"option"}, "optgroup": {"option", "optgroup"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "body": {"head"}}
BORDERS = {"li": {"ul", "ol", "menu"}, "option": {"select"}, "optgroup": {"select"}, "dt": {"dl"}, "dd": {"dl"}}
#: The elements of a table that hold each of its parts, and those that hold nothing else.
SECTIONS = frozenset("table thead tbody tfoot".split())
HOLDERS = dict.fromkeys("caption colgroup thead tbody tfoot".split(), {"table"}) | {
    "col": {"table", "colgroup"}, "tr": SECTIONS, "td": {"tr"}, "th": {"tr"}}
FRAMES = SECTIONS | {"tr", "colgroup"}

#: Deeper elements become children of the last one in reach, as in browsers.
MOST_DEPTH = 512
#: Cells of all columns but the last are wrapped at this width. Only a longer word
#: sticks out, so one long cell can't blow up a table.
CELL_WIDTH = 80


class Element:
    """A tag with what it contains: texts and elements."""

    __slots__ = ("tag", "hidden", "start", "chosen", "parts")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.parts: list[Element | str] = []
        found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
        self.hidden = (tag in UNSEEN or "hidden" in found or tag == "dialog" and "open" not in found
                       or bool(HIDDEN_STYLE.search(found.get("style", ""))))
        # An option that was chosen, or a list that shows all of them.
        self.chosen = "selected" in found or "multiple" in found
        start = found.get("start", "")
        self.start = int(start) if start.isdecimal() and len(start) < 10 else 1


def parse(page: str) -> Element:
    """The tree of a page. Stray closing tags are ignored, open elements end
    with the page, and left-out tags are implied. What stands in a table outside
    its cells goes before the table."""
    root = Element("html")
    path = [root]

    def close(tags: set[str], borders: set[str]) -> None:
        for at in range(len(path) - 1, 0, -1):
            if path[at].tag in borders:
                return
            if path[at].tag in tags:
                del path[at:]
                return

    def open_table() -> int:
        """The place of the innermost open table in ``path``, or 0."""
        for at in range(len(path) - 1, 0, -1):
            if path[at].tag in ("table", "template"):
                return at if path[at].tag == "table" else 0
        return 0

    def back_to(holders: set[str]) -> bool:
        """End what is open within the innermost of ``holders`` in the open table."""
        table = open_table()
        for at in range(len(path) - 1, table - 1, -1) if table else ():
            if path[at].tag in holders:
                del path[at + 1:]
                return True
        return False

    def add(part: Element | str) -> None:
        table = open_table() if path[-1].tag in FRAMES else 0
        if table:
            path[table - 1].parts.insert(-1, part)
        else:
            path[-1].parts.append(part)

    at = 0
    while at < len(page):
        token = TOKENS.search(page, at)
        text = page[at:token.start() if token else len(page)]
        if text.strip(" \t\n\r\f"):
            if path[-1].tag == "head":
                path.pop()
            add(text)
        else:
            path[-1].parts.append(text)
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            close({tag}, {"table"} if tag != "table" else set())
            continue
        if path[-1].tag == "head" and tag not in IN_HEAD:
            path.pop()
        if tag in BLOCKS:
            close({"p"}, {"td", "th", "table", "li", "div"})
        for ended in ENDS.get(tag, ()):
            close({ended}, BORDERS.get(tag, {"table"}))
        element = Element(tag, token[3])
        if tag in HOLDERS:
            if not back_to(HOLDERS[tag]) and tag in ("td", "th") and back_to(SECTIONS):
                row = Element("tr")
                path[-1].parts.append(row)
                path.append(row)
            path[-1].parts.append(element)
        elif tag == "form" and path[-1].tag in FRAMES and open_table():
            continue
        else:
            if tag == "table" and next((e.tag for e in reversed(path) if e.tag in HOLDERS or e.tag in (
                    "table", "template")), "") in FRAMES:
                close({"table"}, {"template"})
            add(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I).search(page, at)
            if not end:
                break
            element.parts.append(page[at:end.start()])
            at = end.end()
        elif tag not in VOID and len(path) < MOST_DEPTH:
            path.append(element)
    return root


class Lines:
    """Text under construction: runs of text, line ends and blank lines."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._line: list[str] = []
        self._blank = False

    def text(self, text: str) -> None:
        self._line.append(text)

    def end_line(self, blank: bool = False) -> None:
        line = "".join(self._line)
        self._line = []
        self.add([line if "\n" in line else SPACES.sub(" ", line).strip(" ")])
        self._blank |= blank

    def add(self, lines: list[str]) -> None:
        """Put in whole lines; empty ones at the border of blocks are dropped."""
        if any(line.strip() for line in lines):
            if self._blank and self.lines:
                self.lines.append("")
            self._blank = False
            self.lines.extend(lines)


def _rows(table: Element) -> list[Element]:
    found = []
    for part in table.parts:
        if isinstance(part, Element) and not part.hidden:
            found += [part] if part.tag in ("tr", "caption") else _rows(part) if part.tag in (
                "thead", "tbody", "tfoot") else []
    return found


def _wrapped(cell: list[str]) -> list[str]:
    """The lines of a cell, cut between words where they are too long."""
    return [part for line in cell for part in (
        [line] if len(line) <= CELL_WIDTH else wrap(line, CELL_WIDTH, break_long_words=False, break_on_hyphens=False))]


def _table(table: Element) -> list[str]:
    """The lines of a table: cells side by side, padded to their columns."""
    rows = []
    for row in _rows(table):
        if row.tag == "caption":
            rows.append([layout(row)])
            continue
        cells = [layout(p) for p in row.parts if isinstance(p, Element) and p.tag in ("td", "th") and not p.hidden]
        rows.append([*map(_wrapped, cells[:-1]), *cells[-1:]])
    widths: list[int] = []
    for cells in rows:
        # Nothing stands behind the last cell of a row.
        for at, cell in enumerate(cells[:-1]):
            widths += [0] * (at + 1 - len(widths))
            widths[at] = max(widths[at], min(CELL_WIDTH, max(map(len, cell), default=0)))
    lines = []
    for cells in rows:
        for at in range(max(map(len, cells), default=0)):
            parts = [cell[at] if at < len(cell) else "" for cell in cells]
            lines.append("  ".join([*map(str.ljust, parts[:-1], widths), parts[-1]]).rstrip())
    return lines


def layout(element: Element) -> list[str]:
    """The visible lines of an element."""
    out = Lines()
    _flow(element, out)
    out.end_line()
    return out.lines


def _options(element: Element) -> list[Element]:
    """The options under a closed or open list, in order."""
    return [found for part in element.parts if isinstance(part, Element) and not part.hidden
            for found in ([part] if part.tag == "option" else _options(part))]


def _flow(element: Element, out: Lines) -> None:
    number = element.start
    parts = element.parts
    if element.tag == "select":
        # A closed list shows one option: the one chosen last, or else the first.
        options = _options(element)
        if not element.chosen and options:
            options = [next((option for option in reversed(options) if option.chosen), options[0])]
        parts = [part for option in options for part in (option, " ")]
    for part in parts:
        if isinstance(part, str):
            out.text(SPACES.sub(" ", html.unescape(part)))
        elif part.hidden:
            continue
        elif part.tag == "br":
            out.end_line()
        elif part.tag not in BLOCKS:
            _flow(part, out)
        else:
            blank = part.tag in SPACED and element.tag != "li"
            out.end_line(blank)
            if part.tag == "table":
                out.add(_table(part))
            elif part.tag == "pre":
                out.add(html.unescape(_plain(part)).strip("\n").split("\n"))
            elif part.tag == "li":
                mark = f"{number}. " if element.tag == "ol" else "- "
                number += 1
                lines = layout(part) or [""]
                out.add([mark + lines[0], *(" " * len(mark) + line if line else "" for line in lines[1:])])
            else:
                _flow(part, out)
            out.end_line(blank)


def _plain(element: Element) -> str:
    return "".join(part if isinstance(part, str) else "\n" if part.tag == "br" else _plain(part)
                   for part in element.parts if isinstance(part, str) or not part.hidden)


def render(page: str | None) -> str:
    """The visible text of a page; null and empty pages give an empty text."""
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 8 * MOST_DEPTH))
    return "\n".join(layout(parse(page))) if page else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the visible text of ``html``, to every row.

    Broken markup never fails: what cannot be read as a tag is text, and a tag
    that never ends takes the rest of the page, as in browsers. Null and
    empty pages give an empty text. A column named ``text`` is replaced.
    """
    def rendered(batch: pd.Series) -> pd.Series:
        return batch.map(render).astype(object)

    return pages.withColumn("text", F.pandas_udf(rendered, "string")("html"))
