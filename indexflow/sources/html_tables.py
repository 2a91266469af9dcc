"""Extract a table, chosen by its ``id``, from stored HTML pages.

Constituent lists arrive as raw web pages.  Each page is parsed on the
executors by a vectorised (Arrow-batched) pandas UDF built on the standard
library's ``html.parser``; Spark distributes the pages and every later step
(binding cells to headers, validation, cleaning) is ordinary DataFrame work.

Tree rules: a start tag opens an element, an end tag closes the most recent open
element of that name (or is ignored), void elements never hold children, comments
and doctype are not text.  Authors may leave out the end tags of cells and rows: a
cell ends where the next cell or row of its table starts, a row where the next row
or section does.  A cell's text is every text node inside it, entities decoded, each
trimmed of white space, joined with no separator; so ``<a>GICS</a> Sector``
reads ``GICSSector``.  Row and cell searches include nested tables.
"""

from __future__ import annotations

import sys
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content in HTML.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
CELLS = frozenset(["td", "th"])
SECTIONS = frozenset(["thead", "tbody", "tfoot"])
# Open elements of the same table that the start of an element closes.
CLOSED_BY = dict.fromkeys(CELLS, CELLS) | {"tr": CELLS | {"tr"}} | dict.fromkeys(SECTIONS, CELLS | {"tr"} | SECTIONS)
# Elements whose text is code or styling, not cell text.
NON_TEXT_ELEMENTS = frozenset(["script", "style", "template"])

TABLE_STRUCT = T.StructType(
    [
        T.StructField("found", T.BooleanType(), False),
        T.StructField("headers", T.ArrayType(T.StringType(), False), True),
        T.StructField(
            "rows",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("row_idx", T.IntegerType(), False),
                        T.StructField("cells", T.ArrayType(T.StringType(), False), False),
                    ]
                ),
                False,
            ),
            True,
        ),
    ]
)


class _Node:
    __slots__ = ("name", "children")

    def __init__(self, name: str):
        self.name = name
        self.children: list = []


class _TableDone(Exception):
    pass


class _TableCapture(HTMLParser):
    """Builds the element tree of the first ``<table>`` whose id matches."""

    def __init__(self, table_id: str):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.stack: list[tuple[str, _Node | None]] = []
        self.open: Counter[str] = Counter()
        # Places of the open tables, sections, rows and cells in the stack.
        self.parts: list[int] = []
        self.root: _Node | None = None
        self.text: list[str] = []

    def _current(self) -> _Node | None:
        return self.stack[-1][1] if self.stack else None

    def _flush(self) -> None:
        if self.text:
            node = self._current()
            if node is not None and node.name not in NON_TEXT_ELEMENTS:
                node.children.append("".join(self.text))
            self.text = []

    def _close_from(self, place: int) -> None:
        """Close the open element at ``place`` with everything inside it."""
        closed = self.stack[place:]
        del self.stack[place:]
        self.open.subtract(name for name, _ in closed)
        while self.parts and self.parts[-1] >= place:
            self.parts.pop()
        if self.root is not None and any(n is self.root for _, n in closed):
            raise _TableDone

    def _end_left_out(self, tag: str) -> None:
        """Close the cell or row whose end tag was left out before ``tag``."""
        last = None
        for place in reversed(self.parts):
            name = self.stack[place][0]
            if name == "table":
                break
            if name in CLOSED_BY[tag]:
                last = place
        if last is not None:
            self._close_from(last)

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag in CLOSED_BY and self.root is not None:
            self._end_left_out(tag)
        parent = self._current()
        node = None
        if parent is not None:
            node = _Node(tag)
            parent.children.append(node)
        elif self.root is None and tag == "table":
            if dict(attrs).get("id") == self.table_id:
                node = self.root = _Node(tag)
        if tag not in VOID_ELEMENTS:
            if tag == "table" or tag in CLOSED_BY:
                self.parts.append(len(self.stack))
            self.stack.append((tag, node))
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        if self.open[tag] > 0:
            self._close_from(next(i for i in range(len(self.stack) - 1, -1, -1) if self.stack[i][0] == tag))

    def handle_data(self, data):
        self.text.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![foo]>``, which the standard parser refuses, are skipped."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else -1

    def unknown_decl(self, data):
        self._flush()
        if data.startswith("CDATA["):
            self.text.append(data[6:])
            self._flush()


def _contents(node: _Node):
    """Everything below ``node`` in document order; a loop, as unclosed tags nest without limit."""
    waiting = node.children[::-1]
    while waiting:
        child = waiting.pop()
        yield child
        if isinstance(child, _Node):
            waiting.extend(reversed(child.children))


def _descendants(node: _Node, name: str):
    return (child for child in _contents(node) if isinstance(child, _Node) and child.name == name)


def _text(node: _Node) -> str:
    return "".join(child.strip() for child in _contents(node) if isinstance(child, str))


def parse_table(html: str | None, table_id: str) -> tuple[bool, list[str] | None, list[dict] | None]:
    """(found, header texts of the first row, body rows) of one page.

    A page that the parser cannot read at all counts as one without the table,
    so it gets a status like any other page.
    """
    if html is None:
        return False, None, None
    parser = _TableCapture(table_id)
    try:
        parser.feed(html)
        parser.close()
    except _TableDone:
        pass
    except (AssertionError, ValueError):
        return False, None, None
    root = parser.root
    if root is None:
        return False, None, None
    parser._flush()
    rows = list(_descendants(root, "tr"))
    headers = [_text(th) for th in _descendants(rows[0], "th")] if rows else []
    body = []
    for idx, tr in enumerate(rows):
        if idx == 0:
            continue
        cells = [_text(td) for td in _descendants(tr, "td")]
        if cells:
            body.append({"row_idx": idx, "cells": cells})
    return True, headers, body


def table_udf(table_id: str):
    """Arrow-batched UDF: html string -> struct(found, headers, rows)."""

    @F.pandas_udf(TABLE_STRUCT)
    def extract(html: pd.Series) -> pd.DataFrame:
        out = [parse_table(h, table_id) for h in html]
        return pd.DataFrame(out, columns=["found", "headers", "rows"])

    return extract


# Ship this module's code to the Python workers with the UDF, so executors need
# no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_tables(pages: DataFrame, table_id: str = "constituents") -> DataFrame:
    """One row per page: metadata plus the parsed table (``found``, ``headers``, ``rows``).

    The page text is read only here; callers that use the result several times
    should persist it.  Pages compress well, so one small file holds hundreds, and
    parsing takes far longer than reading: they are spread over all tasks first.
    The parser counts as not deterministic, so that Spark does not move it before that
    or run it twice, once for a filter on its result.
    """
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.repartition(tasks, "page_id") if "page_id" in pages.columns else pages.repartition(tasks)
    meta = [c for c in ("page_id", "index_code", "url", "fetched_at", "http_status") if c in pages.columns]
    parsed = pages.select(
        *meta, F.col("html").isNotNull().alias("has_html"), table_udf(table_id).asNondeterministic()(F.col("html")).alias("t")
    )
    return parsed.select(*meta, "has_html", "t.found", "t.headers", "t.rows")


def cell_at(cells: Column, headers: Column, name: str) -> Column:
    """The cell under header ``name`` (first match), NULL when absent or beyond the row."""
    pos = F.array_position(headers, F.lit(name))
    return F.when(pos > 0, F.get(cells, (pos - 1).cast("int")))
