"""Extraction of the constituents table from made-up constituent-list pages."""

import datetime as dt
import time


from indexflow.operators import constituents as C
from indexflow.sources.html_tables import extract_tables, parse_table

HEAD = (
    "<tr><th>Symbol</th><th>Security</th><th><a href='#'>GICS</a> Sector</th>"
    "<th>GICS Sub-Industry</th><th>Headquarters Location</th><th>Date added</th><th>Founded</th></tr>"
)

# Made-up pages for the tests: a decoy table first, entities, comments, bold
# tags, a link around a symbol, a body row of th cells only, padded symbols,
# an empty symbol cell and no closing tags at the end.
GOOD = (
    "<html><body><table id='other'><tr><th>Symbol</th></tr><tr><td>DECOY</td></tr></table>"
    "<table id='constituents'>" + HEAD + "<tr><th>only header cells</th></tr>"
    "<tr><td><a href='x'>ABC</a></td><td>Abc &amp; Co<!-- note --></td><td>Industrials&nbsp;</td>"
    "<td>x</td><td>y</td><td>2001-01-01</td><td>1923</td></tr>"
    "<tr><td>  BRK.B </td><td><b>Berk</b>shire</td><td>Financials</td><td>x</td><td>y</td><td>z</td><td>1839/1955</td></tr>"
    "<tr><td></td><td>No Symbol Inc</td><td>Energy</td><td>x</td><td>y</td><td>z</td><td></td></tr>"
    "<tr><td>NA</td><td>Северсталь</td><td>Materials</td><td>x</td><td>y</td><td>z</td><td>1955</td>"
)
WIDE = "<table id='constituents'>" + HEAD + "<tr>" + "<td>A</td>" * 8 + "</tr></table>"
COMPANY = "<table id='constituents'><tr><th>Symbol</th><th>Company</th><th>GICS Sector</th></tr><tr><td>A</td><td>b</td><td>c</td></tr></table>"
NONE = "<html><body><p>Service unavailable</p></body></html>"


def test_parse_table_reads_cells_as_text():
    found, headers, rows = parse_table(GOOD, "constituents")
    assert found
    assert headers == ["Symbol", "Security", "GICSSector", "GICS Sub-Industry", "Headquarters Location", "Date added", "Founded"]
    cells = [r["cells"] for r in rows]
    assert cells[0][:3] == ["ABC", "Abc & Co", "Industrials"]
    assert cells[1][:2] == ["BRK.B", "Berkshire"]
    assert cells[2][0] == ""
    assert cells[3][:2] == ["NA", "Северсталь"]
    # the th-only row is skipped but keeps its place in the row numbering
    assert [r["row_idx"] for r in rows] == [2, 3, 4, 5]


def test_parse_table_without_the_table():
    assert parse_table(NONE, "constituents") == (False, None, None)
    assert parse_table(None, "constituents") == (False, None, None)


def _pages(spark):
    t = dt.datetime(2025, 1, 2, 9, 0)
    rows = [
        (1, "IDX", "u", t, 200, GOOD),
        (2, "IDX", "u", t, 200, WIDE),
        (3, "IDX", "u", t, 200, COMPANY),
        (4, "IDX", "u", t, 200, NONE),
        (5, "IDX", "u", t, 503, None),
        (6, "IDX", "u", t, 403, "Forbidden"),
    ]
    return spark.createDataFrame(rows, "page_id bigint, index_code string, url string, fetched_at timestamp_ntz, http_status int, html string")


def test_page_status_gives_one_status_per_page(spark):
    status = C.page_status(extract_tables(_pages(spark)))
    got = {r.page_id: r.status for r in status.select("page_id", "status").collect()}
    assert got == {1: "ok", 2: "row_too_wide", 3: "missing_header", 4: "no_table", 5: "fetch_failed", 6: "fetch_failed"}


def test_records_and_clean_rows(spark):
    status = C.page_status(extract_tables(_pages(spark)))
    recs = C.records(status).orderBy("row_idx").collect()
    assert [r.symbol for r in recs] == ["ABC", "BRK.B", "", "NA"]
    clean = C.clean(C.records(status)).orderBy("row_idx").collect()
    assert [(r.symbol, r.name, r.sector) for r in clean][:2] == [("ABC", "Abc & Co", "Industrials"), ("BRK-B", "Berkshire", "Financials")]
    founded = {r.row_idx: r.value for r in C.founded_values(status).collect()}
    assert founded == {2: 1923.0, 3: None, 4: None, 5: 1955.0}


def test_snapshot_prefers_latest_page_then_greatest_row(spark):
    pages = spark.createDataFrame(
        [
            (1, "A", "u", dt.datetime(2025, 1, 2), 200, "<table id='constituents'>" + HEAD + "<tr><td>X</td><td>old</td><td>s1</td></tr></table>"),
            (2, "A", "u", dt.datetime(2025, 1, 5), 200, "<table id='constituents'>" + HEAD + "<tr><td>X</td><td>new</td><td>s2</td></tr><tr><td>X</td><td>newer</td><td>s3</td></tr></table>"),
            (3, "B", "u", dt.datetime(2025, 1, 3), 200, "<table id='constituents'>" + HEAD + "<tr><td>Y</td><td>y</td><td>s</td></tr><tr><td>X</td><td>b</td><td>s4</td></tr></table>"),
            (4, "A", "u", dt.datetime(2025, 1, 9), 200, "<table id='constituents'>" + HEAD + "<tr><td>Z</td><td>z</td><td>s</td></tr></table>"),
        ],
        "page_id bigint, index_code string, url string, fetched_at timestamp_ntz, http_status int, html string",
    )
    from indexflow.plans.listing import Listing

    listing = Listing(pages)
    snap = {r.symbol: (r.name, r.sector, r.page_id) for r in listing.snapshot(dt.date(2025, 1, 6)).collect()}
    assert snap == {"X": ("newer", "s3", 2), "Y": ("y", "s", 3)}
    by_day = C.snapshots_by_day(
        listing.status, listing.clean_rows(), spark.createDataFrame([(dt.date(2025, 1, 6),), (dt.date(2025, 1, 9),)], "run_day date")
    )
    got = {(r.run_day, r.symbol): r.name for r in by_day.collect()}
    assert got == {
        (dt.date(2025, 1, 6), "X"): "newer",
        (dt.date(2025, 1, 6), "Y"): "y",
        (dt.date(2025, 1, 9), "Z"): "z",
        (dt.date(2025, 1, 9), "Y"): "y",
        (dt.date(2025, 1, 9), "X"): "b",
    }
    changes = {(r.page_id, r.symbol, r.change) for r in C.changes(listing.status, listing.clean_rows()).collect()}
    assert changes == {(4, "Z", "added"), (4, "X", "removed")}


def test_cells_and_rows_end_where_the_next_one_starts():
    head = "<table id=constituents><thead><tr><th>Symbol<th>Security<th>Sector<tbody>"
    page = head + "".join(f"<tr><td>S{k}<td>n <b>{k}<td>x" for k in range(5000))
    began = time.process_time()
    found, headers, rows = parse_table(page, "constituents")
    assert time.process_time() - began < 2
    assert found and headers == ["Symbol", "Security", "Sector"]
    assert [r["cells"] for r in rows] == [[f"S{k}", f"n{k}", "x"] for k in range(5000)]
    # A table inside a cell does not end that cell.
    inner = "<table><tr><td>a<td>b</table>"
    _, _, rows = parse_table(f"{head}<tr><td>1<td>{inner}c<td>2<tr><td>3</table><td>4", "constituents")
    assert [r["cells"] for r in rows] == [["1", "abc", "a", "b", "2"], ["a", "b"], ["3"]]


def test_odd_pages_are_read_without_stopping(spark):
    head = "<table id=constituents><tr><th>Symbol</th></tr>"
    unclosed = head + "".join(f"<tr><td>S{k}" for k in range(600))
    nested = "<i>" * 5000 + head + "<b>" * 5000 + "<tr><td>A</td></tr></table>"
    assert parse_table(unclosed, "constituents")[0] and parse_table(nested, "constituents")[0]
    good = head + "<tr><td>A</td></tr></table>"
    assert parse_table("<![foo]>" + good, "constituents") == parse_table(good, "constituents")
    assert parse_table("<![foo", "constituents")[0] is False


def test_pages_of_one_file_are_parsed_by_several_tasks_once(spark):
    pages = _pages(spark).coalesce(1)
    tables = extract_tables(pages)
    assert tables.rdd.getNumPartitions() > 1
    found = C.page_status(tables).where("status = 'ok'")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert [r.page_id for r in found.collect()] == [1]
