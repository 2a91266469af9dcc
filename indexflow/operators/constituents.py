"""Constituent lists: extraction status, clean rows, snapshots, changes and sync.

All steps start from :func:`indexflow.sources.html_tables.extract_tables`
(one row per page with ``found``, ``headers`` and ``rows``).  Page-level
frames are small (one row per fetch); row-level frames are bounded by the
lists' sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexflow.functions.scalars import coerce_numeric, end_of_day, normalize_symbol
from indexflow.sources.html_tables import cell_at

REQUIRED_HEADERS = ("Symbol", "Security", "GICSSector")


def _has_headers(required: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for h in required:
        cond = cond & F.coalesce(F.array_contains(F.col("headers"), F.lit(h)), F.lit(False))
    return cond


def _row_too_wide() -> Column:
    return F.coalesce(F.exists(F.col("rows"), lambda r: F.size(r["cells"]) > F.size(F.col("headers"))), F.lit(False))


def page_status(tables: DataFrame, required: tuple[str, ...] = REQUIRED_HEADERS) -> DataFrame:
    """Lenient extraction: one status per page, so one bad page cannot stop a load.

    Status is the first that applies: ``fetch_failed``, ``no_table``,
    ``missing_header``, ``row_too_wide``, else ``ok``.
    """
    failed = F.coalesce(F.col("http_status") != 200, F.lit(True)) | ~F.col("has_html")
    status = (
        F.when(failed, "fetch_failed")
        .when(~F.col("found"), "no_table")
        .when(~_has_headers(required), "missing_header")
        .when(_row_too_wide(), "row_too_wide")
        .otherwise("ok")
    )
    return tables.select(
        "*",
        status.alias("status"),
        F.coalesce(F.size(F.col("rows")), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def header_cells(tables: DataFrame) -> DataFrame:
    """One row per header cell of each found table, position from 1."""
    return tables.where(F.col("found")).select(
        "page_id", F.posexplode(F.col("headers")).alias("pos", "header")
    ).select("page_id", (F.col("pos") + 1).cast("int").alias("position"), "header")


def body_rows(tables: DataFrame, *keep: str) -> DataFrame:
    """One row per body row (``row_idx`` numbers the table's ``tr`` from 0)."""
    return tables.where(F.col("found")).select("page_id", *keep, F.explode(F.col("rows")).alias("r")).select(
        "page_id", *keep, F.col("r.row_idx").alias("row_idx"), F.col("r.cells").alias("cells")
    )


def records(status: DataFrame, *keep: str) -> DataFrame:
    """Raw symbol, security and sector per body row of pages passing strict extraction."""
    ok = status.where(F.col("status") == "ok")
    rows = ok.select("page_id", *keep, "headers", F.explode(F.col("rows")).alias("r"))
    return rows.select(
        "page_id",
        *keep,
        F.col("r.row_idx").alias("row_idx"),
        cell_at(F.col("r.cells"), F.col("headers"), "Symbol").alias("symbol"),
        cell_at(F.col("r.cells"), F.col("headers"), "Security").alias("security"),
        cell_at(F.col("r.cells"), F.col("headers"), "GICSSector").alias("gics_sector"),
    )


def clean(recs: DataFrame, *keep: str) -> DataFrame:
    """Clean constituent rows: null symbols dropped, ``.`` replaced by ``-`` in symbols."""
    return recs.where(F.col("symbol").isNotNull()).select(
        "page_id",
        *keep,
        "row_idx",
        normalize_symbol("symbol").alias("symbol"),
        F.col("security").alias("name"),
        F.col("gics_sector").alias("sector"),
    )


def founded_values(status: DataFrame) -> DataFrame:
    """The ``Founded`` cell of every body row of strictly valid pages, parsed as a number."""
    ok = status.where(F.col("status") == "ok")
    rows = ok.select("page_id", "headers", F.explode(F.col("rows")).alias("r"))
    raw = cell_at(F.col("r.cells"), F.col("headers"), "Founded")
    return rows.select("page_id", F.col("r.row_idx").alias("row_idx"), raw.alias("raw")).select(
        "page_id", "row_idx", "raw", coerce_numeric("raw").alias("value")
    )


def latest_valid_pages(status: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Per list, its latest strictly valid page fetched by the end of ``as_of``.

    An aggregation rather than a window, so a list with many fetches is
    combined map-side instead of being sorted in one task.
    """
    ok = status.where(F.col("status") == "ok")
    if as_of is not None:
        ok = ok.where(F.col("fetched_at") < end_of_day(as_of))
    best = ok.groupBy("index_code").agg(F.max(F.struct("fetched_at", "page_id")).alias("b"))
    return best.select("index_code", F.col("b.fetched_at").alias("fetched_at"), F.col("b.page_id").alias("page_id"))


def snapshot(clean_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per symbol from the latest valid page of each list.

    ``clean_rows`` must carry ``page_id``.  A symbol on several rows or lists
    keeps the row from the latest page (fetched_at, then page_id), then the
    greatest row_idx.
    """
    # ``latest`` holds one page per list, so the broadcast side stays tiny.
    rows = clean_rows.select("page_id", "row_idx", "symbol", "name", "sector").join(
        F.broadcast(latest), "page_id", "inner"
    )
    order = F.struct("fetched_at", "page_id", "row_idx")
    best = rows.groupBy("symbol").agg(F.max_by(F.struct("name", "sector", "index_code", "page_id"), order).alias("b"))
    return best.select("symbol", "b.name", "b.sector", "b.index_code", "b.page_id")


def changes(status: DataFrame, clean_rows: DataFrame) -> DataFrame:
    """Symbols added to and removed from each list between consecutive valid pages."""
    ok = status.where(F.col("status") == "ok").select("index_code", "page_id", "fetched_at")
    w = Window.partitionBy("index_code").orderBy("fetched_at", "page_id")
    pairs = ok.select("index_code", "page_id", F.lag("page_id").over(w).alias("prev_page_id")).where(
        F.col("prev_page_id").isNotNull()
    )
    sets = clean_rows.select("page_id", "symbol").distinct()
    new = sets.join(pairs, "page_id")
    added = new.join(
        sets.withColumnRenamed("page_id", "prev_page_id"), ["prev_page_id", "symbol"], "left_anti"
    ).select("index_code", "page_id", "prev_page_id", "symbol", F.lit("added").alias("change"))
    old = sets.withColumnRenamed("page_id", "prev_page_id").join(pairs, "prev_page_id")
    removed = old.join(sets, ["page_id", "symbol"], "left_anti").select(
        "index_code", "page_id", "prev_page_id", "symbol", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def new_companies(snap: DataFrame, stored: DataFrame) -> DataFrame:
    """Snapshot companies whose symbol equals no stored symbol (exact match)."""
    return snap.join(stored.select("symbol"), "symbol", "left_anti").select("symbol", "name", "sector")


def stale_companies(snap: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows of snapshot symbols whose name or sector differs (NULL differs from text)."""
    s = snap.select("symbol", "name", "sector")
    joined = stored.select(
        "symbol", F.col("name").alias("stored_name"), F.col("sector").alias("stored_sector")
    ).join(s, "symbol", "inner")
    differs = ~F.col("stored_name").eqNullSafe(F.col("name")) | ~F.col("stored_sector").eqNullSafe(F.col("sector"))
    return joined.where(differs).select("symbol", "stored_name", "stored_sector", "name", "sector")


def audit(snap: DataFrame, added: DataFrame) -> DataFrame:
    """One audit row: snapshot size, companies added and their sorted names."""
    tagged = snap.select(F.lit(1).alias("s"), F.lit(0).alias("a"), F.lit(None).cast("string").alias("name")).unionByName(
        added.select(F.lit(0).alias("s"), F.lit(1).alias("a"), "name")
    )
    return tagged.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("n_extracted"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("n_added"),
        F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("added_names"),
    )


def _pages_in_force(status: DataFrame, run_days: DataFrame) -> DataFrame | None:
    """``run_day, page_id`` for every valid page in force on a run day.

    A valid page is in force from its fetch day until the day before the next
    valid page of its list is fetched (two fetches on one day: the later one
    wins that day).  Each page's interval is expanded to dates and joined to
    the bounded run-day calendar, so the rows made equal the result's rows.
    Returns None when the calendar is empty.
    """
    ok = status.where(F.col("status") == "ok").select("index_code", "page_id", "fetched_at")
    w = Window.partitionBy("index_code").orderBy("fetched_at", "page_id")
    calendar = run_days.select("run_day").distinct().persist()
    last_day = calendar.agg(F.max("run_day")).first()[0]
    if last_day is None:
        return None
    start = F.to_date("fetched_at")
    stop = F.coalesce(F.date_sub(F.to_date(F.lead("fetched_at").over(w)), 1), F.lit(str(last_day)).cast("date"))
    spans = ok.select("page_id", "fetched_at", start.alias("start"), stop.alias("stop")).where(F.col("start") <= F.col("stop"))
    days = spans.select("page_id", "fetched_at", F.explode(F.sequence("start", "stop")).alias("run_day"))
    return days.join(F.broadcast(calendar), "run_day", "inner")


def members_by_day(status: DataFrame, clean_rows: DataFrame, run_days: DataFrame) -> DataFrame:
    """Symbols in the snapshot of every run day: ``run_day, symbol``."""
    days = _pages_in_force(status, run_days)
    if days is None:
        return run_days.select("run_day", F.lit(None).cast("string").alias("symbol")).limit(0)
    syms = clean_rows.select("page_id", "symbol").distinct()
    return days.select("run_day", "page_id").join(syms, "page_id", "inner").select("run_day", "symbol").distinct()


def snapshots_by_day(status: DataFrame, clean_rows: DataFrame, run_days: DataFrame) -> DataFrame:
    """The snapshot of every run day: ``run_day, symbol, name, sector, index_code, page_id``.

    Per run day the same rule as :func:`snapshot`: among the rows of the
    pages in force, a symbol keeps the row of the latest page (fetched_at,
    then page_id), then the greatest row_idx.  ``clean_rows`` must carry
    ``page_id`` and ``index_code``.
    """
    days = _pages_in_force(status, run_days)
    if days is None:
        schema = "run_day date, symbol string, name string, sector string, index_code string, page_id bigint"
        return clean_rows.sparkSession.createDataFrame([], schema)
    rows = clean_rows.select("page_id", "index_code", "row_idx", "symbol", "name", "sector")
    joined = days.join(rows, "page_id", "inner")
    order = F.struct("fetched_at", "page_id", "row_idx")
    best = joined.groupBy("run_day", "symbol").agg(
        F.max_by(F.struct("name", "sector", "index_code", "page_id"), order).alias("b")
    )
    return best.select("run_day", "symbol", "b.name", "b.sector", "b.index_code", "b.page_id")
