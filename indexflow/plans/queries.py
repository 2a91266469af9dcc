"""Ready-to-run jobs over a folder of source tables.

Every function takes a session and the folder that holds the landed inputs
and legacy stores (``<folder>/<table>.parquet``) and returns a DataFrame.
Jobs that write tables do so in a new folder under the cluster's shared
checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexflow.functions import scalars as X
from indexflow.operators import bars as B
from indexflow.operators import constituents as C
from indexflow.operators import quality as Q
from indexflow.operators import returns as R
from indexflow.plans import daily as D
from indexflow.plans.listing import Listing, snapshot_of
from indexflow.schemas import COMPANIES as COMPANIES_SCHEMA
from indexflow.schemas import PRICE_COLUMNS
from indexflow.session import new_work_dir
from indexflow.sources import store as S
from indexflow.sources.legacy_csv import export_prices, import_legacy_prices
from indexflow.sources.tables import SourceTables
from indexflow.sources.tables import scan_or_empty as scan_or_empty_table

RUN_DAY = dt.date(2025, 10, 14)
MID_YEAR = dt.date(2025, 6, 30)
PRICE_OUT = PRICE_COLUMNS + ["year"]


def _listing(spark: SparkSession, source_dir: str) -> Listing:
    return Listing(SourceTables(spark, source_dir).listing_pages())


def _bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).price_bars()


# ---------------------------------------------------------------- extraction


def html_table_locate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page, whether its HTML holds the constituents table."""
    return _listing(spark, source_dir).status.select("page_id", "found")


def html_table_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header texts of each page's constituents table, by position."""
    return C.header_cells(_listing(spark, source_dir).status)


def html_table_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cell texts of each body row of each page's constituents table."""
    return C.body_rows(_listing(spark, source_dir).status)


def html_table_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Symbol, security and sector per body row of pages passing strict extraction."""
    return C.records(_listing(spark, source_dir).status)


def page_extract_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """One extraction status per page."""
    return _listing(spark, source_dir).status_report()


def clean_constituents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean constituent rows per page row."""
    return C.clean(C.records(_listing(spark, source_dir).status))


def current_snapshot(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """The constituent universe on the run day."""
    return snapshot_of(SourceTables(spark, source_dir).listing_pages(), as_of, strict=False)


def constituent_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Symbols added to and removed from each list between consecutive valid pages."""
    listing = _listing(spark, source_dir)
    return C.changes(listing.status, listing.clean_rows())


def sync_companies(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Snapshot companies not yet stored; appends them to a copy of the company table."""
    src = SourceTables(spark, source_dir)
    store = S.TableStore(spark, new_work_dir(spark, "sync_companies"))
    D.import_legacy_stores(store, src, tables=("companies",))
    snap = snapshot_of(src.listing_pages(), as_of)
    added = C.new_companies(snap, store.read(S.COMPANIES)).checkpoint()
    store.append(S.COMPANIES, added)
    return added


def load_audit(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Audit row: constituents extracted, companies added and their names."""
    src = SourceTables(spark, source_dir)
    snap = snapshot_of(src.listing_pages(), as_of)
    return C.audit(snap, C.new_companies(snap, src.company_store()))


def stale_company_report(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Stored companies whose name or sector differs from the current list."""
    src = SourceTables(spark, source_dir)
    return C.stale_companies(snapshot_of(src.listing_pages(), as_of), src.company_store())


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Founded cells of valid constituent tables parsed as numbers."""
    return C.founded_values(_listing(spark, source_dir).status)


def html_cell_text_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every header and body cell text of every constituents table, for search.

    One row per cell: the page, its list and fetch time, the row number (0 for
    the header row), the cell position from 1, the header above the cell and
    the text.
    """
    st = _listing(spark, source_dir).status.where(F.col("found"))
    meta = ("page_id", "index_code", "fetched_at")
    heads = st.select(*meta, F.posexplode("headers").alias("pos", "text")).select(
        *meta, F.lit(0).alias("row_idx"), (F.col("pos") + 1).alias("position"), F.col("text").alias("header"), "text"
    )
    rows = st.select(*meta, "headers", F.explode("rows").alias("r"))
    cells = rows.select(*meta, "headers", F.col("r.row_idx").alias("row_idx"), F.posexplode("r.cells").alias("pos", "text"))
    body = cells.select(
        *meta, "row_idx", (F.col("pos") + 1).alias("position"), F.get("headers", F.col("pos")).alias("header"), "text"
    )
    return heads.unionByName(body)


def constituents_load(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Load the constituent pages into a copy of the company table; returns that table.

    The per-page extraction status is written beside it, so bad pages are
    reported without stopping the load (which fails only when no list passes).
    """
    src = SourceTables(spark, source_dir)
    root = new_work_dir(spark, "constituents_load")
    store = S.TableStore(spark, root)
    D.import_legacy_stores(store, src, tables=("companies",))
    listing = Listing(src.listing_pages())
    listing.status_report().write.mode("overwrite").parquet(f"{root}/page_status")
    snap = listing.snapshot(as_of)
    added = C.new_companies(snap, store.read(S.COMPANIES)).checkpoint()
    store.append(S.COMPANIES, added)
    return store.read(S.COMPANIES)


# -------------------------------------------------------------------- prices


def bar_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest landed non-empty version of each daily bar."""
    return B.current_versions(_bars(spark, source_dir))


def final_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed row, the price used for returns."""
    return _bars(spark, source_dir).select("symbol", "trade_date", "landed_at", X.final_price().alias("final_price"))


def normalize_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed, rounded price table, written partitioned by year and read back."""
    root = new_work_dir(spark, "normalize_prices")
    store = S.TableStore(spark, root)
    store.overwrite(S.PRICES, B.price_table(_bars(spark, source_dir)))
    return store.read(S.PRICES).select(*PRICE_OUT)


def price_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest every landed bar into the price table (validated, deduplicated, by year)."""
    store = S.TableStore(spark, new_work_dir(spark, "price_ingest"))
    # The price table has one row per key, so that it can be added to the empty table as it is.
    store.append(S.PRICES, B.price_table(B.validate_landed(_bars(spark, source_dir))))
    return store.read(S.PRICES).select(*PRICE_OUT)


def filter_year_to_date(spark: SparkSession, source_dir: str, as_of: dt.date = MID_YEAR) -> DataFrame:
    """Current bars from 1 January of the run year through the run day."""
    bars = B.year_to_date(B.landed_by(_bars(spark, source_dir), as_of), as_of)
    return B.current_versions(bars).select("symbol", "trade_date", "landed_at", "close", "adj_close")


def filter_run_day(spark: SparkSession, source_dir: str, as_of: dt.date = MID_YEAR) -> DataFrame:
    """The run day's normalised bars, as a daily run adds them."""
    return B.run_day_prices(_bars(spark, source_dir), as_of)


def round_half_even(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closes rounded half to even at 4 and 2 places."""
    bars = _bars(spark, source_dir).where(X.nan_to_null("close").isNotNull())
    return bars.select(
        "symbol",
        "trade_date",
        "landed_at",
        "close",
        X.round_half_even("close", 4).alias("close_4"),
        X.round_half_even("close", 2).alias("close_2"),
    )


def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy month/day/year text parsed into dates, with a validity flag."""
    store = SourceTables(spark, source_dir).price_store()
    parsed = X.parse_legacy_date("trade_date")
    return store.select(F.col("trade_date").alias("raw"), "symbol", parsed.alias("trade_date")).withColumn(
        "valid", F.col("trade_date").isNotNull()
    )


def format_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bar date as legacy export text and as ISO text."""
    days = _bars(spark, source_dir).select("trade_date").distinct()
    return days.select("trade_date", X.format_legacy_date("trade_date").alias("legacy"), X.format_iso_date("trade_date").alias("iso"))


def year_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """First day of the year of each bar date."""
    days = _bars(spark, source_dir).select("trade_date").distinct()
    return days.select("trade_date", F.year("trade_date").alias("year"), X.year_start("trade_date").alias("year_start"))


def day_floor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing day of each landed batch."""
    batches = _bars(spark, source_dir).groupBy("batch_id").agg(F.min("landed_at").alias("landed_at"))
    return batches.select("batch_id", "landed_at", X.day_floor("landed_at").alias("landed_day"))


def first_row_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporting year of each landed batch from its earliest bar."""
    return Q.batch_years(_bars(spark, source_dir))


def sort_symbol_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices ordered by symbol, then date, with the 1-based position as a column."""
    prices = B.price_table(_bars(spark, source_dir)).select("symbol", "trade_date", "final_price")
    return with_position(prices, ["symbol", "trade_date"])


def scan_or_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored company table read together with a table path that does not exist yet.

    The missing path reads as zero rows with the company schema, so a first
    run and a later run take the same code path.
    """
    src = SourceTables(spark, source_dir)
    missing = f"{new_work_dir(spark, 'scan_or_empty')}/companies"
    present = scan_or_empty_table(spark, src.path("company_store"), COMPANIES_SCHEMA)
    absent = scan_or_empty_table(spark, missing, COMPANIES_SCHEMA)
    return present.unionByName(absent)


def union_by_name(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Stored legacy prices followed by the run day's new price rows, matched by column name.

    New rows carry ``year`` but no ``final_price``; each absent column is NULL
    on its side and every row of both sides is kept.
    """
    stored = D.legacy_prices(SourceTables(spark, source_dir).price_store()).drop("year")
    new = B.price_table(_bars(spark, source_dir), None, as_of, as_of).drop("final_price")
    return stored.unionByName(new, allowMissingColumns=True)


def with_position(df: DataFrame, order: list[str]) -> DataFrame:
    """Number rows 1..n in ``order`` without moving them into one task.

    The rows are range-partitioned and sorted within partitions; a row's
    position is the number of rows in earlier partitions (one small count per
    partition) plus its offset inside its own partition, read from
    ``monotonically_increasing_id``, whose upper bits hold the partition.
    """
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
        .persist()
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    # One offset row per partition: bounded by the partition count.
    return ranged.join(F.broadcast(offsets), "_part").select(
        (F.col("_off") + inner + F.lit(1)).cast("bigint").alias("position"), *df.columns
    )


def ytd_return_as_of_each_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company YTD returns exactly as each past daily run would have computed them.

    Run days are the trading days with a bar landed on its own day.  On each,
    only the versions landed by the end of that day count, and only the
    symbols of that day's constituent snapshot.  Columns: ``run_day, year,
    symbol, ytd_return_pct``.
    """
    bars = _bars(spark, source_dir)
    run_days = bars.where(F.to_date("landed_at") == F.col("trade_date")).select(F.col("trade_date").alias("run_day")).distinct()
    listing = _listing(spark, source_dir)
    members = C.members_by_day(listing.status, listing.clean_rows(), run_days)
    seen = R.returns_as_seen_by_runs(bars, run_days)
    return seen.join(members, ["run_day", "symbol"], "left_semi").select("run_day", "year", "symbol", "ytd_return_pct")


def price_pct_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily percentage variation per symbol against its previous bar."""
    return R.pct_change(B.price_table(_bars(spark, source_dir)))


def late_bar_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bars that first landed after their trading day."""
    return Q.late_bars(_bars(spark, source_dir))


def restated_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bars landed more than once with different values."""
    return Q.restated_bars(_bars(spark, source_dir))


def duplicate_bar_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows delivered more than once as exact copies, per batch."""
    return Q.duplicate_rows(_bars(spark, source_dir))


def missing_bar_report(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Snapshot symbols with no bar on a trading day inside their own bar span."""
    current = B.current_versions(_bars(spark, source_dir)).select("symbol", "trade_date")
    snap = snapshot_of(SourceTables(spark, source_dir).listing_pages(), as_of)
    return Q.missing_bars(current, snap, dt.date(as_of.year, 1, 1), as_of)


def price_store_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy stored prices compared with the current landed bars."""
    stored = D.legacy_prices(SourceTables(spark, source_dir).price_store())
    return Q.reconcile(stored, B.price_table(_bars(spark, source_dir)))


# ------------------------------------------------------------------- returns


def ytd_return_by_company(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Company YTD returns on the run day."""
    snap = snapshot_of(SourceTables(spark, source_dir).listing_pages(), as_of)
    return D.ytd_company_returns(_bars(spark, source_dir), snap, as_of)


def ytd_return_by_sector(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Sector means of company YTD returns on the run day."""
    snap = snapshot_of(SourceTables(spark, source_dir).listing_pages(), as_of)
    return R.sector_means(D.ytd_company_returns(_bars(spark, source_dir), snap, as_of), snap)


def _history(spark: SparkSession, source_dir: str, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    snap = snapshot_of(SourceTables(spark, source_dir).listing_pages(), as_of)
    prices = B.price_table(D.snapshot_bars(_bars(spark, source_dir), snap))
    return R.company_returns(prices), snap


def ytd_return_history(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Company YTD return for every year of the history."""
    return _history(spark, source_dir, as_of)[0]


def sector_return_history(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Sector means of company YTD returns for every year."""
    company, snap = _history(spark, source_dir, as_of)
    return R.sector_means(company, snap)


def ytd_return_daily_series(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Running YTD return per symbol on every trading day."""
    snap = snapshot_of(SourceTables(spark, source_dir).listing_pages(), as_of)
    return R.daily_series(B.price_table(D.snapshot_bars(_bars(spark, source_dir), snap)))


def approx_return_percentiles(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of company returns per year."""
    return R.return_percentiles(_history(spark, source_dir, as_of)[0])


def performance_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored company returns with name, sector and the sector's return."""
    src = SourceTables(spark, source_dir)
    return R.performance_rows(src.company_store(), src.ytd_company_store(), src.ytd_sector_store())


# ------------------------------------------------------ table maintenance jobs


def _seeded(spark: SparkSession, source_dir: str, label: str, tables) -> tuple[S.TableStore, SourceTables]:
    src = SourceTables(spark, source_dir)
    store = S.TableStore(spark, new_work_dir(spark, label))
    D.import_legacy_stores(store, src, tables=tables)
    return store, src


def upsert_company_ytd(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Merge the run's company returns into the stored table by (year, symbol)."""
    store, src = _seeded(spark, source_dir, "upsert_company_ytd", ("ytd_company",))
    snap = snapshot_of(src.listing_pages(), as_of)
    store.upsert(S.YTD_COMPANY, D.ytd_company_returns(src.price_bars(), snap, as_of))
    return store.read(S.YTD_COMPANY)


def upsert_sector_ytd(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Merge the run's sector returns into the stored table by (year, sector)."""
    store, src = _seeded(spark, source_dir, "upsert_sector_ytd", ("ytd_sector",))
    snap = snapshot_of(src.listing_pages(), as_of)
    company = D.ytd_company_returns(src.price_bars(), snap, as_of)
    store.upsert(S.YTD_SECTOR, R.sector_means(company, snap))
    return store.read(S.YTD_SECTOR)


def append_daily_prices(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Add the run day's bars to the stored price history, replacing that day's rows."""
    store, src = _seeded(spark, source_dir, "append_daily_prices", ("prices",))
    snap = snapshot_of(src.listing_pages(), as_of)
    day = D.snapshot_bars(B.run_day_prices(src.price_bars(), as_of), snap).withColumn("year", F.lit(as_of.year))
    store.upsert(S.PRICES, day)
    return store.read(S.PRICES).select(*PRICE_COLUMNS)


def backfill_history(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Load the whole history at once and upsert company and sector returns for every year."""
    store, src = _seeded(spark, source_dir, "backfill_history", ("ytd_company", "ytd_sector"))
    snap = snapshot_of(src.listing_pages(), as_of)
    store.overwrite(S.PRICES, B.price_table(D.snapshot_bars(src.price_bars(), snap)))
    company = R.company_returns(store.read(S.PRICES)).persist()
    store.upsert(S.YTD_COMPANY, company)
    store.upsert(S.YTD_SECTOR, R.sector_means(company, snap))
    return store.read(S.YTD_SECTOR)


def _daily_inputs(spark: SparkSession, source_dir: str, label: str):
    store, src = _seeded(spark, source_dir, label, ("companies", "prices", "ytd_company", "ytd_sector"))
    return store, Listing(src.listing_pages()), src.price_bars()


def daily_etl(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """One scheduled run for the run day; returns its audit row."""
    store, listing, bars = _daily_inputs(spark, source_dir, "daily_etl")
    return D.audit_frame(spark, D.daily_run(store, listing, bars, as_of))


def _tables_equal(a: S.TableStore, b: S.TableStore) -> bool:
    for spec in (S.COMPANIES, S.PRICES, S.YTD_COMPANY, S.YTD_SECTOR):
        x, y = a.read(spec), b.read(spec)
        if not (x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()):
            return False
    return True


def daily_etl_restart(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Stop a daily run after its first, second and third write, rerun it, and compare.

    Each interrupted run is restarted from the tables it left; the resulting
    tables must equal those of one uninterrupted run (checked, raising
    otherwise).  Returns the sector table of the last restarted run.
    """
    clean, listing, bars = _daily_inputs(spark, source_dir, "daily_etl_clean")
    D.daily_run(clean, listing, bars, as_of)
    last = None
    for k in (1, 2, 3):
        store, _, _ = _daily_inputs(spark, source_dir, f"daily_etl_restart_{k}")
        try:
            D.daily_run(store, listing, bars, as_of, stop_after=k)
        except D.RunStopped:
            pass
        D.daily_run(store, listing, bars, as_of)
        if not _tables_equal(clean, store):
            raise AssertionError(f"rerun after stopping at write {k} differs from a clean run")
        last = store
    return last.read(S.YTD_SECTOR)


def daily_etl_calendar(
    spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 1, 2), end: dt.date = RUN_DAY
) -> DataFrame:
    """Replay the daily run over every trading day in ``[start, end]``, in order.

    Each run starts from the tables the previous one left and sees only the
    pages and bars available by the end of its day.  Returns the final company
    return table.
    """
    store, listing, bars = _daily_inputs(spark, source_dir, "daily_etl_calendar")
    D.replay_calendar(store, listing, B.dated_between(bars, dt.date(start.year, 1, 1), end), start, end)
    return store.read(S.YTD_COMPANY)


# ------------------------------------------------------------ exports, reports


def export_prices_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the current price table as the legacy CSV export and read it back.

    The export has the legacy header and zero-padded month/day/year dates,
    so files the dashboard already reads keep working; reading it back
    through the checked importer proves the round trip.
    """
    folder = f"{new_work_dir(spark, 'export_prices_csv')}/prices_csv"
    export_prices(B.price_table(_bars(spark, source_dir)).drop("year"), folder)
    return import_legacy_prices(spark, folder)


def top_bottom_performers(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY, n: int = 5) -> DataFrame:
    """Per year, the ``n`` best and ``n`` worst company YTD returns of today's constituents.

    Companies without a return are left out; ties go to the smaller symbol.
    Each year's ranking covers at most the symbol universe, so the window
    per year stays bounded however long the history grows.  Columns:
    ``year, side, rank, symbol, ytd_return_pct``.
    """
    company = _history(spark, source_dir, as_of)[0].where(F.col("ytd_return_pct").isNotNull())
    best = Window.partitionBy("year").orderBy(F.desc("ytd_return_pct"), "symbol")
    worst = Window.partitionBy("year").orderBy(F.asc("ytd_return_pct"), "symbol")
    ranked = company.select("*", F.row_number().over(best).alias("best"), F.row_number().over(worst).alias("worst"))
    top = ranked.where(F.col("best") <= n).select("year", F.lit("best").alias("side"), F.col("best").alias("rank"), "symbol", "ytd_return_pct")
    bottom = ranked.where(F.col("worst") <= n).select(
        "year", F.lit("worst").alias("side"), F.col("worst").alias("rank"), "symbol", "ytd_return_pct"
    )
    return top.unionByName(bottom).select("year", "side", F.col("rank").cast("int").alias("rank"), "symbol", "ytd_return_pct")
