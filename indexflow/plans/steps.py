"""The single steps of the daily run, each as a job over a folder of source tables.

The daily run (``indexflow.plans.daily``) chains these steps; here each one
runs on its own over the whole input, so it can be checked and timed alone.
Every function takes a session and the folder holding
``<folder>/<table>.parquet`` and returns a DataFrame.  Jobs that write files
write them in a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexflow import schemas
from indexflow.functions import scalars as X
from indexflow.operators import bars as B
from indexflow.operators import constituents as C
from indexflow.operators import frames as Fr
from indexflow.operators import returns as R
from indexflow.plans import daily as D
from indexflow.plans.listing import Listing, snapshot_of
from indexflow.session import new_work_dir
from indexflow.sources import legacy_csv as L
from indexflow.sources import store as S
from indexflow.sources.tables import SourceTables

RUN_DAY = dt.date(2025, 10, 14)
RAW_HEADERS = ["Symbol", "Security", "GICSSector"]
COMPANY_COLUMNS = ["symbol", "name", "sector"]


def _listing(spark: SparkSession, source_dir: str) -> Listing:
    return Listing(SourceTables(spark, source_dir).listing_pages())


# ------------------------------------------------------------ files and scans


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header row read with inferred column types."""
    return L.read_csv(spark, path)


def price_history_scan(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """The daily bars a run asks for: today's constituents, 1 January of the run year to the run day.

    Only bars landed by the end of the run day count, each in its latest
    version.  The symbol set is the bounded snapshot (a broadcast semi-join)
    and the date range reaches the Parquet scan as a pushed filter.
    """
    src = SourceTables(spark, source_dir)
    snap = snapshot_of(src.listing_pages(), as_of)
    ytd = B.year_to_date(B.landed_by(src.price_bars(), as_of), as_of)
    current = B.current_versions(D.snapshot_bars(ytd, snap))
    return current.select("trade_date", "symbol", "open", "high", "low", "close", "volume", "adj_close")


def csv_overwrite(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Write the stored companies as a CSV file, replace it with today's constituents, read it back.

    The second write replaces every file of the first, so the result holds
    the snapshot's rows only, under the legacy company header.
    """
    src = SourceTables(spark, source_dir)
    folder = f"{new_work_dir(spark, 'csv_overwrite')}/companies_csv"
    L.write_csv(src.company_store().select(*COMPANY_COLUMNS), folder, schemas.LEGACY_COMPANY_HEADER)
    snap = snapshot_of(src.listing_pages(), as_of)
    L.write_csv(snap.select(*COMPANY_COLUMNS), folder, schemas.LEGACY_COMPANY_HEADER, mode="overwrite")
    return L.read_checked(spark, folder, schemas.LEGACY_COMPANY_HEADER, [T.StringType()] * 3)


def csv_append(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Append today's unseen companies to the company CSV file, aligned to its header by name.

    The file does not exist at first, so the first append creates it from the
    stored companies (repeats kept); the new companies arrive with their
    columns in another order and are matched to the header by name.
    """
    src = SourceTables(spark, source_dir)
    folder = f"{new_work_dir(spark, 'csv_append')}/companies_csv"
    stored = src.company_store().select(*COMPANY_COLUMNS).toDF(*schemas.LEGACY_COMPANY_HEADER)
    L.append_csv(spark, stored, folder)
    snap = snapshot_of(src.listing_pages(), as_of)
    added = C.new_companies(snap, src.company_store()).select(
        F.col("sector").alias("Sector"), F.col("name").alias("Nombre"), F.col("symbol").alias("Simbolo")
    )
    L.append_csv(spark, added, folder)
    return L.read_checked(spark, folder, schemas.LEGACY_COMPANY_HEADER, [T.StringType()] * 3)


# ------------------------------------------------------ constituent rows


def _raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of strictly valid pages as the raw table: one column per wanted header."""
    recs = _listing(spark, source_dir).records()
    return recs.select(
        "page_id", "row_idx", F.col("symbol").alias("Symbol"), F.col("security").alias("Security"),
        F.col("gics_sector").alias("GICSSector"),
    )


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Symbol, Security and GICSSector columns of every valid page's rows (raises if one is absent)."""
    return Fr.project(_raw_rows(spark, source_dir), ["page_id", "row_idx"] + RAW_HEADERS)


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The projected constituent columns renamed by position to ``symbol, name, sector``."""
    raw = Fr.project(_raw_rows(spark, source_dir), ["page_id", "row_idx"] + RAW_HEADERS)
    return Fr.rename_by_position(raw, ["page_id", "row_idx"] + COMPANY_COLUMNS)


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constituent rows with a symbol; a row whose symbol cell is missing is dropped, an empty one kept."""
    raw = Fr.rename_by_position(
        Fr.project(_raw_rows(spark, source_dir), ["page_id", "row_idx"] + RAW_HEADERS), ["page_id", "row_idx"] + COMPANY_COLUMNS
    )
    return Fr.drop_null_keys(raw, ["symbol"])


def normalize_symbol(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid row's symbol as listed and with its share-class ``.`` written as ``-``."""
    recs = _listing(spark, source_dir).records().where(F.col("symbol").isNotNull())
    return recs.select("page_id", "row_idx", F.col("symbol").alias("raw_symbol"), X.normalize_symbol("symbol").alias("symbol"))


def html_cell_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text of every body cell of every constituents table: entities decoded, text pieces trimmed and joined."""
    rows = C.body_rows(_listing(spark, source_dir).status)
    return rows.select("page_id", "row_idx", F.posexplode("cells").alias("pos", "text")).select(
        "page_id", "row_idx", (F.col("pos") + 1).cast("int").alias("position"), "text"
    )


def anti_join_new_symbols(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Rows of the latest valid pages whose symbol is not in the stored company table.

    This is the raw difference before one row per symbol is chosen, so a
    symbol listed twice keeps both rows.  Stored symbols are deduplicated
    before the join; they are bounded by the symbol universe.
    """
    src = SourceTables(spark, source_dir)
    listing = Listing(src.listing_pages())
    latest = listing.latest_pages(as_of)
    # One latest page per list: a handful of rows, safe to broadcast.
    rows = listing.clean_rows().join(F.broadcast(latest.select("page_id")), "page_id", "left_semi")
    stored = src.company_store().select("symbol").distinct()
    return rows.join(stored, "symbol", "left_anti").select("page_id", "row_idx", *COMPANY_COLUMNS)


# ------------------------------------------------------------------- prices


def ensure_column(series: DataFrame, name: str = "Adj Close") -> DataFrame:
    """A provider series with an all-NULL ``name`` column added when the provider left it out."""
    return Fr.ensure_column(series, name, "double")


def semi_join_universe(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """The current version of every bar of today's constituents, over the whole history.

    Bars of symbols that never appear on a list are dropped by a semi-join
    against the bounded snapshot; no snapshot column is added.
    """
    src = SourceTables(spark, source_dir)
    snap = snapshot_of(src.listing_pages(), as_of)
    current = B.current_versions(src.price_bars())
    return current.join(snap.select("symbol"), "symbol", "left_semi").select(
        "symbol", "trade_date", "landed_at", "close", "adj_close"
    )


def upsert_by_key(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Refresh the stored price history with the current version of every bar of the run year.

    New rows replace stored rows with the same ``(trade_date, symbol)``;
    every other stored row stays.  Only the new rows are written.  Returns the whole stored table.
    """
    src = SourceTables(spark, source_dir)
    store = S.TableStore(spark, new_work_dir(spark, "upsert_by_key"))
    D.import_legacy_stores(store, src, tables=("prices",))
    snap = snapshot_of(src.listing_pages(), as_of)
    start = dt.date(as_of.year, 1, 1)
    year_prices = B.price_table(D.snapshot_bars(src.price_bars(), snap), as_of, start, as_of)
    store.upsert(S.PRICES, year_prices)
    return store.read(S.PRICES).select(*schemas.PRICE_COLUMNS)


def non_empty_gate(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Whether each of the run's deltas has rows, which decides if its writes go ahead.

    One row per delta: ``new_companies`` (snapshot symbols not stored) and
    ``run_day_prices`` (bars dated on the run day).  Each delta is probed
    with ``limit(1)``: the answer needs one row, not a count.
    """
    src = SourceTables(spark, source_dir)
    snap = snapshot_of(src.listing_pages(), as_of)
    companies = C.new_companies(snap, src.company_store()).limit(1).select(F.lit("new_companies").alias("delta"))
    prices = D.snapshot_bars(B.run_day_prices(src.price_bars(), as_of), snap).limit(1).select(
        F.lit("run_day_prices").alias("delta")
    )
    found = companies.unionByName(prices).withColumn("has_rows", F.lit(True))
    names = spark.createDataFrame([("new_companies",), ("run_day_prices",)], "delta string")
    return names.join(found, "delta", "left").select("delta", F.coalesce("has_rows", F.lit(False)).alias("has_rows"))


# ------------------------------------------------------------------ returns


def percent_return(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Per year and constituent: the first and last final price of the year and the percent change.

    The change is ``(last / first - 1) * 100`` at 2 places, NULL when either
    price is missing or the first is 0.
    """
    src = SourceTables(spark, source_dir)
    snap = snapshot_of(src.listing_pages(), as_of)
    prices = B.price_table(D.snapshot_bars(src.price_bars(), snap))
    ends = prices.groupBy("year", "symbol").agg(
        F.min_by("final_price", "trade_date").alias("first_price"),
        F.max_by("final_price", "trade_date").alias("last_price"),
    )
    return ends.select(
        F.col("year").cast("int").alias("year"), "symbol", "first_price", "last_price",
        X.percent_return("last_price", "first_price").alias("ytd_return_pct"),
    )


def prepend_constant(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """The run year's company returns, computed per symbol, with the constant ``year`` put first."""
    src = SourceTables(spark, source_dir)
    snap = snapshot_of(src.listing_pages(), as_of)
    ytd = B.year_to_date(B.landed_by(src.price_bars(), as_of), as_of)
    prices = B.normalize(B.current_versions(D.snapshot_bars(ytd, snap))).drop("year")
    by_symbol = prices.groupBy("symbol").agg(
        X.percent_return(F.max_by("final_price", "trade_date"), F.min_by("final_price", "trade_date")).alias("ytd_return_pct")
    )
    return Fr.prepend_constant(by_symbol, "year", as_of.year).withColumn("year", F.col("year").cast("int"))


def inner_join_sector(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """The run's company returns with each company's name and sector; unmatched rows on either side drop out."""
    src = SourceTables(spark, source_dir)
    snap = snapshot_of(src.listing_pages(), as_of)
    returns = D.ytd_company_returns(src.price_bars(), snap, as_of)
    names = snap.select(*COMPANY_COLUMNS)
    return returns.join(names, "symbol", "inner").select("year", "symbol", "name", "sector", "ytd_return_pct")


def dedup_keep_last(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Stored company returns followed by the run's, keeping the last row per ``(year, symbol)``.

    The run's row comes last and wins; among stored repeats of a key the
    greatest row is kept, so reruns agree.  Non-finite stored values are
    NULL.
    """
    src = SourceTables(spark, source_dir)
    snap = snapshot_of(src.listing_pages(), as_of)
    stored = R.clean_stored_returns(src.ytd_company_store(), "symbol").withColumn("_seq", F.lit(0))
    run = D.ytd_company_returns(src.price_bars(), snap, as_of).withColumn("_seq", F.lit(1))
    both = stored.unionByName(run)
    return Fr.keep_last(both, ["year", "symbol"], F.col("_seq")).drop("_seq")


def extract_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar year of every legacy stored date, after its text is parsed."""
    store = SourceTables(spark, source_dir).price_store()
    parsed = X.parse_legacy_date("trade_date")
    return store.select(F.col("trade_date").alias("raw"), "symbol", parsed.alias("trade_date")).withColumn(
        "year", F.year("trade_date")
    )
