"""Stored tables that dashboards read: a view kept up to date, and price histories of a few companies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow import schemas
from indexflow.operators import bars as B
from indexflow.operators import constituents as C
from indexflow.operators import returns as R
from indexflow.plans import daily as D
from indexflow.plans.listing import Listing, snapshot_of
from indexflow.plans.steps import RUN_DAY
from indexflow.session import new_work_dir
from indexflow.sources import store as S
from indexflow.sources.tables import SourceTables

SOURCES = (S.COMPANIES, S.YTD_COMPANY, S.YTD_SECTOR)


def stale_years(store: S.TableStore, seen: dict[str, int]) -> set[str | None]:
    """Years of the view that may differ from the tables, which had the versions ``seen`` when it was made."""
    years = store.changed(S.YTD_COMPANY, seen.get(S.YTD_COMPANY.name, 0)) | store.changed(S.YTD_SECTOR, seen.get(S.YTD_SECTOR.name, 0))
    before, now = (set(store.parts(S.COMPANIES, v)) for v in (seen.get(S.COMPANIES.name, 0), None))
    if before - now:
        # Companies were replaced, not only added.
        return {p.value for spec in (S.YTD_COMPANY, S.PERFORMANCE) for p in store.parts(spec)}
    if now - before:
        added = store.read_parts(S.COMPANIES, now - before).select("symbol")
        rows = store.read(S.PERFORMANCE).join(added, "symbol", "left_semi").select(F.col("year").cast("string")).distinct()
        years |= {r["year"] for r in rows.collect()}
    return years


def refresh_performance(store: S.TableStore) -> set[str | None]:
    """Bring the stored dashboard rows up to date and return the years that were made anew.

    Only years whose company or sector returns were written since the last refresh,
    or that hold a company added since, are read and replaced.  The rows then equal
    :func:`indexflow.operators.returns.performance_rows` over the whole tables.  The
    versions are noted last: a refresh that stops before is repeated by the next one.
    """
    versions = [(spec.name, store.version(spec)) for spec in SOURCES]
    years = stale_years(store, {r["table"]: r["version"] for r in store.read(S.PERFORMANCE_SOURCES).collect()})
    if years:
        rows = R.performance_rows(store.read(S.COMPANIES), store.read(S.YTD_COMPANY, years), store.read(S.YTD_SECTOR, years))
        store.replace(S.PERFORMANCE, rows, years)
    store.overwrite(S.PERFORMANCE_SOURCES, store.spark.createDataFrame(versions, schemas.TABLE_VERSIONS))
    return years


def performance_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Dashboard rows after a daily run, refreshed from those of the day before."""
    src, store = SourceTables(spark, source_dir), S.TableStore(spark, new_work_dir(spark, "performance_refresh"))
    D.import_legacy_stores(store, src)
    refresh_performance(store)
    D.daily_run(store, Listing(src.listing_pages()), src.price_bars(), as_of)
    refresh_performance(store)
    return store.read(S.PERFORMANCE)


def new_company_prices(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Whole price history of the companies that the stored company list does not know yet.

    All bars are written to the price table once, in order of symbol.  The new companies,
    at most as many as the lists name, are then read from the few files that hold them.
    """
    src, store = SourceTables(spark, source_dir), S.TableStore(spark, new_work_dir(spark, "new_company_prices"))
    store.overwrite(S.PRICES, B.price_table(src.price_bars()))
    store.compact(S.PRICES)
    added = C.new_companies(snapshot_of(src.listing_pages(), as_of), src.company_store())
    symbols = [r["symbol"] for r in added.select("symbol").distinct().collect()]
    return store.read(S.PRICES, among=symbols).select(*schemas.PRICE_COLUMNS)
