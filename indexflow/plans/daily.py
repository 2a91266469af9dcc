"""The scheduled daily run and the jobs that maintain the stored tables.

One daily run, for a run day ``as_of``:

1. validate the constituent pages by strict extraction and take the snapshot
   (fails when no list passes);
2. append snapshot companies whose symbol is not stored yet;
3. if any snapshot symbol has a bar dated ``as_of``: upsert that day's
   prices by ``(trade_date, symbol)``, then recompute this year's company
   returns and sector means from the bars landed by ``as_of`` and upsert
   them by ``(year, symbol)`` and ``(year, sector)``.

Only pages fetched and bars landed by the end of ``as_of`` count.  Every
write is an idempotent upsert (or an append of symbols not yet stored), so a
run stopped after any write and started again leaves the same tables as one
clean run.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexflow.functions.scalars import as_date, date_lit, parse_legacy_date
from indexflow.operators import bars as B
from indexflow.operators import constituents as C
from indexflow.operators import returns as R
from indexflow.plans.listing import Listing
from indexflow.sources import store as S
from indexflow.sources.tables import SourceTables


class RunStopped(Exception):
    """Raised when a run is stopped on purpose after a given number of writes."""


def legacy_prices(price_store: DataFrame) -> DataFrame:
    """Legacy stored prices with their month/day/year text parsed into dates."""
    return price_store.select(
        parse_legacy_date("trade_date").alias("trade_date"),
        "symbol",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "adj_close",
        "final_price",
    ).withColumn("year", F.year("trade_date"))


def import_legacy_stores(store: S.TableStore, src: SourceTables, tables=("companies", "prices", "ytd_company", "ytd_sector")) -> None:
    """Load the older system's four stores into the engine's tables.

    Companies are copied as they are (insert-only, repeats kept).  Prices get
    parsed dates; return tables get non-finite values as NULL.  Keys repeated
    with different values keep one row.
    """
    if "companies" in tables:
        store.overwrite(S.COMPANIES, src.company_store())
    if "prices" in tables:
        prices = legacy_prices(src.price_store())
        store.overwrite(S.PRICES, S.keep_one(prices, S.PRICES.keys))
    if "ytd_company" in tables:
        ytd = R.clean_stored_returns(src.ytd_company_store(), "symbol")
        store.overwrite(S.YTD_COMPANY, S.keep_one(ytd, S.YTD_COMPANY.keys))
    if "ytd_sector" in tables:
        ytd = R.clean_stored_returns(src.ytd_sector_store(), "sector")
        store.overwrite(S.YTD_SECTOR, S.keep_one(ytd, S.YTD_SECTOR.keys))


def snapshot_bars(bars: DataFrame, snap: DataFrame) -> DataFrame:
    """Bars of snapshot symbols only (a semi-join against the bounded snapshot)."""
    return bars.join(snap.select("symbol"), "symbol", "left_semi")


def ytd_company_returns(bars: DataFrame, snap: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Company YTD returns on ``as_of`` from the bars landed by then."""
    d = as_date(as_of)
    ytd = B.year_to_date(B.landed_by(bars, d), d)
    prices = B.normalize(B.current_versions(snapshot_bars(ytd, snap)))
    return R.company_returns(prices).withColumn("year", F.lit(d.year).cast("int"))


def daily_run(
    store: S.TableStore,
    listing: Listing,
    bars: DataFrame,
    as_of: dt.date | str,
    stop_after: int | None = None,
) -> dict:
    """Run one day against ``store``; returns the audit values as a dict."""
    d = as_date(as_of)
    spark = store.spark
    start_writes = store.writes

    def wrote():
        if stop_after is not None and store.writes - start_writes >= stop_after:
            raise RunStopped(f"stopped after {stop_after} writes")

    snap = listing.snapshot(d)
    # Checkpointed: the rows to append must not be re-derived from the table
    # they are appended to.
    added = C.new_companies(snap, store.read(S.COMPANIES)).checkpoint()
    audit = C.audit(snap, added).first().asDict()
    if audit["n_added"]:
        store.append(S.COMPANIES, added)
        wrote()

    day = snapshot_bars(B.run_day_prices(bars, d), snap).withColumn("year", F.lit(d.year)).persist()
    if not day.isEmpty():
        store.upsert(S.PRICES, day)
        wrote()
        company = ytd_company_returns(bars, snap, d).persist()
        store.upsert(S.YTD_COMPANY, company)
        wrote()
        store.upsert(S.YTD_SECTOR, R.sector_means(company, snap))
        wrote()
        company.unpersist()
    day.unpersist()
    snap.unpersist()
    return audit


AUDIT = T.StructType(
    [
        T.StructField("n_extracted", T.LongType()),
        T.StructField("n_added", T.LongType()),
        T.StructField("added_names", T.StringType()),
    ]
)


def audit_frame(spark: SparkSession, audit: dict) -> DataFrame:
    """The audit row of a run as a one-row table."""
    return spark.createDataFrame([(audit["n_extracted"], audit["n_added"], audit["added_names"])], AUDIT)


def replay_calendar(
    store: S.TableStore, listing: Listing, bars: DataFrame, start: dt.date | str, end: dt.date | str
) -> list[dt.date]:
    """Replay :func:`daily_run` over every run day in ``[start, end]``, in order.

    Run days are the dates with a bar.  Each day's run sees only the pages
    fetched and the bars landed by the end of that day and starts from the
    tables the previous day left; all four tables are written after each day
    that has something to write, exactly as the daily run writes them.

    What every day's run writes is computed for all days at once, as Spark
    jobs over the whole calendar: the snapshot of each day, each day's own
    prices, the company returns each run sees and their sector means, and the
    day on which each unseen symbol is first listed (the day the run adds
    it).  Their rows are put down in a folder per day, so the loop over days
    starts no Spark job: it makes one day after another part of the tables,
    each as a version of its own.
    Returns the run days replayed.
    """
    start, end = as_date(start), as_date(end)
    days_df = (
        B.dated_between(bars, start, end).select(F.col("trade_date").alias("run_day")).distinct().checkpoint()
    )
    days = [r[0] for r in days_df.orderBy("run_day").collect()]
    if not days:
        return days
    first_valid = listing.status.where(F.col("status") == "ok").agg(F.min(F.to_date("fetched_at"))).first()[0]
    if first_valid is None or first_valid > days[0]:
        raise ValueError(f"no constituent list passes strict extraction by {days[0]}")

    snaps = C.snapshots_by_day(listing.status, listing.clean_rows(), days_df).checkpoint()
    members = snaps.select("run_day", "symbol")
    own_day = B.run_day_prices_by_day(bars, days_df).withColumn("run_day", F.col("trade_date"))
    company = R.returns_as_seen_by_runs(bars, days_df).join(members, ["run_day", "symbol"], "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    unseen = snaps.join(store.read(S.COMPANIES).select("symbol"), "symbol", "left_anti")
    adds = unseen.groupBy("symbol").agg(
        F.min("run_day").alias("run_day"), F.min_by(F.struct("name", "sector"), "run_day").alias("c")
    ).select("run_day", "symbol", F.col("c.name").alias("name"), F.col("c.sector").alias("sector"))

    new_companies = store.put_steps(S.COMPANIES, adds, "run_day", days)
    new_prices = store.put_steps(S.PRICES, own_day.join(members, ["run_day", "symbol"], "left_semi"), "run_day", days)
    returns = (
        (S.YTD_COMPANY, store.put_steps(S.YTD_COMPANY, company, "run_day", days)),
        (S.YTD_SECTOR, store.put_steps(S.YTD_SECTOR, R.sector_means_by_run(company, snaps), "run_day", days)),
    )
    company.unpersist()
    for d in days:
        if d in new_companies:
            store.add_step(S.COMPANIES, new_companies[d])
        if d in new_prices:
            store.add_step(S.PRICES, new_prices[d])
            for spec, new in returns:
                if d in new:
                    store.add_step(spec, new[d])
    for spec in (S.PRICES, S.YTD_COMPANY, S.YTD_SECTOR):
        store.merge_crowded(spec)
    return days


def run_days(bars: DataFrame, start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    """Dates in ``[start, end]`` on which some bar is dated, ascending (a bounded calendar)."""
    days = B.dated_between(bars, start, end).select("trade_date").distinct().orderBy("trade_date")
    return [r[0] for r in days.collect()]
