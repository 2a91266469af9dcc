"""Year-to-date returns per company and per sector, plus dashboard measures.

Company returns reduce each ``(year, symbol)`` to its first and last final
price with ``min_by``/``max_by`` on the trade date: a hash aggregation with
map-side combine and one shuffle, no global sort.  Sector means average whole
hundredths, so the result does not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexflow.functions.scalars import final_price, finite_or_null, percent_return, wholly_empty


def company_returns(prices: DataFrame) -> DataFrame:
    """Per ``(year, symbol)``: percent change from the year's first to its last final price.

    First and last are positional: a missing price at either end gives NULL, a
    zero base gives NULL, one bar gives 0.0.
    """
    ends = prices.groupBy("year", "symbol").agg(
        F.min_by("final_price", "trade_date").alias("first"),
        F.max_by("final_price", "trade_date").alias("last"),
    )
    return ends.select(
        F.col("year").cast("int").alias("year"), "symbol", percent_return("last", "first").alias("ytd_return_pct")
    )


def sector_means(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Unweighted mean of rounded company returns per ``(year, sector)``.

    ``sectors`` maps each symbol to one sector (a snapshot).  NULL sectors are
    dropped; NULL returns are skipped; a sector whose returns are all NULL
    keeps a NULL row.  The mean is taken over whole hundredths and rounded
    half to even.
    """
    dim = sectors.select("symbol", "sector").where(F.col("sector").isNotNull())
    joined = returns.join(dim, "symbol", "inner")
    hundredths = F.rint(F.col("ytd_return_pct") * F.lit(100.0))
    return joined.groupBy("year", "sector").agg(
        (F.rint(F.avg(hundredths)) / F.lit(100.0) + F.lit(0.0)).alias("ytd_return_pct")
    ).select(F.col("year").cast("int").alias("year"), "sector", "ytd_return_pct")


def sector_means_by_run(returns: DataFrame, snapshots: DataFrame) -> DataFrame:
    """:func:`sector_means` for every run day at once.

    ``returns`` has ``run_day, year, symbol, ytd_return_pct``; ``snapshots``
    maps ``(run_day, symbol)`` to a sector.  Both are bounded by run days
    times listed symbols, so this is a plain shuffle join and aggregation.
    """
    dim = snapshots.select("run_day", "symbol", "sector").where(F.col("sector").isNotNull())
    joined = returns.join(dim, ["run_day", "symbol"], "inner")
    hundredths = F.rint(F.col("ytd_return_pct") * F.lit(100.0))
    return joined.groupBy("run_day", "year", "sector").agg(
        (F.rint(F.avg(hundredths)) / F.lit(100.0) + F.lit(0.0)).alias("ytd_return_pct")
    ).select("run_day", F.col("year").cast("int").alias("year"), "sector", "ytd_return_pct")


def daily_series(prices: DataFrame) -> DataFrame:
    """Running YTD return of every bar against the symbol's first bar of that year.

    The base is taken over the bars of one symbol and year, some 250 rows, so
    the bars are read and shuffled once.
    """
    base = F.min_by("final_price", "trade_date").over(Window.partitionBy("symbol", "year"))
    return prices.withColumn("base", base).select("symbol", "trade_date", percent_return("final_price", "base").alias("ytd_return_pct"))


def pct_change(prices: DataFrame) -> DataFrame:
    """Change of each bar's final price against the symbol's previous bar, at 2 places.

    The price table has one bar per symbol and trading day, so the bars of one
    symbol are few, however often it was sent, and are read once.
    """
    previous = F.lag("final_price").over(Window.partitionBy("symbol").orderBy("trade_date"))
    with_previous = prices.select("symbol", "trade_date", "final_price", previous.alias("previous"))
    return with_previous.select("symbol", "trade_date", "final_price", percent_return("final_price", "previous").alias("pct_change"))


def return_percentiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of company returns per year.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``n / accuracy``), so a year with many companies never sorts in one task.
    """
    vals = returns.where(F.col("ytd_return_pct").isNotNull())
    agg = vals.groupBy("year").agg(
        F.percentile_approx("ytd_return_pct", [0.1, 0.5, 0.9], accuracy).alias("p"),
        F.count(F.lit(1)).alias("n_values"),
    )
    return agg.select(
        F.col("year").cast("int").alias("year"),
        F.col("p")[0].alias("p10"),
        F.col("p")[1].alias("p50"),
        F.col("p")[2].alias("p90"),
        F.col("n_values").cast("bigint"),
    )


def performance_rows(companies: DataFrame, ytd_company: DataFrame, ytd_sector: DataFrame) -> DataFrame:
    """Each stored company return with the company's name and sector and the sector's return."""
    names = companies.groupBy("symbol").agg(F.max(F.struct("name", "sector")).alias("c")).select(
        "symbol", F.col("c.name").alias("name"), F.col("c.sector").alias("sector")
    )
    sectors = ytd_sector.groupBy("year", "sector").agg(F.max(finite_or_null("ytd_return_pct")).alias("sector_return_pct"))
    rows = ytd_company.select("year", "symbol", finite_or_null("ytd_return_pct").alias("ytd_return_pct"))
    with_names = rows.join(names, "symbol", "left")
    out = with_names.join(sectors, ["year", "sector"], "left")
    return out.select("year", "symbol", "name", "sector", "ytd_return_pct", "sector_return_pct")


def clean_stored_returns(stored: DataFrame, key: str) -> DataFrame:
    """Stored return rows with non-finite values as NULL."""
    return stored.select(F.col("year").cast("int").alias("year"), key, finite_or_null("ytd_return_pct").alias("ytd_return_pct"))


def returns_as_seen_by_runs(bars: DataFrame, run_days: DataFrame) -> DataFrame:
    """Company YTD return on every run day, from the versions landed by the end of that day.

    A version counts from its effective day, the later of its landing day and
    its trade date.  Versions are first reduced to one per ``(symbol, year,
    effective day)`` holding that day's earliest and latest bar (map-side
    combinable, so a constantly re-sent symbol collapses before the shuffle),
    then a running ``min_by``/``max_by`` over the effective days of each
    ``(symbol, year)`` gives the first and last price as of every effective
    day.  A later version of the same bar wins because the effective day breaks
    ties.  Each state is then spread over the run days up to the next state,
    by expanding the date range and joining the bounded run-day calendar, so
    the work is proportional to the output rather than to days times states.

    ``bars`` are landed bars; ``run_days`` has one column ``run_day``.
    Returns ``run_day, year, symbol, ytd_return_pct``.
    """
    present = bars.where(~wholly_empty()).select(
        "symbol",
        "trade_date",
        "landed_at",
        F.greatest(F.to_date("landed_at"), F.col("trade_date")).alias("eff"),
        final_price("adj_close", "close").alias("fp"),
    )
    per_bar = present.groupBy("symbol", "trade_date", "eff").agg(F.max_by("fp", "landed_at").alias("fp"))
    per_day = per_bar.groupBy("symbol", F.year("trade_date").alias("year"), "eff").agg(
        F.min("trade_date").alias("first_day"),
        F.min_by("fp", "trade_date").alias("first_fp"),
        F.max("trade_date").alias("last_day"),
        F.max_by("fp", "trade_date").alias("last_fp"),
    )
    eff_no = F.datediff(F.col("eff"), F.lit("1970-01-01").cast("date"))
    running = Window.partitionBy("symbol", "year").orderBy("eff").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy("symbol", "year").orderBy("eff")
    states = per_day.select(
        "symbol",
        "year",
        "eff",
        F.min_by("first_fp", F.struct(F.col("first_day"), -eff_no)).over(running).alias("first"),
        F.max_by("last_fp", F.struct(F.col("last_day"), eff_no)).over(running).alias("last"),
        F.lead("eff").over(nxt).alias("next_eff"),
    )
    year_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    until = F.least(F.coalesce(F.date_sub(F.col("next_eff"), 1), year_end), year_end)
    spread = states.where(F.col("eff") <= year_end).select(
        "symbol", "year", F.explode(F.sequence(F.col("eff"), until)).alias("run_day"), "first", "last"
    )
    calendar = run_days.select("run_day").distinct()
    return spread.join(calendar, "run_day", "inner").select(
        "run_day", F.col("year").cast("int").alias("year"), "symbol", percent_return("last", "first").alias("ytd_return_pct")
    )
