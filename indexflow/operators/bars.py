"""Daily bars: current versions, normalised prices and date slices.

The feed lands every bar at least once and often again (late arrivals,
year-to-date re-sends with restated adjusted closes, exact repeats).  The
current version of a bar is its latest landed, non-empty row.  Choosing it is
a single hash aggregation on ``(symbol, trade_date)`` built from ``max_by``
over fixed-width values, so Spark combines map-side before the one shuffle and
a constantly re-sent symbol collapses locally instead of piling into a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexflow.functions.scalars import (
    DOUBLE_FIELDS,
    VALUE_FIELDS,
    as_date,
    date_lit,
    end_of_day,
    final_price,
    nan_to_null,
    round_half_even,
    wholly_empty,
)
from indexflow.schemas import LANDED_BARS, missing_fields


def validate_landed(bars: DataFrame) -> DataFrame:
    """Fail fast when landed files lack a required column or type."""
    bad = missing_fields(bars.schema, LANDED_BARS)
    if bad:
        raise ValueError(f"landed bars do not match the declared schema: {', '.join(bad)}")
    return bars


def landed_by(bars: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Rows landed by the end of ``as_of`` (all rows when ``as_of`` is None)."""
    if as_of is None:
        return bars
    return bars.where(F.col("landed_at") < end_of_day(as_of))


def dated_between(bars: DataFrame, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Rows with ``start <= trade_date <= end``; either bound may be open.

    Versions are chosen per ``(symbol, trade_date)``, so this filter commutes
    with versioning and is applied to the raw scan, where Parquet pushes it
    down.
    """
    if start is not None:
        bars = bars.where(F.col("trade_date") >= date_lit(start))
    if end is not None:
        bars = bars.where(F.col("trade_date") <= date_lit(end))
    return bars


def year_to_date(bars: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Bars from 1 January of the run year through the run day, both included."""
    d = as_date(as_of)
    return dated_between(bars, dt.date(d.year, 1, 1), d)


def current_versions(bars: DataFrame) -> DataFrame:
    """Latest landed non-empty version of each ``(symbol, trade_date)``; NaN as NULL."""
    present = bars.where(~wholly_empty())
    picks = [F.expr(f"max_by({c}, landed_at) as {c}") for c in ("batch_id",) + VALUE_FIELDS]
    latest = present.groupBy("symbol", "trade_date").agg(F.max("landed_at").alias("landed_at"), *picks)
    return latest.select(
        "symbol",
        "trade_date",
        "landed_at",
        "batch_id",
        *[nan_to_null(c).alias(c) if c in DOUBLE_FIELDS else F.col(c) for c in VALUE_FIELDS],
    )


def normalize(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, rounded price rows from current versions.

    Open, high and low are rounded at 4 places; close, adjusted close and
    volume are kept as landed; the final price is the adjusted close, else the
    close, at 4 places.
    """
    return current.select(
        "trade_date",
        "symbol",
        round_half_even("open", 4).alias("open"),
        round_half_even("high", 4).alias("high"),
        round_half_even("low", 4).alias("low"),
        nan_to_null("close").alias("close"),
        F.col("volume"),
        nan_to_null("adj_close").alias("adj_close"),
        final_price("adj_close", "close").alias("final_price"),
        F.year("trade_date").alias("year"),
        *keep,
    )


def price_table(
    bars: DataFrame,
    as_of: dt.date | str | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Normalised prices of the bars landed by ``as_of`` and dated in ``[start, end]``."""
    return normalize(current_versions(dated_between(landed_by(bars, as_of), start, end)), keep)


def run_day_prices(bars: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The run day's normalised prices, as a daily run stores them."""
    return price_table(bars, as_of, as_of, as_of).drop("year")


def run_day_prices_by_day(bars: DataFrame, run_days: DataFrame) -> DataFrame:
    """What the run of every run day stores: each bar dated on a run day, in its
    latest version landed by the end of that day, normalised.

    ``run_days`` has one column ``run_day`` (a bounded calendar, broadcast).
    Returns the price columns plus ``year``, with ``trade_date`` as the run day.
    """
    by_own_day = bars.where(F.col("landed_at") < F.date_add("trade_date", 1).cast("timestamp_ntz"))
    on_run_days = by_own_day.join(F.broadcast(run_days.select(F.col("run_day").alias("trade_date"))), "trade_date", "left_semi")
    return normalize(current_versions(on_run_days))


def tag_single_symbol(series: DataFrame, symbol: str, date_column: str = "Date") -> DataFrame:
    """Long bars from a one-symbol provider series that has no symbol column.

    The provider names fields ``Open``, ``High``, ``Low``, ``Close``,
    ``Volume`` and sometimes ``Adj Close``; a missing adjusted close becomes
    an all-NULL column, so every layout yields the same schema.
    """
    adj = F.col("`Adj Close`") if "Adj Close" in series.columns else F.lit(None)
    return series.select(
        F.col(date_column).cast("date").alias("trade_date"),
        F.lit(symbol).alias("symbol"),
        F.col("Open").cast("double").alias("open"),
        F.col("High").cast("double").alias("high"),
        F.col("Low").cast("double").alias("low"),
        F.col("Close").cast("double").alias("close"),
        F.col("Volume").cast("bigint").alias("volume"),
        adj.cast("double").alias("adj_close"),
    )


PANEL_FIELDS = (("Open", "open"), ("High", "high"), ("Low", "low"), ("Close", "close"), ("Volume", "volume"), ("Adj Close", "adj_close"))


def panel_symbols(panel: DataFrame, separator: str = "__") -> list[str]:
    """Symbols of a wide panel, read from its ``<symbol>__<field>`` column names."""
    seen: list[str] = []
    for name in panel.columns:
        if separator in name:
            sym = name.rsplit(separator, 1)[0]
            if sym not in seen:
                seen.append(sym)
    return seen


def unpivot_panel(panel: DataFrame, date_column: str = "Date", separator: str = "__") -> DataFrame:
    """Long bars from a wide panel: one row per date and symbol, all-NULL pairs dropped.

    Built with ``inline(array(struct(...)))`` so each symbol's fields keep
    their own NULLs; a field the panel lacks for a symbol is NULL.
    """
    cols = set(panel.columns)

    def field(sym: str, name: str, out: str):
        full = f"{sym}{separator}{name}"
        typ = "bigint" if out == "volume" else "double"
        src = F.col(f"`{full}`") if full in cols else F.lit(None)
        return src.cast(typ).alias(out)

    structs = [
        F.struct(F.lit(sym).alias("symbol"), *[field(sym, n, o) for n, o in PANEL_FIELDS]) for sym in panel_symbols(panel, separator)
    ]
    if not structs:
        raise ValueError("panel has no <symbol>__<field> columns")
    long = panel.select(F.col(date_column).cast("date").alias("trade_date"), F.inline(F.array(*structs)))
    present = ~(
        F.col("open").isNull()
        & F.col("high").isNull()
        & F.col("low").isNull()
        & F.col("close").isNull()
        & F.col("volume").isNull()
        & F.col("adj_close").isNull()
    )
    return long.where(present).select("trade_date", "symbol", "open", "high", "low", "close", "volume", "adj_close")
