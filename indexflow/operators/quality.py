"""Data-quality reports over the landed bars and the legacy stores.

Each report is a pre-aggregating group-by on its key, so hot keys (a symbol
re-sent constantly, a huge re-send batch) are combined map-side before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexflow.functions.scalars import VALUE_FIELDS, date_lit, nan_to_null, wholly_empty


def late_bars(bars: DataFrame) -> DataFrame:
    """Bars whose first landing fell on a later day than their trade date."""
    first = bars.groupBy("symbol", "trade_date").agg(F.min("landed_at").alias("first_landed"))
    days = F.datediff(F.to_date("first_landed"), F.col("trade_date"))
    return first.where(days > 0).select("symbol", "trade_date", "first_landed", days.cast("int").alias("days_late"))


def restated_bars(bars: DataFrame) -> DataFrame:
    """Bars landed more than once with different values, with first and latest adjusted close."""
    values = [nan_to_null(c).alias(c) if c != "volume" else F.col(c) for c in VALUE_FIELDS]
    versions = bars.select("symbol", "trade_date", "landed_at", *values).dropDuplicates(["symbol", "trade_date", "landed_at"])
    agg = versions.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct(F.struct(*VALUE_FIELDS)).alias("n_distinct"),
        F.min_by("adj_close", "landed_at").alias("first_adj_close"),
        F.max_by("adj_close", "landed_at").alias("last_adj_close"),
    )
    return agg.where(F.col("n_distinct") >= 2).select(
        "symbol", "trade_date", F.col("n_versions").cast("bigint"), "first_adj_close", "last_adj_close"
    )


def duplicate_rows(bars: DataFrame) -> DataFrame:
    """Per batch with exact repeats: its row count and the rows beyond each first copy.

    Grouping treats NaN as equal to NaN and NULL as equal to NULL.
    """
    copies = bars.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("n"))
    per_batch = copies.groupBy("batch_id").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_batch.select(
        "batch_id", F.col("n_rows").cast("bigint"), (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_extra")
    ).where(F.col("n_extra") > 0)


def batch_years(bars: DataFrame) -> DataFrame:
    """Per batch, the year of its earliest non-empty bar and its distinct symbols."""
    present = bars.where(~wholly_empty())
    agg = present.groupBy("batch_id").agg(
        F.min("trade_date").alias("first_day"), F.count_distinct("symbol").alias("n_symbols")
    )
    return agg.select("batch_id", F.year("first_day").cast("int").alias("year"), F.col("n_symbols").cast("bigint"))


def missing_bars(current: DataFrame, symbols: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Snapshot symbols without a bar on a trading day within their own bar span.

    Trading days are the dates in ``[start, end]`` with a current bar of any
    symbol.  Instead of pairing every symbol with every day, each symbol's bars
    are numbered on the trading-day calendar and only the gaps between
    consecutive bars are expanded, so the work is proportional to the bars
    plus the missing rows.  Bars outside the window count as a virtual day 0
    or ``n + 1`` so a symbol listed before ``start`` still reports gaps at the
    start of the window.
    """
    lo, hi = date_lit(start), date_lit(end)
    in_window = (F.col("trade_date") >= lo) & (F.col("trade_date") <= hi)
    calendar = current.where(in_window).select("trade_date").distinct()
    calendar = calendar.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("day_no"))
    calendar = calendar.persist()
    n_days = calendar.agg(F.max("day_no")).first()[0] or 0

    numbered = current.join(symbols.select("symbol"), "symbol", "left_semi").join(calendar, "trade_date", "left")
    day_no = F.when(F.col("trade_date") < lo, 0).when(F.col("trade_date") > hi, n_days + 1).otherwise(F.col("day_no"))
    marks = numbered.select("symbol", day_no.alias("cur"))
    previous = F.lag("cur").over(Window.partitionBy("symbol").orderBy("cur"))
    gaps = marks.select("symbol", "cur", previous.alias("prev")).where(F.col("cur") - F.col("prev") > 1)
    missing = gaps.select("symbol", F.explode(F.sequence(F.col("prev") + 1, F.col("cur") - 1)).alias("day_no"))
    return missing.join(calendar, "day_no", "inner").select("symbol", "trade_date")


def reconcile(stored: DataFrame, current: DataFrame, tolerance: float = 0.00005) -> DataFrame:
    """Stored legacy price rows missing from, or differing from, the current prices.

    A stored row is ``missing`` when its ``(trade_date, symbol)`` has no
    current bar and ``changed`` when the final prices differ by more than
    ``tolerance`` or exactly one of them is NULL.
    """
    cur = current.select("trade_date", "symbol", F.col("final_price").alias("current_final"), F.lit(True).alias("has_current"))
    joined = stored.select("trade_date", "symbol", F.col("final_price").alias("stored_final")).join(
        cur, ["trade_date", "symbol"], "left"
    )
    s, c = F.col("stored_final"), F.col("current_final")
    one_null = s.isNull() != c.isNull()
    differs = one_null | (F.abs(s - c) > F.lit(tolerance))
    status = F.when(F.col("has_current").isNull(), "missing").when(F.coalesce(differs, F.lit(False)), "changed")
    return joined.select("trade_date", "symbol", "stored_final", "current_final", status.alias("status")).where(
        F.col("status").isNotNull()
    )
