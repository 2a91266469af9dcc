"""DuckDB SQL stating what the price and store jobs return, used to check them.

Each constant computes, over the input tables registered as views under their
own names, the rows its job must return.  Jobs that start from parsed HTML
pages have no SQL here: their result depends on the page parser.  The SQL is
deliberately naive (window ranks, per-row expressions) and independent of the
Spark plans it checks.
"""

from __future__ import annotations


def _nn(c: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def _rhe(x: str, places: int) -> str:
    """Scale by 10**places, round half to even, unscale; -0.0 becomes 0.0."""
    s = float(10**places)
    y = f"(({x}) * {s})"
    r = f"(CASE WHEN {y} - floor({y}) = 0.5 THEN (CASE WHEN floor({y}) % 2 = 0 THEN floor({y}) ELSE floor({y}) + 1 END) ELSE round({y}) END)"
    return f"({r} / {s} + 0.0)"


def _ret(last: str, first: str) -> str:
    return _rhe(f"((CASE WHEN {first} = 0 THEN NULL ELSE {last} / {first} END) - 1) * 100", 2)


_EMPTY = " AND ".join(
    [f"{_nn(c)} IS NULL" for c in ("open", "high", "low", "close", "adj_close")] + ["volume IS NULL"]
)


def _current(where: str = "TRUE") -> str:
    """Latest landed, not wholly empty version per (symbol, trade_date), NaN as NULL."""
    return f"""
    SELECT symbol, trade_date, landed_at, batch_id,
           {_nn('open')} AS open, {_nn('high')} AS high, {_nn('low')} AS low, {_nn('close')} AS close,
           volume, {_nn('adj_close')} AS adj_close
    FROM (
      SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at DESC) AS rn
      FROM price_bars WHERE NOT ({_EMPTY}) AND ({where})
    ) WHERE rn = 1"""


def _normalized(where: str = "TRUE") -> str:
    return f"""
    SELECT trade_date, symbol, {_rhe('open', 4)} AS open, {_rhe('high', 4)} AS high, {_rhe('low', 4)} AS low,
           close, volume, adj_close, {_rhe('COALESCE(adj_close, close)', 4)} AS final_price,
           CAST(year(trade_date) AS INTEGER) AS year
    FROM ({_current(where)})"""


def _legacy_date(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CAST(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%m/%d/%Y') "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d') END AS DATE)"
    )


CURRENT_BAR_VERSIONS = f"SELECT symbol, trade_date, landed_at, batch_id, open, high, low, close, volume, adj_close FROM ({_current()})"

_FINAL = _rhe(f"COALESCE({_nn('adj_close')}, {_nn('close')})", 4)
FINAL_PRICE_PER_ROW = f"SELECT symbol, trade_date, landed_at, {_FINAL} AS final_price FROM price_bars"

NORMALIZED_PRICES = f"SELECT * FROM ({_normalized()})"

YEAR_TO_DATE_BARS_2025_06_30 = (
    "SELECT symbol, trade_date, landed_at, close, adj_close FROM ("
    + _current("landed_at < TIMESTAMP '2025-07-01 00:00:00' AND trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'")
    + ")"
)

RUN_DAY_PRICES_2025_06_30 = (
    "SELECT trade_date, symbol, open, high, low, close, volume, adj_close, final_price FROM ("
    + _normalized("landed_at < TIMESTAMP '2025-07-01 00:00:00' AND trade_date = DATE '2025-06-30'")
    + ")"
)

CLOSES_ROUNDED_HALF_EVEN = f"""
SELECT symbol, trade_date, landed_at, close, {_rhe('close', 4)} AS close_4, {_rhe('close', 2)} AS close_2
FROM price_bars WHERE {_nn('close')} IS NOT NULL"""

LEGACY_DATES_PARSED = f"""
SELECT trade_date AS raw, symbol, {_legacy_date('trade_date')} AS trade_date,
       {_legacy_date('trade_date')} IS NOT NULL AS valid
FROM price_store"""

LEGACY_DATE_YEARS = f"""
SELECT trade_date AS raw, symbol, {_legacy_date('trade_date')} AS trade_date,
       CAST(year({_legacy_date('trade_date')}) AS INTEGER) AS year
FROM price_store"""

BAR_DATES_FORMATTED = """
SELECT trade_date, strftime(trade_date, '%m/%d/%Y') AS legacy, strftime(trade_date, '%Y-%m-%d') AS iso
FROM (SELECT DISTINCT trade_date FROM price_bars)"""

BAR_YEAR_STARTS = """
SELECT trade_date, CAST(year(trade_date) AS INTEGER) AS year, CAST(date_trunc('year', trade_date) AS DATE) AS year_start
FROM (SELECT DISTINCT trade_date FROM price_bars)"""

BATCH_LANDING_DAYS = """
SELECT batch_id, min(landed_at) AS landed_at, CAST(min(landed_at) AS DATE) AS landed_day
FROM price_bars GROUP BY batch_id"""

BATCH_REPORTING_YEARS = f"""
SELECT batch_id, CAST(year(min(trade_date)) AS INTEGER) AS year, CAST(count(DISTINCT symbol) AS BIGINT) AS n_symbols
FROM price_bars WHERE NOT ({_EMPTY}) GROUP BY batch_id"""

LATE_BARS = """
SELECT symbol, trade_date, first_landed, CAST(CAST(first_landed AS DATE) - trade_date AS INTEGER) AS days_late
FROM (SELECT symbol, trade_date, min(landed_at) AS first_landed FROM price_bars GROUP BY symbol, trade_date)
WHERE CAST(first_landed AS DATE) > trade_date"""

RESTATED_BARS = f"""
WITH v AS (
  SELECT DISTINCT symbol, trade_date, landed_at, {_nn('open')} AS o, {_nn('high')} AS h, {_nn('low')} AS l,
         {_nn('close')} AS c, volume AS vol, {_nn('adj_close')} AS a
  FROM price_bars
), d AS (
  SELECT symbol, trade_date, count(*) AS nd
  FROM (SELECT DISTINCT symbol, trade_date, o, h, l, c, vol, a FROM v) GROUP BY symbol, trade_date
)
SELECT v.symbol, v.trade_date, CAST(count(*) AS BIGINT) AS n_versions,
       arg_min_null(a, landed_at) AS first_adj_close, arg_max_null(a, landed_at) AS last_adj_close
FROM v JOIN d ON v.symbol = d.symbol AND v.trade_date = d.trade_date
WHERE d.nd >= 2
GROUP BY v.symbol, v.trade_date"""

DUPLICATE_ROWS_PER_BATCH = """
SELECT batch_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n) - count(*) AS BIGINT) AS n_extra
FROM (
  SELECT batch_id, count(*) AS n FROM price_bars
  GROUP BY batch_id, landed_at, symbol, trade_date, open, high, low, close, volume, adj_close
) GROUP BY batch_id HAVING sum(n) - count(*) > 0"""

DAILY_PRICE_CHANGES = f"""
SELECT symbol, trade_date, final_price, {_ret('final_price', 'prev')} AS pct_change
FROM (
  SELECT symbol, trade_date, final_price,
         lag(final_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev
  FROM ({_normalized()})
)"""

PRICES_IN_SYMBOL_DATE_ORDER = f"""
SELECT CAST(row_number() OVER (ORDER BY symbol, trade_date) AS BIGINT) AS position, symbol, trade_date, final_price
FROM ({_normalized()})"""

STORED_PRICE_DIFFERENCES = f"""
WITH s AS (SELECT {_legacy_date('trade_date')} AS trade_date, symbol, final_price AS stored_final FROM price_store),
c AS (SELECT trade_date, symbol, final_price AS current_final, TRUE AS has_current FROM ({_normalized()}))
SELECT trade_date, symbol, stored_final, current_final, status FROM (
  SELECT s.trade_date, s.symbol, stored_final, current_final,
    CASE WHEN has_current IS NULL THEN 'missing'
         WHEN (stored_final IS NULL) <> (current_final IS NULL) OR abs(stored_final - current_final) > 0.00005
         THEN 'changed' END AS status
  FROM s LEFT JOIN c ON s.trade_date = c.trade_date AND s.symbol = c.symbol
) WHERE status IS NOT NULL"""

STORED_COMPANIES = "SELECT symbol, name, sector FROM company_store"

STORED_AND_RUN_DAY_PRICES = f"""
SELECT {_legacy_date('trade_date')} AS trade_date, symbol, open, high, low, close, volume, adj_close, final_price,
       CAST(NULL AS INTEGER) AS year
FROM price_store
UNION ALL
SELECT trade_date, symbol, open, high, low, close, volume, adj_close, CAST(NULL AS DOUBLE) AS final_price, year
FROM ({_normalized("trade_date = DATE '2025-10-14'")})"""

CURRENT_BAR_CLOSES = f"SELECT symbol, trade_date, landed_at, close, adj_close FROM ({_current()})"

NORMALIZED_FINAL_PRICES = f"SELECT trade_date, symbol, final_price, year FROM ({_normalized()})"

YEARLY_RETURNS_ALL_SYMBOLS = f"""
SELECT year, symbol, {_ret('last', 'first')} AS ytd_return_pct
FROM (
  SELECT year, symbol, arg_min_null(final_price, trade_date) AS first, arg_max_null(final_price, trade_date) AS last
  FROM ({_normalized()}) GROUP BY year, symbol
)"""

LEGACY_PRICES_TYPED = f"""
SELECT {_legacy_date('trade_date')} AS trade_date, symbol, open, high, low, close, volume, adj_close, final_price
FROM price_store"""

_TOP_FIVE = f"""
SELECT symbol FROM ({_current()}) GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 5"""

TOP_FIVE_SYMBOL_BARS = f"""
SELECT trade_date, symbol, open, high, low, close, volume, adj_close
FROM ({_current()}) WHERE symbol IN ({_TOP_FIVE})"""

SINGLE_SYMBOL_BARS = f"""
SELECT trade_date, symbol, open, high, low, close, volume, CAST(NULL AS DOUBLE) AS adj_close
FROM ({_current()}) WHERE symbol = 'QZX'"""

EXPORTED_PRICES = f"""
SELECT trade_date, symbol, open, high, low, close, volume, adj_close, final_price FROM ({_normalized()})"""
