"""Declared schemas of the inputs and of the four stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed daily bars as the market-data feed delivers them.
LANDED_BARS = _schema(
    ("batch_id", _L),
    ("landed_at", T.TimestampNTZType()),
    ("symbol", _S),
    ("trade_date", T.DateType()),
    ("open", _D),
    ("high", _D),
    ("low", _D),
    ("close", _D),
    ("volume", _L),
    ("adj_close", _D),
)

# Constituent-list page fetches.
LISTING_PAGES = _schema(
    ("page_id", _L),
    ("index_code", _S),
    ("url", _S),
    ("fetched_at", T.TimestampNTZType()),
    ("http_status", _I),
    ("html", _S),
)

# Reported shares outstanding, one filing per row.
SHARE_COUNTS = _schema(
    ("report_id", _L),
    ("symbol", _S),
    ("report_date", T.DateType()),
    ("filed_at", T.TimestampNTZType()),
    ("shares", _L),
)

# Long bars in the provider-independent layout.
BARS = _schema(
    ("trade_date", T.DateType()),
    ("symbol", _S),
    ("open", _D),
    ("high", _D),
    ("low", _D),
    ("close", _D),
    ("volume", _L),
    ("adj_close", _D),
)

# Stored tables.
COMPANIES = _schema(("symbol", _S), ("name", _S), ("sector", _S))
PRICES = T.StructType(BARS.fields + [T.StructField("final_price", _D, True)])
PRICES_BY_YEAR = T.StructType(PRICES.fields + [T.StructField("year", _I, True)])
YTD_COMPANY = _schema(("year", _I), ("symbol", _S), ("ytd_return_pct", _D))
YTD_SECTOR = _schema(("year", _I), ("sector", _S), ("ytd_return_pct", _D))

# Rows of the dashboard, and the versions of the tables that they were made from.
PERFORMANCE = _schema(("year", _I), ("symbol", _S), ("name", _S), ("sector", _S), ("ytd_return_pct", _D), ("sector_return_pct", _D))
TABLE_VERSIONS = _schema(("table", _S), ("version", _L))

# Current version of every landed bar, kept by the streaming refresh.  The
# month (yyyymm) partitions it finely enough that a daily micro-batch rewrites
# only the months it touches.
CURRENT_BARS = _schema(
    ("symbol", _S),
    ("trade_date", T.DateType()),
    ("landed_at", T.TimestampNTZType()),
    ("batch_id", _L),
    ("open", _D),
    ("high", _D),
    ("low", _D),
    ("close", _D),
    ("volume", _L),
    ("adj_close", _D),
    ("month", _I),
)

# First and last final price of every symbol and year, kept by the streaming refresh.
YEAR_ENDS = _schema(
    ("year", _I),
    ("symbol", _S),
    ("first_date", T.DateType()),
    ("first_price", _D),
    ("last_date", T.DateType()),
    ("last_price", _D),
)

# Legacy stored price file: dates as month/day/year text.
LEGACY_PRICE_STORE = _schema(
    ("trade_date", _S),
    ("symbol", _S),
    ("open", _D),
    ("high", _D),
    ("low", _D),
    ("close", _D),
    ("volume", _L),
    ("adj_close", _D),
    ("final_price", _D),
)

# Legacy CSV headers of the four stored files, in their stored order.
LEGACY_PRICE_HEADER = ["Fecha", "Simbolo", "Open", "High", "Low", "Close", "Volume", "Adj Close", "Precio_Final"]
LEGACY_COMPANY_HEADER = ["Simbolo", "Nombre", "Sector"]
LEGACY_YTD_COMPANY_HEADER = ["Year", "Simbolo", "YTD Return %"]
LEGACY_YTD_SECTOR_HEADER = ["Year", "Sector", "YTD Return %"]

PRICE_COLUMNS = [f.name for f in PRICES.fields]
BAR_COLUMNS = [f.name for f in BARS.fields]


def missing_fields(actual: T.StructType, required: T.StructType) -> list[str]:
    """Names of required fields that are absent or of another type."""
    have = {f.name: f.dataType for f in actual.fields}
    return [f"{f.name} {f.dataType.simpleString()}" for f in required.fields if have.get(f.name) != f.dataType]
