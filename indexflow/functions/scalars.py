"""Column-level building blocks shared by every job.

Each helper returns a Spark ``Column`` built only from built-in functions, so
the expressions stay inside whole-stage code generation and behave the same
whether ANSI mode is on or off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Thousands separators, words and type suffixes such as
# ``1d`` do not match, so they become missing values.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Legacy stored dates: month/day/year with or without zero padding, or ISO.
LEGACY_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

VALUE_FIELDS = ("open", "high", "low", "close", "volume", "adj_close")
DOUBLE_FIELDS = ("open", "high", "low", "close", "adj_close")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; other values pass through."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """NaN and both infinities become NULL."""
    c = nan_to_null(c)
    return F.when(c.isin(float("inf"), float("-inf")), F.lit(None).cast("double")).otherwise(c)


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale by 10**places, round to the nearest integer with ties to even, unscale.

    This is the double arithmetic of NumPy's ``around``: ``0.125`` gives
    ``0.12`` and ``0.375`` gives ``0.38`` at two places.  Adding ``0.0`` turns
    ``-0.0`` into ``0.0``.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def final_price(adj_close: str | Column = "adj_close", close: str | Column = "close") -> Column:
    """Adjusted close, falling back to close; NaN counts as missing; 4 places."""
    return round_half_even(F.coalesce(nan_to_null(adj_close), nan_to_null(close)), 4)


def percent_return(last: str | Column, first: str | Column) -> Column:
    """``(last / first - 1) * 100`` at 2 places; NULL when either is missing or the base is 0."""
    return round_half_even((F.try_divide(_col(last), _col(first)) - F.lit(1.0)) * F.lit(100.0), 2)


def coerce_numeric(c: str | Column) -> Column:
    """Parse text as a decimal number after trimming; anything else is NULL."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def normalize_symbol(c: str | Column) -> Column:
    """Share-class separator: every literal ``.`` becomes ``-``."""
    return F.replace(_col(c), F.lit("."), F.lit("-"))


def year_start(c: str | Column) -> Column:
    """1 January of the date's year."""
    return F.trunc(_col(c), "year")


def day_floor(c: str | Column) -> Column:
    """Date part of a local timestamp, with no time-zone shift."""
    return F.to_date(_col(c))


def parse_legacy_date(c: str | Column) -> Column:
    """Month/day/year text (zero padding optional), else ISO text, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(LEGACY_DATE_PATTERN), F.try_to_date(text, "M/d/yyyy")).when(
        text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-M-d")
    )


def format_legacy_date(c: str | Column) -> Column:
    """Zero-padded month/day/year with slashes, the legacy export format."""
    return F.date_format(_col(c), "MM/dd/yyyy")


def format_iso_date(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def wholly_empty(prefix: str = "") -> Column:
    """True when all six bar values are missing (NULL or NaN)."""
    conds = [nan_to_null(F.col(prefix + f)).isNull() for f in DOUBLE_FIELDS]
    conds.append(F.col(prefix + "volume").isNull())
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def date_lit(day: dt.date | str) -> Column:
    """A DATE literal that does not depend on the session time zone."""
    return F.lit(str(day)).cast("date")


def end_of_day(day: dt.date | str) -> Column:
    """First instant after ``day`` as a TIMESTAMP_NTZ literal.

    ``col < end_of_day(d)`` keeps everything fetched or landed by the end of
    ``d`` and can be pushed into the Parquet scan.
    """
    nxt = dt.date.fromisoformat(str(day)) + dt.timedelta(days=1)
    return F.lit(f"{nxt.isoformat()} 00:00:00").cast("timestamp_ntz")


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
