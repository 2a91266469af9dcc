import datetime as dt
import math

from pyspark.sql import functions as F

from indexflow.functions import scalars as X


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_round_half_even_at_two_and_four_places(spark):
    vals = [(0.125,), (0.375,), (-0.0,), (2.5,), (-2.5,), (1.23456,), (None,)]
    two = _one(spark, vals, "v double", X.round_half_even("v", 2))
    assert two[:3] == [0.12, 0.38, 0.0]
    assert math.copysign(1.0, two[2]) == 1.0
    assert two[3:6] == [2.5, -2.5, 1.23]
    assert two[6] is None
    assert _one(spark, [(2.5,), (3.5,), (-0.5,)], "v double", X.round_half_even("v", 0)) == [2.0, 4.0, 0.0]
    assert _one(spark, [(1.23456,)], "v double", X.round_half_even("v", 4)) == [1.2346]


def test_final_price_prefers_adjusted_close_and_treats_nan_as_missing(spark):
    rows = [(10.0, 9.5), (float("nan"), 9.5), (None, 9.5), (0.0, 9.5), (None, None), (float("nan"), float("nan")), (-0.00001, 1.0)]
    got = _one(spark, rows, "adj_close double, close double", X.final_price())
    assert got[:4] == [10.0, 9.5, 9.5, 0.0]
    assert got[4] is None and got[5] is None
    assert got[6] == 0.0 and math.copysign(1.0, got[6]) == 1.0


def test_percent_return(spark):
    rows = [(110.0, 100.0), (100.0, 100.0), (5.0, 0.0), (None, 1.0), (1.0, None), (100.0, 3.0)]
    got = _one(spark, rows, "last double, first double", X.percent_return("last", "first"))
    assert got[:2] == [10.0, 0.0]
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == 3233.33


def test_parse_legacy_date(spark):
    rows = [("01/03/2025",), ("1/3/2025",), ("2025-01-03",), ("13/40/2025",), ("junk",), (None,), ("2/29/2024",), ("2/29/2025",)]
    got = _one(spark, rows, "t string", X.parse_legacy_date("t"))
    d = dt.date(2025, 1, 3)
    assert got == [d, d, d, None, None, None, dt.date(2024, 2, 29), None]


def test_format_dates(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 3),)], "d date")
    row = df.select(X.format_legacy_date("d"), X.format_iso_date("d"), X.year_start("d")).first()
    assert tuple(row) == ("01/03/2025", "2025-01-03", dt.date(2025, 1, 1))


def test_day_floor_keeps_local_date(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 3, 23, 59, 59),)], "t timestamp_ntz")
    assert df.select(X.day_floor("t")).first()[0] == dt.date(2025, 1, 3)


def test_coerce_numeric(spark):
    rows = [("1923",), (" 1923 ",), ("1923/1950",), ("",), (None,), ("1.5e3",), ("abc",), ("1,000",), ("1d",)]
    got = _one(spark, rows, "t string", X.coerce_numeric("t"))
    assert got == [1923.0, 1923.0, None, None, None, 1500.0, None, None, None]


def test_normalize_symbol(spark):
    got = _one(spark, [("BRK.B",), ("A.B.C",), ("NA",)], "s string", X.normalize_symbol("s"))
    assert got == ["BRK-B", "A-B-C", "NA"]


def test_wholly_empty(spark):
    nan = float("nan")
    rows = [(None, None, None, None, None, None), (nan, nan, nan, nan, None, nan), (1.0, None, None, None, None, None), (None, None, None, None, 5, None)]
    schema = "open double, high double, low double, close double, volume bigint, adj_close double"
    assert _one(spark, rows, schema, X.wholly_empty()) == [True, True, False, False]


def test_end_of_day_is_exclusive_bound(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 6, 30, 23, 59),), (dt.datetime(2025, 7, 1, 0, 0),)], "t timestamp_ntz")
    assert df.where(F.col("t") < X.end_of_day("2025-06-30")).count() == 1
