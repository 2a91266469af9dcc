"""Versioning and return calculations checked against brute-force Python on built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from indexflow.operators import bars as B
from indexflow.operators import returns as R
from indexflow.schemas import LANDED_BARS

FIELDS = ("open", "high", "low", "close", "volume", "adj_close")


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _rhe(x, n):
    return None if x is None else float(np.round(x * 10.0**n) / 10.0**n + 0.0)


def _final(adj, close):
    a = None if _missing(adj) else adj
    c = None if _missing(close) else close
    v = a if a is not None else c
    return _rhe(v, 4)


def _pct(last, first):
    if last is None or first is None or first == 0:
        return None
    return _rhe((last / first - 1.0) * 100.0, 2)


def built_bars(seed: int = 7, n: int = 400):
    """Random landed bars with repeats, restatements, empty bars, NaN and zero prices."""
    rnd = random.Random(seed)
    start = dt.date(2024, 12, 20)
    rows = []
    for i in range(n):
        sym = rnd.choice(["AAA", "BB-B", "QZX", "NA"])
        day = start + dt.timedelta(days=rnd.randrange(0, 40))
        landed = dt.datetime.combine(day, dt.time(18)) + dt.timedelta(days=rnd.choice([0, 0, 0, 1, 3]), hours=rnd.randrange(0, 3), seconds=i)
        kind = rnd.random()
        if kind < 0.08:
            vals = (None, None, None, None, None, None)
        elif kind < 0.12:
            vals = (float("nan"), float("nan"), float("nan"), float("nan"), None, float("nan"))
        else:
            close = rnd.choice([0.0, round(rnd.uniform(1, 200), 6), float("nan")]) if kind < 0.2 else round(rnd.uniform(1, 200), 6)
            adj = rnd.choice([None, float("nan"), round(close * 0.98, 6) if not math.isnan(close) else 1.0])
            vals = (round(rnd.uniform(1, 200), 6), 201.0, 0.5, close, rnd.choice([None, 1000]), adj)
        batch = int(landed.strftime("%Y%m%d%H"))
        rows.append((batch, landed, sym, day) + vals)
    # exact repeats, as the feed sometimes delivers them
    rows += rows[:30]
    return rows


def _current_by_hand(rows):
    best = {}
    for r in rows:
        batch, landed, sym, day, *vals = r
        if all(_missing(v) for v in vals):
            continue
        key = (sym, day)
        if key not in best or landed > best[key][1]:
            best[key] = r
    return best


def test_current_versions_match_brute_force(spark):
    rows = built_bars()
    df = spark.createDataFrame(rows, LANDED_BARS)
    got = {(r.symbol, r.trade_date): r for r in B.current_versions(df).collect()}
    want = _current_by_hand(rows)
    assert set(got) == set(want)
    for key, r in want.items():
        g = got[key]
        assert g.landed_at == r[1] and g.batch_id == r[0]
        for name, v in zip(FIELDS, r[4:]):
            gv = getattr(g, name)
            assert (gv is None) if _missing(v) else gv == v


def test_company_returns_match_brute_force(spark):
    rows = built_bars(11)
    df = spark.createDataFrame(rows, LANDED_BARS)
    got = {(r.year, r.symbol): r.ytd_return_pct for r in R.company_returns(B.price_table(df)).collect()}
    per = {}
    for (sym, day), r in _current_by_hand(rows).items():
        per.setdefault((day.year, sym), []).append((day, _final(r[9], r[7])))
    want = {k: _pct(max(v)[1], min(v)[1]) for k, v in per.items()}
    assert got == want


def test_sector_means_average_rounded_returns(spark):
    returns = spark.createDataFrame(
        [(2025, "A", 1.005), (2025, "B", 2.0), (2025, "C", None), (2025, "D", None), (2025, "E", 3.0)],
        "year int, symbol string, ytd_return_pct double",
    )
    sectors = spark.createDataFrame(
        [("A", "Tech"), ("B", "Tech"), ("C", "Tech"), ("D", "Energy"), ("E", None)], "symbol string, sector string"
    )
    got = {r.sector: r.ytd_return_pct for r in R.sector_means(returns, sectors).collect()}
    assert got == {"Tech": 1.5, "Energy": None}


def test_returns_as_seen_by_runs_match_a_recomputation_per_run(spark):
    rows = built_bars(5, 300)
    df = spark.createDataFrame(rows, LANDED_BARS)
    run_days = sorted({r[3] for r in rows if r[3] >= dt.date(2025, 1, 1)})
    days_df = spark.createDataFrame([(d,) for d in run_days], "run_day date")
    got = {(r.run_day, r.year, r.symbol): r.ytd_return_pct for r in R.returns_as_seen_by_runs(df, days_df).collect()}
    want = {}
    for d in run_days:
        end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(0))
        seen = [r for r in rows if r[1] < end and dt.date(d.year, 1, 1) <= r[3] <= d]
        per = {}
        for (sym, day), r in _current_by_hand(seen).items():
            per.setdefault(sym, []).append((day, _final(r[9], r[7])))
        for sym, v in per.items():
            want[(d, d.year, sym)] = _pct(max(v)[1], min(v)[1])
    assert got == want


def test_run_day_prices_by_day_equal_each_days_run(spark):
    rows = built_bars(3, 300)
    df = spark.createDataFrame(rows, LANDED_BARS)
    days = [dt.date(2025, 1, 2), dt.date(2025, 1, 10), dt.date(2025, 1, 20)]
    days_df = spark.createDataFrame([(d,) for d in days], "run_day date")
    batch = sorted(B.run_day_prices_by_day(df, days_df).drop("year").collect())
    one_by_one = sorted(r for d in days for r in B.run_day_prices(df, d).collect())
    assert batch == one_by_one


def test_unpivot_panel_and_single_symbol(spark):
    panel = spark.createDataFrame(
        [(dt.date(2025, 1, 2), 1.0, 2.0, 0.5, 1.5, 10, None, None, None, None, None, None, None)],
        "Date date, `A__Open` double, `A__High` double, `A__Low` double, `A__Close` double, `A__Volume` bigint, "
        "`A__Adj Close` double, `B__Open` double, `B__High` double, `B__Low` double, `B__Close` double, `B__Volume` bigint, `B__Adj Close` double",
    )
    got = B.unpivot_panel(panel).collect()
    assert len(got) == 1 and got[0].symbol == "A" and got[0].adj_close is None and got[0].volume == 10
    series = spark.createDataFrame([(dt.date(2025, 1, 2), 1.0, 2.0, 0.5, 1.5, 10)], "Date date, Open double, High double, Low double, Close double, Volume bigint")
    tagged = B.tag_single_symbol(series, "QZX")
    assert tagged.columns == ["trade_date", "symbol", "open", "high", "low", "close", "volume", "adj_close"]
    assert tagged.first().symbol == "QZX" and tagged.where(F.col("adj_close").isNull()).count() == 1


def test_pct_change_reaches_back_across_years(spark):
    rows = [
        ("A", dt.date(2023, 12, 29), 10.0),
        ("A", dt.date(2024, 1, 2), 11.0),
        ("A", dt.date(2024, 1, 3), None),
        ("A", dt.date(2024, 1, 4), 12.1),
        ("A", dt.date(2026, 3, 2), 6.05),
        ("B", dt.date(2024, 1, 2), 0.0),
        ("B", dt.date(2024, 1, 3), 5.0),
    ]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, final_price double")
    got = {(r.symbol, r.trade_date): r.pct_change for r in R.pct_change(df).collect()}
    assert got == {
        ("A", dt.date(2023, 12, 29)): None,
        ("A", dt.date(2024, 1, 2)): 10.0,
        ("A", dt.date(2024, 1, 3)): None,
        ("A", dt.date(2024, 1, 4)): None,
        ("A", dt.date(2026, 3, 2)): -50.0,
        ("B", dt.date(2024, 1, 2)): None,
        ("B", dt.date(2024, 1, 3)): None,
    }
