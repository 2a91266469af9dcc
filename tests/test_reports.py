"""Dashboard reports checked against brute-force pandas over the same inputs."""

from __future__ import annotations

import math

import pytest

from indexflow.plans import queries as q
from indexflow.sources.tables import SourceTables


def test_top_bottom_performers(spark, small_dir):
    hist = q.ytd_return_history(spark, small_dir).toPandas().dropna(subset=["ytd_return_pct"])
    want = set()
    for year, g in hist.groupby("year"):
        best = g.sort_values(["ytd_return_pct", "symbol"], ascending=[False, True]).head(5)
        worst = g.sort_values(["ytd_return_pct", "symbol"], ascending=[True, True]).head(5)
        want |= {(year, "best", i + 1, s) for i, s in enumerate(best.symbol)}
        want |= {(year, "worst", i + 1, s) for i, s in enumerate(worst.symbol)}
    got = {(r.year, r.side, r.rank, r.symbol) for r in q.top_bottom_performers(spark, small_dir).collect()}
    assert got == want


def test_performance_view_keeps_every_stored_return(spark, odd_dir):
    src = SourceTables(spark, odd_dir)
    stored = src.ytd_company_store().toPandas()
    view = q.performance_view(spark, odd_dir).toPandas()
    assert len(view) == len(stored)
    companies = src.company_store().toPandas()
    for r in view.itertuples():
        options = companies[companies.symbol == r.symbol]
        if options.empty:
            assert r.name is None and r.sector is None
        else:
            assert ((options.name.fillna("\0") == (r.name or "\0")) & (options.sector.fillna("\0") == (r.sector or "\0"))).any()
        v = r.ytd_return_pct
        assert v is None or (isinstance(v, float) and (math.isnan(v) or math.isfinite(v)))


def test_approx_percentiles_bracket_the_exact_ones(spark, small_dir):
    hist = q.ytd_return_history(spark, small_dir).toPandas().dropna(subset=["ytd_return_pct"])
    got = {r.year: r for r in q.approx_return_percentiles(spark, small_dir).collect()}
    for year, g in hist.groupby("year"):
        vals = sorted(g.ytd_return_pct)
        r = got[year]
        assert r.n_values == len(vals)
        n = len(vals)
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


def test_missing_bars_match_a_pairing_of_symbols_and_days(spark, small_dir):
    import datetime as dt

    from indexflow.operators import bars as B

    cur = B.current_versions(SourceTables(spark, small_dir).price_bars()).select("symbol", "trade_date").toPandas()
    snap = q.current_snapshot(spark, small_dir).toPandas()
    lo, hi = dt.date(2025, 1, 1), dt.date(2025, 10, 14)
    days = sorted(d for d in cur.trade_date.unique() if lo <= d <= hi)
    want = set()
    for sym in snap.symbol:
        mine = set(cur[cur.symbol == sym].trade_date)
        if not mine:
            continue
        first, last = min(mine), max(mine)
        want |= {(sym, d) for d in days if first <= d <= last and d not in mine}
    got = {(r.symbol, r.trade_date) for r in q.missing_bar_report(spark, small_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stale_companies_and_sync(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    snap = q.current_snapshot(spark, path).toPandas()
    stored = SourceTables(spark, path).company_store().toPandas()
    added = q.sync_companies(spark, path).toPandas()
    assert set(added.symbol) == set(snap.symbol) - set(stored.symbol)
    stale = q.stale_company_report(spark, path).toPandas()
    merged = stored.merge(snap, on="symbol", suffixes=("_s", ""))
    differs = merged[(merged.name_s.fillna("\0") != merged.name.fillna("\0")) | (merged.sector_s.fillna("\0") != merged.sector.fillna("\0"))]
    assert len(stale) == len(differs)
