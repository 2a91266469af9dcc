"""Returns and audit of a daily run against a plain computation over all rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from indexflow.plans import queries as q
from indexflow.plans import steps
from indexflow.sources.tables import SourceTables

RUN_DAY = dt.date(2025, 10, 14)


def present(x):
    return x is not None and math.isfinite(x)


def rounded(x, places):
    return round(x * 10**places) / 10**places + 0.0


@pytest.fixture(scope="module")
def bars(spark, small_dir):
    return SourceTables(spark, small_dir).price_bars().collect()


@pytest.fixture(scope="module")
def run(spark, small_dir, bars):
    """The snapshot, and company and sector returns of the run day by plain loops."""
    snap = {r.symbol: r for r in q.current_snapshot(spark, small_dir, RUN_DAY).collect()}
    day = lambda r: r.trade_date.year == RUN_DAY.year and r.trade_date <= RUN_DAY and r.landed_at.date() <= RUN_DAY
    return snap, *plain_returns(snap, filter(day, bars))


def plain_returns(snap, bars):
    """Company and sector returns of the snapshot from the bars of one year."""
    latest = {}
    for r in bars:
        values = (r.open, r.high, r.low, r.close, r.adj_close)
        empty = r.volume is None and not any(x is not None and not math.isnan(x) for x in values)
        if r.symbol in snap and not empty:
            old = latest.get((r.symbol, r.trade_date))
            if old is None or r.landed_at > old.landed_at:
                latest[r.symbol, r.trade_date] = r
    days = defaultdict(dict)
    for (symbol, day), r in latest.items():
        price = next((x for x in (r.adj_close, r.close) if x is not None and not math.isnan(x)), None)
        days[symbol][day] = None if price is None else rounded(price, 4)
    company = {}
    for symbol, prices in days.items():
        first, last = prices[min(prices)], prices[max(prices)]
        company[symbol] = rounded((last / first - 1) * 100, 2) if first and last is not None else None
    groups = defaultdict(list)
    for symbol, value in company.items():
        if snap[symbol].sector is not None:
            groups[snap[symbol].sector].append(value)
    means = {s: [round(v * 100) for v in values if v is not None] for s, values in groups.items()}
    return company, {s: round(sum(v) / len(v)) / 100 + 0.0 if v else None for s, v in means.items()}


def test_returns_carry_name_and_sector(spark, small_dir, run):
    snap, company, _ = run
    got = sorted(map(tuple, steps.inner_join_sector(spark, small_dir, RUN_DAY).collect()), key=str)
    assert got and got == sorted(((RUN_DAY.year, s, snap[s].name, snap[s].sector, v) for s, v in company.items()), key=str)


def test_stored_returns_take_the_values_of_the_run(spark, small_dir, run):
    src = SourceTables(spark, small_dir)
    for job, stored, new in ((q.upsert_company_ytd, src.ytd_company_store(), run[1]), (q.upsert_sector_ytd, src.ytd_sector_store(), run[2])):
        choices = defaultdict(set)
        for year, name, value in stored.collect():
            choices[year, name].add(value if present(value) else None)
        choices |= {(RUN_DAY.year, name): {value} for name, value in new.items()}
        got = job(spark, small_dir, RUN_DAY).collect()
        assert len(got) == len(choices) and all(value in choices[year, name] for year, name, value in got)


def test_a_backfill_stores_the_sector_returns_of_every_year(spark, small_dir, run, bars):
    choices, years = defaultdict(set), defaultdict(list)
    for year, name, value in SourceTables(spark, small_dir).ytd_sector_store().collect():
        choices[year, name].add(value if present(value) else None)
    for r in bars:
        years[r.trade_date.year].append(r)
    for year, rows in years.items():
        choices |= {(year, name): {value} for name, value in plain_returns(run[0], rows)[1].items()}
    got = q.backfill_history(spark, small_dir, RUN_DAY).collect()
    assert len(years) > 1 and len(got) == len(choices)
    assert all(value in choices[year, name] for year, name, value in got)


def test_audit_counts_and_names_unseen_companies(spark, small_dir, run):
    stored = {r.symbol for r in SourceTables(spark, small_dir).company_store().collect()}
    added = [r.name for s, r in run[0].items() if s not in stored]
    got = q.load_audit(spark, small_dir, RUN_DAY).first()
    assert (got.n_extracted, got.n_added) == (len(run[0]), len(added))
    assert (got.added_names or "") == ", ".join(sorted(n for n in added if n is not None))


def test_written_companies_are_those_of_the_snapshot(spark, small_dir, run):
    got = sorted(map(tuple, steps.csv_overwrite(spark, small_dir, RUN_DAY).collect()), key=str)
    assert got == sorted(((r.symbol or None, r.name or None, r.sector or None) for r in run[0].values()), key=str)


def test_the_run_day_replaces_its_stored_prices(spark, small_dir):
    as_of = dt.date(2025, 10, 9)

    def day(text):
        month, date, year = map(int, text.split("/")) if "/" in text else (*map(int, text.split("-")[1:]), int(text.split("-")[0]))
        return dt.date(year, month, date)

    choices = defaultdict(set)
    for r in SourceTables(spark, small_dir).price_store().collect():
        choices[day(r.trade_date), r.symbol].add(r.final_price)
    listed, landed = {r.symbol for r in q.current_snapshot(spark, small_dir, as_of).collect()}, {}
    for r in SourceTables(spark, small_dir).price_bars().where(f"trade_date = date'{as_of}'").collect():
        price = next((x for x in (r.adj_close, r.close) if x is not None and not math.isnan(x)), None)
        if r.symbol in listed and r.landed_at.date() <= as_of and price is not None:
            landed[r.symbol] = max(landed.get(r.symbol, (r.landed_at, price)), (r.landed_at, price))
    choices |= {(as_of, symbol): {rounded(price, 4)} for symbol, (_, price) in landed.items()}
    got = q.append_daily_prices(spark, small_dir, as_of).collect()
    assert landed and len(got) == len(choices) and all(r.final_price in choices[r.trade_date, r.symbol] for r in got)
