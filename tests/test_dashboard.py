"""Refresh of the stored dashboard rows, and files ordered by symbol."""

from __future__ import annotations

import datetime as dt

from indexflow import schemas
from indexflow.operators import returns as R
from indexflow.plans import dashboard, queries
from indexflow.session import new_work_dir
from indexflow.sources import store as S


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_refresh_replaces_only_changed_years_and_equals_a_full_build(spark):
    store = S.TableStore(spark, new_work_dir(spark, "test_view"))
    company = lambda *r: spark.createDataFrame(list(r), schemas.YTD_COMPANY)
    sector = lambda *r: spark.createDataFrame(list(r), schemas.YTD_SECTOR)
    names = lambda *r: spark.createDataFrame(list(r), schemas.COMPANIES)
    steps = [
        (S.COMPANIES, names(("A", "Aa", "s"), ("B", "Bb", "t")), {"2023", "2024", "2025", None}),
        (S.YTD_COMPANY, company((2025, "A", 9.0), (2025, "D", None)), {"2025"}),
        (S.YTD_SECTOR, sector((2024, "t", 7.0)), {"2024"}),
        (S.COMPANIES, names(("C", "Cc", "s"), ("E", "Ee", "s")), {"2023", None}),
        (S.YTD_SECTOR, sector((2022, "t", 7.0)), {"2022"}),
    ]
    store.overwrite(S.YTD_COMPANY, company((2023, "C", 1.0), (2024, "B", 2.0), (2025, "A", 3.0), (None, "C", 4.0)))
    store.overwrite(S.YTD_SECTOR, sector((2023, "s", 5.0), (2025, "s", 6.0)))
    for spec, new, years in steps:
        before = {p for p in store.parts(S.PERFORMANCE) if p.value not in years}
        (store.upsert if spec.keys else store.append)(spec, new)
        assert dashboard.refresh_performance(store) == years
        assert before <= set(store.parts(S.PERFORMANCE))
        whole = R.performance_rows(*(store.read(x) for x in dashboard.SOURCES))
        assert rows(store.read(S.PERFORMANCE)) == rows(whole)
    assert dashboard.refresh_performance(store) == set()
    store.overwrite(S.COMPANIES, names(("A", "New", "t")))
    dashboard.refresh_performance(store)
    assert rows(store.read(S.PERFORMANCE)) == rows(R.performance_rows(*(store.read(x) for x in dashboard.SOURCES)))


def test_a_few_symbols_read_a_few_files(spark):
    store = S.TableStore(spark, new_work_dir(spark, "test_cluster"))
    day = lambda k: dt.date(2024 + k % 2, 1, 1 + k // 2)
    bars = [(day(k), f"S{n:03d}", 1.0, 1.0, 1.0, float(n), k, None, float(n), day(k).year) for n in range(400) for k in range(8)]
    bars += [(day(0), None, 1.0, 1.0, 1.0, 1.0, 1, None, 1.0, 2024)]
    store.overwrite(S.PRICES, spark.createDataFrame(bars, schemas.PRICES_BY_YEAR))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # small files, as if the table were large
    try:
        store.compact(S.PRICES)
    finally:
        spark.conf.unset(setting)
    files = [f for p in store.parts(S.PRICES) for f in p.files]
    few = store.read(S.PRICES, among=["S007", "S008", "none"])
    assert len(few.inputFiles()) <= 4 < len(files)
    want = lambda symbols: sorted(repr(b) for b in bars if b[1] in symbols)
    assert sorted(repr(tuple(r)) for r in few.collect()) == want({"S007", "S008"})
    # A later change is in files of its own until the next merge.
    changed = (day(0), "S007", 2.0, 2.0, 2.0, 2.0, 2, None, 2.0, 2024)
    store.upsert(S.PRICES, spark.createDataFrame([changed], schemas.PRICES_BY_YEAR))
    got = {(r.trade_date, r.symbol): tuple(r) for r in store.read(S.PRICES, among=["S007"]).collect()}
    assert len(got) == 8 and got[day(0), "S007"] == changed
    assert store.read(S.PRICES).count() == len(bars) and store.read(S.PRICES, among=[]).count() == 0


def test_dashboard_jobs_over_source_tables(spark, small_dir):
    view = dashboard.performance_refresh(spark, small_dir)
    assert view.columns == [f.name for f in schemas.PERFORMANCE] and view.where("year = 2025 and sector_return_pct is not null").count() > 0
    prices = dashboard.new_company_prices(spark, small_dir)
    new = {r.symbol for r in queries.current_snapshot(spark, small_dir).select("symbol").collect()}
    new -= {r.symbol for r in spark.read.parquet(f"{small_dir}/company_store.parquet").select("symbol").collect()}
    want = queries.normalize_prices(spark, small_dir).select(prices.columns)
    assert rows(prices) == rows(want.where(want.symbol.isin(list(new))))
