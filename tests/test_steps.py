"""Single steps of the daily run: frame helpers on built rows, jobs against brute force."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from indexflow.operators import bars as B
from indexflow.operators import frames as Fr
from indexflow.plans import queries as q
from indexflow.plans import steps as st
from indexflow.sources import legacy_csv as L
from indexflow.sources.tables import SourceTables


def _fresh_dir(spark, tmp_path, name):
    return os.path.join(str(tmp_path), name)


def test_ensure_column_adds_nulls_only_when_absent(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "Close double, `Adj Close` double")
    assert Fr.ensure_column(df, "Adj Close").collect() == df.collect()
    added = Fr.ensure_column(df.drop("Adj Close"), "Adj Close")
    assert added.columns == ["Close", "Adj Close"]
    assert added.schema["Adj Close"].dataType.simpleString() == "double"
    assert added.first()["Adj Close"] is None


def test_prepend_constant_puts_the_column_first(spark):
    df = spark.createDataFrame([("AAA", 1.5), ("BBB", None)], "symbol string, r double")
    out = Fr.prepend_constant(df, "year", 2025)
    assert out.columns == ["year", "symbol", "r"]
    assert {tuple(r) for r in out.collect()} == {(2025, "AAA", 1.5), (2025, "BBB", None)}


def test_project_raises_on_an_absent_column(spark):
    df = spark.createDataFrame([("A", "Alpha")], "Symbol string, Company string")
    with pytest.raises(ValueError):
        Fr.project(df, ["Symbol", "Security"])
    assert Fr.project(df, ["Company", "Symbol"]).columns == ["Company", "Symbol"]


def test_rename_by_position_needs_one_name_per_column(spark):
    df = spark.createDataFrame([("A", "Alpha")], "Symbol string, Security string")
    assert Fr.rename_by_position(df, ["symbol", "name"]).columns == ["symbol", "name"]
    with pytest.raises(ValueError):
        Fr.rename_by_position(df, ["symbol"])


def test_drop_null_keys_keeps_empty_strings(spark):
    df = spark.createDataFrame([("", "x"), (None, "y"), ("NA", None)], "symbol string, name string")
    assert {tuple(r) for r in Fr.drop_null_keys(df, ["symbol"]).collect()} == {("", "x"), ("NA", None)}


def test_keep_last_is_independent_of_row_order(spark):
    rows = [("A", 0, 1.0), ("A", 1, 2.0), ("A", 0, 3.0), ("B", 0, None), ("B", 0, 5.0), ("C", 1, None)]
    schema = "k string, seq int, v double"
    a = Fr.keep_last(spark.createDataFrame(rows, schema), ["k"], F.col("seq"))
    b = Fr.keep_last(spark.createDataFrame(list(reversed(rows)), schema).repartition(3), ["k"], F.col("seq"))
    got = {tuple(r) for r in a.collect()}
    assert got == {tuple(r) for r in b.collect()}
    assert got == {("A", 1, 2.0), ("B", 0, 5.0), ("C", 1, None)}


def test_csv_append_creates_aligns_and_keeps_repeats(spark, tmp_path):
    path = _fresh_dir(spark, tmp_path, "companies_csv")
    first = spark.createDataFrame([("AAA", "Alpha, Inc.", "Energy"), ("AAA", "Alpha, Inc.", "Energy")], "Simbolo string, Nombre string, Sector string")
    L.append_csv(spark, first, path)
    later = spark.createDataFrame([("Utilities", "BBB")], "Sector string, Simbolo string")
    L.append_csv(spark, later, path)
    got = sorted((tuple(r) for r in L.read_csv(spark, path).collect()), key=str)
    assert got == sorted([("AAA", "Alpha, Inc.", "Energy"), ("AAA", "Alpha, Inc.", "Energy"), ("BBB", None, "Utilities")], key=str)
    L.append_csv(spark, spark.createDataFrame([("C", 1)], "Simbolo string, Extra int"), path)
    wide = L.read_csv(spark, path)
    assert wide.columns == ["Simbolo", "Nombre", "Sector", "Extra"]
    assert sorted((tuple(r) for r in wide.collect()), key=str) == sorted([(*r, None) for r in got] + [("C", None, None, 1)], key=str)


def test_read_csv_infers_types(spark, tmp_path):
    path = _fresh_dir(spark, tmp_path, "typed_csv")
    df = spark.createDataFrame([("01/02/2025", "AAA", 1.25, 10)], "Fecha string, Simbolo string, Close double, Volume bigint")
    L.write_csv(df, path, df.columns)
    got = L.read_csv(spark, path)
    types = {f.name: f.dataType.simpleString() for f in got.schema.fields}
    assert types["Close"] == "double" and types["Volume"] in ("int", "bigint") and types["Fecha"] == "string"


def test_dedup_keep_last_prefers_the_run(spark, odd_dir):
    got = st.dedup_keep_last(spark, odd_dir).toPandas()
    run = q.ytd_return_by_company(spark, odd_dir).toPandas()
    stored = SourceTables(spark, odd_dir).ytd_company_store().toPandas()
    keys = set(zip(stored.year, stored.symbol)) | set(zip(run.year, run.symbol))
    assert len(got) == len(keys) == len(got.drop_duplicates(["year", "symbol"]))
    by_key = {(r.year, r.symbol): r.ytd_return_pct for r in got.itertuples()}
    for r in run.itertuples():
        v, w = by_key[(r.year, r.symbol)], r.ytd_return_pct
        assert (pd.isna(v) and pd.isna(w)) or v == w
    run_keys = set(zip(run.year, run.symbol))
    for (y, s), g in stored.groupby(["year", "symbol"]):
        if (y, s) in run_keys:
            continue
        v = by_key[(y, s)]
        finite = [x for x in g.ytd_return_pct if x is not None and math.isfinite(x)]
        assert (pd.isna(v) and len(finite) < len(g)) or v in finite


def test_percent_return_matches_first_and_last_prices(spark, odd_dir):
    got = st.percent_return(spark, odd_dir).toPandas()
    snap = set(q.current_snapshot(spark, odd_dir).toPandas().symbol)
    prices = B.price_table(SourceTables(spark, odd_dir).price_bars()).toPandas()
    prices = prices[prices.symbol.isin(snap)]
    want = {}
    for (y, s), g in prices.groupby(["year", "symbol"]):
        g = g.sort_values("trade_date")
        want[(y, s)] = (g.final_price.iloc[0], g.final_price.iloc[-1])
    assert len(got) == len(want)
    for r in got.itertuples():
        first, last = want[(r.year, r.symbol)]
        assert (pd.isna(first) and pd.isna(r.first_price)) or first == r.first_price
        assert (pd.isna(last) and pd.isna(r.last_price)) or last == r.last_price
        if pd.isna(first) or pd.isna(last) or first == 0:
            assert pd.isna(r.ytd_return_pct)
        else:
            assert abs(r.ytd_return_pct - (last / first - 1) * 100) <= 0.005 + 1e-9


def test_prepend_constant_job_equals_company_returns(spark, small_dir):
    got = {tuple(r) for r in st.prepend_constant(spark, small_dir).collect()}
    want = {tuple(r) for r in q.ytd_return_by_company(spark, small_dir).select("year", "symbol", "ytd_return_pct").collect()}
    assert got == want


def test_anti_join_keeps_listed_repeats(spark, odd_dir):
    got = st.anti_join_new_symbols(spark, odd_dir).toPandas()
    stored = set(SourceTables(spark, odd_dir).company_store().toPandas().symbol)
    assert not (set(got.symbol) & stored)
    new = q.sync_companies(spark, odd_dir).toPandas()
    assert set(got.symbol) == set(new.symbol)
    assert len(got) >= len(new)


def test_non_empty_gate_agrees_with_the_deltas(spark, odd_dir):
    gate = {r.delta: r.has_rows for r in st.non_empty_gate(spark, odd_dir).collect()}
    assert gate["new_companies"] == (q.sync_companies(spark, odd_dir).count() > 0)
    snap = q.current_snapshot(spark, odd_dir).select("symbol")
    day = B.run_day_prices(SourceTables(spark, odd_dir).price_bars(), q.RUN_DAY).join(snap, "symbol", "left_semi")
    assert gate["run_day_prices"] == (day.count() > 0)


def test_upsert_by_key_replaces_only_run_year_keys(spark, small_dir):
    got = st.upsert_by_key(spark, small_dir).toPandas()
    assert len(got) == len(got.drop_duplicates(["trade_date", "symbol"]))
    year = got[pd.to_datetime(got.trade_date).dt.year == q.RUN_DAY.year]
    snap = set(q.current_snapshot(spark, small_dir).toPandas().symbol)
    fresh = B.price_table(SourceTables(spark, small_dir).price_bars(), q.RUN_DAY, "2025-01-01", q.RUN_DAY).toPandas()
    fresh = fresh[fresh.symbol.isin(snap)]
    merged = year.merge(fresh, on=["trade_date", "symbol"], suffixes=("", "_new"))
    assert len(merged) == len(fresh)
    same = merged.final_price.eq(merged.final_price_new) | (merged.final_price.isna() & merged.final_price_new.isna())
    assert same.all()


def test_semi_join_universe_keeps_only_listed_symbols(spark, odd_dir):
    got = st.semi_join_universe(spark, odd_dir).toPandas()
    snap = set(q.current_snapshot(spark, odd_dir).toPandas().symbol)
    current = B.current_versions(SourceTables(spark, odd_dir).price_bars()).toPandas()
    assert set(got.symbol) <= snap
    assert len(got) == current.symbol.isin(snap).sum()


def test_constituent_row_steps_agree(spark, odd_dir):
    projected = st.project_columns(spark, odd_dir).toPandas()
    renamed = st.rename_columns(spark, odd_dir).toPandas()
    kept = st.drop_null_keys(spark, odd_dir).toPandas()
    assert list(projected.columns) == ["page_id", "row_idx", "Symbol", "Security", "GICSSector"]
    assert len(renamed) == len(projected)
    assert len(kept) == projected.Symbol.notna().sum()
    normalized = st.normalize_symbol(spark, odd_dir).toPandas()
    assert (normalized.symbol == normalized.raw_symbol.str.replace(".", "-", regex=False)).all()
