"""Keyed upserts, missing tables and the legacy CSV round trip."""

from __future__ import annotations

import datetime as dt

import pytest

from indexflow import schemas
from indexflow.session import new_work_dir
from indexflow.sources import legacy_csv
from indexflow.sources import store as S
from indexflow.sources.tables import scan_or_empty


def _ytd(spark, rows):
    return spark.createDataFrame(rows, schemas.YTD_COMPANY)


def test_upsert_replaces_keys_keeps_others_and_is_idempotent(spark):
    store = S.TableStore(spark, new_work_dir(spark, "test_upsert"))
    store.overwrite(S.YTD_COMPANY, _ytd(spark, [(2024, "A", 1.0), (2025, "A", 2.0), (2025, "B", 3.0)]))
    new = _ytd(spark, [(2025, "A", None), (2025, "C", 4.0)])
    store.upsert(S.YTD_COMPANY, new)
    first = sorted(store.read(S.YTD_COMPANY).collect())
    store.upsert(S.YTD_COMPANY, new)
    assert sorted(store.read(S.YTD_COMPANY).collect()) == first
    got = {(r.year, r.symbol): r.ytd_return_pct for r in first}
    assert got == {(2024, "A"): 1.0, (2025, "A"): None, (2025, "B"): 3.0, (2025, "C"): 4.0}


def test_upsert_writes_only_its_own_rows_until_parts_are_merged(spark, monkeypatch):
    monkeypatch.setattr(S, "MOST_PARTS", 3)
    store = S.TableStore(spark, new_work_dir(spark, "test_partitions"))
    store.overwrite(S.YTD_COMPANY, _ytd(spark, [(2024, "A", 1.0), (2025, "A", 2.0), (None, "A", 0.0)]))
    old = {p.value: p for p in store.parts(S.YTD_COMPANY)}
    for k in range(1, 4):
        store.upsert(S.YTD_COMPANY, _ytd(spark, [(2025, f"B{k}", 5.0), (2025, "A", float(k))]))
        parts = store.parts(S.YTD_COMPANY)
        assert {p for p in parts if p.value != "2025"} == {old[None], old["2024"]}
        assert len(parts) == (3 + k if k < 3 else 3)
        added = spark.read.parquet(f"{store.path(S.YTD_COMPANY)}/{parts[-1].folder}").count()
        assert added == (2 if k < 3 else 4)
    want = {(None, "A", 0.0), (2024, "A", 1.0), (2025, "A", 3.0), (2025, "B1", 5.0), (2025, "B2", 5.0), (2025, "B3", 5.0)}
    assert {tuple(r) for r in store.read(S.YTD_COMPANY).collect()} == want
    assert {tuple(r) for r in store.read(S.YTD_COMPANY, [2024, None]).collect()} == {x for x in want if x[0] != 2025}
    assert len(store.unused_folders(S.YTD_COMPANY)) == 3


@pytest.mark.parametrize("spec", [S.YTD_COMPANY, S.COMPANIES])
@pytest.mark.parametrize("step", ["_put", "_name_current", "rename"])
@pytest.mark.parametrize("write", ["overwrite", "append", "compact"])
def test_a_stop_at_any_step_leaves_the_old_table(spark, monkeypatch, spec, step, write):
    rows = lambda k: _ytd(spark, [(2025, f"A{k}", 1.0)]) if spec is S.YTD_COMPANY else spark.createDataFrame([(f"A{k}", "n", "s")], schemas.COMPANIES)
    store = S.TableStore(spark, new_work_dir(spark, "test_stop"))
    store.overwrite(spec, rows(0))
    store.append(spec, rows(1))
    reader = store.read(spec)
    before = sorted(reader.collect())

    class Stopped(Exception):
        pass

    def stop_after(whole):
        def run(*args):
            if step != "_name_current":
                whole(*args)
            raise Stopped

        return run

    with monkeypatch.context() as m:
        if step == "rename":
            files = store._files
            m.setattr(store, "_files", type("Files", (), {"__getattr__": lambda _, name: (lambda *a: 1 / 0) if name == "rename" else getattr(files, name)})())
        else:
            m.setattr(store, step, stop_after(getattr(store, step)))
        with pytest.raises((Stopped, ZeroDivisionError)):
            store.compact(spec) if write == "compact" else getattr(store, write)(spec, rows(2))
    assert sorted(store.read(spec).collect()) == before
    store.append(spec, rows(3))
    assert store.read(spec).count() == 3 and sorted(reader.collect()) == before


def test_two_writers_at_once_are_told(spark):
    store = S.TableStore(spark, new_work_dir(spark, "test_conflict"))
    store.overwrite(S.COMPANIES, spark.createDataFrame([("A", "n", "s")], schemas.COMPANIES))
    with pytest.raises(S.WriteConflict):
        store._name_current(S.COMPANIES, [], 1)


def test_upsert_with_latest_landing_preference(spark):
    store = S.TableStore(spark, new_work_dir(spark, "test_bars"))
    t1, t2 = dt.datetime(2025, 1, 2, 18), dt.datetime(2025, 1, 3, 18)
    row = lambda t, close: ("A", dt.date(2025, 1, 2), t, 1, 1.0, 1.0, 1.0, close, 10, close, 202501)
    store.upsert(S.CURRENT_BARS, spark.createDataFrame([row(t2, 2.0)], schemas.CURRENT_BARS))
    store.upsert(S.CURRENT_BARS, spark.createDataFrame([row(t1, 1.0)], schemas.CURRENT_BARS))
    assert store.read(S.CURRENT_BARS).first().close == 2.0


def test_scan_or_empty_reads_a_missing_table_as_empty(spark):
    missing = f"{new_work_dir(spark, 'test_missing')}/companies"
    df = scan_or_empty(spark, missing, schemas.COMPANIES)
    assert df.columns == ["symbol", "name", "sector"] and df.count() == 0


def test_legacy_csv_round_trip_and_header_check(spark):
    folder = f"{new_work_dir(spark, 'test_csv')}/prices"
    # made-up rows; the text NA is a real symbol and must stay text
    rows = [
        ("01/02/2025", "NA", 1.0, 2.0, 0.5, 1.5, 10, None, 1.5),
        ("1/3/2025", 'A"B', 1.0e-5, 2.0, 0.5, 1.5, None, 1.4, 1.4),
        ("2025-01-06", "", 1.0, 2.0, 0.5, 1.123456789, 10, 1.2, 1.2),
    ]
    df = spark.createDataFrame(rows, schemas.LEGACY_PRICE_STORE)
    legacy_csv.write_csv(df, folder, schemas.LEGACY_PRICE_HEADER)
    back = legacy_csv.import_legacy_prices(spark, folder).orderBy("trade_date").collect()
    # an empty field reads as NULL, whatever text was written
    assert [r.symbol for r in back] == ["NA", 'A"B', None]
    assert [r.trade_date for r in back] == [dt.date(2025, 1, 2), dt.date(2025, 1, 3), dt.date(2025, 1, 6)]
    assert back[0].adj_close is None and back[1].volume is None and back[1].open == 1.0e-5 and back[2].close == 1.123456789

    bad = f"{new_work_dir(spark, 'test_csv_bad')}/prices"
    legacy_csv.write_csv(df, bad, [h.lower() for h in schemas.LEGACY_PRICE_HEADER])
    with pytest.raises(ValueError):
        legacy_csv.import_legacy_prices(spark, bad)


def test_csv_text_survives_and_every_header_is_checked(spark):
    folder = f"{new_work_dir(spark, 'test_csv_text')}/companies"
    rows = [("A ", ' "quoted", text ', "two\nlines"), ("NA", None, " x")]
    df = spark.createDataFrame(rows, "Simbolo string, Nombre string, Sector string")
    legacy_csv.write_csv(df, folder, df.columns)
    assert {tuple(r) for r in legacy_csv.read_csv(spark, folder, df.schema).collect()} == set(rows)
    legacy_csv.check_headers(spark, folder, df.columns)
    legacy_csv.write_csv(df, folder, ["SIMBOLO", "Nombre", "Sector"], mode="append")
    with pytest.raises(ValueError):
        legacy_csv.check_headers(spark, folder, df.columns)


def test_steps_put_down_at_once_become_versions_one_by_one(spark):
    store = S.TableStore(spark, new_work_dir(spark, "test_steps"))
    store.overwrite(S.YTD_COMPANY, spark.createDataFrame([(2024, "A", 1.0), (2025, "A", 1.0)], S.YTD_COMPANY.schema))
    rows = [("b", 2025, "A", 3.0), ("a", 2025, "A", 2.0), ("a", 2025, "B", 5.0), ("b", 2024, "C", None)]
    new = spark.createDataFrame(rows, "day string, year int, symbol string, ytd_return_pct double")
    steps = store.put_steps(S.YTD_COMPANY, new, "day", ["a", "none", "b"])
    assert sorted(steps) == ["a", "b"] and store.read(S.YTD_COMPANY).count() == 2
    store.add_step(S.YTD_COMPANY, steps["a"])
    assert {tuple(r) for r in store.read(S.YTD_COMPANY).collect()} == {(2024, "A", 1.0), (2025, "A", 2.0), (2025, "B", 5.0)}
    store.add_step(S.YTD_COMPANY, steps["b"])
    assert {tuple(r) for r in store.read(S.YTD_COMPANY).collect()} == {(2024, "A", 1.0), (2024, "C", None), (2025, "A", 3.0), (2025, "B", 5.0)}
