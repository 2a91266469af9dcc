"""Provider price files of every layout, and the update of the older system's CSV files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from indexflow import schemas
from indexflow.plans import file_jobs
from indexflow.session import new_work_dir
from indexflow.sources import legacy_csv
from indexflow.sources.provider_files import ProviderFile, read_all_bars, read_bars

DAY, NEXT = dt.date(2025, 1, 2), dt.date(2025, 1, 3)


def _file(folder, name, *lines):
    path = folder / name
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_every_layout_gives_the_same_long_bars(spark, tmp_path):
    # made-up prices; the symbols of the panel differ only in case
    files = [
        ProviderFile(_file(tmp_path, "long.csv", "Symbol,Date,Close,Open,High,Low,Volume", "NA,2025-01-02,4,1,3,0.5,10", " X.Y,2025-01-02,,,,,7")),
        ProviderFile(_file(tmp_path, "panel.csv", "Date,abc__Close,ABC__Close,ABC__Adj Close", "2025-01-02,1.5,2.5,2.25", "2025-01-03,,3.5,")),
        ProviderFile(_file(tmp_path, "series.csv", "Date,Open,High,Low,Close,Adj Close,Volume", "2025-01-03,1,2,1,2,1.75,9"), "ONE"),
    ]
    got = {(r.symbol, r.trade_date): (r.open, r.close, r.volume, r.adj_close) for r in read_all_bars(spark, files).collect()}
    assert got == {
        ("NA", DAY): (1.0, 4.0, 10, None),
        (" X.Y", DAY): (None, None, 7, None),
        ("abc", DAY): (None, 1.5, None, None),
        ("ABC", DAY): (None, 2.5, None, 2.25),
        ("ABC", NEXT): (None, 3.5, None, None),
        ("ONE", NEXT): (1.0, 2.0, 9, 1.75),
    }
    table = {(r.symbol, r.trade_date): (r.final_price, r.year) for r in file_jobs.provider_files_load(spark, files).collect()}
    assert table[("ABC", DAY)] == (2.25, 2025) and table[("ABC", NEXT)] == (3.5, 2025) and len(table) == 6


def test_unknown_layouts_are_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        read_bars(spark, ProviderFile(_file(tmp_path, "series.csv", "Date,Open,Close", "2025-01-03,1,2")))
    with pytest.raises(ValueError):
        read_bars(spark, ProviderFile(_file(tmp_path, "undated.csv", "Symbol,Open,Close", "A,1,2")))


def test_merged_returns_keep_the_last_stored_row_and_prefer_new_ones(spark, tmp_path):
    header = schemas.LEGACY_YTD_COMPANY_HEADER
    path = _file(tmp_path, "returns.csv", ",".join(header), "2024,NA,5.0", "2024,NA,1.0", "2024,B,2.0", "2024,B,NaN", "2025,A,3.0")
    new = spark.createDataFrame([(2025, "A", None), (2025, "C", float("inf"))], schemas.YTD_COMPANY)
    got = sorted(tuple(r) for r in file_jobs.merged_returns(spark, path, new, header).collect())
    assert got == [(2024, "B", None), (2024, "NA", 1.0), (2025, "A", None), (2025, "C", None)]


def test_update_appends_companies_and_keeps_text(spark, small_dir):
    folder = new_work_dir(spark, "test_legacy_files")
    files = file_jobs.LegacyFiles(f"{folder}/c", f"{folder}/r", f"{folder}/s")
    # made-up companies with every kind of text that CSV files tend to lose
    old = [("NA", ' "quoted", text ', "two\nlines"), ("NA", ' "quoted", text ', "two\nlines"), ("zz ", "a\r\nb", None), ("q", 'x"y', "end\r")]
    legacy_csv.write_csv(spark.createDataFrame(old, schemas.COMPANIES), files.companies, schemas.LEGACY_COMPANY_HEADER)
    legacy_csv.write_csv(spark.createDataFrame([(1999, "old", 1.5)], schemas.YTD_COMPANY), files.company_returns, schemas.LEGACY_YTD_COMPANY_HEADER)
    legacy_csv.write_csv(spark.createDataFrame([(1999, "old", 2.5)], schemas.YTD_SECTOR), files.sector_returns, schemas.LEGACY_YTD_SECTOR_HEADER)

    updated = file_jobs.update_legacy_files(spark, small_dir, files)
    rows = file_jobs.legacy_file_rows(spark, updated).collect()
    companies = [r for r in rows if r.file == "companies"]
    kept = sorted((tuple(r)[2:5] for r in companies if r.index_code is None), key=str)
    assert kept == sorted(old, key=str)
    assert len(companies) > len(old) and len({r.symbol for r in companies}) == len(companies) - 1
    assert {(r.year, r.ytd_return_pct) for r in rows if r.symbol == "old" or r.sector == "old"} == {(1999, 1.5), (1999, 2.5)}
    # A second run reads the file with its new column and adds nothing.
    again = file_jobs.legacy_files_update(spark, small_dir, updated)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))

    with pytest.raises(ValueError):
        file_jobs.update_legacy_files(spark, small_dir, files._replace(companies=files.sector_returns))


def test_a_day_replaces_stored_prices_and_adds_columns(spark):
    # Made-up stored prices: one date in three spellings, a repeated row and a symbol that looks like a missing value.
    stored = [("1/2/2025", "A", 1.5, 1.5), ("01/02/2025", "A", 2.0, 2.0), ("2025-1-2", "B", 3.0, 3.0), ("01/03/2025", "A", None, 4.0)]
    stored += [("1/2/2025", "NA", 5.0, 1e-5), ("1/2/2025", "NA", 5.0, 1e-5), (None, "A", 6.0, None)]
    path = f"{new_work_dir(spark, 'test_day_prices')}/prices"
    legacy_csv.write_csv(spark.createDataFrame(stored, "d string, s string, a double, f double"), path, ["Fecha", "Simbolo", "Adj Close", "Precio_Final"])
    day = [(dt.date(2025, 1, 2), s, 1.0, 2.0, 0.5, float("nan"), 10, 9.0, 9.0) for s in ("A", "C")]
    day = spark.createDataFrame(day, schemas.PRICES)
    once = file_jobs.merge_day_prices(spark, path, day)
    twice = file_jobs.merge_day_prices(spark, once, day)
    header = ["Fecha", "Simbolo", "Adj Close", "Precio_Final", "Open", "High", "Low", "Close", "Volume"]
    want = [(*r, *[None] * 5) for r in stored[2:]] + [("01/02/2025", s, 9.0, 9.0, 1.0, 2.0, 0.5, None, 10) for s in ("A", "C")]
    for folder in (once, twice):
        rows = legacy_csv.read_with_columns(spark, folder, header, file_jobs.PRICE_TYPES, one_line=True)
        assert rows.columns == header and Counter(map(tuple, rows.collect())) == Counter(want)


def test_appending_a_new_column_keeps_all_rows_also_after_a_stop(spark, monkeypatch):
    path = f"{new_work_dir(spark, 'test_new_column')}/companies"
    legacy_csv.append_csv(spark, spark.createDataFrame([("A ", "x\ny"), ("NA", None), ("NA", None)], "Simbolo string, Nombre string"), path)
    more = spark.createDataFrame([("i1", "B"), ("i2", "C")], "index_code string, Simbolo string")
    legacy_csv.append_csv(spark, more.limit(1), path)
    header = ["Simbolo", "Nombre", "index_code"]
    read = lambda: Counter(map(tuple, legacy_csv.read_with_columns(spark, path, header, {}).collect()))
    want = Counter([("A ", "x\ny", None), ("NA", None, None), ("NA", None, None), ("B", None, "i1")])
    assert read() == want

    # Stopped between the two renames of a swap: the next append finishes it first.
    move = legacy_csv._Folder.move
    monkeypatch.setattr(legacy_csv._Folder, "move", lambda self, old, new: 1 / 0 if ".new-" in old else move(self, old, new))
    with pytest.raises(ZeroDivisionError):
        legacy_csv.append_csv(spark, more.select("Simbolo", F.lit("n").alias("note")), path)
    monkeypatch.undo()
    legacy_csv.append_csv(spark, more.select("Simbolo").limit(1), path)
    rows = legacy_csv.read_with_columns(spark, path, [*header, "note"], {}).collect()
    assert len(rows) == 4 + 2 + 1 and {r["note"] for r in rows} == {None, "n"}


def test_imported_prices_keep_every_row(spark):
    path = f"{new_work_dir(spark, 'test_import')}/prices"
    row = ("1/2/2025", "NA", 1.0, 2.0, 0.5, 1.5, 10, None, 1.5)
    legacy_csv.write_csv(spark.createDataFrame([row, row], schemas.LEGACY_PRICE_STORE), path, schemas.LEGACY_PRICE_HEADER)
    assert [tuple(r) for r in file_jobs.legacy_csv_import(spark, path).collect()] == [(dt.date(2025, 1, 2), *row[1:])] * 2
