"""Streaming refresh and calendar replay against batch results and per-day runs."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from indexflow.operators import bars as B
from indexflow.plans import daily as D
from indexflow.plans import queries as q
from indexflow.schemas import LANDED_BARS
from indexflow.session import new_work_dir
from indexflow.sources import store as S


def _land(spark, bars, n_files: int = 3, newest_first: bool = False) -> str:
    """Write bars as ``n_files`` files in landing order, or against it (one write per slice)."""
    folder = f"{new_work_dir(spark, 'test_landing')}/bars"
    ranked = bars.withColumn("_slice", F.ntile(n_files).over(Window.orderBy("landed_at")))
    for i in sorted(range(1, n_files + 1), reverse=newest_first):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture
def bar_reads(monkeypatch):
    """Reads of the whole stored bar table."""
    seen = []

    def read(self, spec, *args, run=S.TableStore.read):
        if spec is S.CURRENT_BARS:
            seen.append(args)
        return run(self, spec, *args)

    monkeypatch.setattr(S.TableStore, "read", read)
    return seen


def test_calendar_replay_equals_a_run_per_day(spark, small_dir):
    start, end = dt.date(2025, 9, 22), dt.date(2025, 10, 14)
    a, listing, bars = q._daily_inputs(spark, small_dir, "test_calendar_a")
    D.replay_calendar(a, listing, B.dated_between(bars, dt.date(2025, 1, 1), end), start, end)
    b, _, _ = q._daily_inputs(spark, small_dir, "test_calendar_b")
    for day in D.run_days(bars, start, end):
        D.daily_run(b, listing, bars, day)
    for spec in (S.COMPANIES, S.PRICES, S.YTD_COMPANY, S.YTD_SECTOR):
        x, y = a.read(spec), b.read(spec)
        assert x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty(), spec.name


def test_daily_run_is_idempotent_and_survives_a_stop(spark, small_dir):
    as_of = dt.date(2025, 10, 14)
    clean, listing, bars = q._daily_inputs(spark, small_dir, "test_daily_clean")
    D.daily_run(clean, listing, bars, as_of)
    stopped, _, _ = q._daily_inputs(spark, small_dir, "test_daily_stopped")
    try:
        D.daily_run(stopped, listing, bars, as_of, stop_after=2)
    except D.RunStopped:
        pass
    D.daily_run(stopped, listing, bars, as_of)
    D.daily_run(stopped, listing, bars, as_of)
    for spec in (S.COMPANIES, S.PRICES, S.YTD_COMPANY, S.YTD_SECTOR):
        x, y = clean.read(spec), stopped.read(spec)
        assert x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty(), spec.name
