"""Snapshots parse few pages, and more where the newest ones are not valid."""

from __future__ import annotations

import datetime as dt

import pytest

from indexflow import schemas
from indexflow.plans import listing

PAGE = """<table id="constituents"><tr><th>Symbol</th><th>Security</th><th>GICSSector</th></tr>
<tr><td>{symbol}</td><td>Name {n}</td><td>Energy</td></tr></table>"""


@pytest.mark.parametrize("broken, parsed", [(0, 12), (9, 26)])
def test_snapshot_parses_the_newest_pages_first(spark, monkeypatch, broken, parsed):
    """Lists made up for the test; the newest pages of one of them may have no table."""
    seen = []

    def extract(pages, *args, run=listing.extract_tables):
        seen.append(pages.count())
        return run(pages, *args)

    monkeypatch.setattr(listing, "extract_tables", extract)
    start = dt.datetime(2025, 1, 1)
    rows = [
        (2 * n + k, code, "https://list.example/", start + dt.timedelta(days=n), 200, "<p>" if code == "b" and n >= 20 - broken else PAGE.format(symbol=code.upper(), n=n))
        for n in range(20)
        for k, code in enumerate("ab")
    ]
    snap = listing.snapshot_of(spark.createDataFrame(rows, schemas.LISTING_PAGES), dt.date(2025, 6, 1)).collect()
    assert sorted((r.symbol, r.name) for r in snap) == [("A", "Name 19"), ("B", f"Name {19 - broken}")]
    assert seen[-1] == parsed
