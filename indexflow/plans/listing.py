"""Parsed constituent pages, shared by every job that needs a snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexflow.functions.scalars import end_of_day
from indexflow.operators import constituents as C
from indexflow.sources.html_tables import extract_tables

# Pages of each list that a snapshot parses first; nearly always one of them is valid.
NEWEST_PAGES = 6


class Listing:
    """Constituent pages parsed once and kept for reuse.

    ``status`` holds one row per page with the parsed table and its
    extraction status; it is persisted because snapshots, syncs and reports
    all start from it, and parsing is the only Python step.
    """

    def __init__(self, pages: DataFrame, table_id: str = "constituents", required=C.REQUIRED_HEADERS):
        tables = extract_tables(pages, table_id)
        self.status = C.page_status(tables, required).persist(StorageLevel.MEMORY_AND_DISK)

    def records(self) -> DataFrame:
        return C.records(self.status, "index_code", "fetched_at")

    def clean_rows(self) -> DataFrame:
        return C.clean(self.records(), "index_code", "fetched_at")

    def latest_pages(self, as_of: dt.date | str | None) -> DataFrame:
        return C.latest_valid_pages(self.status, as_of)

    def snapshot(self, as_of: dt.date | str | None, strict: bool = True) -> DataFrame:
        """The constituent universe on ``as_of``; raises when no list has a valid page."""
        latest = self.latest_pages(as_of).persist()
        if strict and latest.isEmpty():
            raise ValueError(f"no constituent list passes strict extraction by {as_of}")
        return C.snapshot(self.clean_rows(), latest).persist(StorageLevel.MEMORY_AND_DISK)

    def status_report(self) -> DataFrame:
        return self.status.select("page_id", "index_code", "fetched_at", "status", "n_rows")


def snapshot_of(pages: DataFrame, as_of: dt.date, strict: bool = True) -> DataFrame:
    """The constituent universe on ``as_of``.

    Only the latest valid page of each list counts, and parsing takes far longer than
    reading.  So the newest pages of every list are parsed first, and all others only of
    lists that have no valid page among them.  Without any valid page it raises, or is
    empty if not ``strict``.
    """
    fetched = pages.where((F.col("http_status") == 200) & (F.col("fetched_at") < end_of_day(as_of)))
    place = F.row_number().over(Window.partitionBy("index_code").orderBy(F.desc("fetched_at")))
    newest = fetched.select("index_code", "fetched_at").withColumn("place", place).where(F.col("place") <= NEWEST_PAGES)
    since = newest.groupBy(F.col("index_code").alias("list")).agg(F.min("fetched_at").alias("since")).persist()
    same_list = F.col("index_code").eqNullSafe(F.col("list"))
    listing = Listing(fetched.join(F.broadcast(since), same_list & (F.col("fetched_at") >= F.col("since")), "left_semi"))
    lacking = since.join(listing.latest_pages(as_of), same_list, "left_anti").persist()
    if not lacking.isEmpty():
        all_of = lacking.select("list", F.lit(None).cast("timestamp_ntz").alias("since"))
        since = since.join(lacking.select(F.col("list").alias("other")), F.col("list").eqNullSafe(F.col("other")), "left_anti").union(all_of)
        counts = F.col("since").isNull() | (F.col("fetched_at") >= F.col("since"))
        listing = Listing(fetched.join(F.broadcast(since), same_list & counts, "left_semi"))
    return listing.snapshot(as_of, strict)
