"""Jobs that start from files of other systems: provider price files and the older system's CSV files."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexflow import schemas
from indexflow.functions.scalars import finite_or_null, format_legacy_date, parse_legacy_date
from indexflow.operators import bars as B
from indexflow.operators import returns as R
from indexflow.plans.daily import snapshot_bars, ytd_company_returns
from indexflow.plans.listing import snapshot_of
from indexflow.plans.queries import PRICE_OUT, RUN_DAY
from indexflow.session import new_work_dir
from indexflow.sources import legacy_csv
from indexflow.sources import store as S
from indexflow.sources.provider_files import ProviderFile, read_all_bars
from indexflow.sources.tables import SourceTables


def provider_files_load(spark: SparkSession, files: list[ProviderFile]) -> DataFrame:
    """Load provider files of any layout into a new price table and return it."""
    store = S.TableStore(spark, new_work_dir(spark, "provider_files_load"))
    store.upsert(S.PRICES, B.normalize(read_all_bars(spark, files)))
    return store.read(S.PRICES).select(*PRICE_OUT)


# The older system's price rows as they are: a date and symbol may repeat.
LEGACY_PRICES = S.TableSpec("legacy_prices", schemas.PRICES, (), None)


def legacy_csv_import(spark: SparkSession, path: str) -> DataFrame:
    """Write the older system's CSV price files as a typed table and return it, one row per data row."""
    store = S.TableStore(spark, new_work_dir(spark, "legacy_csv_import"))
    store.overwrite(LEGACY_PRICES, legacy_csv.import_legacy_prices(spark, path))
    return store.read(LEGACY_PRICES)


PRICE_TYPES = dict(zip(schemas.LEGACY_PRICE_HEADER, legacy_csv.LEGACY_PRICE_TYPES))
PRICE_NAMES = dict(zip(schemas.LEGACY_PRICE_HEADER, ["fecha", *schemas.PRICE_COLUMNS[1:]]))


def merge_day_prices(spark: SparkSession, path: str, day: DataFrame) -> str:
    """Put a day's prices into the older system's price files; returns the folder of the updated files.

    ``day`` has the columns of the price table.  A new row replaces all stored
    rows with its symbol and date, however that date is spelled.  Other stored
    rows stay as they are, repeats included.  Columns that the files lack are
    added and are NULL on stored rows.  The updated files are written to a new
    folder and the given ones stay, so a run that stops half-way loses nothing.
    """
    stored = legacy_csv.read_with_columns(spark, path, ["Fecha", "Simbolo"], PRICE_TYPES, one_line=True)
    new = day.select(format_legacy_date("trade_date").alias("Fecha"), *[F.col(c).alias(h) for h, c in PRICE_NAMES.items() if h != "Fecha"])
    taken = new.select(F.col("Simbolo").alias("symbol"), parse_legacy_date("Fecha").alias("date"))
    kept = stored.join(taken, (stored["Simbolo"] == taken["symbol"]) & (parse_legacy_date(stored["Fecha"]) == taken["date"]), "left_anti")
    rows = without_blanks(kept.unionByName(new, allowMissingColumns=True))
    updated = f"{new_work_dir(spark, 'legacy_prices')}/prices"
    legacy_csv.write_csv(rows, updated, rows.columns, mode="error")
    return updated


def legacy_prices_update(spark: SparkSession, source_dir: str, path: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Update the older system's price files for a run day and return all their rows."""
    src = SourceTables(spark, source_dir)
    snap = snapshot_of(src.listing_pages(), as_of)
    updated = merge_day_prices(spark, path, snapshot_bars(B.run_day_prices(src.price_bars(), as_of), snap))
    rows = legacy_csv.read_with_columns(spark, updated, schemas.LEGACY_PRICE_HEADER, PRICE_TYPES, one_line=True)
    order = ["Fecha", "Simbolo", "Adj Close", "Precio_Final", "Open", "High", "Low", "Close", "Volume"]
    return rows.select(*[F.col(f"`{h}`").alias(PRICE_NAMES[h]) for h in order])


class LegacyFiles(NamedTuple):
    """Places of the older system's company file and its two return files."""

    companies: str
    company_returns: str
    sector_returns: str


COLUMN_TYPES = {"Year": T.IntegerType(), "YTD Return %": T.DoubleType()}


def without_blanks(df: DataFrame) -> DataFrame:
    """Empty text, NaN and infinite numbers as NULL, the way the CSV files keep them."""
    clean = {T.StringType(): lambda c: F.nullif(c, F.lit("")), T.DoubleType(): finite_or_null}
    return df.select(*[clean.get(f.dataType, lambda c: c)(F.col(f"`{f.name}`")).alias(f.name) for f in df.schema.fields])


def merged_returns(spark: SparkSession, path: str, new: DataFrame, header: list[str]) -> DataFrame:
    """Rows of a return file with ``new`` merged in by the first two columns.

    A new row replaces the stored ones with its key; of several stored ones the
    last in the file stays.
    """
    stored = legacy_csv.read_with_columns(spark, path, header, COLUMN_TYPES)
    place = F.struct(F.lit(False).alias("new"), F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("row"))
    stored = stored.select(*[F.col(f"`{h}`") for h in header], place.alias("place"))
    latest = F.struct(F.lit(True).alias("new"), F.lit("").alias("file"), F.lit(0).cast("long").alias("row"))
    rows = stored.toDF("year", "name", "value", "place").unionByName(new.toDF("year", "name", "value").withColumn("place", latest))
    rows = rows.withColumn("name", F.nullif("name", F.lit("")))
    return rows.groupBy("year", "name").agg(F.max_by(finite_or_null("value"), F.col("place")).alias("value")).toDF(*header)


def update_legacy_files(spark: SparkSession, source_dir: str, files: LegacyFiles, as_of: dt.date = RUN_DAY) -> LegacyFiles:
    """The daily run on the older system's files; returns where the updated ones are.

    Listed companies that the company file lacks are appended, with the code of
    their list in a column of its own.  Both return files take the returns of
    ``as_of``.  The updated files are written to a new folder and the given ones
    stay, so a run that stops half-way loses nothing and can be repeated.
    """
    src = SourceTables(spark, source_dir)
    snap = snapshot_of(src.listing_pages(), as_of)
    company = ytd_company_returns(src.price_bars(), snap, as_of)

    stored = legacy_csv.read_with_columns(spark, files.companies, schemas.LEGACY_COMPANY_HEADER, COLUMN_TYPES)
    listed = snap.select(*[F.col(c).alias(h) for c, h in zip(("symbol", "name", "sector"), schemas.LEGACY_COMPANY_HEADER)], "index_code")
    companies = stored.unionByName(listed.join(stored.select("Simbolo"), "Simbolo", "left_anti"), allowMissingColumns=True)

    updated = LegacyFiles(*[f"{new_work_dir(spark, 'legacy_files')}/{name}" for name in LegacyFiles._fields])
    contents = (
        companies,
        merged_returns(spark, files.company_returns, company.select("year", "symbol", "ytd_return_pct"), schemas.LEGACY_YTD_COMPANY_HEADER),
        merged_returns(spark, files.sector_returns, R.sector_means(company, snap).select("year", "sector", "ytd_return_pct"), schemas.LEGACY_YTD_SECTOR_HEADER),
    )
    for path, rows in zip(updated, contents):
        legacy_csv.write_csv(without_blanks(rows), path, rows.columns, mode="error")
    return updated


def legacy_file_rows(spark: SparkSession, files: LegacyFiles) -> DataFrame:
    """All rows of the three files in one table; ``file`` names the file, columns it lacks are NULL."""
    names = {"Year": "year", "Simbolo": "symbol", "Nombre": "name", "Sector": "sector", "index_code": "index_code", "YTD Return %": "ytd_return_pct"}
    headers = (schemas.LEGACY_COMPANY_HEADER, schemas.LEGACY_YTD_COMPANY_HEADER, schemas.LEGACY_YTD_SECTOR_HEADER)
    result = None
    for name, path, header in zip(LegacyFiles._fields, files, headers):
        rows = legacy_csv.read_with_columns(spark, path, header, COLUMN_TYPES)
        columns = [
            (F.col(f"`{h}`") if h in rows.columns else F.lit(None)).cast(COLUMN_TYPES.get(h, T.StringType())).alias(c) for h, c in names.items()
        ]
        rows = rows.select(F.lit(name).alias("file"), *columns)
        result = rows if result is None else result.unionByName(rows)
    return result


def legacy_files_update(spark: SparkSession, source_dir: str, files: LegacyFiles, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Update the older system's files for a run day and return all their rows."""
    return legacy_file_rows(spark, update_legacy_files(spark, source_dir, files, as_of))
