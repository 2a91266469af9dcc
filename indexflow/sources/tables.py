"""Reading the landed inputs and stored tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from indexflow import schemas
from indexflow.operators.bars import validate_landed


def scan_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table that may not exist yet.

    A missing path reads as an empty table with the declared schema; any other
    read error is raised.
    """
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as e:
        if (e.getCondition() or "") == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


class SourceTables:
    """The landed inputs and legacy stores of one folder (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        missing = schemas.missing_fields(df.schema, schema)
        if missing:
            raise ValueError(f"{name}: missing or mistyped columns {', '.join(missing)}")
        return df.select(*[f.name for f in schema.fields])

    def listing_pages(self) -> DataFrame:
        return self._read("listing_pages", schemas.LISTING_PAGES)

    def price_bars(self) -> DataFrame:
        return validate_landed(self._read("price_bars", schemas.LANDED_BARS))

    def price_store(self) -> DataFrame:
        return self._read("price_store", schemas.LEGACY_PRICE_STORE)

    def company_store(self) -> DataFrame:
        return self._read("company_store", schemas.COMPANIES)

    def ytd_company_store(self) -> DataFrame:
        return self._read("ytd_company_store", schemas.YTD_COMPANY)

    def ytd_sector_store(self) -> DataFrame:
        return self._read("ytd_sector_store", schemas.YTD_SECTOR)

    def share_counts(self) -> DataFrame:
        return self._read("share_counts", schemas.SHARE_COUNTS)
