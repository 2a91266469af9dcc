"""Price files of the market-data provider, in any of its three CSV layouts.

* long: one row per date and symbol, with a ``Symbol`` column;
* panel: one row per date, with a column ``<symbol>__<field>`` per symbol and field;
* series: one symbol's rows without a symbol column, the symbol given beside the file.

The layout is read off each file's header.  Columns are then taken by position,
so symbols that differ only in case stay apart.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexflow import schemas
from indexflow.functions.scalars import wholly_empty
from indexflow.operators.bars import PANEL_FIELDS
from indexflow.sources.legacy_csv import CSV_OPTIONS

SEPARATOR = "__"
TYPES = {"Date": T.DateType(), "Symbol": T.StringType(), "Volume": T.LongType()}


class ProviderFile(NamedTuple):
    path: str
    symbol: str | None = None  # of a one-symbol series


def read_bars(spark: SparkSession, file: ProviderFile) -> DataFrame:
    """Long bars of one provider file (or folder of files with the same header).

    Fields may come in any order; one that the file lacks is NULL.  Dates and
    symbols without any value give no row.  A value that does not fit its field
    raises, as does a file whose layout is not known.
    """
    first = spark.read.options(**{**CSV_OPTIONS, "header": "false"}).csv(file.path).first()
    names = [name or "" for name in first or []]
    fields = [name.rsplit(SEPARATOR, 1)[-1] for name in names]
    schema = T.StructType([T.StructField(f"c{i}", TYPES.get(f, T.DoubleType())) for i, f in enumerate(fields)])

    if "Symbol" in names:
        owners = [(F.coalesce(F.col(f"c{names.index('Symbol')}"), F.lit("")), names)]
    elif any(SEPARATOR in name for name in names):
        symbols = dict.fromkeys(name.rsplit(SEPARATOR, 1)[0] for name in names if SEPARATOR in name)
        owners = [(F.lit(s), [f if n == f"{s}{SEPARATOR}{f}" else None for n, f in zip(names, fields)]) for s in symbols]
    elif file.symbol is not None:
        owners = [(F.lit(file.symbol), names)]
    else:
        raise ValueError(f"{file.path} has neither a symbol column nor a symbol beside it: {names}")
    if "Date" not in names:
        raise ValueError(f"{file.path} has no Date column: {names}")

    def value(own: list, name: str, column: str):
        found = F.col(f"c{own.index(name)}") if name in own else F.lit(None)
        return found.cast(schemas.BARS[column].dataType).alias(column)

    bars = [F.struct(s.alias("symbol"), *[value(own, n, c) for n, c in PANEL_FIELDS]) for s, own in owners]
    rows = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(file.path)
    long = rows.select(F.col(f"c{names.index('Date')}").alias("trade_date"), F.inline(F.array(*bars)))
    return long.where(~wholly_empty()).select(*schemas.BAR_COLUMNS)


def read_all_bars(spark: SparkSession, files: list[ProviderFile]) -> DataFrame:
    """Long bars of all ``files``, whatever their layouts."""
    return reduce(DataFrame.unionByName, [read_bars(spark, f) for f in files], spark.createDataFrame([], schemas.BARS))
