"""CSV files of the older system: read with a checked header, write aligned to it.

The older system kept its four tables as UTF-8 CSV files with a header row,
quotes doubled inside quoted fields and NULL written as an empty field.
Reading never infers types: each file's header is checked against the
expected column names (``enforceSchema=False`` makes Spark compare every
file's header on the executors and fail on a mismatch) and values are parsed
with a declared schema, so the text ``NA`` stays text and only an empty field
is NULL.  Files are read line by line (no multi-line records), so a large file
is split across tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexflow import schemas
from indexflow.functions.scalars import parse_legacy_date

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "encoding": "UTF-8", "multiLine": "false"}
# Without these Spark trims text when it writes.
CSV_OPTIONS |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _text_schema(header: list[str], types: list[T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(h, t, True) for h, t in zip(header, types)])


def read_checked(spark: SparkSession, path: str, header: list[str], types: list[T.DataType]) -> DataFrame:
    """Read CSV files whose header must name ``header`` in order; values typed by ``types``."""
    schema = _text_schema(header, types)
    return spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read UTF-8 CSV files with a header row, quotes doubled inside quoted fields.

    With ``schema`` the values are parsed as declared.  Without it Spark infers
    each column's type, which costs one more pass over the files; give a
    schema for large inputs.  Fields may span lines, so such files are read
    whole per file rather than split.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, "multiLine": "true"})
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_with_columns(spark: SparkSession, path: str, required: list[str], types: dict[str, T.DataType], one_line: bool = False) -> DataFrame:
    """Read CSV files whose header has all ``required`` columns, and maybe more.

    ``types`` gives the types of columns that are not text.  ``one_line`` says that
    no field spans lines, so that large files can be split.  Raises if a
    required column is missing or the files differ in their headers.
    """
    header = header_of(spark, path)
    missing = [h for h in required if h not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}; its header is {header}")
    check_headers(spark, path, header)
    schema = _text_schema(header, [types.get(h, T.StringType()) for h in header])
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path) if one_line else read_csv(spark, path, schema)


def check_headers(spark: SparkSession, path: str, header: list[str]) -> None:
    """Raise unless the first line of every CSV file at ``path`` is exactly ``header``."""
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(path).select("value", "_metadata.file_path", place.alias("place"))
    first = lines.groupBy("file_path").agg(F.min_by("value", "place").alias("line"))
    wrong = first.where(F.regexp_replace("line", '[\ufeff"\r]', "") != ",".join(header)).first()
    if wrong:
        raise ValueError(f"header {wrong['line']!r} of {wrong['file_path']} differs from {header}")


def header_of(spark: SparkSession, path: str) -> list[str]:
    """The header row of the CSV files at ``path`` as Spark reads it (first file)."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


# Legacy price file: value types in header order (dates stay text until parsed).
LEGACY_PRICE_TYPES = [
    T.StringType(),
    T.StringType(),
    T.DoubleType(),
    T.DoubleType(),
    T.DoubleType(),
    T.DoubleType(),
    T.LongType(),
    T.DoubleType(),
    T.DoubleType(),
]


def import_legacy_prices(spark: SparkSession, path: str) -> DataFrame:
    """The legacy CSV price file as the typed price table (without ``year``).

    Raises when a file's header differs from the legacy header.  ``Fecha`` is
    parsed as month/day/year text (or ISO), other fields keep the values
    written in the file.
    """
    check_headers(spark, path, schemas.LEGACY_PRICE_HEADER)
    raw = read_checked(spark, path, schemas.LEGACY_PRICE_HEADER, LEGACY_PRICE_TYPES)
    fecha, simbolo, o, h, lo, c, v, adj, fin = (F.col(f"`{n}`") for n in schemas.LEGACY_PRICE_HEADER)
    return raw.select(
        parse_legacy_date(fecha).alias("trade_date"),
        simbolo.alias("symbol"),
        o.alias("open"),
        h.alias("high"),
        lo.alias("low"),
        c.alias("close"),
        v.alias("volume"),
        adj.alias("adj_close"),
        fin.alias("final_price"),
    )


def write_csv(df: DataFrame, path: str, header: list[str], mode: str = "overwrite") -> None:
    """Write ``df`` as CSV under ``header``: its columns in order renamed to the header.

    ``mode="append"`` adds files beside the stored ones (rows kept as they
    are, duplicates included); ``overwrite`` replaces the folder.
    """
    if len(df.columns) != len(header):
        raise ValueError(f"{len(df.columns)} columns cannot take the {len(header)}-column header {header}")
    df.toDF(*header).write.options(**CSV_OPTIONS).mode(mode).csv(path)


class _Folder:
    """A folder of CSV files that can be replaced by a complete new one."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.place = spark._jvm.org.apache.hadoop.fs.Path
        self.files = self.place(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.files.exists(self.place(path))

    def move(self, old: str, new: str) -> None:
        if not self.files.rename(self.place(old), self.place(new)):
            raise OSError(f"{old} could not be renamed to {new}")

    def finish_swap(self) -> None:
        """Put a complete new folder in its place if an earlier run stopped just before that."""
        parent = self.place(self.path).getParent()
        if self.exists(self.path) or not self.files.exists(parent):
            return
        start = self.place(self.path).getName() + ".new-"
        for name in sorted(s.getPath().getName() for s in self.files.listStatus(parent)):
            if name.startswith(start) and self.exists(f"{parent}/{name}/_SUCCESS"):
                self.move(f"{parent}/{name}", self.path)
                return

    def swap(self, new: str) -> None:
        """Put ``new`` in place of the folder, which stays beside it under another name."""
        self.move(self.path, new.replace(".new-", ".old-"))
        self.move(new, self.path)


def append_csv(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append ``df`` to the CSV files at ``path``, its columns aligned to the stored header by name.

    Creates the files (with ``df``'s column names as the header) when none
    exist.  A stored column that ``df`` lacks is written empty (NULL).  Stored
    rows keep their text and repeats stay.

    Columns of ``df`` that the stored header lacks are added behind it and are
    NULL on stored rows.  All rows are then written to a new folder, which takes
    the place of the old one once it is complete; the old folder stays beside it
    with ``.old-`` in its name.  If that stops half-way, the next call goes on.
    """
    folder = _Folder(spark, path)
    folder.finish_swap()
    if not folder.exists(path):
        write_csv(df, path, df.columns, mode="overwrite")
        return
    header = header_of(spark, path)
    wide = header + [c for c in df.columns if c not in header]
    aligned = df.select(*[(F.col(f"`{h}`") if h in df.columns else F.lit(None)).cast("string").alias(h) for h in wide])
    if wide == header:
        write_csv(aligned, path, header, mode="append")
        return
    new = f"{folder.path}.new-{uuid.uuid4().hex[:12]}"
    stored = read_with_columns(spark, path, header, {})
    write_csv(stored.unionByName(aligned, allowMissingColumns=True), new, wide, mode="error")
    folder.swap(new)


def export_prices(prices: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export the price table as the legacy CSV file, dates as zero-padded month/day/year."""
    cols = [c for c in schemas.PRICE_COLUMNS]
    out = prices.select(F.date_format("trade_date", "MM/dd/yyyy").alias("trade_date"), *cols[1:])
    write_csv(out, path, schemas.LEGACY_PRICE_HEADER, mode)
