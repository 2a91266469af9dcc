"""Stored tables as Parquet folders that are never changed, with a small file that names the current ones.

A table lives in one folder:

* ``data/<write>/``: the rows of one write, split by the table's partition column;
* ``versions/<number>.json``: the parts that make up the table after that write.

A write first puts down its rows, then a new version file under a name that no
reader looks at, and last renames it.  The table changes with that rename and at
no other moment, so a job stopped anywhere leaves the old table or the new one.
Readers that began before keep their files.

An upsert writes only its own rows.  Reading merges them with older rows of the same
partition, newest first, and leaves partitions with a single part as they are.  Once a
partition has ``MOST_PARTS`` parts the upsert merges them into one.  One writer per
table is assumed; a second one that writes at the same time gets an error.

``TableStore.compact`` also puts the rows of a table with a ``cluster`` column in order of
it and lists each file's range in the version file, so that a reader who asks for a few
of its values opens only the files that can hold them.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexflow import schemas

# Parts of a partition that reads merge; more of them are merged into one when a row is upserted.
MOST_PARTS = 12
# Columns that only the stored files have: the number of the write, and the partition as a folder name.
WRITE, PLACE = "_write", "_partition"
# Column that only names folders: the number of one write of several that are put down together.
STEP = "_step"


class TableSpec(NamedTuple):
    name: str
    schema: T.StructType
    keys: tuple[str, ...]  # none: all rows are kept, repeats included
    partition: str | None
    newest: str | None = None  # column that decides which row of a key is the newest; the last written if none
    cluster: str | None = None  # text column among the keys by which merged parts are ordered


COMPANIES = TableSpec("companies", schemas.COMPANIES, (), None)
PRICES = TableSpec("prices", schemas.PRICES_BY_YEAR, ("trade_date", "symbol"), "year", cluster="symbol")
YTD_COMPANY = TableSpec("ytd_company", schemas.YTD_COMPANY, ("year", "symbol"), "year")
YTD_SECTOR = TableSpec("ytd_sector", schemas.YTD_SECTOR, ("year", "sector"), "year")
CURRENT_BARS = TableSpec("bars", schemas.CURRENT_BARS, ("symbol", "trade_date"), "month", "landed_at")
PERFORMANCE = TableSpec("performance", schemas.PERFORMANCE, (), "year")
PERFORMANCE_SOURCES = TableSpec("performance_sources", schemas.TABLE_VERSIONS, (), None)
YEAR_ENDS = TableSpec("year_ends", schemas.YEAR_ENDS, ("year", "symbol"), "year")


class Part(NamedTuple):
    folder: str  # below the table's folder
    value: str | None  # of the partition column, as text
    files: tuple[tuple[str, str | None, str | None], ...] = ()  # name, smallest and greatest cluster value, if listed

    def paths(self, among: Collection[str] | None) -> list[str]:
        """What to read for the rows with these cluster values, or for all."""
        if among is None or not self.files:
            return [self.folder]
        return [f"{self.folder}/{name}" for name, low, high in self.files if low is not None and any(low <= x <= high for x in among)]


class WriteConflict(Exception):
    """Another job changed the table during this write, which has no effect."""


def keep_one(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per key, chosen by value alone (the greatest row), so reruns agree."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_row"))
    return best.select(*keys, "_row.*").select(*df.columns)


def keep_greatest(df: DataFrame, keys: tuple[str, ...] | list[str], prefer: Column) -> DataFrame:
    """One row per key: the row with the greatest ``prefer`` (ties: any one), columns in order."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), prefer).alias("_row"))
    return best.select(*keys, "_row.*").select(*df.columns)


class TableStore:
    """Stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.writes = 0
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(s.getPath().getName() for s in self._files.listStatus(path)) if self._files.exists(path) else []

    def version(self, spec: TableSpec) -> int:
        """Number of the table's current version; 0 before the first write."""
        return max([0, *(int(n.removesuffix(".json")) for n in self._names(f"{self.path(spec)}/versions") if n[0].isdigit())])

    def parts(self, spec: TableSpec, version: int | None = None) -> list[Part]:
        """The parts of the current or an earlier version, oldest first."""
        version = self.version(spec) if version is None else version
        if not version:
            return []
        stream = self._files.open(self._path(f"{self.path(spec)}/versions/{version:09d}.json"))
        try:
            return [Part(folder, value, tuple(map(tuple, files))) for folder, value, files in json.loads(bytes(stream.readAllBytes()))]
        finally:
            stream.close()

    def unused_folders(self, spec: TableSpec) -> list[str]:
        """Data folders that the current version does not need, for a clean-up once nobody reads older versions."""
        used = {p.folder.split("/")[1] for p in self.parts(spec)}
        return [f"{self.path(spec)}/data/{n}" for n in self._names(f"{self.path(spec)}/data") if n not in used]

    def changed(self, spec: TableSpec, since: int) -> set[str | None]:
        """Partitions whose files are not those of version ``since`` any more (0: all)."""
        return {p.value for p in set(self.parts(spec, since)) ^ set(self.parts(spec))}

    def exists(self, spec: TableSpec) -> bool:
        return self.version(spec) > 0

    # ------------------------------------------------------------------ reading

    def _rows(self, spec: TableSpec, parts: list[Part], among: Collection[str] | None) -> DataFrame:
        stored = T.StructType(spec.schema.fields + [T.StructField(WRITE, T.LongType())])
        paths = [f"{self.path(spec)}/{path}" for p in parts for path in p.paths(among)]
        if not paths:
            # Spark sees that this is empty, and drops the joins and unions with it.
            nothing = self.spark.range(1).where(F.lit(False))
            return nothing.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stored])
        rows = self.spark.read.schema(stored).parquet(*paths)
        return rows if among is None else rows.where(F.col(spec.cluster).isin(list(among)))

    def _read(self, spec: TableSpec, parts: list[Part], among: Collection[str] | None = None) -> DataFrame:
        columns = [f.name for f in spec.schema.fields]
        by_value = defaultdict(list)
        for part in parts:
            by_value[part.value].append(part)
        merged = [p for some in by_value.values() if len(some) > 1 and spec.keys for p in some]
        whole = self._rows(spec, [p for p in parts if p not in merged], among).select(*columns)
        if not merged:
            return whole
        order = F.struct(*[F.col(c) for c in (spec.newest, WRITE) if c])
        newest = keep_greatest(self._rows(spec, merged, among), spec.keys, order).select(*columns)
        return newest if len(merged) == len(parts) else whole.unionByName(newest)

    def read(self, spec: TableSpec, values: Collection | None = None, among: Collection[str] | None = None) -> DataFrame:
        """The current table; a table without a version has no rows.

        ``values`` asks for some of its partitions, ``among`` for the rows with these
        values of the cluster column.
        """
        parts = self.parts(spec)
        if values is not None:
            wanted = {None if v is None else str(v) for v in values}
            parts = [p for p in parts if p.value in wanted]
        return self._read(spec, parts, among)

    def read_parts(self, spec: TableSpec, parts: Collection[Part]) -> DataFrame:
        """The rows of some parts, as if they were the whole table."""
        return self._read(spec, list(parts))

    # ------------------------------------------------------------------ writing

    def _put(self, spec: TableSpec, df: DataFrame, version: int, ordered: bool = False, placed: bool = False) -> list[Part]:
        """Write rows to a new folder that no version names yet, if ``ordered`` by the cluster column."""
        folder = f"data/{version:09d}-{uuid.uuid4().hex[:8]}"
        rows = df.selectExpr(*[f"cast(`{f.name}` as {f.dataType.simpleString()}) as `{f.name}`" for f in spec.schema.fields])
        path = f"{self.path(spec)}/{folder}"
        # Added behind the shuffle, so that all before it is compiled once for all writes.
        number = F.lit(version).cast("long")
        if not spec.partition:
            rows.withColumn(WRITE, number).write.parquet(path)
            return [Part(folder, None)]
        rows = rows.withColumn(PLACE, F.col(spec.partition))
        if ordered:
            rows = rows.repartitionByRange(PLACE, spec.cluster).sortWithinPartitions(PLACE, spec.cluster)
        elif not placed:
            # Spark joins small pieces of a partition and splits large ones, for few files of even size.
            rows = rows.hint("rebalance", PLACE)
        rows.withColumn(WRITE, number).write.partitionBy(PLACE).parquet(path)
        places = [n for n in self._names(path) if n.startswith(f"{PLACE}=")]
        values = [n.removeprefix(f"{PLACE}=") for n in places]
        files = self._ranges(path, spec.cluster) if ordered else {}
        return [Part(f"{folder}/{n}", None if v.startswith("__HIVE_DEFAULT") else v, tuple(files.get(n, ()))) for n, v in zip(places, values)]

    def _ranges(self, path: str, column: str) -> dict[str, list[tuple[str, str | None, str | None]]]:
        """Name, smallest and greatest value of each new file, by partition folder."""
        rows = self.spark.read.schema(f"`{column}` string").parquet(path)
        found = defaultdict(list)
        for r in rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(column).alias("low"), F.max(column).alias("high")).collect():
            *_, place, name = r["file"].split("/")
            found[place].append((name, r["low"], r["high"]))
        return found

    def _name_current(self, spec: TableSpec, parts: list[Part], version: int) -> None:
        """Make ``parts`` the table, by renaming a complete version file."""
        folder = f"{self.path(spec)}/versions"
        new, final = self._path(f"{folder}/_new-{uuid.uuid4().hex}"), self._path(f"{folder}/{version:09d}.json")
        stream = self._files.create(new)
        stream.write(bytearray(json.dumps(parts).encode()))
        stream.close()
        if self._files.exists(final) or not self._files.rename(new, final):
            raise WriteConflict(f"version {version} of {self.path(spec)} was written by another job")

    def overwrite(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace the whole table; keys must not repeat."""
        version = self.version(spec) + 1
        self._name_current(spec, self._put(spec, df, version), version)
        self.writes += 1

    def replace(self, spec: TableSpec, df: DataFrame, values: Collection[str | None]) -> None:
        """Put ``df`` in the place of the partitions ``values``; the others stay as they are."""
        version = self.version(spec) + 1
        kept = [p for p in self.parts(spec) if p.value not in values]
        self._name_current(spec, kept + self._put(spec, df, version), version)
        self.writes += 1

    def append(self, spec: TableSpec, df: DataFrame, placed: bool = False) -> list[Part]:
        """Add rows as they are, and return their parts.  For a table with keys they must be new and not repeat.

        ``placed`` says that few tasks hold rows of several partitions, so that these are
        written without a shuffle.
        """
        version = self.version(spec) + 1
        written = self._put(spec, df, version, False, placed)
        self._name_current(spec, self.parts(spec) + written, version)
        self.writes += 1
        return written

    def upsert(self, spec: TableSpec, new: DataFrame, unique: bool = False, placed: bool = False) -> list[Part]:
        """Merge ``new`` into the table by key.

        A new row replaces the stored row with its key, even when its values are
        NULL, unless the table has a ``newest`` column and the stored one is newer
        there.  Stored keys absent from ``new`` stay.  Of rows in ``new`` that repeat
        a key one is kept; ``unique`` says that there are none.  Only the new rows are
        written; returns their parts, which ``read_parts`` reads.  ``placed`` is that of
        ``append``.
        """
        if not unique:
            new = keep_greatest(new, spec.keys, F.col(spec.newest)) if spec.newest else keep_one(new, spec.keys)
        written = self.append(spec, new, placed)
        self.merge_crowded(spec)
        return written

    def put_steps(self, spec: TableSpec, new: DataFrame, step: str, steps: list) -> dict:
        """Put down the rows of many upserts at once; ``add_step`` then makes them part of the table one by one.

        ``step`` is the column that tells the upsert a row belongs to, ``steps`` its values
        in the order in which they will be added.  Keys must not repeat within a step, and
        no other write may come in between.  Returns the version number and the parts of
        each step that has rows.
        """
        first = self.version(spec) + 1
        numbers = self.spark.createDataFrame([(x, first + i) for i, x in enumerate(steps)], T.StructType([new.schema[step], T.StructField(STEP, T.LongType())]))
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        places = {PLACE: F.col(spec.partition)} if spec.partition else {}
        rows = new.join(F.broadcast(numbers), step).select(*columns, F.col(STEP).alias(WRITE), STEP, *[c.alias(n) for n, c in places.items()])
        folder = f"data/{first:09d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path(spec)}/{folder}"
        rows.hint("rebalance", STEP).write.partitionBy(STEP, *places).parquet(path)
        found = {}
        for i, x in enumerate(steps):
            own = f"{STEP}={first + i}"
            values = [n.removeprefix(f"{PLACE}=") for n in self._names(f"{path}/{own}")]
            if values and places:
                found[x] = first + i, [Part(f"{folder}/{own}/{PLACE}={v}", None if v.startswith("__HIVE_DEFAULT") else v) for v in values]
            elif values:
                found[x] = first + i, [Part(f"{folder}/{own}", None)]
        return found

    def add_step(self, spec: TableSpec, step: tuple[int, list[Part]]) -> None:
        """Make the rows of one step of ``put_steps`` part of the table, as its upsert would."""
        version, parts = step
        self._name_current(spec, self.parts(spec) + parts, version)
        self.writes += 1

    def merge_crowded(self, spec: TableSpec) -> None:
        """Merge the parts of each partition that has more than ``MOST_PARTS``."""
        counts = defaultdict(int)
        for part in self.parts(spec):
            counts[part.value] += 1
        crowded = [value for value, n in counts.items() if n > MOST_PARTS]
        if crowded:
            self.compact(spec, crowded)

    def compact(self, spec: TableSpec, values: Collection | None = None) -> None:
        """Merge the parts of each partition (of ``values``, or of all) into one, ordered by the cluster column; no row changes."""
        version, parts = self.version(spec) + 1, self.parts(spec)
        wanted = {p.value for p in parts} if values is None else {None if v is None else str(v) for v in values}
        merged = [p for p in parts if p.value in wanted]
        if len(merged) > len({p.value for p in merged}) or (spec.cluster and not all(p.files for p in merged)):
            kept = [p for p in parts if p.value not in wanted]
            self._name_current(spec, kept + self._put(spec, self._read(spec, merged), version, bool(spec.cluster)), version)
