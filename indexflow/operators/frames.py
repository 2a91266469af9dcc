"""Small frame-shaping steps shared by the jobs: columns added, kept or ordered.

These are projections only (no shuffle); ``keep_last`` is a hash
aggregation combined map-side, so a key repeated many times is reduced inside
each map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ensure_column(df: DataFrame, name: str, type_name: str = "double") -> DataFrame:
    """``df`` with an all-NULL column ``name`` appended when it has none."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(type_name))


def prepend_constant(df: DataFrame, name: str, value) -> DataFrame:
    """``df`` with a constant column ``name`` inserted as its first column."""
    return df.select(F.lit(value).alias(name), *[F.col(f"`{c}`") for c in df.columns if c != name])


def project(df: DataFrame, names: list[str]) -> DataFrame:
    """Only the columns ``names``, in that order; raises when one is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are absent; the frame has {df.columns}")
    return df.select(*[F.col(f"`{n}`") for n in names])


def rename_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """The columns renamed to ``names`` by position; the counts must agree."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` are all non-NULL; empty strings are values and stay."""
    return df.dropna(how="any", subset=keys)


def keep_last(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """One whole row per key: the one with the greatest ``order`` (ties: the greatest row).

    ``max_by`` of the row struct on ``(order, row)`` is a hash aggregation
    with partial aggregation before the shuffle, so there is no sort and the
    choice does not depend on arrival order.
    """
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(order, F.struct(*others))).alias("_row"))
    return best.select(*keys, "_row.*").select(*df.columns)
