"""Rows that share a key, dealt out so that every two of them meet in one task without gathering the key."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with n rows is cut into blocks of about 8 * sqrt(n) rows, so neither the blocks nor the
# copies of a row grow faster than the square root of the key.
BLOCK_FACTOR = 8


def in_pairs_of_blocks(rows: DataFrame, key: str, node: str) -> DataFrame:
    """Deal the rows of each ``key`` to pairs of blocks; keys with a single row are left out.

    Adds ``own`` (the row's block) and ``pair``.  Rows of one pair lie together and in order.
    Two rows of the same block meet in the pair of that block with itself; two of different
    blocks meet in one other pair, where only rows of different blocks should be compared.
    ``node`` names the row and decides its block.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.sqrt("n") / BLOCK_FACTOR)
    dealt = rows.join(sizes, key).withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64(node), "blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.least("own", other) * F.col("blocks") + F.greatest("own", other))
    dealt = dealt.withColumn("pair", F.explode(pairs)).drop("n", "blocks")
    return dealt.repartition(key, "pair").sortWithinPartitions(key, "pair")


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows of each group, where rows with equal ``keys`` follow one another."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for k, value in enumerate(values):
            if value != last:
                if k > start:
                    held.append(batch.slice(start, k - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, last, start = [], value, k
        if len(values) > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def map_groups(rows: DataFrame, keys: tuple[str, ...], work: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to each group of ordered ``rows`` inside the tasks that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, *keys):
            yield work(group)

    return rows.mapInArrow(run, schema)
