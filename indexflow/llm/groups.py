"""Comparison of rows that share a key, with very large groups cut into blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that are compared in one piece.
BLOCK = 1024
# Rows that a task gathers, in whole groups, before it compares them.
GATHERED = 40_000
# Pairs that are compared at once.
PAIRS = 400_000


def spanning_links(nodes: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes that hang on a smaller node over the links ``a - b``, and the smallest node of each."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            hung = np.flatnonzero(root != np.arange(nodes))
            return hung, root[hung]
        root = new


def links_in_groups(rows: DataFrame, key: str, node: str, alike: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Compare all rows with equal ``key`` and return links between alike ones.

    ``alike(table, a, b)`` gets the gathered rows and the two row numbers of
    each pair, and says which pairs are linked.  ``node`` is a column of long
    integers that names a row's content.  Only as many links are returned as
    are needed to connect what all links together connect, so a large group of
    alike rows gives about one link per row: columns ``a, b``.

    A key with more than ``BLOCK`` rows is dealt out as pairs of blocks.  Every
    pair of rows meets in one of them, and no task has to hold a whole key.
    """
    crowded = rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    blocks = F.ceil(F.coalesce("n", F.lit(1)) / BLOCK)
    dealt = rows.join(crowded, key, "left").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64(F.col(node), F.lit(1)), "blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.least("own", other) * F.col("blocks") + F.greatest("own", other))
    dealt = dealt.withColumn("pair", F.explode(F.when(F.col("blocks") > 1, pairs).otherwise(F.array(F.lit(0).cast("long")))))

    def links(held: list[pa.RecordBatch], group: np.ndarray) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        names, ends = np.unique(table.column(node).to_numpy(), return_inverse=True)
        left, right = [], []
        begin, step = np.arange(len(group)), 0
        while True:
            step += 1
            begin = begin[begin + step < len(group)]
            begin = begin[group[begin] == group[begin + step]]
            if not len(begin):
                break
            for k in range(0, len(begin), PAIRS):
                a = begin[k : k + PAIRS]
                found = a[alike(table, a, a + step)]
                left.append(ends[found])
                right.append(ends[found + step])
        hung, root = spanning_links(len(names), *(np.concatenate([np.zeros(0, np.int64), *x]) for x in (left, right)))
        return pa.record_batch([pa.array(names[hung]), pa.array(names[root])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        groups: list[np.ndarray] = []
        last, number = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, pair = batch.column(key).to_numpy(), batch.column("pair").to_numpy()
            new = np.concatenate([[last is not None and last != (keys[0], pair[0])], (keys[1:] != keys[:-1]) | (pair[1:] != pair[:-1])])
            group = number + np.cumsum(new)
            last, number = (keys[-1], pair[-1]), group[-1]
            held.append(batch)
            groups.append(group)
            if sum(map(len, groups)) >= GATHERED:
                # The last group may go on in the next batch.
                group = np.concatenate(groups)
                whole = int(np.searchsorted(group, number))
                table = pa.Table.from_batches(held)
                if whole:
                    yield links(table.slice(0, whole).to_batches(), group[:whole])
                held, groups = table.slice(whole).to_batches(), [group[whole:]]
        if held:
            yield links(held, np.concatenate(groups))

    ordered = dealt.drop("n", "blocks", "own").repartition(key, "pair").sortWithinPartitions(key, "pair")
    return ordered.mapInArrow(run, "a long, b long")
