"""Vectors in blocks along a Hilbert curve, with the least and greatest value of every dimension.

Neighbours on the curve are neighbours in space, so the blocks are compact boxes.
Interval arithmetic on a box bounds the score of everything in it, and a search for
scores in a window skips the blocks that cannot hold any.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexflow.llm.columnar import stored

# Components become this many steps per unit, rounded down.
STEPS = 256
# Bits of each dimension that place a vector on the curve.
CURVE_BITS = 4
# Fewest and most vectors of a block, and most boxes that are kept for all blocks together.
BLOCK_ROWS = (1024, 65_536)
BOXES = 4096
# Scores that are held at once.
SCORES = 4_000_000
LOWEST, HIGHEST = -(2**63), 2**63 - 1


class Boxes(NamedTuple):
    number: np.ndarray
    low: np.ndarray  # one row per box
    high: np.ndarray
    low_label: np.ndarray
    high_label: np.ndarray


def curve_places(points: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Place of each point on the Hilbert curve; ``points`` holds integers of ``bits`` bits, one column per dimension.

    The curve's turns are undone from the highest bit down, by flipping or swapping the
    lower bits of the first dimension, then the bits are Gray coded across dimensions.
    """
    x = points.T.astype(np.uint8)
    for bit in range(bits - 1, 0, -1):
        lower = np.uint8((1 << bit) - 1)
        for dimension in range(len(x)):
            turned = (x[dimension] >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (x[0] ^ x[dimension]) & lower)
            x[0] ^= np.where(turned, lower, swapped).astype(np.uint8)
            x[dimension] ^= swapped.astype(np.uint8)
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8)
    x ^= flips
    planes = [x >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T, axis=1)]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros to ``width``."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy()
    rows = np.zeros((len(column), width), values.dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def lists(rows: np.ndarray) -> pa.Array:
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(rows.ravel()))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of two integer matrices, as long as they fit in 64 bits."""
    small = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if small else a @ b.T


def highest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``count`` highest scores of each row above ``LOWEST``; of equal ones the first."""
    least = np.partition(scores, -count, axis=1)[:, -count] if scores.shape[1] > count else np.full(len(scores), LOWEST)
    row, column = np.nonzero((scores >= least[:, None]) & (scores > LOWEST))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


class VectorBlocks:
    """Vectors (``vec_id, label, embedding``) as blocks of Parquet, with a box for every run of blocks.

    Labels are kept apart on the curve, so most blocks hold a single label.  Components
    are rounded down to steps of one in ``STEPS``; shorter vectors count as filled up
    with zeros.  Rows without a label, and vectors that are null or hold null or
    non-finite numbers, take no part.  Of rows that repeat a ``vec_id`` the smallest by
    label and vector counts.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame):
        self.spark = spark
        vector = F.col("embedding")
        usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        named = rows.where(usable & F.col("label").isNotNull()).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
        named = named.select("vec_id", F.xxhash64("row.label").alias("label"), "row.embedding").where("vec_id is not null")
        count, width = named.agg(F.count("*"), F.max(F.size("embedding"))).first()
        self.width = width = width or 1

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                steps = np.floor(STEPS * matrix(batch.column("embedding"), width).astype(float))
                near = np.clip(steps, -STEPS // 2, STEPS // 2 - 1).astype(np.int64) + STEPS // 2
                place = curve_places(near * (1 << CURVE_BITS) // STEPS)
                yield pa.record_batch([batch.column("vec_id").cast("int64"), batch.column("label"), lists(steps.astype(np.int64)), pa.array(place, pa.binary())], names=["vec_id", "label", "steps", "place"])

        fewest, most = BLOCK_ROWS
        blocks = max(1, -(-count // min(max(fewest, count // 100), most)))
        ordered = named.mapInArrow(placed, "vec_id long, label long, steps array<long>, place binary").repartitionByRange(blocks, "label", "place", "vec_id")
        self.rows = stored(spark, ordered.sortWithinPartitions("label", "place", "vec_id").drop("place").withColumn("block", F.spark_partition_id()), "vector-blocks")
        self.blocks_per_box = -(-((self.rows.agg(F.max("block")).first()[0] or 0) + 1) // BOXES)
        self.boxes = self._boxes()

    def _boxes(self) -> Boxes:
        """Least and greatest values of every run of blocks: at most ``BOXES`` boxes, whatever the number of vectors."""
        width, run_length = self.width, self.blocks_per_box

        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                box, steps, label = batch.column("block").to_numpy() // run_length, matrix(batch.column("steps"), width), batch.column("label").to_numpy()
                for number in np.unique(box):
                    some = box == number
                    ends = [lists(f(steps[some], axis=0)[None]) for f in (np.min, np.max)]
                    yield pa.record_batch([pa.array([int(number)]), *ends, pa.array([label[some].min()]), pa.array([label[some].max()])], names=["box", "low", "high", "low_label", "high_label"])

        parts = self.rows.mapInArrow(measured, "box long, low array<long>, high array<long>, low_label long, high_label long")
        ends = [f(F.get(c, F.lit(k))).alias(f"{c}_{k}") for f, c in ((F.min, "low"), (F.max, "high")) for k in range(width)]
        found = parts.groupBy("box").agg(F.min("low_label"), F.max("high_label"), *ends).orderBy("box").collect()
        table = np.array([list(row) for row in found], np.int64).reshape(len(found), 3 + 2 * width)
        return Boxes(table[:, 0], table[:, 3 : 3 + width], table[:, 3 + width :], table[:, 1], table[:, 2])

    def best_in_windows(self, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The ``count`` highest scores in each window of each query, among vectors of the same label or of other labels.

        ``queries`` has ``vec_id, label, steps`` as in ``rows``, and ``lowest`` and
        ``highest``, lists with the ends of its windows.  Returns ``anchor_id``, ``window``
        (its place in the lists), ``rank`` from one, ``vec_id`` and ``score`` (the inner
        product).  Of equal scores the smaller ``vec_id`` comes first.
        """
        width, boxes, run_length = self.width, self.boxes, self.blocks_per_box

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Queries with every block whose box reaches into one of their windows."""
            low, high = boxes.low.T.astype(float), boxes.high.T.astype(float)
            for batch in (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000)):
                steps, label = matrix(batch.column("steps"), width).astype(float), batch.column("label").to_numpy()[:, None]
                up, down = np.maximum(steps, 0), np.minimum(steps, 0)
                # Widened by what sums of doubles can be off.
                spare = 1e-12 * (up - down) @ np.maximum(np.abs(low), np.abs(high))
                least, most = up @ low + down @ high - spare, up @ high + down @ low + spare
                fits = np.zeros(least.shape, bool)
                bounds = [batch.column(c).to_pylist() for c in ("lowest", "highest")]
                for k, (starts, ends) in enumerate(zip(*bounds)):
                    for start, end in zip(starts, ends):
                        fits[k] |= (most[k] >= start) & (least[k] <= end)
                inside = (boxes.low_label <= label) & (label <= boxes.high_label)
                fits &= inside if same_label else ~(inside & (boxes.low_label == boxes.high_label))
                row, box = np.nonzero(fits)
                row = np.repeat(row, run_length)
                block = (boxes.number[box][:, None] * run_length + np.arange(run_length)).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(block), *(c.take(pa.array(row)) for c in batch.columns)], ["block", *batch.schema.names])

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Compare the queries of each block, which come after its vectors, with all of them."""
            block, held, ids = None, [], None
            for batch in batches:
                blocks, asks = batch.column("block").to_numpy(), batch.column("lowest").is_valid().to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
                for start, end in zip([0, *cuts], [*cuts, len(blocks)]):
                    if end == start:
                        continue
                    if blocks[start] != block:
                        block, held, ids = blocks[start], [], None
                    part = batch.slice(start, end - start)
                    if not asks[start]:
                        held.append((part.column("vec_id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("steps"), width)))
                        continue
                    if not held:
                        continue
                    if ids is None:
                        ids, labels, steps = (np.concatenate(x) for x in zip(*held))
                        order = np.argsort(ids)
                        ids, labels, steps = ids[order], labels[order], steps[order]
                    size = max(1, SCORES // len(ids))
                    for some in (part.slice(k, size) for k in range(0, part.num_rows, size)):
                        yield compared(some, ids, labels, steps)

        def compared(asked: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, steps: np.ndarray) -> pa.RecordBatch:
            anchors, label = asked.column("vec_id").to_numpy(), asked.column("label").to_numpy()
            scores = inner_products(matrix(asked.column("steps"), width), steps)
            usable = ((label[:, None] == labels) == same_label) & (anchors[:, None] != ids)
            lowest, top = asked.column("lowest"), asked.column("highest")
            sizes, found = lowest.value_lengths().to_numpy(), []
            for window in range(sizes.max(initial=0)):
                some = np.flatnonzero(sizes > window)
                start, end = (np.array([x[window] for x in c.take(pa.array(some)).to_pylist()])[:, None] for c in (lowest, top))
                seen = scores[some]
                row, column = highest(np.where(usable[some] & (seen >= start) & (seen <= end), seen, LOWEST), count)
                found.append((anchors[some[row]], np.full(len(row), window), ids[column], seen[row, column]))
            columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
            return pa.record_batch([pa.array(x) for x in columns], names=["anchor_id", "window", "vec_id", "score"])

        names = "vec_id long, label long, steps array<long>, lowest array<long>, highest array<long>"
        asked = stored(self.spark, queries.select("vec_id", "label", "steps", "lowest", "highest").mapInArrow(sent, f"block long, {names}"), "block-queries")
        wanted = self.rows.join(asked.select("block").distinct(), "block", "left_semi")
        met = wanted.unionByName(asked, allowMissingColumns=True).withColumn("asks", F.col("lowest").isNotNull())
        met = met.repartition("block").sortWithinPartitions("block", "asks").select("block", "vec_id", "label", "steps", "lowest", "highest")
        found = met.mapInArrow(searched, "anchor_id long, window long, vec_id long, score long")
        best = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", best).where(F.col("rank") <= count).select("anchor_id", "window", "rank", "vec_id", "score")
