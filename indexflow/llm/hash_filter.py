"""A bit map of fixed size that tells tasks which hashes can be left out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The map has 2 ** 26 bits, 8 MB, however many hashes it covers.
BITS = 26
# Bits per row while the map is built.
ROW_BITS = 16


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """Bit map of the only column of ``hashes`` (64-bit integers).

    Its size is fixed, so it can be sent to every task.  With very many hashes
    more of its bits are set and it lets more values pass, which costs time but
    never a result.
    """
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - BITS)
    slots = hashes.select(F.shiftright(slot, ROW_BITS).alias("row"), slot.bitwiseAND((1 << ROW_BITS) - 1).cast("int").alias("bit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            row, bit = batch.column("row").to_numpy(), batch.column("bit").to_numpy()
            for r in np.unique(row):
                rows.setdefault(int(r), np.zeros(1 << ROW_BITS, bool))[bit[row == r]] = True
        yield pa.record_batch([pa.array(list(rows), pa.int64()), pa.array([np.packbits(x).tobytes() for x in rows.values()], pa.binary())], names=["row", "bits"])

    made = np.zeros((1 << (BITS - ROW_BITS), 1 << (ROW_BITS - 3)), np.uint8)
    for row in slots.distinct().repartition("row").mapInArrow(run, "row long, bits binary").toLocalIterator():
        made[row["row"]] |= np.frombuffer(row["bits"], np.uint8)
    return made.ravel()


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the map; those that are not were never put in."""
    slot = hashes >> np.uint64(64 - BITS)
    return (bits[slot >> np.uint64(3)] >> (np.uint8(7) - (slot & np.uint64(7)).astype(np.uint8))) & np.uint8(1) == 1
