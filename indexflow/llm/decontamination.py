"""Documents that hold benchmark items, by greedy string tiling.

A tile is a run of words that an item and a document share.  Tiles are marked
longest first and never overlap, so an item is recognised by how much of it is
covered, also if its sentences stand in another order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexflow.llm.columnar import gram_hashes, hashed_words, stored, text_slices
from indexflow.llm.hash_filter import hash_filter, may_hold

# Words of the shortest tile; shared runs of this length are the seeds.
SEED = 5
# Stands for the missing words of texts that are shorter than a seed.
NO_WORD = np.uint64(1)


def tile(item: list[tuple[int, int]], doc: list[tuple[int, int]], length: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy tiling of two texts given as (place, hash of the ``length`` words from there).

    The hashes run over the texts word by word, so a shared run of words is a
    row of equal hashes.  The longest shared run is marked again and again; one
    that touches marked words is cut to what is left.  Ties go to the earliest
    place in the item, then in the document.  Returns (place in the item, place
    in the document, words) per tile.
    """
    at: dict[int, list[int]] = {}
    for j, h in doc:
        at.setdefault(h, []).append(j)
    open_runs: dict[int, list[int]] = {}  # by distance of the places: start and next expected place in the item
    runs = []
    for i, h in item:
        for j in at.get(h, ()):
            run = open_runs.get(j - i)
            if run and run[1] == i:
                run[1] += 1
            else:
                if run:
                    runs.append((run[0] - run[1] - length + 1, run[0], run[0] + j - i))
                open_runs[j - i] = [i, i + 1]
    runs += [(a - b - length + 1, a, a + shift) for shift, (a, b) in open_runs.items()]
    heapq.heapify(runs)
    item_marks, doc_marks, tiles = set(), set(), []
    while runs:
        size, i, j = heapq.heappop(runs)
        free = [k for k in range(-size) if i + k not in item_marks and j + k not in doc_marks]
        if len(free) == -size:
            item_marks.update(range(i, i - size))
            doc_marks.update(range(j, j - size))
            tiles.append((i, j, -size))
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= length:
                    heapq.heappush(runs, (start - k, i + free[start], j + free[start]))
                start = k
    return tiles


def seeds_of(rows: pa.RecordBatch, texts: pa.Array, name: str, bits: np.ndarray | None) -> pa.RecordBatch:
    """Per text with words: hashes and places of its seeds, and the number of words.

    A text under ``SEED`` words has a single seed, which no longer text shares.
    """
    words, owner, _ = hashed_words(texts)
    n_words = np.bincount(owner, minlength=len(texts))
    missing = np.where(n_words > 0, np.maximum(SEED - n_words, 0), 0)
    at = np.repeat(np.cumsum(n_words), missing)
    words, owner = np.insert(words, at, NO_WORD), np.insert(owner, at, np.repeat(np.arange(len(texts)), missing))
    hashes = gram_hashes(words, SEED)
    whole = owner[: len(hashes)] == owner[SEED - 1 :] if len(hashes) else np.zeros(0, bool)
    kept = np.flatnonzero(whole & may_hold(bits, hashes) if bits is not None else whole)
    sizes = np.bincount(owner, minlength=len(texts))
    place = kept - (np.cumsum(sizes) - sizes)[owner[kept]]
    counts = np.bincount(owner[kept], minlength=len(texts))
    bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (hashes[kept].view(np.int64), place.astype(np.int64))]
    made = pa.record_batch([rows.column(name), *lists, pa.array(n_words)], names=["id", "hashes", "places", "n_words"])
    return made.filter(pa.array(counts > 0))


def find_seeds(texts: DataFrame, name: str, bits: np.ndarray | None = None) -> DataFrame:
    """``id, hashes, places, n_words`` of each text with at least one seed (in the bit map, if given)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield seeds_of(rows, texts, name, bits)

    kind = texts.schema[name].dataType.simpleString()
    return texts.select(name, "text").mapInArrow(run, f"id {kind}, hashes array<long>, places array<long>, n_words long")


def contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``.  Words
    are compared without case and punctuation.  An item counts as held if tiles
    of five words or more cover at least ``min_coverage`` of its words.

    Documents first drop all seeds that no item has, by a bit map of fixed size.
    A covered item shares a known least number of seeds with the document, so
    each item is looked up only by its rarest seeds, as many as make sure that
    one of them is shared; common phrases then do not join everything.  Items
    that repeat a seed are looked up by all of theirs.

    Returns ``doc_id, item_id, coverage, n_tiles``.  Items under five words are
    compared as a whole: only a document that has no other words holds them, as
    so few words stand in many texts by chance.  Null and empty texts hold
    nothing and are held by nothing.
    Rows that repeat an id are compared one by one.  Other columns are ignored.
    """
    row = F.monotonically_increasing_id()
    items = stored(spark, find_seeds(benchmark, "item_id").withColumnsRenamed({"id": "item_id", "hashes": "item_hashes", "places": "item_places"}).withColumn("item", row), "benchmark-seeds")
    repeats = (F.size("item_hashes") > F.size(F.array_distinct("item_hashes"))).alias("repeats")
    seeds = items.select("item", "n_words", repeats, F.explode(F.array_distinct("item_hashes")).alias("seed"))
    bits = hash_filter(seeds.select("seed"))
    found = stored(spark, find_seeds(docs, "doc_id", bits).drop("n_words").withColumnRenamed("id", "doc_id").withColumn("doc", row), "document-seeds")
    often = seeds.groupBy("seed").agg(F.count("*").alias("items"))
    own = Window.partitionBy("item")
    ranked = seeds.join(often, "seed").withColumns({"rank": F.row_number().over(own.orderBy("items", "seed")), "n_seeds": F.count("*").over(own)})
    # Tiles of the shortest length have the fewest seeds for the words they cover.
    # An item that repeats a seed can be covered by fewer distinct ones, so all of its seeds count.
    shared = F.when(F.col("repeats"), 1).otherwise(F.ceil(min_coverage * F.col("n_words") / SEED))
    looked_up = ranked.where(F.col("rank") <= F.greatest(F.lit(1), F.col("n_seeds") - shared + 1)).select("item", "seed")
    pairs = found.select("doc", F.explode(F.array_distinct("hashes")).alias("seed")).join(looked_up, "seed").select("doc", "item").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("item_places", "item_hashes", "places", "hashes", "n_words")]
            tiles = [tile(list(zip(ip.as_py(), ih.as_py())), list(zip(p.as_py(), h.as_py()))) for ip, ih, p, h, _ in zip(*columns)]
            covered = [min(1.0, sum(t[2] for t in found) / n.as_py()) for found, n in zip(tiles, columns[4])]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(covered, pa.float64()), pa.array(list(map(len, tiles)), pa.int64())],
                names=["doc_id", "item_id", "coverage", "n_tiles"],
            )

    both = pairs.join(items, "item").join(found, "doc").drop("doc", "item")
    kinds = [d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    return both.mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, n_tiles long").where(F.col("coverage") >= min_coverage)
