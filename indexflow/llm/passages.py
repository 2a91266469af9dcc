"""Passages that repeat across documents, also where a few words were changed.

Line breaks and pasted text move, so matches start from short pieces that begin
where the content says so: at the five-word shingle with the smallest hash in its
surroundings.  Text that stands in two documents has the same pieces in both,
wherever it was pasted.  Each match is then extended to the whole shared stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm.columnar import gram_hashes, hashed_words, sliding_min, stored, text_slices
from indexflow.llm.hash_filter import hash_filter, may_hold

SHINGLE = 5
# Words of a piece, and shingles among which one starts a piece.  A shared run of
# PIECE + SURROUNDINGS - 1 = 19 words always has a whole piece.  Two passages of 20 words
# or more with similarity 0.8 always share such a run.
PIECE = 12
SURROUNDINGS = 8
SHORTEST = PIECE + SURROUNDINGS - 1
NO_SHINGLE = np.uint64(2**64 - 1)
PLACES = ("first_word", "last_word", "keeper_first", "keeper_last")


class Pieces(NamedTuple):
    text: np.ndarray  # number of the text
    first: np.ndarray  # place of the first word in its text
    last: np.ndarray
    content: np.ndarray  # hash of the words
    around: np.ndarray  # one row per piece: the words before it, nearest first, then those behind it


def pieces(texts: pa.Array) -> Pieces:
    words, owner, place = hashed_words(texts)
    if len(words) < PIECE:
        none = np.zeros(0, dtype=np.int64)
        return Pieces(none, none, none, none.view(np.uint64), np.zeros((0, 2 * SURROUNDINGS), np.int32))
    shingles = gram_hashes(words, SHINGLE)
    n = len(shingles)
    shingles[owner[:n] != owner[SHINGLE - 1 :]] = NO_SHINGLE
    # The smallest shingle hash of each surroundings, with its position in the low bits.
    ranked = (shingles >> np.uint64(28) << np.uint64(28)) | np.arange(n, dtype=np.uint64)
    at = np.unique(sliding_min(ranked, min(SURROUNDINGS, n)) & np.uint64((1 << 28) - 1)).astype(np.int64)
    at = at[at + PIECE <= len(words)]
    at = at[owner[at] == owner[at + PIECE - 1]]
    end = at + PIECE - 1
    step = np.arange(1, SURROUNDINGS + 1)
    near = np.concatenate([at[:, None] - step, end[:, None] + step], axis=1)
    inside = (near >= 0) & (near < len(words))
    near[~inside] = 0
    edge = np.where(np.arange(2 * SURROUNDINGS) < SURROUNDINGS, at[:, None], end[:, None])
    # 24 bits of the word's hash and 8 bits for its distance; zero where the text ends.
    away = np.abs(place[near] - place[edge])
    around = (words[near] >> np.uint64(40) << np.uint64(8)).astype(np.uint32) | away.astype(np.uint32)
    around[~inside | (owner[near] != owner[at][:, None]) | (away > 255)] = 0
    return Pieces(owner[at], place[at], place[end], gram_hashes(words, PIECE)[at], around.view(np.int32))


def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move the ends of each pair of equal pieces outwards over the words that are equal too."""
    for batch in batches:
        own, other = (batch.column(c).flatten().to_numpy().view(np.uint32).reshape(-1, 2, SURROUNDINGS) for c in ("around", "keeper_around"))
        equal = (own >> 8 == other >> 8) & (own & 255 > 0) & (other & 255 > 0)
        equal = np.logical_and.accumulate(equal, axis=2)
        # The distance of the farthest equal word, before and behind.
        (a, b), (c, d) = (np.where(equal, x & 255, 0).max(axis=2).astype(np.int64).T for x in (own, other))
        moved = [batch.column(name).to_numpy() + by for name, by in zip(PLACES, (-a, b, -c, d))]
        yield pa.record_batch([batch.column("doc_id"), batch.column("keeper"), *map(pa.array, moved)], names=["doc_id", "keeper", *PLACES])


def stretches(runs: list[tuple[int, int, int, int]], least: float) -> list[tuple[int, int, int, int]]:
    """Join matches between two texts, ordered by place, as long as the Jaccard similarity of their shingles stays ``least``.

    A match is the first and last place in one text, then in the other.
    """
    done: list[tuple[int, int, int, int, int]] = []  # with the number of shared shingles
    for a, b, c, d in runs:
        now = (a, b, c, d, b - a + 2 - SHINGLE)
        while done:
            a, b, c, d, shared = done[-1]
            if now[0] - a == now[2] - c and now[0] <= b + 1:
                # The same run of words goes on.
                both = max(b, now[1]) - a + 2 - SHINGLE if shared == b - a + 2 - SHINGLE else shared + max(0, now[1] - b)
            elif now[0] > b and now[2] > d:
                both = shared + now[4]
            else:
                break
            joined = (a, max(b, now[1]), c, max(d, now[3]))
            sizes = joined[1] - a + joined[3] - c + 2 * (2 - SHINGLE)
            if both < least * (sizes - both):
                break
            now = (*joined, both)
            done.pop()
        done.append(now)
    return [x[:4] for x in done if x[1] - x[0] + 1 >= SHORTEST]


def holders(places: list[tuple[int, int, int]]) -> list[int]:
    """For each place ``first, last, n`` the sum of ``n`` over all that reach at least as far at both ends.

    Ordered by first, then falling last.  The sums are kept in a binary indexed tree over the ends.
    """
    rank = {end: k for k, end in enumerate(sorted({x[1] for x in places}, reverse=True), 1)}
    tree, sums = [0] * (len(rank) + 1), []
    for _, end, n in places:
        k = rank[end]
        while k < len(tree):
            tree[k] += n
            k += k & -k
        k, total = rank[end], 0
        while k:
            total += tree[k]
            k -= k & -k
        sums.append(total)
    return sums


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the number of documents with exactly a stretch by that of all that hold it, with the keeper."""
    held = [b for b in batches if b.num_rows]
    if held:
        table = pa.Table.from_batches(held)
        keepers, sums = table.column("keeper").to_pylist(), []
        places = list(zip(*(table.column(c).to_pylist() for c in ("keeper_first", "keeper_last", "n"))))
        for _, group in groupby(range(len(places)), keepers.__getitem__):
            sums += [n + 1 for n in holders([places[k] for k in group])]
        yield from table.drop_columns("n").append_column("n_docs", pa.array(sums, pa.int64())).to_batches()


def repeated_passages(spark: SparkSession, docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (``doc_id, text``) that other documents have too.

    A first pass counts in how many texts each piece occurs, a second picks out
    those that several have.  Every piece is matched with the same piece of the
    document with the smallest ``doc_id``, the keeper, so a very common one
    costs one pair per occurrence.  Matches grow over equal words at both ends,
    and neighbouring ones become one stretch while ``min_similarity`` of its
    five-word shingles are shared.  Each distinct stretch of a keeper is a
    passage.  The keeper keeps it, the others can remove it.

    Returns ``doc_id, first_word, last_word`` (places among the white-space
    separated words of the text, from zero), ``passage`` (an id), ``n_docs``
    (documents that hold all of it; one that repeats it with other words around
    may count again) and ``removed``.  Passages have 19 words or more; one under about 30 words
    can be missed if a part of it also stands alone in an earlier document.
    Documents without a passage have no row.  Null and short texts have none; a
    ``doc_id`` that repeats counts as one document, and so do all rows without
    one.  Other columns are ignored.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            found = pieces(texts)
            # Once per text, which may repeat itself.
            order = np.lexsort((found.content, found.text))
            content, text = found.content[order], found.text[order]
            first = np.ones(len(content), bool)
            first[1:] = (content[1:] != content[:-1]) | (text[1:] != text[:-1])
            yield pa.record_batch([pa.array(content[first].view(np.int64))], names=["content"])

    slim = docs.select("doc_id", "text")
    common = hash_filter(slim.mapInArrow(keys, "content long").groupBy("content").count().where("count > 1").select("content"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = pieces(texts)
            kept = np.flatnonzero(may_hold(common, found.content))
            around = pa.ListArray.from_arrays(pa.array(np.arange(len(kept) + 1, dtype=np.int32) * 2 * SURROUNDINGS), pa.array(found.around[kept].ravel()))
            yield pa.record_batch(
                [rows.column("doc_id").take(pa.array(found.text[kept])), *(pa.array(x[kept]) for x in (found.first, found.last, found.content.view(np.int64))), around],
                names=["doc_id", "first_word", "last_word", "content", "around"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(spark, slim.mapInArrow(candidates, f"doc_id {kind}, first_word long, last_word long, content long, around array<int>"), "pieces")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "first_word", "last_word", "around")).alias("k")
    keepers = found.groupBy("content").agg(least, F.count("*").alias("n")).where("n > 1")
    keepers = keepers.select("content", *[F.col(f"k.{a}").alias(b) for a, b in (("doc_id", "keeper"), ("first_word", "keeper_first"), ("last_word", "keeper_last"), ("around", "keeper_around"))])
    # Read from files, the short side lets Spark split the rows of a very common piece over tasks.
    keepers = stored(spark, keepers, "piece-keepers")
    pairs = found.join(keepers, "content").where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).drop("content")
    spans = f"doc_id {kind}, keeper {kind}, " + ", ".join(f"{c} long" for c in PLACES)

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, runs = None, []
        for batch in batches:
            made = []
            for doc, keeper, *run in zip(*(c.to_pylist() for c in batch.columns)):
                if (doc, keeper) != last:
                    made += [(*last, *x) for x in stretches(runs, min_similarity)] if runs else []
                    last, runs = (doc, keeper), []
                runs.append(run)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*made) if made else [[]] * 6, batch.schema)], schema=batch.schema)
            schema = batch.schema
        if runs:
            made = [(*last, *x) for x in stretches(runs, min_similarity)]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*made) if made else [[]] * 6, schema)], schema=schema)

    ordered = pairs.mapInArrow(extended, spans).repartition("doc_id", "keeper").sortWithinPartitions("doc_id", "keeper", "first_word", "keeper_first")
    copies = stored(spark, ordered.mapInArrow(chained, spans), "stretches")
    passage = F.xxhash64("keeper", "keeper_first", "keeper_last").alias("passage")
    members = copies.select("doc_id", "first_word", "last_word", passage)
    places = copies.select("doc_id", "keeper", "keeper_first", "keeper_last").distinct().groupBy("keeper", "keeper_first", "keeper_last").agg(F.count("*").alias("n"))
    places = places.repartition("keeper").sortWithinPartitions("keeper", F.col("keeper_first"), F.desc("keeper_last"))
    places = stored(spark, places.mapInArrow(counted, f"keeper {kind}, keeper_first long, keeper_last long, n_docs long"), "passages")
    both = members.join(places.select(passage, "n_docs"), "passage").withColumn("removed", F.lit(True))
    kept = places.select(F.col("keeper").alias("doc_id"), F.col("keeper_first").alias("first_word"), F.col("keeper_last").alias("last_word"), passage, "n_docs", F.lit(False).alias("removed"))
    return both.unionByName(kept).select("doc_id", "first_word", "last_word", "passage", "n_docs", "removed")
