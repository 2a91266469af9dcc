"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if their cosine is high enough.  Two
vectors with a high cosine pass many filters together, two random ones hardly any,
so only vectors that pass the same filter are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm.columnar import mixed, stored
from indexflow.llm.components import connected_components
from indexflow.llm.groups import spanning_links
from indexflow.llm.hash_filter import hash_filter, may_hold
from indexflow.llm.pair_blocks import in_pairs_of_blocks, map_groups

# A direction is put together from one code word for each of three parts of the vector.
PARTS = 3
# Random vectors that share a filter with a given one, on average.
STRANGERS = 0.05
# Codes with a rotation of their own.  Filters of one code are not independent, so several
# codes miss far fewer vectors than one with as many filters.
CODES = 12
# Filters of a code that two vectors at exactly the least cosine pass together, on average.
MEETINGS = 3
# Rows that are handled at once.
ROWS = 1024


class CapCode(NamedTuple):
    width: int  # length of the vectors, filled up with zeros
    words: int  # code words for each part
    least: float  # cosine from which on a vector passes a filter


def plan_code(vectors: int, length: int, min_cosine: float) -> CapCode:
    """Choose a code for the number of vectors, so that work per vector hardly grows with it.

    The shares are those of random directions on the sphere, summed up numerically.
    """
    width = PARTS * max(3, -(-length // PARTS))
    x = np.linspace(-1, 1, 4001)[1:-1]

    def tail(dimensions: int) -> np.ndarray:
        density = (1 - x * x) ** ((dimensions - 3) / 2)
        return np.cumsum(density[::-1])[::-1] / density.sum()

    alone, beside = tail(width), tail(width - 1)
    at = min(int(np.searchsorted(-alone, -STRANGERS / max(vectors, 1))), len(x) - 2)
    least, inside = x[at], x[at:]
    apart = np.sqrt(max(1 - min_cosine**2, 1e-12))
    other = np.interp((least - min_cosine * inside) / (apart * np.sqrt(1 - inside**2)), x, beside, left=1, right=0)
    density = -np.diff(np.append(alone[at:], 0))
    return CapCode(width, int(np.ceil((MEETINGS / (density * other).sum()) ** (1 / PARTS))), float(least))


@lru_cache(maxsize=2)
def code_words(code: CapCode) -> tuple[np.ndarray, np.ndarray]:
    """Rotations that spread vectors over all parts, and the unit code words of every part, for all codes."""
    random = np.random.default_rng(20)
    rotations, _ = np.linalg.qr(random.standard_normal((CODES, code.width, code.width)))
    words = random.standard_normal((CODES, PARTS, code.words, code.width // PARTS))
    return rotations, words / np.linalg.norm(words, axis=3, keepdims=True)


def passed_filters(units: np.ndarray, code: CapCode) -> tuple[np.ndarray, np.ndarray]:
    """All filters that each row of ``units`` passes: row numbers, in order, and filter numbers.

    The parts are gone through one after another.  A choice of code words is followed
    only while the best words of the remaining parts could still lift it over the limit.
    """
    least, found = code.least * np.sqrt(PARTS), []
    for number, (rotation, words) in enumerate(zip(*code_words(code))):
        parts = (units @ rotation).reshape(len(units), PARTS, -1).transpose(1, 0, 2)
        scores = parts @ words.transpose(0, 2, 1)
        rest = np.cumsum(scores.max(axis=2)[::-1], axis=0)[::-1]
        rest = np.concatenate([rest[1:], np.zeros((1, len(units)))])
        rows, total, chosen = np.arange(len(units)), np.zeros(len(units)), np.full(len(units), number)
        for part in range(PARTS):
            sums = total[:, None] + scores[part][rows]
            at, word = np.nonzero(sums >= (least - rest[part][rows])[:, None])
            rows, total, chosen = rows[at], sums[at, word], chosen[at] * code.words + word
        found.append((rows, chosen))
    rows, chosen = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(rows, kind="stable")
    return rows[order], chosen[order]


def unit_vectors(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors scaled to length one, in double precision, filled up with zeros to ``width``."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(column), max(width, int(sizes.max(initial=0)))))
    values[np.arange(values.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def comparable(vector: Column, label: Column) -> Column:
    """Whether a vector can link at all: it has a label, only finite numbers and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def links_of_group(rows: pa.Table, min_cosine: float) -> pa.RecordBatch:
    """Number of links of every row of one filter, with the smallest row that its links lead to.

    Two rows that pass several filters together are counted at the smallest of them.
    """
    rows = rows.combine_chunks()
    filter_no, own, copies = rows.column("filter")[0].as_py(), rows.column("own").to_numpy(), rows.column("copies").to_numpy()
    nodes = rows.column("point").to_numpy()
    units = unit_vectors(rows.column("embedding").combine_chunks())
    filters = rows.column("filters").combine_chunks()
    owner, others = np.repeat(np.arange(len(rows)), filters.value_lengths().to_numpy()), filters.flatten().to_numpy()
    owner, others = owner[others < filter_no], others[others < filter_no]
    names, others = np.unique(others, return_inverse=True)
    found, order = np.zeros(len(rows), np.int64), np.argsort(nodes, kind="stable")
    place = np.empty(len(rows), np.int64)
    place[order] = np.arange(len(rows))
    same = own.min() == own.max()
    left = np.arange(len(rows)) if same else np.flatnonzero(own == own.min())
    right = left if same else np.flatnonzero(own != own.min())
    hung = root = np.zeros(0, np.int64)

    def earlier(some: np.ndarray, kept: np.ndarray) -> np.ndarray:
        """Which of the kept smaller filters each row passes."""
        table = np.zeros((len(rows), len(kept)), np.float32)
        inside = np.isin(others, kept)
        table[owner[inside], np.searchsorted(kept, others[inside])] = 1
        return table[some]

    for a in (left[k : k + ROWS] for k in range(0, len(left), ROWS)):
        for b in (right[k : k + ROWS] for k in range(0, len(right), ROWS)):
            if same and b[-1] <= a[0]:
                continue
            linked = units[a] @ units[b].T >= min_cosine
            if same:
                linked &= a[:, None] < b
            if not linked.any():
                continue
            kept = np.intersect1d(others[np.isin(owner, a)], others[np.isin(owner, b)])
            if len(kept):
                linked &= earlier(a, kept) @ earlier(b, kept).T == 0
            found[a] += linked @ copies[b]
            found[b] += copies[a] @ linked
            x, y = np.nonzero(linked)
            hung, root = spanning_links(len(rows), np.concatenate([hung, place[a[x]]]), np.concatenate([root, place[b[y]]]))
    to = np.arange(len(rows))
    to[hung] = root
    some = np.flatnonzero(found)
    return pa.record_batch([pa.array(nodes[some]), pa.array(found[some]), pa.array(nodes[order[to[place[some]]]])], names=["point", "n", "root"])


def near_embeddings(spark: SparkSession, rows: DataFrame, min_cosine: float = 0.93, label: str = "label") -> DataFrame:
    """Link embeddings of the same label whose cosine is ``min_cosine`` or more.

    ``rows`` has ``vec_id, embedding`` and the ``label`` column.  Returns one row per
    row: ``vec_id``, ``n_links`` (other rows linked to it), ``component_id`` (the smallest
    ``vec_id`` that links lead to, its own included) and ``kept`` (whether that is the row
    itself).  Cosines are worked out in double precision.

    No pair below ``min_cosine`` is linked.  A pair right at it passes ``CODES * MEETINGS``
    filters together on average, so few pairs are missed, and fewer the closer they are.  Equal vectors of a label are compared once and always linked.

    Rows with a null label, or with a vector that is null, empty, zero or holds null or
    non-finite numbers, link with nothing, and neither do vectors of different length.
    Rows that repeat a ``vec_id`` each count.  Other columns are ignored.
    """
    vector, group = F.col("embedding"), F.col(label)
    digest = [F.when(comparable(vector, group), F.xxhash64(F.lit(seed), group, vector)).alias(f"digest_{seed}") for seed in (1, 2)]
    slim = rows.select("vec_id", *digest, F.xxhash64(group, F.size(vector)).alias("kind"), vector)
    same = slim.where("digest_1 is not null").groupBy("digest_1", "digest_2")
    points = same.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("embedding").alias("embedding"))
    points = stored(spark, points.withColumn("point", F.monotonically_increasing_id()), "distinct-vectors")
    largest = points.groupBy("kind").agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("length")).agg(F.max("n"), F.max("length")).first()
    code = plan_code(largest[0] or 0, largest[1] or 0, min_cosine)

    def filters_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Row and filter numbers; rows of another label have other filters."""
        row, number = passed_filters(unit_vectors(batch.column("embedding"), code.width), code)
        return row, mixed(number.view(np.uint64) ^ batch.column("kind").to_numpy().view(np.uint64)[row])

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS))

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([pa.array(filters_of(batch)[1].view(np.int64))], names=["filter"])

    shared = points.select("kind", "embedding").mapInArrow(numbers, "filter long").groupBy("filter").count().where("count > 1")
    crowded = hash_filter(shared.select("filter"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, number = filters_of(batch)
            kept = may_hold(crowded, number)
            row, number = row[kept], number[kept].view(np.int64)
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(number))
            at = pa.array(row)
            yield pa.record_batch(
                [pa.array(number), *(batch.column(c).take(at) for c in ("point", "copies", "embedding")), lists.take(at)], names=["filter", "point", "copies", "embedding", "filters"]
            )

    element = points.schema["embedding"].dataType.simpleString()
    found = points.select("kind", "point", "copies", "embedding").mapInArrow(
        candidates, f"filter long, point long, copies long, embedding {element}, filters array<long>"
    )
    met = in_pairs_of_blocks(stored(spark, found, "filter-members"), "filter", "point")
    links = stored(spark, map_groups(met, ("filter", "pair"), lambda group: links_of_group(group, min_cosine), "point long, n long, root long"), "vector-links")
    joined = connected_components(spark, links.select("point", "root"), "vector-components").withColumnRenamed("node", "point")
    counted = points.select("digest_1", "digest_2", "point", "first_id", "copies").join(links.groupBy("point").agg(F.sum("n").alias("n")), "point", "left")
    counted = counted.join(joined, "point", "left").withColumn("component", F.coalesce("component", "point"))
    smallest = counted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counted = counted.join(smallest, "component").select("digest_1", "digest_2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = slim.select("vec_id", "digest_1", "digest_2").join(counted, ["digest_1", "digest_2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
