"""Connected components of a link table, by contraction in tasks and star steps between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm.columnar import stored
from indexflow.llm.groups import spanning_links

# Links that one task contracts, about 50 MB with what it needs for that.
TASK_LINKS = 1_000_000


def contracted(edges: DataFrame, tasks: int) -> DataFrame:
    """Each task's share of the links ``u, v``, replaced by links of every node to the smallest it reaches there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column("u").to_numpy(), b.column("v").to_numpy()) for b in batches if b.num_rows]
        if held:
            nodes, ends = np.unique(np.concatenate([x for pair in zip(*held) for x in pair]), return_inverse=True)
            hung, root = spanning_links(len(nodes), *np.split(ends, 2))
            yield pa.record_batch([pa.array(nodes[hung]), pa.array(nodes[root])], names=["u", "v"])

    return edges.coalesce(tasks).mapInArrow(run, "u long, v long")


def star_step(edges: DataFrame) -> DataFrame:
    """Hang the neighbours of every node under the smallest one, first the larger neighbours, then the smaller."""
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    hung = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
    lower = hung.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return lower.union(lowest).distinct()


def connected_components(spark: SparkSession, links: DataFrame, label: str = "components") -> DataFrame:
    """Component of every linked node.

    ``links`` has two columns of integers, the ends of each link, in either
    order; repeated links, links of a node to itself and links with a null end
    change nothing.  Returns ``node`` and ``component`` (the smallest node
    reachable), one row per node that has a link to another node.

    Tasks contract up to ``TASK_LINKS`` links each.  As long as there are
    several tasks, star steps join what they found; the number of rounds grows
    with the logarithm of the component size.  Smallest neighbours are
    aggregated before they are joined back, so a node with very many links is
    never gathered in one task.
    """
    a, b = (F.col(c).cast("long") for c in links.columns)
    edges, before = stored(spark, links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v"), label), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before, tasks = now, -(-now[0] // TASK_LINKS)
        edges = stored(spark, contracted(edges, max(1, tasks)), label)
        if tasks <= 1:
            break
        edges = stored(spark, star_step(edges), label)
    roots = edges.select("v", "v").distinct()
    return edges.union(roots).toDF("node", "component")
