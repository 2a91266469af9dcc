"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm.columnar import stored, text_slices
from indexflow.llm.components import connected_components
from indexflow.llm.groups import links_in_groups

# For each byte, its eight bits spread over the eight bytes of an integer, so that sums of up to 255 count bits.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingle hashes.

    Shingles are ``shingle`` words in a row after lower-casing A-Z, joined by a
    space and hashed by XXH64 with seed 42.  A text with fewer words is one
    shingle, a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42) if words else 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), dtype="<u8", count=len(words) - shingle + 1)
    lanes = SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    counts = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = np.array([fingerprint(t, shingle) for t in texts.cast("binary").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, bits long")


def near_links(values: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links that join all of the distinct ``bits`` that differ in at most three bits.

    Fingerprints are cut into two halves, fewer than the number of differing
    bits would need for an equal half, so one half differs in one bit at most.
    Each half is indexed 32 times with one bit left out; two halves that differ
    in one bit are equal where that bit is left out.  Fingerprints that share
    such a signature are compared bit by bit.

    Returns ``a, b``: enough of the links to connect what the full set connects.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("two halves with one bit left out find at most three differing bits")
    halves = [F.col("bits").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("bits", 32)]
    signatures = [halves[s].bitwiseAND(0xFFFFFFFF ^ (1 << b)) + F.lit((s * 32 + b) << 32) for s in range(2) for b in range(32)]
    variants = values.select("bits", F.explode(F.array(*signatures)).alias("signature"))

    def near(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        bits = rows.column("bits").to_numpy().view(np.uint64)
        return np.bitwise_count(bits[a] ^ bits[b]) <= max_distance

    return links_in_groups(variants, "signature", "bits", near)


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (``doc_id, text``).

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest ``doc_id`` that can
    be reached over links, the document's own included.  Equal fingerprints are
    compared once, however many documents have them.  Null text counts as
    empty; texts without words have fingerprint zero, which links like any
    other.  Rows that repeat a ``doc_id`` each get a row.  Other columns are
    ignored.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits), ``component_id``.
    """
    marked = stored(spark, fingerprints(docs, shingle), "fingerprints")
    values = stored(spark, marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    joined = connected_components(spark, near_links(values.select("bits"), max_distance), "near-fingerprints")
    grouped = values.join(joined.select(F.col("node").alias("bits"), "component"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labels = grouped.select("bits", "component").join(smallest, "component").select("bits", "component_id")
    return marked.join(labels, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
