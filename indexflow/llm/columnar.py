"""Whole-column text handling inside Arrow tasks, and tables written between steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from indexflow.session import new_work_dir

# Text handled at once in a task; a single longer document is handled alone.
SLICE_BYTES = 12 << 20
# Runs of values that are joined at once.
JOINED_RUNS = 200_000


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never costs more than its running tasks.
    """
    path = new_work_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut record batches into runs of rows of bounded text size; null text becomes empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    """Words of several texts: text ``i`` has the codes ``codes[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def coded(lists: pa.ListArray) -> Words:
    """Number the distinct strings of a list column, leaving out empty ones."""
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    empty = pc.index(flat.dictionary, "").as_py()
    if empty >= 0:
        kept = codes != empty
        bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        codes = codes[kept]
    return Words(bounds, codes, flat.dictionary)


def split_words(texts: pa.Array) -> Words:
    """Words are runs of characters other than space and ``\\t\\n\\v\\f\\r``."""
    return coded(pc.ascii_split_whitespace(texts))


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``values[starts[c]:starts[c] + lengths[c]]`` of all codes.

    Returns the joined values and where each run begins in them, with the total
    length as the last entry.
    """
    sizes = lengths[codes]
    bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    joined = np.empty(bounds[-1], dtype=values.dtype)
    for first in range(0, len(codes), JOINED_RUNS):
        part = slice(first, min(first + JOINED_RUNS, len(codes)))
        begin, end = bounds[part.start], bounds[part.stop]
        joined[begin:end] = values[np.arange(begin, end) + np.repeat(starts[codes[part]] - bounds[part], sizes[part])]
    return joined, bounds


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when they are joined."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[:-1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, so that near values are far apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on (fewer results than words)."""
    n = len(word_hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + word_hashes[k : k + n]
    return mixed(total)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on."""
    span, low = 1, values
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row; case and punctuation do not matter.

    Returns the hashes, the text that each belongs to and its place among the
    words of that text as :func:`split_words` counts them.  Words without a
    letter or digit are left out.
    """
    words = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{N}]+", "")
    hashes = pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False) if len(plain) else np.zeros(0, np.uint64)
    real = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)[words.codes]
    sizes = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words.codes)) - np.repeat(words.bounds[:-1], sizes)
    return hashes[words.codes][real], owner[real], place[real]
