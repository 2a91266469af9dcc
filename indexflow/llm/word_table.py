"""Byte-pair encoding and decoding through a table of distinct words.

Encoding works word by word, and a corpus repeats its words, so each distinct
word is encoded once.  Documents are cut into blocks of bounded size.  A block
keeps, per document, the numbers of its words, and sends its distinct words to
the word table, which is dealt out by word.  There equal words of all blocks
meet, are encoded once, and their ids go back to each block by word number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm.columnar import ragged_take, run_starts, split_words, stored, text_slices
from indexflow.llm.vocabularies import pieces_by_id, read_definition, word_encoder

# Text of one block, and words of the documents that are put together at once.
BLOCK_BYTES = 32 << 20
JOINED_WORDS = 400_000
# Words of blocks, in bytes, that a task encodes at once, however many blocks share a bucket.
HELD_BYTES = 24 << 20
# Rows with documents sort after the rows with their words' ids.
DOCUMENTS = 1 << 30


def packed(numbers: np.ndarray) -> bytes:
    """Integers below 2**32, compressed with their lowest bytes first, then the next ones."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return squeezed(planes.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(stretched(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def stretched(data: bytes) -> bytes:
    return pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def cut_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows of two kinds per block: its documents as word numbers, and its distinct words by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, (rows, texts) in enumerate(text_slices(batches, max_bytes=BLOCK_BYTES)):
            words = split_words(texts)
            # Frequent words get small numbers, which compress well.  Words that
            # occur once come last, in the order of the text, so all are written as 0.
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
            written = np.zeros(len(counts), dtype=np.int64)
            repeated = np.count_nonzero(counts > 1)
            written[order[:repeated]] = np.arange(1, repeated + 1)
            vocabulary = words.vocabulary.take(pa.array(order))
            bucket = pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(buckets) if len(order) else order
            places = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[places])) + 1
            groups = [g for g in np.split(places, cuts) if len(g)]
            schema = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("words", pa.binary()), ("numbers", pa.binary()), ("doc_ids", pa.list_(rows.schema.field("doc_id").type)), ("sizes", pa.binary())])
            block = (part << 32) + number
            yield pa.RecordBatch.from_pylist(
                [{"block": block, "bucket": DOCUMENTS, "numbers": packed(written[words.codes]), "doc_ids": rows.column("doc_id").to_pylist(), "sizes": packed(np.diff(words.bounds))}], schema
            )
            for group in groups:
                yield pa.record_batch(
                    [pa.array([block]), pa.array([int(bucket[group[0]])], pa.int32()), pa.array([squeezed("\n".join(vocabulary.take(pa.array(group)).to_pylist()).encode())]), pa.array([packed(np.diff(group, prepend=0))]), pa.nulls(1, schema[4].type), pa.nulls(1, pa.binary())],
                    schema=schema,
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"block long, bucket int, words binary, numbers binary, doc_ids array<{id_type}>, sizes binary")


def encode_words(words: DataFrame, definition: str) -> DataFrame:
    """Ids of the words of each (block, bucket) row.

    A task goes through a bucket in slices of bounded size.  The encoder remembers
    the words of earlier slices, so a word is encoded once as long as it keeps it.
    """
    most = HELD_BYTES

    def encoded(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        lists = [stretched(w.as_py()).decode().split("\n") for w in table.column("words")]
        flat = pa.array([w for words in lists for w in words], pa.string()).dictionary_encode()
        ids, lengths = word_encoder(definition).encode(flat.dictionary.to_pylist())
        starts, codes, done = run_starts(lengths), flat.indices.to_numpy(), 0
        for k, words in enumerate(lists):
            own = codes[done : done + len(words)]
            done += len(words)
            joined, _ = ragged_take(ids, starts, lengths, own)
            row = table.slice(k, 1).combine_chunks().select(["block", "bucket", "numbers"])
            yield from row.append_column("lengths", pa.array([packed(lengths[own])])).append_column("ids", pa.array([packed(joined)])).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for k, words in enumerate(batch.column("words")):
                # The length before compression comes first.
                own = int.from_bytes(words.as_buffer()[:8].to_pybytes(), "little")
                if held and size + own > most:
                    yield from encoded(held)
                    held, size = [], 0
                held.append(batch.slice(k, 1))
                size += own
        if held:
            yield from encoded(held)

    ordered = words.select("block", "bucket", "words", "numbers").repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(run, "block long, bucket int, numbers binary, lengths binary, ids binary")


def encode_and_decode(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Ids and decoded text of every row of ``docs`` (``doc_id, text``).

    ``tokenizer`` is a tokenizer file that drops white space between words, so
    that a text's ids are those of its words in a row.  Decoding looks every id
    up in the id-to-piece table of the vocabulary (bounded by the tokenizer
    file, so every task has it whole) and puts one space between pieces.

    Returns ``doc_id, ids`` (binary, little-endian unsigned 32-bit integers)
    and ``decoded``.  Null text counts as empty: no ids, empty text.  Rows that
    repeat a ``doc_id`` each get a row.  Other columns are ignored.
    """
    definition = read_definition(tokenizer)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(spark, cut_blocks(docs, buckets), "word-blocks")
    ids = encode_words(blocks.where(F.col("bucket") != DOCUMENTS), definition)
    documents = blocks.where(F.col("bucket") == DOCUMENTS).select("block", "bucket", "numbers", "doc_ids", "sizes")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array([p + " " for p in pieces_by_id(definition)], pa.binary())
        piece_starts = pieces.buffers()[1]
        piece_starts = np.frombuffer(piece_starts, np.int32)[: len(pieces) + 1].astype(np.int64)
        piece_bytes, piece_lengths = np.frombuffer(pieces.buffers()[2], np.uint8), np.diff(piece_starts)
        numbers, lengths, joined = [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != DOCUMENTS:
                    numbers.append(np.cumsum(unpacked(row["numbers"]), dtype=np.int64))
                    lengths.append(unpacked(row["lengths"]))
                    joined.append(unpacked(row["ids"]))
                    continue
                ids = np.concatenate([np.zeros(0, np.uint32), *joined])
                size, place = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (lengths, numbers))
                word_starts, word_lengths = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
                word_starts[place], word_lengths[place] = run_starts(size), size
                numbers, lengths, joined = [], [], []
                codes, sizes = unpacked(row["numbers"]).astype(np.int64) - 1, unpacked(row["sizes"]).astype(np.int64)
                once = np.flatnonzero(codes < 0)
                codes[once] = len(place) - len(once) + np.arange(len(once))
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                first = 0
                while first < len(sizes):
                    last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + JOINED_WORDS, side="right")) - 1)
                    found, begins = ragged_take(ids, word_starts, word_lengths, codes[bounds[first] : bounds[last]])
                    text, marks = ragged_take(piece_bytes, piece_starts, piece_lengths, found)
                    cuts = begins[bounds[first : last + 1] - bounds[first]]
                    data, text = found.astype("<u4").tobytes(), text.tobytes()
                    yield pa.record_batch(
                        [
                            pa.array(row["doc_ids"][first:last], batch.schema.field("doc_ids").type.value_type),
                            pa.array([data[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                            pa.array([text[marks[a] : max(marks[a], marks[b] - 1)] for a, b in zip(cuts, cuts[1:])], pa.binary()).cast(pa.string()),
                        ],
                        names=["doc_id", "ids", "decoded"],
                    )
                    first = last

    together = ids.unionByName(documents, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "bucket")
    return together.mapInArrow(run, f"doc_id {id_type}, ids binary, decoded string")
