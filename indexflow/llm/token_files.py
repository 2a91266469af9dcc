"""Token ids of a corpus in Arrow stream files that can be mapped into memory.

Each file is one Arrow stream.  Its record batches hold ``ids`` and ``mask``,
both fixed-size lists, so sequence number ``i`` lies at a known place and is
read without copying.  Documents follow one another without gaps; only the last
sequence of a file is padded, and its mask is false there.  The schema's
metadata lists the documents of the file with their numbers of ids.  Spark
writes the files as rows of text, which adds a line feed after the end of the
stream; readers stop before it.  So files can go to every store that Spark
writes to, and a task that is run again replaces its own files.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexflow.llm.columnar import Words, coded, ragged_take, run_starts, stored, text_slices
from indexflow.llm.vocabularies import read_definition, word_encoder

# A file is closed after the document that brings it to this many ids.
FILE_IDS = 4 << 20
BATCH_SEQUENCES = 1024

# White space as the tokenizer's split pattern sees it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNEVEN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]{2}|[\t-\r ]$|\x1f"
PIECES = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


def byte_level_pieces(texts: pa.Array) -> Words:
    """Cut texts where a byte-level tokenizer always starts a new token.

    That is before every single space or line feed between words, so a piece is
    a word with the white space before it.  Encoding the pieces one by one
    gives the ids of the whole text.  Texts with longer white space are cut by
    a regular expression.
    """
    marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x1f "), "\n", "\x1f\n")
    lists = pc.split_pattern(marked, "\x1f")
    uneven = np.flatnonzero(pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False))
    if len(uneven):
        cut = pa.array([PIECES.findall(t) for t in texts.take(pa.array(uneven)).to_pylist()], type=lists.type)
        order = np.arange(len(texts))
        order[uneven] = len(texts) + np.arange(len(uneven))
        lists = pa.concat_arrays([lists, cut]).take(pa.array(order))
    return coded(lists)


def encoded_texts(texts: pa.Array, definition: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, each followed by ``end_id``, and where each text begins."""
    pieces = byte_level_pieces(texts)
    ids, lengths = word_encoder(definition).encode(pieces.vocabulary.to_pylist())
    # The end mark is one more piece after those of each text.
    ids, lengths = np.append(ids, np.uint32(end_id)), np.append(lengths, 1)
    codes = np.insert(pieces.codes.astype(np.int64), pieces.bounds[1:], len(lengths) - 1)
    joined, begins = ragged_take(ids, run_starts(lengths), lengths, codes)
    return joined, begins[pieces.bounds + np.arange(len(pieces.bounds))]


def as_stream(table: pa.Table) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=BATCH_SEQUENCES)
    return sink.getvalue()


def stream_file(ids: np.ndarray, doc_ids: list, lengths: list[int], length: int, place: tuple[int, int]) -> pa.RecordBatch:
    """One file as a row: ids in sequences of ``length``, their mask and the list of documents."""
    padded = np.zeros(-(-len(ids) // length) * length, dtype=ids.dtype)
    padded[: len(ids)] = ids
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (padded, np.arange(len(padded)) < len(ids))]
    documents = as_stream(pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(lengths, pa.int64())}))
    notes = {"part": str(place[0]), "number": str(place[1]), "documents": documents.to_pybytes()}
    content = as_stream(pa.table(columns, names=["ids", "mask"]).replace_schema_metadata(notes))
    return pa.record_batch([pa.array([content.to_pybytes()], pa.binary())], names=["file"])


def open_tokens(source) -> tuple[pa.Table, pa.Table]:
    """Sequences (``ids``, ``mask``) and documents (``doc_id``, ``n_tokens``) of one file.

    ``source`` is the file's content, or a ``pyarrow.memory_map`` of it, which
    leaves the data on disk until a sequence is used.
    """
    with pa.ipc.open_stream(source) as reader:
        table = reader.read_all()
    with pa.ipc.open_stream(table.schema.metadata[b"documents"]) as reader:
        return table, reader.read_all()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, length: int = 2048, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id, text``) with a byte-level tokenizer file and write them to a new folder.

    Documents go to the files in ascending ``doc_id`` order (null first), each
    followed by ``end_id``; file names sort in that order too.  Null text
    counts as empty.  Rows that repeat a ``doc_id`` are written one after
    another.  Ids take two bytes where the vocabulary allows it.  Other columns
    are ignored.
    """
    definition = read_definition(tokenizer)
    narrow = word_encoder(definition).tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        held, doc_ids, lengths = [], [], []
        for rows, texts in text_slices(batches):
            ids, begins = encoded_texts(texts, definition, end_id)
            ids = ids.astype(np.uint16 if narrow else np.uint32)
            held.append(ids)
            doc_ids += rows.column("doc_id").to_pylist()
            lengths += np.diff(begins).tolist()
            if sum(map(len, held)) >= FILE_IDS:
                yield stream_file(np.concatenate(held), doc_ids, lengths, length, (part, number))
                number, held, doc_ids, lengths = number + 1, [], [], []
        if held:
            yield stream_file(np.concatenate(held), doc_ids, lengths, length, (part, number))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(run, "file binary").select(F.col("file").cast("string").alias("value"))
    files.write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files, with ids checksums.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                table, documents = open_tokens(content.as_buffer())
                ids = np.concatenate([c.flatten().to_numpy() for c in table.column("ids").chunks] or [np.zeros(0, np.uint16)]).astype("<u4")
                lengths = documents.column("n_tokens").to_numpy()
                starts = run_starts(lengths)
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(starts, lengths)]
                part, number = (np.full(len(lengths), int(table.schema.metadata[k])) for k in (b"part", b"number"))
                yield pa.record_batch(
                    [pa.array(part), pa.array(number), documents.column("doc_id").combine_chunks().cast("int64"), pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["part", "number", "doc_id", "begin", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(folder).select("content")
    documents = stored(spark, files.mapInArrow(run, "part long, number long, doc_id long, begin long, n_tokens long, ids_crc32 long"), "token-index")
    sizes = documents.groupBy("part", "number").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", "number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    return documents.join(offsets, ["part", "number"]).select("doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
