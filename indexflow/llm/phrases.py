"""Collocations: phrases that are much more frequent than their parts let expect.

Each task builds an index of its words from two suffix orders, one of the text and
one of the reversed text, as the Burrows-Wheeler transform uses them.  A phrase is an
interval in both.  Putting a word in front of it gives a smaller interval in both, so
all phrases are found with their counts and neighbours without hashing any phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexflow.llm.columnar import coded, mixed, stored, text_slices
from indexflow.llm.hash_filter import hash_filter, may_hold

LONGEST = 5
# Words that one index covers, about 150 MB while it is built.
INDEX_WORDS = 800_000
# Text that is cut into words at once.
SPLIT_BYTES = 2 << 20
# Capitals become small letters, tabs become spaces, and a new line ends a piece.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b" " + b"\n" * 9)


class Tokens(NamedTuple):
    """Words of texts in a row; code 0 stands between pieces."""

    codes: np.ndarray
    names: pa.Array  # language and word of each code, from 1 on, with a tab between them
    hashes: np.ndarray  # of the names; 0 for code 0


def plain(texts: pa.Array) -> pa.Array:
    """Texts with small letters, spaces only between words and new lines only between pieces."""
    data = texts.cast(pa.large_string())
    offsets, values = data.buffers()[1], data.buffers()[2]
    changed = values.to_pybytes().translate(PLAIN) if values is not None else b""
    return pa.Array.from_buffers(pa.large_string(), len(data), [None, offsets, pa.py_buffer(changed)], offset=data.offset)


def tokens(texts: pa.Array, languages: pa.Array) -> Tokens:
    words = coded(pc.split_pattern(pc.replace_substring(plain(texts), "\n", " \n "), " "))
    tongue = languages.dictionary_encode()
    sizes = np.diff(words.bounds)
    count = len(words.vocabulary) + 1
    # Every text ends a piece.
    both = np.insert(words.codes + 1, words.bounds[1:], 0)
    owner = np.repeat(tongue.indices.to_numpy(), sizes + 1)
    end = pc.index(words.vocabulary, "\n").as_py() + 1
    inside = (both != 0) & (both != end)
    kinds, codes = np.unique(owner[inside] * np.int64(count) + both[inside], return_inverse=True)
    made = np.zeros(len(both), np.int64)
    made[inside] = codes + 1
    named = [tongue.dictionary.cast(pa.large_string()).take(pa.array(kinds // count)), words.vocabulary.cast(pa.large_string()).take(pa.array(kinds % count - 1))]
    names = pc.binary_join_element_wise(*named, pa.scalar("\t", pa.large_string()))
    hashes = pd.util.hash_array(names.to_numpy(zero_copy_only=False), categorize=False) if len(names) else np.zeros(0, np.uint64)
    return Tokens(made, names, np.concatenate([np.zeros(1, np.uint64), hashes]))


def joined(found: np.ndarray) -> np.ndarray:
    """Hashes of runs of words from those of runs that are one word shorter, which stand side by side in the last axis."""
    return mixed(found[..., :-1] * np.uint64(0x9E3779B97F4A7C15) + found[..., 1:])


def without_gaps(codes: np.ndarray) -> np.ndarray:
    """``codes`` with a single 0 between pieces, none in front and one at the end."""
    codes = np.append(codes, 0)
    return codes[(codes > 0) | (np.append(0, codes)[:-1] > 0)]


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Places of ``codes`` in order of the ``LONGEST`` codes from there on, or more."""
    rank, span = np.unique(codes, return_inverse=True)[1], 1
    while span < LONGEST:
        ahead = np.append(rank[span:] + 1, np.zeros(min(span, len(rank)), np.int64))
        rank = np.unique(rank * (len(codes) + 2) + ahead, return_inverse=True)[1]
        span *= 2
    return np.argsort(rank, kind="stable")


class Phrases(NamedTuple):
    """Phrases of one length as intervals of both orders."""

    low: np.ndarray
    back_low: np.ndarray
    size: np.ndarray


def only(values: np.ndarray, low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The value that fills the whole interval, or 0."""
    if not len(low):
        return low
    ends = np.column_stack([low, low + size]).ravel()
    padded = np.append(values, 0)
    least, most = (f.reduceat(padded, ends)[::2] for f in (np.minimum, np.maximum))
    return np.where(least == most, least, 0)


def frequent_parts(codes: np.ndarray, likely: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All phrases of two to ``LONGEST`` words in ``codes``, which end with a 0, that hold no 0.

    ``likely`` may say which phrases, one row of words each, are worth keeping; others are
    left out and not made longer.  Yields, for each length, the words of the phrases (one row each), their counts, and
    the word that stands before, and behind, every occurrence (0 if there are several).
    """
    order, back = suffix_order(codes), suffix_order(codes[::-1])
    n = len(codes)
    before = codes[order - 1]
    before[order == 0] = 0
    behind = codes[::-1][back - 1]
    behind[back == 0] = 0
    # How many codes are smaller, and how many equal ones come before a place.
    ranks = np.sort(before * np.int64(n + 1) + np.arange(n))
    counts = np.bincount(codes)
    words = np.flatnonzero(counts)
    words = words[words > 0]
    low = (np.cumsum(counts) - counts)[words]
    now = Phrases(low, low, counts[words])
    for length in range(2, LONGEST + 1):
        # Every phrase with each word that stands before it.
        inner = np.arange(now.size.sum()) - np.repeat(np.cumsum(now.size) - now.size, now.size)
        owner = np.repeat(np.arange(len(now.size)), now.size)
        kinds, size = np.unique(owner * np.int64(codes.max(initial=0) + 1) + before[now.low[owner] + inner], return_counts=True)
        owner, word = np.divmod(kinds, codes.max(initial=0) + 1)
        smaller = np.cumsum(size) - size
        smaller -= smaller[np.searchsorted(owner, owner)]
        kept = word > 0
        owner, word, size, smaller = owner[kept], word[kept], size[kept], smaller[kept]
        now = Phrases(np.searchsorted(ranks, word * np.int64(n + 1) + now.low[owner]), now.back_low[owner] + smaller, size)
        if not len(size):
            return
        phrases = codes[order[now.low][:, None] + np.arange(length)]
        if likely is not None:
            kept = likely(phrases)
            now, phrases = Phrases(*(x[kept] for x in now)), phrases[kept]
        yield phrases, now.size, only(before, now.low, now.size), only(behind, now.back_low, now.size)


def mine_phrases(spark: SparkSession, docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The strongest collocations of every language in ``docs`` (``text, lang``).

    Capitals A-Z count as small letters.  Texts are cut into pieces at ``. , ; : ! ?`` and
    line ends, and those into words at spaces and tabs.  A phrase has two to five words of a
    piece and occurs ``least`` times or more, overlaps included.  Cut after some word, its
    score is ``floor(1000 * a * n / (l * r))``: ``a`` counts the phrase, ``l`` and ``r`` its
    two parts and ``n`` all words of the language.  The lowest cut counts, of equal ones the
    first.  Phrases that only ever occur inside the same longer phrase of up to five words are
    left out.  All counts are exact and cover all texts.

    Returns the ``top`` phrases of each language by score, then ``a``, then text: ``lang,
    rank, phrase, a, l, r, n, score``.  Null texts are empty and documents without a language
    count as ``und``.  Repeated rows count each time.  Other columns are ignored.
    """
    slim = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
        for rows, texts in text_slices(batches, max_bytes=SPLIT_BYTES):
            yield tokens(texts, rows.column("lang"))

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            yield pa.record_batch([part.names.cast(pa.string()), pa.array(part.hashes[1:].view(np.int64)), pa.array(np.bincount(part.codes, minlength=len(part.names) + 1)[1:])], names=["word", "hash", "a"])

    words = slim.mapInArrow(word_counts, "word string, hash long, a long").groupBy("word").agg(F.first("hash").alias("hash"), F.sum("a").alias("a"))
    # Only the language could hold a tab of its own.
    words = words.withColumn("phrase", F.substring_index("word", "\t", -1)).withColumn("lang", F.expr("left(word, length(word) - length(phrase) - 1)"))
    words = stored(spark, words.select("lang", "phrase", "hash", "a"), "word-counts")
    common_words = hash_filter(words.where(F.col("a") >= least).select("hash"))

    def linked(part: Tokens, links: np.ndarray | None = None) -> np.ndarray:
        """Codes without rare words, cut by a 0 wherever two neighbours are rarely so."""
        codes = without_gaps(np.where(may_hold(common_words, part.hashes)[part.codes], part.codes, 0))
        if links is None:
            return codes
        codes = np.insert(codes, np.flatnonzero(~may_hold(links, joined(part.hashes[codes]))) + 1, 0)
        # Words that are cut off on both sides are in no phrase.
        beside = np.concatenate([[0], codes, [0]])
        return without_gaps(np.where((beside[:-2] > 0) | (beside[2:] > 0), codes, 0))

    # A run can only be frequent if all pairs in it are.  Pairs are counted first, and all longer runs at
    # once with what those left over, as cutting texts into words again takes longer than counting.
    def counted(lengths: range, links: np.ndarray | None = None) -> DataFrame:
        """Frequent runs: their hash, those of all but the last and all but the first word, and their count."""

        def run_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in sliced(batches):
                codes = linked(part, links)
                found, whole = part.hashes[codes], codes > 0
                for length in range(2, lengths.stop):
                    shorter, found, whole = found, joined(found), whole[:-1] & whole[1:]
                    if length in lengths:
                        place = np.flatnonzero(whole)
                        _, one, counts = np.unique(found[place], return_index=True, return_counts=True)
                        yield pa.record_batch([pa.array(shorter[place[one] + k].view(np.int64)) for k in (0, 1)] + [pa.array(counts)], names=["first", "rest", "a"])

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = np.column_stack([batch.column(c).to_numpy() for c in ("first", "rest")]).view(np.uint64)
                yield batch.append_column("run", pa.array(joined(parts)[:, 0].view(np.int64)))

        runs = slim.mapInArrow(run_counts, "first long, rest long, a long").groupBy("first", "rest").agg(F.sum("a").alias("a"))
        return stored(spark, runs.where(F.col("a") >= least).mapInArrow(hashed, "first long, rest long, a long, run long"), "frequent-runs")

    pairs = counted(range(2, 3))
    links = hash_filter(pairs.select("run"))
    runs = pairs.union(counted(range(3, LONGEST + 1), links))
    # Far more phrases are frequent than are listed, and every index would report them again.
    wanted = hash_filter(listed_runs(spark, words.where(F.col("a") >= least), runs, language_sizes(words), top))

    most = INDEX_WORDS

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, pa.Array]] = []
        for part in sliced(batches):
            codes = linked(part, links)
            # What stands beside a wanted phrase tells whether it is only a part of a longer one.
            near = np.concatenate([[False] * 2, may_hold(wanted, joined(part.hashes[codes])), [False] * 2])
            codes = without_gaps(np.where(near[:-3] | near[1:-2] | near[2:-1] | near[3:], codes, 0))
            used = np.unique(codes[codes > 0])
            if not len(used):
                continue
            renamed = np.searchsorted(used, codes) + 1
            held.append((np.where(codes > 0, renamed, 0), part.names.take(pa.array(used - 1))))
            if sum(len(codes) for codes, _ in held) >= most:
                yield from found_in(held)
                held = []
        if held:
            yield from found_in(held)

    def found_in(held: list[tuple[np.ndarray, pa.Array]]) -> Iterator[pa.RecordBatch]:
        """All phrases of several slices, whose words get common codes first."""
        names = pa.chunked_array([x for _, x in held], pa.large_string()).dictionary_encode().unify_dictionaries()
        vocabulary = names.chunk(0).dictionary
        codes = np.concatenate([np.append(0, chunk.indices.to_numpy() + 1)[codes] for (codes, _), chunk in zip(held, names.chunks)]).astype(np.int64)
        spelled = pc.replace_substring_regex(vocabulary, r"(?s)^.*\t", "")
        languages = pc.replace_substring_regex(vocabulary, r"\t[^\t]*$", "")
        hashes = np.append(np.uint64(0), pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False))

        def likely(phrases: np.ndarray) -> np.ndarray:
            found = hashes[phrases]
            while found.shape[1] > 1:
                found = joined(found)
            return may_hold(wanted, found[:, 0])

        for phrase, count, left, right in frequent_parts(codes, likely):
            text = pc.binary_join_element_wise(*(spelled.take(pa.array(column - 1)) for column in phrase.T), pa.scalar(" ", pa.large_string()))
            near = [spelled.take(pa.array(np.maximum(x - 1, 0), mask=x == 0)).cast(pa.string()) for x in (left, right)]
            yield pa.record_batch([languages.take(pa.array(phrase[:, 0] - 1)).cast(pa.string()), text.cast(pa.string()), pa.array(np.full(len(count), phrase.shape[1])), pa.array(count), *near], names=["lang", "phrase", "length", "a", "left", "right"])

    found = slim.mapInArrow(indexed, "lang string, phrase string, length long, a long, left string, right string")
    # A neighbour word that is the same everywhere makes the phrase a part of a longer one.
    fixed = [((F.count(c) == F.count("*")) & (F.min(c) == F.max(c))).alias(f"fixed_{c}") for c in ("left", "right")]
    phrases = stored(spark, found.groupBy("lang", "phrase").agg(F.first("length").alias("length"), F.sum("a").alias("a"), *fixed).where(F.col("a") >= least), "phrases")
    return ranked(words, phrases, least, top)


def language_sizes(words: DataFrame) -> DataFrame:
    return words.groupBy("lang").agg(F.sum("a").alias("n"))


def listed_runs(spark: SparkSession, words: DataFrame, runs: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """Hashes of the runs with the ``top`` scores of each language, ties included, and of all runs within them.

    ``words`` and ``runs`` are the frequent ones; each run names its two longest parts.
    Runs are told apart by 64-bit hashes, so a phrase could only be missed if two of them were equal.
    """
    none = F.array().cast("array<bigint>")
    shorter = words.select("lang", F.col("hash").alias("run"), F.array("a").alias("lefts"), F.array("a").alias("rights"), none.alias("parts"))
    levels = []
    for _ in range(2, LONGEST + 1):
        # Counts of all first parts and all last parts, by length, end with that of the run.
        left = shorter.select("lang", F.col("run").alias("first"), "lefts", F.col("parts").alias("left_parts"))
        right = shorter.select(F.col("run").alias("rest"), "rights", F.col("parts").alias("right_parts"))
        longer = runs.join(left, "first").join(right, "rest")
        own = [F.concat(c, F.array("a")).alias(c) for c in ("lefts", "rights")]
        shorter = stored(spark, longer.select("lang", "run", "a", *own, F.concat(F.array_union("left_parts", "right_parts"), F.array("run")).alias("parts")), "scored-runs")
        levels.append(shorter)
    inside = runs.select(F.col("first").alias("run"), "a").union(runs.select("rest", "a"))
    whole = reduce(DataFrame.union, levels).join(inside, ["run", "a"], "left_anti").join(F.broadcast(sizes), "lang")
    cuts = "transform(sequence(1, size(lefts) - 1), k -> cast(lefts[k - 1] as decimal(18,0)) * cast(rights[size(lefts) - k - 1] as decimal(18,0)))"
    scored = whole.select("lang", "a", "parts", F.expr(f"cast(a * 1000 as decimal(18,0)) * cast(n as decimal(18,0)) div array_max({cuts})").alias("score"))
    best = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))).where(F.col("rank") <= top)
    return best.select(F.explode("parts").alias("run"))


def ranked(words: DataFrame, phrases: DataFrame, least: int, top: int) -> DataFrame:
    """Score whole phrases by their weakest cut and return the best of each language."""
    candidates = phrases.where((F.col("length") == LONGEST) | ~(F.col("fixed_left") | F.col("fixed_right"))).select("lang", "phrase", "length", "a")
    parts = words.where(F.col("a") >= least).select("lang", "phrase", "a").union(phrases.select("lang", "phrase", "a"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("length") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', int(k))")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count)), ["lang", name])
    cuts = cuts.join(language_sizes(words), "lang")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "n")}
    cuts = cuts.select("lang", "phrase", "length", "a", "n", "k", "l", "r", ((wide["a"] * 1000).cast("decimal(18,0)") * wide["n"]).alias("above"), (wide["l"] * wide["r"]).alias("below"))
    cuts = cuts.withColumn("score", F.expr("above div below"))
    # A phrase without the counts of all its parts was not looked for.
    weakest = cuts.groupBy("lang", "phrase", "length", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.count("*").alias("cuts")).where(F.col("cuts") == F.col("length") - 1)
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    listed = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", best.cast("long")).where(F.col("rank") <= top)
    return listed.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
