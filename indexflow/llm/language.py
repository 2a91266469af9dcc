"""Language identification with piece unigrams summed over all segmentations."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm.columnar import split_words, stored, text_slices

# Marks the start of a word, as in the vocabulary.
START = "▁"
# Letters that are looked at together; longer words go on from what came before.
PART = 32
# Probability of a single letter that no piece of the vocabulary has.
UNKNOWN = 1e-7
# Words that are scored in one piece of memory.
ROWS = 4_096
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Pieces by length: sorted hashes and, in the same order, piece numbers."""

    hashes: dict[int, np.ndarray]
    numbers: dict[int, np.ndarray]
    count: int


class Model(NamedTuple):
    languages: list[str]
    pieces: Pieces
    probabilities: np.ndarray  # one row per piece, then the unknown letter, then zeros; one column per language


def matrix(words: list[str], width: int) -> np.ndarray:
    """Code points of words, one row per word, padded with zeros."""
    return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)


def read_pieces(path: str) -> Pieces:
    """Lower-cased pieces of letters from a sentencepiece vocabulary file, each once."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    texts = sorted(t for t in texts if t != START and t.removeprefix(START).isalpha() and len(t) <= PART)
    hashes, numbers = {}, {}
    for length in sorted({len(t) for t in texts}):
        own = np.array([i for i, t in enumerate(texts) if len(t) == length])
        total = np.zeros(len(own), np.uint64)
        for column in matrix([texts[i] for i in own], length).T:
            total = total * FACTOR + column
        order = np.argsort(total)
        hashes[length], numbers[length] = total[order], own[order]
    return Pieces(hashes, numbers, len(texts))


def find_pieces(letters: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the number of the piece that starts at each place (``count + 1``: none)."""
    width = letters.shape[1]
    total = np.zeros_like(letters, dtype=np.uint64)
    for length in range(1, min(width, max(pieces.hashes, default=0)) + 1):
        total = total[:, : width - length + 1] * FACTOR + letters[:, length - 1 :]
        if length in pieces.hashes:
            known = pieces.hashes[length]
            at = np.minimum(np.searchsorted(known, total), len(known) - 1)
            yield length, np.where(known[at] == total, pieces.numbers[length][at], pieces.count + 1)


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words of letters only, in lower case: the text of each word, its number, and the distinct words."""
    words = split_words(texts)
    letters = pc.utf8_lower(pc.replace_substring_regex(words.vocabulary, r"[^\p{L}]+", "")).dictionary_encode()
    numbers = letters.indices.to_numpy(zero_copy_only=False)[words.codes]
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    distinct = letters.dictionary.to_pylist()
    if "" in distinct:
        real = numbers != distinct.index("")
        owner, numbers = owner[real], numbers[real]
    return owner, numbers, distinct


def letter_blocks(words: list[str], reach: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Letters of ``words``, longest first, ``PART`` at a time, each time with up to ``reach`` letters that came before.

    Gives the place where a block begins, the number of earlier letters in it,
    and one row for every word that is long enough to have letters there.
    """
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for place in range(0, int(lengths[0]) if words else 0, PART):
        active, before = int(np.searchsorted(-lengths, -place)), min(place, reach)
        yield place, before, matrix([w[place - before : place + PART] for w in words[:active]], before + min(PART, int(lengths[0]) - place))


def word_scores(words: list[str], model: Model) -> np.ndarray:
    """Log probability of each word in each language, summed over all ways to cut it into pieces."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    order = np.argsort(-lengths, kind="stable")
    scores = np.zeros((len(words), len(model.languages)))
    unknown, probabilities, reach = model.pieces.count, model.probabilities, max(model.pieces.hashes, default=1)
    for begin in range(0, len(order), ROWS):
        rows = order[begin : begin + ROWS]
        sizes = lengths[rows]
        forward = np.ones((1, len(rows), len(model.languages)))
        for place, before, letters in letter_blocks([START + words[i] for i in rows], reach):
            found = dict(find_pieces(letters, model.pieces))
            found[1] = np.where(found[1] > unknown, unknown, found[1]) if 1 in found else np.full(letters.shape, unknown)
            # For each place, the pieces of every length that end there.
            back = np.array(list(found))
            ending = np.full((letters.shape[1] + 1, len(back), len(letters)), unknown + 1, np.int32)
            for k, (length, numbers) in enumerate(found.items()):
                ending[length:, k] = numbers.T
            # Go on from the sums up to here, scaled so that the last one is 1.
            known = forward[-before - 1 :, : len(letters)]
            scores[rows[: len(letters)]] += np.log(known[-1])
            forward = np.zeros((letters.shape[1] + 1, len(letters), len(model.languages)))
            forward[: before + 1] = known / known[-1]
            for end in range(before + 1, letters.shape[1] + 1):
                active = int(np.searchsorted(-sizes, before - place - end, side="right"))
                forward[end, :active] = np.einsum("krl,krl->rl", forward[end - back, :active], probabilities[ending[end, :, :active]])
            ended = np.flatnonzero(sizes[: len(letters)] <= place + PART)
            scores[rows[ended]] += np.log(forward[sizes[ended] - place + before, ended])
    return scores


def train(spark: SparkSession, labelled: DataFrame, vocabulary: str, max_docs: int = 500) -> Model:
    """Piece probabilities per language from ``labelled`` (``doc_id, text, lang``).

    Per language about ``max_docs`` documents are used, chosen by a hash of
    their ``doc_id``, with their whole texts; the model is as large as the
    vocabulary, whatever the corpus.  A piece counts wherever it occurs in a
    word, and half an occurrence is added to each.  Rows without text or
    language teach nothing.
    """
    pieces = read_pieces(vocabulary)
    reach = max(pieces.hashes, default=1)
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], pieces, np.zeros((pieces.count + 2, 0)))
    rates = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, max_docs / sizes[lang]))])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(chance < rates[F.col("lang")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            owner, numbers, distinct = plain_words(texts)
            langs = rows.column("lang").dictionary_encode()
            own = langs.indices.to_numpy()[owner]
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                times = np.bincount(numbers[own == k], minlength=len(distinct))
                used = np.flatnonzero(times)
                used = used[np.argsort([-len(distinct[i]) for i in used], kind="stable")]
                total = np.zeros(pieces.count + 2)
                for begin in range(0, len(used), ROWS):
                    rows = used[begin : begin + ROWS]
                    for _, before, letters in letter_blocks([START + distinct[i] for i in rows], reach):
                        weight = times[rows[: len(letters)]].astype(float)
                        for length, found in find_pieces(letters, pieces):
                            ending_here = found[:, max(0, before - length + 1) :]
                            total += np.bincount(ending_here.ravel(), np.repeat(weight, ending_here.shape[1]), minlength=len(total))
                seen = np.flatnonzero(total[: pieces.count])
                yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], names=["lang", "piece", "n"])

    counts = chosen.select("text", "lang").mapInArrow(run, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    probabilities = np.full((pieces.count + 2, len(languages)), 0.5)
    np.add.at(probabilities, (counts["piece"].to_numpy(), counts["lang"].map(languages.index).to_numpy(dtype=np.int64)), counts["n"].to_numpy())
    probabilities[pieces.count :] = 0
    probabilities /= probabilities.sum(axis=0)
    probabilities[pieces.count] = UNKNOWN
    return Model(languages, pieces, probabilities)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Language of every row of ``docs`` (``doc_id, text``): ``doc_id, lang_pred, score``.

    A text's score in a language is the product of its words' probabilities;
    ``score`` is the best language's share of the sum over languages, 0 to 1.
    Text that is null or has no letter gives ``und`` and 0, as does everything
    if the model knows no language.  All words of a text count.  Rows that
    repeat a ``doc_id`` each get a row.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, "und"], pa.string())
        for rows, texts in text_slices(batches):
            owner, numbers, distinct = plain_words(texts)
            best, share = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
            if len(owner) and model.languages:
                scores = word_scores(distinct, model)[numbers]
                total = np.stack([np.bincount(owner, s, minlength=len(texts)) for s in scores.T], axis=1)
                real = np.bincount(owner, minlength=len(texts)) > 0
                top = total.argmax(axis=1)
                odds = np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                best, share = np.where(real, top, best), np.where(real, 1 / odds, share)
            yield pa.record_batch([rows.column("doc_id"), names.take(pa.array(best)), pa.array(share)], names=["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")
