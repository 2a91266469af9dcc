"""Encodings against the tokenizer itself, token files round trip, language accuracy."""

from __future__ import annotations

import glob
import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from indexflow.llm import language, token_files, word_table
from indexflow.llm.queries import encoding_digests
from indexflow.llm.vocabularies import read_definition, tokenizer_path, word_encoder
from tests.llm.texts import documents, odd_documents, prose


def as_bytes(ids):
    return np.array(ids, dtype="<u4").tobytes()


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    mixed = odd_documents(spark)
    return mixed.select("doc_id", "text").union(spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 100", "text"))


def test_word_table_encodes_and_decodes_like_the_tokenizer(spark, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    for r in texts.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((r["doc_id"], len(ids), hashlib.sha256(as_bytes(ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, encoding_digests(spark, texts).collect())) == sorted(expected)


def test_small_blocks_give_the_same_encoding(spark, texts, monkeypatch):
    monkeypatch.setattr(word_table, "JOINED_WORDS", 50)
    path = tokenizer_path("word_bpe_49k.json")
    whole = word_table.encode_and_decode(spark, texts, path).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, word_table.encode_and_decode(spark, texts.repartition(7), path).collect()))


def test_a_bucket_is_encoded_in_slices(spark, texts, monkeypatch):
    path = tokenizer_path("word_bpe_49k.json")
    whole = sorted(map(tuple, word_table.encode_and_decode(spark, texts.repartition(9), path).collect()))
    monkeypatch.setattr(word_table, "HELD_BYTES", 1000)
    assert sorted(map(tuple, word_table.encode_and_decode(spark, texts.repartition(9), path).collect())) == whole


def test_token_files_hold_all_ids_in_order(spark, texts, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    token_files.write_token_files(texts, tokenizer_path("byte_bpe_50k.json"), f"{tmp_path}/files", length=64)
    got = sorted(map(tuple, token_files.read_token_files(spark, f"{tmp_path}/files").collect()))
    start, expected, stream = 0, [], []
    for r in sorted(texts.collect(), key=lambda r: r["doc_id"]):
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        expected.append((r["doc_id"], start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
        stream += ids
    assert got == sorted(expected)
    # The same ids, from sequences in mapped files.
    read = []
    for path in sorted(glob.glob(f"{tmp_path}/files/part-*")):
        table, _ = token_files.open_tokens(pa.memory_map(path))
        for ids, mask in zip(table["ids"].chunks, table["mask"].chunks):
            assert ids.type.list_size == 64
            read += ids.flatten().filter(mask.flatten()).to_pylist()
    assert read == stream


def test_single_words_are_encoded_like_the_tokenizer():
    path, rng = tokenizer_path("byte_bpe_50k.json"), random.Random(4)
    letters = [chr(c) for c in (10, *range(32, 127), *range(0xA1, 0x250))] + list("'s 't're _ 12²½ªº") * 20 + ["文", "\u2019"]
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) for _ in range(20_000)] + ["a<|endoftext|>b"]
    tokenizer, expected = Tokenizer.from_file(path), []
    for word in words:
        expected += tokenizer.encode(word, add_special_tokens=False).ids
    assert word_encoder(read_definition(path)).encode(words)[0].tolist() == expected


SYLLABLES = {"aa": ("le", "que", "ou", "eau", "re"), "bb": ("sch", "ung", "ein", "er", "te"), "cc": ("th", "ing", "er", "on", "ly")}


def test_languages_of_held_out_texts(spark):
    langs = [lang for lang in SYLLABLES for _ in range(40)]
    docs = documents(spark, [prose(k, 5 + k % 40, SYLLABLES[lang]) for k, lang in enumerate(langs)], langs=langs)
    model = language.train(spark, docs.where("doc_id % 3 != 0"), tokenizer_path("piece_bpe_32k.model"))
    got = {r["doc_id"]: r for r in language.predict(docs, model).collect()}
    right = [got[k]["lang_pred"] == lang for k, lang in enumerate(langs) if k % 3 == 0]
    assert sum(right) >= 0.95 * len(right) and all(0 < r["score"] <= 1 for r in got.values())


def test_word_score_sums_all_segmentations(spark):
    docs = documents(spark, [prose(k, 30) for k in range(4)], langs=["aa", "aa", "bb", "bb"])
    model = language.train(spark, docs, tokenizer_path("piece_bpe_32k.model"))

    def number(piece):
        found = dict(language.find_pieces(language.matrix([piece], len(piece)), model.pieces))
        k = found[len(piece)][0, 0] if len(piece) in found else model.pieces.count + 1
        return min(k, model.pieces.count) if len(piece) == 1 else k

    def total(rest):
        return 1.0 if not rest else sum(model.probabilities[number(rest[:k])] * total(rest[k:]) for k in range(1, len(rest) + 1))

    words = ["thering", "on", "ж文", "x", "tion" * 9]
    scores = language.word_scores(words, model)
    for word, score in list(zip(words, scores))[:4]:
        assert np.allclose(np.exp(score), total(language.START + word))


def test_long_words_are_scored_over_all_their_letters(spark):
    docs = documents(spark, [prose(k, 30) + " " + "ering" * 30 for k in range(4)], langs=["aa", "aa", "bb", "bb"])
    model = language.train(spark, docs, tokenizer_path("piece_bpe_32k.model"))
    numbers = {}

    def number(piece):
        if piece not in numbers:
            found = dict(language.find_pieces(language.matrix([piece], len(piece)), model.pieces))
            k = found[len(piece)][0, 0] if len(piece) in found else model.pieces.count + 1
            numbers[piece] = min(k, model.pieces.count) if len(piece) == 1 else k
        return numbers[piece]

    words = [("ering" * 60)[:n] for n in (30, 31, 32, 33, 62, 63, 64, 65, 100, 200)] + ["ж" * 70, "on"]
    for word, score in zip(words, language.word_scores(words, model)):
        # Logarithms of the sums up to each letter.
        text, sums = language.START + word, [np.zeros(len(model.languages))]
        for end in range(1, len(text) + 1):
            with np.errstate(divide="ignore"):
                ways = [sums[end - k] + np.log(model.probabilities[number(text[end - k : end])]) for k in range(1, min(end, language.PART) + 1)]
            sums.append(np.logaddexp.reduce(ways))
        assert np.allclose(score, sums[-1])


def test_language_of_odd_texts(spark):
    docs = odd_documents(spark)
    for labelled in (docs, docs.withColumn("lang", docs["source"])):
        model = language.train(spark, labelled, tokenizer_path("piece_bpe_32k.model"))
        got = language.predict(docs, model).collect()
        assert len(got) == docs.count()
        assert {r["lang_pred"] for r in got if r["doc_id"] in (0, 1, 2)} == {"und"}
        assert {r["lang_pred"] for r in got if r["doc_id"] in (3, 7, 11)} == {model.languages[0] if model.languages else "und"}
