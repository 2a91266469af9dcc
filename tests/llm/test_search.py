"""Repeated passages, benchmark leaks, personal data and address rules against plain versions."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from indexflow.llm import decontamination, line_dedup, passages, personal_data, quality_rules, simhash, url_rules, word_table
from indexflow.llm.vocabularies import tokenizer_path
from tests.llm.texts import SCHEMA, documents, odd_documents, prose

BENCHMARK = "item_id long, text string, n string"


def test_shared_passages_are_found_wherever_they_stand(spark):
    passage = " ".join(prose(1, 52).split())
    cut = lambda k: prose(10 + k, 70).split()
    texts = [" ".join([*cut(k)[: 9 * k], passage, *cut(k)[9 * k :]]) for k in range(5)] + [prose(30 + k, 150) for k in range(8)] + [None, ""]
    rows = passages.repeated_passages(spark, documents(spark, texts)).collect()
    assert {r["doc_id"] for r in rows} == set(range(5))
    assert {r["doc_id"] for r in rows if r["removed"]} == set(range(1, 5)) and max(r["n_docs"] for r in rows) == 5
    for r in rows:
        found = " ".join(texts[r["doc_id"]].split()[r["first_word"] : r["last_word"] + 1])
        assert found in passage or r["n_docs"] < 5  # a few paragraphs reach over the passage's ends


def test_near_paragraphs_join_one_passage(spark):
    words = prose(3, 60).replace("\n", " ").split()
    # One changed word near the end leaves most paragraphs as they are.
    texts = [" ".join(words), " ".join([*words[:58], "other", words[59]]), prose(4, 60)]
    rows = passages.repeated_passages(spark, documents(spark, texts)).collect()
    assert {r["doc_id"] for r in rows} == {0, 1}


@pytest.mark.parametrize("length, changed", [(20, None), (30, None), (52, None), (50, 25), (60, 30), (100, 40)])
def test_whole_passages_are_returned(spark, length, changed):
    # Words that no other text has, so that a passage ends exactly where it was pasted.
    texts, expected = [], set()
    for k in range(40):
        shared = [f"p{k}w{i}" for i in range(length)]
        for copy in range(2):
            words = [f"own{k}c{copy}n{i}" for i in range(90)]
            at = (7 * k + 31 * copy) % 90
            inner = [f"new{k}" if copy and i == changed else w for i, w in enumerate(shared)]
            expected.add((len(texts), at, at + length - 1, bool(copy)))
            texts.append(" ".join([*words[:at], *inner, *words[at:]]))
    rows = passages.repeated_passages(spark, documents(spark, texts)).collect()
    assert {(r["doc_id"], r["first_word"], r["last_word"], r["removed"]) for r in rows} == expected and len(rows) == len(expected)
    assert {r["n_docs"] for r in rows} == {2}


def test_items_that_repeat_a_common_phrase_are_found(spark):
    phrase = "row row row your boat " * 6
    rest = lambda k, n: " ".join(f"w{k}n{i}" for i in range(n))
    items = [phrase + rest(0, 30)] + [phrase[:44] + rest(k, 60) for k in range(1, 5)]
    benchmark = spark.createDataFrame([(k, t, "x") for k, t in enumerate(items)], BENCHMARK)
    found = decontamination.contaminated(spark, documents(spark, [phrase, rest(9, 50)]), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in found] == [(0, 0, 0.5)]


def test_reordered_benchmark_items_are_found(spark):
    items = [prose(100 + k, 40).replace("\n", " ") for k in range(6)] + [None, "too short", prose(100, 40)]
    halves = items[1].split(" ")
    reordered = " ".join([*halves[20:], prose(5, 9), *halves[:20]])
    quarter = " ".join(items[2].split(" ")[:9])
    texts = [prose(1, 50) + " " + items[0].upper() + " " + prose(2, 50), reordered, f"{prose(6, 60)} {quarter} {prose(7, 60)}", prose(8, 200), None, items[3] + " " + items[4]]
    benchmark = spark.createDataFrame([(k, t, "x") for k, t in enumerate(items)], BENCHMARK)
    got = {(r["doc_id"], r["item_id"]): r for r in decontamination.contaminated(spark, documents(spark, texts), benchmark).collect()}
    assert set(got) == {(0, 0), (0, 8), (1, 1), (5, 3), (5, 4)}
    assert got[0, 0]["coverage"] == 1 and got[1, 1]["n_tiles"] == 2


def test_short_items_are_compared_as_a_whole(spark):
    benchmark = spark.createDataFrame([(k, t, "x") for k, t in enumerate(["Too short!", "yes", "one two three four", "", "yes no"])], BENCHMARK)
    texts = ["too short", "It is too short, yes.", "Yes", "one two three four", "one two three four five", "", "no yes", "two three four"]
    got = decontamination.contaminated(spark, documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in got} == {(0, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0)} and len(got) == 3


def plain_tiles(item, doc, length):
    """Mark the longest common run of unmarked words again and again."""
    taken_i, taken_j, tiles = set(), set(), []
    while True:
        best = (0,)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and i + n not in taken_i and j + n not in taken_j:
                    n += 1
                best = max(best, (n, -i, -j))
        if best[0] < length:
            return sorted(tiles)
        n, i, j = best[0], -best[1], -best[2]
        tiles.append((i, j, n))
        taken_i.update(range(i, i + n))
        taken_j.update(range(j, j + n))


@pytest.mark.parametrize("seed", range(12))
def test_tiles_match_a_plain_search(seed):
    rng = random.Random(seed)
    item, doc = ([rng.choice("abc") for _ in range(n)] for n in (18, 40))
    grams = lambda words: [(k, hash(tuple(words[k : k + 3]))) for k in range(len(words) - 2)]
    assert sorted(decontamination.tile(grams(item), grams(doc), 3)) == plain_tiles(item, doc, 3)


def plain_spans(text):
    """The four patterns as they are defined, with Python's own search."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    check = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and check(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, m.end()) for k, (_, p, fits) in enumerate(patterns) for m in re.finditer(p, text) if fits(m)]
    return sorted(found)


# Made-up addresses and numbers; the card number is the usual test number.
PERSONAL = ["ann.b@mail.example.com or x@y", "4111 1111 1111 1111, 4111-1111-1111-1112", "call +1 (988) 555-2485 12.", "1.2.3.4.5.6.7.8 and 300.1.1.1 192.168.001.010", "a@b.c@d.e..f@@g.h", "é +44 20 7946 0958"]


def test_plain_personal_data_matches_the_patterns(spark):
    rng = random.Random(5)
    noise = ["".join(rng.choice("1239.@+- ()ab4") for _ in range(60)) for _ in range(400)]
    texts = [*PERSONAL, *noise, None, ""]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        spans = plain_spans(text or "")
        assert got[k]["plain_spans"] == personal_data.joined(spans), text
        assert [got[k][f"n_{kind}"] for kind in personal_data.KINDS] == [sum(s[1] == j for s in spans) for j in range(4)]


@pytest.mark.parametrize(
    "text, hidden",
    [
        ("write to ann at example dot com today", "ann at example dot com"),
        ("write to ann [at] mail (dot) example [dot] com!", "ann [at] mail (dot) example [dot] com"),
        ("mail аnn＠еxample.com now", "аnn＠еxample.com"),
        ("call + one nine eight eight five five five two four eight five ok", "+ one nine eight eight five five five two four eight five"),
        ("card four one one one 1111 1111 1111, thanks", "four one one one 1111 1111 1111"),
        # Made-up numbers with other dashes, with one spelled digit, and with figures between spelled ones.
        ("card 4111–1111–1111–1111, thanks", "4111–1111–1111–1111"),
        ("call +1‐988‑555–2485 ok", "+1‐988‑555–2485"),
        ("card 4111 1111 1111 111 one, thanks", "4111 1111 1111 111 one"),
        ("card four 111 one 111 one 111 one 111, thanks", "four 111 one 111 one 111 one 111"),
        ("host 10.one.2.3 is up", "10.one.2.3"),
    ],
)
def test_disguised_data_is_reported_where_it_stands(spark, text, hidden):
    text = text.replace("+ one", "+one")
    hidden = hidden.replace("+ one", "+one")
    row = personal_data.find_personal_data(documents(spark, [text])).first()
    assert row["plain_spans"] == ""
    assert [text[int(a) : int(b)] for _, a, b in (s.split(":") for s in row["spans"].split(",") if s)] == [hidden]


def test_every_text_with_disguised_data_shows_signs_of_it():
    # Made-up identifiers, with random characters replaced by disguises.
    rng = random.Random(8)
    swaps = {str(d): [f" {name} ", f"{name}-", name.upper(), f"\xa0{name}\u2003"] for name, d in personal_data.DIGITS.items()}
    swaps |= {"@": [" at ", "[at]", "(\xa0AT )"], ".": [" dot ", "\xa0dot\x0b", "{dot}"]}
    for seen, usual in personal_data.TRANSLATION.items():
        swaps.setdefault(usual, []).append(chr(seen))
    texts = []
    for _ in range(6000):
        text = rng.choice(["4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (988) 555-2485", "10.1.2.3", "ann-b@ex-ample.com"])
        chosen = {rng.randrange(len(text)) for _ in range(rng.randint(1, 4))}
        texts.append("see " + "".join(rng.choice(swaps.get(c, [c])) if k in chosen else c for k, c in enumerate(text)) + " ok")
    signs = pc.match_substring_regex(pa.array(texts), personal_data.SIGNS).to_pylist()
    hidden = [bool(set(personal_data.find_disguised(t)) - set(personal_data.find_plain(t))) for t in texts]
    assert sum(hidden) > 1000 and [t for t, h, s in zip(texts, hidden, signs) if h and not s] == []


def test_letters_that_only_fold_to_a_spelled_digit_are_no_digit():
    assert personal_data.rewrite("ſix fıve Six")[0] == "ſix fıve 6"


def test_clean_prose_has_no_personal_data(spark, small_dir):
    docs = documents(spark, ["look at the red dot there", "one two three", "It was at home. Dot com was a boom.", prose(1, 500)])
    assert [r["spans"] for r in personal_data.find_personal_data(docs).collect()] == [""] * 4


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("a.com", "/", "block"), ("b.a.com", "/fr/", "allow"), ("b.a.com", "/fr/x/", "block")]


def plain_verdict(url):
    m = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), h + p, a) for h, p, a in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_url_verdicts_match_a_plain_search(spark):
    rng = random.Random(3)
    hosts = ["example.org", "m.example.org", "xexample.org", "org", "A.com", "b.a.com", "c.b.a.com", "com", "net", "", "x.y.z.b.a.com.", "ORG"]
    paths = ["", "/", "/es/1", "/en/12", "/en/2", "/fr/", "/fr/x/1", "/fr", "/FR/", "/es/?a=/fr/", "?x://y/", "#/es/"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)] + [None, "", "no address", "a://b://c/es/"]
    pages = spark.createDataFrame([(k, u, "x", 1) for k, u in enumerate(urls)], "page_id long, url string, key string, row int").repartition(5)
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(spark, pages, rules).collect()}
    assert got == {k: plain_verdict(u) for k, u in enumerate(urls)}
    assert url_rules.judge_urls(spark, pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(spark, pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls)


OPERATORS = {
    "passages": lambda spark, docs: passages.repeated_passages(spark, docs),
    "leaks": lambda spark, docs: decontamination.contaminated(spark, docs, docs.selectExpr("doc_id as item_id", "text", "n")),
    "personal": lambda spark, docs: personal_data.find_personal_data(docs),
    "quality": lambda spark, docs: quality_rules.judge_documents(spark, docs),
    "lines": lambda spark, docs: line_dedup.drop_spread_lines(spark, docs),
    "near": lambda spark, docs: simhash.near_duplicates(spark, docs),
    "encoding": lambda spark, docs: word_table.encode_and_decode(spark, docs, tokenizer_path("word_bpe_49k.json")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_and_odd_tables(spark, name):
    assert OPERATORS[name](spark, spark.createDataFrame([], SCHEMA)).count() == 0
    docs = odd_documents(spark)
    n = OPERATORS[name](spark, docs).count()
    assert name in ("passages", "leaks") or n == docs.count()
