"""Mined phrases against a count of all runs of words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from indexflow.llm import phrases
from tests.llm.texts import ODD_TEXTS, documents, prose


def expected(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {q for p, a in often.items() for q in (p[1:], p[:-1]) if found[q] == a}
        rows = []
        for p in often.keys() - inside:
            score, k = min((1000 * found[p] * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -found[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_phrases_match_a_count_of_all_runs(spark):
    texts = [prose(k % 25, 60, ("the", "of")) for k in range(60)] + ["Ab cd EF gh ij kl. ab\tcd ef", "ab cd ef gh ij kl", "É Ab é ab"] * 4 + ODD_TEXTS * 2
    langs = [("en", "de", None)[k % 3] for k in range(len(texts))]
    docs = documents(spark, texts, langs=langs).repartition(5)
    for least, top in ((4, 2000), (12, 7)):
        got = sorted(map(tuple, phrases.mine_phrases(spark, docs, least, top).collect()))
        assert got and got == expected(zip(texts, langs), least, top)


def test_several_indexes_are_summed(spark, monkeypatch):
    texts = [prose(k % 9, 80, ("one", "two")) for k in range(40)]
    monkeypatch.setattr(phrases, "INDEX_WORDS", 50)
    got = sorted(map(tuple, phrases.mine_phrases(spark, documents(spark, texts), 5).collect()))
    assert got == expected([(t, None) for t in texts], 5, 2000)


def test_indexes_report_only_phrases_that_can_be_listed(spark, monkeypatch):
    kept = {}
    real = phrases.stored

    def noted(spark, df, label):
        kept[label] = real(spark, df, label)
        return kept[label]

    monkeypatch.setattr(phrases, "stored", noted)
    # Forty frequent pairs; the rarer one is, the higher its score.
    texts = [f"left{k} right{k}. " * (5 + k) for k in range(40)]
    got = phrases.mine_phrases(spark, documents(spark, texts), 5, 3).orderBy("rank").collect()
    assert [r["phrase"] for r in got] == ["left0 right0", "left1 right1", "left2 right2"]
    assert kept["phrases"].count() == 3


def test_no_documents_have_no_phrases(spark):
    assert phrases.mine_phrases(spark, documents(spark, [None, ""])).count() == 0
    assert phrases.mine_phrases(spark, documents(spark, ["a"]).limit(0)).count() == 0
