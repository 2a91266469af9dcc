"""Quality rules, line dedup, SimHash groups and the pipeline against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from indexflow.llm import components, line_dedup, quality_rules, simhash
from tests.llm.texts import SCHEMA, documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_facts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_word_statistics_match_a_plain_count(spark):
    docs = odd_documents(spark).union(documents(spark, ["a b c d a b c # $x\nq\nq", "a a a a"]))
    got = sorted(tuple(r)[:6] for r in quality_rules.judge_documents(spark, docs).collect())
    assert got == sorted((r["doc_id"], *word_facts(r["text"])) for r in docs.collect())


def test_documents_of_repeated_lines_are_rejected_but_one(spark):
    boilerplate = "\n".join(prose(k, 30).replace("\n", " ") for k in range(3))
    texts = [boilerplate + "\n" + prose(100 + k, 5) for k in range(30)] + [prose(200 + k, 90) for k in range(30)] + [boilerplate]
    judged = {r["doc_id"]: r for r in quality_rules.judge_documents(spark, documents(spark, texts, ["a"] * 60 + ["b"])).collect()}
    assert [i for i, r in judged.items() if r["kept"]] and {i for i, r in judged.items() if not r["kept"]} == set(range(1, 30))


def plain_verdicts(rows, least=20, share=0.05, most=0.5):
    """Verdict of each row by comparing the lines of all documents of a host; for texts that pass outright."""
    keys = lambda text: [(re.sub(r"\\s+", " ", re.sub("[0-9]+", "0", x.strip(" ").lower())), len(x.strip(" "))) for x in text.split("\n") if x.strip(" ")]
    holders, hosts = {}, {}
    for i, text, host in rows:
        hosts.setdefault(host, set()).add(i)
        for line, _ in keys(text):
            holders.setdefault((host, line), set()).add(i)
    common = {k: min(v) for k, v in holders.items() if len(v) >= least and len(v) > share * len(hosts[k[0]])}
    out = []
    for i, text, host in rows:
        lost = sum(n for line, n in keys(text) if i > common.get((host, line), i))
        out.append((i, lost <= most * sum(n for _, n in keys(text))))
    return sorted(out)


def test_line_verdicts_match_a_plain_count_also_with_repeated_documents(spark):
    shared = [" ".join(prose(k, 24).split()) for k in range(3)]
    texts = [f"{shared[0]}\n{' '.join(prose(10 + k, 30 + k).split())}\n{shared[1]}\nPage {k} of 9" for k in range(40)]
    texts += [f"{shared[2]}\n{' '.join(prose(90 + k, 60).split())}" for k in range(19)]
    rows = [(k, t, "ab"[k % 9 == 0]) for k, t in enumerate(texts)]
    # Some documents come three times, and one id stands for two texts.
    rows += [rows[3]] * 2 + [rows[45]] * 2 + [(5, texts[50], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = quality_rules.judge_documents(spark, docs).collect()
    assert not any(r["base_failed"] for r in judged)
    want = plain_verdicts(rows)
    assert sorted((r["doc_id"], r["kept"]) for r in judged) == want and len({k for _, k in want}) == 2


def test_spread_lines_are_removed_from_all_but_the_first(spark):
    shared, copied = "all rights reserved here", prose(1, 60)
    texts = [f"{prose(10 + k, 20)}\n {shared} \n{prose(50 + k, 20)}" for k in range(12)]
    texts += [copied] * 12 + [f"{prose(90, 20)}\nonly here\n{prose(91, 20)}", None, shared]
    docs = documents(spark, texts, [f"site{k % 12}" for k in range(24)] + ["site1", None, "site2"])
    got = {r["doc_id"]: r for r in line_dedup.drop_spread_lines(spark, docs, min_sites=10).collect()}
    assert [got[k]["text"] for k in range(27)] == [t if k in (0, 25) or not 0 < k < 12 and k != 26 else "\n".join(x for x in t.split("\n") if x.strip() != shared) for k, t in enumerate(texts)]
    assert [k for k in got if got[k]["n_removed_lines"]] and {k for k in got if got[k]["n_removed_lines"]} == {*range(1, 12), 26}
    assert got[3]["row"] == "z"


def test_spread_lines_go_whatever_stands_above_them(spark):
    # A made-up first line, a line after a blank one and a footer of two lines.
    texts = [f"welcome here\n{prose(k, 9)}\n\nread more\n{prose(50 + k, 9)}\nall rights reserved\nterms of use" for k in range(12)]
    docs = documents(spark, texts, [f"site{k}" for k in range(12)])
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_spread_lines(spark, docs, min_sites=10).collect()}
    assert got == {k: texts[k] if k == 0 else f"{prose(k, 9)}\n\n{prose(50 + k, 9)}" for k in range(12)}


@pytest.mark.parametrize("sites", [9, 10, 11])
def test_site_counts_near_the_limit_are_exact(spark, sites):
    texts = [f"{prose(k, 9)}\nshared line\n{prose(99 + k, 9)}" for k in range(40)]
    lines = line_dedup.site_lines(spark, documents(spark, texts, [f"site{k % sites}" for k in range(40)]))
    spread = line_dedup.spread_lines(spark, lines, min_sites=10).collect()
    assert [r["sites"] for r in spread] == ([sites] if sites >= 10 else [])


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))


def plain_components(values):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 3:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_near_duplicates_match_all_pairs(spark):
    base = prose(7, 900).split(" ")
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 800, 9)]
    docs = documents(spark, near + [prose(k, 40) for k in range(20)] + [" ".join(base)] * 3).union(odd_documents(spark).selectExpr("doc_id + 1000 as doc_id", *SCHEMA.replace(" long", "").replace(" string", "").split(", ")[1:]))
    rows = sorted((r["doc_id"], r["text"]) for r in docs.distinct().collect())
    values = [plain_fingerprint(t) for _, t in rows]
    expected = {(i, f"{v:016x}", rows[c][0]) for (i, _), v, c in zip(rows, values, plain_components(values))}
    got = simhash.near_duplicates(spark, docs).collect()
    assert {tuple(r) for r in got} == expected and len(got) == docs.count()


def test_a_crowded_signature_is_compared_in_blocks(spark, monkeypatch):
    # Chains of fingerprints, each two bits from the next, within one large signature.
    values = sorted({(0xABCD << 40) + (3 << (2 * k)) * (k % 2) + (j << 20) for k in range(12) for j in range(200)})
    monkeypatch.setattr("indexflow.llm.groups.BLOCK", 50)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "bits long"))
    found = {r["node"]: r["component"] for r in components.connected_components(spark, links).collect()}
    assert [found.get(v, v) for v in values] == [values[c] for c in plain_components(values)]


@pytest.mark.parametrize("task_links", [1_000_000, 100])
def test_components_of_chains_and_stars(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(500, 900)] + [(3, 3), (None, 5), (7, 500), (500, 7)]
    got = components.connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(set(got))
    got = set(map(tuple, got))
    assert got == {(k, 100) for k in range(100, 161)} | {(k, 7) for k in (7, *range(500, 900))}


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    item = prose(900, 40)
    clean = [prose(k, 120) for k in range(6)]
    texts = [*clean, clean[0], clean[1] + f"\n{item}\n" + prose(50, 60), "short", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in rows) == [0, 1, 2, 3, 4, 5]
    assert all(len(r["ids"]) == 4 * r["n_tokens"] > 0 and hashlib.sha256(r["ids"]).hexdigest() == r["ids_sha256"] for r in rows)


def test_pipeline_stages_judge_rows_with_repeated_or_missing_ids(spark, tmp_path):
    clean = [prose(k, 120) for k in range(4)]
    rows = [(0, clean[0]), (0, clean[0]), (1, clean[1]), (1, "too short"), (None, clean[2]), (None, "short"), (None, clean[3])]
    spark.createDataFrame([(i, t, None, "site") for i, t in rows], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(900, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in good.collect()) == sorted([clean[0], *clean])
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).where("length(text) > 20")
    assert sorted(r["text"] for r in single.collect()) == sorted(clean)
