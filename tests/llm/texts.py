"""Small document tables for tests; all texts and addresses are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, bits long, band long, spread_lines string, n string, row string"


def prose(seed: int, words: int, syllables=("th", "er", "on", "in", "es", "ti", "an", "re")) -> str:
    """Invented prose with sentences and lines."""
    rng = random.Random(seed)
    text = ""
    for k in range(words):
        word = "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
        text += word + rng.choice([" ", " ", " ", " ", " ", ", ", ". ", ".\n"])
    return text.strip()


ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "the\x1cthe\x85x  y   z end \n\n", "Ünïcode ΣΑΣ İ 文字 é ½ 🙂🙂 <|endoftext|>x's", "x" * 70_000, "ab " * 9_000, "\n".join(["same line here"] * 40), "  lead and trail  "]


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None, **columns) -> DataFrame:
    """Rows numbered from zero, with further columns whose names operators use inside."""
    rows = [(i, t, columns.get("langs", [None] * len(texts))[i], sources[i] if sources else f"site{i % 3}", 1, None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, blank, very long and repetitive texts, some rows twice, one without a site."""
    docs = documents(spark, [*ODD_TEXTS, prose(1, 80), prose(2, 300)], [None, *["site"] * 12])
    return docs.union(docs.where("doc_id in (0, 3, 11)"))
