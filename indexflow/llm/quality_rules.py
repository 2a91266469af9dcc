"""Document quality rules: word statistics and lines that a host repeats on many pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm.columnar import stored

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def word_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text.  Windows are hashed to 64 bits and sorted within
    the row, so a long text costs little more per word than a short one.
    Null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns(
        {"words": F.filter(F.split(text, SPACE + "+"), lambda w: w != ""), "lines": lines, "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")}
    )
    words = F.col("words")
    window = lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
    windows = F.slice(F.transform(words, window), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    counted = split.select(
        *[F.col(c) for c in docs.columns if c != "text"],
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("windows"),
    )
    near = lambda i, step: F.get(F.col("windows"), i + step)["h"]
    repeated = F.filter("windows", lambda w, i: F.coalesce((near(i, -1) == w["h"]) | (near(i, 1) == w["h"]), near(i, -1) == w["h"], near(i, 1) == w["h"], F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    return counted.withColumn("n_repeat_words", F.size(covered).cast("long")).drop("windows")


def line_keys(text: Column) -> Column:
    """Hash and length of each non-blank line; case, digits and spacing do not matter."""
    plain = lambda line: F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"), SPACE + "+", " ")
    keyed = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.struct(F.xxhash64(plain(line)).alias("line"), F.length(F.trim(line)).alias("chars")))
    return F.filter(keyed, lambda x: x["chars"] > 0)


def judge_documents(
    spark: SparkSession,
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_line_docs: int = 20,
    max_line_share: float = 0.05,
    max_removed_share: float = 0.5,
) -> DataFrame:
    """Word statistics and a verdict for every row of ``docs`` (``doc_id, text, source``).

    A text fails outright with under ``min_words`` words or with more than
    ``max_repeat_percent`` percent of them in repeated three-word windows.
    Then lines are compared across documents: a line that stands in at least
    ``min_line_docs`` documents of a host, and in more than ``max_line_share``
    of them, is boilerplate there.  It is taken out of all but the first of
    those documents, and a document that loses more than ``max_removed_share``
    of its characters is rejected.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, removed_share, kept``, one row per input row.
    Null or blank text fails; a null host is one host of its own; rows that
    repeat a ``doc_id`` count as one document in the comparison of lines and
    are judged each by its own text.  Rows without a ``doc_id`` lose no lines.
    Other columns are ignored.
    """
    slim = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), "text", line_keys(F.col("text")).alias("line_keys"))
    facts = stored(spark, word_statistics(slim).withColumn("row", F.monotonically_increasing_id()), "quality")
    per_doc = facts.select("doc_id", "host", F.explode(F.array_distinct(F.transform("line_keys", lambda k: k["line"]))).alias("line"))
    host_docs = facts.groupBy("host").agg(F.count_distinct("doc_id").alias("host_docs"))
    frequent = per_doc.groupBy("host", "line").agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first_doc")).where(F.col("n") >= min_line_docs)
    frequent = stored(spark, frequent.join(host_docs, "host").where(F.col("n") > max_line_share * F.col("host_docs")), "frequent-lines")
    exploded = facts.select("row", "doc_id", "host", F.explode("line_keys").alias("k")).select("row", "doc_id", "host", "k.line", "k.chars")
    removed = exploded.join(frequent, ["host", "line"]).where("doc_id > first_doc").groupBy("row").agg(F.sum("chars").alias("removed"))
    total = F.aggregate("line_keys", F.lit(0).cast("long"), lambda n, k: n + k["chars"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = facts.withColumns({"chars": total, "base_failed": failed}).drop("line_keys").join(removed, "row", "left")
    share = F.coalesce(F.col("removed") / F.nullif("chars", F.lit(0)), F.lit(0.0))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        share.alias("removed_share"), (~F.col("base_failed") & (share <= max_removed_share)).alias("kept"),
    )
