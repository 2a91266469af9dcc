"""Removal of boilerplate lines that are spread over many sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm.columnar import stored

# Size of the sketches as a power of two; the standard error is about 1.04 / sqrt(2 ** 10), 3 percent.
SKETCH_LOG2 = 10
# Estimates this far from the threshold, as a share of it, are settled by an exact count (over five standard errors).
UNSURE = 0.2


def line_hash(line: Column) -> Column:
    """Null for lines without a visible character; outer white space does not matter."""
    plain = F.trim(F.regexp_replace(line, r"[\x09-\x0D\x20]+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def site_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every visible line of ``docs`` (``doc_id, text, source``): ``doc_id, site, copy, line`` (hashes; copy: all visible lines of the text)."""
    hashed = F.filter(F.transform(F.split("text", "\n"), line_hash), lambda h: h.isNotNull())
    lines = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), hashed.alias("h"))
    return stored(spark, lines.select("doc_id", "site", F.xxhash64("h").alias("copy"), F.explode("h").alias("line")), "lines")


def spread_lines(spark: SparkSession, lines: DataFrame, min_sites: int = 8) -> DataFrame:
    """Those of the ``lines`` from :func:`site_lines` that stand on at least ``min_sites`` sites.

    Copies of whole documents are not boilerplate: of texts with the same
    visible lines, only the one with the smallest ``doc_id`` counts.  Per line,
    a sketch counts the sites.  Sketches merge, so a very common line costs one
    small row per task.  Lines whose estimate is near the threshold are counted
    exactly.

    Returns ``line`` (hash), ``sites``, ``first_doc`` (smallest ``doc_id``).
    """
    # A line must occur often enough at all before it is worth a sketch.
    often = lines.groupBy("line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc")).where(F.col("n") >= min_sites)
    often = stored(spark, often, "repeated-lines")
    common = lines.join(often.select("line"), "line", "left_semi")
    counted = common.groupBy("line", "copy").agg(F.min(F.struct("doc_id", "site")).alias("first")).select("line", F.col("first.site").alias("site"))
    counted = stored(spark, counted, "counted-lines")
    sketched = counted.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG2)).alias("estimate"))
    sketched = stored(spark, sketched.where(F.col("estimate") >= min_sites * (1 - UNSURE)), "line-spread")
    unsure = counted.join(sketched.where(F.col("estimate") <= min_sites * (1 + UNSURE)).select("line"), "line", "left_semi")
    exact = unsure.distinct().groupBy("line").agg(F.count("*").alias("exact"))
    judged = sketched.join(exact, "line", "left").select("line", F.coalesce("exact", "estimate").alias("sites"))
    return judged.where(F.col("sites") >= min_sites).join(often.select("line", "first_doc"), "line").select("line", "sites", "first_doc")


def drop_spread_lines(spark: SparkSession, docs: DataFrame, min_sites: int = 8) -> DataFrame:
    """``docs`` without the lines that :func:`spread_lines` finds, and ``n_removed_lines``.

    The document with the smallest ``doc_id`` keeps such a line, so nothing
    disappears from the corpus.  All rows stay, also those left without text;
    null text stays null, a null source counts as one site, and further columns
    are carried along.  A ``docs`` column called ``n_removed_lines`` is
    replaced.
    """
    lines = site_lines(spark, docs)
    spread = stored(spark, spread_lines(spark, lines, min_sites), "spread-lines")
    hits = lines.join(spread, "line").where("doc_id > first_doc").groupBy("doc_id").agg(F.collect_set("line").alias("spread_lines"))
    whole = docs.select("doc_id", "text", F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("spread_lines", line_hash(line)), F.lit(False)))
    edited = whole.join(hits, "doc_id", "left").select("row", "text", F.when(F.col("spread_lines").isNotNull(), kept).alias("kept"))
    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    removed = F.when(F.col("kept").isNull(), 0).otherwise(F.size(lines) - F.size("kept")).cast("long")
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed_lines"]
    return edited.select(*columns, removed.alias("n_removed_lines"))
