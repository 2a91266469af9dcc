"""Prepare the documents of a corpus for training, in five stages.

Each stage is a function of (session, documents, folder of tables).  Its result
is written as Parquet and read again as the documents of the next stage, so a
stage starts from files and can be run again on its own.  All but the last
return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm import decontamination, line_dedup, quality_rules, simhash
from indexflow.llm.columnar import stored
from indexflow.llm.queries import encoding_digests


ROW = "pipeline_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, as ids may repeat or be missing.

    It follows from the place in the stored files, so every reading gives the same numbers.
    """
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def judged(docs: DataFrame) -> DataFrame:
    """What the operators read, with the row's number as its id."""
    return numbered(docs).select(F.col(ROW).alias("doc_id"), "text", "source")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers ``rejected`` has as ``doc_id``."""
    return numbered(docs).join(rejected.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return without(docs, quality_rules.judge_documents(spark, judged(docs)).where("not kept"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many sites share."""
    return line_dedup.drop_spread_lines(spark, docs).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest ``doc_id``."""
    groups = simhash.near_duplicates(spark, judged(docs), shingle=3, max_distance=3).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    kept = numbered(docs).select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{ROW}")
    return numbered(docs).join(kept, ROW, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, decontamination.contaminated(spark, judged(docs), benchmark))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document (``ids``, four bytes each), with their number and checksums."""
    return encoding_digests(spark, docs, "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
