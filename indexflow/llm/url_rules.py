"""Allow and block rules for web addresses, matched by one sorted sweep.

A rule names a host and a path prefix.  Writing hosts backwards
(``org.example/es/``) turns every rule into an interval of sorted keys: all
addresses that it covers lie between the rule's key and the last string that
starts with it.  Such intervals nest or lie apart, so while keys are passed in
order the rules in force form a stack, and its top is the rule that decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexflow.llm.columnar import stored

# Sorts after every character that an address can hold.
LAST = "\U0010ffff"


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def backwards(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def rule_steps(rules: DataFrame) -> DataFrame:
    """Where, in key order, the deciding rule changes: ``key, top`` (null: no rule).

    A rule becomes the top of the stack at its own key.  After its last key the
    rule around it is the top again: the longest other rule key that is a
    prefix of its own, found by joining all prefixes of each key.
    """
    keyed = rules.select(
        F.concat(backwards(F.split("host", r"\.")), "path").alias("key"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), F.concat("host", "path").alias("rule"), "action").alias("top"),
    ).groupBy("key").agg(F.max("top").alias("top"))
    prefixes = keyed.select("key", F.explode(F.sequence(F.lit(0), F.length("key") - 1)).alias("n")).select("key", F.expr("left(key, n)").alias("prefix"))
    around = prefixes.join(keyed.select(F.col("key").alias("prefix"), F.col("top").alias("outer")), "prefix").groupBy("key").agg(
        F.max_by("outer", F.length("prefix")).alias("outer")
    )
    ends = keyed.select("key").join(around, "key", "left").select(F.concat("key", F.lit(LAST)).alias("key"), F.col("outer").alias("top"))
    return keyed.unionByName(ends)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict for every row of ``pages`` (``page_id, url``) under ``rules`` (``host, path, action``).

    A rule covers its host and all subdomains where the path starts with the
    rule's path.  Of several, the one with the most characters decides, then
    the one with the longer host; of rules that repeat a host and path, the
    action that sorts last.  A subdomain is covered through the key of each
    parent domain that has as many labels as some rule.

    Returns ``page_id, host, path, rule, verdict``.  Where no rule fits, as for
    a null address or one without ``://`` (host and path are empty then),
    ``rule`` is null and the verdict is ``default``.  Rows that repeat a
    ``page_id`` are judged one by one.  Other columns are ignored.

    Keys are dealt out by ranges of (key, row), so addresses that occur very
    often spread over several tasks; each range starts from the top of the
    stack that the ranges before it left.
    """
    asked = stored(spark, pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.monotonically_increasing_id().alias("row")), "addresses")
    steps = rule_steps(rules)
    depths = [r[0] for r in rules.select(F.size(F.split("host", r"\."))).distinct().collect()]
    labels = F.split("host", r"\.")
    parents = F.filter(F.array(*[F.lit(d) for d in depths]).cast("array<int>"), lambda d: d <= F.size(labels))
    keys = asked.where("path != ''").select("row", "path", labels.alias("labels"), F.explode(parents).alias("depth"))
    keys = keys.select("row", F.concat(backwards(F.slice("labels", F.size("labels") - F.col("depth") + 1, F.col("depth"))), "path").alias("key"))
    merged = steps.select("key", F.lit(-1).cast("long").alias("row"), F.struct("top").alias("step")).unionByName(keys, allowMissingColumns=True)
    ranged = stored(spark, merged.repartitionByRange("key", "row").withColumn("part", F.spark_partition_id()), "address-keys")
    ordered = Window.partitionBy("part").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    swept = ranged.select("part", "row", F.last("step", ignorenulls=True).over(ordered).alias("step")).where("row >= 0")
    left = ranged.groupBy("part").agg(F.max_by("step", F.when(F.col("step").isNotNull(), F.col("key"))).alias("step"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select("part", F.last("step", ignorenulls=True).over(earlier).alias("carried"))
    found = swept.join(carried, "part").select("row", F.coalesce("step", "carried")["top"].alias("top")).groupBy("row").agg(F.max("top").alias("top"))
    return asked.join(found, "row", "left").select("page_id", "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.action", F.lit(default)).alias("verdict"))
