"""Hard negatives for contrastive training: vectors of another label that score almost as high as a positive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm.columnar import stored
from indexflow.llm.zone_maps import HIGHEST, LOWEST, VectorBlocks


def mine_hard_negatives(
    spark: SparkSession, rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For every anchor and positive, the best vectors of other labels that do not beat the positive.

    ``rows`` has ``vec_id, label, embedding``; ``anchors`` is a condition on ``vec_id``.
    Scores are inner products of the components in steps of 1/256, rounded down, so they
    are exact integers.  An anchor's positives are its ``positives`` best other rows of the
    same label.  A negative has between ``least_percent`` percent of the positive's score
    and all of it; the ``negatives`` best are returned, of equal ones the smaller ``vec_id``.

    Returns ``anchor_id, positive_id, rank`` (from one), ``negative_id, positive_score,
    negative_score``.  Anchors without a positive, and positives without a negative in
    reach or with a score below zero, have no rows.  See :class:`VectorBlocks` for rows
    that take no part and for repeated ids.  Other columns are ignored.
    """
    blocks = VectorBlocks(spark, rows)
    asked = blocks.rows.where(anchors).select("vec_id", "label", "steps")
    whole = [F.array(F.lit(end).cast("long")).alias(name) for name, end in (("lowest", LOWEST + 1), ("highest", HIGHEST))]
    found = stored(spark, blocks.best_in_windows(asked.select("*", *whole), positives, same_label=True), "positives")
    # At most `positives` rows for each anchor.
    chosen = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best"))
    least = F.transform("best.score", lambda s: F.ceil(s.cast("decimal(19,0)") * least_percent / 100).cast("long"))
    windows = asked.join(chosen, asked["vec_id"] == chosen["anchor_id"]).select("vec_id", "label", "steps", least.alias("lowest"), F.col("best.score").alias("highest"))
    hard = blocks.best_in_windows(windows, negatives, same_label=False)
    named = found.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(named, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
