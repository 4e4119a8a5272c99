"""Mixing sources of text to target weights.

Method: hash-threshold histograms. Every document has a hash. For each source, words are
summed by the hash's leading bits, and the running sum shows in which bucket the source's
budget ends; only that bucket is split by the next bits, and so on, until the threshold is
exact. A document is taken if its hash lies below the threshold, so nothing is sorted and
reruns agree. Budgets above a source's size repeat all of it and select the rest.

The size of a document is its number of words; a null text has none. Rows equal in id and
text are taken together. A null source is a source of its own, ordered last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import WORD_GAP, read_table, written

_BITS = 16  # of the hash, for each histogram; four histograms use all 64


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words from per-document ``source`` and ``size``.

    Sources in order of code points take the weights in turn and divide ``share`` times all
    words; none gets more than ``most`` times its own, and what that frees goes to the others
    by weight. The windows hold one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    totals = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.lit(list(weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("limit", F.col("cap") / F.col("weight"))
        .withColumn("place", F.row_number().over(by_limit))
        .withColumn("capped", F.coalesce(F.sum("cap").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    )
    # words per unit of weight, if all sources before this one have reached their limit
    rate = (share * F.sum("source_size").over(Window.partitionBy()) - F.col("capped")) / F.col("open")
    level = F.min_by("rate", F.when(F.col("rate") <= F.col("limit"), F.col("place"))).over(Window.partitionBy())
    return (totals.withColumn("rate", rate).withColumn("level", level)
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``source``, full ``rounds`` through the source, the hash threshold ``bound`` of the
    rest, and ``at_bound``: whether documents exactly on the threshold are taken."""
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("rounds", rounds).select(
        F.col("source").alias("of"), "rounds",
        (F.col("target") - F.col("rounds") * F.col("source_size")).alias("rest"), F.lit(0).cast("bigint").alias("bound"))
    for start in range(0, 64, _BITS):
        state = written(state, "thresholds")
        inside = F.lit(True) if start == 0 else F.shiftright("spot", 64 - start) == F.col("bound")
        head = F.shiftright("spot", 64 - start - _BITS)
        cells = (sizes.join(state, F.col("source").eqNullSafe(F.col("of"))).where(inside)
                 .groupBy("of", "rounds", "rest", head.alias("cell")).agg(F.sum("size").alias("words")))
        order = Window.partitionBy("of").orderBy("cell")
        state = (
            cells.withColumn("upto", F.sum("words").over(order)).where("upto >= rest")
            .groupBy("of", "rounds", "rest").agg(
                F.min("cell").alias("bound"), F.min_by("words", "cell").alias("words"), F.min("upto").alias("upto"))
            .select("of", "rounds", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"), "bound", "words"))
    return state.select("of", "rounds", "bound", (2 * F.col("rest") > F.col("words")).alias("at_bound"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row for each document: ``row`` (hash of id and text), ``doc_id``, ``size``,
    ``source_size``, ``target`` and ``copies``, how often the mix takes the document."""
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), WORD_GAP), ""))
    sizes = written(docs.select(F.xxhash64("doc_id", "text").alias("spot"), "doc_id", "source",
                                words.cast("bigint").alias("size")), "sizes")
    targets = written(source_targets(sizes, weights, share, most), "targets")
    bounds = written(_thresholds(sizes, targets), "thresholds")
    extra = F.when(F.col("spot") < F.col("bound"), 1).when(F.col("spot") == F.col("bound"), F.col("at_bound").cast("int"))
    plan = targets.join(bounds, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumnRenamed("source", "of")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("spot").alias("row"), "doc_id", "size", "source_size", "target",
                    (F.col("rounds") + F.coalesce(extra, F.lit(0))).alias("copies")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
