"""Global order without a single-partition window.

``row_index`` numbers rows 0, 1, 2, ... in a total order. The rows are range-partitioned
and sorted within partitions, each row gets its position inside its partition, and a
table of per-partition counts (one row per partition, so bounded by the partition
count, never by the data) supplies the cumulative offsets through a broadcast join.
The sorted rows are checkpointed to the shared checkpoint folder first, so the counts
and the positions come from the same materialised partitioning, even after an
executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def row_index(df: DataFrame, order: Sequence[Column | str], name: str = "row_index",
              start: int = 0) -> DataFrame:
    """Add a gapless index in ``order``; ties must be broken by ``order`` for determinism."""
    checkpoint_root(df.sparkSession)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    offsets = (
        placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)))
        .select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    )
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank (a distributed take-ordered)."""
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_totals(df: DataFrame, order: Sequence[Column | str], columns: Sequence[str], prefix: str = "total_") -> DataFrame:
    """Add the sum of each of ``columns`` over all rows up to and including a row, in ``order``.

    Each range of rows adds up its own; a table of one row per range supplies what came before.
    """
    checkpoint_root(df.sparkSession)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_part").agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns]).select(
        "_part", *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in columns])
    inside = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.join(F.broadcast(sums), "_part").select(
        *df.columns, *[(F.col(f"_before_{c}") + F.sum(c).over(inside)).alias(prefix + c) for c in columns])
