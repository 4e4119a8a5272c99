"""The exact nearest neighbours of every row, without comparing all pairs.

A few rows are pivots, and every row knows its distance to each of them. Rows are kept in
blocks of neighbours, and a block knows the range of its rows' distances to each pivot. By
the triangle inequality, two blocks whose ranges for one pivot lie a distance apart hold no
rows closer than that. Each block first finds how far its rows must look, from their
neighbours inside the block, and is then compared only with the blocks that can lie within
that reach.

Equal vectors are one point, so a group of copies is never compared with itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

BLOCK_ROWS = 512
_SLACK = 1 + 1e-9  # rounding must not hide a neighbour


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.sum((a[:, None] - b[None]) ** 2, axis=2))


def _vectors(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _cut_blocks(k: int):
    """Rows to blocks, each with its ranges and its reach: the largest of its rows' distances
    to their ``k``-th neighbour in the block (infinite where there are fewer)."""
    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x, pivots = (_vectors(part.column(c), part.num_rows) for c in ("_x", "_pivots"))
                within = np.sort(_distances(x, x), axis=1)
                reach = float(within[:, k].max()) if part.num_rows > k else float("inf")
                yield pa.record_batch(
                    [pa.array([v], t) for v, t in (
                        (part.column("_point").to_pylist(), pa.list_(pa.int64())), (x.reshape(-1), pa.list_(pa.float64())),
                        (pivots.min(0), pa.list_(pa.float64())), (pivots.max(0), pa.list_(pa.float64())), (reach, pa.float64()))],
                    ["points", "x", "low", "high", "reach"])
    return cut


def _compare(k: int):
    """Pairs of blocks to the ``k`` nearest points that each row of the first finds in the second."""
    def compare(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                own, other = (batch.column(c)[row].values.to_numpy() for c in ("points", "other_points"))
                x, y = (batch.column(c)[row].values.to_numpy().reshape(n, -1) for c, n in (("x", len(own)), ("other_x", len(other))))
                d = np.where(own[:, None] == other, np.inf, _distances(x, y))
                near = np.lexsort((np.broadcast_to(other, d.shape), d))[:, :k]
                found = np.take_along_axis(d, near, 1)
                keep = found <= batch.column("reach")[row].as_py() * _SLACK
                keep &= np.isfinite(found)
                yield pa.record_batch([pa.array(np.broadcast_to(own[:, None], near.shape)[keep]), pa.array(other[near][keep]),
                                       pa.array(found[keep])], ["_point", "_near", "distance"])
    return compare


def nearest_rows(rows: DataFrame, key: str, vector: str, k: int = 5, pivots: int = 16) -> DataFrame:
    """``key``, ``rank`` from 1, ``neighbour``, ``distance``: the ``k`` nearest other rows of each row.

    ``vector`` is an array of finite doubles of one length, and ``key`` is unique. Equal
    distances go to the smaller key. With ``k`` rows or fewer, all others are neighbours.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select(F.col(key).alias("_key"), F.col(vector).alias("_x"))
    # a point is a distinct vector; its first k + 1 keys are all that a neighbour list can need
    first = rows.withColumn("_place", F.row_number().over(Window.partitionBy("_x").orderBy("_key"))).where(F.col("_place") <= k + 1)
    points = first.groupBy("_x").agg(F.sort_array(F.collect_list("_key")).alias("_keys"))
    named = points.repartitionByRange("_keys").sortWithinPartitions("_keys").select(
        "*", F.monotonically_increasing_id().alias("_point")).checkpoint()  # numbers follow the order of the smallest keys

    chosen = named.orderBy(F.xxhash64("_keys"), "_point").limit(pivots).agg(F.collect_list("_x").alias("_chosen"))
    apart = "sqrt(aggregate(zip_with(_x, p, (a, b) -> (a - b) * (a - b)), 0D, (s, v) -> s + v))"
    measured = named.crossJoin(F.broadcast(chosen)).select("_point", "_x", F.expr(f"transform(_chosen, p -> {apart})").alias("_pivots"))
    closest = F.expr("array_position(_pivots, array_min(_pivots))")
    blocks = measured.repartitionByRange(closest, F.array_min("_pivots"), "_point").sortWithinPartitions(
        closest, F.array_min("_pivots"), "_point").mapInArrow(
        _cut_blocks(k), "points array<bigint>, x array<double>, low array<double>, high array<double>, reach double").checkpoint()

    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in ("points", "x", "low", "high")])
    gap = ("aggregate(sequence(0, size(low) - 1), 0D, (s, i) -> greatest(s, low[i] - other_high[i], other_low[i] - high[i]))")
    pairs = blocks.join(others, F.expr(f"{gap} <= reach * {_SLACK!r}D")).select("points", "x", "reach", "other_points", "other_x")
    found = pairs.mapInArrow(_compare(k), "_point bigint, _near bigint, distance double")
    best = F.row_number().over(Window.partitionBy("_point").orderBy("distance", "_near"))
    near = found.withColumn("_n", best).where(F.col("_n") <= k).select("_point", "_near", "distance")

    # back from points to rows: copies of a row are its nearest neighbours
    copies = named.select("_point", F.col("_point").alias("_near"), F.lit(0.0).alias("distance"))
    keys = named.select(F.col("_point").alias("_near"), F.col("_keys").alias("_found"))
    lists = near.unionByName(copies).join(keys, "_near").groupBy("_point").agg(
        F.sort_array(F.flatten(F.collect_list(F.transform("_found", lambda n: F.struct(F.col("distance"), n.alias("neighbour")))))).alias("_list"))
    placed = named.select("_point", "_x").join(lists, "_point")
    own = rows.join(placed, "_x").select("_key", F.slice(F.filter("_list", lambda n: n["neighbour"] != F.col("_key")), 1, k).alias("_list"))
    return own.select(F.col("_key").alias(key), F.posexplode("_list").alias("rank", "_n")).select(
        key, (F.col("rank") + 1).alias("rank"), "_n.neighbour", "_n.distance")
