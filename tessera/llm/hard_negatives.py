"""Hard negatives: for each anchor and each of its positives, the best rows of other labels
whose score lies in a window below the positive's score.

Method: candidates are ordered by label and along a Hilbert curve, so that neighbours in
space share a block of the written table. A block's zone map (least and largest component
of each dimension) bounds the score of all its rows against an anchor by interval
arithmetic. Anchors are kept in the same kind of block. Spark pairs a block of anchors with
a block of candidates only where the bounds reach one of the windows; within the pair, an
anchor is compared only if the bounds reach a window of its own beyond the rows that it has
found already. Nothing is left out: a skipped block holds no result.

Comparing every anchor with all rows is the purpose, so the work grows with the square of
the table when the vectors have no structure. Neither side is gathered anywhere: Spark
broadcasts a side only if its files are small, and otherwise takes the parts of both in turn.

Rows need an id, a label and a vector; others take no part. Repeated rows are candidates as
often as they occur, but never of an anchor with their own id. Of anchors that share an id,
the one with the smallest label, then vector, counts. Ties in score go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_table, written
from tessera.llm.vectors import BLOCK_SCHEMA, blocks, exact_product, is_usable, matrix, scaled, unpack

_CANDIDATES = 2048  # rows a block
_ANCHORS = 256
_HELD = 32  # anchor blocks whose results a task keeps before it hands them on
_CURVE_BITS = 4  # cells along each dimension, as a power of two
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell numbers, as bytes in sorting order.

    Follows the curve from the coarsest level down: each level undoes the reflection and the
    swap of axes of the levels above, and a Gray code of what is left gives the position.
    """
    x = np.ascontiguousarray(cells.T.astype(np.uint8))
    for level in range(bits - 1, 0, -1):
        finer = np.uint8((1 << level) - 1)
        for axis in x:
            turned = (axis >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & finer).astype(np.uint8)
            x[0] ^= np.where(turned, finer, swap).astype(np.uint8)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[-1])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0).astype(np.uint8)
    x ^= flip
    planes = [x >> level & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T, axis=1)


def _in_blocks(rows: DataFrame, size: int, lowest: int, highest: int) -> DataFrame:
    """``rows`` ordered by label and curve, in blocks; arrays ``lows`` and ``highs`` are windows of a row."""
    def place(batches):
        for batch in batches:
            if batch.num_rows:
                share = (matrix(batch.column("vector")) - float(lowest)) / (float(highest) - lowest + 1)
                keys = hilbert_keys((share * (1 << _CURVE_BITS)).astype(np.int64), _CURVE_BITS)
                yield batch.append_column("curve", pa.array([k.tobytes() for k in keys], pa.binary()))

    def cut(batches):
        for batch in batches:
            for at, block in blocks(batch, size):
                windows = {name: matrix(batch.column(name))[at].reshape(-1) for name in ("lows", "highs")}
                yield pa.RecordBatch.from_pylist([{k: v.to_pylist() if isinstance(v, pa.Array) else v
                                                   for k, v in (block | windows).items()}], schema)

    schema = pa.schema([(k, pa.list_(pa.int64())) for k in ("ids", "labels")] + [("vectors", pa.binary())]
                       + [(k, pa.list_(pa.int64())) for k in ("low", "high")]
                       + [(k, pa.int64()) for k in ("label_low", "label_high")]
                       + [(k, pa.list_(pa.int64())) for k in ("lows", "highs")])
    order = ["label", "curve", "vec_id"]
    rows = rows.select("vec_id", "label", "vector", "lows", "highs")
    placed = rows.mapInArrow(place, "vec_id bigint, label bigint, vector array<bigint>, lows array<bigint>, highs array<bigint>, curve binary")
    return (placed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(cut, f"{BLOCK_SCHEMA}, lows array<bigint>, highs array<bigint>"))


def _score_bounds(low: np.ndarray, high: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product that each anchor can have with a vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    at_low, at_high = np.stack([low, high], 1), np.stack([high, low], 1)
    bounds = exact_product(up, at_low) + exact_product(down, at_high)
    return bounds[:, 0], bounds[:, 1]


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores of each row with their ids; ties by smaller id."""
    order = np.lexsort((ids, -1 - scores))[..., :k]  # -1 - s reverses the order without overflow
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


class _Found:
    """What the anchors of one block have found so far: the ``k`` best rows of each window."""

    def __init__(self, anchors: dict, k: int):
        self.ids, self.labels = np.array(anchors["ids"]), np.array(anchors["labels"])
        self.vectors = unpack(anchors["vectors"], len(self.ids), len(anchors["low"]))
        self.lows, self.highs = (np.array(anchors[c]).reshape(len(self.ids), -1) for c in ("lows", "highs"))
        self.k = k
        self.best = np.full((*self.lows.shape, k), _LEAST)
        self.rows = np.full(self.best.shape, _MOST)

    def compare(self, block: dict, same_label: bool) -> None:
        """Take the rows of a candidate block that belong to a window."""
        least, most = _score_bounds(np.array(block["low"]), np.array(block["high"]), self.vectors)
        beyond = np.maximum(self.lows, self.best[..., -1])
        reached = np.flatnonzero(((most[:, None] >= beyond) & (least[:, None] <= self.highs)).any(1))
        if not len(reached):
            return
        ids, labels = np.array(block["ids"]), np.array(block["labels"])
        scores = exact_product(self.vectors[reached], unpack(block["vectors"], len(ids), len(block["low"])).T)
        fits = ((self.labels[reached, None] == labels) == same_label) & (self.ids[reached, None] != ids)
        for window in range(self.lows.shape[1]):
            inside = fits & (scores >= beyond[reached, window, None]) & (scores <= self.highs[reached, window, None])
            hit = np.flatnonzero(inside.any(1))
            if not len(hit):
                continue
            own, at = np.where(inside[hit], scores[hit], _LEAST), np.broadcast_to(ids, (len(hit), len(ids)))
            if len(ids) > self.k:  # the columns are in id order: of equal scores, the first ones stay
                edge = np.partition(own, len(ids) - self.k, axis=1)[:, len(ids) - self.k, None]
                over, tied = own > edge, own == edge
                tied &= np.cumsum(tied, axis=1) <= self.k - over.sum(1, keepdims=True)
                chosen = np.nonzero(over | tied)[1].reshape(len(hit), self.k)
                own, at = np.take_along_axis(own, chosen, 1), ids[chosen]
            rows = reached[hit]
            at = np.where(own == _LEAST, _MOST, at)
            self.best[rows, window], self.rows[rows, window] = _first(
                np.concatenate([self.best[rows, window], own], 1), np.concatenate([self.rows[rows, window], at], 1), self.k)

    def batch(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.best != _LEAST)
        return pa.record_batch([pa.array(v) for v in (self.ids[anchor], window, self.rows[anchor, window, place],
                                                      self.best[anchor, window, place])], ["anchor_id", "place", "vec_id", "score"])


def best_in_windows(anchors: DataFrame, candidates: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id``, ``place`` (number of the window), ``rank`` from 1, ``vec_id`` and ``score``.

    The first ``k`` candidates of the anchor's own label, or of all others, in every window.
    Both tables come from ``_in_blocks``.
    """
    def search(batches):
        held: dict = {}
        for batch in batches:
            for row in range(batch.num_rows):
                anchor, block = (batch.column(c)[row].as_py() for c in ("anchor", "block"))
                key = anchor["ids"][0]
                if key not in held:
                    if len(held) == _HELD:
                        yield from (found.batch() for found in held.values())
                        held.clear()
                    held[key] = _Found(anchor, k)
                held[key].compare(block, same_label)
        yield from (found.batch() for found in held.values())

    labels = ("a.label_low <= b.label_high and b.label_low <= a.label_high" if same_label else
              "not (a.label_low = b.label_high and b.label_low = a.label_high)")
    corners = "a.low[i] * b.low[i], a.low[i] * b.high[i], a.high[i] * b.low[i], a.high[i] * b.high[i]"
    reach = (f"aggregate(sequence(0, size(a.low) - 1), 0L, (s, i) -> s + greatest({corners})) >= array_min(a.lows) and "
             f"aggregate(sequence(0, size(a.low) - 1), 0L, (s, i) -> s + least({corners})) <= array_max(a.highs)")
    pairs = anchors.alias("a").join(candidates.drop("lows", "highs").alias("b"), F.expr(f"{labels} and {reach}")).select(
        F.struct("a.*").alias("anchor"), F.struct("b.*").alias("block"))
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(search, "anchor_id bigint, place bigint, vec_id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _floor_share(score: str, percent: int) -> Column:
    """floor(percent * score / 100), exact for negative scores too."""
    return F.expr(f"({percent} * {score} - pmod({percent} * {score}, 100)) div 100")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and the integer array ``vector`` (one length for all).
    An anchor's positives are its ``positives`` best other rows of its label. A negative scores
    from ``least_percent`` to ``most_percent`` of the positive's score. Scores must fit 64 bits.
    """
    rows = vectors.where("vec_id is not null and label is not null and vector is not null").select(
        "vec_id", F.col("label").cast("bigint").alias("label"), "vector")
    lowest, highest = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    lowest, highest = lowest or 0, highest or 0
    none = F.array().cast("array<bigint>")
    candidates = written(_in_blocks(rows.withColumns({"lows": none, "highs": none}), _CANDIDATES, lowest, highest), "candidates")
    anchors = written(rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("of"))
                      .select("vec_id", "of.*"), "anchors")

    whole = anchors.withColumns({"lows": F.array(F.lit(_LEAST)), "highs": F.array(F.lit(_MOST))})
    closest = written(best_in_windows(written(_in_blocks(whole, _ANCHORS, lowest, highest), "anchor_blocks"),
                                      candidates, positives, True), "positives")
    padded = f"transform(sequence(0, {positives - 1}), i -> coalesce(get({{}}, i), {{}}))"  # missing positives: windows that hold nothing
    windows = (
        closest.withColumns({"low": -_floor_share("score", -least_percent), "high": _floor_share("score", most_percent)})
        .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "low", "high"))).alias("found"))
        .select(F.col("anchor_id").alias("vec_id"), F.expr(padded.format("found.low", f"{_MOST}L")).alias("lows"),
                F.expr(padded.format("found.high", f"-{_MOST}L")).alias("highs")))
    placed = written(_in_blocks(anchors.join(windows, "vec_id"), _ANCHORS, lowest, highest), "anchor_blocks")
    mined = best_in_windows(placed, candidates, negatives, False)
    named = closest.select("anchor_id", (F.col("rank") - 1).cast("bigint").alias("place"), F.col("vec_id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return mined.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in steps of 1/256.

    Every seventh embedding counts under the next label, so that each label also holds rows
    that look like another one's.
    """
    label = F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)")
    rows = read_table(spark, tables_dir, "embeddings").where(is_usable("embedding"))
    return hard_negatives(rows.select("vec_id", label.alias("label"), scaled("embedding", 256).alias("vector")), F.col("vec_id") % 100 == 0)
