"""Near-duplicate documents by an exact Jaccard self-join of their word-shingle sets.

Method: set relations let most comparisons be skipped, without losing a link.

1. Shingles are ordered from rare to common. Two sets of Jaccard similarity t or more
   share a shingle among the first ``n - ceil(t n) + 1`` of each, so only these are indexed.
   The order comes from hashed counts over all documents; any fixed order gives right
   results, a good one keeps index lists short.
2. An index list is sorted by the shingle's position in its sets. Position and set sizes
   bound the possible overlap, and entries below the bound are skipped.
3. Equal sets are one class with one answer. In each list, members are first compared only
   with the list's leading set; what links to it takes over its answer (its component).
   Afterwards only members that ended in different components are compared.
4. Candidates pass a bit-parity bound on the size of their difference, then the exact count.

Every row counts as one document; rows that share an id count as one. Null and wordless
texts have an empty set and link with nothing. A null id gets a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import hashing
from tessera.llm.common import read_table, rows_with_ids, written
from tessera.llm.components import connected_components

COUNT_BUCKETS = 1 << 20  # hashed shingle counts; the size is fixed, whatever the input
_CHUNK = 4096
_PARITY_BITS = 1024
_SPLITS = 16  # parts that the index list of a common shingle is cut into
_COMMON = 4096  # documents above the mean count from which a shingle is common


def _shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of each text with a word."""
    for first, _, data, starts in hashing.text_blocks(batch.column("text")):
        words, at = hashing.word_hashes(data, starts)
        whole = hashing.shingle_hashes(words, size)
        for k in range(len(at) - 1):
            n = at[k + 1] - at[k]
            if n >= size:
                yield first + k, np.unique(whole[at[k]: at[k + 1] - size + 1])
            elif n:
                yield first + k, hashing.text_shingles(words[at[k]: at[k + 1]], size)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """Documents per hash bucket of shingles, over all documents."""
    def count(batches):
        total = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            for _, shingles in _shingle_sets(batch, size):
                np.add.at(total, (shingles & np.uint64(COUNT_BUCKETS - 1)).astype(np.int64), 1)
        chunks = total.reshape(-1, _CHUNK)
        yield pa.record_batch([pa.array(np.arange(len(chunks))), pa.array(list(chunks), pa.list_(pa.int64()))],
                              ["chunk", "counts"])

    def add(key, frame):
        import pandas as pd
        return pd.DataFrame({"chunk": [key[0]], "counts": [np.sum(np.stack(frame["counts"]), axis=0)]})

    schema = "chunk bigint, counts array<bigint>"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("chunk").applyInPandas(add, schema).collect()
    total = np.zeros((COUNT_BUCKETS // _CHUNK, _CHUNK), np.int64)
    for row in rows:
        total[row["chunk"]] = row["counts"]
    return total.reshape(-1)


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, signature, parity bits and the indexed shingles, rare first."""
    counts = shingle_counts(docs, size)
    common = int(counts.mean()) + _COMMON
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, (1 << 20) - 1).astype(np.uint32))

    def sketch(batches):
        seen = shared.value
        for batch in batches:
            n = np.zeros(batch.num_rows, np.int64)
            marks = np.zeros((batch.num_rows, 2), np.uint64)
            bits = np.zeros((batch.num_rows, _PARITY_BITS // 8), np.uint8)
            prefix: list = [[]] * batch.num_rows
            cells: list = [[]] * batch.num_rows
            for row, shingles in _shingle_sets(batch, size):
                n[row] = len(shingles)
                marks[row] = shingles.sum(dtype=np.uint64), hashing.mix(shingles ^ np.uint64(size)).sum(dtype=np.uint64)
                odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % _PARITY_BITS, minlength=_PARITY_BITS)
                bits[row] = np.packbits((odd & 1).astype(np.uint8))
                often = seen[(shingles & np.uint64(COUNT_BUCKETS - 1)).astype(np.int64)]
                rank = (often.astype(np.uint64) << np.uint64(44)) | (shingles >> np.uint64(20))
                first = np.argsort(rank, kind="stable")[: len(shingles) + 1 - (percent * len(shingles) + 99) // 100]
                prefix[row] = shingles[first].view(np.int64)
                part = hashing.mix(shingles[first] ^ marks[row, 0]) % np.uint64(_SPLITS)
                cells[row] = np.where(often[first] > common, part + np.uint64(1), np.uint64(0)).astype(np.int8)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n), pa.array(marks[:, 0].view(np.int64)),
                 pa.array(marks[:, 1].view(np.int64)), pa.array(list(bits.view(">i8").astype(np.int64)), pa.list_(pa.int64())),
                 pa.array(prefix, pa.list_(pa.int64())), pa.array(cells, pa.list_(pa.int8()))],
                ["doc_id", "n", "mark_a", "mark_b", "bits", "prefix", "cells"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n bigint, mark_a bigint, mark_b bigint, "
                "bits array<bigint>, prefix array<bigint>, cells array<tinyint>")


def _with_leaders(batches):
    """From rows sorted by list and position: the lists of two or more rows, each row with
    the first row of its list. Only one row is kept from batch to batch.

    A row alone in its part of a cut list (cell above 0) stays too, as its first row: the
    other parts may hold sets similar to it, and all parts are compared in the end."""
    held, lead, inside = None, None, False
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if batch.num_rows == 0:
            continue
        token = batch.column("token").to_numpy()
        cell = batch.column("cell").to_numpy()
        same = np.zeros(len(token) + 1, bool)  # row k belongs to the list of row k - 1
        same[1:-1] = (token[1:] == token[:-1]) & (cell[1:] == cell[:-1])
        same[0] = inside
        start = np.maximum.accumulate(np.where(same[:-1], 0, np.arange(len(token))))
        columns = {c: batch.column(c).to_numpy()[start] for c in ("id", "n", "pos")}
        if inside:
            head = np.cumsum(~same[:-1]) == 0
            for c in columns:
                columns[c] = np.where(head, lead[c], columns[c])
        keep = same[:-1] | same[1:] | (cell > 0)
        keep[-1] = False
        if keep.any():
            yield _listed(batch, columns, keep)
        held, lead, inside = batch.slice(len(token) - 1), {c: v[-1] for c, v in columns.items()}, bool(same[-2])
    if held is not None and (inside or held.column("cell")[0].as_py() > 0):
        yield _listed(held, {c: np.array([v]) for c, v in lead.items()}, np.array([True]))


def _listed(batch: pa.RecordBatch, lead: dict, keep: np.ndarray) -> pa.RecordBatch:
    mask = pa.array(keep)
    names = ["token", "id", "n", "pos"]
    return pa.record_batch([batch.column(c).filter(mask) for c in names]
                           + [pa.array(lead[c][keep]) for c in ("id", "n", "pos")],
                           [*names, "lead_id", "lead_n", "lead_pos"])


def _may_link(a: str, b: str, percent: int) -> str:
    """Sizes and positions of a shared shingle allow enough overlap, if it is the first shared one."""
    return (f"{100 + percent} * (1 + least({a}n - {a}pos, {b}n - {b}pos) - 1) >= {percent} * ({a}n + {b}n) "
            f"and 100 * least({a}n, {b}n) >= {percent} * greatest({a}n, {b}n)")


def _linked(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough, by exact count."""
    bits = sketches.select("doc_id", "n", "bits")
    differing = "aggregate(zip_with(x.bits, y.bits, (p, q) -> bit_count(p ^ q)), 0, (s, v) -> s + v)"
    likely = written(
        pairs.join(bits.alias("x"), F.expr("a = x.doc_id")).join(bits.alias("y"), F.expr("b = y.doc_id"))
        .where(f"{100 + percent} * {differing} <= {100 - percent} * (x.n + y.n)").select("a", "b"), "pairs")
    ids = written(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")

    def collect(batches):
        for batch in batches:
            found = list(_shingle_sets(batch, size))
            rows = pa.array([row for row, _ in found], pa.int64())
            yield pa.record_batch([batch.column("doc_id").take(rows),
                                   pa.array([s.view(np.int64) for _, s in found], pa.list_(pa.int64()))],
                                  ["doc_id", "items"])

    sets = written(rows_with_ids(docs.select("doc_id", "text"), ids, "doc_id").mapInArrow(
        collect, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, items array<bigint>"), "sets")
    both = F.size(F.array_intersect("x.items", "y.items"))
    return (likely.join(sets.alias("x"), F.expr("a = x.doc_id")).join(sets.alias("y"), F.expr("b = y.doc_id"))
            .where((100 + percent) * both >= percent * (F.size("x.items") + F.size("y.items"))).select("a", "b"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents link when their sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; ``component_id`` is the smallest id reachable by links.
    """
    sketches = written(_sketches(docs, size, percent), "sketches")
    classes = written(sketches.where("n > 0 and doc_id is not null").groupBy("mark_a", "mark_b", "n")
                      .agg(F.min("doc_id").alias("rep")), "classes")
    reps = written(classes.select(F.col("rep").alias("doc_id")).distinct(), "ids")
    entries = (rows_with_ids(sketches.where("n > 0"), reps, "doc_id")
               .select(F.col("doc_id").alias("id"), "n", F.posexplode(F.arrays_zip("prefix", "cells")))
               .select(F.col("col.prefix").alias("token"), F.col("col.cells").alias("cell"), "id", "n", "pos"))
    lists = written(
        entries.repartition("token", "cell").sortWithinPartitions("token", "cell", "pos", "n", "id")
        .mapInArrow(_with_leaders, "token bigint, id bigint, n bigint, pos int, lead_id bigint, lead_n bigint, lead_pos int"),
        "lists")

    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    first = (lists.where("id != lead_id").where(_may_link("", "lead_", percent))
             .select(F.col("id").alias("a"), F.col("lead_id").alias("b")).select(*ordered).distinct())
    near = written(connected_components(_linked(first, docs, sketches, size, percent)), "near")

    # what is left: list members that no answer of a similar set covers
    sizes = near.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    known = near.join(sizes, "component").select(F.col("node").alias("id"), "component", "members")
    placed = lists.select("token", "id", "n", "pos").join(known, "id", "left").select(
        "token", "id", "n", "pos", F.coalesce("component", "id").alias("component"),
        F.coalesce("members", F.lit(1)).alias("members"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.max_by("component", "members").alias("main")).where("low < high")
    open_lists = written(placed.join(mixed.select("token", "main"), "token"), "open")
    rest = (open_lists.where("component != main").alias("x").join(open_lists.alias("y"), "token")
            .where("x.component != y.component and (y.component = y.main or x.id < y.id)")
            .where(_may_link("x.", "y.", percent))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).select(*ordered).distinct())
    links = _linked(rest, docs, sketches, size, percent).unionByName(
        near.select(F.col("node").alias("a"), F.col("component").alias("b")))
    groups = written(connected_components(links), "groups")

    answers = classes.join(groups, F.col("rep") == F.col("node"), "left").select(
        "mark_a", "mark_b", "n", F.coalesce("component", "rep").alias("found"))
    return (sketches.select("doc_id", "n", "mark_a", "mark_b").join(answers, ["mark_a", "mark_b", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, similarity of 0.75 or more."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
