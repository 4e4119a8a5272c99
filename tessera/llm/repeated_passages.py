"""Passages that repeat across documents, found with a sparse suffix array.

Method: only suffixes that start at minimiser positions are kept: of every 35 consecutive
16-word sequences, the one with the least hash. Two documents that share 50 words share such
a sequence at the same place in them. The suffixes whose first 16 words occur again are sorted
across the cluster, each is compared with its neighbours from other documents, and the match
is extended word by word to the right and to the left, as far as the next minimiser can be.
Sorting once by what follows and once by what precedes finds the longest matches of either
side. Overlapping matches are joined to passages of any length.

Words are split at ASCII white space and compared with A-Z lower-cased. Null texts have none.
Every row counts as one document, but rows that share an id are not compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import hashing
from tessera.llm.common import read_table, written

LEAD = 16  # words that a suffix is looked up by


def minimisers(leads: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least hash of any ``window`` neighbours."""
    if len(leads) < window:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(leads, window).min(axis=1)
    padded = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
    return np.flatnonzero(np.lib.stride_tricks.sliding_window_view(padded, window).max(axis=1) == leads)


def _suffixes(least_words: int):
    def find(batches):
        for batch in batches:
            rows, spots, keys = [], [], []
            for first, _, data, starts in hashing.text_blocks(batch.column("text")):
                words, at = hashing.word_hashes(data, starts)
                leads = hashing.shingle_hashes(words, LEAD)
                for k in np.flatnonzero(np.diff(at) >= least_words):
                    own = leads[at[k]: at[k + 1] - LEAD + 1]
                    chosen = minimisers(own, least_words - LEAD + 1)
                    rows.append(np.full(len(chosen), first + k))
                    spots.append(chosen)
                    keys.append(own[chosen])
            if rows:
                yield pa.record_batch([batch.column("row").take(pa.array(np.concatenate(rows))),
                                       pa.array(np.concatenate(spots).astype(np.int32)),
                                       pa.array(np.concatenate(keys).view(np.int64))], ["row", "spot", "key"])
    return find


def _contexts(reach: int):
    """For each wanted suffix: the ``reach`` words before it (nearest first) and after its lead.

    Each word is four bytes of its hash; beyond the text there are zeros, which match nothing.
    """
    def find(batches):
        for batch in batches:
            wanted = batch.column("spots").to_pylist()
            for first, end, data, starts in hashing.text_blocks(batch.column("text")):
                words, at = hashing.word_hashes(data, starts)
                short = (words >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
                rows, spots, leads, before, after = [], [], [], [], []
                for k in range(end - first):
                    own = np.array(sorted(wanted[first + k]), np.int64)
                    text = np.concatenate([np.zeros(reach, np.uint32), short[at[k]: at[k + 1]], np.zeros(reach, np.uint32)])
                    around = np.lib.stride_tricks.sliding_window_view(text, reach)
                    rows.append(np.full(len(own), first + k))
                    spots.append(own)
                    leads.append(hashing.shingle_hashes(words[at[k]: at[k + 1]], LEAD)[own])
                    before.append(around[own][:, ::-1])
                    after.append(around[own + reach + LEAD])
                rows = pa.array(np.concatenate(rows))
                yield pa.record_batch(
                    [batch.column("doc_id").take(rows), batch.column("row").take(rows),
                     pa.array(np.concatenate(spots).astype(np.int32)), pa.array(np.concatenate(leads).view(np.int64)),
                     *(pa.array([x.tobytes() for x in np.concatenate(part)], pa.binary()) for part in (before, after))],
                    ["doc_id", "row", "spot", "key", "before", "after"])
    return find


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Leading words that two context tables have in common, row by row."""
    other = np.hstack([(a != b) | (a == 0), np.ones((len(a), 1), bool)])
    return other.argmax(axis=1)


def _neighbour_matches(least_words: int, reach: int):
    """Compare each row with the nearest rows of other documents, before and after it.

    The first and last rows of a partition come out again with ``edge`` set, as their
    neighbours may be in the partitions beside it.
    """
    def compare(table: pa.Table):
        key = table["key"].to_numpy()
        doc = np.array(table["doc_id"].to_pylist(), object)
        n = len(key)
        text = [np.frombuffer(b"".join(table[c].to_pylist()), np.uint32).reshape(n, reach) for c in ("before", "after")]
        new = np.ones(n, bool)
        new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
        start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        ends = np.append(np.flatnonzero(new)[1:], n)
        spot = table["spot"].to_numpy()
        for other in (start - 1, ends[np.cumsum(new) - 1]):
            mine = np.flatnonzero((other >= 0) & (other < n))
            mine = mine[key[mine] == key[other[mine]]]
            left, right = (_shared(t[mine], t[other[mine]]) for t in text)
            long = left + right + LEAD >= least_words
            mine, left, right = mine[long], left[long], right[long]
            yield pa.record_batch(
                [*(table[c].combine_chunks().take(pa.array(mine)) for c in ("doc_id", "row")),
                 pa.array((spot[mine] - left).astype(np.int32)), pa.array((spot[mine] + LEAD + right).astype(np.int32)),
                 table["doc_id"].combine_chunks().take(pa.array(other[mine]))],
                ["doc_id", "row", "start", "end", "like_doc"])

    def run(batches):
        held, first = None, None
        empty = {c: None for c in ("spot", "key", "before", "after")}
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            first = table.slice(0, 1) if first is None else first
            table = pa.concat_tables([held, table]) if held is not None else table
            for found in compare(table):
                yield _padded(found, empty, table.schema)
            held = _last_two_documents(table)
        if held is not None:
            for rows in (first, held):
                yield _edges(rows)
    return run


def _last_two_documents(table: pa.Table) -> pa.Table:
    """The last row, and the last one before it from another document."""
    docs = table["doc_id"].to_pylist()
    other = next((k for k in range(len(docs) - 2, -1, -1) if docs[k] != docs[-1]), None)
    return table.take(pa.array([*([] if other is None else [other]), len(docs) - 1]))


_OUT = ["doc_id", "row", "start", "end", "like_doc", "edge", "spot", "key", "before", "after"]


def _padded(found: pa.RecordBatch, empty: dict, schema: pa.Schema) -> pa.RecordBatch:
    n = found.num_rows
    return pa.record_batch([*found.columns, pa.array([False] * n, pa.bool_()), *(pa.nulls(n, schema.field(c).type) for c in empty)], _OUT)


def _edges(rows: pa.Table) -> pa.RecordBatch:
    n, rows = rows.num_rows, rows.combine_chunks()
    column = {c: rows[c].combine_chunks() for c in rows.column_names}
    nothing = pa.nulls(n, pa.int32())
    return pa.record_batch([column["doc_id"], column["row"], nothing, nothing, pa.nulls(n, column["doc_id"].type),
                            pa.array([True] * n), *(column[c] for c in ("spot", "key", "before", "after"))], _OUT)


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """One row for each maximal passage: ``doc_id``, first word ``start`` (from 0), ``end``
    (exclusive), ``n_words``, and ``like_doc``, the least id met that shares a part of it."""
    reach = least_words - LEAD
    base = docs.where("text is not null").select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    suffixes = written(base.select("row", "text").mapInArrow(_suffixes(least_words), "row bigint, spot int, key bigint"), "suffixes")
    again = suffixes.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    wanted = suffixes.join(again, "key").groupBy("row").agg(F.collect_set("spot").alias("spots"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    context = f"doc_id {kind}, row bigint, spot int, key bigint, before binary, after binary"
    around = written(base.join(wanted, "row").select("doc_id", "row", "text", "spots").mapInArrow(_contexts(reach), context), "contexts")
    compare = _neighbour_matches(least_words, reach)
    found = None
    for order in (["key", "after", "before"], ["key", "before", "after"]):
        order = [*order, "doc_id", "spot"]
        schema = (f"doc_id {kind}, row bigint, start int, end int, like_doc {kind}, edge boolean, "
                  "spot int, key bigint, before binary, after binary")
        matches = written(around.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, schema), "matches")
        # a few rows of each partition: its first and last ones
        border = (matches.where("edge").select("doc_id", "row", "spot", "key", "before", "after")
                  .repartition(1).sortWithinPartitions(*order).mapInArrow(compare, schema))
        for part in (matches, border):
            part = part.where("not edge").select("doc_id", "row", "start", "end", "like_doc")
            found = part if found is None else found.unionByName(part)
    spans = found.groupBy("doc_id", "row", "start", "end").agg(F.min("like_doc").alias("like_doc"))
    in_order = Window.partitionBy("doc_id", "row").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("opens").over(in_order))
            .groupBy("doc_id", "row", "passage").agg(
                F.min("start").alias("start"), F.max("end").alias("end"), F.min("like_doc").alias("like_doc"))
            .select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "like_doc"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
