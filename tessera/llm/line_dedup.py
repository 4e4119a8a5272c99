"""Removal of lines that repeat across many documents.

Method: levelled sorted runs. A run is a table of line hashes with the number of documents
that hold them, bucketed and sorted by hash, so that two runs merge without a shuffle. A new
batch of documents is counted, lines that an earlier run already holds often enough are
merge-anti-joined away, and the rest becomes a new run. Two runs of one level are compacted
into one of the next, so there are never more runs than the logarithm of the batches.

A line's key is the line without white space (space, tab, vertical tab, form feed, returns)
at its ends and with A-Z lower-cased. A null or empty text is one empty line. Blank lines are
never removed. Every row counts as one document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, written
from tessera.llm.hashing import line_hashes, text_blocks
from tessera.session import scratch_path


def _document_lines(batch: pa.RecordBatch, min_chars: int) -> Iterator[pa.RecordBatch]:
    """``_row`` and ``line`` for every distinct line hash of every text of a batch."""
    rows = batch.column("_row").to_numpy()
    for first, end, data, starts in text_blocks(batch.column("text")):
        hashes, chars, begins = line_hashes(data, starts)
        text = np.repeat(np.arange(first, end), np.diff(begins))
        long = chars >= max(min_chars, 1)
        hashes, text = hashes[long], text[long]
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield pa.record_batch([rows[text[new]], hashes[new].view(np.int64)], ["_row", "line"])


def _without_lines(texts: pa.Array, drops: list[list[int]], min_chars: int) -> tuple[list[str], list[int]]:
    """Each text without the lines whose hashes stand in its entry of ``drops``, and how many went."""
    kept, gone = [], []
    for first, end, data, starts in text_blocks(texts):
        hashes, chars, begins = line_hashes(data, starts)
        hashes = hashes.view(np.int64)
        for number in range(first, end):
            at = slice(begins[number - first], begins[number - first + 1])
            stays = (chars[at] < max(min_chars, 1)) | ~np.isin(hashes[at], drops[number])
            lines = texts[number].as_py().split("\n")
            kept.append("\n".join(compress(lines, stays.tolist())))
            gone.append(len(lines) - int(stays.sum()))
    return kept, gone


class LineRuns:
    """Document counts of line hashes, gathered batch by batch."""

    def __init__(self, spark: SparkSession, min_docs: int, buckets: int | None = None):
        self.spark, self.min_docs = spark, min_docs
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[str | None] = []  # at most one run a level

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", scratch_path(self.spark, name)).saveAsTable(name))
        return name

    def _merge(self, older: DataFrame, newer: DataFrame) -> DataFrame:
        return older.withColumnRenamed("docs", "more").join(newer, "line", "full").select(
            "line", (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"))

    def _runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for name in self.levels if name]

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row (``line``) for every document and distinct line of it."""
        run = lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
        for older in self._runs():
            run = run.join(older.where(F.col("docs") >= self.min_docs), "line", "left_anti")
        name, level = self._write(run), 0
        while level < len(self.levels) and self.levels[level]:
            older = self.levels[level]
            merged = self._write(self._merge(self.spark.table(older), self.spark.table(name)))
            self._forget(older, name)
            self.levels[level], name, level = None, merged, level + 1
        self.levels[level:level + 1] = [name]

    def _forget(self, *names: str) -> None:
        for name in names:  # the catalogue entry only; the files stay in the scratch area
            self.spark.sql(f"DROP TABLE {name}")

    def frequent(self) -> DataFrame:
        """``line`` of every hash in ``min_docs`` documents or more."""
        runs = self._runs()
        total = runs[0]
        for run in runs[1:]:
            total = self._merge(total, run)
        found = written(total.where(F.col("docs") >= self.min_docs).select("line"), "lines")
        self._forget(*(name for name in self.levels if name))
        self.levels = []
        return found


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4,
                        copies_count: bool = True) -> DataFrame:
    """``docs`` with every line removed whose key occurs in ``min_docs`` documents or more.

    Adds ``n_lines`` (before) and ``n_dropped``. A document that loses all its lines keeps
    an empty text. ``batches`` is how many portions the documents are counted in. Unless
    ``copies_count``, documents with the same text count as one, so that a text does not
    lose its lines for being copied.
    Input columns with the names of the added ones are replaced.
    """
    spark, docs = docs.sparkSession, docs.drop("n_lines", "n_dropped")
    columns = docs.columns
    row = F.xxhash64("doc_id", "text") if copies_count else F.xxhash64("text")

    def keys(batches_of_texts):
        for batch in batches_of_texts:
            yield from _document_lines(batch, min_chars)

    lines = docs.select(row.alias("_row"), "text").mapInArrow(keys, "_row bigint, line bigint")
    lines = written((lines if copies_count else lines.distinct()).withColumn("_batch", F.pmod("_row", F.lit(batches))), "lines")
    runs = LineRuns(spark, min_docs)
    for number in range(batches):
        runs.add(lines.where(F.col("_batch") == number).select("line"))
    drops = (lines.join(runs.frequent(), "line").groupBy("_row").agg(F.collect_set("line").alias("_drop")))

    def filtered(frames):
        for batch in frames:
            text, drop = pc.fill_null(batch.column("text"), ""), batch.column("_drop")
            total = pc.add(pc.count_substring(text, "\n"), 1).cast(pa.int64())
            hit = drop.is_valid()
            kept, lost = _without_lines(text.filter(hit), drop.filter(hit).to_pylist(), min_chars)
            gone = np.zeros(len(text), np.int64)
            gone[hit.to_numpy(zero_copy_only=False)] = lost
            text = pc.replace_with_mask(text, hit, pa.array(kept, text.type))
            yield pa.record_batch([text if c == "text" else batch.column(c) for c in columns]
                                  + [total, pa.array(gone)], [*columns, "n_lines", "n_dropped"])

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", n_lines bigint, n_dropped bigint"
    return docs.withColumn("_row", row).join(drops, "_row", "left").drop("_row").mapInArrow(filtered, kind)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines found in ten documents or more, as counts and a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
