"""Language of a text by language-bitmask filters of letter sequences.

Method: a sequence of four bytes that is frequent in a language sets that language's bit at
two hashed places of a table. Looking a sequence up (the AND of both places) returns every
language that has it at once: a Bloom filter for each language, sliced by bits. The share of
a text's sequences that a language has, less the share that its filter would answer by
accident, decides. The table has a fixed size, so it is broadcast.

Letters are lower-cased, other ASCII characters are one kind of gap. Null texts, and texts
without a letter, are ``und`` (undetermined).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import hashing
from tessera.llm.common import read_table

SLOTS = 1 << 18
UNDETERMINED = "und"
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _sequences(texts: pa.Array):
    """Blocks of texts: first row, end row, the four bytes from each position on, and text bounds."""
    padded = pc.binary_join_element_wise("  ", pc.utf8_lower(texts.fill_null("")), "  ", "")
    for first, end, data, starts in hashing.text_blocks(padded):
        letters = _BYTES[data].astype(np.uint32)
        found = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24
        yield first, end, found, starts


def _places(sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mixed = hashing.mix(sequences.astype(np.uint64) + np.uint64(1))
    return (mixed % np.uint64(SLOTS)).astype(np.int64), ((mixed >> np.uint64(32)) % np.uint64(SLOTS)).astype(np.int64)


def _document_counts(batches):
    """``lang``, ``sequence`` and the texts of the batch that have it."""
    for batch in batches:
        langs, found = np.array(batch.column("lang").to_pylist(), object), {}
        for first, _, sequences, starts in _sequences(batch.column("text")):
            for k in range(len(starts) - 1):
                found.setdefault(langs[first + k], []).append(np.unique(sequences[starts[k]: starts[k + 1] - 3]))
        for lang, parts in found.items():
            values, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(values), pa.string()), pa.array(values.astype(np.int64)),
                                   pa.array(counts.astype(np.int64))], ["lang", "sequence", "docs"])


class LanguageFilter:
    """Bit table of the frequent sequences of each language."""

    def __init__(self, langs: list[str], table: np.ndarray):
        self.langs, self.table = langs, table  # table: one row for every 63 languages
        self.by_accident = np.array([
            ((table[k // 63] >> np.uint64(k % 63)) & np.uint64(1)).mean() ** 2 for k in range(len(langs))])

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the corrected share of sequences that the language has."""
        out = np.zeros((len(texts), len(self.langs)))
        for first, end, sequences, starts in _sequences(texts):
            one, two = _places(sequences)
            inside = sequences != 0x20202020
            total = _sums(inside, starts)
            for row, bits in enumerate(self.table):
                mask = np.where(inside, bits[one] & bits[two], np.uint64(0))
                for k in range(63 * row, min(63 * row + 63, len(self.langs))):
                    out[first:end, k] = _sums((mask >> np.uint64(k % 63)) & np.uint64(1), starts) / np.maximum(total, 1)
        return np.clip((out - self.by_accident) / (1 - self.by_accident), 0, 1)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    upto = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return upto[starts[1:] - 3] - upto[starts[:-1]]


def train_filter(labelled: DataFrame, docs_per_language: int = 5000, least_share: float = 0.02) -> LanguageFilter:
    """Learn from ``text`` and non-null ``lang``.

    About ``docs_per_language`` texts of each language, chosen by hash, are read. A sequence
    belongs to a language if ``least_share`` of its texts have it, which bounds their number.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    langs = sorted(sizes)
    if not langs:
        return LanguageFilter([], np.zeros((0, SLOTS), np.uint64))
    spark = labelled.sparkSession
    plan = F.broadcast(spark.createDataFrame(  # one row for each language
        [(lang, k, min(1.0, docs_per_language / sizes[lang]), least_share * min(docs_per_language, sizes[lang]))
         for k, lang in enumerate(langs)], "lang string, bit int, part double, least double"))
    chosen = labelled.join(plan, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("part") * 1_000_000)
    frequent = (chosen.select("lang", "text").mapInArrow(_document_counts, "lang string, sequence bigint, docs bigint")
                .groupBy("lang", "sequence").agg(F.sum("docs").alias("docs"))
                .join(plan, "lang").where("docs >= least").select("bit", "sequence").toPandas())
    table = np.zeros((-(-len(langs) // 63), SLOTS), np.uint64)
    for bit, rows in frequent.groupby("bit"):
        for places in _places(rows["sequence"].to_numpy()):
            table[bit // 63, places] |= np.uint64(1 << bit % 63)
    return LanguageFilter(langs, table)


def with_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the predicted language's corrected share (0 to 1)."""
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        found = shared.value
        names = np.array([*found.langs, UNDETERMINED], object)
        for batch in batches:
            texts = batch.column("text")
            lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if found.langs:
                shares = found.shares(texts)
                best = np.where(lettered, shares.argmax(axis=1), best)
                score = np.where(lettered, shares.max(axis=1), 0.0)
            yield pa.record_batch([*batch.columns, pa.array(names[best], pa.string()), pa.array(score)],
                                  [*columns, "lang_pred", "score"])

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the three quarters not held out."""
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(0))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", (part == 2).alias("held_out"))
    model = train_filter(docs.where("not held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
