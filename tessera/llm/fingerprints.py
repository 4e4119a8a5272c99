"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Method: comparing through anchors. The code words of a perfect Hamming code on 31 bits are
the anchors: every pattern of 31 bits is an anchor or one bit away from exactly one. Two
fingerprints that differ in at most two bits differ in at most one bit of their first or of
their second half. There, the anchor nearest to one of them is at most two bits from the
other. So for each half a fingerprint is placed at its nearest anchor and copied to all
anchors within two bits (16 at most), and is compared only with what meets it at an anchor.

Equal fingerprints are one class and travel once. An anchor that many classes share is an
ordinary join key, which adaptive execution splits. A class has at most 2,080 others within
two bits, so the links found grow with the classes, not with their pairs.

A null or wordless text has fingerprint zero and is linked like any other. Every row is a
document; rows without an id get the group of their fingerprint, or none if no row in it
has an id.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, written
from tessera.llm.components import connected_components
from tessera.operators.joins import by_shuffle

_SEED = 42
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, size: int = 3) -> int:
    """Bits that are set in over half of the hashes of ``size`` words, each occurrence counted.

    Words are separated by ASCII white space; A-Z count as a-z. Fewer words are one shingle.
    """
    words = (text or "").encode().lower().split()  # on bytes, both treat ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = [m.start() for m in re.finditer(b" ", line)] + [len(line)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], _SEED) for a, b in zip(starts, ends[min(size, len(ends)) - 1:])], np.uint64)
    counts = np.zeros((8, 8), np.int64)
    for at in range(0, len(hashes), 255):  # eight counters of one byte are added at once
        for bit in range(8):
            lanes = ((hashes[at: at + 255] >> np.uint64(bit)) & _LANES).sum(dtype=np.uint64)
            counts[:, bit] += np.frombuffer(lanes.astype("<u8").tobytes(), np.uint8)
    return sum(1 << k for k in np.flatnonzero(2 * counts.reshape(-1) > len(hashes)).tolist())


def with_fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed number) of every row of ``docs``."""
    def mark(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), size) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(mark, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits bigint")


def _anchors(half: str, reach: int) -> Column:
    """The code words within ``reach`` (1 or 2) bits of the 31-bit number ``half``.

    The positions of a code word's set bits, counted from 1, have the exclusive or 0; that of
    any other pattern names the bit to flip, or two bits whose positions combine to it.
    """
    masks = [sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1) for k in range(5)]
    wrong = " | ".join(f"((bit_count({half} & {m}L) & 1) << {k})" for k, m in enumerate(masks))
    one = f"if(wrong = 0, {half}, {half} ^ (1L << (wrong - 1)))"
    two = f"transform(filter(sequence(1, 31), i -> i < (i ^ wrong)), i -> {half} ^ (1L << (i - 1)) ^ (1L << ((i ^ wrong) - 1)))"
    near = f"array({one})" if reach == 1 else f"if(wrong = 0, array({half}), concat(array({one}), {two}))"
    return F.expr(f"flatten(transform(array({wrong}), wrong -> {near}))")


def close_pairs(classes: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints ``bits`` that differ in one or two bits."""
    halves = classes.select("bits", F.explode(F.expr(
        f"array(struct(0 as side, bits & {(1 << 31) - 1}L as half), struct(1 as side, shiftrightunsigned(bits, 32) & {(1 << 31) - 1}L as half))")).alias("of")
    ).select("bits", "of.*")
    home = halves.select(F.col("bits").alias("a"), "side", F.explode(_anchors("half", 1)).alias("anchor"))
    copies = halves.select(F.col("bits").alias("b"), "side", F.explode(_anchors("half", 2)).alias("anchor"))
    return home.join(by_shuffle(copies), ["side", "anchor"]).where("a != b and bit_count(a ^ b) <= 2").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def fingerprint_groups(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents link when their fingerprints differ in two bits or fewer; ``component_id`` is
    the smallest id reachable by links.
    """
    marked = written(with_fingerprints(docs, size), "fingerprints")
    classes = written(marked.groupBy("bits").agg(F.min("doc_id").alias("least")), "classes")
    linked = written(connected_components(close_pairs(classes)), "linked")
    grouped = classes.join(linked, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component"))
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    answers = written(grouped.join(named, "component").select("bits", "component_id"), "answers")
    return marked.join(answers, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents on three-word shingles, and their groups."""
    return fingerprint_groups(read_table(spark, tables_dir, "documents"))
