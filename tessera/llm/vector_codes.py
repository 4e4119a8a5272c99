"""Short codes for vectors: product quantisation in exact integer arithmetic.

Vectors are cut into equal parts. Each part position has a codebook, fitted to all vectors
by rounds of nearest-entry assignment and averaging, and a vector's code names the nearest
entry of each of its parts. Dot products come from exact limb-split matrix products, so the
result depends neither on the order of rows nor on the machine.

Spark holds the vectors in packed blocks; a round reads them once and sends the driver only
sums of the size of the codebooks.

Rows without a usable vector (null, empty, or with a null or non-finite component) are left
out. Every other row is coded, repeated rows and rows without an id or a label included. An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, written
from tessera.llm.vectors import blocks, exact_product, is_usable, scaled, unpack

_BLOCK_ROWS = 4096


def _packed(batches):
    for batch in batches:
        for _, block in blocks(batch, _BLOCK_ROWS):
            yield pa.record_batch([pa.array([block["ids"].to_pylist()], pa.list_(pa.int64())),
                                   pa.array([block["labels"].to_pylist()], pa.list_(pa.int64())),
                                   pa.array([block["vectors"]])], ["ids", "labels", "vectors"])


def nearest_entries(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, and squared distance to it, for each part of each vector.

    ``books`` has one codebook a part: (parts, entries, width). Ties go to the lower index.
    """
    index = np.empty((len(vectors), len(books)), np.int64)
    error = np.empty_like(index)
    for part, book in enumerate(books):
        own = vectors[:, part * book.shape[1]: (part + 1) * book.shape[1]]
        distance = (book * book).sum(1) - 2 * exact_product(own, book.T)
        index[:, part] = distance.argmin(1)
        error[:, part] = distance[np.arange(len(own)), index[:, part]] + (own * own).sum(1)
    return index, error


def _refitted(packed: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them."""
    parts, entries, width = books.shape

    def add(batches):
        total = np.zeros((parts, entries, width + 1), np.int64)  # sums of components, then the count
        for batch in batches:
            for data, rows in zip(batch.column("vectors"), batch.column("n").to_numpy()):
                vectors = unpack(data.as_py(), rows, parts * width)
                index, _ = nearest_entries(vectors, books)
                for part in range(parts):
                    chosen = (np.arange(entries)[:, None] == index[:, part]).astype(np.int64)
                    total[part, :, :width] += exact_product(chosen, vectors[:, part * width: (part + 1) * width])
                    total[part, :, width] += chosen.sum(1)
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["cell", "total"])

    sums = (packed.select("vectors", F.size("ids").alias("n")).mapInArrow(add, "cell bigint, total bigint")
            .groupBy("cell").agg(F.sum("total").alias("total")).collect())
    total = np.zeros(parts * entries * (width + 1), np.int64)
    total[[r["cell"] for r in sums]] = [r["total"] for r in sums]
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def coded_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits a part), ``error`` and ``codebooks_sha256``.

    ``vectors`` has ``vec_id``, ``label`` and the integer array ``vector``, whose length is a
    multiple of ``parts``. The codebooks start as the parts of the ``entries`` vectors with
    the smallest ids (rows that share an id: by vector); with fewer vectors, of all of them.
    """
    kept = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "vector")
    packed = written(kept.mapInArrow(_packed, "ids array<bigint>, labels array<bigint>, vectors binary"), "vectors")
    first = kept.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    length = len(first[0]["vector"]) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, length // parts).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        books = _refitted(packed, books)

    def code(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = (batch.column(c)[row].values for c in ("ids", "labels"))
                index, error = nearest_entries(unpack(batch.column("vectors")[row].as_py(), len(ids), length), books)
                digits = [line.tobytes().hex() for line in index.astype(np.uint8)]
                yield pa.record_batch([ids, labels, pa.array(digits), pa.array(error.sum(1))], ["vec_id", "label", "code", "error"])

    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return packed.mapInArrow(code, "vec_id bigint, label bigint, code string, error bigint").withColumn("codebooks_sha256", F.lit(digest))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings in steps of 1/4096, with the error of each and of its label."""
    rows = read_table(spark, tables_dir, "embeddings").where(is_usable("embedding"))
    coded = written(coded_vectors(rows.select("vec_id", "label", scaled("embedding", 4096).alias("vector"))), "codes")
    labels = written(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
