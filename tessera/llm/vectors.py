"""Integer vectors in packed blocks, and exact integer matrix products on them.

A block is one row that holds many vectors: their ids, their labels, all components as
little-endian bytes, and the least and largest component of each dimension (its zone map).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SCHEMA = ("ids array<bigint>, labels array<bigint>, vectors binary, "
                "low array<bigint>, high array<bigint>, label_low bigint, label_high bigint")


def is_usable(vector: str) -> Column:
    """Whether an array column is present, not empty, and has only finite components."""
    return F.expr(f"{vector} is not null and size({vector}) > 0 and "
                  f"forall({vector}, x -> x is not null and abs(double(x)) < double('infinity'))")


def scaled(vector: str, factor: int) -> Column:
    """Every component x of an array column as floor(factor * x), with x as a double."""
    return F.expr(f"transform({vector}, x -> floor({factor} * double(x)))")


def matrix(column: pa.Array) -> np.ndarray:
    """The arrays of an Arrow column as rows. They must have one length."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(column) == 0 or len(values) % len(column) or np.any(np.diff(column.offsets.to_numpy()) != len(values) // len(column)):
        raise ValueError("the vectors of one table must have the same length")
    return values.reshape(len(column), -1)


def pack(vectors: np.ndarray) -> bytes:
    """Components in the fewest bytes (2, 4 or 8 each) that hold all of them."""
    kind = next((k for k in ("<i2", "<i4") if np.iinfo(k).min <= vectors.min() and vectors.max() <= np.iinfo(k).max), "<i8")
    return vectors.astype(kind).tobytes()


def unpack(data: bytes, rows: int, dimensions: int) -> np.ndarray:
    """The vectors that ``pack`` stored."""
    return np.frombuffer(data, f"<i{len(data) // (rows * dimensions)}").reshape(rows, dimensions).astype(np.int64)


def blocks(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, dict]]:
    """Row numbers and block columns of every ``size`` rows of ``batch``, each block by id."""
    if batch.num_rows == 0:
        return
    vectors = matrix(batch.column("vector"))
    ids, labels = (batch.column(c).cast(pa.int64()) for c in ("vec_id", "label"))
    order = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    for at in range(0, batch.num_rows, size):
        rows = at + np.argsort(order[at: at + size], kind="stable")
        own, label = vectors[rows], labels.take(pa.array(rows))
        seen = label.drop_null().to_numpy()
        yield rows, {"ids": ids.take(pa.array(rows)), "labels": label, "vectors": pack(own), "low": own.min(0), "high": own.max(0),
                     "label_low": int(seen.min()) if len(seen) else None, "label_high": int(seen.max()) if len(seen) else None}


def _limbs(values: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Limbs of ``width`` bits, lowest first; the last one carries the sign."""
    while values.size and (values.min() < -(1 << width) or values.max() > 1 << width):
        yield (values & ((1 << width) - 1)).astype(np.float64)
        values = values >> width
    yield values.astype(np.float64)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices, exact wherever the result fits 64 bits.

    Both sides are cut into limbs so narrow that every float64 sum of limb products stays
    below 2**53. Each pair of limbs is then one BLAS product without rounding, and the
    pairs are put together in int64.
    """
    width = (52 - a.shape[1].bit_length()) // 2
    right = list(_limbs(b, width))
    total = np.zeros((a.shape[0], b.shape[1]), np.int64)
    for i, x in enumerate(_limbs(a, width)):
        for j, y in enumerate(right):
            if width * (i + j) < 64:
                total += (x @ y).astype(np.int64) << (width * (i + j))
    return total
