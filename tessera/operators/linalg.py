"""Distributed matrices held as long (i, j, value) tables, zeros omitted.

A product joins the two sides on the inner index and sums per output cell, so it is
a shuffle join plus a partially aggregated group-by; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix_multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """C = A B for A(i, j, value) and B(j, k, value); returns (i, k, value)."""
    left = a.select(F.col("i"), F.col("j").alias("_inner"), F.col("value").alias("_a"))
    right = b.select(F.col("j").alias("_inner"), F.col("k"), F.col("value").alias("_b"))
    return (left.join(right, "_inner").groupBy("i", "k")
            .agg(F.sum(F.col("_a") * F.col("_b")).alias("value")))


def scale_rows(m: DataFrame, weights: DataFrame) -> DataFrame:
    """diag(w) M for weights(i, w): each row of M times its weight."""
    return m.join(weights, "i").select("i", "j", (F.col("value") * F.col("w")).alias("value"))


def scale_columns(m: DataFrame, weights: DataFrame) -> DataFrame:
    """M diag(w) for weights(j, w)."""
    return m.join(weights, "j").select("i", "j", (F.col("value") * F.col("w")).alias("value"))


def transpose(m: DataFrame) -> DataFrame:
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def svd(rows: DataFrame, key: str, vec: str, width: int, k: int, tol: float = 1e-12):
    """Thin SVD of a tall matrix held as rows of fixed-width arrays.

    The width x width Gram matrix A'A is summed on the executors (map-side combined),
    decomposed on the driver, and U = A V / sigma is computed row by row, so only
    width x width numbers reach the driver. Axes with a singular value below ``tol``
    are dropped; each axis is signed so that its largest-magnitude V entry is positive.
    Returns (singular values, V as a width x k array, U as a DataFrame of key, u).
    """
    import numpy as np

    from tessera.operators.correspondence import pair_sums

    g = np.zeros((width, width))
    for r in pair_sums(rows, F.col(vec), width).collect():
        g[r["col_j"], r["col_k"]] = r["value"] or 0.0
    vals, vecs = np.linalg.eigh(g)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    keep = [a for a in range(min(k, width)) if np.sqrt(vals[a]) > tol]
    sigma = np.sqrt(vals[keep])
    v = vecs[:, keep]
    for a in range(v.shape[1]):
        if v[np.argmax(np.abs(v[:, a])), a] < 0:
            v[:, a] = -v[:, a]
    cols = []
    for a in range(v.shape[1]):
        proj = None
        for j in range(width):
            term = F.get(F.col(vec), j) * F.lit(float(v[j, a]))
            proj = term if proj is None else proj + term
        cols.append(proj / F.lit(float(sigma[a])))
    u = rows.select(F.col(key), F.array(*cols).alias("u"))
    return sigma, v, u
