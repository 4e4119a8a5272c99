"""Correspondence analysis of a count table held as keyed rows of count arrays.

Notation: n is the grand total, p_ij = n_ij / n, row mass r_i = sum_j p_ij, column
mass c_j = sum_i p_ij. Rows and columns with a zero total are dropped.

The table is long in rows and narrow in columns. Column margins (one number per
column) are computed by a one-row aggregate and attached to every row through a
one-row cross join, so each per-cell quantity is a narrow projection of the count
rows. The decomposition uses the columns x columns Gram matrix of the standardised
residuals, summed on the executors; only that small matrix reaches the driver, and
row coordinates are then computed row by row on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = "counts"


def _arr(col: str = COUNTS) -> Column:
    return F.col(col)


def row_total(col: str = COUNTS) -> Column:
    return F.aggregate(_arr(col), F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def cells(rows: DataFrame, key: str, col: str = COUNTS) -> DataFrame:
    """(key, col, n) for every array position, zeros included."""
    return rows.select(F.col(key), F.posexplode(_arr(col)).alias("col", "n")) \
        .select(key, F.col("col").cast("int"), F.col("n").cast("bigint"))


def sum_by(rows: DataFrame, group: str, width: int, col: str = COUNTS) -> DataFrame:
    """Element-wise sum of the count arrays of each group, with the group's row count."""
    return rows.groupBy(group).agg(
        F.array(*[F.sum(F.get(_arr(col), j)).cast("bigint") for j in range(width)]).alias(col),
        F.count(F.lit(1)).alias("n_rows"))


def margins_row(rows: DataFrame, width: int, col: str = COUNTS) -> DataFrame:
    """One row: column totals as an array and the grand total."""
    totals = [F.sum(F.get(_arr(col), j)).cast("bigint") for j in range(width)]
    return rows.agg(F.array(*totals).alias("_ctot")).select(
        "_ctot", F.aggregate("_ctot", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("_n"))


def with_margins(rows: DataFrame, key: str, width: int, col: str = COUNTS) -> DataFrame:
    """Kept rows (total > 0) with their total, the column totals and the grand total."""
    m = margins_row(rows, width, col)
    kept = rows.select(key, col, row_total(col).alias("_rtot")).where(F.col("_rtot") > 0)
    return kept.crossJoin(F.broadcast(m))


def kept_cells(rows: DataFrame, key: str, width: int, col: str = COUNTS, nonzero: bool = False) -> DataFrame:
    """(key, col, n, row total, column total, grand total) over kept rows and kept columns."""
    wm = with_margins(rows, key, width, col)
    exploded = wm.select(key, "_rtot", "_ctot", "_n", F.posexplode(col).alias("col", "n"))
    out = exploded.select(key, F.col("col").cast("int").alias("col"), F.col("n").cast("bigint").alias("n"),
                          "_rtot", F.get(F.col("_ctot"), F.col("col")).alias("_c"), "_n").where(F.col("_c") > 0)
    return out.where(F.col("n") != 0) if nonzero else out


def margins(rows: DataFrame, key: str, width: int, col: str = COUNTS) -> DataFrame:
    """Kept rows (axis 'row') and kept columns (axis 'col'): totals, masses, grand total."""
    wm = with_margins(rows, key, width, col)
    row_part = wm.select(F.lit("row").alias("axis"), F.col(key).cast("bigint").alias("id"),
                         F.col("_rtot").alias("total"), (F.col("_rtot") / F.col("_n")).alias("mass"),
                         F.col("_n").alias("grand_total"))
    m = margins_row(rows, width, col)
    col_part = m.select(F.posexplode("_ctot").alias("id", "total"), "_n").where(F.col("total") > 0).select(
        F.lit("col").alias("axis"), F.col("id").cast("bigint"), "total",
        (F.col("total") / F.col("_n")).alias("mass"), F.col("_n").alias("grand_total"))
    return row_part.unionByName(col_part)


def frequencies(kc: DataFrame, key: str) -> DataFrame:
    return kc.select(key, "col", (F.col("n") / F.col("_n")).alias("p"))


def row_profiles(kc: DataFrame, key: str) -> DataFrame:
    return kc.select(key, "col", (F.col("n") / F.col("_rtot")).alias("profile"))


def column_profiles(kc: DataFrame, key: str) -> DataFrame:
    return kc.select(key, "col", (F.col("n") / F.col("_c")).alias("profile"))


def _rc(kc_cols=None):
    r = F.col("_rtot") / F.col("_n")
    c = F.col("_c") / F.col("_n")
    return r, c


def expected(kc: DataFrame, key: str) -> DataFrame:
    r, c = _rc()
    return kc.select(key, "col", (r * c).alias("expected"), (F.col("_n") * r * c).alias("expected_count"))


def chi_square(kc: DataFrame, key: str) -> DataFrame:
    r, c = _rc()
    e = F.col("_n") * r * c
    return kc.select(key, "col", F.col("n").alias("observed"), e.alias("expected_count"),
                     (F.pow(F.col("n") - e, 2) / e).alias("chi2"))


def residuals(kc: DataFrame, key: str, absolute: bool = False) -> DataFrame:
    """Standardised residuals (p - r c) / sqrt(r c); signed unless ``absolute``."""
    r, c = _rc()
    p = F.col("n") / F.col("_n")
    s = (p - r * c) / F.sqrt(r * c)
    return kc.select(key, "col", (F.abs(s) if absolute else s).alias("s"))


def _residual_array(width: int, col: str = COUNTS) -> Column:
    """Per kept row, the residual of every column (0 for dropped columns), as an array."""
    n = F.col("_n").cast("double")
    r = F.col("_rtot") / n
    out = []
    for j in range(width):
        c = F.get(F.col("_ctot"), j) / n
        p = F.get(F.col(col), j) / n
        out.append(F.when(c > 0, (p - r * c) / F.sqrt(r * c)).otherwise(F.lit(0.0)))
    return F.array(*out)


def pair_sums(df: DataFrame, vec: Column, width: int) -> DataFrame:
    """(col_j, col_k, value): sum over rows of vec[j] * vec[k] for every ordered column pair.

    Each row emits its width x width products through a nested ``transform`` and a
    ``posexplode``; the group-by on the pair index combines them map-side, so each
    partition ships at most width x width partial sums.
    """
    products = F.flatten(F.transform(vec, lambda x: F.transform(vec, lambda y: x * y)))
    sums = (df.select(F.posexplode(products).alias("_p", "_v"))
            .groupBy("_p").agg(F.sum("_v").alias("value")))
    return sums.select((F.col("_p") / width).cast("int").alias("col_j"),
                       (F.col("_p") % width).cast("int").alias("col_k"), "value")


def cross_product_table(rows: DataFrame, width: int, col: str = COUNTS) -> DataFrame:
    """(col_j, col_k, value) for every ordered column pair of the raw counts."""
    out = pair_sums(rows, F.col(col), width)
    return out.select("col_j", "col_k", F.col("value").cast("bigint"))


def inertia_matrix(rows: DataFrame, key: str, width: int, col: str = COUNTS) -> DataFrame:
    """T_jk = sum_i p_ij p_ik / (r_i c_k) - c_j for every ordered pair of kept columns."""
    wm = with_margins(rows, key, width, col)
    # p_ij / sqrt(r_i) per row, so that pair sums give sum_i p_ij p_ik / r_i
    n = F.col("_n").cast("double")
    scaled = F.transform(F.col(col), lambda x: x / n / F.sqrt(F.col("_rtot") / n))
    sums = pair_sums(wm, scaled, width)
    m = margins_row(rows, width, col)
    cj = F.get(F.col("_ctot"), F.col("col_j")) / F.col("_n")
    ck = F.get(F.col("_ctot"), F.col("col_k")) / F.col("_n")
    return (sums.crossJoin(F.broadcast(m)).where((cj > 0) & (ck > 0))
            .select("col_j", "col_k", (F.col("value") / ck - cj).alias("t")))


class CAFit:
    """Result of a correspondence analysis: singular values, V and the margins."""

    def __init__(self, singular_values, v, col_totals, n, n_rows_kept):
        self.singular_values = singular_values
        self.v = v
        self.col_totals = col_totals
        self.n = n
        self.n_rows_kept = n_rows_kept

    @property
    def n_axes(self) -> int:
        n_cols = int(sum(1 for t in self.col_totals if t > 0))
        return max(0, min(self.n_rows_kept, n_cols) - 1)


def fit(rows: DataFrame, key: str, width: int, col: str = COUNTS) -> CAFit:
    """Gram matrix of the residuals summed on the executors, eigen-decomposed on the driver.

    Each axis is signed so that its largest-magnitude V entry is positive.
    """
    wm = with_margins(rows, key, width, col).withColumn("_s", _residual_array(width, col))
    g = np.zeros((width, width))
    for r in pair_sums(wm, F.col("_s"), width).collect():
        g[r["col_j"], r["col_k"]] = r["value"] or 0.0
    row = margins_row(rows, width, col).crossJoin(
        wm.agg(F.count(F.lit(1)).alias("_rows"))).first()
    vals, vecs = np.linalg.eigh(g)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    for a in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, a])), a] < 0:
            vecs[:, a] = -vecs[:, a]
    return CAFit(np.sqrt(vals), vecs, list(row["_ctot"] or [0] * width), int(row["_n"] or 0), int(row["_rows"]))


def singular_values(spark, model: CAFit) -> DataFrame:
    rows = [(a + 1, float(model.singular_values[a]), float(model.singular_values[a] ** 2))
            for a in range(model.n_axes)]
    return spark.createDataFrame(rows, "axis int, singular_value double, inertia double")


def row_coordinates(rows: DataFrame, key: str, width: int, model: CAFit, axes: Sequence[int] = (1, 2),
                    col: str = COUNTS) -> DataFrame:
    """F_ik = (S V)_ik / sqrt(r_i) for the requested axes, computed row by row."""
    axes = [a for a in axes if a <= model.n_axes]
    wm = with_margins(rows, key, width, col).withColumn("_s", _residual_array(width, col))
    r = F.col("_rtot") / F.col("_n")
    structs = []
    for a in axes:
        proj = None
        for j in range(width):
            term = F.get(F.col("_s"), j) * F.lit(float(model.v[j, a - 1]))
            proj = term if proj is None else proj + term
        structs.append(F.struct(F.lit(a).alias("axis"), (proj / F.sqrt(r)).alias("coordinate"),
                                r.alias("mass"), F.lit(float(model.singular_values[a - 1] ** 2)).alias("inertia")))
    return wm.select(F.col(key), F.inline(F.array(*structs)))


def profile_deviation(rows: DataFrame, key: str, width: int, col: str = COUNTS) -> DataFrame:
    """Per kept row: its mass, the chi-square distance of its profile from the average
    profile, and its share of the total inertia (mass times squared distance)."""
    share = F.col("_c") / F.col("_n")
    cells = kept_cells(rows, key, width, col).withColumn("_d", F.pow(F.col("n") / F.col("_rtot") - share, 2) / share)
    out = cells.groupBy(key).agg(F.first(F.col("_rtot") / F.col("_n")).alias("mass"), F.sum("_d").alias("_d2"))
    return out.select(key, "mass", F.sqrt("_d2").alias("distance"), (F.col("mass") * F.col("_d2")).alias("inertia"))


def profile_points(rows: DataFrame, key: str, width: int, col: str = COUNTS) -> DataFrame:
    """Kept rows as points ``x`` whose Euclidean distance is the chi-square distance of their profiles."""
    wm = with_margins(rows, key, width, col)
    n = F.col("_n").cast("double")
    scaled = []
    for j in range(width):
        c = F.get(F.col("_ctot"), j) / n
        scaled.append(F.when(c > 0, F.get(F.col(col), j) / F.col("_rtot") / F.sqrt(c)).otherwise(F.lit(0.0)))
    return wm.select(F.col(key), F.array(*scaled).alias("x"))


def profile_distances(rows: DataFrame, key: str, width: int, col: str = COUNTS) -> DataFrame:
    """Chi-square distance between the profiles of every ordered pair of kept rows.

    The result has one row per pair: aggregate the rows first, or use ``profile_deviation``,
    which has one row per row, or the nearest rows of ``profile_points``.
    """
    prof = profile_points(rows, key, width, col)
    a = prof.select(F.col(key).alias("_a"), F.col("x").alias("_xa"))
    b = prof.select(F.col(key).alias("_b"), F.col("x").alias("_xb"))
    d2 = F.aggregate(F.zip_with("_xa", "_xb", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)
    return a.crossJoin(b).select(F.col("_a"), F.col("_b"), F.sqrt(d2).alias("distance"))
