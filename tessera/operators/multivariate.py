"""Column statistics, centring, covariance and principal components of wide numeric rows.

Everything that is quadratic in the number of columns (cross-product sums, covariance,
components) is accumulated per partition and summed with a shuffle of
columns x columns partial sums, so the driver only ever holds matrices whose size
depends on the column count, never on the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators.reshape import melt


def cells(df: DataFrame, key: str, cols: Sequence[str], keep_missing: bool = False) -> DataFrame:
    """(key, feature, pos, value) with pos 1-based; only present values unless asked."""
    return melt(df, [key], cols, keep_missing=keep_missing)


def column_stats(df: DataFrame, key: str, cols: Sequence[str], features: DataFrame) -> DataFrame:
    """Count, mean, sample variance, min, max and non-zero count of each column's present values."""
    v = F.col("value")
    per = cells(df, key, cols).groupBy("feature").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("variance"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.count_if(v != 0).alias("n_nonzero"))
    return (features.join(per, "feature", "left")
            .select("feature", "pos", F.coalesce("n", F.lit(0)).alias("n"), "mean", "variance",
                    "min", "max", F.coalesce("n_nonzero", F.lit(0)).alias("n_nonzero")))


def center_columns(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Each present value minus its column's mean, as cells.

    The means come from a partially aggregated group-by with one row per column, so the
    join back is a broadcast whose size is bounded by the column count.
    """
    c = cells(df, key, cols)
    means = c.groupBy("feature").agg(F.avg("value").alias("_mean"))
    return (c.join(F.broadcast(means), "feature")
            .select(key, "feature", (F.col("value") - F.col("_mean")).alias("centered")))


def _gram_partials(df: DataFrame, cols: Sequence[str], shifts: np.ndarray) -> DataFrame:
    """Per partition, sums of x_a x_b, x_a [b present] and [a present][b present] for all
    column pairs, with x shifted by ``shifts`` and absent values contributing nothing."""
    k = len(cols)
    names = [f"c{i}" for i in range(k)]
    shift = shifts.astype("float64")

    def per_partition(batches):
        xx = np.zeros((k, k))
        xm = np.zeros((k, k))
        mm = np.zeros((k, k))
        for b in batches:
            x = b[names].to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            x0 = np.where(m, x - shift, 0.0)
            mf = m.astype("float64")
            xx += x0.T @ x0
            xm += x0.T @ mf
            mm += mf.T @ mf
        i, j = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        keep = mm.ravel() > 0
        yield pd.DataFrame({
            "i": i.ravel()[keep].astype("int32"), "j": j.ravel()[keep].astype("int32"),
            "xx": xx.ravel()[keep], "xm": xm.ravel()[keep], "mm": mm.ravel()[keep],
        })

    data = df.selectExpr(*[f"CAST({text.ref(c)} AS DOUBLE) AS {n}" for c, n in zip(cols, names)])
    schema = "i int, j int, xx double, xm double, mm double"
    return (data.mapInPandas(per_partition, schema)
            .groupBy("i", "j").agg(F.sum("xx").alias("xx"), F.sum("xm").alias("xm"),
                                   F.sum("mm").alias("mm")))


def pairwise_covariance(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample covariance of every ordered column pair over rows where both are present.

    Values are shifted by each column's overall mean before the cross products, which
    keeps the one-pass formula accurate; covariance does not change under a shift.
    """
    means_row = df.selectExpr(*[f"avg({text.ref(c)}) AS m{i}" for i, c in enumerate(cols)]).first()
    shifts = np.array([0.0 if means_row[i] is None else float(means_row[i]) for i in range(len(cols))])
    g = _gram_partials(df, cols, shifts)
    t = g.alias("t").join(g.alias("u"), (F.col("t.i") == F.col("u.j")) & (F.col("t.j") == F.col("u.i")))
    n = F.col("t.mm")
    cov = (F.col("t.xx") - F.col("t.xm") * F.col("u.xm") / n) / (n - 1)
    names = F.expr("array(" + ", ".join(text.lit(c) for c in cols) + ")")
    return (t.where(n >= 2)
            .select(F.element_at(names, F.col("t.i") + 1).alias("feature_a"),
                    F.element_at(names, F.col("t.j") + 1).alias("feature_b"),
                    n.cast("bigint").alias("n"), cov.alias("covariance")))


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features", fill: float | None = 0.0) -> DataFrame:
    """Columns to one vector column; NULLs become ``fill`` first (``None`` keeps them)."""
    filled = df.na.fill(fill, subset=list(cols)) if fill is not None else df
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(filled)


def fit_pca(df: DataFrame, features: str, k: int, center: bool = True):
    """Fit column centring and PCA on a vector column; returns (scaler, pca) models."""
    scaler = StandardScaler(inputCol=features, outputCol="_centered", withMean=center, withStd=False).fit(df)
    pca = PCA(k=k, inputCol="_centered", outputCol="pca").fit(scaler.transform(df))
    return scaler, pca


def oriented_components(pca_model) -> list[tuple[int, float, list[float]]]:
    """(component, variance ratio, loadings) with each loading vector's largest-magnitude entry positive."""
    pc = pca_model.pc.toArray()
    ratios = pca_model.explainedVariance.toArray()
    out = []
    for j in range(pc.shape[1]):
        v = pc[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        out.append((j + 1, float(ratios[j]), [float(x) for x in v]))
    return out
