"""Correspondence analysis on a small textbook table with known results, plus laws on
the tally table."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import correspondence as ca
from tessera.plans import tally

# 4 x 3 count table with independently computed results (chi-square, inertia,
# singular values, first-row coordinates, distance of the first two rows).
ROWS = [(1, [37, 14, 51]), (2, [52, 15, 44]), (3, [33, 15, 63]), (4, [6, 1, 8])]


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(ROWS, "row_key bigint, counts array<bigint>")


def test_known_table(spark, small):
    model = ca.fit(small, "row_key", 3)
    assert model.n == 339
    assert model.n_axes == 2
    assert model.singular_values[0] == pytest.approx(0.151215, abs=1e-6)
    assert model.singular_values[1] == pytest.approx(0.041996, abs=1e-6)
    chi2 = ca.chi_square(ca.kept_cells(small, "row_key", 3), "row_key").agg(F.sum("chi2")).first()[0]
    assert chi2 == pytest.approx(8.349475, abs=1e-5)
    assert float(np.sum(model.singular_values ** 2)) == pytest.approx(0.024630, abs=1e-6)
    coords = {(r.row_key, r.axis): r.coordinate for r in ca.row_coordinates(small, "row_key", 3, model).collect()}
    assert abs(coords[(1, 1)]) == pytest.approx(0.027833, abs=1e-6)
    assert abs(coords[(1, 2)]) == pytest.approx(0.013390, abs=1e-6)
    d = {(r._a, r._b): r.distance for r in ca.profile_distances(small, "row_key", 3).collect()}
    assert d[(1, 2)] == pytest.approx(0.227061, abs=1e-6)
    assert d[(1, 1)] == 0.0


def test_full_rank_distances_equal_coordinate_distances(spark, small):
    model = ca.fit(small, "row_key", 3)
    coords = {}
    for r in ca.row_coordinates(small, "row_key", 3, model, axes=(1, 2)).collect():
        coords.setdefault(r.row_key, {})[r.axis] = r.coordinate
    d = {(r._a, r._b): r.distance for r in ca.profile_distances(small, "row_key", 3).collect()}
    for a in coords:
        for b in coords:
            euclid = math.sqrt(sum((coords[a][k] - coords[b][k]) ** 2 for k in (1, 2)))
            assert euclid == pytest.approx(d[(a, b)], abs=1e-9)


def test_zero_rows_and_columns_are_dropped(spark):
    # made-up counts: a zero row and an always-zero last column
    df = spark.createDataFrame([(1, [3, 1, 0]), (2, [0, 0, 0]), (3, [1, 4, 0])], "row_key bigint, counts array<bigint>")
    m = {(r.axis, r.id) for r in ca.margins(df, "row_key", 3).collect()}
    assert m == {("row", 1), ("row", 3), ("col", 0), ("col", 1)}
    assert ca.fit(df, "row_key", 3).n_axes == 1


def test_inertia_laws_on_tally(spark, tables):
    svd = tally.tally_svd(spark, tables).collect()
    chi2 = tally.tally_chi_square(spark, tables).agg(F.sum("chi2")).first()[0]
    n = tally.tally_margins(spark, tables).first()["grand_total"]
    assert sum(r.inertia for r in svd) == pytest.approx(chi2 / n, rel=1e-9)
    assert [r.axis for r in svd] == list(range(1, len(svd) + 1))
    assert all(a.singular_value >= b.singular_value for a, b in zip(svd, svd[1:]))
    s2 = tally.tally_residuals(spark, tables).agg(F.sum(F.col("s") ** 2)).first()[0]
    assert s2 == pytest.approx(chi2 / n, rel=1e-9)


def test_mass_weighted_coordinates_average_zero(spark, tables):
    coords = tally.tally_row_coordinates(spark, tables)
    masses = tally.tally_margins(spark, tables).where("axis = 'row'").select(F.col("id").alias("row_key"), "mass")
    sums = coords.join(masses, "row_key").groupBy("axis").agg(F.sum(F.col("mass") * F.col("coordinate")).alias("s"))
    for r in sums.collect():
        assert abs(r.s) < 1e-9


def test_label_analysis_writes_all_parts(spark, tables, tmp_path):
    out = str(tmp_path / "ca")
    coords = tally.tally_correspondence_analysis(spark, tables, out_dir=out)
    for part in ("margins", "singular_values", "coordinates", "distances"):
        assert spark.read.parquet(f"{out}/{part}").count() > 0
    assert coords.select("row_label").distinct().count() * 2 == coords.count()
