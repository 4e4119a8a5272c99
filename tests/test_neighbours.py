"""The pivot search for nearest rows against brute force, on points made up for the test."""

import numpy as np
import pytest

from tessera.operators import neighbours


@pytest.fixture(scope="module")
def points():
    random = np.random.default_rng(4)
    centres = random.normal(size=(8, 5)) * 20
    made = [(f"k{k:03d}", (centres[k % 8] + random.normal(size=5)).tolist()) for k in range(300)]
    return made + [(f"copy{k:02d}", made[5][1]) for k in range(40)] + [("far", [1e4] * 5)]


def brute(points, k):
    for key, x in points:
        near = sorted((float(np.linalg.norm(np.array(x) - y)), other) for other, y in points if other != key)[:k]
        yield from ((key, rank, other, round(d, 6)) for rank, (d, other) in enumerate(near, 1))


def test_nearest_rows_equal_brute_force(spark, points, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 20)
    table = spark.createDataFrame(points, "name string, x array<double>")
    found = neighbours.nearest_rows(table, "name", "x", k=3).collect()
    assert sorted((r.name, r.rank, r.neighbour, round(r.distance, 6)) for r in found) == sorted(brute(points, 3))


def test_few_rows_are_all_neighbours(spark, points):
    few = [*points[:2], points[5], points[300]]
    table = spark.createDataFrame(few, "name string, x array<double>")
    found = neighbours.nearest_rows(table, "name", "x", k=10).collect()
    assert sorted((r.name, r.rank, r.neighbour, round(r.distance, 6)) for r in found) == sorted(brute(few, 10))
    assert neighbours.nearest_rows(table.limit(1), "name", "x").count() == 0
    assert neighbours.nearest_rows(table.limit(0), "name", "x").count() == 0


def test_blocks_far_apart_are_not_compared(spark, points):
    """The reach of a tight block is far below the gap between clusters, so the bound has work to do."""
    import pyarrow as pa
    rows = [points[k] for k in range(0, 160, 8)]
    x = np.array([v for _, v in rows])
    batch = pa.RecordBatch.from_pydict({"_point": list(range(20)), "_x": x.tolist(), "_pivots": np.linalg.norm(x - x[0], axis=1)[:, None].tolist()})
    block = next(neighbours._cut_blocks(3)([batch]))
    other = np.linalg.norm(np.array([points[k][1] for k in range(1, 160, 8)]) - x[0], axis=1)
    assert other.min() - block.column("high")[0].as_py()[0] > block.column("reach")[0].as_py()
