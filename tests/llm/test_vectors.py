"""Vector operators against brute force, on vectors made up for these tests."""

import collections
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, vector_codes, vectors

SCHEMA = "vec_id bigint, label int, vector array<bigint>, ids string, anchor string"


def test_exact_product_has_no_rounding():
    random = np.random.default_rng(1)
    for bits in (5, 20, 29, 40):
        a, b = (random.integers(-(1 << bits), 1 << (60 - bits) // 2, shape) for shape in ((7, 9), (9, 5)))
        exact = [[sum(int(x) * int(y) for x, y in zip(row, col)) for col in b.T] for row in a]
        wrapped = [[(v + 2**63) % 2**64 - 2**63 for v in row] for row in exact]
        assert vectors.exact_product(a, b).tolist() == wrapped


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = [k.tobytes() for k in hard_negatives.hilbert_keys(cells, 3)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    centres = random.integers(-200, 200, (6, 8))
    made = [(int(k), int(k % 4), (centres[k % 6] + random.integers(-60, 60, 8)).tolist()) for k in range(600)]
    made += [(1000 + k, k % 3, made[7][2]) for k in range(90)]  # one vector many times
    return made + [(2000, 77, [1] * 8), (2001, None, made[3][2]), (None, 1, made[4][2]), (2002, 2, [0] * 8)]


def brute_negatives(rows, anchors):
    rows = [r for r in rows if None not in r]
    for a, label, vector in rows:
        if a not in anchors:
            continue
        scores = sorted((-int(np.dot(vector, v)), i, of) for i, of, v in rows if i != a)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            yield from ((a, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fits[:10], 1))


def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_CANDIDATES", 50)
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 7)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    anchors = {*range(0, 600, 9), 1005, 2000, 2002}
    found = hard_negatives.hard_negatives(table, F.col("vec_id").isin(sorted(anchors)))
    assert sorted(map(tuple, found.collect())) == sorted(brute_negatives(rows, anchors))
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_bounds_skip_blocks_of_clustered_vectors():
    near, far = np.array([[100, 100], [110, 90]]), np.array([[-5, -9], [-1, -7]])
    low, high = hard_negatives._score_bounds(far.min(0), far.max(0), near)
    assert (low <= (near @ far.T).min(1)).all() and (high >= (near @ far.T).max(1)).all() and (high < 0).all()


def brute_codes(rows, parts=4, entries=16, rounds=6):
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[2]))
    own = np.array([r[2] for r in rows], object).reshape(len(rows), parts, -1)
    books = own[:entries].copy()

    def nearest():
        distance = ((own[:, None] - books[None]) ** 2).sum(-1)
        return distance.argmin(1), distance.min(1)

    for _ in range(rounds):
        index, _ = nearest()
        for e in range(len(books)):
            for p in range(parts):
                if (index[:, p] == e).any():
                    chosen = own[index[:, p] == e, p]
                    books[e, p] = chosen.sum(0) // len(chosen)
    index, error = nearest()
    digest = hashlib.sha256(",".join(str(v) for v in books.swapaxes(0, 1).reshape(-1)).encode()).hexdigest()
    return collections.Counter((r[0], r[1], "".join(f"{i:02x}" for i in index[k]), int(error[k].sum()), digest) for k, r in enumerate(rows))


@pytest.mark.parametrize("factor", [1, 10**6])  # the second needs several limbs
def test_codes_equal_brute_force(spark, rows, factor):
    rows = [(i, label, [v * factor for v in vector]) for i, label, vector in rows]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    assert collections.Counter(map(tuple, vector_codes.coded_vectors(table, parts=4).collect())) == brute_codes(rows)
    few = table.where("vec_id < 5")
    assert collections.Counter(map(tuple, vector_codes.coded_vectors(few, parts=4).collect())) == brute_codes(
        [r for r in rows if r[0] is not None and r[0] < 5])
    assert vector_codes.coded_vectors(table.limit(0)).count() == 0


def test_embedding_jobs_skip_unusable_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    good = [(k, k % 3, [(k * j % 17 - 8) / 9 for j in range(16)]) for k in range(0, 300, 5)]
    bad = [(901, 1, None), (902, 1, []), (903, 1, [nan] * 16), (904, 1, [inf] * 16), (905, 1, [None] * 16)]
    spark.createDataFrame([*good, *bad], "vec_id bigint, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    coded = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert sorted(r.vec_id for r in coded) == [r[0] for r in good]
    total = collections.Counter()
    for r in coded:
        total[r.vec_id % 3] += r.error
    assert all(r.label_error == total[r.vec_id % 3] for r in coded)
    moved = [(i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * np.float32(v).astype(float)).astype(int).tolist()) for i, label, v in good]
    found = hard_negatives.embedding_negatives(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted(brute_negatives(moved, {0, 100, 200})) and found
