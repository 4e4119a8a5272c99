"""Laws for the model jobs: their values are random, their shapes and bounds are not."""

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.models import assemble, forest
from tessera.plans import measures, models, panel, samples


def test_multiclass_probabilities(spark, tables):
    probs = samples.sample_mlp_multiclass(spark, tables).collect()
    assert probs
    for r in probs:
        assert len(r.probabilities) == 3
        assert sum(r.probabilities) == pytest.approx(1.0, abs=1e-9)
    expected = {r.line_no: r.expected for r in samples.expected_class_index(spark, tables).collect()}
    for r in probs:
        assert expected[r.line_no] == pytest.approx(sum(k * p for k, p in enumerate(r.probabilities)), abs=1e-9)
        assert 0.0 <= expected[r.line_no] <= 2.0


def test_absolute_error_mean_is_test_error(spark, tables):
    abs_err = samples.prediction_absolute_error(spark, tables)
    err = samples.sample_forest_binary(spark, tables).first()
    assert set(r[0] for r in abs_err.select("abs_error").distinct().collect()) <= {0.0, 1.0}
    assert abs_err.agg(F.avg("abs_error")).first()[0] == pytest.approx(err.test_error)


def test_forest_node_table_laws(spark, tables):
    nodes = models.forest_node_table(spark, tables).collect()
    trees = {}
    for r in nodes:
        trees.setdefault(r.tree_id, []).append(r)
    assert len(trees) == 100
    for rows in trees.values():
        assert sum(1 for r in rows if r.parent_id is None) == 1
        kids = {}
        for r in rows:
            if r.parent_id is not None:
                kids[r.parent_id] = kids.get(r.parent_id, 0) + 1
        for r in rows:
            assert kids.get(r.node_id, 0) == (0 if r.is_leaf else 2)
            assert (r.feature is None) == r.is_leaf


def test_part_failure_predictions(spark, tables):
    preds = models.part_failure_forest(spark, tables)
    unlabelled = measures.distinct_parts(spark, tables)[0].where("Response IS NULL").count()
    assert preds.count() == unlabelled
    for r in preds.collect():
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1 if r.probability > 0.5 else 0) or abs(r.probability - 0.5) < 1e-12


def test_part_failure_error_law(spark, tables):
    r = models.part_failure_error(spark, tables).first()
    assert r.n_test > 0 and r.test_error <= r.majority_error + 1e-12


def test_als_scores_finite(spark, tables):
    scores = models.panel_als_scores(spark, tables)
    ratings = panel.product_interactions(spark, tables)
    j = scores.join(ratings, ["ncodpers", "product_index"])
    row = j.agg(F.count("*").alias("n"), F.sqrt(F.avg((F.col("score") - F.col("n_months")) ** 2)).alias("rmse"),
                F.stddev_pop("n_months").alias("sd")).first()
    assert row.n == ratings.count()
    assert np.isfinite(row.rmse) and row.rmse < row.sd


def test_training_table_shape(spark, tables):
    t = models.customer_training_table(spark, tables)
    assert t.columns[0] == "ncodpers" and t.columns[-1] == "targets" and len(t.columns) == 46
    assert t.count() == panel.raw_panel(spark, tables).select(F.trim("ncodpers")).distinct().count()
    assert t.where(F.size("targets") != 24).count() == 0


def test_product_recommendation_laws(spark, tables):
    recs = models.product_recommendations(spark, tables)
    owned = panel.snapshot_holdings(spark, tables).select("ncodpers", "product")
    assert recs.join(owned, ["ncodpers", "product"]).count() == 0
    per = {}
    for r in recs.collect():
        per.setdefault(r.ncodpers, []).append((r.rank, r.score))
    scoring = models.customer_scoring_table(spark, tables).count()
    assert len(per) == scoring
    for rows in per.values():
        rows.sort()
        assert [k for k, _ in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 7
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))


def test_alarm_cutoffs_count_every_part(spark):
    random = np.random.default_rng(2)
    judged = [(round(float(random.random()), 2), float(random.random() < 0.2)) for _ in range(500)]
    rows = models.alarm_cutoffs(spark.createDataFrame(judged, "probability double, label double")).collect()
    best = []
    for r in rows:
        hit = [(p >= r.cutoff, label) for p, label in judged]
        want = [sum(h == alarm and y == failed for h, y in hit) for alarm, failed in ((1, 1), (0, 1), (1, 0), (0, 0))]
        assert [r.caught, r.missed, r.false_alarms, r.cleared] == want
        a, b, c, d = want
        root = ((a + b) * (c + d) * (a + c) * (b + d)) ** 0.5
        assert r.mcc == pytest.approx((a * d - b * c) / root if root else 0.0)
        best.append((r.mcc, r.cutoff, r.chosen))
    assert {r.cutoff for r in rows} == {p for p, _ in judged}
    assert [chosen for *_, chosen in sorted(best)] == [False] * (len(best) - 1) + [True]


def test_balanced_weights_let_a_forest_see_a_rare_label(spark):
    """Planted: 2 % of rows are positive, all of them in a region that they share with twice as many others."""
    random = np.random.default_rng(8)
    rows = []
    for k in range(3000):
        near = k % 17 == 0
        rows.append((k, float(near and random.random() < 0.33), float(random.normal(3 if near else 0, 0.5)), float(random.normal())))
    from tessera.operators import models as M
    table = M.assemble(spark.createDataFrame(rows, "id int, label double, a double, b double"), ["a", "b"])
    train, test = table.where("id % 3 != 0"), table.where("id % 3 = 0")
    found = {}
    for name, forest, data in (("plain", M.forest("label", "features"), train),
                               ("weighted", M.forest("label", "features").setWeightCol("weight"), M.balanced_weights(train, "label"))):
        right = forest.fit(data).transform(test).where("prediction = label").groupBy("label").count().collect()
        sizes = {r.label: r["count"] for r in test.groupBy("label").count().collect()}
        found[name] = sum(r["count"] / sizes[r.label] for r in right) / 2  # the majority label alone gives 0.5
    assert found["weighted"] > 0.8 > found["plain"]


def test_binary_forest_law(spark, tables):
    r = samples.sample_forest_binary(spark, tables).first()
    assert r.test_error <= r.majority_error + 3 / r.n_test ** 0.5


def test_dense_features_fill_the_gaps(spark):
    from tessera.sources.samples import dense_features
    rows = spark.createDataFrame([([0, 3, 4], [1.0, 2.0, 3.0], 7), ([], [], 3), ([2], [5.0], 3)], "i array<int>, v array<double>, n int")
    found = [r.d for r in rows.select(dense_features(F.col("i"), F.col("v"), F.col("n")).alias("d")).collect()]
    assert found == [[1.0, 0.0, 0.0, 2.0, 3.0, 0.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 5.0]]


def test_additions_need_rows_at_both_snapshots(spark):
    from tessera.plans import additions
    first, second = additions.PRODUCT_COLUMNS[:2]
    months = [(1, "2016-01-28", 1, 0), (1, "2016-02-28", 1, 1), (1, "2016-03-28", 0, 1),  # adds the second product
              (2, "2016-01-28", 0, 0), (2, "2016-03-28", 1, 1),  # a month is missing
              (3, "2016-03-28", 0, 0), (3, "2016-04-28", 1, 0)]  # too late
    table = spark.createDataFrame(months, f"ncodpers bigint, day string, {first} int, {second} int").select(
        "ncodpers", F.to_date("day").alias("fecha_dato"), first, second, *[F.lit(0).alias(c) for c in additions.PRODUCT_COLUMNS[2:]])
    found = additions.additions(table, "2016-03-28").collect()
    assert [(r.ncodpers, str(r.fecha_dato), r.held, r.added) for r in found] == [(1, "2016-01-28", 1, 2)]


def test_new_product_recommendation_laws(spark, tables, tmp_path):
    from tessera.plans import additions
    rows = additions.new_product_recommendations(spark, tables, str(tmp_path / "out")).collect()
    holdings = {}
    for r in panel.snapshot_holdings(spark, tables).collect():
        holdings.setdefault(r.ncodpers, set()).add(r.product)
    found = {}
    for r in sorted(rows, key=lambda r: (r.ncodpers, r.rank)):
        found.setdefault(r.ncodpers, []).append(r)
    assert found.keys() == {r.ncodpers for r in panel.customers_to_score(spark, tables).collect()}
    for customer, picks in found.items():
        own = holdings.get(customer, set())
        chances = [r.probability for r in picks]
        assert [r.rank for r in picks] == list(range(1, min(7, 24 - len(own)) + 1)) and not own & {r.product for r in picks}
        assert chances == sorted(chances, reverse=True) and min(chances) >= 0 and sum(chances) <= 1 + 1e-9
    assert spark.read.parquet(str(tmp_path / "out" / "errors")).count() == 1


def test_forests_grow_the_same_trees_with_kept_nodes(spark):
    rows = spark.range(400).selectExpr("cast(id * 37 % 101 as double) a", "cast(id * 13 % 29 as double) b", "cast(id * id % 7 < 3 as double) label")
    rows = assemble(rows, ["a", "b"]).cache()
    estimator = forest("label", "features", num_trees=3, max_depth=25)
    assert estimator.getCacheNodeIds()  # otherwise all trees go to every task of every level
    sent = estimator.copy().setCacheNodeIds(False).fit(rows)
    trees = [model.toDebugString.split("\n", 1)[1] for model in (estimator.fit(rows), sent)]
    assert trees[0] == trees[1]
    rows.unpersist()


def test_product_forests_are_saved_at_the_same_time():
    both, saved = threading.Barrier(2, timeout=10), []

    class Model:
        def __init__(self, wait=lambda: None):
            self.wait = wait

        def write(self):
            return self

        def overwrite(self):
            return self

        def save(self, path):
            self.wait()
            saved.append(path)

    models.ProductForests(Model(), {2: (["0", "1"], Model(both.wait)), 11: (["0", "1"], Model(both.wait))}, {}).save("m")
    assert sorted(saved) == ["m/forest_02", "m/forest_11", "m/vector_indexer"]
