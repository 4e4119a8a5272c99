"""Laws of jobs whose results have no reference SQL: joins, unions, text output, held-out errors."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import measures, models, tokens


def test_measures_and_token_codes_meet_in_one_row_a_part(spark, tables):
    joined = measures.measure_token_join(spark, tables).orderBy("Id").collect()
    parts = {r.Id: r for r in measures.distinct_parts(spark, tables)[0].collect()}
    codes = {r.Id: r.token_codes for r in tokens.token_code_pivot(spark, tables).collect()}
    assert [r.Id for r in joined] == sorted(parts.keys() & codes.keys())
    for r in joined:
        assert r.measures == list(parts[r.Id][1:-1]) and r.Response == parts[r.Id].Response and r.token_codes == codes[r.Id]


def test_approximate_counts_are_near_the_exact_ones(spark, tables):
    exact = {r.feature: r.n_distinct for r in tokens.feature_distinct_counts(spark, tables).collect()}
    for r in tokens.feature_distinct_counts_approx(spark, tables).collect():
        assert abs(r.n_distinct_approx - exact.pop(r.feature)) <= 1
    assert not exact


def test_positive_probability_reads_the_label_list(spark):
    none = ([1.0], ["0"])  # a product that nobody holds has one class only
    rows = [(1, [[0.3, 0.7], [0.6, 0.4], [1.0]] + [none[0]] * 21, [["0", "1"], ["1", "0"], ["1"]] + [none[1]] * 21)]
    scored = spark.createDataFrame(rows, "ncodpers bigint, probabilities array<array<double>>, labels array<array<string>>")
    assert models.positive_probabilities(scored).first().p == [0.7, 0.6, 1.0] + [0.0] * 21


@pytest.mark.parametrize("job", [models.product_boosted_trees, models.product_mlp, models.product_forest_single, models.part_failure_mlp],
                         ids=lambda job: job.__name__)
def test_held_out_errors_beat_chance(spark, tables, job):
    r = job(spark, tables).first()
    assert r.n_test > 0 and 0 <= r.test_error <= r.majority_error + 3 / r.n_test ** 0.5


def test_product_forest_errors_cover_the_varying_products(spark, tables):
    found = models.product_forest_errors(spark, tables).collect()
    assert found and len({r.product_index for r in found}) == len(found)
    for r in found:
        assert r.accuracy + r.error == pytest.approx(1) and 0 <= r.majority_error <= 0.5 + 0.1
    rows = models.customer_training_table(spark, tables).select(F.posexplode("targets")).groupBy("pos").agg(F.countDistinct("col").alias("n"))
    assert {r.product_index for r in found} <= {r.pos for r in rows.where("n > 1").collect()}
