"""Properties of the wide-table operators on small tables built here, odd rows included."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import profile, reshape
from tessera.operators.ordering import row_index
from tessera.plans import measures, tokens

COLS = ["A", "B", "C", "D"]


@pytest.fixture()
def wide(spark):
    # made-up token rows: an empty row, an empty column (D), T1 beside T16, a repeated
    # header row and an exact copy of a part
    rows = [("1", "T1", None, "T16", None), ("2", None, "", None, None), ("3", "", "T1", "T1", ""),
            ("Id", "A", "B", "C", "D"), ("1", "T1", None, "T16", None), ("4", "T16", "T16", None, None)]
    return spark.createDataFrame(rows, "Id string, A string, B string, C string, D string")


def test_patterns_and_counts(spark, wide):
    parts = profile.clean_tokens(wide)
    pats = {r.Id: (r.pattern, list(r.filled)) for r in profile.presence_patterns(parts, "Id", COLS).collect()}
    assert pats == {"1": ("A, C", ["A", "C"]), "2": ("", []), "3": ("B, C", ["B", "C"]), "4": ("A, B", ["A", "B"])}
    counts = profile.pattern_counts(parts, "Id", COLS)
    assert {r.pattern: r.n_parts for r in counts.collect()} == {"A, C": 1, "": 1, "B, C": 1, "A, B": 1}


def test_flags_beyond_one_word_keep_their_names(spark):
    names = [f"c{k}" for k in range(200)]
    rows = spark.range(1, 40).select("id", *profile.packed_flags([f"{k} % id = 0" for k in range(200)]))
    assert all(r.named == [f"c{k}" for k in range(200) if k % r.id == 0]
               for r in rows.select("id", profile.flagged_names(names).alias("named")).collect())


def test_fill_counts_drop_empty_columns(spark, wide):
    fills = {r.feature: r.n_filled for r in profile.fill_counts(profile.clean_tokens(wide), COLS).collect()}
    assert fills == {"A": 2, "B": 2, "C": 2}


def test_distinct_values_are_exact(spark, wide):
    cells = profile.present_cells(profile.clean_tokens(wide), "Id", COLS)
    vals = {r.feature: list(r["values"]) for r in profile.distinct_values(cells, profile.feature_list(spark, COLS)).collect()}
    assert vals == {"A": ["T1", "T16"], "B": ["T1", "T16"], "C": ["T1", "T16"], "D": []}


def test_melt_then_pivot_is_identity(spark, wide):
    parts = profile.clean_tokens(wide)
    cells = reshape.melt(parts, ["Id"], COLS, value_sql=lambda c: f"CASE WHEN {profile.sql_present_token(c)} THEN `{c}` END")
    back = reshape.pivot_strings(cells, ["Id"], "feature", "value", COLS)
    want = parts.select("Id", *[F.when(profile.present_token(c), F.col(c)).alias(c) for c in COLS])
    assert sorted(back.select("Id", *COLS).collect()) == sorted(want.collect())


def test_row_index_is_gapless_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5003).alias("k")).repartition(5)
    idx = sorted((r.k, r.row_index) for r in row_index(df, ["k"]).collect())
    assert [i for _, i in idx] == list(range(5000))


def test_results_do_not_depend_on_partitioning(spark, tables):
    a = sorted(tokens.pattern_counts(spark, tables).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = sorted(tokens.pattern_counts(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_pca_matches_numpy(spark, tables):
    import numpy as np
    parts, cols = measures.distinct_parts(spark, tables)
    x = np.array([[0.0 if r[c] is None else r[c] for c in cols] for r in parts.select(*cols).collect()])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    ratios = vals[order] / vals.sum()
    got = measures.measure_pca(spark, tables, k=5).orderBy("component").collect()
    for j, r in enumerate(got):
        assert r.variance_ratio == pytest.approx(ratios[j], abs=1e-8)
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(r.loadings, v, atol=1e-6)
