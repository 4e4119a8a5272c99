"""Round trips through every reader and writer, and small brute-force checks of the
array and matrix helpers."""

import json
import os

import numpy as np

from tessera.functions import arrays, text
from tessera.operators import linalg
from tessera.operators.models import decode_labels
from tessera.sources import delimited
from tessera.sources.panel_schema import PANEL_COLUMNS
from tessera.sources.samples import parse_sample_lines, read_libsvm, write_sample_lines


def test_csv_keeps_quoted_commas_and_trailing_empties(spark, tmp_path):
    path = tmp_path / "in.csv"
    # made-up rows: a quoted comma, a short value, trailing empty fields, '1.0' in an int column
    path.write_text('id,name,code,extra\n1,"TORRE, LA",1.0,\n2,SOLENA,,\n')
    rows = delimited.read_csv(spark, str(path)).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", "TORRE, LA", "1.0", None), ("2", "SOLENA", None, None)]


def test_read_lines_feeds_the_ingest(spark, tmp_path):
    path = tmp_path / "extract.csv"
    header = ",".join(f'"{c}"' for c in PANEL_COLUMNS)
    # made-up record for the test
    line = "2016-01-28,  7,N,ES,H, 35,2010-01-01,0,   12,1,,1,A,S,N,,KAT,N,1,28,SOLENA,1,    10.5,X," + ",".join("0" * 24)
    path.write_text(header + "\n" + line + "\n\n")
    from tessera.sources import feed as FD
    classified = FD.classify_lines(delimited.read_lines(spark, str(path)))
    typed = FD.typed_rows(classified).collect()
    assert len(typed) == 1 and typed[0].ncodpers == 7 and typed[0].renta == 10.5 and typed[0].age == 35


def test_libsvm_round_trip(spark, tables, tmp_path):
    lines = spark.read.parquet(os.path.join(tables, "sample_lines.parquet")).where("sample_set = 'multiclass'")
    path = str(tmp_path / "svm")
    write_sample_lines(lines, path)
    svm = read_libsvm(spark, path, num_features=4)
    parsed = parse_sample_lines(lines).orderBy("line_no")
    assert svm.count() == parsed.count()
    got = sorted((r.label, tuple(r.features.toArray())) for r in svm.collect())
    want = []
    for r in parsed.collect():
        v = [0.0] * 4
        for i, x in zip(r.indices, r["values"]):
            v[i] = x
        want.append((r.label, tuple(v)))
    assert got == sorted(want)


def test_arrays(spark):
    df = spark.createDataFrame([("a, b", [1.0, 2.0], [2.0, 0.0]), ("", [0.5], [0.5])], "s string, a array<double>, b array<double>")
    rows = df.select(arrays.split_to_array("s").alias("x"), arrays.elementwise("a", "b").alias("y"),
                     arrays.elementwise("a", "b", "divide").alias("z"), arrays.array_sum("a").alias("t")).collect()
    assert rows[0].x == ["a", "b"] and rows[1].x == []
    assert rows[0].y == [3.0, 2.0] and rows[0].z == [0.5, None] and rows[0].t == 3.0


def test_matrix_multiply_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 3, (5, 4)).astype(float), rng.integers(0, 3, (4, 3)).astype(float)
    long = lambda m, names: spark.createDataFrame(
        [(int(i), int(j), float(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1]) if m[i, j]],
        f"{names[0]} int, {names[1]} int, value double")
    c = linalg.matrix_multiply(long(a, "ij"), long(b, "jk")).collect()
    got = np.zeros((5, 3))
    for r in c:
        got[r.i, r.k] = r.value
    assert np.allclose(got, a @ b)


def test_decode_labels(spark):
    df = spark.createDataFrame([(0.0,), (1.0,)], "idx double")
    assert [r.lab for r in decode_labels(df, "idx", ["0", "1"], "lab").collect()] == ["0", "1"]


def test_text_rules(spark):
    df = spark.createDataFrame([(" 12 ",), ("1.0",), (" NA",), ("2016-19-39",), ("2016-02-29",)], "v string")
    rows = df.select(text.parse_int("v").alias("i"), text.clean_text("v").alias("c"),
                     text.parse_date("v").alias("d")).collect()
    assert [r.i for r in rows] == [12, None, None, None, None]
    assert rows[2].c is None and rows[0].c == "12"
    assert rows[3].d is None and str(rows[4].d) == "2016-02-29"


def test_svd_matches_numpy(spark):
    from tessera.operators.linalg import svd
    rng = np.random.default_rng(5)
    a = rng.normal(size=(40, 4))
    df = spark.createDataFrame([(i, [float(x) for x in a[i]]) for i in range(40)], "key int, v array<double>")
    sigma, v, u = svd(df, "key", "v", 4, 3)
    assert np.allclose(sigma, np.linalg.svd(a, compute_uv=False)[:3], atol=1e-9)
    um = np.array([r.u for r in u.orderBy("key").collect()])
    assert np.allclose(um.T @ um, np.eye(3), atol=1e-9)
    assert np.allclose(um * sigma @ v.T, a @ v @ v.T, atol=1e-9)


def test_fill_constants_keeps_present_values(spark):
    from tessera.operators.clean import fill_constants
    # made-up rows: NULL, empty, padded NA and a present value
    df = spark.createDataFrame([("1", None), (" NA", 3), ("", None), ("x", 5)], "a string, b int")
    rows = fill_constants(df, {"a": "1", "b": 0}).collect()
    assert [tuple(r) for r in rows] == [("1", 0), ("1", 3), ("1", 0), ("x", 5)]
