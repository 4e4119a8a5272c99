"""The corpus pipeline on documents made up for these tests, odd rows included."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, score string, n_lines int, copies string"
PASSAGE = " ".join(f"passage{k}" for k in range(12))


def prose(start, n=30):
    return " ".join(f"word{start * 100 + k}" for k in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [(k, prose(k)) for k in range(12)]
    texts += [(20, None), (21, ""), (22, "12 34 !"), (None, None), (None, prose(50))]
    texts += [(30, prose(3) + " more"), (31, prose(60) + " " + PASSAGE), (32, "x" * 200_000 + " " + prose(61))]
    texts += [(33, prose(70)), (33, prose(70)), (33, prose(71)), (None, prose(50))]
    texts += [(40 + k, f"{prose(80 + k)}\nShared line") for k in range(10)] + [(60, "shared LINE ")]
    rows = [(d, t, "en" if k % 5 else None, ["a", "b", None][k % 3], None, f"r{k}", "s", k, "c") for k, (d, t) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(df):
    return sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in df.collect())


def test_each_stage_decides_and_keeps_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = kept(docs)
    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns
        assert {r.row for r in out.select("row").collect()} <= {r.row for r in docs.select("row").collect()}
        found[name] = kept(out)
    assert [d for d in before if d not in found["language identification"]] == [(-1, ""), (20, ""), (21, ""), (22, "12 34 !")]
    lines = dict(found["line deduplication"])
    assert lines[40] == prose(80) and 60 not in lines and lines[20] == ""
    groups = found["near-duplicate removal"]
    assert len([t for _, t in groups if t.startswith(prose(3))]) == 1
    assert [groups.count(x) for x in ((33, prose(70)), (33, prose(71)), (-1, prose(50)))] == [1, 1, 1]
    assert [d for d in before if d not in found["benchmark decontamination"]] == [(31, prose(60) + " " + PASSAGE)]


def test_a_text_with_many_copies_ends_as_one(spark, tmp_path):
    often = "\n".join(prose(100 + k) for k in range(3))
    texts = [often] * 15 + [f"{prose(200 + k)}\nShared line" for k in range(12)]
    rows = [(k, t, "en", "a", None, "r", "s", k, "c") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    assert sorted(r.text for r in docs.collect()) == sorted([often, *(prose(200 + k) for k in range(12))])


def test_whole_run(spark, tables, tmp_path):
    mixed = corpus_pipeline.run(spark, tables)
    assert mixed.columns == [*SCHEMA.replace(",", "").split()[:-2:2], "copies"]
    assert all(r.copies in (1, 2) for r in mixed.collect())
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
