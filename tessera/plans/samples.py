"""Jobs over ``sample_lines``: labelled sparse samples in two sets, 'binary' and 'multiclass'."""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import models as M
from tessera.operators.sampling import split_label
from tessera.session import scratch_path
from tessera.sources.samples import parse_sample_lines, to_vectors
from tessera.sources.tables import read_table

BINARY_SEED = 11
MULTICLASS_SEED = 13
FOREST_DEPTHS = (1, 3, 5, 8)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_sample_lines(read_table(spark, tables_dir, "sample_lines"))


def sample_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and sparse feature vectors (0-based indices and values) of every sample line."""
    return _parsed(spark, tables_dir)


SAMPLE_LINES_PARSE_SQL = """
WITH t AS (SELECT line_no, sample_set, string_split(trim(line), ' ') AS tok FROM sample_lines),
p AS (SELECT line_no, sample_set, tok[1]::DOUBLE AS label,
             list_transform(tok[2:], lambda x: string_split(x, ':')[1]::INT - 1) AS indices,
             list_transform(tok[2:], lambda x: string_split(x, ':')[2]::DOUBLE) AS values FROM t)
SELECT line_no, sample_set, label, (max(list_max(indices)) OVER (PARTITION BY sample_set) + 1)::INT AS size,
       indices, values FROM p
"""


def sample_vector_index(spark: SparkSession, tables_dir: str, sample_set: str = "binary",
                        max_categories: int = 4) -> DataFrame:
    """Slots with at most four distinct values (absent entries count as 0) and their codes:
    0 for the value 0, then 1, 2, ... in ascending value order."""
    parsed = _parsed(spark, tables_dir).where(F.col("sample_set") == sample_set)
    entries = parsed.select(F.explode(F.arrays_zip("indices", "values")).alias("e")) \
        .select(F.col("e.indices").alias("slot"), F.col("e.values").alias("value"))
    n_lines = parsed.agg(F.count(F.lit(1)).alias("_lines"), F.max("size").alias("_size"))
    slots = n_lines.select(F.explode(F.sequence(F.lit(0), F.col("_size") - 1)).alias("slot"), "_lines")
    present = entries.groupBy("slot").agg(F.count(F.lit(1)).alias("_present"))
    zeros = slots.join(present, "slot", "left").where(
        F.coalesce(F.col("_present"), F.lit(0)) < F.col("_lines")).select("slot", F.lit(0.0).alias("value"))
    values = entries.unionByName(zeros).distinct()
    few = values.groupBy("slot").count().where(F.col("count") <= max_categories).select("slot")
    order = Window.partitionBy("slot").orderBy((F.col("value") != 0).asc(), F.col("value").asc())
    return values.join(few, "slot", "left_semi").select("slot", "value", (F.row_number().over(order) - 1).cast("int").alias("code"))


SAMPLE_VECTOR_INDEX_SQL = "WITH parsed AS (" + SAMPLE_LINES_PARSE_SQL + """),
b AS (SELECT * FROM parsed WHERE sample_set = 'binary'),
e AS (SELECT unnest(indices) AS slot, unnest(values) AS value FROM b),
slots AS (SELECT unnest(range((SELECT max(size) FROM b))) AS slot),
pres AS (SELECT slot, count(*) AS n FROM e GROUP BY slot),
z AS (SELECT s.slot, 0.0::DOUBLE AS value FROM slots s LEFT JOIN pres p USING (slot)
      WHERE coalesce(p.n, 0) < (SELECT count(*) FROM b)),
v AS (SELECT DISTINCT slot, value FROM (SELECT * FROM e UNION ALL SELECT * FROM z)),
k AS (SELECT *, count(*) OVER (PARTITION BY slot) AS nv FROM v)
SELECT slot::INT AS slot, value, (row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1)::INT AS code
FROM k WHERE nv <= 4
"""


def _split(parsed: DataFrame, weights, seed: int) -> tuple[DataFrame, DataFrame]:
    tagged = parsed.withColumn("_split", split_label("line_no", weights, ("train", "test"), seed))
    return tagged.where(F.col("_split") == "train"), tagged.where(F.col("_split") == "test")


def _binary_forest(spark: SparkSession, tables_dir: str):
    parsed = to_vectors(_parsed(spark, tables_dir).where(F.col("sample_set") == "binary"))
    train, test = _split(parsed, (0.7, 0.3), BINARY_SEED)
    train = train.cache()
    forest = M.forest("label", features="features", num_trees=10, seed=BINARY_SEED)
    model = M.best_by_folds(forest, [{"maxDepth": d} for d in FOREST_DEPTHS], train, "label", "line_no")
    majority = M.majority_label(train, "label")
    return model.transform(test), majority


def sample_forest_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-tree forest on the binary samples, fitted on 70% of lines; error on the other 30%.

    The depth of the trees is chosen by cross-validation on the 70%.
    """
    scored, majority = _binary_forest(spark, tables_dir)
    return M.holdout_errors(scored, "label", "prediction", majority)


def prediction_absolute_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|prediction - label| for each held-out binary sample."""
    scored, _ = _binary_forest(spark, tables_dir)
    return scored.select("line_no", "label", "prediction", F.abs(F.col("prediction") - F.col("label")).alias("abs_error"))


def sample_mlp_multiclass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network 4-5-4-3 on the three-class samples, fitted on 60% of lines; class
    probabilities for each held-out line."""
    parsed = to_vectors(_parsed(spark, tables_dir).where(F.col("sample_set") == "multiclass"))
    train, test = _split(parsed, (0.6, 0.4), MULTICLASS_SEED)
    model = M.mlp("label", [4, 5, 4, 3]).fit(train)
    path = scratch_path(spark, "multiclass_mlp")
    M.save(model, os.path.join(path, "model"))
    return model.transform(test).select("line_no", "label", "prediction",
                                        vector_to_array("probability").alias("probabilities"))


def expected_class_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected class index sum_k k * P(k) of each held-out multiclass line."""
    probs = sample_mlp_multiclass(spark, tables_dir)
    expected = F.aggregate(F.transform("probabilities", lambda p, k: p * k), F.lit(0.0), lambda a, x: a + x)
    return probs.select("line_no", expected.alias("expected"))
