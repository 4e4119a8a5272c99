"""Model fitting, scoring and evaluation on Spark ML.

Fitting is distributed by Spark ML itself; this module adds the plumbing the jobs
share: feature assembly, label indexing, probability of the positive class,
held-out error against the majority label, and a queryable table of tree nodes.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (GBTClassifier, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sampling import key_uniform

MISSING_FEATURE = -1.0  # stands for a missing code or value inside feature vectors


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features",
             fill: float = MISSING_FEATURE) -> DataFrame:
    """Columns to one vector; NULLs become ``fill`` (tree learners reject NaN)."""
    filled = df.na.fill(fill, subset=list(cols))
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(filled)


def fit_vector_indexer(df: DataFrame, max_categories: int, features: str = "features",
                       out: str = "indexed") -> VectorIndexer:
    """Slots with at most ``max_categories`` distinct values become categorical (0 keeps code 0)."""
    return VectorIndexer(inputCol=features, outputCol=out, maxCategories=max_categories,
                         handleInvalid="keep").fit(df)


def forest(label: str, features: str = "indexed", num_trees: int = 10, max_depth: int = 5,
           max_bins: int = 32, seed: int = 42, prefix: str = "") -> RandomForestClassifier:
    """Each row's node is kept between levels (``cacheNodeIds``). Otherwise every task of every
    level gets all trees grown so far, and deep trees spend most of their time on that."""
    return RandomForestClassifier(labelCol=label, featuresCol=features, numTrees=num_trees, maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed, cacheNodeIds=True, probabilityCol=prefix + "probability",
                                  rawPredictionCol=prefix + "rawPrediction", predictionCol=prefix + "prediction")


def boosted_trees(label: str, features: str = "indexed", max_iter: int = 10, seed: int = 42) -> GBTClassifier:
    return GBTClassifier(labelCol=label, featuresCol=features, maxIter=max_iter, seed=seed)


def mlp(label: str, layers: Sequence[int], features: str = "features", block_size: int = 128,
        seed: int = 1234, max_iter: int = 100) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(labelCol=label, featuresCol=features, layers=list(layers),
                                          blockSize=block_size, seed=seed, maxIter=max_iter)


def folded(df: DataFrame, key: str, folds: int, seed: int, out: str = "fold") -> DataFrame:
    """Rows with a fold number from 0, decided by a hash of their key alone."""
    return df.withColumn(out, F.floor(key_uniform(key, seed) * folds).cast("int"))


def best_by_folds(estimator, grid: list[dict], train: DataFrame, label: str, key: str, folds: int = 3, seed: int = 5):
    """The model whose parameters predict most labels right when each fold is predicted by a
    model of the others, fitted again on all of ``train``. Held-out rows take no part."""
    validator = CrossValidator(
        estimator=estimator, estimatorParamMaps=[{estimator.getParam(name): v for name, v in choice.items()} for choice in grid],
        evaluator=MulticlassClassificationEvaluator(labelCol=label, metricName="accuracy"),
        numFolds=folds, foldCol="fold", parallelism=len(grid))
    return validator.fit(folded(train, key, folds, seed)).bestModel


def balanced_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Give each row the weight that makes all labels count alike in total, one in the mean."""
    counts = df.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_n"))  # one row per class
    total = counts.agg(F.sum("_n").alias("_total"), F.count(F.lit(1)).alias("_classes"))
    weights = counts.crossJoin(total).select("_label", (F.col("_total") / (F.col("_classes") * F.col("_n"))).alias(out))
    return df.join(F.broadcast(weights), F.col(label) == F.col("_label")).drop("_label")


def class_probability(prob_col: str, index: int | Column) -> Column:
    """Entry ``index`` of a probability vector; 0 when the vector has no such class."""
    return F.coalesce(F.get(vector_to_array(prob_col), index), F.lit(0.0))


def majority_label(train: DataFrame, label: str) -> float:
    """The most frequent training label (ties to the smaller label); one row per label."""
    row = train.groupBy(label).count().orderBy(F.col("count").desc(), F.col(label).asc()).first()
    return float(row[0]) if row else 0.0


def holdout_errors(scored: DataFrame, label: str, prediction: str, majority: float) -> DataFrame:
    """One row: n_test, share predicted wrong, share wrong when always predicting ``majority``."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col(prediction) != F.col(label)).cast("double")).alias("test_error"),
        F.avg((F.col(label) != F.lit(majority)).cast("double")).alias("majority_error"))


def parallel_map(fn, items, workers: int = 4):
    """Run independent fits concurrently; each is a set of ordinary Spark jobs."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def tree_nodes(spark: SparkSession, model, feature_names: Sequence[str], path: str) -> DataFrame:
    """Nodes of a fitted tree ensemble as a table, read from the model's saved node data.

    One row per node: tree_id, node_id, parent_id (NULL at the root), is_leaf, feature
    name and threshold (NULL for leaves and for categorical splits) and prediction.
    """
    model.write().overwrite().save(path)
    data = spark.read.parquet(os.path.join(path, "data"))
    nodes = data.select(F.col("treeID").cast("int").alias("tree_id"), "nodeData.*")
    names = F.array(*[F.lit(n) for n in feature_names])
    is_leaf = F.col("leftChild") < 0
    base = nodes.select(
        "tree_id", F.col("id").cast("int").alias("node_id"), is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.get(names, F.col("split.featureIndex"))).alias("feature"),
        F.when(~is_leaf & (F.col("split.numCategories") < 0),
               F.get(F.col("split.leftCategoriesOrThreshold"), 0)).alias("threshold"),
        F.col("prediction"), F.col("leftChild"), F.col("rightChild"))
    children = base.where(~F.col("is_leaf")).select(
        "tree_id", F.col("node_id").alias("parent_id"),
        F.explode(F.array("leftChild", "rightChild")).alias("node_id"))
    children = children.select("tree_id", F.col("node_id").cast("int"), F.col("parent_id").cast("int"))
    return (base.join(children, ["tree_id", "node_id"], "left")
            .select("tree_id", "node_id", "parent_id", "is_leaf", "feature", "threshold", "prediction"))


def label_indexer(label: str, out: str) -> StringIndexer:
    """Labels coded by descending frequency; the fitted label list maps codes back."""
    return StringIndexer(inputCol=label, outputCol=out, stringOrderType="frequencyDesc")


def decode_labels(df: DataFrame, col: str, labels: Sequence[str], out: str) -> DataFrame:
    """Predicted label index back to its label text."""
    from pyspark.ml.feature import IndexToString
    return IndexToString(inputCol=col, outputCol=out, labels=list(labels)).transform(df)


def save(model, path: str) -> None:
    model.write().overwrite().save(path)


__all__ = ["assemble", "fit_vector_indexer", "forest", "boosted_trees", "mlp",
           "class_probability", "majority_label", "holdout_errors", "parallel_map", "tree_nodes",
           "label_indexer", "folded", "best_by_folds", "balanced_weights", "decode_labels", "save"]
