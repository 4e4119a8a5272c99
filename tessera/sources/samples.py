"""Labelled sparse samples written as text, 'label index:value ...' with 1-based indices."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_sample_lines(lines: DataFrame, group: str = "sample_set") -> DataFrame:
    """label (double), 0-based ascending indices, values, and the vector size of the line's group.

    The size of a group is its largest index. The sizes, one row for each of the few
    groups, are broadcast, so the lines of a large group are never moved to one task.
    """
    tokens = F.split(F.trim(F.col("line")), " +")
    entries = F.transform(F.slice(tokens, 2, F.size(tokens)), lambda t: F.split(t, ":"))
    parsed = lines.select(
        "line_no", group, F.get(tokens, 0).cast("double").alias("label"),
        F.transform(entries, lambda e: (F.get(e, 0).cast("int") - 1)).alias("indices"),
        F.transform(entries, lambda e: F.get(e, 1).cast("double")).alias("values"))
    sizes = parsed.groupBy(group).agg(
        F.max(F.array_max("indices") + 1).cast("int").alias("size"))
    return parsed.join(F.broadcast(sizes), group).select("line_no", group, "label", "size", "indices", "values")


def dense_features(indices: Column, values: Column, size: Column) -> Column:
    """Dense array of length ``size`` with the given entries (ascending indices) and 0 elsewhere.

    Made of runs of zeros, each with the entry that ends it, so the cost grows with the
    slots plus the entries.
    """
    def run(entry, k):
        before = F.when(k > 0, F.get(indices, k - 1)).otherwise(F.lit(-1))
        return F.array_append(F.array_repeat(F.lit(0.0), entry - before - 1), F.get(values, k))

    last = F.coalesce(F.element_at(F.when(F.size(indices) > 0, indices), -1), F.lit(-1))
    return F.concat(F.flatten(F.transform(indices, run)), F.array_repeat(F.lit(0.0), size - last - 1))


def to_vectors(parsed: DataFrame, out: str = "features") -> DataFrame:
    return parsed.withColumn(out, array_to_vector(dense_features(F.col("indices"), F.col("values"), F.col("size"))))


def read_libsvm(spark, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files ('label index:value ...', 1-based indices) as label and sparse vector."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def write_sample_lines(df: DataFrame, path: str, line: str = "line") -> None:
    """Write sample lines already in LIBSVM form as text files."""
    df.select(F.col(line).alias("value")).write.mode("overwrite").text(path)
