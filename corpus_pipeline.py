"""Prepare a corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, as a table that was written and
read again. All but the last return the columns of ``documents``; the last adds how often the
mix repeats each document. Further columns pass through, whatever their names; one called
``copies`` is replaced by the last stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, written
from tessera.llm.decontamination import contaminated_documents
from tessera.llm.language_id import UNDETERMINED, train_filter, with_language
from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.set_join import similar_documents
from tessera.llm.source_mixing import mix_sources


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _any_columns(stage: Stage) -> Stage:
    """Hand further columns to ``stage`` under neutral names, so that none clashes with its own."""
    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = {c if c in COLUMNS else f"further_{k}": c for k, c in enumerate(docs.columns)}
        found = stage(spark, docs.toDF(*names), tables_dir)
        replaced = [k for k, c in names.items() if k != c and c in found.columns]
        found = found.drop(*replaced)
        return found.toDF(*(names.get(c, c) for c in found.columns))
    return renamed


@_any_columns
def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no text, no letters, or none of the
    letter sequences of a known language. The prediction replaces ``lang``."""
    found = with_language(docs, train_filter(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") > 0)
    return found.where(known).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


@_any_columns
def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines found in ten different texts or more, and documents of which nothing is left.

    Copies of one text count once: a text that many documents repeat stays whole, for
    near-duplicate removal to keep one of it.
    """
    found = drop_repeated_lines(docs, copies_count=False)
    return (found.where("n_dropped = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


@_any_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all texts without words.

    Rows are told apart by id and text. So a row without an id, or with an id that another
    text has too, is judged by its own text, and of fully repeated rows one stays.
    """
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    groups = similar_documents(docs.select(F.col("row").alias("doc_id"), "text")).where("n_shingles > 0")
    copied = written(
        groups.groupBy("doc_id", "component_id").agg(F.count(F.lit(1)).alias("n"))
        .where("doc_id != component_id or n > 1")
        .select(F.col("doc_id").alias("row"), F.expr("doc_id = component_id").alias("stays")), "duplicates")
    repeated = docs.join(copied.where("stays"), "row", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(copied, "row", "left_anti").unionByName(repeated).drop("row")


@_any_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = contaminated_documents(docs, read_table(spark, tables_dir, "benchmark"))
    leaks = written(found.where("n_hit > 0").select("row").distinct(), "leaks")
    return docs.withColumn("row", F.xxhash64("doc_id", "text")).join(leaks, "row", "left_anti").select(*docs.columns)


@_any_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep what the mix of sources takes, with the number of ``copies`` of each document."""
    copies = mix_sources(docs).where("copies > 0").select("row", "copies").distinct()
    return docs.withColumn("row", F.xxhash64("doc_id", "text")).join(copies, "row").select(*docs.columns, "copies")


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_common_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
