"""Helpers shared by the text operators: table access, written intermediates, id filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD_GAP = r"[\x20\x09-\x0D]+"
#: Id tables of up to this many rows (8 bytes each) are broadcast; longer ones are shuffled.
BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch area and read it back.

    This cuts the lineage: later stages, and retries after a lost executor, read the
    files instead of computing ``df`` again.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_with_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in the written, distinct id table ``ids``."""
    few = ids.count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids, column, "left_semi")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased, for comparisons only.

    Spark's ``lower`` also changes letters outside ASCII. Those get a private-use mark
    first, so that they still differ from their small forms afterwards.
    """
    return F.lower(F.regexp_replace(text, r"([\p{IsUppercase}\p{Lt}&&[^\x00-\x7F]])", "$1"))
