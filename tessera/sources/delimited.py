"""Delimited text inputs: header CSV files and raw extract lines.

``read_csv`` names columns from the first line and keeps trailing empty fields;
``read_lines`` gives the raw lines of text files with their file path, for the
extract ingest in ``tessera.sources.feed``, which repairs and types them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",") -> DataFrame:
    """Comma-separated files with a header line; without ``schema`` every field is a string.

    Quoted fields may hold the separator. Empty fields are NULL, which the cleaning
    functions treat like the other missing tokens.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("quote", '"')
    reader = reader.schema(schema) if schema else reader.option("inferSchema", False)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(feed_file, line_no, line) for every line of the text files under ``path``.

    ``line_no`` is unique within the read (and increasing within a file split), which
    is what the ingest needs as a key; it is not a gapless count.
    """
    return spark.read.text(path).select(
        F.input_file_name().alias("feed_file"), F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"))
