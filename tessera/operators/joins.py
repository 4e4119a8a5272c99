"""Choosing how tables are dealt over tasks and how two of them meet in a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lookup tables of up to this many rows are broadcast.
BROADCAST_ROWS = 100_000
#: Rows that one task holds at a time where it groups them or fits a model to them.
ROWS_PER_TASK = 250_000


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df``, marked so that a join with it shuffles both sides. For tables that grow with the data.

    Spark estimates a table from the size of its files, which store repeated values once, and
    does not count the rows that an explode adds. A table of many millions of rows can pass for
    a small one and would then be collected and sent to every executor.
    """
    return df.hint("merge")


def lookup(df: DataFrame) -> DataFrame:
    """``df``, broadcast if it is short and joined by a shuffle if not. Counts its rows first."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else by_shuffle(df)


def dealt(df: DataFrame, key: str) -> DataFrame:
    """``df``, dealt by ``key`` over as many parts as its rows need, at least two. Counts its rows first."""
    return df.repartition(max(2, -(-df.count() // ROWS_PER_TASK)), key)
