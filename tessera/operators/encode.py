"""Category codes by descending frequency, and applying a fitted dictionary to wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators.joins import lookup
from tessera.operators.ordering import row_index
from tessera.operators.reshape import melt


def frequency_codes(counts: DataFrame, value: str = "value", n: str = "n", code: str = "code") -> DataFrame:
    """Code 0 for the most frequent value, then 1, 2, ...; equal counts in ascending value order."""
    coded = row_index(counts, [F.col(n).desc(), F.col(value).asc()], name=code)
    return coded.withColumn(code, F.col(code).cast("int"))


def column_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name``, ``value``, ``n``, ``code``: the present values of each of ``cols`` from code 0.

    More frequent values come first, equal counts in ascending value order.
    """
    cells = melt(df, [], cols, feature="column_name", pos=None, keep_missing=False)
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = row_index(counts, ["column_name", F.col("n").desc(), "value"], "_place")
    first = placed.groupBy("column_name").agg(F.min("_place").alias("_first"))  # one row per column
    return placed.join(F.broadcast(first), "column_name").select(
        "column_name", "value", "n", (F.col("_place") - F.col("_first")).cast("int").alias("code"))


def lookup_codes(df: DataFrame, key: str, cols: Sequence[str], dictionary: DataFrame,
                 value_of, out: str, value: str = "value", code: str = "code", absent: str = "") -> DataFrame:
    """Replace each of ``cols`` by its dictionary code, as one array column ``out`` (double).

    ``value_of(column)`` gives the SQL text of a cell's dictionary key. Only present cells are
    joined to the dictionary, which comes to them unless it is long; all others take the code
    of ``absent``. One marker cell for each row keeps rows without any present cell.
    """
    cells = ", ".join(f"struct({k} AS _pos, {value_of(c)} AS {text.ref(value)})" for k, c in enumerate(cols))
    marker = f"array(named_struct('_pos', -1, {text.lit(value)}, CAST(NULL AS STRING)))"
    present = df.select(F.col(key), F.inline(F.expr(
        f"concat({marker}, filter(array({cells}), x -> x.{text.ref(value)} != {text.lit(absent)}))")))
    codes = dictionary.select(value, F.col(code).cast("double").alias("_code"))
    found = (present.join(lookup(codes), value, "left").where("_code IS NOT NULL OR _pos = -1")
             .groupBy(key).agg(F.map_from_entries(F.collect_set(F.struct("_pos", "_code"))).alias("_codes")))
    other = codes.where(F.col(value) == absent).agg(F.max("_code").alias("_other"))
    slots = F.transform(F.sequence(F.lit(0), F.lit(len(cols) - 1)), lambda k: F.coalesce(F.element_at("_codes", k), "_other"))
    return found.crossJoin(F.broadcast(other)).select(F.col(key), slots.alias(out))


def sql_coalesce_absent(c: str, absent: str = "") -> str:
    """SQL: the token, or ``absent`` when the cell is NULL or ''."""
    r = text.ref(c)
    return f"CASE WHEN {r} IS NULL OR {r} = '' THEN {text.lit(absent)} ELSE {r} END"
