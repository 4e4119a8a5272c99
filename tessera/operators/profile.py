"""Profiling wide, mostly empty tables: shapes, fill counts, values, presence patterns.

Questions about whole rows (patterns, sequences, fill counts) are answered with one
projection over the wide row, never by melting. Questions about values melt only the
present cells and aggregate with partial (map-side) aggregation, so a value or feature
holding most cells collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators.reshape import melt


def sql_present_token(c: str) -> str:
    """SQL: a token cell is present when it is neither NULL nor ''."""
    r = text.ref(c)
    return f"({r} IS NOT NULL AND {r} <> '')"


def sql_present_value(c: str) -> str:
    return f"({text.ref(c)} IS NOT NULL)"


def present_token(c: str) -> Column:
    return F.expr(sql_present_token(c))


def present_value(c: str) -> Column:
    return F.expr(sql_present_value(c))


def drop_header_rows(df: DataFrame, key: str = "Id", header: str | None = None) -> DataFrame:
    """Remove header lines repeated inside the data: rows whose key holds its own name."""
    return df.where(~F.col(key).eqNullSafe(F.lit(header or key)))


def header_rows(df: DataFrame, key: str = "Id", header: str | None = None) -> DataFrame:
    return df.where(F.col(key).eqNullSafe(F.lit(header or key)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse exact copies. A hash aggregate with map-side combine, so a large group of
    copies shrinks to one row per input partition before the shuffle."""
    return df.distinct()


def clean_tokens(df: DataFrame, key: str = "Id") -> DataFrame:
    """Token table without stray header rows and with each part once."""
    return distinct_rows(drop_header_rows(df, key))


def value_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in set(exclude)]


def table_shape(df: DataFrame, key: str, cols: Sequence[str], present=sql_present_token) -> DataFrame:
    """Rows as stored, distinct keys, columns, cells and present cells (over distinct keys)."""
    rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    n_present = F.expr("size(filter(array(" + ", ".join(present(c) for c in cols) + "), x -> x))")
    parts = (
        distinct_rows(drop_header_rows(df, key))
        .agg(F.count(F.lit(1)).alias("n_parts"), F.sum(n_present).alias("n_filled"))
    )
    n_columns = len(df.columns)
    return rows.crossJoin(parts).select(
        "n_rows", "n_parts", F.lit(n_columns).alias("n_columns"),
        (F.col("n_parts") * F.lit(n_columns - 1)).alias("n_cells"),
        F.coalesce(F.col("n_filled"), F.lit(0)).cast("bigint").alias("n_filled"),
    )


_WORD_BITS = 63  # flags packed into one bigint; the sign bit stays free


def packed_flags(conditions: Sequence[str]) -> list[Column]:
    """SQL conditions packed as bits into columns ``_bits0``, ``_bits1``, ... of a row.

    Rows are grouped and compared by these few numbers instead of by names or values.
    """
    words = [conditions[k: k + _WORD_BITS] for k in range(0, len(conditions), _WORD_BITS)]
    return [F.expr(" | ".join(f"(CASE WHEN {c} THEN {1 << i}L ELSE 0L END)" for i, c in enumerate(word))).alias(f"_bits{w}")
            for w, word in enumerate(words)]


def flagged_names(names: Sequence[str]) -> Column:
    """The names whose bits are set in the columns of ``packed_flags``, in order."""
    words = ", ".join(f"_bits{w}" for w in range(-(-len(names) // _WORD_BITS)))
    listed = ", ".join(text.lit(n) for n in names)
    return F.expr(f"filter(array({listed}), (name, i) -> "
                  f"shiftright(get(array({words}), i div {_WORD_BITS}), i % {_WORD_BITS}) & 1L = 1L)")


def presence_patterns(df: DataFrame, key: str, cols: Sequence[str], present=sql_present_token,
                      sep: str = ", ") -> DataFrame:
    """Per distinct ``key``, names of its present columns in column order: as text ('' if none)
    and as array. Only packed flags are shuffled to collapse copies."""
    packed = df.select(F.col(key), *packed_flags([present(c) for c in cols])).distinct()
    named = packed.select(key, flagged_names(cols).alias("filled"))
    return named.select(key, F.array_join("filled", sep).alias("pattern"), "filled")


def pattern_counts(df: DataFrame, key: str, cols: Sequence[str], present=sql_present_token, sep: str = ", ") -> DataFrame:
    """``pattern``, ``filled`` and ``n_parts``: how many distinct keys have each set of present columns.

    Counted by packed flags; each pattern gets its names afterwards, once.
    """
    flags = packed_flags([present(c) for c in cols])
    words = [f"_bits{w}" for w in range(len(flags))]
    counts = df.select(F.col(key), *flags).distinct().groupBy(*words).agg(F.count(F.lit(1)).alias("n_parts"))
    named = counts.select(flagged_names(cols).alias("filled"), "n_parts")
    return named.select(F.array_join("filled", sep).alias("pattern"), "filled", "n_parts")


def token_sequence(df: DataFrame, key: str, cols: Sequence[str], present=sql_present_token,
                   sep: str = ", ") -> DataFrame:
    """Per row, its present values joined in column order, duplicates kept, and how many."""
    arr = "array(" + ", ".join(f"CASE WHEN {present(c)} THEN {text.ref(c)} END" for c in cols) + ")"
    vals = F.expr(f"filter({arr}, x -> x IS NOT NULL)")
    return df.select(F.col(key), F.array_join(vals, sep).alias("tokens"),
                     F.size(vals).cast("int").alias("n_tokens"))


def present_cells(df: DataFrame, key: str, cols: Sequence[str], present=sql_present_token) -> DataFrame:
    """(key, feature, pos, value) for present cells only."""
    return melt(df, [key], cols, keep_missing=False, present_sql=present)


def fill_counts(df: DataFrame, cols: Sequence[str], present=sql_present_token) -> DataFrame:
    """Present cells per column in one pass over the wide rows; empty columns drop out."""
    counts = df.agg(*[F.expr(f"count_if({present(c)})").alias(f"_{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_{i}").alias("n_filled"))
                     for i, c in enumerate(cols)])
    return counts.select(F.inline(rows)).where(F.col("n_filled") > 0)


def feature_value_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def value_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def feature_list(spark, cols: Sequence[str]) -> DataFrame:
    """The column names as a small table (feature, pos), derived from the schema."""
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(cols)], "feature string, pos int")


def distinct_counts(cells: DataFrame, features: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Distinct present values per feature; every feature appears, 0 when it has none."""
    if approx_rsd is None:
        per = (cells.select("feature", "value").distinct()
               .groupBy("feature").agg(F.count(F.lit(1)).alias("n")))
    else:
        per = cells.groupBy("feature").agg(F.approx_count_distinct("value", approx_rsd).alias("n"))
    return (features.join(per, "feature", "left")
            .select("feature", "pos", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def distinct_values(cells: DataFrame, features: DataFrame) -> DataFrame:
    """Sorted set of distinct present values per feature (exact, no substring tests)."""
    per = (cells.select("feature", "value").distinct()
           .groupBy("feature").agg(F.array_sort(F.collect_list("value")).alias("values")))
    return (features.join(per, "feature", "left")
            .select("feature", "pos",
                    F.coalesce(F.col("values"), F.array().cast("array<string>")).alias("values")))


def crosstab(counts: DataFrame, row: str, col: str, value: str, values: Sequence[str]) -> DataFrame:
    """Count table: one row per ``row``, one column per value, NULL for unseen pairs."""
    return counts.groupBy(row).pivot(col, list(values)).agg(F.sum(value))
