"""Reshaping wide tables: melt to cells, pivot back, spread arrays over columns.

Melting uses ``posexplode`` over one array of the value columns plus a constant array
of their names, which is cheaper than ``unpivot`` on thousands of columns and keeps
the whole step inside one narrow projection (no shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import text


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], *, feature: str = "feature",
         pos: str | None = "pos", value: str = "value", value_sql=None,
         keep_missing: bool = True, present_sql=None, pos_base: int = 1) -> DataFrame:
    """One row per (ids..., column): the column name, its 1-based position and its value.

    ``value_sql(name)`` gives the SQL text of the value to emit for a column (default:
    the column). With ``keep_missing=False`` cells for which ``present_sql(value)`` is
    false (default: NULL cells) are dropped right after the explode. The value array
    is one SQL expression, so hundreds of columns cost one call into the JVM.
    """
    value_sql = value_sql or text.ref
    values = F.expr("array(" + ", ".join(value_sql(c) for c in cols) + ")")
    names = F.expr("array(" + ", ".join(text.lit(c) for c in cols) + ")")
    exploded = df.select(*[F.col(i) for i in ids], F.posexplode(values).alias("_pos", value))
    if not keep_missing:
        cond = present_sql(text.ref(value)) if present_sql else f"{text.ref(value)} IS NOT NULL"
        exploded = exploded.where(cond)
    out = [F.col(i) for i in ids] + [F.element_at(names, F.col("_pos") + 1).alias(feature)]
    if pos:
        out.append((F.col("_pos") + pos_base).cast("int").alias(pos))
    out.append(F.col(value))
    return exploded.select(*out)


def pivot_values(cells: DataFrame, ids: Sequence[str], feature: str, features: Sequence[str],
                 agg: Column) -> DataFrame:
    """Long to wide over an explicit feature list (no discovery job), one column per feature."""
    return cells.groupBy(*ids).pivot(feature, list(features)).agg(agg)


def pivot_strings(cells: DataFrame, ids: Sequence[str], feature: str, value: str,
                  features: Sequence[str], sep: str = ", ") -> DataFrame:
    """Long to wide, joining the non-NULL values of each (ids, feature) with ``sep``; NULL when none."""
    slots = string_slots(cells, ids, feature, value, features, sep)
    return array_to_columns(slots, "slots", features, keep=ids)


def string_slots(cells: DataFrame, ids: Sequence[str], feature: str, value: str,
                 features: Sequence[str], sep: str = ", ", out: str = "slots") -> DataFrame:
    """One row for each of ``ids``, with an array of one text for each of ``features``: its
    non-NULL values joined with ``sep``, or NULL. Only cells with a value are gathered."""
    present = F.when(F.col(value).isNotNull(), F.struct(F.col(feature).alias("f"), F.col(value).alias("v")))
    found = cells.groupBy(*ids).agg(F.collect_list(present).alias("_found"))
    names = F.expr("array(" + ", ".join(text.lit(f) for f in features) + ")")

    def joined(name: Column) -> Column:
        return F.when(F.exists("_found", lambda x: x["f"] == name),
                      F.array_join(F.transform(F.filter("_found", lambda x: x["f"] == name), lambda x: x["v"]), sep))
    return found.select(*ids, F.transform(names, joined).alias(out))


def array_to_columns(df: DataFrame, col: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Spread an array column over named columns (``get`` gives NULL past the end)."""
    return df.select(*keep, *[F.expr(f"get({text.ref(col)}, {i})").alias(n) for i, n in enumerate(names)])


def columns_to_rows(df: DataFrame, names: Sequence[str], name_col: str, value_cols: dict[str, Sequence[Column]]) -> DataFrame:
    """Turn a one-row-per-group result with one column per name into one row per name.

    ``value_cols`` maps each output column to its per-name expressions, in ``names`` order.
    """
    structs = [
        F.struct(F.lit(n).alias(name_col), *[exprs[i].alias(out) for out, exprs in value_cols.items()])
        for i, n in enumerate(names)
    ]
    return df.select(F.inline(F.array(*structs)))
