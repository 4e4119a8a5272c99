"""Explicit fills and role selection for typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text


def fill_constants(df: DataFrame, defaults: Mapping[str, object], missing_tokens: Sequence[str] = ("", "NA")) -> DataFrame:
    """Replace missing values (NULL, or a missing token after trimming, for text) with a
    default per column; present values are never changed. Other columns pass through."""
    tokens = ", ".join(text.lit(t) for t in missing_tokens)
    out = []
    for c, dtype in df.dtypes:
        if c not in defaults:
            out.append(F.col(c))
            continue
        default = defaults[c]
        if dtype == "string":
            t = text.sql_trimmed(c)
            expr = f"CASE WHEN {t} IS NULL OR {t} IN ({tokens}) THEN {text.lit(str(default))} ELSE {text.ref(c)} END"
            out.append(F.expr(expr).alias(c))
        else:
            out.append(F.coalesce(F.col(c), F.lit(default).cast(dtype)).alias(c))
    return df.select(*out)


def select_roles(df: DataFrame, key: Sequence[str], attributes: Sequence[str], items: Sequence[str]) -> DataFrame:
    """Key columns, attributes as one struct and item flags as one array."""
    return df.select(*key, F.struct(*attributes).alias("attributes"), F.array(*items).alias("items"))
