"""Typed view of the raw monthly panel.

Raw panel rows are 48 untyped strings with space padding and several spellings of
"missing". ``typed_panel`` turns them into named, typed columns in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.sources.panel_schema import (DOUBLE_COLUMNS, INT_COLUMNS, PANEL_COLUMNS,
                                          PRODUCT_COLUMNS)


def sql_typed(name: str, src: str | None = None) -> text.Sql:
    """SQL text of the typed, cleaned value of panel column ``name`` read from ``src``
    (the column itself by default, or any expression text)."""
    src = name if src is None else src
    if name == "fecha_dato":
        return text.sql_parse_date(src)
    if name == "ncodpers":
        return text.sql_parse_int(src, "BIGINT")
    if name in INT_COLUMNS:
        return text.sql_parse_int(src)
    if name in DOUBLE_COLUMNS:
        return text.sql_parse_double(src)
    if name in PRODUCT_COLUMNS:
        return text.sql_parse_flag(src)
    return text.sql_clean_text(src)


def typed_column(name: str, src: str | None = None) -> Column:
    """The typed, cleaned expression for panel column ``name``."""
    return F.expr(sql_typed(name, src)).alias(name)


def typed_panel(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Named, typed panel columns: missing tokens as NULL, text trimmed, flags 0/1 ints.

    ``columns`` limits the projection so that only the needed columns are scanned.
    """
    return raw.select(*[typed_column(c) for c in (columns or PANEL_COLUMNS)])


def typed_customer_id(c: str = "ncodpers") -> Column:
    return text.parse_long(c).alias("ncodpers")


def flag_array(columns: list[str] = PRODUCT_COLUMNS) -> Column:
    """The 24 product flags of a typed row as one int array, product index order."""
    return F.array(*[F.col(p) for p in columns])
