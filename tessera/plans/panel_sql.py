"""DuckDB SQL fragments for the panel jobs' reference queries.

They restate the typing rules (trim, missing tokens, integer and date checks) in
DuckDB so that each job's reference query reads the raw panel tables directly.
"""

from __future__ import annotations

from tessera.sources.panel_schema import (DOUBLE_COLUMNS, INT_COLUMNS, PANEL_COLUMNS,
                                          PRODUCT_COLUMNS)


def clean(c: str) -> str:
    return f"CASE WHEN trim({c}) IN ('', 'NA') THEN NULL ELSE trim({c}) END"


def as_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime(trim({c}), '%Y-%m-%d')::DATE END")


def as_int(c: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) END"


def typed(c: str) -> str:
    if c == "fecha_dato":
        return as_date(c)
    if c == "ncodpers":
        return as_int(c, "BIGINT")
    if c in INT_COLUMNS:
        return as_int(c)
    if c in DOUBLE_COLUMNS:
        return f"TRY_CAST({clean(c)} AS DOUBLE)"
    if c in PRODUCT_COLUMNS:
        return f"coalesce(TRY_CAST(trim({c}) AS INTEGER), 0)"
    return clean(c)


TYPED_SELECT = ",\n  ".join(f"{typed(c)} AS {c}" for c in PANEL_COLUMNS)

# typed panel rows, and customer-months with 0/1 holdings per product
PANEL_CTE = f"""
WITH typed AS (SELECT
  {TYPED_SELECT}
  FROM account_months),
cm AS (SELECT ncodpers, fecha_dato, count(*) AS n_rows,
  {", ".join(f"max(CASE WHEN {p} = 1 THEN 1 ELSE 0 END) AS {p}" for p in PRODUCT_COLUMNS)}
  FROM typed GROUP BY ncodpers, fecha_dato)
"""

ITEMS_VALUES = ", ".join(f"('{p}', {i})" for i, p in enumerate(PRODUCT_COLUMNS))
N_HELD = " + ".join(PRODUCT_COLUMNS)
