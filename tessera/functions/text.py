"""Column expressions for dirty delimited text: trimming, missing tokens, typed parsing.

Each rule is written once, as Spark SQL text, and turned into a Column with one
``F.expr`` call. Wide tables need the same rule on hundreds of columns; building
the expression as text costs one call into the JVM per column instead of one per
operator, and the result is the same built-in expression (code-generated, no UDF).

Inputs are column names, or ``Sql`` for the text of an arbitrary expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean "no value" once a field is trimmed of spaces.
MISSING_TOKENS = ("", "NA")

INT_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?[0-9]+[.][0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


class Sql(str):
    """Spark SQL text of an expression (as opposed to a column name)."""


def ref(c: str) -> Sql:
    """SQL reference to a column name, or the expression text itself."""
    if isinstance(c, Sql):
        return c
    if not isinstance(c, str):
        raise TypeError("expected a column name or Sql text")
    return Sql("`" + c.replace("`", "``") + "`")


def lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


# --- rules as SQL text ---------------------------------------------------------------

def sql_trimmed(c: str) -> Sql:
    return Sql(f"trim({ref(c)})")


def sql_is_missing(c: str) -> Sql:
    t = sql_trimmed(c)
    return Sql(f"({t} IS NULL OR {t} IN ('', 'NA'))")


def sql_clean_text(c: str) -> Sql:
    t = sql_trimmed(c)
    return Sql(f"CASE WHEN {t} IN ('', 'NA') THEN NULL ELSE {t} END")


def sql_parse_int(c: str, type_: str = "INT") -> Sql:
    t = sql_trimmed(c)
    return Sql(f"CASE WHEN {t} RLIKE {lit(INT_PATTERN)} THEN try_cast({t} AS {type_}) END")


def sql_parse_double(c: str) -> Sql:
    return Sql(f"try_cast({sql_clean_text(c)} AS DOUBLE)")


def sql_parse_flag(c: str) -> Sql:
    return Sql(f"coalesce(try_cast({sql_trimmed(c)} AS INT), 0)")


def sql_parse_date(c: str) -> Sql:
    t = sql_trimmed(c)
    return Sql(f"CASE WHEN {t} RLIKE {lit(DATE_PATTERN)} THEN try_to_date({t}, 'yyyy-MM-dd') END")


def sql_strip_spaces_quotes(c: str, upper: bool = False) -> Sql:
    out = f"replace(replace({ref(c)}, ' ', ''), '\"', '')"
    return Sql(f"upper({out})" if upper else out)


# --- the same rules as Columns ------------------------------------------------------

def trimmed(c: str) -> Column:
    """Leading and trailing spaces removed; NULL stays NULL."""
    return F.expr(sql_trimmed(c))


def is_missing(c: str) -> Column:
    """True for NULL, and for empty or 'NA' after trimming."""
    return F.expr(sql_is_missing(c))


def clean_text(c: str) -> Column:
    """Trimmed text, with missing tokens turned into NULL."""
    return F.expr(sql_clean_text(c))


def strip_spaces_quotes(c: str, upper: bool = False) -> Column:
    """Every space and double quote deleted, inner ones too; optionally upper-cased."""
    return F.expr(sql_strip_spaces_quotes(c, upper))


def parse_int(c: str) -> Column:
    """Integer when the trimmed text is an integer ('1.0' is not), else NULL."""
    return F.expr(sql_parse_int(c))


def parse_long(c: str) -> Column:
    return F.expr(sql_parse_int(c, "BIGINT"))


def parse_double(c: str) -> Column:
    """Double when the trimmed text is numeric, else NULL."""
    return F.expr(sql_parse_double(c))


def parse_flag(c: str) -> Column:
    """Integer flag with missing or unreadable values as 0."""
    return F.expr(sql_parse_flag(c))


def parse_date(c: str) -> Column:
    """Date when the trimmed text is a real yyyy-MM-dd calendar date, else NULL."""
    return F.expr(sql_parse_date(c))


def is_real_date(c: str) -> Column:
    return F.expr(f"coalesce({sql_parse_date(c)} IS NOT NULL, false)")


def month_ordinal(d: Column | str, base_year: int = 2014) -> Column:
    """(year - base_year) * 12 + month of a date: months counted from January of base_year."""
    d = F.col(d) if isinstance(d, str) else d
    return ((F.year(d) - F.lit(base_year)) * F.lit(12) + F.month(d)).cast("int")


def month_on_or_after(a: str, b: str) -> Column:
    """True when a's year and month are on or after b's; false when either is not a real date."""
    return F.expr(f"coalesce(trunc({sql_parse_date(a)}, 'month') >= trunc({sql_parse_date(b)}, 'month'), false)")
