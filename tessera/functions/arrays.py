"""Array expressions applied to whole columns: splitting, element-wise arithmetic, sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_to_array(c: Column | str, sep: str = ", ") -> Column:
    """Split a delimited string into an array; '' gives [] and NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, sep, -1))


def elementwise(a: Column | str, b: Column | str, op: str = "add") -> Column:
    """Element-wise sum or quotient of two equal-length arrays (division by 0 gives NULL)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    if op == "add":
        return F.zip_with(a, b, lambda x, y: x + y)
    if op == "divide":
        return F.zip_with(a, b, lambda x, y: F.try_divide(x, y))
    raise ValueError(f"unknown op {op!r}")


def array_sum(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.aggregate(c, F.lit(0).cast("double"), lambda acc, x: acc + x)


def row_sum(*cols: str) -> Column:
    """Sum across columns of one row (NULL counts as 0)."""
    return array_sum(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]))


def expected_index(probs: Column | str) -> Column:
    """sum_k k * p_k of a probability array, every term included."""
    probs = F.col(probs) if isinstance(probs, str) else probs
    return F.aggregate(F.transform(probs, lambda p, k: p * k), F.lit(0.0), lambda a, x: a + x)
