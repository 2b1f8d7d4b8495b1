"""Column expressions over ``ARRAY<DOUBLE>`` vectors.

All of these are built from Spark SQL higher-order functions, so they run
in the JVM on every executor without moving rows through Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LN_2PI = math.log(2.0 * math.pi)
INF = float("inf")


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite (null -> null)."""
    return ~F.isnan(x) & (F.abs(x) < F.lit(INF))


def all_finite(v: Column) -> Column:
    """True when every element is present and finite; false on null."""
    return F.coalesce(F.forall(v, lambda x: F.coalesce(is_finite(x), F.lit(False))), F.lit(False))


def vsub(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x - y)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def sq_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x)


def identity_matrix(d: Column) -> Column:
    """The d x d identity as rows."""
    idx = F.sequence(F.lit(0), d - 1)
    return F.transform(idx, lambda i: F.transform(idx, lambda j: F.when(i == j, F.lit(1.0)).otherwise(F.lit(0.0))))


def symmetric_from_lower(m: Column) -> Column:
    """Mirror the lower triangle of a square matrix over its diagonal."""
    n = F.size(m)
    idx = F.sequence(F.lit(0), n - 1)
    return F.transform(
        idx,
        lambda i: F.transform(
            idx,
            lambda j: F.when(j <= i, F.element_at(F.element_at(m, i + 1), j + 1)).otherwise(
                F.element_at(F.element_at(m, j + 1), i + 1)
            ),
        ),
    )


def diagonal_matrix(v: Column) -> Column:
    idx = F.sequence(F.lit(0), F.size(v) - 1)
    return F.transform(
        idx, lambda i: F.transform(idx, lambda j: F.when(i == j, F.element_at(v, i + 1)).otherwise(F.lit(0.0)))
    )


def normalise_zeros(v: Column) -> Column:
    """Map -0.0 to 0.0 so that equal vectors compare and hash alike."""
    return F.transform(v, lambda x: x + F.lit(0.0))


def format_number(x: Column) -> Column:
    """Shortest text that parses back to exactly the same double."""
    return x.cast("string")


def join_numbers(v: Column, sep: str = ", ") -> Column:
    return F.array_join(F.transform(v, format_number), sep)
