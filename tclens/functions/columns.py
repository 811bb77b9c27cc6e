"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Wide expressions (one term per predictor) are written as SQL text and
# parsed by Spark in one call: building them term by term as Python Column
# objects costs a JVM round trip per operator, seconds for a few hundred.


def sql_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(x: float) -> str:
    """A double literal for SQL text, exact to the last bit."""
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({x!r}D)"


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_balanced(op: str, terms: list[str]) -> str:
    """Join SQL terms with a binary operator as a balanced tree of parentheses."""
    items = [f"({t})" for t in terms]
    if not items:
        raise ValueError("no terms to combine")
    while len(items) > 1:
        items = [f"({items[i]} {op} {items[i + 1]})" if i + 1 < len(items) else items[i] for i in range(0, len(items), 2)]
    return items[0]


def col(name: str) -> Column:
    """A column by name; element symbols such as ``In`` or ``As`` are SQL words, so it is quoted."""
    return F.col(sql_name(name))


def is_finite(c: Column) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def all_finite_sql(names: Iterable[str]) -> str:
    """SQL test that every named column holds a finite value.

    A finite number times zero is zero, while NaN, infinities and null stay
    NaN or null, so one balanced sum tests all columns in a single compact,
    code-generated expression.
    """
    terms = [f"CAST({sql_name(n)} AS DOUBLE) * 0.0D" for n in names]
    return f"{sql_balanced('+', terms)} = 0.0D"


def all_finite(names: Iterable[str]) -> Column:
    """True when every named column holds a finite value."""
    return F.expr(all_finite_sql(names))


def finite_or_null(c: Column) -> Column:
    """The value when finite, else null; aggregates then skip NaN and infinities."""
    return F.when(is_finite(c), c)


def bin_index(value: Column, lo: Column, hi: Column, n_bins: int) -> Column:
    """Equal-width bin 1..n of ``value`` in [lo, hi]; the maximum falls in bin n, one bin when lo = hi."""
    raw = F.floor(F.lit(n_bins) * (value - lo) / (hi - lo)).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(n_bins)))


def range_normalize(c: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Map ``c`` from [lo, hi] onto [0, 1], clamped; null and NaN give null."""
    scaled = (c - F.lit(lo)) / F.lit(hi - lo)
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))
    )


def trim_blank(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs (not other characters)."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")
