"""Column expressions shared by the panel operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and can be pushed towards the scan where Spark supports it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite.

    Spark orders NaN above +inf, so the two range checks exclude NaN as well. Null
    input gives null, which a filter treats as false.
    """
    x = col(c)
    return x.isNotNull() & (x > F.lit(-_INF)) & (x < F.lit(_INF))


def is_nonfinite(c: str | Column) -> Column:
    """True for NaN or an infinite value; false for null and finite values."""
    x = col(c)
    return x.isNotNull() & ~((x > F.lit(-_INF)) & (x < F.lit(_INF)))


def quote(name: str) -> str:
    """A column name quoted for Spark SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def finite_sql(name: str) -> str:
    """SQL text true for a finite value (Spark orders NaN above +inf; null gives null)."""
    return f"(abs({quote(name)}) < double('Infinity'))"


def nonfinite_sql(name: str) -> str:
    """SQL text true for NaN or an infinite value, false for null and finite values."""
    q = quote(name)
    return f"({q} IS NOT NULL AND NOT (abs({q}) < double('Infinity')))"


def all_finite(names: Sequence[str]) -> Column:
    """True when every named column holds a finite value.

    Wide predicates are built as one SQL expression: a single parse in the JVM
    instead of hundreds of Python-to-JVM calls.
    """
    if not names:
        return F.lit(True)
    return F.expr(" AND ".join(finite_sql(n) for n in names))


def any_nonfinite(names: Sequence[str]) -> Column:
    """True when some named column holds NaN or an infinite value."""
    if not names:
        return F.lit(False)
    return F.expr(" OR ".join(nonfinite_sql(n) for n in names))


def all_of(conds: Iterable[Column]) -> Column:
    out = None
    for c in conds:
        out = c if out is None else (out & c)
    return F.lit(True) if out is None else out


def any_of(conds: Iterable[Column]) -> Column:
    out = None
    for c in conds:
        out = c if out is None else (out | c)
    return F.lit(False) if out is None else out


def in_universe(flags: Sequence[str] = ("aci_us", "aci_usmc")) -> Column:
    """``universe_flag`` for filters: null where it is unknown, in a form that reaches the scan."""
    return any_of(F.col(f) == F.lit(1) for f in flags)


def universe_flag(flags: Sequence[str] = ("aci_us", "aci_usmc")) -> Column:
    """True when any universe flag equals 1. A null flag never matches; null-safe result."""
    return F.coalesce(in_universe(flags), F.lit(False))


def inverse_variance_weight(risk: str | Column) -> Column:
    """Regression weight 1 / risk^2 (a negative risk is accepted, since it is squared)."""
    r = col(risk)
    return F.lit(1.0) / (r * r)


def exposures_array(factors: Sequence[str]) -> Column:
    """The factor exposures of a row as one array in factor order, nulls kept in place."""
    return F.array(*[F.col(f).cast("double") for f in factors])


def position_of(name: str | Column, names: Sequence[str]) -> Column:
    """0-based position of a name in a list, its first if it repeats; names outside the list map to len(names)."""
    position = F.lit(len(names))
    for i, n in reversed(list(enumerate(names))):
        position = F.when(col(name) == n, i).otherwise(position)
    return position


def normalised_name(c: str | Column) -> Column:
    """Upper-cased name with surrounding white space removed."""
    return F.upper(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def canonical_column(field: str | Column, columns: Sequence[str]) -> Column:
    """Map a free-text column name to its canonical spelling, ignoring case and edge spaces.

    Unknown names give null.
    """
    lookup = F.create_map(*[x for c in columns for x in (F.lit(c.upper()), F.lit(c))])
    return F.try_element_at(lookup, normalised_name(field))


def sharpe_ratio(mean: Column, std: Column, n: Column, periods_per_year: int = 12) -> Column:
    """Annualised Sharpe ratio sqrt(periods) * mean / std; null below two values or zero spread."""
    return F.when((n >= 2) & (std != 0), F.lit(math.sqrt(periods_per_year)) * mean / std)


def month_end(c: str | Column) -> Column:
    return F.last_day(col(c))
