"""Panel preparation: the universe, country and completeness filters and the regression weight.

The regression sample of a month is every landed row that is in the model universe
(``aci_us = 1`` or ``aci_usmc = 1``), belongs to the chosen country (compared
exactly, so ``'usa'`` and ``'USA '`` are other countries), and has a finite return,
a finite non-zero specific risk and finite values for every factor of the model.
Repeated and restated rows all count. The weight is ``1 / srisk^2``.

All filters are plain column predicates, so Spark pushes the null checks and the
equality tests into the Parquet scan and prunes unused columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbeta import spec
from panelbeta.functions.columns import (
    all_finite,
    exposures_array,
    in_universe,
    inverse_variance_weight,
    quote,
)


def universe_rows(panel: DataFrame, flags: Sequence[str] = spec.UNIVERSE_FLAGS) -> DataFrame:
    """Rows of the model universe: any flag equal to 1 (null never matches, 2 is not 1)."""
    return panel.where(in_universe(flags))


def country_condition(country: str | None = spec.DEFAULT_COUNTRY) -> Column:
    if country is None:
        return F.lit(True)
    return F.col(spec.COUNTRY) == F.lit(country)


def country_rows(
    df: DataFrame, country: str | None = spec.DEFAULT_COUNTRY, extra: Column | None = None
) -> DataFrame:
    """Rows of one country, compared exactly; ``extra`` adds a caller's own predicate."""
    cond = country_condition(country)
    if extra is not None:
        cond = cond & extra
    return df.where(cond)


def complete_condition(
    factors: Sequence[str] = spec.FACTORS,
    target: str = spec.TARGET,
    risk: str = spec.RISK,
) -> Column:
    """Finite target, finite non-zero risk and finite exposures for every factor."""
    return all_finite([target, risk, *factors]) & (F.col(risk) != F.lit(0.0))


def sample_condition(
    factors: Sequence[str] = spec.FACTORS,
    country: str | None = spec.DEFAULT_COUNTRY,
    target: str = spec.TARGET,
    risk: str = spec.RISK,
) -> Column:
    """The full regression-sample predicate (universe, country, completeness)."""
    return in_universe() & country_condition(country) & complete_condition(factors, target, risk)


def regression_sample(
    panel: DataFrame,
    factors: Sequence[str] = spec.FACTORS,
    *,
    country: str | None = spec.DEFAULT_COUNTRY,
    target: str = spec.TARGET,
    risk: str = spec.RISK,
    weight: str = spec.WEIGHT,
    extra: Column | None = None,
) -> DataFrame:
    """The regression sample with the inverse-variance weight column ``regwt`` appended.

    ``extra`` adds a caller's own condition.
    """
    rows = country_rows(panel, country, extra).where(sample_condition(factors, country, target, risk))
    return rows.withColumn(weight, inverse_variance_weight(risk))


def landed_layout(df: DataFrame, factors: Sequence[str] = spec.FACTORS, extra: Sequence[str] = ()) -> DataFrame:
    """The landed-panel layout: the 11 descriptive columns, exposures as one array, extras."""
    exposures = "array(" + ", ".join(f"CAST({quote(f)} AS DOUBLE)" for f in factors) + ") AS exposures"
    cols = [quote(c) for c in spec.PANEL_ID_COLUMNS] + [exposures]
    cols += [quote(c) for c in (*spec.PANEL_TAIL_COLUMNS, *extra)]
    return df.selectExpr(*cols)


def unpack_exposures(df: DataFrame, factors: Sequence[str] = spec.FACTORS, column: str = "exposures") -> DataFrame:
    """Inverse of :func:`landed_layout`: spread the exposure array back over factor columns."""
    others = [quote(c) for c in df.columns if c != column]
    return df.selectExpr(*others, *[f"{quote(column)}[{i}] AS {quote(f)}" for i, f in enumerate(factors)])
