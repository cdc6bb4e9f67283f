"""Missing exposures filled from a security's own recent months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelbeta import spec
from panelbeta.functions.columns import all_finite, finite_sql, in_universe, quote
from panelbeta.operators.panel import complete_condition, country_condition, country_rows, inverse_variance_weight, universe_rows


def _month(date: str | Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def with_known_exposures(panel: DataFrame, factors: Sequence[str] = spec.FACTORS) -> DataFrame:
    """``panel`` with a column ``known_<factor>``: the security's latest finite exposure up to the row's date.

    Each is a struct of ``date``, ``delivered_at`` and ``value``. Within a date the latest delivery
    wins, then the greatest value. Rows are shuffled and sorted once, before the structs make them wide.
    """
    upto = Window.partitionBy("security_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = [F.expr(f"CASE WHEN {finite_sql(f)} THEN struct(date, delivered_at, {quote(f)} AS value) END") for f in factors]
    ordered = panel.repartition("security_id").sortWithinPartitions("security_id", "date")
    return ordered.select("*", *[F.max(k).over(upto).alias(f"known_{f}") for k, f in zip(known, factors)])


def gap_filled_sample(
    panel: DataFrame, months: int = 12, factors: Sequence[str] = spec.FACTORS, country: str | None = spec.DEFAULT_COUNTRY
) -> DataFrame:
    """The regression sample, with missing exposures taken from up to ``months`` calendar months before.

    ``exposures`` holds a row's values in factor order and ``n_filled`` tells how many were
    missing. Rows that stay incomplete are left out; rows without a date are never filled. Complete
    rows pass through without a shuffle; only securities with gaps are looked up.
    """
    plain = ["security_id", "date", "delivered_at", "source_file", "ret", "srisk"]
    usable = country_rows(universe_rows(panel), country).where(complete_condition(()))
    usable = usable.withColumn(spec.WEIGHT, inverse_variance_weight(spec.RISK))
    complete = F.coalesce(all_finite(factors), F.lit(False))
    own = F.array(*[F.col(f).cast("double") for f in factors])
    whole = usable.where(complete).select(*plain, spec.WEIGHT, F.lit(0).alias("n_filled"), own.alias("exposures"))

    gap = F.coalesce(country_condition(country) & in_universe() & complete_condition(()) & ~complete, F.lit(False))
    dated = panel.where("date is not null").select(*plain, *factors, gap.alias("_gap"))
    searched = dated.join(dated.where("_gap").select("security_id").distinct(), "security_id", "left_semi")
    both = with_known_exposures(searched, factors).where("_gap").withColumn(spec.WEIGHT, inverse_variance_weight(spec.RISK))

    def filled(f: str) -> Column:
        recent = _month("date") - _month(F.col(f"known_{f}")["date"]) <= months
        return F.when(F.expr(finite_sql(f)), F.col(f).cast("double")).when(recent, F.col(f"known_{f}")["value"].cast("double"))

    n_filled = F.expr(" + ".join(f"CASE WHEN {finite_sql(f)} THEN 0 ELSE 1 END" for f in factors))
    mended = both.select(*plain, spec.WEIGHT, n_filled.alias("n_filled"), F.array(*map(filled, factors)).alias("exposures"))
    return whole.union(mended.where(~F.exists("exposures", lambda x: x.isNull())))
