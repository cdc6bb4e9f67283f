"""Regression by Huber's loss per group, as repeated weighted fits over the distributed rows.

A row's loss is ``z^2 / 2`` for ``|z| <= k`` and ``k * |z| - k^2 / 2`` beyond, where z is its
residual times its scale. Each pass fits the step to the minimum of a parabola for each row:
its own inside, one opened by ``FLATTER`` outside. The parabolas of the rows form one
least-squares problem, so a pass is an ordinary mergeable fit and no group is ever gathered.
A second, plain aggregation tries several lengths of that step and takes the best, so the
loss falls in every pass. A group leaves once its step promises less than ``TOLERANCE``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbeta.operators.regression import dot_product, fit_state, join_by_key, solve
from panelbeta.session import cut_lineage

# Curvature of a row outside k, relative to what keeps its parabola above the loss. Less
# curvature makes longer steps; 0.1 took the fewest passes on months with many outliers.
FLATTER = 0.1
# Promised fall of the loss, relative to the loss, at which a group is done.
TOLERANCE = 1e-8
# A smaller sum of losses is rounding of an exact fit.
EXACT = 1e-9
STEP_LENGTHS = [2.0**-n for n in range(-2, 18)]
MAX_PASSES = 200


def huber_loss(z: Column, k: float) -> Column:
    size = F.abs(z)
    return F.when(size <= k, z * z / 2).otherwise(k * size - k * k / 2)


def huber_fit(
    rows: DataFrame, keys: Sequence[str], factors: Sequence[str], *, target: str = "ret", scale: str = "_scale", k: float = 1.345
) -> DataFrame:
    """Per key, coefficients without intercept with the least sum of Huber losses.

    Returns the keys, ``n_obs``, ``objective`` (the sum reached, 0 below ``EXACT``) and
    ``betas``. Where several coefficients reach the least sum, any may be returned, as with
    fewer rows than factors. A null key is a group; an empty table gives no rows.
    """
    rows = rows.select(*keys, F.col(target).alias("_y"), F.col(scale).alias("_s"), *factors)
    weighted = rows.withColumn("_w", F.col("_s") * F.col("_s"))
    start = solve(fit_state(weighted, keys, factors, target="_y", weight="_w"))
    open_groups = cut_lineage(start.select(*keys, "n_obs", "betas"))
    done = []
    for _ in range(MAX_PASSES):
        z = F.col("_s") * (F.col("_y") - dot_product(factors, "betas"))
        at = join_by_key(rows, open_groups.select(*keys, "betas"), keys).withColumn("_z", z).drop("betas")
        size = F.abs("_z")
        curve = F.when(size <= k, 1.0).otherwise(FLATTER * k / size)
        slope = F.greatest(F.lit(-k), F.least(F.lit(k), F.col("_z")))
        parabolas = at.withColumn("_w", F.col("_s") * F.col("_s") * curve).withColumn("_t", slope / curve / F.col("_s"))
        steps = solve(fit_state(parabolas, keys, factors, target="_t", weight="_w"))
        tried = join_by_key(open_groups, steps.select(*keys, F.col("betas").alias("step")), keys)

        moved = F.col("_s") * dot_product(factors, "step")
        at = join_by_key(rows, tried.select(*keys, "betas", "step"), keys).withColumn("_z", z).withColumn("_m", moved)
        sums = at.select(*keys, "_z", "_m", slope.alias("_slope")).groupBy(*keys).agg(
            F.sum(huber_loss(F.col("_z"), k)).alias("objective"),
            (F.sum(F.col("_slope") * F.col("_m")) / 2).alias("promised"),
            F.array(*(F.sum(huber_loss(F.col("_z") - t * F.col("_m"), k)) for t in STEP_LENGTHS)).alias("losses"),
        )
        least = F.array_min("losses")
        length = F.element_at(F.array(*map(F.lit, STEP_LENGTHS)), F.array_position("losses", least).cast("int"))
        small = F.col("promised") <= TOLERANCE * F.col("objective")
        judged = join_by_key(tried, sums, keys).withColumns(
            {"length": length, "done": (F.col("objective") < EXACT) | small | (least >= F.col("objective"))}
        )
        judged = cut_lineage(judged.drop("losses", "promised"))
        done.append(judged.where("done").select(*keys, "n_obs", "objective", "betas"))
        stepped = F.zip_with("betas", F.transform("step", lambda s: s * F.col("length")), lambda b, s: b + s)
        open_groups = judged.where("not done").select(*keys, "n_obs", stepped.alias("betas"))
        if open_groups.isEmpty():
            exact = F.when(F.col("objective") < EXACT, 0.0).otherwise(F.col("objective"))
            return reduce(DataFrame.union, done).withColumn("objective", exact)
    raise RuntimeError(f"groups still open after {MAX_PASSES} passes")
