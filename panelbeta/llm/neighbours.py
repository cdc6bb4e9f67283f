"""The next row in a global order, found without sorting a table in one task."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET, PLACE, GUEST = "_bucket", "_place", "_guest"


def in_order(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Deal ``rows`` into buckets of neighbouring keys, each ending with the row that comes next.

    Adds ``_bucket``, ``_place`` (1, 2, ... in a bucket, by ``key``, then the hash ``order``)
    and ``_guest``: true for the copy of the next bucket's first row at a bucket's end. The
    last bucket ends with a copy of the very first row. A lead over ``_place`` in each bucket
    thus gives every row that isn't a guest its successor. Null keys come first.
    """
    spark = rows.sparkSession
    side = max(2, ceil(sqrt(4 * int(spark.conf.get("spark.sql.shuffle.partitions")))))
    shares = [i / side**2 for i in range(side**2)]
    least = -(1 << 63)
    number = F.coalesce(F.col(key).cast("long"), F.lit(least))
    found = rows.select(number.alias("number")).agg(F.percentile_approx("number", shares, 10 * side**2), F.min("number")).first()
    # Each bound is a key that occurs, so a bucket starts with the row of its bound.
    bounds = sorted({*(found[0] or []), found[1] if found[1] is not None else 0})
    coarse = bounds[::side]
    fine = [bounds[i : i + side] for i in range(0, len(bounds), side)]
    upper = F.size(F.filter(F.lit(coarse), lambda b: b <= F.col("_number"))) - 1
    lower = F.size(F.filter(F.element_at(F.array(*map(F.lit, fine)), F.col("_upper") + 1), lambda b: b <= F.col("_number"))) - 1
    numbered = rows.withColumn("_number", number).withColumn("_upper", upper)
    dealt = numbered.withColumn(BUCKET, F.col("_upper") * side + lower)
    first = F.element_at(F.lit(bounds), F.col(BUCKET) + 1) == F.col("_number")
    at = lambda bucket, guest: F.struct(bucket.cast("int").alias(BUCKET), F.lit(guest).alias(GUEST))
    last = F.lit(len(bounds) - 1)
    before = F.when(F.col(BUCKET) == 0, last).otherwise(F.col(BUCKET) - 1)
    places = F.when(first, F.array(at(F.col(BUCKET), False), at(before, True))).otherwise(F.array(at(F.col(BUCKET), False)))
    copied = dealt.withColumn("_places", places).drop(BUCKET).select("*", F.inline("_places"))
    sequence = Window.partitionBy(BUCKET).orderBy(GUEST, "_number", order)
    return copied.withColumn(PLACE, F.row_number().over(sequence)).drop("_number", "_upper", "_places")
