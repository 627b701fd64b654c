"""Running sums over keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(rows: DataFrame, keys: list[str], order: list[str], time_slice: Column,
                value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this and all earlier rows of the same ``keys``.

    ``time_slice`` must never fall as rows advance in ``order``. Each slice of a
    key is sorted on its own and starts from the total of the slices before it,
    so a busy key is spread over as many tasks as it has slices. NULL keys form
    one group.
    """
    sliced = rows.withColumn("_slice", time_slice).withColumn("_value", value)
    group = [*keys, "_slice"]
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = (sliced.groupBy(*group).agg(F.sum("_value").alias("_total"))
               .select(*[F.col(c).alias(f"_of_{c}") for c in group],
                       F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_opening")))
    within = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group]
    return (sliced.withColumn("_within", F.sum("_value").over(within)).join(opening, same)
            .select(*rows.columns, (F.col("_opening") + F.col("_within")).alias(name)))
