"""Join helpers.

Broadcast decisions are left to the planner: a side whose estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, anything larger
is shuffled and sort-merged, and adaptive execution re-checks the real size
of every shuffle stage before choosing. Facts are aggregated to dimension
grain before such joins, so the large side rarely reaches them at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def union_counts(**sides: DataFrame) -> DataFrame:
    """Count several independent inputs in one aggregate, without a cross join.

    Each keyword names an output column and gives a one-column frame of 0/1
    flags; the frames are stacked and summed once.
    """
    names = list(sides)
    stacked = None
    for name, df in sides.items():
        flag = df.columns[0]
        part = df.select(*[(F.col(flag) if n == name else F.lit(0)).cast("long").alias(n)
                           for n in names])
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
