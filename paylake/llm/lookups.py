"""Ways to meet a table of any size without shuffling everything that it is asked for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that may go to every task: some 30 MB in memory.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``rows`` rows.

    The other side of the join is then not shuffled. Beyond the limit, Spark joins
    by sorting and splits skewed partitions.
    """
    return F.broadcast(table) if table.count() <= rows else table


def key_filter(keys: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of 2^``bits`` places that the hashed keys in ``column`` mark.

    Its size is fixed, so it can go to every task. It lets all keys of the table pass
    and few others; the fuller it is, the more of them a join has left to drop.
    """
    slot = F.shiftrightunsigned(column, 64 - bits)
    cells = (keys.select(F.shiftright(slot, 6).alias("cell"), (slot % 64).cast("int").alias("bit"))
             .groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks")).toArrow())
    out = np.zeros(1 << (bits - 6), np.int64)
    out[cells.column("cell").to_numpy()] = cells.column("marks").to_numpy()
    return out.view(np.uint64)


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the table behind the bitmap may have; all others it lacks."""
    slot = keys >> np.uint64(64 - 6 - int(len(bitmap)).bit_length() + 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def keep_likely(table: DataFrame, column: str, bitmap: np.ndarray) -> DataFrame:
    """The rows of ``table`` whose hashed key in ``column`` the table behind the bitmap may have."""
    shared = table.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(batch.schema.get_field_index(column)).to_numpy().view(np.uint64)
            yield batch.filter(pa.array(may_contain(shared.value, keys)))

    return table.mapInArrow(run, table.schema)
