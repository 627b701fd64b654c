"""Shuffle a table into shards in two passes, as one would with files larger than memory.

The first pass scatters rows evenly over buckets that fit in memory, by a seeded
hash. The second shuffles every bucket on its own (Fisher-Yates) and deals its
rows out to the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text and one for its end; null has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 29,
                        bucket_bytes: int = 8 << 20, row_bytes: Column | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; shard sizes differ by one row at most.

    Slots count from 0 without gaps within a shard, and rows stand in random
    order. ``row_bytes`` estimates a row's size (default: 64 bytes); the number of
    buckets follows from its sum. Equal rows, null keys and huge groups of copies
    scatter as evenly as any, since a row's position takes part in the hash.
    ``docs`` must list its rows in the same order when read again, as files do.
    Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    total = docs.agg(F.sum(F.lit(64) if row_bytes is None else row_bytes)).first()[0] or 0
    buckets = max(1, -(-int(total) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets))
    scattered = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), bucket.alias("bucket"))

    filled = scattered.groupBy("bucket").agg(F.collect_list("row").alias("rows"))

    # Number of rows in all buckets before each one, counted without reading the documents' columns.
    starts = (scattered.groupBy("bucket").agg(F.count("*").alias("count"))
              .select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("start")))
    dealt = (filled.join(starts, "bucket")
             .select("start", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("place", "row")))
    position = F.col("start") + F.col("place")
    return dealt.select("row.*", (position % shards).cast("int").alias("shard"),
                        F.floor(position / shards).cast("long").alias("slot"))
