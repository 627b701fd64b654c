"""Exact copies of texts, within a new batch and among all that is stored already.

Every batch becomes a snapshot that never changes: its distinct texts, and small
filters of their digests. Copies within a new batch are grouped by digest. One row of
each group then asks the filters of all earlier snapshots. Most new texts are known to
be new by that alone; only those that pass a filter meet the stored texts, byte by byte.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.fuse_filter import FuseFilter, build_filter

#: Digests that one filter covers, and that ask it at once: some 10 MB in a task.
BUCKET_KEYS = 200_000


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _bucket(buckets: int | Column) -> Column:
    return F.pmod(F.col("key"), F.lit(buckets).cast("long"))


def write_filters(digests: DataFrame, path: str) -> None:
    """Store filters of a table of distinct ``digest``, split by hash into buckets of bounded size."""
    keys = digests.select(F.xxhash64("digest").alias("key"))
    buckets = max(1, -(-keys.count() // BUCKET_KEYS))

    def build(bucket: pd.DataFrame) -> pd.DataFrame:
        made = build_filter(bucket["key"].to_numpy())
        return pd.DataFrame({"bucket": bucket["bucket"].iloc[:1], "buckets": buckets, "seed": made.seed,
                             "segment": made.segment, "slots": [made.slots.tobytes()]})

    (keys.withColumn("bucket", _bucket(buckets)).groupBy("bucket")
     .applyInPandas(build, "bucket long, buckets long, seed int, segment int, slots binary").write.parquet(path))


def screen(digests: DataFrame, filters: DataFrame) -> DataFrame:
    """The rows of a table of distinct ``digest`` that the filters let pass: every stored one and 1 in 256 others."""
    buckets = filters.agg(F.max("buckets")).first()[0]
    if buckets is None:
        return digests.select("digest").limit(0)
    # A batch larger than the snapshot asks each filter in several parts.
    parts = max(1, -(-digests.count() // (buckets * BUCKET_KEYS)))
    asked = (digests.select("digest", F.xxhash64("digest").alias("key")).withColumn("bucket", _bucket(buckets))
             .withColumn("part", F.pmod(F.hash("digest"), F.lit(parts))))
    dealt = filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def ask(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if found.empty or rows.empty:
            return rows[["digest"]].iloc[:0]
        one = found.iloc[0]
        members = FuseFilter(int(one["seed"]), int(one["segment"]), np.frombuffer(one["slots"], np.uint8))
        return rows.loc[members.may_contain(rows["key"].to_numpy()), ["digest"]]

    return (asked.groupBy("bucket", "part").cogroup(dealt.groupBy("bucket", "part"))
            .applyInPandas(ask, digests.select("digest").schema))


def add_snapshot(docs: DataFrame, earlier: Sequence[str], path: str) -> DataFrame:
    """Store a batch of (id, text) in the new folder ``path``, and find which of its texts were stored before.

    ``earlier`` lists the folders of all earlier snapshots, oldest first. Returns one
    row per distinct text of the batch: ``digest``, ``first_id`` (smallest id),
    ``copies`` (rows) and ``home``, the number of the snapshot that stored the text
    first; a new text has the number of its own. Texts count as equal if they differ
    in white space only. Other columns are ignored.
    """
    spark, own = docs.sparkSession, len(earlier)
    texts = docs.select("id", normalised(F.col("text")).alias("text")).withColumn("digest", _digest(F.col("text")))
    groups = texts.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    passed = groups.select("digest", F.lit(own).alias("asks")).limit(0)
    for number, folder in enumerate(earlier):
        filters = spark.read.parquet(f"{folder}/filters")
        passed = passed.union(screen(groups, filters).withColumn("asks", F.lit(number)))
    passed = passed.checkpoint()

    # Texts are shuffled once, one for each digest and task. Those to be checked have a folder of their own.
    doubtful = passed.select("digest", F.lit(True).alias("doubtful")).distinct()
    whole = texts.groupBy("digest").agg(F.first("text").alias("text")).join(doubtful, "digest", "left")
    whole = whole.select("digest", "text", F.coalesce("doubtful", F.lit(False)).alias("doubtful"))
    whole.write.partitionBy("doubtful").parquet(f"{path}/texts")
    asked = spark.read.schema(whole.schema).parquet(f"{path}/texts").where("doubtful").select("digest", "text")
    known = passed.limit(0).select("digest", F.col("asks").alias("home"))
    for number, folder in enumerate(earlier):
        stored = spark.read.schema(whole.schema).parquet(f"{folder}/texts").select("digest", F.col("text").alias("stored"))
        same = (asked.join(passed.where(F.col("asks") == number), "digest").join(stored, "digest").where("text = stored"))
        known = known.union(same.select("digest", F.lit(number)))
    known = known.groupBy("digest").agg(F.min("home").alias("home")).checkpoint()
    found = groups.join(known, "digest", "left").withColumn("home", F.coalesce("home", F.lit(own))).checkpoint()
    write_filters(found.where(F.col("home") == own).select("digest"), f"{path}/filters")
    return found


def copy_groups(docs: DataFrame, folder: str, batches: int = 2, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The group of exact copies of every row of ``docs``, loaded in batches into new snapshots below ``folder``.

    Returns the id, ``keep_id`` (smallest id of the group), ``group_size`` (rows),
    ``kept`` and ``text_sha256``, the digest of the text with single spaces. Exactly one
    row of a group is kept, also where rows repeat an id. Null ids come last: they are
    kept only where no copy has an id. Null and empty texts are copies of each other.
    Rows go to batches by a hash of their id; other columns are ignored. An empty table
    gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    batch = F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")
    snapshots, groups = [], None
    for number in range(batches):
        path = f"{folder}/{number}"
        found = add_snapshot(rows.where(batch == number), snapshots, path).withColumn("batch", F.lit(number))
        groups = found if groups is None else groups.union(found)
        snapshots.append(path)
    sizes = groups.groupBy("digest", "home").agg(F.min("first_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    verdicts = groups.select("digest", "batch", "home").join(sizes, ["digest", "home"]).drop("home").checkpoint()
    counted = (rows.select("id", batch.alias("batch"), _digest(normalised(F.col("text"))).alias("digest"))
               .groupBy("id", "batch", "digest").agg(F.count("*").cast("int").alias("times")))
    # One row again for each that shares id and text; only the first of them can stay.
    each = counted.join(verdicts, ["digest", "batch"]).withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return each.select(F.col("id").alias(id_column), "keep_id", "group_size",
                       (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("time") == 1)).alias("kept"),
                       F.lower(F.hex("digest")).alias("text_sha256"))
