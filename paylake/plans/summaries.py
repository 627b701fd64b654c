"""Daily summaries of latencies and active customers, which answer any range of days.

A percentile or a distinct count of a month is not the sum of its days, so a report over
a new range would read every row again. A sketch of each day is small, and sketches merge
into that of any range. They are stored once and then stand in for the rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.session import new_run_folder
from paylake.sources.ledger import Ledger, one_per_key
from paylake.sources.versions import new_version, read_current, release

#: Size of a latency sketch: positions are off by some 0.1% of the values; up to this many values are kept exactly.
LATENCY_VALUES = 4096
#: Binary logarithm of a customer sketch's cells: counts are off by some 0.8%.
CUSTOMER_CELLS = 14
#: Days before a day that its latencies are compared with.
BASELINE_DAYS = 28
#: Reported spans of activity, in days, by column.
ACTIVE_SPANS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}


def _store(spark: SparkSession, fresh: DataFrame, store_path: str, since: date | None) -> DataFrame:
    """Release ``fresh`` together with the stored days before ``since``."""
    if since is not None:
        fresh = fresh.unionByName(read_current(spark, store_path, "days").where(F.col("day") < since))
    version = new_version(store_path)
    fresh.repartitionByRange("day").write.parquet(f"{version}/days")
    release(spark, store_path, version)
    return read_current(spark, store_path, "days")


def store_latencies(spark: SparkSession, root: str, store_path: str, since: date | None = None) -> DataFrame:
    """Store one summary per gateway and day of attempt: ``gateway_provider``, ``day``, ``measured``, ``latencies``.

    With ``since``, only that day and later ones are read and summarised again, as after
    late arrivals; stored summaries of earlier days stay.
    """
    day = F.to_date("attempted_at")
    rows = Ledger.of(spark, root).table("payment_attempts")
    if since is not None:
        rows = rows.where(F.col("attempted_at") >= F.lit(since))
    rows = one_per_key(rows, "attempt_id", ["gateway_provider", "attempted_at", "latency_ms"]).where("latency_ms is not null")
    fresh = rows.groupBy("gateway_provider", day.alias("day")).agg(
        F.count("*").alias("measured"),
        F.kll_sketch_agg_bigint(F.col("latency_ms").cast("long"), LATENCY_VALUES).alias("latencies"))
    return _store(spark, fresh.where("day is not null"), store_path, since)


def store_active_customers(spark: SparkSession, root: str, store_path: str, since: date | None = None) -> DataFrame:
    """Store one summary per day of transactions: ``day`` and ``customers``; ``since`` as for latencies."""
    rows = Ledger.of(spark, root).table("payment_transactions").select("transaction_timestamp", "customer_id")
    if since is not None:
        rows = rows.where(F.col("transaction_timestamp") >= F.lit(since))
    fresh = (rows.where("customer_id is not null and transaction_timestamp is not null")
             .groupBy(F.to_date("transaction_timestamp").alias("day"))
             .agg(F.hll_sketch_agg("customer_id", CUSTOMER_CELLS).alias("customers")))
    return _store(spark, fresh, store_path, since)


def _percentile(sketch: str, share: float) -> Column:
    return F.kll_sketch_get_quantile_bigint(F.col(sketch), F.lit(share)).cast("double")


def latencies_between(days: DataFrame, first: date, last: date) -> DataFrame:
    """Latency percentiles per gateway over the days from ``first`` to ``last``, from stored summaries."""
    merged = days.where(F.col("day").between(first, last)).groupBy("gateway_provider").agg(
        F.sum("measured").alias("measured"), F.kll_merge_agg_bigint("latencies", LATENCY_VALUES).alias("latencies"))
    return merged.select("gateway_provider", "measured", *(
        _percentile("latencies", share).alias(f"p{round(100 * share)}_latency_ms") for share in (0.5, 0.95, 0.99)))


def customers_between(days: DataFrame, first: date, last: date) -> DataFrame:
    """Approximate number of customers active from ``first`` to ``last``, in one row, from stored summaries."""
    merged = days.where(F.col("day").between(first, last)).agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("double").alias("approx_customers"))


def gateway_latency_trend(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Median and p95 latency of every gateway and day, beside those of the 28 days before."""
    days = store_latencies(spark, root, store_path or new_run_folder(spark, "daily_latencies"))
    before = Window.partitionBy("gateway_provider").orderBy(F.unix_date("day")).rangeBetween(-BASELINE_DAYS, -1)
    joined = days.select("gateway_provider", "day", "measured", "latencies",
                         F.coalesce(F.sum("measured").over(before), F.lit(0)).alias("baseline_measured"),
                         F.kll_merge_agg_bigint("latencies", LATENCY_VALUES).over(before).alias("baseline"))
    earlier = F.col("baseline_measured") > 0
    return joined.select(
        "gateway_provider", "day", "measured", _percentile("latencies", 0.5).alias("p50_latency_ms"),
        _percentile("latencies", 0.95).alias("p95_latency_ms"), "baseline_measured",
        F.when(earlier, _percentile("baseline", 0.5)).alias("baseline_p50_latency_ms"),
        F.when(earlier, _percentile("baseline", 0.95)).alias("baseline_p95_latency_ms"))


def active_customers(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Approximate daily, weekly and monthly active customers for every day from the first transaction to the last."""
    days = store_active_customers(spark, root, store_path or new_run_folder(spark, "daily_customers"))
    # One small row per calendar day, so one task can go through them in order.
    calendar = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    order = Window.orderBy(F.unix_date("day"))
    return calendar.join(days, "day", "left").select("day", *(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers").over(order.rangeBetween(1 - span, 0))), F.lit(0))
        .cast("double").alias(name) for name, span in ACTIVE_SPANS.items()))
