"""Keep the curated facts up to date by rewriting only the slices whose rows changed.

Each fact is stored in slices by currency and calendar month. A list of all slices names
the version that holds each, with its number of rows and a digest of them. An update
rebuilds the slices that changed rows were in or are in now, compares digests, writes
those that differ beside the old ones, and releases a new list last. Readers follow one
list, so they see every slice as it was before the update or after it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators import star
from paylake.session import new_run_folder
from paylake.sources.ledger import Ledger
from paylake.sources.versions import current_version, new_version, release

#: For every fact: how it is built, its key and its date.
FACTS: dict[str, tuple[Callable[[Ledger], DataFrame], str, str]] = {
    "fact_transactions": (star.fact_transactions, "transaction_id", "transaction_date"),
    "fact_attempts": (star.fact_attempts, "attempt_id", "attempt_date"),
    "fact_refunds": (star.fact_refunds, "refund_id", "refund_date"),
}
#: When a row of each changing table was last written.
WRITTEN = {"payment_transactions": "updated_at", "payment_attempts": "created_at", "refunds": "updated_at"}

SLICES = ("table_name string, slice string, currency string, month date, row_count long, digest string, "
          "version string")


def _with_slice(fact: DataFrame, name: str) -> DataFrame:
    """Add ``slice``, a folder name for any currency and month, NULL included."""
    month = F.trunc(FACTS[name][2], "month")
    return fact.withColumn("slice", F.md5(F.to_json(F.struct("currency", month.alias("month")))))


def _states(sliced: DataFrame, name: str) -> list[dict]:
    """Currency, month, number of rows and digest of every slice; there are as many as currencies times months."""
    columns = [c for c in sliced.columns if c != "slice"]
    found = sliced.groupBy("slice", "currency", F.trunc(FACTS[name][2], "month").alias("month")).agg(
        F.count("*").alias("row_count"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string").alias("digest"))
    return [{"table_name": name, **r.asDict()} for r in found.collect()]


def _write(sliced: DataFrame, name: str, version: str) -> None:
    (sliced.repartitionByRange("slice", FACTS[name][1]).sortWithinPartitions("slice", "date_key")
     .write.partitionBy("slice").parquet(f"{version}/{name}"))


def _release(spark: SparkSession, store: str, version: str, slices: list[dict]) -> None:
    spark.createDataFrame(slices, SLICES).coalesce(1).write.parquet(f"{version}/slices")
    release(spark, store, version)


def stored_slices(spark: SparkSession, store: str) -> list[dict]:
    """All slices of the current version of the store."""
    return [r.asDict() for r in spark.read.schema(SLICES).parquet(f"{current_version(spark, store)}/slices").collect()]


def read_fact(lg: Ledger, store: str, name: str, slices: list[dict] | None = None) -> DataFrame:
    """A stored fact, or only some of its ``slices``."""
    chosen = [s for s in (stored_slices(lg.spark, store) if slices is None else slices) if s["table_name"] == name]
    schema = FACTS[name][0](lg).schema
    if not chosen:
        return lg.spark.createDataFrame([], schema)
    return lg.spark.read.schema(schema).parquet(*(f"{store}/versions/{s['version']}/{name}/slice={s['slice']}" for s in chosen))


def build_facts(spark: SparkSession, root: str, store: str) -> None:
    """Store all three facts anew, as the first version or in place of the current one."""
    lg, version, slices = Ledger.of(spark, root), new_version(store), []
    for name, (build, _, _) in FACTS.items():
        _write(_with_slice(build(lg), name), name, version)
        written = spark.read.schema(_with_slice(build(lg), name).schema).parquet(f"{version}/{name}")
        slices += [{**s, "version": version.rsplit("/", 1)[1]} for s in _states(written, name)]
    _release(spark, store, version, slices)


def _among(rows: DataFrame, column: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``column`` is one of the keys (NULL equals NULL), or with ``left_anti`` those whose is not."""
    named = keys.select(F.col(keys.columns[0]).alias("_key"))
    return rows.join(named, F.col(column).eqNullSafe(F.col("_key")), how)


def _changes(lg: Ledger, since: datetime) -> dict[str, tuple[DataFrame, Ledger]]:
    """For every fact: the keys whose rows may have changed, and a ledger with all that their rows are built from."""
    transactions, attempts, refunds = (lg.table(t) for t in WRITTEN)
    late = lambda rows, table: rows.where(F.col(WRITTEN[table]) >= F.lit(since))
    new_transactions = late(transactions, "payment_transactions").select("transaction_id").distinct()
    # An attempt carries columns of its transaction, so it changes with it.
    new_attempts = (late(attempts, "payment_attempts").select("attempt_id")
                    .union(_among(attempts, "transaction_id", new_transactions).select("attempt_id")).distinct())
    new_refunds = late(refunds, "refunds").select("refund_id").distinct()
    tried = _among(attempts, "attempt_id", new_attempts)
    return {
        "fact_transactions": (new_transactions, lg.with_tables(
            {"payment_transactions": _among(transactions, "transaction_id", new_transactions)})),
        "fact_attempts": (new_attempts, lg.with_tables(
            {"payment_attempts": tried, "payment_transactions": _among(transactions, "transaction_id", tried.select("transaction_id"))})),
        "fact_refunds": (new_refunds, lg.with_tables({"refunds": _among(refunds, "refund_id", new_refunds)})),
    }


def update_facts(spark: SparkSession, root: str, store: str, since: datetime) -> DataFrame:
    """Bring the stored facts up to date with all rows written at or after ``since``.

    Returns one row per fact and slice, before or after: ``table_name``, ``currency``,
    ``month``, ``row_count`` after the update and ``rewritten``. A slice is rewritten
    only if its rows differ, so applying the same changes again writes nothing.
    """
    lg, version = Ledger.of(spark, root), new_version(store)
    before = {(s["table_name"], s["slice"]): s for s in stored_slices(spark, store)}
    after, rewritten = dict(before), set()
    for name, (keys, part) in _changes(lg, since).items():
        build, key, _ = FACTS[name]
        path = new_run_folder(spark, f"changed_{name}")
        keys.write.parquet(f"{path}/keys")
        keys = spark.read.schema(keys.schema).parquet(f"{path}/keys")
        changed = _with_slice(build(part), name)
        changed.write.parquet(f"{path}/rows")
        changed = spark.read.schema(changed.schema).parquet(f"{path}/rows")
        replaced = _among(_with_slice(read_fact(lg, store, name, list(before.values())), name), key, keys)
        touched = {r.slice for r in changed.select("slice").union(replaced.select("slice")).distinct().collect()}

        old = {s: before[name, s] for s in touched if (name, s) in before}
        kept = _among(_with_slice(read_fact(lg, store, name, list(old.values())), name), key, keys, "left_anti")
        rebuilt = kept.unionByName(changed)
        states = {s["slice"]: s for s in _states(rebuilt, name)}
        same = lambda s: s in old and s in states and all(old[s][c] == states[s][c] for c in ("row_count", "digest"))
        differing = {s for s in touched if not same(s)}
        rewritten |= {(name, s) for s in differing}
        for s in differing:
            after.pop((name, s), None)
            if s in states:
                after[name, s] = {**states[s], "version": version.rsplit("/", 1)[1]}
        if full := [s for s in differing if s in states]:
            _write(rebuilt.where(F.col("slice").isin(full)), name, version)
    if rewritten:
        _release(spark, store, version, list(after.values()))
    report = [(name, s["currency"], s["month"], after[name, i]["row_count"] if (name, i) in after else 0, (name, i) in rewritten)
              for (name, i), s in {**before, **after}.items()]
    return spark.createDataFrame(report, "table_name string, currency string, month date, row_count long, rewritten boolean")


def written_before(lg: Ledger, since: datetime) -> Ledger:
    """The ledger without the rows that were written at or after ``since``."""
    return lg.with_tables({t: lg.table(t).where(F.col(c).isNull() | (F.col(c) < F.lit(since))) for t, c in WRITTEN.items()})


def curated_star_increment(spark: SparkSession, root: str, store: str | None = None,
                           since: datetime | None = None) -> DataFrame:
    """Update the stored facts with the changes since a moment, by default the day before the latest change's day.

    Without a ``store``, the facts are first built from all that was written before.
    """
    lg = Ledger.of(spark, root)
    if since is None:
        latest = F.date_trunc("day", F.max("updated_at")) - F.expr("INTERVAL 1 DAY")
        since = lg.table("payment_transactions").agg(latest.cast("timestamp_ntz")).first()[0] or datetime(1970, 1, 1)
    if store is None:
        store = new_run_folder(spark, "curated_slices")
        build_facts(spark, written_before(lg, since), store)
    return update_facts(spark, lg, store, since)
