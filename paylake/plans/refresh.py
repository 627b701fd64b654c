"""End-to-end lake jobs: snapshot, conform, load, profile, curated refresh and catalog checks.

Functions take the session and the ledger folder; where a job writes, the
location is an argument and defaults to a fresh folder under the cluster's
checkpoint root (``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylake.operators import star
from paylake.plans.checks import RULES
from paylake.session import new_run_folder
from paylake.sources import lake
from paylake.sources.ledger import CURRENCY_FOLDER, Ledger

#: Facts stored split by currency; the other curated tables are unsplit.
PARTITIONED_FACTS = {"fact_transactions", "fact_attempts", "fact_refunds"}


def raw_zone_snapshot(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Land a full snapshot of every ledger table and report the rows landed per table."""
    return lake.raw_zone_snapshot(spark, root, raw_root or new_run_folder(spark, "raw"))


def raw_zone_profile(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Profile every raw-zone table; lands a fresh snapshot first when no raw zone is given."""
    if raw_root is None:
        raw_root = new_run_folder(spark, "raw")
        lake.raw_zone_snapshot(spark, root, raw_root)
    return lake.raw_zone_profile(spark, raw_root)


def ledger_conform_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load rows that pass the operational schema and quarantine the rest, with counts."""
    return lake.ledger_conform_load(spark, root, out_root or new_run_folder(spark, "conformed"))


def ledger_append_load(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Append the ledger tables to the operational targets, parents before children."""
    return lake.ledger_append_load(spark, root, target_root or new_run_folder(spark, "operational"))


def lookup_seed_load(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Seed the three lookups, adding only keys the targets do not hold yet."""
    target_root = target_root or new_run_folder(spark, "lookups")
    return lake.lookup_seed_load(spark, root, target_root, new_run_folder(spark, "lookup_seed"))


def curated_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The ten curated tables as lazy DataFrames."""
    lg = Ledger.of(spark, root)
    facts = {
        "fact_transactions": star.fact_transactions(lg),
        "fact_attempts": star.fact_attempts(lg),
        "fact_refunds": star.fact_refunds(lg),
        "fact_settlements": star.fact_settlements(lg),
    }
    tx_dates = lg.transactions(["transaction_timestamp", "completed_at"])
    dated = [
        (tx_dates.select(F.to_date("transaction_timestamp").alias("d")), "d"),
        (tx_dates.select(F.to_date("completed_at").alias("d")), "d"),
        (lg.table("payment_attempts").select(F.to_date("attempted_at").alias("d")), "d"),
        (lg.refunds().select(F.to_date("refund_timestamp").alias("d")), "d"),
        (lg.settlements().select(F.col("settlement_date").alias("d")), "d"),
        (lg.settlements().select(F.col("settlement_period_start").alias("d")), "d"),
    ]
    return {
        "dim_merchant": star.dim_merchant(lg.merchants()),
        "dim_customer": star.dim_customer(lg.customers()),
        "dim_payment_method": star.dim_payment_method(lg.methods()),
        "dim_bank": star.dim_bank(lg.banks()),
        "dim_failure_code": star.dim_failure_code(lg.failure_codes()),
        "dim_date": star.dim_date_spanning(spark, dated),
        **facts,
    }


def _by_currency(fact: DataFrame) -> DataFrame:
    """Add the folder column and sort by it and the date; ``currency`` itself is stored as it is."""
    return fact.withColumn(CURRENCY_FOLDER, F.col("currency")).sortWithinPartitions(CURRENCY_FOLDER, "date_key")


def _stored_fact(spark: SparkSession, name: str, df: DataFrame, path: str | None) -> DataFrame:
    path = path or new_run_folder(spark, name)
    _by_currency(df).write.mode("overwrite").partitionBy(CURRENCY_FOLDER).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def fact_transactions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build the transaction fact, store it split by currency, and return the stored rows."""
    return _stored_fact(spark, "fact_transactions", star.fact_transactions(Ledger.of(spark, root)), path)


def fact_attempts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build the attempt fact, store it split by currency, and return the stored rows."""
    return _stored_fact(spark, "fact_attempts", star.fact_attempts(Ledger.of(spark, root)), path)


def fact_refunds(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build the refund fact, store it split by currency, and return the stored rows."""
    return _stored_fact(spark, "fact_refunds", star.fact_refunds(Ledger.of(spark, root)), path)


def fact_settlements(spark: SparkSession, root: str) -> DataFrame:
    """The settlement fact: payout delay, payout date key and the merchant's currency."""
    return star.fact_settlements(Ledger.of(spark, root))


def dim_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Merchant dimension: descriptive columns of every merchant, inactive ones included."""
    return star.dim_merchant(Ledger.of(spark, root).merchants())


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: location and segment of every customer."""
    return star.dim_customer(Ledger.of(spark, root).customers())


def dim_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Payment-method dimension: name and group of every method."""
    return star.dim_payment_method(Ledger.of(spark, root).methods())


def dim_bank(spark: SparkSession, root: str) -> DataFrame:
    """Bank dimension, with the bank's country as ``bank_country``."""
    return star.dim_bank(Ledger.of(spark, root).banks())


def dim_failure_code(spark: SparkSession, root: str) -> DataFrame:
    """Failure-code dimension: category, description and whether a retry may help."""
    return star.dim_failure_code(Ledger.of(spark, root).failure_codes())


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar covering every date the facts touch, from first activity to last payout."""
    return curated_tables(spark, root)["dim_date"]


def register_table(spark: SparkSession, database: str, name: str, path: str, schema,
                   partition_cols: list[str] | None = None) -> None:
    """(Re)create an external Parquet table over ``path`` and make its partitions visible.

    Columns keep their real Spark types (decimals stay decimals).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE `{database}`.`{name}` ({cols}) USING parquet{parts} LOCATION '{path}'")
    if partition_cols:
        spark.catalog.recoverPartitions(f"`{database}`.`{name}`")


#: Facts that can be bucketed on ``transaction_id`` to co-locate their joins.
BUCKETABLE_FACTS = {"fact_transactions", "fact_attempts"}


def _save_bucketed(spark: SparkSession, df: DataFrame, database: str, name: str, path: str,
                   buckets: int) -> int:
    """Store ``df`` split by currency and bucketed by transaction id, registered in the catalog."""
    obs = Observation()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    (df.withColumn(CURRENCY_FOLDER, F.col("currency")).observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").partitionBy(CURRENCY_FOLDER).bucketBy(buckets, "transaction_id").sortBy("transaction_id")
     .option("path", path).format("parquet").saveAsTable(f"`{database}`.`{name}`"))
    return int(obs.get["rows"])


def _store(spark: SparkSession, name: str, df: DataFrame, curated_root: str, database: str,
           buckets: int | None) -> tuple[str, int]:
    """Store and register one curated table; its name and number of rows."""
    path = f"{curated_root}/{name}"
    if buckets and name in BUCKETABLE_FACTS:
        return name, _save_bucketed(spark, df, database, name, path, buckets)
    split = [CURRENCY_FOLDER] if name in PARTITIONED_FACTS else None
    stored = _by_currency(df) if split else df
    rows = lake.write_counted(stored, path, partition_by=split)
    register_table(spark, database, name, path, stored.schema, split)
    return name, rows


def curated_star_refresh(spark: SparkSession, root: str, curated_root: str | None = None,
                         database: str = "curated", buckets: int | None = None) -> DataFrame:
    """Rebuild, store, partition and register the ten curated tables; report row counts.

    Transaction, attempt and refund facts are split by currency and sorted by
    date key within each file, so a filter on ``currency_folder``, a copy of the
    currency, reads only its folder, and a date-range filter skips data. The
    transaction fact is stored first; the attempt fact and the calendar read it
    back instead of reducing transactions to their latest versions again.

    With ``buckets``, the transaction and attempt facts are also bucketed by
    ``transaction_id`` into that many buckets; read through the catalog
    (``Ledger(..., curated_database=...)``), their joins and per-transaction
    aggregates then need no shuffle.
    """
    curated_root = curated_root or new_run_folder(spark, "curated")
    ledger = Ledger.of(spark, root)
    first = "fact_transactions"
    counts = [_store(spark, first, curated_tables(spark, ledger)[first], curated_root, database, buckets)]
    rest = curated_tables(spark, ledger.with_stored(database, [first]))
    counts += [_store(spark, name, df, curated_root, database, buckets) for name, df in rest.items() if name != first]
    spark.sql(f"ALTER DATABASE `{database}` SET DBPROPERTIES ('ledger' = '{ledger.root}')")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _refresh_if_absent(spark: SparkSession, root: str, database: str) -> None:
    """Build the curated tables in ``database`` unless a refresh of the same ledger did."""
    if spark.catalog.databaseExists(database):
        described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED `{database}`").collect()}
        if f"(ledger,{Ledger.of(spark, root).root})" in (described.get("Properties") or ""):
            return
    curated_star_refresh(spark, root, database=database)


def catalog_smoke_check(spark: SparkSession, root: str, database: str | None = None,
                        show_sample: bool = True) -> DataFrame:
    """List and count every table of the curated catalog, and show five sample transactions.

    Without ``database`` this is the ``curated`` one, which is built first if no
    refresh of this ledger has registered it. A table that cannot be read gets a
    NULL count and does not stop the others.
    """
    if database is None:
        database = "curated"
        _refresh_if_absent(spark, root, database)
    rows = []
    for t in sorted(x.name for x in spark.catalog.listTables(database) if not x.isTemporary):
        try:
            rows.append((t, spark.table(f"`{database}`.`{t}`").count()))
        except Exception:  # an unreadable table is reported, not fatal
            rows.append((t, None))
    if show_sample and any(r[0] == "fact_transactions" for r in rows):
        spark.table(f"`{database}`.`fact_transactions`").limit(5).show(truncate=False)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


#: Default question for the SQL runner: success rate by payment method over the star.
SUCCESS_BY_METHOD_OVER_STAR_SQL = """
SELECT pm.method_name,
       COUNT(*) AS total_transactions,
       COUNT_IF(t.transaction_status = 'SUCCESS') AS successful
FROM {db}.fact_transactions t
JOIN {db}.dim_payment_method pm ON t.payment_method_id = pm.payment_method_id
GROUP BY pm.method_name
"""


def sql_over_star(spark: SparkSession, root: str, sql: str | None = None,
                  output_path: str | None = None, database: str | None = None,
                  args: dict | None = None) -> DataFrame:
    """Run SQL text over the registered curated tables and save its result.

    ``{db}`` in the text names the curated database; ``args`` are bound as
    named parameters. The result is written to ``output_path`` and returned
    as read back.
    """
    if database is None:
        database = "curated"
        _refresh_if_absent(spark, root, database)
    text = (sql or SUCCESS_BY_METHOD_OVER_STAR_SQL).format(db=f"`{database}`")
    result = spark.sql(text, args=args) if args else spark.sql(text)
    output_path = output_path or new_run_folder(spark, "sql_results")
    result.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def ledger_integrity_checks(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Run every integrity rule, write all violations as one table tagged by rule, report counts.

    Rules run independently; a rule that fails to run is reported with a
    NULL count and the others still run.
    """
    out_path = out_path or new_run_folder(spark, "violations")
    counts = []
    for name, rule in RULES.items():
        try:
            v = rule(spark, root)
            detail = [c for c in v.columns if c not in ("table_name", "key_value")]
            tagged = v.select(F.lit(name).alias("rule_query"), "table_name",
                              F.col("key_value").cast("string").alias("key_value"),
                              F.to_json(F.struct(*detail)).alias("detail"))
            counts.append((name, lake.write_counted(tagged, f"{out_path}/rule_query={name}")))
        except Exception:  # every rule runs even if another cannot
            logging.getLogger(__name__).exception("integrity rule %s could not run", name)
            counts.append((name, None))
    return spark.createDataFrame(counts, "rule string, violation_count bigint")


def refresh_lake(spark: SparkSession, source_root: str, lake_root: str,
                 database: str = "curated", buckets: int | None = None) -> DataFrame:
    """One refresh of the whole lake: snapshot, integrity rules, curated star.

    Lands the source tables in ``lake_root/raw``, runs every integrity rule
    over the landed raw zone (violations under ``lake_root/violations``), and
    rebuilds the curated star from the raw zone into ``lake_root/curated``,
    registered in ``database``. Returns one row per step and table or rule:
    ``step``, ``name``, ``row_count``.
    """
    raw_root = f"{lake_root}/raw"
    landed = lake.raw_zone_snapshot(spark, source_root, raw_root)
    raw = Ledger(spark, raw_root, path_format="{root}/{table}")
    checked = ledger_integrity_checks(spark, raw, f"{lake_root}/violations")
    curated = curated_star_refresh(spark, raw, f"{lake_root}/curated", database, buckets)
    return (landed.select(F.lit("raw_zone").alias("step"), F.col("table_name").alias("name"),
                          "row_count")
            .unionByName(checked.select(F.lit("integrity").alias("step"), F.col("rule").alias("name"),
                                        F.col("violation_count").alias("row_count")))
            .unionByName(curated.select(F.lit("curated").alias("step"),
                                        F.col("table_name").alias("name"), "row_count")))
