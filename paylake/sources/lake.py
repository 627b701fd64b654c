"""Raw-zone snapshots, conformed loads, appends and lookup seeding over Parquet folders.

Each job reads the ledger tables with their declared schemas and writes one
folder per table. Row counts are taken with ``DataFrame.observe`` during the
write itself, so no table is scanned twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from paylake.sources.ledger import Ledger
from paylake.sources.schemas import LEDGER_SCHEMAS, LOAD_ORDER, NULLABLE_COLUMNS, PRIMARY_KEYS

LEDGER_TABLES = LOAD_ORDER
LOOKUP_TABLES = ["payment_methods", "banks", "failure_codes"]


def write_counted(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None):
    """The Parquet dataset at ``path``, or None when nothing is there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


def raw_zone_snapshot(spark: SparkSession, root: str, raw_root: str) -> DataFrame:
    """Land every ledger table unchanged in ``raw_root/<table>``, replacing the last snapshot.

    Nothing is filtered or repaired; repeats land as read. Returns
    ``table_name, row_count`` with the rows written.
    """
    lg = Ledger(spark, root)
    counts = [(t, write_counted(lg.table(t), f"{raw_root}/{t}")) for t in LEDGER_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def jdbc_snapshot(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                  partition_column: str | None = None, lower_bound=None, upper_bound=None,
                  num_partitions: int | None = None,
                  predicates: list[str] | None = None) -> DataFrame:
    """All rows and columns of one operational table read over JDBC.

    A numeric ``partition_column`` with bounds splits the read into
    ``num_partitions`` range queries; for string keys pass ``predicates``,
    one WHERE clause per partition.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def raw_zone_snapshot_from_jdbc(spark: SparkSession, url: str, raw_root: str,
                                properties: dict | None = None,
                                predicates: dict[str, list[str]] | None = None) -> DataFrame:
    """Land every operational table read over JDBC in the raw zone, with row counts."""
    counts = []
    for t in LEDGER_TABLES:
        df = jdbc_snapshot(spark, url, t, properties, predicates=(predicates or {}).get(t))
        df = conform_table(df, t).drop("_cast_failures")
        counts.append((t, write_counted(df, f"{raw_root}/{t}")))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def raw_zone_scan(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """A landed raw-zone table, read with its declared schema."""
    return spark.read.schema(LEDGER_SCHEMAS[table]).parquet(f"{raw_root}/{table}")


_PROFILE_SCHEMA = ("table_name string, row_count bigint, column_count int, "
                   "column_names array<string>, sample_rows array<string>, error string")


def raw_zone_profile(spark: SparkSession, raw_root: str,
                     tables: list[str] | None = None) -> DataFrame:
    """Row count, column count, column names and two sample rows of each raw-zone table.

    A table that cannot be read gets a row with its error; the others are
    still profiled.
    """
    rows = []
    for t in tables or LEDGER_TABLES:
        try:
            df = spark.read.parquet(f"{raw_root}/{t}")
            n = df.count()
            sample = [r[0] for r in df.select(F.to_json(F.struct(*df.columns))).limit(2).collect()]
            rows.append((t, n, len(df.columns), list(df.columns), sample, None))
        except Exception as e:  # one unreadable table must not stop the rest
            rows.append((t, None, None, None, None, f"{type(e).__name__}: {e}"))
    return spark.createDataFrame(rows, _PROFILE_SCHEMA)


#: Maximum string length of ledger columns (characters).
LENGTH_LIMITS = {
    20: ["merchant_id", "customer_id", "payment_method_id", "bank_id", "intent_status",
         "transaction_status", "attempt_status", "refund_status", "settlement_status",
         "customer_segment", "bank_type", "method_group", "failure_category"],
    30: ["payment_intent_id", "transaction_id", "attempt_id", "refund_id", "settlement_id",
         "method_name"],
    50: ["merchant_city", "merchant_state", "customer_city", "customer_state", "merchant_country",
         "customer_country", "country", "merchant_category", "failure_code", "refund_reason",
         "gateway_provider"],
    100: ["merchant_name", "bank_name"],
    10: ["risk_tier"],
    5: ["currency"],
}
_LIMIT_OF = {c: n for n, cols in LENGTH_LIMITS.items() for c in cols}


#: Values the operational schema fills in when a column is omitted from a load.
COLUMN_DEFAULTS = {
    "merchants": {"merchant_country": "India", "is_active": True},
    "customers": {"customer_country": "India"},
    "payment_methods": {"is_active": True},
    "banks": {"country": "India", "is_active": True},
    "failure_codes": {"is_retryable": False},
    "payment_intents": {"currency": "INR"},
    "payment_transactions": {"currency": "INR"},
    "refunds": {"currency": "INR"},
    "settlements": {c: Decimal("0.00") for c in ["gross_payment_amount", "refund_deductions",
                                   "chargeback_deductions", "platform_fee", "tax_amount",
                                   "net_settlement_amount"]},
}
#: Timestamp columns that default to the load time when omitted.
LOAD_TIME_COLUMNS = {"created_at", "updated_at", "transaction_timestamp", "attempted_at",
                     "refund_timestamp"}


def conform_table(df: DataFrame, table: str, load_time: str | None = None) -> DataFrame:
    """Rows of ``df`` in the table's declared column order and types.

    Present columns are converted with ``try_cast``; a value that cannot be
    converted becomes NULL and is reported in ``_cast_failures``. Omitted
    columns take the schema default (a fixed value, or the load time for
    audit and event timestamps), else NULL. Pass ``load_time`` to give several
    tables the same moment.
    """
    moment = F.lit(load_time) if load_time else F.localtimestamp()
    cols, failures = [], []
    for f in LEDGER_SCHEMAS[table].fields:
        if f.name in df.columns:
            typed = F.col(f.name).try_cast(f.dataType)
            failures.append(F.when(F.col(f.name).isNotNull() & typed.isNull(),
                                   F.lit(f"bad_type:{f.name}")))
            cols.append(typed.alias(f.name))
        elif f.name in COLUMN_DEFAULTS.get(table, {}):
            cols.append(F.lit(COLUMN_DEFAULTS[table][f.name]).cast(f.dataType).alias(f.name))
        elif f.name in LOAD_TIME_COLUMNS:
            cols.append(moment.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    bad = F.filter(F.array(*failures), lambda x: x.isNotNull()) if failures else \
        F.array().cast("array<string>")
    return df.select(*cols, bad.alias("_cast_failures"))


def conform_reasons(df: DataFrame, table: str):
    """Array of every reason a raw row fails the operational schema (empty when it passes)."""
    from paylake.plans.checks import DOMAINS, NON_NEGATIVE, POSITIVE

    checks = []
    for f in LEDGER_SCHEMAS[table].fields:
        c = F.col(f.name)
        if f.name not in NULLABLE_COLUMNS:
            checks.append(F.when(c.isNull(), F.lit(f"not_null:{f.name}")))
        if f.name in _LIMIT_OF:
            checks.append(F.when(F.length(c) > _LIMIT_OF[f.name], F.lit(f"too_long:{f.name}")))
    for col, allowed in DOMAINS.get(table, {}).items():
        checks.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(*allowed),
                             F.lit(f"domain:{col}")))
    for col in POSITIVE.get(table, []):
        checks.append(F.when(F.col(col) <= 0, F.lit(f"range:{col}")))
    for col in NON_NEGATIVE.get(table, []):
        checks.append(F.when(F.col(col) < 0, F.lit(f"range:{col}")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def _load_conformed(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> list[tuple[str, int, int]]:
    """Write accepted and rejected rows of each table; (table, accepted, rejected) counts."""
    load_time = str(spark.range(1).select(F.localtimestamp().cast("string")).first()[0])
    out = []
    for t, incoming in tables.items():
        df = conform_table(incoming, t, load_time)
        tagged = df.withColumn("_reasons", F.concat("_cast_failures", conform_reasons(df, t))) \
            .drop("_cast_failures")
        df = df.drop("_cast_failures")
        accepted = tagged.filter(F.size("_reasons") == 0).drop("_reasons")
        rejected = tagged.filter(F.size("_reasons") > 0).select(
            F.lit(t).alias("table_name"), F.col(PRIMARY_KEYS[t]).cast("string").alias("key_value"),
            F.col("_reasons").alias("reasons"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        n_ok = write_counted(accepted, f"{out_root}/accepted/{t}")
        n_bad = write_counted(rejected, f"{out_root}/rejected/table_name={t}")
        out.append((t, n_ok, n_bad))
    return out


def ledger_conform_load(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Accept or reject every raw ledger row by the operational schema's rules.

    Files are read with their own columns and types: an omitted column takes its
    default, and a value that does not fit the declared type rejects its row.
    Accepted rows go to ``out_root/accepted/<table>`` with declared types;
    rejected rows go to ``out_root/rejected`` as table name, key, every
    failed reason and the row as JSON. Returns accepted and rejected counts
    per table.
    """
    lg = Ledger(spark, root)
    counts = _load_conformed(spark, {t: lg.as_stored(t) for t in LEDGER_TABLES}, out_root)
    return spark.createDataFrame(counts, "table_name string, accepted_rows bigint, rejected_rows bigint")


def ledger_sparse_load(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Load extracts that leave out columns, as :func:`ledger_conform_load` does, and report what was filled.

    Returns one row per table and omitted column: its default as text (NULL for
    the load time, and where the schema has none), the rows loaded with it and the
    rows rejected.
    """
    out = []
    for t, filled, rejected in _load_conformed(spark, tables, out_root):
        for c in LEDGER_SCHEMAS[t].fieldNames():
            if c not in tables[t].columns:
                default = COLUMN_DEFAULTS.get(t, {}).get(c)
                text = None if default is None else str(default)
                out.append((t, c, text.lower() if isinstance(default, bool) else text, filled, rejected))
    return spark.createDataFrame(
        out, "table_name string, column_name string, default_value string, rows_filled bigint, rows_rejected bigint")


def ledger_append_load(spark: SparkSession, root: str, target_root: str,
                       jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Append the incoming ledger tables to the operational targets, parents first.

    Targets are Parquet folders under ``target_root``, or tables of a JDBC
    database when ``jdbc_url`` is given (inserted in pages of 1,000 rows).
    Existing target rows are never changed. Returns the load order, rows
    appended and rows in the target afterwards.
    """
    lg = Ledger(spark, root)
    out = []
    for i, t in enumerate(LOAD_ORDER, start=1):
        incoming = lg.table(t)
        if jdbc_url:
            props = {"batchsize": "1000", **(jdbc_properties or {})}
            obs = Observation()
            incoming.observe(obs, F.count(F.lit(1)).alias("rows")).write.jdbc(
                jdbc_url, t, mode="append", properties=props)
            n_in = int(obs.get["rows"])
            n_after = spark.read.jdbc(jdbc_url, t, properties=props).count()
        else:
            n_in = write_counted(incoming, f"{target_root}/{t}", mode="append")
            n_after = spark.read.schema(LEDGER_SCHEMAS[t]).parquet(f"{target_root}/{t}").count()
        out.append((i, t, n_in, n_after))
    return spark.createDataFrame(
        out, "load_order int, table_name string, rows_appended bigint, rows_after bigint")


def insert_if_absent(target: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose key the target does not hold yet, one row per new key.

    Of several incoming rows sharing a new key the greatest (by all columns)
    is kept, so reruns choose the same row.
    """
    cols = [c for c in incoming.columns if c != key]
    one = incoming.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(*cols)).alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])
    if target is None:
        return one
    return one.join(target.select(key), key, "left_anti")


def lookup_seed_load(spark: SparkSession, root: str, target_root: str, work_root: str) -> DataFrame:
    """Seed the method, bank and failure-code lookups without overwriting any existing key.

    New rows are staged under ``work_root`` first, the key report is written
    from the pre-load state, and only then are the staged rows appended, so
    the report never depends on when the target is listed. Returns one row
    per key in each target after loading, with ``inserted`` true for keys
    this run added.
    """
    lg = Ledger(spark, root)
    reports = []
    for t in LOOKUP_TABLES:
        key = PRIMARY_KEYS[t]
        path = f"{target_root}/{t}"
        stage, report = f"{work_root}/{t}/new_rows", f"{work_root}/{t}/report"
        before = read_or_none(spark, path, LEDGER_SCHEMAS[t])
        insert_if_absent(before, lg.table(t), key).write.mode("overwrite").parquet(stage)
        staged = spark.read.schema(LEDGER_SCHEMAS[t]).parquet(stage)
        keys = staged.select(F.col(key).alias("key_value"), F.lit(True).alias("inserted"))
        if before is not None:
            keys = before.select(F.col(key).alias("key_value"), F.lit(False).alias("inserted")) \
                .distinct().unionByName(keys)
        keys.select(F.lit(t).alias("table_name"), "key_value", "inserted") \
            .write.mode("overwrite").parquet(report)
        staged.write.mode("append").parquet(path)
        reports.append(spark.read.parquet(report))
    out = reports[0]
    for f in reports[1:]:
        out = out.unionByName(f)
    return out
