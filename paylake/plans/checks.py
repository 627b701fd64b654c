"""Ledger integrity rules, re-expressed as set-based checks over raw tables.

Parquet enforces no constraint, so each rule is a query that returns its
violations: keys held twice, required columns left empty, values outside
their lists, references to missing parents, and the business rules on
refunds, currencies, failure codes, intent outcomes and settlements. A clean
ledger gives an empty result for every rule. NULL passes a value or
reference check, as it does in SQL.

Row-level rules (not-null, domain, range) run as a single pass per table
with no shuffle: the failing columns of a row are gathered into an array
and exploded. References are checked by one shuffle of all keys and references.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.currency import currency_of
from paylake.operators.ledger_math import intent_outcome
from paylake.session import new_run_folder
from paylake.sources.ledger import Ledger
from paylake.sources.schemas import LEDGER_SCHEMAS, NULLABLE_COLUMNS, PRIMARY_KEYS

#: Allowed values of the enumerated ledger columns, per table and column.
DOMAINS = {
    "merchants": {"risk_tier": ["LOW", "MEDIUM", "HIGH"]},
    "customers": {"customer_segment": ["NEW", "RETURNING", "PREMIUM", "FREQUENT"]},
    "payment_methods": {
        "method_name": ["UPI", "CREDIT_CARD", "DEBIT_CARD", "NET_BANKING", "WALLET"],
        "method_group": ["UPI", "CARD", "BANK_BASED", "WALLET"],
    },
    "banks": {"bank_type": ["PUBLIC", "PRIVATE", "SMALL_FINANCE", "FOREIGN"]},
    "failure_codes": {"failure_category": ["CUSTOMER_SIDE", "BANK_SIDE", "MERCHANT_SIDE",
                                           "GATEWAY_SIDE", "NETWORK_SIDE", "UNKNOWN"]},
    "payment_intents": {"intent_status": ["CREATED", "PROCESSING", "SUCCEEDED", "FAILED",
                                          "CANCELLED", "EXPIRED"]},
    "payment_transactions": {"transaction_status": ["INITIATED", "SUCCESS", "FAILED", "PENDING",
                                                    "CANCELLED"]},
    "payment_attempts": {"attempt_status": ["SUCCESS", "FAILED", "TIMEOUT", "PENDING"]},
    "refunds": {
        "refund_status": ["INITIATED", "PROCESSED", "FAILED", "PENDING"],
        "refund_reason": ["CUSTOMER_REQUEST", "ORDER_CANCELLED", "DUPLICATE_PAYMENT", "FRAUD",
                          "OTHER"],
    },
    "settlements": {"settlement_status": ["PENDING", "SETTLED", "FAILED"]},
}

#: Amounts that must be above zero, and counters that must not be negative.
POSITIVE = {"payment_intents": ["requested_amount"], "payment_transactions": ["amount"],
            "refunds": ["refund_amount"]}
NON_NEGATIVE = {"payment_attempts": ["latency_ms"]}

#: References: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("payment_intents", "merchant_id", "merchants", "merchant_id"),
    ("payment_intents", "customer_id", "customers", "customer_id"),
    ("payment_transactions", "payment_intent_id", "payment_intents", "payment_intent_id"),
    ("payment_transactions", "merchant_id", "merchants", "merchant_id"),
    ("payment_transactions", "customer_id", "customers", "customer_id"),
    ("payment_transactions", "payment_method_id", "payment_methods", "payment_method_id"),
    ("payment_transactions", "bank_id", "banks", "bank_id"),
    ("payment_attempts", "transaction_id", "payment_transactions", "transaction_id"),
    ("payment_attempts", "failure_code", "failure_codes", "failure_code"),
    ("refunds", "transaction_id", "payment_transactions", "transaction_id"),
    ("refunds", "merchant_id", "merchants", "merchant_id"),
    ("settlements", "merchant_id", "merchants", "merchant_id"),
]

FEE_RATE = Decimal("0.02")
TAX_RATE = Decimal("0.18")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _exploded(df: DataFrame, table: str, entries: list, key: str, with_value: bool) -> DataFrame:
    """Explode per-row (column, value) failures into one row each.

    ``entries`` holds (column name, failing predicate, rendered value) triples.
    """
    fields = [F.when(pred, F.struct(F.lit(name).alias("column_name"),
                                    value.cast("string").alias("bad_value")))
              for name, pred, value in entries]
    failures = F.filter(F.array(*fields), lambda x: x.isNotNull())
    ex = df.select(F.col(key).cast("string").alias("key_value"), F.explode(failures).alias("f"))
    cols = [F.lit(table).alias("table_name"), F.col("f.column_name").alias("column_name"),
            "key_value"]
    if with_value:
        cols.append(F.col("f.bad_value").alias("bad_value"))
    return ex.select(*cols)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one raw row, and a count of rows without a key, per table."""
    lg = Ledger.of(spark, root)
    frames = []
    for table, key in PRIMARY_KEYS.items():
        counts = lg.table(table).groupBy(F.col(key).alias("key_value")).agg(
            F.count("*").alias("occurrences"))
        frames.append(counts.filter((F.col("occurrences") > 1) | F.col("key_value").isNull())
                      .select(F.lit(table).alias("table_name"),
                              F.when(F.col("key_value").isNull(), "null_key")
                              .otherwise("duplicate_key").alias("rule"),
                              "key_value", F.col("occurrences").cast("long")))
    return _union(frames)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw row and required column that holds NULL."""
    lg = Ledger.of(spark, root)
    frames = []
    for table, schema in LEDGER_SCHEMAS.items():
        required = [f.name for f in schema.fields if f.name not in NULLABLE_COLUMNS]
        entries = [(c, F.col(c).isNull(), F.lit(None)) for c in required]
        frames.append(_exploded(lg.table(table), table, entries, PRIMARY_KEYS[table], False))
    return _union(frames)


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Values of enumerated columns outside their allowed list (exact match; NULL passes)."""
    lg = Ledger.of(spark, root)
    frames = []
    for table, columns in DOMAINS.items():
        entries = [(c, F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.col(c))
                   for c, allowed in columns.items()]
        frames.append(_exploded(lg.table(table), table, entries, PRIMARY_KEYS[table], True))
    return _union(frames)


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Non-positive payment amounts and negative gateway latencies (NULL passes)."""
    lg = Ledger.of(spark, root)
    frames = []
    for table in ["payment_intents", "payment_transactions", "refunds", "payment_attempts"]:
        entries = [(c, F.col(c) <= 0, F.col(c)) for c in POSITIVE.get(table, [])]
        entries += [(c, F.col(c) < 0, F.col(c)) for c in NON_NEGATIVE.get(table, [])]
        frames.append(_exploded(lg.table(table), table, entries, PRIMARY_KEYS[table], True))
    return _union(frames)


def _references(df: DataFrame, table: str) -> DataFrame:
    """One row per raw row and non-NULL reference: column_name, parent, ref, key_value."""
    fields = [F.struct(F.lit(col).alias("column_name"), F.lit(parent).alias("parent"), F.col(col).alias("ref"))
              for child, col, parent, _ in FOREIGN_KEYS if child == table]
    ex = df.select(F.col(PRIMARY_KEYS[table]).alias("key_value"), F.explode(F.array(*fields)).alias("f"))
    return ex.select("f.*", "key_value").filter(F.col("ref").isNotNull())


def missing_parents(lg: Ledger) -> DataFrame:
    """References (parent, ref) that no row of the parent table has as its key.

    Every table is read once, and gives the keys it has together with those it refers to.
    Equal keys are combined before the shuffle, so a merchant with many rows costs no
    more than any other.
    """
    children = {child for child, *_ in FOREIGN_KEYS}
    keys = {parent: pkey for _, _, parent, pkey in FOREIGN_KEYS}
    frames = []
    for table in sorted(children | set(keys)):
        entries = [(parent, col, False) for child, col, parent, _ in FOREIGN_KEYS if child == table]
        entries += [(table, keys[table], True)] if table in keys else []
        tagged = F.array(*[F.struct(F.lit(parent).alias("parent"), F.col(col).alias("ref"), F.lit(own).alias("there"))
                           for parent, col, own in entries])
        frames.append(lg.table(table).select(F.explode(tagged).alias("f")).select("f.*"))
    return (_union(frames).filter(F.col("ref").isNotNull()).groupBy("parent", "ref")
            .agg(F.bool_or("there").alias("there")).filter(~F.col("there")).select("parent", "ref"))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Raw child rows whose non-NULL reference matches no parent row.

    The missing keys, few in most ledgers, are found and stored first. Their size then
    tells whether they can go to every task, which spares the child rows a shuffle.
    """
    lg = Ledger.of(spark, root)
    path = new_run_folder(spark, "missing_parents")
    missing_parents(lg).write.parquet(path)
    missing = spark.read.schema("parent string, ref string").parquet(path)
    frames = []
    for table in sorted({child for child, *_ in FOREIGN_KEYS}):
        found = _references(lg.table(table), table).join(missing, ["parent", "ref"])
        frames.append(found.select(F.lit(table).alias("table_name"), "column_name", "key_value",
                                   F.col("ref").alias("missing_value")))
    return _union(frames)


def check_single_success(spark: SparkSession, root: str) -> DataFrame:
    """Intents with more than one successful current transaction."""
    tx = Ledger.of(spark, root).transactions(["payment_intent_id", "transaction_status"])
    g = (tx.filter(F.col("transaction_status") == "SUCCESS").groupBy("payment_intent_id")
         .agg(F.count("*").alias("success_count")).filter(F.col("success_count") > 1))
    return g.select(F.lit("payment_transactions").alias("table_name"),
                    F.lit("multiple_success").alias("rule"),
                    F.col("payment_intent_id").alias("key_value"),
                    F.col("success_count").cast("long"))


def check_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refunds that are not for a successful transaction, not in full, or not the only one."""
    lg = Ledger.of(spark, root)
    tx = lg.transactions(["transaction_status", "amount"])
    rf = lg.refunds().select("refund_id", "transaction_id", "refund_amount")
    per_tx = (rf.groupBy("transaction_id").agg(F.count("*").alias("n_refunds"))
              .filter(F.col("n_refunds") > 1))
    j = rf.join(tx, "transaction_id", "left").join(per_tx, "transaction_id", "left")
    rules = F.array(
        F.when(F.col("transaction_status").isNull() | (F.col("transaction_status") != "SUCCESS"),
               F.lit("refund_target_not_success")),
        F.when(F.col("amount").isNotNull() & (F.col("refund_amount") != F.col("amount")),
               F.lit("refund_amount_mismatch")),
        F.when(F.col("n_refunds").isNotNull(), F.lit("refund_not_unique")))
    ex = j.select("refund_id", F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"))
    return ex.select(F.lit("refunds").alias("table_name"), "rule",
                     F.col("refund_id").alias("key_value"))


def check_currency(spark: SparkSession, root: str) -> DataFrame:
    """Current transactions whose currency differs from their merchant's country currency."""
    lg = Ledger.of(spark, root)
    tx = lg.transactions(["merchant_id", "currency"])
    m = lg.merchants().select("merchant_id", currency_of("merchant_country").alias("expected_currency"))
    j = tx.join(m, "merchant_id").filter(~F.col("currency").eqNullSafe(F.col("expected_currency")))
    return j.select(F.lit("payment_transactions").alias("table_name"),
                    F.col("transaction_id").alias("key_value"), "currency", "expected_currency")


def check_failure_code(spark: SparkSession, root: str) -> DataFrame:
    """Successful attempts that carry a failure code, and failed ones that lack one."""
    att = Ledger.of(spark, root).attempts(["attempt_status", "failure_code"])
    rule = (F.when((F.col("attempt_status") == "SUCCESS") & F.col("failure_code").isNotNull(),
                   "success_with_code")
            .when(F.col("attempt_status").isin("FAILED", "TIMEOUT") & F.col("failure_code").isNull(),
                  "failure_without_code"))
    return (att.select(F.lit("payment_attempts").alias("table_name"), rule.alias("rule"),
                       F.col("attempt_id").alias("key_value"))
            .filter(F.col("rule").isNotNull()))


def check_intent_status(spark: SparkSession, root: str) -> DataFrame:
    """Intents whose stored SUCCEEDED or FAILED status disagrees with their transactions."""
    lg = Ledger.of(spark, root)
    tx = lg.transactions(["payment_intent_id", "transaction_status", "transaction_timestamp",
                          "amount", "completed_at"])
    derived = intent_outcome(tx).select("payment_intent_id", F.col("outcome").alias("derived_status"))
    stored = (lg.intents().filter(F.col("intent_status").isin("SUCCEEDED", "FAILED"))
              .select("payment_intent_id", F.col("intent_status").alias("stored_status")))
    j = stored.join(derived, "payment_intent_id").filter(
        F.col("stored_status") != F.col("derived_status"))
    return j.select(F.lit("payment_intents").alias("table_name"),
                    F.lit("intent_status_mismatch").alias("rule"),
                    F.col("payment_intent_id").alias("key_value"), "stored_status", "derived_status")


def check_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Settlements whose period is not one calendar month or whose fee, tax or net are off."""
    st = Ledger.of(spark, root).settlements()
    start, end = F.col("settlement_period_start"), F.col("settlement_period_end")
    fee = F.round(F.col("gross_payment_amount") * F.lit(FEE_RATE), 2)
    tax = F.round(F.col("platform_fee") * F.lit(TAX_RATE), 2)
    net = (F.col("gross_payment_amount") - F.col("refund_deductions")
           - F.col("chargeback_deductions") - F.col("platform_fee") - F.col("tax_amount"))
    rules = F.array(
        F.when((start != F.trunc(start, "month")) | (end != F.last_day(start)),
               F.lit("period_not_calendar_month")),
        F.when(F.col("platform_fee") != fee, F.lit("fee_mismatch")),
        F.when(F.col("tax_amount") != tax, F.lit("tax_mismatch")),
        F.when(F.col("net_settlement_amount") != net, F.lit("net_mismatch")))
    ex = st.select("settlement_id", F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"))
    return ex.select(F.lit("settlements").alias("table_name"), "rule",
                     F.col("settlement_id").alias("key_value"))


#: Every integrity rule, by name, in the order they are reported.
RULES = {
    "check_primary_key": check_primary_key,
    "check_not_null": check_not_null,
    "check_domain": check_domain,
    "check_range": check_range,
    "check_foreign_key": check_foreign_key,
    "check_single_success": check_single_success,
    "check_refunds": check_refunds,
    "check_currency": check_currency,
    "check_failure_code": check_failure_code,
    "check_intent_status": check_intent_status,
    "check_settlements": check_settlements,
}
