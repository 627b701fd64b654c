"""The metric catalogue: conversion, revenue, refund, gateway and merchant metrics.

Every function takes the session and the folder holding the ledger tables and
returns a lazy DataFrame. Shared rules:

* ``ok`` means ``transaction_status = 'SUCCESS'``; a bad attempt is ``FAILED``
  or ``TIMEOUT``; a settled settlement has ``settlement_status = 'SETTLED'``.
  Values are compared exactly as stored.
* Percentages are ``100 * n / d`` rounded half up to 2 places, NULL when
  ``d`` is 0 (see :mod:`paylake.functions.rates`).
* Facts are aggregated on the dimension key before joining a dimension, so a
  join never sees more rows than there are merchants, methods or codes, and a
  dominant merchant only inflates a map-side partial aggregate.
* Amounts are never added across currencies unless a caller asks for it with
  ``by_currency=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.predicates import bad, ok, settled
from paylake.functions.currency import currency_of
from paylake.functions.rates import decimal_mean_half_up, mean_half_up, pct, ratio_half_up
from paylake.operators.joins import union_counts
from paylake.sources.ledger import Ledger



def _one_row(df: DataFrame, **cols) -> DataFrame:
    return df.agg(*[c.alias(n) for n, c in cols.items()])


def _amount_pct(n: str, d: str):
    """Percentage of two scale-2 decimal sums (column names), exact, as a double."""
    n_cents = (F.col(n) * 100).cast("decimal(38,0)")
    d_cents = (F.col(d) * 100).cast("decimal(38,0)")
    return ratio_half_up(n_cents * 100, F.when(d_cents > 0, d_cents), 2).cast("double")


# ---------------------------------------------------------------- volume ----

def total_payment_volume(spark: SparkSession, root: str) -> DataFrame:
    """Number of transactions of every status (a row count, not an amount).

    A transaction stored in several versions counts once, so this is the
    number of distinct transaction ids.
    """
    tx = Ledger.of(spark, root).table("payment_transactions")
    return tx.agg(F.count_distinct("transaction_id").cast("long").alias("total_payment_volume"))


def total_intents(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payment intents that reached the transaction table."""
    tx = Ledger.of(spark, root).table("payment_transactions")
    return tx.agg(F.count_distinct("payment_intent_id").cast("long").alias("total_intents"))


def total_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct gateway attempts of any status."""
    att = Ledger.of(spark, root).table("payment_attempts")
    return att.agg(F.count_distinct("attempt_id").cast("long").alias("total_attempts"))


# ------------------------------------------------------------ conversion ----

def success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of current transactions that succeeded, over all of them."""
    tx = Ledger.of(spark, root).transactions(["transaction_status"])
    return _one_row(tx, success_rate_pct=pct(F.count_if(ok()), F.count("*")))


def _intent_rollup(tx: DataFrame) -> DataFrame:
    """Per intent: number of current transactions, distinct methods, any success."""
    return (tx.groupBy("payment_intent_id")
            .agg(F.count("*").alias("n_tx"),
                 F.count_distinct("payment_method_id").alias("n_methods"),
                 F.bool_or(ok()).alias("any_ok")))


def completion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of intents (among those with transactions) that ended with a success."""
    tx = Ledger.of(spark, root).transactions(["payment_intent_id", "transaction_status"])
    per_intent = (tx.filter(F.col("payment_intent_id").isNotNull())
                  .groupBy("payment_intent_id").agg(F.bool_or(ok()).alias("any_ok")))
    return _one_row(per_intent, completion_rate_pct=pct(F.count_if("any_ok"), F.count("*")))


def transaction_retry_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of intents that needed more than one transaction (any status counts)."""
    tx = Ledger.of(spark, root).transactions(["payment_intent_id"])
    per_intent = tx.groupBy("payment_intent_id").agg(F.count("*").alias("n_tx"))
    return _one_row(per_intent, retry_rate_pct=pct(F.count_if(F.col("n_tx") > 1), F.count("*")))


def retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Retry rate of intents and the mean number of transactions per intent."""
    tx = Ledger.of(spark, root).transactions(["payment_intent_id"])
    per_intent = tx.groupBy("payment_intent_id").agg(F.count("*").alias("n_tx"))
    return per_intent.agg(
        pct(F.count_if(F.col("n_tx") > 1), F.count("*")).alias("retry_rate_pct"),
        mean_half_up(F.sum("n_tx"), F.count("*"), 2).alias("avg_transactions_per_intent"))


def _switch_counts(spark: SparkSession, root: str) -> DataFrame:
    tx = Ledger.of(spark, root).transactions(["payment_intent_id", "payment_method_id"])
    per_intent = (tx.groupBy("payment_intent_id")
                  .agg(F.count("*").alias("n_tx"),
                       F.count_distinct("payment_method_id").alias("n_methods"))
                  .filter(F.col("n_tx") > 1))
    return per_intent.agg(F.count("*").alias("intents_with_retries"),
                          F.count_if(F.col("n_methods") > 1).alias("switched_methods"))


def method_switch_rate(spark: SparkSession, root: str) -> DataFrame:
    """Among intents with several transactions, the share that used several methods.

    Order and outcome are not checked: a success followed by a cancelled try
    on another method counts as a switch.
    """
    c = _switch_counts(spark, root)
    return c.select(pct("switched_methods", "intents_with_retries").alias("method_switch_rate_pct"))


def method_switch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Intents with retries, those that switched method, and the switch rate."""
    c = _switch_counts(spark, root)
    return c.select(F.col("intents_with_retries").cast("long"),
                    F.col("switched_methods").cast("long"),
                    pct("switched_methods", "intents_with_retries").alias("method_switch_rate_pct"))


def dropoff_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of intents with transactions whose stored intent status is FAILED.

    Intents without transactions are invisible; other end states such as
    EXPIRED are not drop-offs.
    """
    lg = Ledger.of(spark, root)
    seen = lg.table("payment_transactions").select("payment_intent_id").distinct()
    status = lg.intents().select("payment_intent_id", "intent_status")
    pairs = seen.join(status, "payment_intent_id", "left").distinct()
    return _one_row(pairs, dropoff_rate_pct=pct(F.count_if(F.col("intent_status") == "FAILED"),
                                                F.count("*")))


# --------------------------------------------------------------- revenue ----

def gmv(spark: SparkSession, root: str) -> DataFrame:
    """Sum of successful amounts per currency."""
    tx = Ledger.of(spark, root).transactions(["amount", "currency", "transaction_status"])
    return (tx.filter(ok()).groupBy("currency")
            .agg(F.sum("amount").cast("decimal(22,2)").alias("gmv")))


def avg_transaction_value(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean successful amount per currency, rounded half up to cents."""
    tx = Ledger.of(spark, root).transactions(["amount", "currency", "transaction_status"])
    return (tx.filter(ok()).groupBy("currency")
            .agg(decimal_mean_half_up(F.sum("amount"), F.count("amount"), 2)
                 .alias("avg_transaction_value")))


def _settled_by_currency(spark: SparkSession, root: str, sums: dict[str, str],
                        by_currency: bool = True, extra_keys: tuple = ()) -> DataFrame:
    """Sums over settled settlements, keyed by the merchant's currency.

    Settlements are summed per merchant first; only that small result meets
    the merchant dimension. ``sums`` maps output names to settlement columns.
    """
    lg = Ledger.of(spark, root)
    st = lg.settlements().filter(settled())
    keys = ["merchant_id", *extra_keys]
    per_merchant = st.groupBy(*keys).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    if by_currency:
        cur = lg.merchants().select("merchant_id", currency_of("merchant_country").alias("currency"))
        joined = per_merchant.join(cur, "merchant_id", "left")
        group = ["currency", *extra_keys]
    else:
        joined = per_merchant.withColumn("currency", F.lit(None).cast("string"))
        group = ["currency", *extra_keys]
    return joined.groupBy(*group).agg(*[F.sum(n).alias(n) for n in sums])


def platform_revenue(spark: SparkSession, root: str, by_currency: bool = True) -> DataFrame:
    """Platform fees of settled settlements, per merchant currency by default."""
    if by_currency:
        df = _settled_by_currency(spark, root, {"total_platform_revenue": "platform_fee"})
    else:
        df = (Ledger.of(spark, root).settlements().filter(settled())
              .agg(F.sum("platform_fee").alias("total_platform_revenue"))
              .select(F.lit(None).cast("string").alias("currency"), "total_platform_revenue"))
    return df.select("currency", F.col("total_platform_revenue").cast("decimal(24,2)"))


def net_payment_value(spark: SparkSession, root: str, by_currency: bool = True) -> DataFrame:
    """Merchant payouts after fees and tax over settled settlements (the north-star figure)."""
    if by_currency:
        df = _settled_by_currency(spark, root, {"net_payment_value": "net_settlement_amount"})
    else:
        df = (Ledger.of(spark, root).settlements().filter(settled())
              .agg(F.sum("net_settlement_amount").alias("net_payment_value"))
              .select(F.lit(None).cast("string").alias("currency"), "net_payment_value"))
    return df.select("currency", F.col("net_payment_value").cast("decimal(24,2)"))


def take_rate(spark: SparkSession, root: str, by_currency: bool = True) -> DataFrame:
    """Platform fees as a share of gross payment amount over settled settlements."""
    sums = {"fee": "platform_fee", "gross": "gross_payment_amount"}
    if by_currency:
        df = _settled_by_currency(spark, root, sums)
    else:
        df = (Ledger.of(spark, root).settlements().filter(settled())
              .agg(F.sum("platform_fee").alias("fee"), F.sum("gross_payment_amount").alias("gross"))
              .withColumn("currency", F.lit(None).cast("string")))
    return df.select("currency", _amount_pct("fee", "gross").alias("take_rate_pct"))


# --------------------------------------------------------------- refunds ----

def refund_rate(spark: SparkSession, root: str) -> DataFrame:
    """All refund rows, any status, as a share of successful transactions.

    The two counts are taken independently, stacked and summed in one pass.
    """
    lg = Ledger.of(spark, root)
    counts = union_counts(
        refunds=lg.refunds().select(F.lit(1).alias("f")),
        ok=lg.transactions(["transaction_status"]).select(ok().cast("int").alias("f")))
    return counts.select(pct("refunds", "ok").alias("refund_rate_pct"))


def fraud_refund_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of refunds, every status, whose reason is FRAUD."""
    rf = Ledger.of(spark, root).refunds()
    return _one_row(rf, fraud_refund_rate_pct=pct(F.count_if(F.col("refund_reason") == "FRAUD"),
                                                  F.count("*")))


# ----------------------------------------------------------- settlements ----

def _delay() -> F.Column:
    return F.datediff("settlement_date", "settlement_period_end")


def settlement_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean payout delay in days over settled settlements with a payout date, 1 place."""
    st = Ledger.of(spark, root).settlements().filter(settled()).withColumn("delay", _delay())
    return _one_row(st, avg_settlement_delay_days=mean_half_up(F.sum("delay"), F.count("delay"), 1))


def settlement_sla(spark: SparkSession, root: str) -> DataFrame:
    """Share of settled settlements paid within three days of period end (no date is a miss)."""
    st = Ledger.of(spark, root).settlements().filter(settled()).withColumn("delay", _delay())
    return _one_row(st, sla_compliance_pct=pct(F.count_if(F.col("delay") <= 3), F.count("*")))


# --------------------------------------------------------------- gateway ----

def _gateway_counts(spark: SparkSession, root: str) -> DataFrame:
    att = Ledger.of(spark, root).attempts(["gateway_provider", "attempt_status"])
    return att.groupBy("gateway_provider").agg(
        F.count("*").alias("total_attempts"),
        F.count_if(F.col("attempt_status") == "SUCCESS").alias("successful"),
        F.count_if(F.col("attempt_status") == "TIMEOUT").alias("timeouts"))


def gateway_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, successful attempts and success rate per gateway provider."""
    g = _gateway_counts(spark, root)
    return (g.select("gateway_provider", "total_attempts", "successful",
                     pct("successful", "total_attempts").alias("success_rate_pct"))
            .orderBy(F.desc_nulls_last("success_rate_pct"), "gateway_provider"))


def gateway_timeout_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of attempts that timed out, per gateway provider."""
    g = _gateway_counts(spark, root)
    return (g.select("gateway_provider", "total_attempts",
                     pct("timeouts", "total_attempts").alias("timeout_rate_pct"))
            .orderBy(F.desc_nulls_last("timeout_rate_pct"), "gateway_provider"))


def gateway_retry_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of transactions (among those with attempts) that needed several attempts."""
    att = Ledger.of(spark, root).attempts_by_transaction()
    per_tx = att.groupBy("transaction_id").agg(F.count("*").alias("n"))
    return _one_row(per_tx, gateway_retry_rate_pct=pct(F.count_if(F.col("n") > 1), F.count("*")))


def first_attempt_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of transactions whose earliest attempt (ties: lower id) succeeded."""
    att = Ledger.of(spark, root).attempts_by_transaction(["attempted_at", "attempt_status"])
    first = att.groupBy("transaction_id").agg(
        F.min(F.struct("attempted_at", "attempt_id", "attempt_status")).alias("first"))
    return _one_row(first, first_attempt_success_rate_pct=pct(
        F.count_if(F.col("first.attempt_status") == "SUCCESS"), F.count("*")))


#: Relative accuracy of the percentile sketch: 1 / 10000 of the value count.
PERCENTILE_ACCURACY = 10000


def _latency_stats(spark: SparkSession, root: str) -> DataFrame:
    att = Ledger.of(spark, root).attempts(["gateway_provider", "latency_ms"])
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return att.groupBy("gateway_provider").agg(
        F.count("*").alias("total_attempts"),
        F.count("latency_ms").alias("n_latency"),
        F.sum("latency_ms").alias("sum_latency"),
        q.alias("q"))


def gateway_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per gateway with any latency, fastest p95 first."""
    s = _latency_stats(spark, root).filter(F.col("n_latency") > 0)
    return (s.select("gateway_provider",
                     F.col("q")[0].cast("double").alias("p50_latency_ms"),
                     F.col("q")[1].cast("double").alias("p95_latency_ms"),
                     F.col("q")[2].cast("double").alias("p99_latency_ms"))
            .orderBy(F.asc_nulls_last("p95_latency_ms"), "gateway_provider"))


def gateway_latency_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, mean and approximate p50/p95/p99 latency per gateway, slowest p95 first."""
    s = _latency_stats(spark, root)
    return (s.select("gateway_provider", "total_attempts",
                     mean_half_up("sum_latency", "n_latency", 0).alias("avg_latency_ms"),
                     F.col("q")[0].cast("double").alias("p50_ms"),
                     F.col("q")[1].cast("double").alias("p95_ms"),
                     F.col("q")[2].cast("double").alias("p99_ms"))
            .orderBy(F.desc_nulls_last("p95_ms"), "gateway_provider"))


def gateway_latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, mean and approximate p95 latency per gateway, fastest mean first."""
    s = _latency_stats(spark, root)
    return (s.select("gateway_provider", "total_attempts",
                     mean_half_up("sum_latency", "n_latency", 0).alias("avg_latency_ms"),
                     F.col("q")[1].cast("double").alias("p95_latency_ms"))
            .orderBy(F.asc_nulls_last("avg_latency_ms"), "gateway_provider"))


# ------------------------------------------------------------- merchants ----

def _tx_by_merchant(lg: Ledger) -> DataFrame:
    tx = lg.transactions(["merchant_id", "transaction_status", "amount"])
    return tx.groupBy("merchant_id").agg(
        F.count("*").alias("total"), F.count_if(ok()).alias("ok"),
        F.sum(F.when(ok(), F.col("amount"))).alias("ok_amount"))


def merchant_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Success rate by merchant name and category (merchants sharing both form one row), lowest first."""
    lg = Ledger.of(spark, root)
    m = lg.merchants().select("merchant_id", "merchant_name", "merchant_category")
    g = (_tx_by_merchant(lg).join(m, "merchant_id")
         .groupBy("merchant_name", "merchant_category")
         .agg(F.sum("total").alias("total_transactions"), F.sum("ok").alias("ok")))
    return (g.select("merchant_name", "merchant_category",
                     F.col("total_transactions").cast("long"),
                     pct("ok", "total_transactions").alias("success_rate_pct"))
            .orderBy(F.asc_nulls_last("success_rate_pct"), "merchant_name", "merchant_category"))


def risk_tier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and success rate per merchant risk tier as stored, best first."""
    lg = Ledger.of(spark, root)
    m = lg.merchants().select("merchant_id", "risk_tier")
    g = (_tx_by_merchant(lg).join(m, "merchant_id").groupBy("risk_tier")
         .agg(F.sum("total").alias("total_transactions"), F.sum("ok").alias("ok")))
    return (g.select("risk_tier", F.col("total_transactions").cast("long"),
                     pct("ok", "total_transactions").alias("success_rate_pct"))
            .orderBy(F.desc_nulls_last("success_rate_pct"), "risk_tier"))


def _refunds_by_merchant(lg: Ledger) -> DataFrame:
    return lg.refunds().groupBy("merchant_id").agg(F.count("*").alias("refunds"))


def merchant_refund_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant with successes: successes, refunds (any status) and refund rate, highest first."""
    lg = Ledger.of(spark, root)
    m = lg.merchants().select("merchant_id", "merchant_name", "merchant_category")
    succ = _tx_by_merchant(lg).filter(F.col("ok") > 0).select("merchant_id", "ok")
    g = (succ.join(m, "merchant_id").join(_refunds_by_merchant(lg), "merchant_id", "left")
         .select("merchant_id", "merchant_name", "merchant_category",
                 F.col("ok").cast("long").alias("total_successful"),
                 F.coalesce("refunds", F.lit(0)).cast("long").alias("total_refunds")))
    return (g.withColumn("refund_rate_pct", pct("total_refunds", "total_successful"))
            .orderBy(F.desc_nulls_last("refund_rate_pct"), "merchant_id"))


def method_preference_by_country(spark: SparkSession, root: str) -> DataFrame:
    """How each merchant country's transactions split across payment methods."""
    lg = Ledger.of(spark, root)
    tx = lg.transactions(["merchant_id", "payment_method_id"])
    pre = tx.groupBy("merchant_id", "payment_method_id").agg(F.count("*").alias("n"))
    m = lg.merchants().select("merchant_id", "merchant_country")
    pm = lg.methods().select("payment_method_id", "method_name")
    g = (pre.join(m, "merchant_id").join(pm, "payment_method_id")
         .groupBy("merchant_country", "method_name").agg(F.sum("n").alias("transaction_count")))
    country_total = F.sum("transaction_count").over(Window.partitionBy("merchant_country"))
    return (g.select("merchant_country", "method_name",
                     F.col("transaction_count").cast("long"),
                     pct(F.col("transaction_count"), country_total).alias("pct_of_country"))
            .orderBy("merchant_country", F.desc_nulls_last("pct_of_country"), "method_name"))


# ------------------------------------------------------------- failures -----

def _bad_by_code(lg: Ledger) -> DataFrame:
    att = lg.attempts(["attempt_status", "failure_code"])
    per_code = att.filter(bad()).groupBy("failure_code").agg(F.count("*").alias("n"))
    fc = (lg.failure_codes().select(
        "failure_code", "failure_category", "failure_description", "is_retryable"))
    return per_code.join(fc, "failure_code")


def failure_category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Failed and timed-out attempts with a known code, split by failure category."""
    g = (_bad_by_code(Ledger.of(spark, root)).groupBy("failure_category")
         .agg(F.sum("n").alias("failure_count")))
    total = F.sum("failure_count").over(Window.partitionBy())
    return (g.select("failure_category", F.col("failure_count").cast("long"),
                     pct(F.col("failure_count"), total).alias("pct_of_total"))
            .orderBy(F.desc("failure_count"), "failure_category"))


def retryable_failure_split(spark: SparkSession, root: str) -> DataFrame:
    """Failed and timed-out attempts with a known code, split by whether the code is retryable."""
    g = (_bad_by_code(Ledger.of(spark, root)).groupBy("is_retryable")
         .agg(F.sum("n").alias("failure_count")))
    total = F.sum("failure_count").over(Window.partitionBy())
    return g.select("is_retryable", F.col("failure_count").cast("long"),
                    pct(F.col("failure_count"), total).alias("pct_of_failures"))


def _attempts_by_bank(lg: Ledger) -> DataFrame:
    """Attempt and bad-attempt counts per bank of the attempt's transaction.

    Attempts are counted per transaction first; both sides are then
    partitioned by ``transaction_id`` already, so the join adds no shuffle.
    """
    att = lg.attempts_by_transaction(["attempt_status"])
    per_tx = att.groupBy("transaction_id").agg(F.count("*").alias("n"),
                                               F.count_if(bad()).alias("bad"))
    tx = lg.transactions(["bank_id"]).filter(F.col("bank_id").isNotNull())
    per_bank = (per_tx.join(tx, "transaction_id").groupBy("bank_id")
                .agg(F.sum("n").alias("total_attempts"), F.sum("bad").alias("failed")))
    banks = (lg.banks().select("bank_id", "bank_name",
                                                F.col("country").alias("bank_country")))
    return (per_bank.join(banks, "bank_id").groupBy("bank_name", "bank_country")
            .agg(F.sum("total_attempts").cast("long").alias("total_attempts"),
                 F.sum("failed").cast("long").alias("failed")))


def bank_decline_rate(spark: SparkSession, root: str) -> DataFrame:
    """Decline rate of attempts per bank, highest first; attempts without a known bank drop out."""
    g = _attempts_by_bank(Ledger.of(spark, root))
    return (g.select("bank_name", "bank_country", "total_attempts",
                     pct("failed", "total_attempts").alias("decline_rate_pct"))
            .orderBy(F.desc_nulls_last("decline_rate_pct"), "bank_name", "bank_country"))


def bank_failure_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, failed or timed-out attempts and failure rate per bank, highest rate first."""
    g = _attempts_by_bank(Ledger.of(spark, root))
    return (g.select("bank_name", "bank_country", "total_attempts", "failed",
                     pct("failed", "total_attempts").alias("failure_rate_pct"))
            .orderBy(F.desc_nulls_last("failure_rate_pct"), "bank_name", "bank_country"))


def gateway_failover_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often a failed first attempt, retried on another gateway, then succeeded.

    Per transaction the first two attempts are taken in (attempted_at,
    attempt_id) order; the window keeps two rows per transaction, which Spark
    applies as a group limit before the shuffle. One row per (first gateway,
    retry gateway) pair with a failover: ``failovers`` and ``recovered`` (the
    retry succeeded), with the recovery rate.
    """
    att = Ledger.of(spark, root).attempts_by_transaction(
        ["gateway_provider", "attempt_status", "attempted_at"])
    w = Window.partitionBy("transaction_id").orderBy("attempted_at", "attempt_id")
    first_two = att.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= 2)
    pairs = first_two.groupBy("transaction_id").agg(
        F.max(F.when(F.col("n") == 1, F.struct("gateway_provider", "attempt_status"))).alias("a"),
        F.max(F.when(F.col("n") == 2, F.struct("gateway_provider", "attempt_status"))).alias("b"))
    failover = (F.col("a.attempt_status").isin("FAILED", "TIMEOUT") & F.col("b").isNotNull()
                & (F.col("a.gateway_provider") != F.col("b.gateway_provider")))
    g = pairs.filter(failover).groupBy(
        F.col("a.gateway_provider").alias("first_gateway"),
        F.col("b.gateway_provider").alias("retry_gateway")).agg(
        F.count("*").alias("failovers"),
        F.count_if(F.col("b.attempt_status") == "SUCCESS").alias("recovered"))
    return (g.select("first_gateway", "retry_gateway", F.col("failovers").cast("long"),
                     F.col("recovered").cast("long"),
                     pct("recovered", "failovers").alias("recovery_rate_pct"))
            .orderBy(F.desc_nulls_last("recovery_rate_pct"), "first_gateway", "retry_gateway"))


def customer_segment_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, success rate, intents and intent retry rate per customer segment and country.

    Segments and countries are grouped exactly as stored, so irregular
    segment spellings form their own rows. Transactions are counted per
    customer and intent first, so a very active customer only adds map-side
    work before the join with the customer table.
    """
    lg = Ledger.of(spark, root)
    tx = lg.transactions(["customer_id", "payment_intent_id", "transaction_status"])
    per_intent = tx.groupBy("customer_id", "payment_intent_id").agg(
        F.count("*").alias("n"), F.count_if(ok()).alias("ok"))
    per_customer = per_intent.groupBy("customer_id").agg(
        F.sum("n").alias("total"), F.sum("ok").alias("ok"), F.count("*").alias("intents"),
        F.count_if(F.col("n") > 1).alias("retried"))
    c = lg.customers().select("customer_id", "customer_segment", "customer_country")
    g = per_customer.join(c, "customer_id").groupBy("customer_segment", "customer_country").agg(
        *[F.sum(x).alias(x) for x in ["total", "ok", "intents", "retried"]])
    return g.select("customer_segment", "customer_country",
                    F.col("total").cast("long").alias("total_transactions"),
                    pct("ok", "total").alias("success_rate_pct"),
                    F.col("intents").cast("long").alias("intents"),
                    pct("retried", "intents").alias("retry_rate_pct"))
