"""Reports and slices over the ledger: rankings, breakdowns, joins across facts.

Each function takes the session, the ledger folder and optional parameters
(literals such as a country or currency are parameters with the usual
defaults) and returns a lazy DataFrame. Rankings break every tie on their
group keys so results are stable; limits apply only where a top-k is the
report itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.predicates import bad, ok, settled
from paylake.functions.currency import currency_for, currency_of
from paylake.functions.dates import calendar_date, date_key, day_name, is_weekend, month_name
from paylake.functions.dates import whole_seconds_between
from paylake.functions.rates import decimal_mean_half_up, mean_half_up, pct
from paylake.operators import ledger_math
from paylake.sources.ledger import Ledger



def _by_key(tx: DataFrame, *keys: str) -> DataFrame:
    """Transaction, success and successful-amount totals per key (map-side combined)."""
    return tx.groupBy(*keys).agg(
        F.count("*").alias("total"), F.count_if(ok()).alias("ok"),
        F.sum(F.when(ok(), F.col("amount"))).alias("ok_amount"),
        F.count(F.when(ok(), F.col("amount"))).alias("ok_amount_n"))


# ------------------------------------------------------------ breakdowns ----

def success_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, successes and success rate per payment method, best first."""
    lg = Ledger.of(spark, root)
    pre = _by_key(lg.transactions(["payment_method_id", "transaction_status", "amount"]),
                  "payment_method_id")
    pm = lg.methods().select("payment_method_id", "method_name")
    g = pre.join(pm, "payment_method_id").groupBy("method_name").agg(
        F.sum("total").cast("long").alias("total_transactions"),
        F.sum("ok").cast("long").alias("successful"))
    return (g.withColumn("success_rate_pct", pct("successful", "total_transactions"))
            .orderBy(F.desc_nulls_last("success_rate_pct"), "method_name"))


def success_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, successes and success rate per merchant country, best first."""
    lg = Ledger.of(spark, root)
    pre = _by_key(lg.transactions(["merchant_id", "transaction_status", "amount"]), "merchant_id")
    m = lg.merchants().select("merchant_id", "merchant_country")
    g = pre.join(m, "merchant_id").groupBy("merchant_country").agg(
        F.sum("total").cast("long").alias("total_transactions"),
        F.sum("ok").cast("long").alias("successful"))
    return (g.withColumn("success_rate_pct", pct("successful", "total_transactions"))
            .orderBy(F.desc_nulls_last("success_rate_pct"), "merchant_country"))


def weekend_vs_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Transaction volume and success rate on weekends against weekdays."""
    tx = Ledger.of(spark, root).transactions(["transaction_timestamp", "transaction_status"])
    day_type = F.when(is_weekend(calendar_date("transaction_timestamp")), "Weekend").otherwise("Weekday")
    g = tx.groupBy(day_type.alias("day_type")).agg(F.count("*").alias("total_transactions"),
                                                   F.count_if(ok()).alias("ok"))
    return g.select("day_type", F.col("total_transactions").cast("long"),
                    pct("ok", "total_transactions").alias("success_rate_pct"))


def monthly_gmv(spark: SparkSession, root: str, currency: str = "USD") -> DataFrame:
    """Successful amount in one currency per calendar month of the transaction date."""
    tx = Ledger.of(spark, root).transactions(["amount", "currency", "transaction_status",
                                           "transaction_timestamp"], currency)
    d = calendar_date("transaction_timestamp")
    g = (tx.filter(ok() & (F.col("currency") == currency))
         .groupBy(F.year(d).alias("year"), F.month(d).alias("m"))
         .agg(F.sum("amount").alias("gmv_usd")))
    return (g.orderBy("year", "m")
            .select(F.col("year").cast("int"),
                    month_name(F.make_date("year", "m", F.lit(1))).alias("month_name"),
                    F.col("gmv_usd").cast("decimal(22,2)")))


def worst_merchants(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The merchant groups (name, category, country, tier) with the lowest success rate."""
    lg = Ledger.of(spark, root)
    keys = ["merchant_name", "merchant_category", "merchant_country", "risk_tier"]
    pre = _by_key(lg.transactions(["merchant_id", "transaction_status", "amount"]), "merchant_id")
    m = lg.merchants().select("merchant_id", *keys)
    g = pre.join(m, "merchant_id").groupBy(*keys).agg(F.sum("total").alias("total_transactions"),
                                                      F.sum("ok").alias("ok"))
    return (g.select(*keys, F.col("total_transactions").cast("long"),
                     pct("ok", "total_transactions").alias("success_rate_pct"))
            .orderBy(F.asc_nulls_last("success_rate_pct"),
                     *[F.asc_nulls_last(k) for k in keys]).limit(limit))


def refund_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Refunds over successful transactions per merchant category, highest first.

    Successes and refunds are each counted per merchant, then per category,
    before the two sides are combined, so neither multiplies the other.
    """
    lg = Ledger.of(spark, root)
    m = lg.merchants().select("merchant_id", "merchant_category")
    succ = (lg.transactions(["merchant_id", "transaction_status"]).filter(ok())
          .groupBy("merchant_id").agg(F.count("*").alias("n"))
          .join(m, "merchant_id").groupBy("merchant_category")
          .agg(F.sum("n").alias("total_successful")))
    rf = (lg.refunds().groupBy("merchant_id").agg(F.count("*").alias("n"))
          .join(m, "merchant_id").groupBy("merchant_category")
          .agg(F.sum("n").alias("total_refunds")))
    g = succ.join(rf, "merchant_category", "left").select(
        "merchant_category", F.col("total_successful").cast("long"),
        F.coalesce("total_refunds", F.lit(0)).cast("long").alias("total_refunds"))
    return (g.withColumn("refund_rate_pct", pct("total_refunds", "total_successful"))
            .orderBy(F.desc_nulls_last("refund_rate_pct"), "merchant_category"))


def method_comparison(spark: SparkSession, root: str, country: str = "India",
                      methods: Sequence[str] = ("UPI", "CREDIT_CARD")) -> DataFrame:
    """Volume, successes, success rate and mean successful amount of chosen methods in one country.

    Transactions are selected by their merchant's country, not their currency.
    """
    lg = Ledger.of(spark, root)
    pre = _by_key(lg.transactions(["merchant_id", "payment_method_id", "transaction_status",
                                   "amount"]), "merchant_id", "payment_method_id")
    m = lg.merchants().filter(F.col("merchant_country") == country).select("merchant_id")
    pm = (lg.methods().filter(F.col("method_name").isin(*methods))
                           .select("payment_method_id", "method_name"))
    g = (pre.join(m, "merchant_id", "left_semi").join(pm, "payment_method_id")
         .groupBy("method_name")
         .agg(F.sum("total").cast("long").alias("total_transactions"),
              F.sum("ok").cast("long").alias("successful"),
              F.sum("ok_amount").alias("ok_amount"), F.sum("ok_amount_n").alias("ok_n")))
    return g.select("method_name", "total_transactions", "successful",
                    pct("successful", "total_transactions").alias("success_rate_pct"),
                    decimal_mean_half_up("ok_amount", "ok_n", 2).alias("avg_successful_amount"))


def settlement_delay_by_merchant(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The merchant name and category groups with the slowest mean payout delay."""
    lg = Ledger.of(spark, root)
    st = (lg.settlements().filter(settled())
          .select("merchant_id", F.datediff("settlement_date", "settlement_period_end").alias("delay")))
    pre = st.groupBy("merchant_id").agg(F.count("*").alias("n"), F.sum("delay").alias("s"),
                                        F.count("delay").alias("c"), F.max("delay").alias("mx"))
    m = lg.merchants().select("merchant_id", "merchant_name", "merchant_category")
    g = pre.join(m, "merchant_id").groupBy("merchant_name", "merchant_category").agg(
        F.sum("n").cast("long").alias("total_settlements"),
        mean_half_up(F.sum("s"), F.sum("c"), 1).alias("avg_delay_days"),
        F.max("mx").cast("int").alias("max_delay_days"))
    return (g.orderBy(F.desc_nulls_last("avg_delay_days"), "merchant_name", "merchant_category")
            .limit(limit))


def monthly_revenue(spark: SparkSession, root: str, by_currency: bool = True) -> DataFrame:
    """Platform revenue, merchant payouts and gross volume of settled settlements by payout month."""
    lg = Ledger.of(spark, root)
    st = lg.settlements().filter(settled() & F.col("settlement_date").isNotNull())
    month = F.trunc("settlement_date", "month").alias("month")
    pre = st.groupBy("merchant_id", month).agg(
        F.sum("platform_fee").alias("platform_revenue"),
        F.sum("net_settlement_amount").alias("merchant_payouts"),
        F.sum("gross_payment_amount").alias("gross_volume"))
    if by_currency:
        from paylake.functions.currency import currency_of
        cur = lg.merchants().select("merchant_id", currency_of("merchant_country").alias("currency"))
        pre = pre.join(cur, "merchant_id", "left")
    else:
        pre = pre.withColumn("currency", F.lit(None).cast("string"))
    g = pre.groupBy("currency", "month").agg(
        *[F.sum(c).cast("decimal(24,2)").alias(c)
          for c in ["platform_revenue", "merchant_payouts", "gross_volume"]])
    return (g.orderBy("month", F.asc_nulls_last("currency"))
            .select("currency", F.year("month").alias("year"), month_name("month").alias("month_name"),
                    "platform_revenue", "merchant_payouts", "gross_volume"))


def fraud_refunds_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Count and amount of FRAUD refunds per merchant country, largest amount first."""
    lg = Ledger.of(spark, root)
    pre = (lg.refunds().filter(F.col("refund_reason") == "FRAUD").groupBy("merchant_id")
           .agg(F.count("*").alias("n"), F.sum("refund_amount").alias("amt")))
    m = lg.merchants().select("merchant_id", "merchant_country")
    g = pre.join(m, "merchant_id").groupBy("merchant_country").agg(
        F.sum("n").cast("long").alias("fraud_refunds"),
        F.sum("amt").cast("decimal(22,2)").alias("fraud_refund_amount"))
    return g.orderBy(F.desc_nulls_last("fraud_refund_amount"), "merchant_country")


def top_merchants_by_refunds(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """The merchant name and category groups with the most refunds, and the amount refunded."""
    lg = Ledger.of(spark, root)
    pre = lg.refunds().groupBy("merchant_id").agg(F.count("*").alias("n"),
                                                  F.sum("refund_amount").alias("amt"))
    m = lg.merchants().select("merchant_id", "merchant_name", "merchant_category")
    g = pre.join(m, "merchant_id").groupBy("merchant_name", "merchant_category").agg(
        F.sum("n").cast("long").alias("refund_count"),
        F.sum("amt").cast("decimal(22,2)").alias("total_refunded"))
    return (g.orderBy(F.desc("refund_count"), F.desc_nulls_last("total_refunded"),
                      "merchant_name", "merchant_category").limit(limit))


def top_merchants_by_gmv(spark: SparkSession, root: str, by_currency: bool = True,
                         limit: int = 5) -> DataFrame:
    """The merchant names with the highest successful amount, ranked within each currency.

    Ranking per currency uses a window limited to the top ``limit`` rows per
    partition, which Spark applies before the shuffle as a group limit.
    """
    lg = Ledger.of(spark, root)
    tx = lg.transactions(["merchant_id", "currency", "transaction_status", "amount"]).filter(ok())
    keys = ["merchant_id", "currency"] if by_currency else ["merchant_id"]
    pre = tx.groupBy(*keys).agg(F.sum("amount").alias("amt"))
    if not by_currency:
        pre = pre.withColumn("currency", F.lit(None).cast("string"))
    m = lg.merchants().select("merchant_id", "merchant_name")
    g = pre.join(m, "merchant_id").groupBy("currency", "merchant_name").agg(
        F.sum("amt").cast("decimal(22,2)").alias("gmv"))
    w = Window.partitionBy("currency").orderBy(F.desc("gmv"), "merchant_name")
    ranked = g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return (ranked.select("currency", F.col("rank").cast("int"), "merchant_name", "gmv")
            .orderBy(F.asc_nulls_last("currency"), "rank"))


def country_gmv(spark: SparkSession, root: str, country: str = "India") -> DataFrame:
    """GMV of one country: successful amount in that country's currency.

    The currency filter is a literal, so a store split by currency reads only
    that country's partition.
    """
    cur = currency_for(country)
    tx = Ledger.of(spark, root).transactions(["amount", "currency", "transaction_status"], cur)
    sel = tx.filter(ok() & (F.col("currency") == F.lit(cur).cast("string")))
    return sel.agg(F.sum("amount").cast("decimal(22,2)").alias("gmv")).select(
        F.lit(country).alias("country"), F.lit(cur).cast("string").alias("currency"), "gmv")


def approx_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers over all transaction rows (HyperLogLog++, 1% error)."""
    tx = Ledger.of(spark, root).table("payment_transactions")
    return tx.agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def calendar_slice(spark: SparkSession, root: str, year: int = 2024, month: int = 7) -> DataFrame:
    """All current transactions whose transaction date falls in one calendar month."""
    tx = Ledger.of(spark, root).transactions(["payment_intent_id", "merchant_id", "amount", "currency",
                                           "transaction_status", "transaction_timestamp"])
    start = dt.datetime(year, month, 1).isoformat(sep=" ")
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1).isoformat(sep=" ")
    # Zone-free literals: the bounds are wall-clock times like the column.
    sel = tx.filter((F.col("transaction_timestamp") >= F.lit(start).cast("timestamp_ntz"))
                    & (F.col("transaction_timestamp") < F.lit(end).cast("timestamp_ntz")))
    d = calendar_date("transaction_timestamp")
    return sel.select("transaction_id", "payment_intent_id", "merchant_id", "amount", "currency",
                      "transaction_status", d.alias("transaction_date"), date_key(d).alias("date_key"))


def method_group_slice(spark: SparkSession, root: str, group: str = "CARD") -> DataFrame:
    """All current transactions paid with a method of one method group."""
    lg = Ledger.of(spark, root)
    pm = (lg.methods().filter(F.col("method_group") == group)
                           .select("payment_method_id", "method_name"))
    tx = lg.transactions(["payment_method_id", "amount", "currency", "transaction_status"])
    return tx.join(pm, "payment_method_id").select(
        "transaction_id", "payment_method_id", "method_name", "amount", "currency",
        "transaction_status")


def top_failure_reasons(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The most frequent known failure codes among bad attempts, with their share of all of them."""
    lg = Ledger.of(spark, root)
    per_code = (lg.attempts(["attempt_status", "failure_code"]).filter(bad())
                .groupBy("failure_code").agg(F.count("*").alias("failure_count")))
    fc = (lg.failure_codes().select("failure_code", "failure_category",
                                                     "failure_description"))
    g = per_code.join(fc, "failure_code")
    total = F.sum("failure_count").over(Window.partitionBy())
    return (g.select("failure_code", "failure_category", "failure_description",
                     F.col("failure_count").cast("long"),
                     pct(F.col("failure_count"), total).alias("pct_of_total"))
            .orderBy(F.desc("failure_count"), "failure_code").limit(limit))


# ---------------------------------------------------------------- joins -----

MERCHANT_ATTRIBUTES = ["merchant_id", "merchant_name", "merchant_category", "merchant_country", "risk_tier"]
CUSTOMER_ATTRIBUTES = ["customer_id", "customer_country", "customer_segment"]
METHOD_ATTRIBUTES = ["payment_method_id", "method_name", "method_group"]


def _with_parties(lg: Ledger, tx: DataFrame) -> DataFrame:
    """Transactions whose merchant, customer and method are all known, with their attributes."""
    return (tx.join(lg.methods().select(*METHOD_ATTRIBUTES), "payment_method_id")
            .join(lg.merchants().select(*MERCHANT_ATTRIBUTES), "merchant_id")
            .join(lg.customers().select(*CUSTOMER_ATTRIBUTES), "customer_id"))


def _calendar(date: str) -> list[Column]:
    """Year, month, weekday and weekend flag of a date column."""
    return [F.year(date).alias("year"), F.month(date).alias("month"), day_name(date).alias("day_name"),
            is_weekend(date).alias("is_weekend")]


def star_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Current transactions with merchant, customer, method and calendar attributes.

    Inner joins: a transaction whose merchant, customer or method is unknown
    is dropped. Lookups are unique, so no row multiplies.
    """
    lg = Ledger.of(spark, root)
    tx = lg.transactions(["merchant_id", "customer_id", "payment_method_id", "amount", "currency",
                          "transaction_status", "transaction_timestamp"])
    return _with_parties(lg, tx).withColumn("transaction_date", calendar_date("transaction_timestamp")).select(
        "transaction_id", "amount", "currency", "transaction_status", "transaction_date",
        *MERCHANT_ATTRIBUTES, *CUSTOMER_ATTRIBUTES, *METHOD_ATTRIBUTES, *_calendar("transaction_date"))


def star_enrich_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct attempts with the parties of their transaction and the calendar of the attempt."""
    lg = Ledger.of(spark, root)
    att = lg.attempts_by_transaction(["gateway_provider", "attempt_status", "failure_code", "latency_ms",
                                      "attempted_at"])
    tx = _with_parties(lg, lg.transactions(["merchant_id", "customer_id", "payment_method_id", "currency"]))
    return att.join(tx, "transaction_id").withColumn("attempt_date", calendar_date("attempted_at")).select(
        "attempt_id", "transaction_id", "gateway_provider", "attempt_status", "failure_code", "latency_ms",
        "currency", "attempt_date", *MERCHANT_ATTRIBUTES, *CUSTOMER_ATTRIBUTES, *METHOD_ATTRIBUTES,
        *_calendar("attempt_date"))


def star_enrich_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refunds of known merchants with merchant and refund-date attributes."""
    lg = Ledger.of(spark, root)
    return (lg.refunds().join(lg.merchants().select(*MERCHANT_ATTRIBUTES), "merchant_id")
            .withColumn("refund_date", calendar_date("refund_timestamp")).select(
                "refund_id", "transaction_id", "refund_amount", "currency", "refund_status", "refund_reason",
                "refund_date", *MERCHANT_ATTRIBUTES, *_calendar("refund_date")))


def star_enrich_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Settlements that have a payout date and a known merchant, with the attributes of both."""
    lg = Ledger.of(spark, root)
    merchants = lg.merchants().select(*MERCHANT_ATTRIBUTES, currency_of("merchant_country").alias("currency"))
    delay = F.datediff("settlement_date", "settlement_period_end")
    return lg.settlements().filter("settlement_date IS NOT NULL").join(merchants, "merchant_id").select(
        "settlement_id", "settlement_period_start", "settlement_period_end", "settlement_date",
        "gross_payment_amount", "platform_fee", "tax_amount", "net_settlement_amount", "settlement_status",
        delay.alias("settlement_delay_days"), "currency", *MERCHANT_ATTRIBUTES, *_calendar("settlement_date"))


def star_enrich_transaction_banks(spark: SparkSession, root: str) -> DataFrame:
    """Every current transaction with the attributes of its bank, if it has a known one."""
    lg = Ledger.of(spark, root)
    tx = lg.transactions(["merchant_id", "payment_method_id", "amount", "currency", "transaction_status", "bank_id"])
    banks = lg.banks().select("bank_id", "bank_name", "bank_type", F.col("country").alias("bank_country"))
    return tx.join(banks, "bank_id", "left").select(
        "transaction_id", "merchant_id", "payment_method_id", "amount", "currency", "transaction_status",
        "bank_id", "bank_name", "bank_type", "bank_country")


def star_enrich_optional(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct attempt with optional bank and failure-code attributes (left joins)."""
    lg = Ledger.of(spark, root)
    att = lg.attempts_by_transaction(["gateway_provider", "attempt_status", "failure_code"])
    tx = lg.transactions(["bank_id"])
    banks = (lg.banks().select("bank_id", "bank_name", "bank_type",
                                                F.col("country").alias("bank_country")))
    fc = (lg.failure_codes().select("failure_code", "failure_category",
                                                     "failure_description", "is_retryable"))
    j = (att.join(tx, "transaction_id", "left").join(banks, "bank_id", "left")
         .join(fc, "failure_code", "left"))
    return j.select("attempt_id", "transaction_id", "gateway_provider", "attempt_status",
                    "failure_code", "bank_id", "bank_name", "bank_type", "bank_country",
                    "failure_category", "failure_description", "is_retryable")


def transaction_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Each current transaction paired with each of its distinct attempts (inner, one-to-many)."""
    lg = Ledger.of(spark, root)
    att = lg.attempts_by_transaction(["attempt_status", "gateway_provider", "attempted_at"])
    tx = lg.transactions(["amount", "transaction_status"])
    return tx.join(att, "transaction_id").select(
        "transaction_id", "attempt_id", "amount", "transaction_status", "attempt_status",
        "gateway_provider", "attempted_at")


def transaction_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Every current transaction with its refunds, or one bare row when it has none."""
    lg = Ledger.of(spark, root)
    tx = lg.transactions(["amount", "transaction_status"])
    rf = lg.refunds().select("transaction_id", "refund_id", "refund_amount", "refund_status",
                             "refund_reason")
    return tx.join(rf, "transaction_id", "left").select(
        "transaction_id", "amount", "transaction_status", "refund_id", "refund_amount",
        "refund_status", "refund_reason")


def settlement_period_join(spark: SparkSession, root: str) -> DataFrame:
    """Settlements matched to their merchant's transactions dated inside the period (inclusive).

    Each settlement is expanded to the calendar months its period touches, so
    the join is an equi-join on merchant and month with the date range as a
    residual filter; a transaction meets only the settlements of its month,
    never every settlement of its merchant.
    """
    lg = Ledger.of(spark, root)
    st = lg.settlements().select("settlement_id", "merchant_id", "settlement_period_start",
                                 "settlement_period_end")
    months = F.sequence(F.trunc("settlement_period_start", "month"),
                        F.trunc("settlement_period_end", "month"), F.expr("INTERVAL 1 MONTH"))
    st_m = st.filter(F.col("settlement_period_start") <= F.col("settlement_period_end")) \
             .withColumn("month", F.explode(months))
    tx = (lg.transactions(["merchant_id", "transaction_status", "amount", "transaction_timestamp"])
          .withColumn("transaction_date", calendar_date("transaction_timestamp"))
          .withColumn("month", F.trunc("transaction_date", "month")))
    j = tx.join(st_m, ["merchant_id", "month"]).filter(
        F.col("transaction_date").between(F.col("settlement_period_start"),
                                          F.col("settlement_period_end")))
    return j.select("settlement_id", "transaction_id", "merchant_id", "transaction_date",
                    "transaction_status", "amount")


def drill_across(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: successful amount and attempt count, each aggregated on its own fact first."""
    lg = Ledger.of(spark, root)
    tx = lg.transactions(["merchant_id", "transaction_status", "amount"])
    amounts = tx.filter(ok()).groupBy("merchant_id").agg(F.sum("amount").alias("total_amount"))
    per_tx = lg.attempts_by_transaction().groupBy("transaction_id").agg(F.count("*").alias("n"))
    attempts = (per_tx.join(tx.select("transaction_id", "merchant_id"), "transaction_id")
                .groupBy("merchant_id").agg(F.sum("n").alias("total_attempts")))
    m = lg.merchants().select("merchant_id", "merchant_name")
    return amounts.join(attempts, "merchant_id").join(m, "merchant_id").select(
        "merchant_id", "merchant_name", F.col("total_amount").cast("decimal(22,2)"),
        F.col("total_attempts").cast("long"))


def dimension_filtered_count(spark: SparkSession, root: str, country: str = "India") -> DataFrame:
    """Current transactions whose merchant is in one country (filtered on the merchant dimension)."""
    lg = Ledger.of(spark, root)
    pre = lg.transactions(["merchant_id"]).groupBy("merchant_id").agg(F.count("*").alias("n"))
    m = lg.merchants().filter(F.col("merchant_country") == country).select("merchant_id")
    return pre.join(m, "merchant_id", "left_semi").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("transaction_count")).select(
        F.lit(country).alias("merchant_country"), "transaction_count")


# --------------------------------------------------------- ledger views -----

def intent_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Each intent's outcome derived from its current transactions."""
    tx = Ledger.of(spark, root).transactions(["payment_intent_id", "transaction_status",
                                           "transaction_timestamp", "amount", "completed_at"])
    return ledger_math.intent_outcome(tx)


def settlement_lines(spark: SparkSession, root: str, fee_rate=ledger_math.FEE_RATE,
                     tax_rate=ledger_math.TAX_RATE) -> DataFrame:
    """Per successful transaction: fee, tax on the fee and net amount."""
    tx = Ledger.of(spark, root).transactions(["merchant_id", "currency", "amount",
                                           "transaction_status", "completed_at"])
    return ledger_math.settlement_lines(tx, fee_rate, tax_rate)


def settlement_rollup(spark: SparkSession, root: str, fee_rate=ledger_math.FEE_RATE,
                      tax_rate=ledger_math.TAX_RATE) -> DataFrame:
    """Monthly merchant settlements recomputed from successful transactions."""
    tx = Ledger.of(spark, root).transactions(["merchant_id", "currency", "amount",
                                           "transaction_status", "completed_at"])
    return ledger_math.settlement_rollup(tx, fee_rate, tax_rate)


def settlement_net_of_deductions(spark: SparkSession, root: str) -> DataFrame:
    """Monthly settlement net of processed refunds (chargebacks are 0.00 without a source)."""
    lg = Ledger.of(spark, root)
    rollup = settlement_rollup(spark, root)
    return ledger_math.settlement_net_of_deductions(rollup, lg.refunds())


def merchant_currency(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's settlement currency."""
    return ledger_math.merchant_currency(Ledger.of(spark, root).merchants())


def settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored settlements against gross recomputed from successful transactions.

    One row per stored settlement and one per recomputed merchant-month that
    was never settled; ``matched`` is true when the difference is zero.
    """
    lg = Ledger.of(spark, root)
    tx = lg.transactions(["merchant_id", "amount", "transaction_status", "completed_at"])
    recomputed = (tx.filter(ok() & F.col("completed_at").isNotNull())
                  .groupBy("merchant_id",
                           F.trunc(F.to_date("completed_at"), "month").alias("settlement_period_start"))
                  .agg(F.sum("amount").alias("recomputed_gross")))
    stored = lg.settlements().select(
        "merchant_id", F.trunc("settlement_period_start", "month").alias("settlement_period_start"),
        "settlement_id", F.col("gross_payment_amount").alias("stored_gross"))
    j = stored.join(recomputed, ["merchant_id", "settlement_period_start"], "full")
    rec = F.coalesce("recomputed_gross", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")
    diff = (F.coalesce("stored_gross", F.lit(0).cast("decimal(14,2)")) - rec).cast("decimal(23,2)")
    return j.select("merchant_id", "settlement_period_start", "settlement_id", "stored_gross",
                    rec.alias("recomputed_gross"), diff.alias("difference"),
                    (diff == 0).alias("matched"))


def merchant_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per merchant: volume, success rate, GMV, refund rate and mean payout delay."""
    lg = Ledger.of(spark, root)
    tx = _by_key(lg.transactions(["merchant_id", "transaction_status", "amount"]), "merchant_id")
    rf = lg.refunds().groupBy("merchant_id").agg(F.count("*").alias("refund_count"))
    st = (lg.settlements().filter(settled() & F.col("settlement_date").isNotNull())
          .groupBy("merchant_id")
          .agg(F.sum(F.datediff("settlement_date", "settlement_period_end")).alias("ds"),
               F.count("*").alias("dn")))
    m = lg.merchants().select("merchant_id", "merchant_name", "merchant_country")
    j = m.join(tx, "merchant_id", "left").join(rf, "merchant_id", "left").join(st, "merchant_id", "left")
    total = F.coalesce("total", F.lit(0)).cast("long")
    n_ok = F.coalesce("ok", F.lit(0)).cast("long")
    refunds = F.coalesce("refund_count", F.lit(0)).cast("long")
    return j.select(
        "merchant_id", "merchant_name", "merchant_country",
        total.alias("total_transactions"), n_ok.alias("successful"),
        pct(n_ok, total).alias("success_rate_pct"),
        F.coalesce("ok_amount", F.lit(0)).cast("decimal(22,2)").alias("gmv"),
        refunds.alias("refund_count"), pct(refunds, n_ok).alias("refund_rate_pct"),
        mean_half_up("ds", "dn", 1).alias("avg_settlement_delay_days"))


def intent_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Checkout funnel per merchant and month of intent creation.

    Counts intents created, those that reached the transaction table, those
    whose transactions include a success, and the stored end states EXPIRED
    and CANCELLED, with the share of created intents that succeeded.
    Transactions are reduced to one flag per intent before joining, so a
    merchant with most of the traffic only inflates map-side aggregates.
    """
    lg = Ledger.of(spark, root)
    per_intent = (lg.transactions(["payment_intent_id", "transaction_status"])
                  .groupBy("payment_intent_id").agg(F.bool_or(ok()).alias("any_ok")))
    intents = lg.intents().select("payment_intent_id", "merchant_id", "intent_status",
                                  F.trunc(F.to_date("created_at"), "month").alias("month"))
    j = intents.join(per_intent, "payment_intent_id", "left")
    g = j.groupBy("merchant_id", "month").agg(
        F.count("*").alias("created"),
        F.count("any_ok").alias("with_transaction"),
        F.count_if(F.col("any_ok")).alias("succeeded"),
        F.count_if(F.col("intent_status") == "EXPIRED").alias("expired"),
        F.count_if(F.col("intent_status") == "CANCELLED").alias("cancelled"))
    return g.select("merchant_id", "month", *[F.col(c).cast("long") for c in
                                              ["created", "with_transaction", "succeeded",
                                               "expired", "cancelled"]],
                    pct("succeeded", "created").alias("conversion_pct"))


def refund_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and p95 hours from completion to refund, and refund to processing.

    Per refund reason and currency, over refunds whose transaction is a
    current successful one with a completion time.
    """
    lg = Ledger.of(spark, root)
    tx = lg.transactions(["transaction_status", "completed_at"]).filter(
        ok() & F.col("completed_at").isNotNull())
    rf = lg.refunds().select("transaction_id", "refund_reason", "currency", "refund_timestamp",
                             "processed_at")
    j = rf.join(tx, "transaction_id")
    to_refund = whole_seconds_between("completed_at", "refund_timestamp") / 3600.0
    to_process = whole_seconds_between("refund_timestamp", "processed_at") / 3600.0
    g = j.groupBy("refund_reason", "currency").agg(
        F.count("*").cast("long").alias("refunds"),
        F.percentile_approx(to_refund, [0.5, 0.95], 10000).alias("a"),
        F.percentile_approx(to_process, [0.5, 0.95], 10000).alias("b"))
    return g.select("refund_reason", "currency", "refunds",
                    F.col("a")[0].alias("p50_hours_to_refund"), F.col("a")[1].alias("p95_hours_to_refund"),
                    F.col("b")[0].alias("p50_hours_to_process"), F.col("b")[1].alias("p95_hours_to_process"))
