"""Follow-up jobs of finance and support: statements, payouts, double charges, outages, retention."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.currency import currency_of
from paylake.functions.dates import calendar_date
from paylake.functions.predicates import bad, ok, settled
from paylake.functions.rates import pct
from paylake.operators.running import running_sum
from paylake.sources.ledger import Ledger


def merchant_statement(spark: SparkSession, root: str) -> DataFrame:
    """Every payment, refund, fee, tax, chargeback and payout of a merchant, with the balance owed after it.

    Amounts are signed from the merchant's side and kept apart by currency;
    entries of zero are left out.
    """
    lg = Ledger.of(spark, root)

    def entry(kind, reference, at, amount):
        return F.struct(at.alias("entry_at"), F.lit(kind).alias("entry_type"),
                        F.col(reference).alias("reference_id"),
                        amount.cast("decimal(14,2)").alias("amount"))

    tx = lg.transactions(["merchant_id", "currency", "transaction_status", "amount", "completed_at"])
    paid = tx.filter(ok() & F.col("completed_at").isNotNull()).select(
        "merchant_id", "currency",
        entry("PAYMENT", "transaction_id", F.col("completed_at"), F.col("amount")).alias("e"))
    refunds = lg.refunds().filter((F.col("refund_status") == "PROCESSED") & F.col("processed_at").isNotNull()) \
        .select("merchant_id", "currency",
                entry("REFUND", "refund_id", F.col("processed_at"), -F.col("refund_amount")).alias("e"))
    paid_at = F.col("settlement_date").cast("timestamp_ntz")
    parts = {"FEE": "platform_fee", "TAX": "tax_amount", "CHARGEBACK": "chargeback_deductions",
             "PAYOUT": "net_settlement_amount"}
    currencies = lg.merchants().select("merchant_id", currency_of("merchant_country").alias("currency"))
    payouts = (lg.settlements().filter(settled() & F.col("settlement_date").isNotNull())
               .join(currencies, "merchant_id", "left")
               .select("merchant_id", "currency", F.explode(F.array(*[
                   entry(kind, "settlement_id", paid_at, -F.col(c)) for kind, c in parts.items()])).alias("e")))
    entries = paid.unionByName(refunds).unionByName(payouts) \
        .select("merchant_id", "currency", "e.*").filter("amount <> 0")
    return running_sum(entries, ["merchant_id", "currency"], ["entry_at", "entry_type", "reference_id"],
                       F.to_date("entry_at"), F.col("amount"), "balance") \
        .withColumn("balance", F.col("balance").cast("decimal(24,2)"))


def settlement_payout_calendar(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """When each settlement should be paid by its merchant's usual delay, and how late it is.

    Merchants never paid so far take the mean delay of all. Unpaid settlements
    are judged at ``as_of``, by default the last payout date on record.
    """
    st = Ledger.of(spark, root).settlements()
    paid = settled() & F.col("settlement_date").isNotNull()
    delays = st.filter(paid).select("merchant_id", "settlement_date", F.datediff(
        "settlement_date", "settlement_period_end").cast("long").alias("delay"))
    over = F.pmod(F.sum("delay"), F.count("delay"))
    whole_days = (F.call_function("div", F.sum("delay") - over, F.count("delay"))
                  + F.when(over > 0, 1).otherwise(0)).cast("int")
    usual = delays.groupBy("merchant_id").agg(whole_days.alias("own_delay"))
    overall = delays.agg(whole_days).scalar()
    today = F.lit(as_of) if as_of else delays.agg(F.max("settlement_date")).scalar()
    expected = F.date_add("settlement_period_end", F.col("expected_delay_days"))
    late = F.datediff(F.coalesce("payout_date", "today"), "expected_payout_date")
    return (st.join(usual, "merchant_id", "left")
            .withColumn("expected_delay_days", F.coalesce("own_delay", overall))
            .withColumn("expected_payout_date", expected)
            .withColumn("payout_date", F.when(paid, F.col("settlement_date")))
            .withColumn("today", today)
            .withColumn("days_late", F.when(late.isNotNull(), F.greatest(late, F.lit(0))))
            .select("settlement_id", "merchant_id", "settlement_period_start", "settlement_period_end",
                    "expected_delay_days", "expected_payout_date", "payout_date", "days_late",
                    (F.col("days_late") > 0).alias("is_late")))


def double_charge_review(spark: SparkSession, root: str, window_minutes: int = 30) -> DataFrame:
    """Customers charged the same amount by the same merchant again within minutes, and what to return.

    Charges follow one another in a series while each comes within
    ``window_minutes`` of the one before, in whatever checkout.
    """
    lg = Ledger.of(spark, root)
    same = ["customer_id", "merchant_id", "currency", "amount"]
    charges = lg.transactions([*same, "payment_intent_id", "transaction_status", "transaction_timestamp"]) \
        .filter(ok())
    at, wait = F.col("transaction_timestamp"), F.make_dt_interval(mins=F.lit(window_minutes))
    w = Window.partitionBy(*same).orderBy("transaction_timestamp", "transaction_id")
    follows = F.coalesce(at <= F.lag(at).over(w) + wait, F.lit(False))
    followed = F.coalesce(F.lead(at).over(w) <= at + wait, F.lit(False))
    first = F.last(F.when(~F.col("follows"), F.col("transaction_id")), ignorenulls=True)
    repeated = (charges.withColumn("follows", follows).withColumn("followed", followed)
                .withColumn("first_transaction_id", first.over(w)).filter("follows OR followed"))
    returned = lg.refunds().filter("refund_status = 'PROCESSED'").groupBy("transaction_id") \
        .agg(F.sum("refund_amount").alias("returned"))
    series = repeated.join(returned, "transaction_id", "left").groupBy("first_transaction_id", *same).agg(
        F.min(at).alias("first_charged_at"), F.max(at).alias("last_charged_at"),
        F.count("*").alias("charge_count"), F.countDistinct("payment_intent_id").alias("intent_count"),
        F.coalesce(F.sum("returned"), F.lit(Decimal("0.00"))).cast("decimal(22,2)").alias("refunded_amount"))
    owed = F.col("amount") * (F.col("charge_count") - 1).cast("decimal(10,0)") - F.col("refunded_amount")
    return series.withColumn("amount_to_return",
                             F.greatest(owed, F.lit(Decimal("0.00"))).cast("decimal(24,2)"))


def gateway_outages(spark: SparkSession, root: str, min_failures: int = 5) -> DataFrame:
    """Unbroken series of failed attempts at a gateway, from ``min_failures`` on, and when it recovered.

    A success closes a series; failures with the same number of successes
    before them belong together.
    """
    att = Ledger.of(spark, root).attempts(
        ["attempt_id", "transaction_id", "gateway_provider", "attempt_status", "attempted_at"])
    success = F.col("attempt_status") == "SUCCESS"
    hour = F.datediff(calendar_date("attempted_at"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("attempted_at")
    counted = running_sum(att.filter(success | bad()), ["gateway_provider"], ["attempted_at", "attempt_id"],
                          hour, success.cast("long"), "successes")
    series = counted.withColumn("series", F.col("successes") - success.cast("long"))
    found = series.groupBy("gateway_provider", "series").agg(
        F.min(F.when(bad(), F.struct("attempted_at", "attempt_id"))).alias("first"),
        F.max(F.when(bad(), F.col("attempted_at"))).alias("ended_at"),
        F.count_if(bad()).alias("failures"), F.count_if(F.col("attempt_status") == "TIMEOUT").alias("timeouts"),
        F.countDistinct(F.when(bad(), F.col("transaction_id"))).alias("transactions"),
        F.max(F.when(success, F.col("attempted_at"))).alias("recovered_at"))
    return found.filter(F.col("failures") >= min_failures).select(
        "gateway_provider", F.col("first.attempt_id").alias("first_attempt_id"),
        F.col("first.attempted_at").alias("started_at"), "ended_at", "failures", "timeouts",
        "transactions", "recovered_at")


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first paid in a month, how many paid in each month since."""
    tx = Ledger.of(spark, root).transactions(["customer_id", "transaction_status", "transaction_timestamp"])
    active = tx.filter(ok() & F.col("customer_id").isNotNull()).select(
        "customer_id", F.trunc(calendar_date("transaction_timestamp"), "month").alias("month")).distinct()
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    returning = cohorts.groupBy("cohort_month", "month").agg(F.count("*").alias("active_customers"))
    # From here on there is one row per pair of months.
    last = returning.agg(F.max("month")).scalar()
    grid = (returning.filter("month = cohort_month")
            .select("cohort_month", F.col("active_customers").alias("cohort_size"), last.alias("last_month"))
            .select("cohort_month", "cohort_size", F.explode(F.sequence(
                "cohort_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    count = F.coalesce("active_customers", F.lit(0))
    return grid.join(returning, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", count.alias("active_customers"), pct(count, F.col("cohort_size")).alias("retention_pct"))


def settlement_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Payments never settled or settled twice, lines that contradict their payment, and settlements unlike their lines.

    One row per finding. Checks that meet a missing row or value find nothing.
    """
    lg = Ledger.of(spark, root)
    lines = (lg.table("settlement_transactions").select("settlement_id", "transaction_id", "gross_amount")
             .dropDuplicates(["transaction_id", "settlement_id"]))
    tx = lg.transactions(["transaction_status", "merchant_id", "completed_at", "amount"]).withColumn("tx_known", F.lit(True))
    periods = lg.settlements().select("settlement_id", F.col("merchant_id").alias("settled_merchant"),
                                      "settlement_period_start", "settlement_period_end", F.lit(True).alias("known"))
    # Lines and payments meet once; a payment without a line keeps its row.
    again = F.count("*").over(Window.partitionBy("transaction_id")) > 1
    met = (lines.select("*", again.alias("again"), F.lit(True).alias("line")).join(tx, "transaction_id", "full_outer")
           .join(periods, "settlement_id", "left"))

    line, day = F.col("line").isNotNull(), F.to_date("completed_at")
    nothing = F.lit(None).cast("decimal(23,2)")
    rules = {
        "unknown_settlement": line & F.col("known").isNull(),
        "unknown_transaction": line & F.col("tx_known").isNull(),
        "not_successful": line & ~ok(),
        "other_merchant": line & (F.col("merchant_id") != F.col("settled_merchant")),
        "outside_period": line & ((day < F.col("settlement_period_start")) | (day > F.col("settlement_period_end"))),
        "amount_differs": line & (F.col("gross_amount") != F.col("amount")),
        "settled_twice": line & F.col("again"),
        "unsettled": ~line & ok() & F.col("completed_at").isNotNull(),
    }
    excess = (F.col("gross_amount") - F.col("amount")).cast("decimal(23,2)")
    found = F.array(*[F.when(rule, F.struct(F.lit(name).alias("finding"),
                                            (excess if name == "amount_differs" else nothing).alias("difference")))
                      for name, rule in rules.items()])
    by_line = met.select("settlement_id", "transaction_id", F.explode(F.filter(found, lambda f: f.isNotNull())).alias("f"))

    totals = lines.groupBy("settlement_id").agg(F.sum("gross_amount").alias("total"))
    missing = F.col("gross_payment_amount") - F.coalesce("total", F.lit(0))
    by_settlement = (lg.settlements().join(totals, "settlement_id", "left").filter(missing != 0)
                     .select(F.lit("gross_differs").alias("finding"), "settlement_id", F.lit(None).cast("string").alias("transaction_id"),
                             missing.cast("decimal(23,2)").alias("difference")))
    return by_line.select("f.finding", "settlement_id", "transaction_id", "f.difference").unionByName(by_settlement)
