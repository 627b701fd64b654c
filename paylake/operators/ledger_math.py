"""Deterministic ledger arithmetic: intent outcomes, fees, tax and monthly settlements.

Fee and tax use exact decimal arithmetic with half-up rounding to cents.
Per-line amounts are rounded per line; a monthly settlement rounds its fee
once on the monthly total, so the two can differ by cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.predicates import ok
from paylake.functions.currency import currency_of


#: Platform fee on gross payment volume, and tax charged on that fee.
FEE_RATE = Decimal("0.02")
TAX_RATE = Decimal("0.18")


def _rate(r) -> Column:
    d = Decimal(str(r))
    return F.lit(d)


def fee_of(amount: Column, fee_rate=FEE_RATE) -> Column:
    """``amount * fee_rate`` rounded half up to cents."""
    return F.round(amount * _rate(fee_rate), 2)


def intent_outcome(tx: DataFrame) -> DataFrame:
    """One row per intent among current transactions.

    ``SUCCEEDED`` when any try succeeded, else ``FAILED``; for succeeded
    intents the winning try is the successful one with the earliest
    ``transaction_timestamp``, then the lower ``transaction_id``.
    """
    win = F.min(F.when(ok(), F.struct("transaction_timestamp", "transaction_id", "amount",
                                    "completed_at"))).alias("win")
    g = tx.groupBy("payment_intent_id").agg(F.count("*").alias("transaction_count"),
                                            F.bool_or(ok()).alias("any_ok"), win)
    return g.select(
        "payment_intent_id", F.col("transaction_count").cast("long"),
        F.when(F.col("any_ok"), "SUCCEEDED").otherwise("FAILED").alias("outcome"),
        F.col("win.transaction_id").alias("winning_transaction_id"),
        F.col("win.amount").alias("winning_amount"),
        F.col("win.completed_at").alias("winning_completed_at"))


def settlement_lines(tx: DataFrame, fee_rate=FEE_RATE, tax_rate=TAX_RATE) -> DataFrame:
    """Per successful, completed transaction: gross, fee, tax on the rounded fee, and net."""
    done = tx.filter(ok() & F.col("completed_at").isNotNull())
    fee = fee_of(F.col("amount"), fee_rate)
    out = done.select(
        "transaction_id", "merchant_id", "currency",
        F.trunc(F.to_date("completed_at"), "month").alias("settlement_period_start"),
        F.col("amount").alias("gross_amount"), fee.alias("fee_amount"))
    out = out.withColumn("tax_amount", F.round(F.col("fee_amount") * _rate(tax_rate), 2))
    return out.select(
        "transaction_id", "merchant_id", "currency", "settlement_period_start",
        F.col("gross_amount").cast("decimal(12,2)"),
        F.col("fee_amount").cast("decimal(12,2)"),
        F.col("tax_amount").cast("decimal(12,2)"),
        (F.col("gross_amount") - F.col("fee_amount") - F.col("tax_amount"))
        .cast("decimal(12,2)").alias("net_amount"))


def settlement_rollup(tx: DataFrame, fee_rate=FEE_RATE, tax_rate=TAX_RATE) -> DataFrame:
    """Monthly merchant settlements recomputed from successful, completed transactions.

    Grouped by merchant, currency and the calendar month of ``completed_at``;
    the fee is taken on the monthly gross and the tax on that fee.
    """
    done = tx.filter(ok() & F.col("completed_at").isNotNull())
    month = F.trunc(F.to_date("completed_at"), "month")
    g = (done.groupBy("merchant_id", "currency", month.alias("settlement_period_start"))
         .agg(F.count("*").alias("transaction_count"),
              F.sum("amount").alias("gross")))
    g = g.withColumn("fee", fee_of(F.col("gross"), fee_rate))
    g = g.withColumn("tax", F.round(F.col("fee") * _rate(tax_rate), 2))
    return g.select(
        "merchant_id", "currency", "settlement_period_start",
        F.last_day("settlement_period_start").alias("settlement_period_end"),
        F.col("transaction_count").cast("long"),
        F.col("gross").cast("decimal(14,2)").alias("gross_payment_amount"),
        F.col("fee").cast("decimal(14,2)").alias("platform_fee"),
        F.col("tax").cast("decimal(14,2)").alias("tax_amount"),
        (F.col("gross") - F.col("fee") - F.col("tax")).cast("decimal(14,2)")
        .alias("net_settlement_amount"))


def settlement_net_of_deductions(rollup: DataFrame, refunds: DataFrame,
                                 chargebacks: DataFrame | None = None) -> DataFrame:
    """Monthly settlement net of processed refunds and chargebacks.

    Refunds with status ``PROCESSED`` are deducted in the calendar month of
    ``processed_at``. ``chargebacks`` (merchant_id, currency,
    settlement_period_start, chargeback_deductions) is optional; without it
    chargebacks are 0.00. Each side is aggregated to merchant-month before a
    full outer join, and a missing side counts as zero.
    """
    key = ["merchant_id", "currency", "settlement_period_start"]
    processed = (refunds.filter((F.col("refund_status") == "PROCESSED")
                                & F.col("processed_at").isNotNull())
                 .groupBy("merchant_id", "currency",
                          F.trunc(F.to_date("processed_at"), "month").alias("settlement_period_start"))
                 .agg(F.sum("refund_amount").alias("refund_deductions")))
    base = rollup.select(*key, "gross_payment_amount", "platform_fee", "tax_amount")
    joined = base.join(processed, key, "full")
    if chargebacks is not None:
        joined = joined.join(chargebacks.groupBy(*key).agg(
            F.sum("chargeback_deductions").alias("chargeback_deductions")), key, "full")
    else:
        joined = joined.withColumn("chargeback_deductions", F.lit(None).cast("decimal(14,2)"))
    zero = F.lit(Decimal("0.00"))
    cols = {c: F.coalesce(F.col(c), zero).cast("decimal(14,2)")
            for c in ["gross_payment_amount", "refund_deductions", "chargeback_deductions",
                      "platform_fee", "tax_amount"]}
    out = joined.select(*key, *[v.alias(k) for k, v in cols.items()])
    net = (F.col("gross_payment_amount") - F.col("refund_deductions")
           - F.col("chargeback_deductions") - F.col("platform_fee") - F.col("tax_amount"))
    return out.withColumn("net_settlement_amount", net.cast("decimal(14,2)"))


def merchant_currency(merchants: DataFrame) -> DataFrame:
    """Each merchant's settlement currency, from its country (exact match; else NULL)."""
    return merchants.select("merchant_id", "merchant_country",
                            currency_of("merchant_country").alias("currency"))
