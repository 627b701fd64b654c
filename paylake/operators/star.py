"""The curated star schema: six dimensions and four facts.

Facts keep one row per source entity: transactions at their latest version,
attempts once per delivery, refunds and settlements as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.currency import currency_of
from paylake.functions.dates import calendar_date, date_key, day_name, is_weekend, month_name
from paylake.functions.dates import whole_seconds_between
from paylake.sources.ledger import Ledger


def dim_merchant(merchants: DataFrame) -> DataFrame:
    """Descriptive merchant columns, one row per merchant; inactive merchants stay."""
    return merchants.select("merchant_id", "merchant_name", "merchant_category", "merchant_city",
                            "merchant_state", "merchant_country", "risk_tier", "onboarding_date",
                            "is_active")


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customer location and segment, one row per customer."""
    return customers.select("customer_id", "customer_city", "customer_state", "customer_country",
                            "customer_segment")


def dim_payment_method(methods: DataFrame) -> DataFrame:
    """Method name and group, one row per payment method."""
    return methods.select("payment_method_id", "method_name", "method_group")


def dim_bank(banks: DataFrame) -> DataFrame:
    """Bank name and type, with the bank's country as ``bank_country``."""
    return banks.select("bank_id", "bank_name", "bank_type", F.col("country").alias("bank_country"))


def dim_failure_code(codes: DataFrame) -> DataFrame:
    """Failure category, description and retryability, one row per code."""
    return codes.select("failure_code", "failure_category", "failure_description", "is_retryable")


def calendar_attributes(d) -> list:
    """Calendar columns derived from a date column."""
    d = F.col(d) if isinstance(d, str) else d
    return [
        date_key(d).alias("date_key"), d.alias("full_date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        month_name(d).alias("month_name"), F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"), day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    ]


def dim_date(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive (Sunday is day 1)."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))))).alias("d"))
    return days.select(*calendar_attributes("d"))


def dim_date_spanning(spark: SparkSession, dated: list[tuple[DataFrame, str]]) -> DataFrame:
    """A calendar covering every date found in the given (frame, date column) pairs.

    The bounds come from one min/max aggregate per input, so no fact row is
    lost to a calendar that stops too early.
    """
    bounds = None
    for df, col in dated:
        b = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
        bounds = b if bounds is None else bounds.unionByName(b)
    span = bounds.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.select(*calendar_attributes("d"))


TX_COLUMNS = ["transaction_id", "payment_intent_id", "merchant_id", "customer_id",
              "payment_method_id", "bank_id", "amount", "currency", "transaction_status",
              "transaction_timestamp", "completed_at"]


def fact_transactions(lg: Ledger) -> DataFrame:
    """Current transactions with their intent's status, processing seconds and date key."""
    tx = lg.transactions(TX_COLUMNS)
    intents = lg.intents().select("payment_intent_id", "intent_status")
    j = tx.join(intents, "payment_intent_id", "left")
    d = calendar_date("transaction_timestamp")
    return j.select(
        "transaction_id", "payment_intent_id", "merchant_id", "customer_id", "payment_method_id",
        "bank_id", "amount", "currency", "transaction_status", "intent_status",
        "transaction_timestamp", "completed_at",
        whole_seconds_between("transaction_timestamp", "completed_at").alias("processing_time_seconds"),
        d.alias("transaction_date"), date_key(d).alias("date_key"))


def fact_attempts(lg: Ledger) -> DataFrame:
    """Distinct attempts carrying their transaction's intent, parties, method, bank and currency."""
    att = lg.attempts_by_transaction(["gateway_provider", "attempt_status", "failure_code",
                                      "latency_ms", "attempted_at"])
    tx = lg.transactions(["payment_intent_id", "merchant_id", "customer_id", "payment_method_id",
                          "bank_id", "currency"])
    j = att.join(tx, "transaction_id", "left")
    d = calendar_date("attempted_at")
    return j.select(
        "attempt_id", "transaction_id", "payment_intent_id", "merchant_id", "customer_id",
        "payment_method_id", "bank_id", "gateway_provider", "attempt_status", "failure_code",
        "latency_ms", "currency", "attempted_at", d.alias("attempt_date"),
        date_key(d).alias("date_key"))


def fact_refunds(lg: Ledger) -> DataFrame:
    """Refunds with processing seconds and the refund date key."""
    rf = lg.refunds()
    d = calendar_date("refund_timestamp")
    return rf.select(
        "refund_id", "transaction_id", "merchant_id", "refund_amount", "currency", "refund_status",
        "refund_reason", "refund_timestamp", "processed_at",
        whole_seconds_between("refund_timestamp", "processed_at")
        .alias("refund_processing_time_seconds"),
        d.alias("refund_date"), date_key(d).alias("date_key"))


def fact_settlements(lg: Ledger) -> DataFrame:
    """Settlements with payout delay, payout date key and the merchant's currency."""
    st = lg.settlements()
    cur = lg.merchants().select("merchant_id", currency_of("merchant_country").alias("currency"))
    # Merchant ids are unique, so the left join never multiplies a settlement.
    j = st.join(cur, "merchant_id", "left")
    return j.select(
        "settlement_id", "merchant_id", "settlement_period_start", "settlement_period_end",
        "settlement_date", "gross_payment_amount", "refund_deductions", "chargeback_deductions",
        "platform_fee", "tax_amount", "net_settlement_amount", "settlement_status",
        F.datediff("settlement_date", "settlement_period_end").cast("int").alias("settlement_delay_days"),
        date_key("settlement_date").alias("date_key"), "currency")
