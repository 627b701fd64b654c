"""Declared schemas of the ten ledger tables and the documentation tables.

Reading with a declared schema means a table never silently changes type
between snapshots, and the scan only decodes what each plan asks for.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D12 = T.DecimalType(12, 2)
D14 = T.DecimalType(14, 2)
B = T.BooleanType()
DATE = T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEDGER_SCHEMAS: dict[str, T.StructType] = {
    "payment_methods": _schema(
        ("payment_method_id", S), ("method_name", S), ("method_group", S), ("is_active", B)),
    "banks": _schema(
        ("bank_id", S), ("bank_name", S), ("bank_type", S), ("country", S), ("is_active", B)),
    "failure_codes": _schema(
        ("failure_code", S), ("failure_category", S), ("failure_description", S),
        ("is_retryable", B), ("created_at", TS)),
    "merchants": _schema(
        ("merchant_id", S), ("merchant_name", S), ("merchant_category", S),
        ("merchant_city", S), ("merchant_state", S), ("merchant_country", S),
        ("onboarding_date", DATE), ("risk_tier", S), ("is_active", B),
        ("created_at", TS), ("updated_at", TS)),
    "customers": _schema(
        ("customer_id", S), ("customer_city", S), ("customer_state", S),
        ("customer_country", S), ("customer_segment", S), ("created_at", TS), ("updated_at", TS)),
    "payment_intents": _schema(
        ("payment_intent_id", S), ("merchant_id", S), ("customer_id", S),
        ("requested_amount", D12), ("currency", S), ("intent_status", S),
        ("created_at", TS), ("expires_at", TS), ("updated_at", TS)),
    "payment_transactions": _schema(
        ("transaction_id", S), ("payment_intent_id", S), ("merchant_id", S), ("customer_id", S),
        ("payment_method_id", S), ("bank_id", S), ("amount", D12), ("currency", S),
        ("transaction_status", S), ("transaction_timestamp", TS), ("completed_at", TS),
        ("created_at", TS), ("updated_at", TS)),
    "payment_attempts": _schema(
        ("attempt_id", S), ("transaction_id", S), ("gateway_provider", S), ("attempt_status", S),
        ("failure_code", S), ("latency_ms", T.IntegerType()), ("attempted_at", TS), ("created_at", TS)),
    "refunds": _schema(
        ("refund_id", S), ("transaction_id", S), ("merchant_id", S), ("refund_amount", D12),
        ("currency", S), ("refund_status", S), ("refund_reason", S), ("refund_timestamp", TS),
        ("processed_at", TS), ("created_at", TS), ("updated_at", TS)),
    "settlements": _schema(
        ("settlement_id", S), ("merchant_id", S), ("settlement_period_start", DATE),
        ("settlement_period_end", DATE), ("settlement_date", DATE),
        ("gross_payment_amount", D14), ("refund_deductions", D14), ("chargeback_deductions", D14),
        ("platform_fee", D14), ("tax_amount", D14), ("net_settlement_amount", D14),
        ("settlement_status", S), ("created_at", TS), ("updated_at", TS)),
}

#: Parent tables first, so that references resolve as each table lands.
LOAD_ORDER = [
    "payment_methods", "banks", "failure_codes", "merchants", "customers",
    "payment_intents", "payment_transactions", "payment_attempts", "refunds", "settlements",
]

#: Primary key of each ledger table.
PRIMARY_KEYS = {
    "payment_methods": "payment_method_id",
    "banks": "bank_id",
    "failure_codes": "failure_code",
    "merchants": "merchant_id",
    "customers": "customer_id",
    "payment_intents": "payment_intent_id",
    "payment_transactions": "transaction_id",
    "payment_attempts": "attempt_id",
    "refunds": "refund_id",
    "settlements": "settlement_id",
}

#: Columns that may hold NULL; every other ledger column is required.
NULLABLE_COLUMNS = {
    "merchant_city", "merchant_state", "customer_city", "customer_state", "expires_at",
    "bank_id", "completed_at", "failure_code", "latency_ms", "processed_at", "settlement_date",
}

DOC_SCHEMAS: dict[str, T.StructType] = {
    "semantic_docs": _schema(("source", S), ("document_type", S), ("text", S)),
    "retrieval_cases": _schema(("case_id", T.LongType()), ("question", S), ("expected_topic", S)),
    "embeddings": _schema(("vec_id", T.LongType()), ("embedding", T.ArrayType(T.FloatType())),
                          ("label", T.IntegerType())),
}

ALL_SCHEMAS = {**LEDGER_SCHEMAS, **DOC_SCHEMAS}
