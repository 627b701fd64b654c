"""Invariants that hold on any data, and planted defects that each rule must find."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paylake.plans import checks, metrics
from tests.conftest import data_dir
from tests.ledger_builder import T0, att, tx, write_ledger


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completion_never_below_success(spark, folder):
    root = str(data_dir() / folder)
    assert metrics.completion_rate(spark, root).first()[0] >= metrics.success_rate(spark, root).first()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shares_add_to_one_hundred(spark, folder):
    root = str(data_dir() / folder)
    per_country = metrics.method_preference_by_country(spark, root).groupBy("merchant_country").agg(
        F.sum("pct_of_country").alias("s")).collect()
    assert all(abs(r.s - 100) <= 0.01 * 5 for r in per_country)
    total = metrics.failure_category_distribution(spark, root).agg(F.sum("pct_of_total")).first()[0]
    assert abs(total - 100) <= 0.01 * 6


def test_each_rule_finds_exactly_its_planted_defect(spark, tmp_root):
    good_intent = ("PI_1", "MER_00001", "CUS_00001", Decimal("100.00"), "INR", "SUCCEEDED", T0, None, T0)
    bad = {
        # Made-up defects, one per rule, planted for the test.
        "payment_intents": [good_intent,
                            ("PI_2", "MER_00001", "CUS_00001", Decimal("0.00"), "INR", "FAILED", T0, None, T0),
                            ("PI_3", "MER_09999", "CUS_00001", Decimal("5.00"), "INR", "Failed", T0, None, T0)],
        "payment_transactions": [tx("TXN_1", "PI_1", "SUCCESS"), tx("TXN_2", "PI_2", "SUCCESS"),
                                 tx("TXN_3", "PI_2", "SUCCESS", currency="USD")],
        "payment_attempts": [att("ATT_1", "TXN_1", "SUCCESS", code="FUNDS_SHORT"),
                             att("ATT_2", "TXN_2", "FAILED", code=None)],
        "refunds": [("REF_1", "TXN_1", "MER_00001", Decimal("40.00"), "INR", "PROCESSED", "OTHER",
                     T0, T0, T0, T0)],
        "settlements": [("SET_1", "MER_00001", dt.date(2024, 6, 2), dt.date(2024, 6, 30), None,
                         Decimal("100.00"), Decimal("0"), Decimal("0"), Decimal("2.00"),
                         Decimal("0.36"), Decimal("97.64"), "SETTLED", T0, T0)],
    }
    root = write_ledger(spark, tmp_root, **bad)
    found = {name: sorted(tuple(r) for r in rule(spark, root).collect())
             for name, rule in checks.RULES.items()}
    assert found["check_primary_key"] == []
    assert found["check_not_null"] == []
    assert found["check_domain"] == [("payment_intents", "intent_status", "PI_3", "Failed")]
    assert found["check_range"] == [("payment_intents", "requested_amount", "PI_2", "0.00")]
    assert found["check_foreign_key"] == [("payment_intents", "merchant_id", "PI_3", "MER_09999")]
    assert found["check_single_success"] == [("payment_transactions", "multiple_success", "PI_2", 2)]
    assert found["check_refunds"] == [("refunds", "refund_amount_mismatch", "REF_1")]
    assert found["check_currency"] == [("payment_transactions", "TXN_3", "USD", "INR")]
    assert found["check_failure_code"] == [("payment_attempts", "failure_without_code", "ATT_2"),
                                           ("payment_attempts", "success_with_code", "ATT_1")]
    assert found["check_intent_status"] == [("payment_intents", "intent_status_mismatch", "PI_2",
                                             "FAILED", "SUCCEEDED")]
    assert found["check_settlements"] == [("settlements", "period_not_calendar_month", "SET_1")]
