"""Hand-computed cases on tiny ledgers built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paylake.plans import checks, metrics, reports
from tests.ledger_builder import T0, att, tx, write_ledger


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_failed_failed_success_intent(spark, tmp_root):
    root = write_ledger(spark, tmp_root, payment_transactions=[
        tx("TXN_1", "PI_1", "FAILED"), tx("TXN_2", "PI_1", "FAILED"), tx("TXN_3", "PI_1", "SUCCESS")])
    assert one(metrics.success_rate(spark, root))[0] == 33.33
    assert one(metrics.completion_rate(spark, root))[0] == 100.0
    assert one(metrics.transaction_retry_rate(spark, root))[0] == 100.0
    assert tuple(one(metrics.retry_summary(spark, root))) == (100.0, 3.0)


def test_latest_version_wins_and_copies_count_once(spark, tmp_root):
    root = write_ledger(spark, tmp_root, payment_transactions=[
        tx("TXN_1", "PI_1", "PENDING", updated=T0),
        tx("TXN_1", "PI_1", "SUCCESS", updated=T0 + dt.timedelta(minutes=1)),
        tx("TXN_2", "PI_2", "FAILED"), tx("TXN_2", "PI_2", "FAILED")])
    assert one(metrics.total_payment_volume(spark, root))[0] == 2
    assert one(metrics.success_rate(spark, root))[0] == 50.0


def test_drill_across_does_not_multiply_amounts(spark, tmp_root):
    root = write_ledger(spark, tmp_root,
                        payment_transactions=[tx("TXN_1", "PI_1", "SUCCESS", amount="100.00")],
                        payment_attempts=[att("ATT_1", "TXN_1", "FAILED", code="FUNDS_SHORT"),
                                          att("ATT_2", "TXN_1", "FAILED", code="FUNDS_SHORT"),
                                          att("ATT_3", "TXN_1", "SUCCESS"),
                                          att("ATT_3", "TXN_1", "SUCCESS")])
    row = one(reports.drill_across(spark, root))
    assert row["total_amount"] == Decimal("100.00") and row["total_attempts"] == 3
    pairs = reports.transaction_attempts(spark, root).collect()
    assert len(pairs) == 3 and all(r["amount"] == Decimal("100.00") for r in pairs)


def test_fees_and_net_of_refunds(spark, tmp_root):
    done = dt.datetime(2024, 6, 10)
    root = write_ledger(spark, tmp_root, payment_transactions=[
        tx("TXN_1", "PI_1", "SUCCESS", amount="1000.00", completed=done)],
        refunds=[("REF_1", "TXN_X", "MER_00001", Decimal("100.00"), "INR", "PROCESSED", "OTHER",
                  done, done + dt.timedelta(hours=3), done, done)])
    line = one(reports.settlement_lines(spark, root))
    assert (line["fee_amount"], line["tax_amount"], line["net_amount"]) == (
        Decimal("20.00"), Decimal("3.60"), Decimal("976.40"))
    net = one(reports.settlement_net_of_deductions(spark, root))
    assert net["net_settlement_amount"] == Decimal("876.40")


def test_line_fees_round_per_line_monthly_fee_once(spark, tmp_root):
    done = dt.datetime(2024, 6, 10)
    rows = [tx(f"TXN_{i}", f"PI_{i}", "SUCCESS", amount="10.25", completed=done) for i in range(3)]
    root = write_ledger(spark, tmp_root, payment_transactions=rows)
    lines = reports.settlement_lines(spark, root).collect()
    assert sum(r["fee_amount"] for r in lines) == Decimal("0.63")
    assert one(reports.settlement_rollup(spark, root))["platform_fee"] == Decimal("0.62")


def test_late_completion_falls_in_next_month_but_joins_its_period(spark, tmp_root):
    start = dt.datetime(2024, 6, 30, 23, 59, 55)
    root = write_ledger(
        spark, tmp_root,
        payment_transactions=[tx("TXN_1", "PI_1", "SUCCESS", ts=start,
                                 completed=dt.datetime(2024, 7, 1, 0, 0, 3))],
        settlements=[("SET_1", "MER_00001", dt.date(2024, 6, 1), dt.date(2024, 6, 30),
                      dt.date(2024, 7, 3), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
                      Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), "SETTLED", T0, T0)])
    assert one(reports.settlement_rollup(spark, root))["settlement_period_start"] == dt.date(2024, 7, 1)
    assert one(reports.settlement_period_join(spark, root))["settlement_id"] == "SET_1"


def test_payout_delay_and_sla(spark, tmp_root):
    def st(sid, paid):
        return (sid, "MER_00001", dt.date(2024, 6, 1), dt.date(2024, 6, 30), paid, Decimal("1.00"),
                Decimal("0"), Decimal("0"), Decimal("0.02"), Decimal("0.00"), Decimal("0.98"),
                "SETTLED", T0, T0)
    root = write_ledger(spark, tmp_root, settlements=[
        st("SET_1", dt.date(2024, 7, 3)), st("SET_2", dt.date(2024, 7, 4)), st("SET_3", None)])
    assert one(metrics.settlement_sla(spark, root))[0] == 33.33
    assert one(metrics.settlement_delay(spark, root))[0] == 3.5


def test_empty_facts_give_zero_counts_and_null_rates(spark, tmp_root):
    root = write_ledger(spark, tmp_root)
    assert one(metrics.total_payment_volume(spark, root))[0] == 0
    assert one(metrics.success_rate(spark, root))[0] is None
    assert one(metrics.refund_rate(spark, root))[0] is None
    assert one(metrics.fraud_refund_rate(spark, root))[0] is None
    assert metrics.gmv(spark, root).count() == 0


def test_first_attempt_tie_takes_lower_id(spark, tmp_root):
    root = write_ledger(spark, tmp_root, payment_attempts=[
        att("ATT_2", "TXN_1", "FAILED", code="FUNDS_SHORT"), att("ATT_1", "TXN_1", "SUCCESS")])
    assert one(metrics.first_attempt_success_rate(spark, root))[0] == 100.0


def test_success_then_cancelled_on_other_method_is_a_switch(spark, tmp_root):
    root = write_ledger(spark, tmp_root, payment_transactions=[
        tx("TXN_1", "PI_1", "SUCCESS", method="PMT_UPI"),
        tx("TXN_2", "PI_1", "CANCELLED", method="PMT_CC")])
    assert tuple(one(metrics.method_switch_summary(spark, root))) == (1, 1, 100.0)


def test_same_name_merchants_group_or_stay_apart(spark, tmp_root):
    m = [("MER_1", "Twin", "food", None, None, "India", dt.date(2024, 1, 1), "LOW", True, T0, T0),
         ("MER_2", "Twin", "food", None, None, "India", dt.date(2024, 1, 1), "LOW", True, T0, T0)]
    root = write_ledger(spark, tmp_root, merchants=m, payment_transactions=[
        tx("TXN_1", "PI_1", "SUCCESS", merchant="MER_1"), tx("TXN_2", "PI_2", "SUCCESS", merchant="MER_2")])
    assert metrics.merchant_success_rate(spark, root).count() == 1
    assert metrics.merchant_refund_rate(spark, root).count() == 2


def test_null_bank_kept_by_optional_join_dropped_by_bank_rate(spark, tmp_root):
    root = write_ledger(spark, tmp_root,
                        payment_transactions=[tx("TXN_1", "PI_1", "SUCCESS", bank=None, method="PMT_W")],
                        payment_attempts=[att("ATT_1", "TXN_1", "SUCCESS")])
    row = one(reports.star_enrich_optional(spark, root))
    assert row["bank_id"] is None and row["bank_name"] is None
    assert metrics.bank_decline_rate(spark, root).count() == 0


def test_intent_without_transactions_is_invisible(spark, tmp_root):
    intents = [("PI_1", "MER_00001", "CUS_00001", Decimal("5.00"), "INR", "EXPIRED", T0, None, T0),
               ("PI_2", "MER_00001", "CUS_00001", Decimal("5.00"), "INR", "FAILED", T0, None, T0)]
    root = write_ledger(spark, tmp_root, payment_intents=intents,
                        payment_transactions=[tx("TXN_1", "PI_2", "FAILED")])
    assert one(metrics.total_intents(spark, root))[0] == 1
    assert one(metrics.dropoff_rate(spark, root))[0] == 100.0


def test_currency_split_by_default_and_added_on_request(spark, tmp_root):
    def st(sid, mer, fee):
        return (sid, mer, dt.date(2024, 6, 1), dt.date(2024, 6, 30), dt.date(2024, 7, 3),
                Decimal("100.00"), Decimal("0"), Decimal("0"), Decimal(fee), Decimal("0"),
                Decimal("0"), "SETTLED", T0, T0)
    m = [("MER_1", "A", "food", None, None, "United States", dt.date(2024, 1, 1), "LOW", True, T0, T0),
         ("MER_2", "B", "food", None, None, "Japan", dt.date(2024, 1, 1), "LOW", True, T0, T0)]
    root = write_ledger(spark, tmp_root, merchants=m,
                        settlements=[st("SET_1", "MER_1", "2.00"), st("SET_2", "MER_2", "3.00")])
    assert metrics.platform_revenue(spark, root).count() == 2
    assert one(metrics.platform_revenue(spark, root, by_currency=False))[1] == Decimal("5.00")


def test_missing_values_are_listed_by_row_and_column(spark, tmp_root):
    root = write_ledger(spark, tmp_root,
                        payment_transactions=[tx("TXN_1", "PI_1", "SUCCESS", customer=None, bank=None),
                                              tx("TXN_2", None, None), tx("TXN_3", "PI_3", "FAILED")],
                        payment_attempts=[att("ATT_1", None, "SUCCESS", latency=None)])
    found = sorted((r.table_name, r.key_value, r.column_name) for r in checks.check_not_null(spark, root).collect())
    # A bank and a latency may be missing.
    assert found == [("payment_attempts", "ATT_1", "transaction_id"),
                     ("payment_transactions", "TXN_1", "customer_id"),
                     ("payment_transactions", "TXN_2", "payment_intent_id"),
                     ("payment_transactions", "TXN_2", "transaction_status")]


def test_gateways_are_ranked_by_their_slow_attempts(spark, tmp_root):
    attempts = [att(f"ATT_{i}", "TXN_1", "SUCCESS", gateway="gw_a", latency=i) for i in range(1, 101)]
    attempts += [att("ATT_B1", "TXN_1", "SUCCESS", gateway="gw_b", latency=500),
                 att("ATT_B2", "TXN_1", "SUCCESS", gateway="gw_b", latency=None),
                 att("ATT_C", "TXN_1", "FAILED", gateway="gw_c", latency=None)]
    root = write_ledger(spark, tmp_root, payment_attempts=attempts)
    assert [tuple(r) for r in metrics.gateway_latency_ranking(spark, root).collect()] == [
        ("gw_b", 2, 500, 500.0, 500.0, 500.0), ("gw_a", 100, 51, 50.0, 95.0, 99.0), ("gw_c", 1, None, None, None, None)]
