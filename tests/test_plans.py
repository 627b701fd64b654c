"""Physical-plan properties: pruned scans, partition filters, broadcast lookups, JVM-only metrics."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from paylake.operators.star import dim_date
from paylake.plans import metrics, refresh, reports
from paylake.sources.ledger import Ledger
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(metrics.success_rate(spark, str(data_dir() / "sf0.01")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas == ["ReadSchema: struct<transaction_id:string,transaction_status:string,"
                       "updated_at:timestamp_ntz>"]


def test_fixed_lookups_are_broadcast(spark):
    text = plan_text(reports.method_group_slice(spark, str(data_dir() / "sf0.01")))
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(method_group), EqualTo(method_group,CARD)" in text


@pytest.mark.parametrize("query", [metrics.success_rate, metrics.bank_decline_rate,
                                   metrics.merchant_refund_rate, reports.drill_across,
                                   reports.settlement_period_join, reports.monthly_gmv])
def test_metrics_stay_in_the_jvm(spark, query):
    text = plan_text(query(spark, str(data_dir() / "sf0.01")))
    assert "Python" not in text and "ArrowEval" not in text


def test_country_gmv_prunes_currency_partitions_of_curated_facts(spark, tmp_path):
    root = str(data_dir() / "sf0.001")
    cur = str(tmp_path / "curated")
    refresh.curated_star_refresh(spark, root, cur, database="curated_plans")
    lg = Ledger(spark, root, curated_root=cur)
    text = plan_text(reports.country_gmv(spark, lg, country="India"))
    assert "PartitionFilters: [isnotnull(currency_folder" in text and "(currency_folder#" in text
    assert reports.country_gmv(spark, lg).first().gmv == reports.country_gmv(spark, root).first().gmv


def test_calendar_attributes(spark):
    rows = {r.full_date: r for r in dim_date(spark, "2024-06-29", "2024-07-01").collect()}
    sat, sun, mon = (rows[dt.date(2024, 6, d)] if d < 31 else None for d in (29, 30, 31))
    assert (sat.day_of_week, sat.day_name, sat.is_weekend) == (7, "Saturday", True)
    assert (sun.day_of_week, sun.is_weekend, sun.date_key) == (1, True, 20240630)
    mon = rows[dt.date(2024, 7, 1)]
    assert (mon.is_weekend, mon.month_name, mon.quarter, mon.week_of_year) == (False, "July", 3, 27)
    assert len(rows) == 3


def test_refund_lag_percentiles_counts_match(spark):
    root = str(data_dir() / "sf0.01")
    lg = Ledger(spark, root)
    ok = lg.transactions(["transaction_status", "completed_at"]).filter(
        "transaction_status = 'SUCCESS' AND completed_at IS NOT NULL")
    expected = lg.refunds().join(ok, "transaction_id").groupBy("refund_reason", "currency").count()
    got = reports.refund_lag_percentiles(spark, root)
    assert sorted((r.refund_reason, r.currency, r.refunds) for r in got.collect()) == sorted(
        (r.refund_reason, r.currency, r["count"]) for r in expected.collect())
    assert all(r.p50_hours_to_refund <= r.p95_hours_to_refund for r in got.collect())


def test_results_do_not_depend_on_session_zone(spark, tmp_path):
    from paylake.plans import refresh as rf
    from paylake.streaming import jobs

    root = str(data_dir() / "sf0.01")
    base_facts = sorted(tuple(r) for r in rf.fact_refunds(spark, root, str(tmp_path / "a")).select(
        "refund_id", "refund_processing_time_seconds").collect())
    base_hours = jobs.gateway_health_stream(spark, root, str(tmp_path / "h1"), str(tmp_path / "c1"))
    base_hours = sorted(tuple(r) for r in base_hours.collect())
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        facts = sorted(tuple(r) for r in rf.fact_refunds(spark, root, str(tmp_path / "b")).select(
            "refund_id", "refund_processing_time_seconds").collect())
        hours = jobs.gateway_health_stream(spark, root, str(tmp_path / "h2"), str(tmp_path / "c2"))
        hours = sorted(tuple(r) for r in hours.collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        facts_ny = sorted(tuple(r) for r in rf.fact_refunds(spark, root, str(tmp_path / "c")).select(
            "refund_id", "refund_processing_time_seconds").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert facts == base_facts == facts_ny
    assert hours == base_hours
