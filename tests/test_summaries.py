"""Daily summaries answer every range of days within their stated error."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from paylake.plans import summaries
from tests.conftest import data_dir


def assert_percentile(values, share, reported):
    """The reported value lies within 1% of the positions, or one position, of the exact one."""
    exact = max(1, math.ceil(share * len(values)))
    low = sum(v < reported for v in values) + 1
    high = sum(v <= reported for v in values)
    allowed = max(1, 0.01 * len(values))
    assert reported in values and low - allowed <= exact <= high + allowed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_trend(spark, folder, tmp_root):
    root = str(data_dir() / folder)
    rows = {r.attempt_id: r for r in spark.read.parquet(f"{root}/payment_attempts.parquet").collect()}
    values = defaultdict(list)
    for r in rows.values():
        if r.latency_ms is not None and r.attempted_at is not None:
            values[r.gateway_provider, r.attempted_at.date()].append(r.latency_ms)
    found = {(r.gateway_provider, r.day): r for r in summaries.gateway_latency_trend(spark, root, tmp_root).collect()}
    assert set(found) == set(values)
    for (gateway, day), r in found.items():
        before = [v for n in range(1, 29) for v in values.get((gateway, day - timedelta(n)), [])]
        assert (r.measured, r.baseline_measured) == (len(values[gateway, day]), len(before))
        assert_percentile(values[gateway, day], 0.5, r.p50_latency_ms)
        assert_percentile(values[gateway, day], 0.95, r.p95_latency_ms)
        if before:
            assert_percentile(before, 0.5, r.baseline_p50_latency_ms)
            assert_percentile(before, 0.95, r.baseline_p95_latency_ms)
        else:
            assert r.baseline_p50_latency_ms is None and r.baseline_p95_latency_ms is None

    # Any range, and again after the later half was summarised anew.
    first, last, middle = date(2024, 8, 3), date(2025, 2, 17), date(2024, 12, 1)
    days = summaries.store_latencies(spark, root, tmp_root, since=middle)
    assert days.count() == len(values)
    for r in summaries.latencies_between(days, first, last).collect():
        wanted = [v for (g, d), part in values.items() if g == r.gateway_provider and first <= d <= last for v in part]
        assert r.measured == len(wanted)
        for share in (50, 95, 99):
            assert_percentile(wanted, share / 100, r[f"p{share}_latency_ms"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_customers(spark, folder, tmp_root):
    root = str(data_dir() / folder)
    active = defaultdict(set)
    for r in spark.read.parquet(f"{root}/payment_transactions.parquet").collect():
        if r.transaction_timestamp is not None and r.customer_id is not None:
            active[r.transaction_timestamp.date()].add(r.customer_id)
    found = {r.day: r for r in summaries.active_customers(spark, root, tmp_root).collect()}
    assert set(found) == {min(active) + timedelta(n) for n in range((max(active) - min(active)).days + 1)}
    for day, r in found.items():
        for span in (1, 7, 30):
            exact = len(set().union(*(active.get(day - timedelta(n), set()) for n in range(span))))
            assert abs(r[f"active_{span}d"] - exact) <= 0.05 * exact
    days = summaries.store_active_customers(spark, root, tmp_root, since=date(2025, 1, 1))
    first, last = date(2024, 9, 9), date(2025, 3, 3)
    exact = len(set().union(*(ids for day, ids in active.items() if first <= day <= last)))
    assert summaries.customers_between(days, first, last).first()[0] == pytest.approx(exact, rel=0.05)


def test_empty_tables_have_no_days(spark, tmp_root):
    for table in ("payment_attempts", "payment_transactions"):
        spark.read.parquet(str(data_dir() / "sf0.001" / f"{table}.parquet")).limit(0).write.parquet(f"{tmp_root}/{table}.parquet")
    assert summaries.gateway_latency_trend(spark, tmp_root, f"{tmp_root}/a").count() == 0
    assert summaries.active_customers(spark, tmp_root, f"{tmp_root}/b").count() == 0
