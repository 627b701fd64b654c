"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from paylake.plans import metrics, reports
from paylake.sources.ledger import Ledger
from tests.conftest import data_dir


def exact_percentiles(values, qs):
    v = sorted(values)
    n = len(v)
    return {q: v[max(0, math.ceil(q * n) - 1)] for q in qs}, v


def within_rank(sorted_values, reported, exact, n):
    if reported is None:
        return False
    lo = sorted_values.index(exact)
    if reported not in sorted_values:
        return False
    first = sorted_values.index(reported)
    last = len(sorted_values) - 1 - sorted_values[::-1].index(reported)
    return min(abs(first - lo), abs(last - lo)) <= 0.01 * n or first <= lo <= last


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_percentiles_within_rank_bound(spark, folder):
    root = str(data_dir() / folder)
    att = Ledger(spark, root).attempts(["gateway_provider", "latency_ms"]).collect()
    by_gw = {}
    for r in att:
        if r.latency_ms is not None:
            by_gw.setdefault(r.gateway_provider, []).append(r.latency_ms)
    out = metrics.gateway_latency_percentiles(spark, root).collect()
    assert {r.gateway_provider for r in out} == set(by_gw)
    for r in out:
        exact, v = exact_percentiles(by_gw[r.gateway_provider], [0.5, 0.95, 0.99])
        for q, got in [(0.5, r.p50_latency_ms), (0.95, r.p95_latency_ms), (0.99, r.p99_latency_ms)]:
            assert within_rank(v, int(got), exact[q], len(v))
    summary = {r.gateway_provider: r for r in metrics.gateway_latency_summary(spark, root).collect()}
    for gw, vals in by_gw.items():
        total = sum(vals)
        assert summary[gw].avg_latency_ms == math.floor((2 * total + len(vals)) / (2 * len(vals)))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_customers_within_five_percent(spark, folder):
    root = str(data_dir() / folder)
    exact = Ledger(spark, root).table("payment_transactions").select("customer_id").distinct() \
        .filter("customer_id IS NOT NULL").count()
    got = reports.approx_customers(spark, root).first()[0]
    assert abs(got - exact) <= 0.05 * exact
