"""Metrics read from the stored curated facts equal the same metrics over raw tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylake.plans import metrics, refresh, reports
from paylake.sources.ledger import Ledger
from paylake.sources.schemas import LOAD_ORDER, PRIMARY_KEYS
from tests.conftest import data_dir
from tests.sql_compare import normalized

QUERIES = [metrics.success_rate, metrics.completion_rate, metrics.gmv, metrics.gateway_retry_rate,
           metrics.first_attempt_success_rate, metrics.bank_decline_rate, metrics.merchant_refund_rate,
           reports.drill_across, reports.transaction_attempts, reports.top_merchants_by_gmv,
           reports.settlement_rollup, reports.star_enrich_optional]


@pytest.fixture(scope="module")
def curated(spark, tmp_path_factory):
    root = str(data_dir() / "odd")
    cur = str(tmp_path_factory.mktemp("curated"))
    refresh.curated_star_refresh(spark, root, cur, database="curated_mode")
    return root, cur


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_curated_equals_raw(spark, curated, query):
    root, cur = curated
    raw = normalized([tuple(r) for r in query(spark, root).collect()])
    lg = Ledger(spark, root, curated_root=cur)
    assert normalized([tuple(r) for r in query(spark, lg).collect()]) == raw


def test_bucketed_facts_join_without_shuffle(spark, tmp_path):
    import contextlib
    import io

    root = str(data_dir() / "odd")
    refresh.curated_star_refresh(spark, root, str(tmp_path / "cur"), database="curated_bkt",
                                 buckets=8)
    lg = Ledger(spark, root, curated_database="curated_bkt")
    df = reports.transaction_attempts(spark, lg)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    assert "Exchange hashpartitioning(transaction_id" not in buf.getvalue()
    assert normalized([tuple(r) for r in df.collect()]) == normalized(
        [tuple(r) for r in reports.transaction_attempts(spark, root).collect()])
    assert normalized([tuple(r) for r in metrics.gateway_retry_rate(spark, lg).collect()]) == \
        normalized([tuple(r) for r in metrics.gateway_retry_rate(spark, root).collect()])


def test_currencies_are_stored_as_they_are(spark, tmp_path):
    """Blank codes, codes of digits and missing codes come back unchanged from every reader."""
    codes = ["", "036", None, "INR"]
    odd = data_dir() / "odd"
    for table in LOAD_ORDER:
        rows = Ledger(spark, str(odd)).table(table)
        if table in ("payment_transactions", "refunds"):
            rows = rows.withColumn("currency", F.element_at(F.array(*map(F.lit, codes)),
                                                            (F.pmod(F.hash(PRIMARY_KEYS[table]), F.lit(4)) + 1).cast("int")))
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    root, cur = str(tmp_path), f"{tmp_path}/curated"
    refresh.curated_star_refresh(spark, root, cur, database="curated_codes")
    by_code = lambda df: {r.currency: r["count"] for r in df.groupBy("currency").count().collect()}
    expected = by_code(Ledger(spark, root).transactions(["currency"]))
    assert set(expected) == set(codes)
    for found in (refresh.fact_transactions(spark, root), spark.table("curated_codes.fact_transactions"),
                  Ledger(spark, root, curated_root=cur).transactions()):
        assert by_code(found) == expected
    for name, fact in (("fact_attempts", refresh.fact_attempts), ("fact_refunds", refresh.fact_refunds)):
        stored = by_code(fact(spark, root))
        assert set(codes) <= set(stored) and by_code(spark.table(f"curated_codes.{name}")) == stored
    assert dict(fact(spark, root).dtypes)["currency"] == "string"
