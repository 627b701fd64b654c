"""Streaming jobs survive restarts; lake jobs round-trip exactly and are idempotent."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from paylake.plans import checks, refresh
from paylake.sources import lake
from paylake.sources.ledger import Ledger, latest_version
from paylake.sources.schemas import LEDGER_SCHEMAS, LOAD_ORDER
from paylake.streaming import jobs
from tests.conftest import data_dir
from tests.ledger_builder import T0, att, tx, write_ledger


def rows(df):
    """Rows as a multiset, sortable even with NULLs."""
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def split_into_files(spark, df, folder, parts, arrival="created_at"):
    """Write ``df`` as ``parts`` files in arrival order, to drive a multi-batch stream."""
    secs = F.unix_micros(F.col(arrival).cast("timestamp_ltz"))
    bounds = df.select(secs.alias("_t")).approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.filter(secs > F.lit(int(lo)))
        if hi is not None:
            part = part.filter(secs <= F.lit(int(hi)))
        part.coalesce(1).write.mode("append").parquet(folder)


def test_upsert_latest_wins_across_batches_and_restart(spark, tmp_root):
    older = tx("TXN_1", "PI_1", "PENDING", updated=T0)
    newer = tx("TXN_1", "PI_1", "SUCCESS", updated=T0 + dt.timedelta(minutes=5))
    other = tx("TXN_2", "PI_2", "FAILED")
    schema = LEDGER_SCHEMAS["payment_transactions"]
    src = f"{tmp_root}/ledger"
    feed = f"{src}/payment_transactions.parquet"
    # The newer change arrives first; the older one arrives after a restart.
    spark.createDataFrame([newer, other], schema).coalesce(1).write.parquet(feed)
    target, ckpt = f"{tmp_root}/current", f"{tmp_root}/ckpt"
    jobs.transaction_upsert(spark, src, target, ckpt)
    spark.createDataFrame([older], schema).coalesce(1).write.mode("append").parquet(feed)
    out = jobs.transaction_upsert(spark, src, target, ckpt)
    got = {r.transaction_id: r.transaction_status for r in out.collect()}
    assert got == {"TXN_1": "SUCCESS", "TXN_2": "FAILED"}


def test_upsert_equals_latest_version_on_real_feed(spark, tmp_root):
    raw = Ledger(spark, str(data_dir() / "odd")).table("payment_transactions")
    src = f"{tmp_root}/ledger"
    split_into_files(spark, raw, f"{src}/payment_transactions.parquet", 4)
    target, ckpt = f"{tmp_root}/current", f"{tmp_root}/ckpt"
    out = jobs.transaction_upsert(spark, src, target, ckpt, files_per_batch=1, compact_every=3)
    assert rows(out) == rows(latest_version(raw, "transaction_id", "updated_at"))
    again = jobs.transaction_upsert(spark, src, target, ckpt)
    assert rows(again) == rows(out)


def test_attempt_ingest_drops_repeats_across_batches_and_restart(spark, tmp_root):
    raw = Ledger(spark, str(data_dir() / "odd")).table("payment_attempts")
    src = f"{tmp_root}/ledger"
    feed = f"{src}/payment_attempts.parquet"
    split_into_files(spark, raw, feed, 3)
    target, ckpt = f"{tmp_root}/attempts", f"{tmp_root}/ckpt"
    jobs.attempt_stream_ingest(spark, src, target, ckpt)
    # Deliver every row a second time after a restart.
    raw.coalesce(1).write.mode("append").parquet(feed)
    out = jobs.attempt_stream_ingest(spark, src, target, ckpt)
    assert out.count() == raw.select("attempt_id").distinct().count()
    assert rows(out) == rows(raw.dropDuplicates(["attempt_id"]))


def test_attempts_in_stored_order_all_count_once(spark, tmp_root):
    # Three files in the table's own order: many first deliveries are days older than what came before.
    raw = Ledger(spark, str(data_dir() / "odd")).table("payment_attempts").collect()
    feed = f"{tmp_root}/ledger/payment_attempts.parquet"
    third = len(raw) // 3 + 1
    for a in range(0, len(raw), third):
        part = spark.createDataFrame(raw[a:a + third], LEDGER_SCHEMAS["payment_attempts"])
        part.coalesce(1).write.mode("append").parquet(feed)
    wanted = len({r.attempt_id for r in raw})
    assert jobs.attempt_stream_ingest(spark, f"{tmp_root}/ledger", f"{tmp_root}/a").count() == wanted
    health = jobs.gateway_health_stream(spark, f"{tmp_root}/ledger", f"{tmp_root}/h")
    assert health.agg(F.sum("attempts")).first()[0] == wanted


def test_attempts_of_many_days_are_stored_in_few_files(spark, tmp_root):
    feed, schema = f"{tmp_root}/ledger/payment_attempts.parquet", LEDGER_SCHEMAS["payment_attempts"]
    rows_ = [att(f"ATT_{i}", f"TXN_{i}", "SUCCESS", at=T0 + dt.timedelta(days=i)) for i in range(90)]
    for a in (0, 30):
        spark.createDataFrame(rows_[a:a + 60], schema).coalesce(1).write.mode("append").parquet(feed)
    out = jobs.attempt_stream_ingest(spark, f"{tmp_root}/ledger", f"{tmp_root}/a")
    assert rows(out) == rows(spark.createDataFrame(rows_, schema))
    assert len(out.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
    # A new checkpoint on the same table is offered all rows again.
    assert jobs.attempt_stream_ingest(spark, f"{tmp_root}/ledger", f"{tmp_root}/a", f"{tmp_root}/again").count() == 90


def test_upsert_keeps_changes_under_a_new_checkpoint(spark, tmp_root):
    schema = LEDGER_SCHEMAS["payment_transactions"]
    for n, change in enumerate([tx("TXN_1", "PI_1", "PENDING"), tx("TXN_2", "PI_2", "FAILED")]):
        src = f"{tmp_root}/ledger{n}"
        spark.createDataFrame([change], schema).coalesce(1).write.parquet(f"{src}/payment_transactions.parquet")
        out = jobs.transaction_upsert(spark, src, f"{tmp_root}/current", f"{tmp_root}/check{n}", compact_every=1)
    assert {r.transaction_id for r in out.collect()} == {"TXN_1", "TXN_2"}


def test_gateway_health_counts_late_rows_in_their_hour(spark, tmp_root):
    src = f"{tmp_root}/ledger"
    feed = f"{src}/payment_attempts.parquet"
    schema = LEDGER_SCHEMAS["payment_attempts"]
    early = att("ATT_1", "TXN_1", "SUCCESS", at=T0)
    later = att("ATT_2", "TXN_2", "TIMEOUT", at=T0 + dt.timedelta(hours=70))
    spark.createDataFrame([early, later], schema).coalesce(1).write.parquet(feed)
    target, ckpt = f"{tmp_root}/hourly", f"{tmp_root}/ckpt"
    jobs.gateway_health_stream(spark, src, target, ckpt)
    # 69 hours late, delivered twice: it still counts, once, in its own hour.
    late = att("ATT_3", "TXN_3", "FAILED", code="FUNDS_SHORT", at=T0 + dt.timedelta(minutes=30))
    spark.createDataFrame([late, late], schema).coalesce(1).write.mode("append").parquet(feed)
    out = jobs.gateway_health_stream(spark, src, target, ckpt)
    got = {(r.window_start, r.attempts, r.successes, r.timeouts) for r in out.collect()}
    assert got == {(T0, 2, 1, 0), (T0 + dt.timedelta(hours=70), 1, 0, 1)}


def test_snapshot_round_trip_and_rerun(spark, tmp_root):
    root = str(data_dir() / "odd")
    raw = f"{tmp_root}/raw"
    first = {r.table_name: r.row_count for r in refresh.raw_zone_snapshot(spark, root, raw).collect()}
    second = {r.table_name: r.row_count for r in refresh.raw_zone_snapshot(spark, root, raw).collect()}
    lg = Ledger(spark, root)
    for t in LOAD_ORDER:
        assert first[t] == second[t] == lg.table(t).count()
        assert rows(lake.raw_zone_scan(spark, raw, t)) == rows(lg.table(t))


def test_profile_survives_unreadable_table(spark, tmp_root):
    root = str(data_dir() / "sf0.001")
    raw = f"{tmp_root}/raw"
    lake.raw_zone_snapshot(spark, root, raw)
    os.makedirs(f"{tmp_root}/raw_broken", exist_ok=True)
    # A deliberately corrupted file, made up for the test.
    with open(f"{tmp_root}/raw_broken/not_parquet.parquet", "w") as fh:
        fh.write("this is not parquet")
    out = lake.raw_zone_profile(spark, tmp_root, ["raw", "raw_broken"])
    by = {r.table_name: r for r in out.collect()}
    assert by["raw_broken"].error is not None and by["raw_broken"].row_count is None
    prof = {r.table_name: r for r in lake.raw_zone_profile(spark, raw).collect()}
    assert prof["banks"].column_names == LEDGER_SCHEMAS["banks"].fieldNames()
    assert len(prof["banks"].sample_rows) == 2 and prof["banks"].error is None


def test_conform_load_partitions_every_row(spark, tmp_root):
    bad_merchant = ("MER_00002", "x" * 101, "retail", None, None, "India", dt.date(2024, 1, 1),
                    "low", True, T0, T0)
    good = write_ledger(spark, f"{tmp_root}/src", merchants=[
        ("MER_00001", "Shop A", "retail", None, None, "India", dt.date(2024, 1, 1), "LOW", True, T0, T0),
        bad_merchant],
        payment_transactions=[tx("TXN_1", "PI_1", "SUCCESS"), tx("TXN_2", "PI_2", "FAILED", amount="0.00")])
    out = {r.table_name: (r.accepted_rows, r.rejected_rows)
           for r in lake.ledger_conform_load(spark, good, f"{tmp_root}/out").collect()}
    assert out["merchants"] == (1, 1) and out["payment_transactions"] == (1, 1)
    rej = spark.read.parquet(f"{tmp_root}/out/rejected").filter("table_name = 'merchants'").first()
    assert sorted(rej.reasons) == ["domain:risk_tier", "too_long:merchant_name"]


def test_append_load_and_seed_are_parent_first_and_idempotent(spark, tmp_root):
    root = str(data_dir() / "sf0.001")
    target = f"{tmp_root}/ops"
    a = lake.ledger_append_load(spark, root, target).orderBy("load_order").collect()
    b = lake.ledger_append_load(spark, root, target).orderBy("load_order").collect()
    assert [r.table_name for r in a] == LOAD_ORDER
    assert all(y.rows_after == 2 * x.rows_appended == 2 * x.rows_after for x, y in zip(a, b))
    seed = f"{tmp_root}/lookups"
    first = lake.lookup_seed_load(spark, root, seed, f"{tmp_root}/w1").collect()
    second = lake.lookup_seed_load(spark, root, seed, f"{tmp_root}/w2").collect()
    assert all(r.inserted for r in first) and not any(r.inserted for r in second)
    assert sorted((r.table_name, r.key_value) for r in first) == sorted(
        (r.table_name, r.key_value) for r in second)


def test_curated_refresh_registers_partitioned_tables(spark, tmp_root):
    root = str(data_dir() / "sf0.001")
    counts = {r.table_name: r.row_count for r in
              refresh.curated_star_refresh(spark, root, f"{tmp_root}/cur", "curated_t").collect()}
    assert len(counts) == 10
    lg = Ledger(spark, root)
    assert counts["fact_transactions"] == lg.transactions(["transaction_id"]).count()
    assert counts["dim_merchant"] == lg.merchants().count()
    assert spark.table("curated_t.fact_transactions").count() == counts["fact_transactions"]
    plan = spark.table("curated_t.fact_transactions").filter("currency_folder = 'INR'")._jdf \
        .queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(currency_folder" in plan
    smoke = {r.table_name: r.row_count for r in
             refresh.catalog_smoke_check(spark, root, "curated_t", show_sample=False).collect()}
    assert smoke == counts


def test_integrity_counts_equal_rule_rows(spark, tmp_root):
    root = str(data_dir() / "odd")
    out = {r.rule: r.violation_count for r in
           refresh.ledger_integrity_checks(spark, root, f"{tmp_root}/v").collect()}
    assert set(out) == set(checks.RULES)
    for name, rule in checks.RULES.items():
        assert out[name] == rule(spark, root).count()
    stored = spark.read.parquet(f"{tmp_root}/v")
    assert stored.count() == sum(out.values())


def test_clean_ledger_passes_every_rule(spark, tmp_root):
    root = write_ledger(spark, tmp_root, payment_intents=[
        ("PI_1", "MER_00001", "CUS_00001", Decimal("100.00"), "INR", "SUCCEEDED", T0, None, T0)],
        payment_transactions=[tx("TXN_1", "PI_1", "SUCCESS")],
        payment_attempts=[att("ATT_1", "TXN_1", "SUCCESS")])
    for name, rule in checks.RULES.items():
        assert rule(spark, root).count() == 0, name


def test_conform_fills_omitted_columns_and_flags_bad_types(spark):
    incoming = spark.createDataFrame(
        [("PMT_X", "UPI", "UPI"), ("PMT_Y", "WALLET", "WALLET")],
        "payment_method_id string, method_name string, method_group string")
    out = lake.conform_table(incoming, "payment_methods").collect()
    assert all(r.is_active is True and r._cast_failures == [] for r in out)
    amounts = spark.createDataFrame([("REF_1", "12.50"), ("REF_2", "twelve")],
                                    "refund_id string, refund_amount string")
    rows = {r.refund_id: r for r in lake.conform_table(amounts, "refunds").collect()}
    assert rows["REF_1"].refund_amount == Decimal("12.50") and rows["REF_1"].currency == "INR"
    assert rows["REF_2"].refund_amount is None and rows["REF_2"]._cast_failures == [
        "bad_type:refund_amount"]
    assert rows["REF_1"].created_at is not None


def test_markdown_files_read_whole_and_chunked(spark, tmp_root):
    from paylake.operators.sections import markdown_sections
    from paylake.sources.documents import read_markdown_documents

    os.makedirs(f"{tmp_root}/docs/join_rules", exist_ok=True)
    with open(f"{tmp_root}/docs/join_rules/a.md", "w", encoding="utf-8") as fh:
        fh.write("# Joins\nUse inner joins for required keys.\n## Bank\nLeft join — optional.\n")
    with open(f"{tmp_root}/docs/notes.txt", "w", encoding="utf-8") as fh:
        fh.write("# not markdown\n")
    docs = read_markdown_documents(spark, f"{tmp_root}/docs")
    row = docs.first()
    assert docs.count() == 1 and row.document_type == "join_rules" and row.text.startswith("# Joins")
    paths = [r.heading_path for r in markdown_sections(docs).orderBy("section_index").collect()]
    assert paths == ["Joins", "Joins > Bank"]


def test_merge_sink_compacts_and_replays_idempotently(spark, tmp_root):
    schema = "k string, v long, payload string"
    sink = jobs.VersionedMergeSink(f"{tmp_root}/state", ["k"], ["v"], compact_every=2)
    batches = [[("a", 1, "a1"), ("b", 5, "b5")], [("a", 3, "a3")], [("b", 2, "b2"), ("c", 1, "c1")],
               [("a", 2, "a2")]]
    for i, rows_ in enumerate(batches):
        sink(spark.createDataFrame(rows_, schema), i)
    sink(spark.createDataFrame(batches[3], schema), 3)  # a replayed batch
    got = sorted(tuple(r) for r in sink.current(spark).collect())
    assert got == [("a", 3, "a3"), ("b", 5, "b5"), ("c", 1, "c1")]
    assert [s.kind for s in sink._steps(spark)] == ["base"]


def test_merge_sink_rewrites_a_change_once_per_level(spark, tmp_root):
    sink = jobs.VersionedMergeSink(f"{tmp_root}/state", ["k"], ["v"], compact_every=2)
    for i in range(9):
        sink(spark.createDataFrame([(f"k{i}", i), ("all", i)], "k string, v long"), i)
    assert [s.level for s in sink._steps(spark)] == [3, 0]
    assert {tuple(r) for r in sink.current(spark).collect()} == {("all", 8), *((f"k{i}", i) for i in range(9))}
    # Four pairs, two fours and one eight; folding all that came before each time would write more.
    own = spark.read.parquet(f"{tmp_root}/state/base/*").where("k != 'all'")
    assert own.count() == 8 * 3


def test_refresh_lake_runs_every_step_from_the_raw_zone(spark, tmp_root):
    root = str(data_dir() / "odd")
    out = refresh.refresh_lake(spark, root, f"{tmp_root}/lake", database="curated_lake").collect()
    steps = {}
    for r in out:
        steps.setdefault(r.step, {})[r.name] = r.row_count
    assert set(steps) == {"raw_zone", "integrity", "curated"}
    assert steps["integrity"] == {name: rule(spark, root).count() for name, rule in checks.RULES.items()}
    lg = Ledger(spark, root)
    assert steps["curated"]["fact_transactions"] == lg.transactions(["transaction_id"]).count()
    assert steps["raw_zone"]["payment_attempts"] == lg.table("payment_attempts").count()


def test_load_fills_omitted_columns_and_rejects_bad_types(spark, tmp_root):
    root = write_ledger(spark, f"{tmp_root}/src", payment_transactions=[tx("TXN_1", "PI_1", "SUCCESS")])
    spark.createDataFrame([("PMT_X", "UPI", "UPI")], "payment_method_id string, method_name string, method_group string") \
        .write.mode("overwrite").parquet(f"{root}/payment_methods.parquet")
    # Made-up amount that is no number.
    spark.read.parquet(f"{root}/payment_transactions.parquet").withColumn("amount", F.lit("ten")) \
        .write.parquet(f"{tmp_root}/bad")
    spark.read.parquet(f"{tmp_root}/bad").write.mode("overwrite").parquet(f"{root}/payment_transactions.parquet")
    out = {r.table_name: (r.accepted_rows, r.rejected_rows)
           for r in lake.ledger_conform_load(spark, root, f"{tmp_root}/out").collect()}
    assert out["payment_methods"] == (1, 0) and out["payment_transactions"] == (0, 1)
    assert spark.read.parquet(f"{tmp_root}/out/accepted/payment_methods").first().is_active is True
    rejected = spark.read.parquet(f"{tmp_root}/out/rejected").filter("table_name = 'payment_transactions'").first()
    assert "bad_type:amount" in rejected.reasons


def test_sparse_load_reports_each_default(spark, tmp_root):
    banks = spark.createDataFrame([("BNK_1", "One", "PUBLIC"), ("BNK_2", None, "PUBLIC")],
                                  "bank_id string, bank_name string, bank_type string")
    out = lake.ledger_sparse_load(spark, {"banks": banks}, tmp_root).collect()
    assert sorted(tuple(r) for r in out) == [("banks", "country", "India", 1, 1), ("banks", "is_active", "true", 1, 1)]


def test_catalog_jobs_use_the_registered_tables(spark, tmp_root):
    root = write_ledger(spark, f"{tmp_root}/src", payment_transactions=[tx("TXN_1", "PI_1", "SUCCESS")])
    refresh.curated_star_refresh(spark, root, f"{tmp_root}/curated")
    spark.range(3).createOrReplaceTempView("a_view")
    built = spark.table("curated.fact_transactions").inputFiles()
    smoke = {r.table_name: r.row_count for r in refresh.catalog_smoke_check(spark, root, show_sample=False).collect()}
    assert len(smoke) == 10 and smoke["fact_transactions"] == 1
    assert refresh.sql_over_star(spark, root).first().successful == 1
    assert spark.table("curated.fact_transactions").inputFiles() == built
    other = write_ledger(spark, f"{tmp_root}/other")
    assert refresh.sql_over_star(spark, other).count() == 0


def test_state_of_seen_attempts_has_a_part_per_core_whatever_other_shuffles_have(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        jobs.attempt_stream_ingest(spark, str(data_dir() / "sf0.001"), str(tmp_path / "t"), str(tmp_path / "c")).count()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "37"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in (tmp_path / "c/state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
