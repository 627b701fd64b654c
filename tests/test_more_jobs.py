"""Round trips and brute-force checks of jobs that have no expected-result SQL."""

from __future__ import annotations

import numpy as np

from paylake.functions.text import make_hash_encoder
from paylake.plans import refresh, retrieval
from tests.conftest import data_dir


def test_sql_over_star_saves_what_the_sql_returns(spark, tmp_path):
    root = str(data_dir() / "sf0.001")
    refresh.curated_star_refresh(spark, root, str(tmp_path / "cur"), database="curated_sql_t")
    sql = ("SELECT currency, count(*) AS n FROM {db}.fact_refunds "
           "WHERE refund_status = :status GROUP BY currency")
    saved = refresh.sql_over_star(spark, root, sql, str(tmp_path / "out"), "curated_sql_t",
                                  args={"status": "PROCESSED"})
    direct = spark.sql(sql.format(db="curated_sql_t"), args={"status": "PROCESSED"})
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, direct.collect()))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect())) == sorted(
        map(tuple, direct.collect()))


def test_chunk_stats_match_chunk_lengths(spark):
    root = str(data_dir() / "odd")
    chunks = retrieval.doc_chunks(spark, root).collect()
    by = {}
    for c in chunks:
        by.setdefault(c.source, []).append(len(c.chunk_text))
    want = {s: (len(v), min(v), max(v), sum(v)) for s, v in by.items()}
    allv = [x for v in by.values() for x in v]
    want[None] = (len(allv), min(allv), max(allv), sum(allv))
    got = {r.source: (r.chunk_count, r.min_chars, r.max_chars, r.total_chars)
           for r in retrieval.chunk_stats(spark, root).collect()}
    assert got == want


def test_index_build_stores_every_chunk_with_its_vector_and_reruns_identically(spark, tmp_path):
    root = str(data_dir() / "sf0.01")
    store = str(tmp_path / "store")
    first = retrieval.semantic_index_build(spark, root, store).collect()
    again = retrieval.semantic_index_build(spark, root, store).collect()
    def key(r):
        return (r.source, r.chunk_index)

    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    chunks = {(c.source, c.chunk_index): c.chunk_text for c in retrieval.doc_chunks(spark, root).collect()}
    assert {key(r) for r in first} == set(chunks) and len({r.chunk_id for r in first}) == len(first)
    enc = make_hash_encoder(1024)
    for r in first[:50]:
        assert r.chunk_text == chunks[key(r)]
        assert np.allclose(np.array(r.embedding), enc(r.chunk_text))


def test_retrieval_evaluation_matches_brute_force(spark):
    root = str(data_dir() / "sf0.01")
    chunks = [c for c in retrieval.doc_chunks(spark, root).collect()]
    enc = make_hash_encoder(1024)
    m = np.array([enc(c.chunk_text) for c in chunks], dtype=np.float64)
    norms = np.linalg.norm(m, axis=1)
    keep = norms > 0
    chunks = [c for c, k in zip(chunks, keep) if k]
    m = m[keep] / norms[keep][:, None]
    cases = spark.read.parquet(f"{root}/retrieval_cases.parquet").collect()
    passed = 0
    for case in cases:
        q = enc(case.question).astype(np.float64)
        if not q.any():
            continue
        sims = m @ (q / np.linalg.norm(q))
        best = min(range(len(chunks)), key=lambda j: (-sims[j], chunks[j].source, chunks[j].chunk_index))
        passed += case.expected_topic.lower() in chunks[best].heading_path.lower()
    row = retrieval.retrieval_evaluation(spark, root).first()
    assert (row.passed, row.total) == (passed, len(cases))
    assert row.hit_rate_pct == round(100 * passed / len(cases))
