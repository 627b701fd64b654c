"""The chunk store: encoder, search by posting lists, whole-version releases and building from files."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from paylake.functions.text import hash_embed, make_hash_encoder
from paylake.operators import postings
from paylake.operators.postings import search_postings, text_postings
from paylake.operators.vectors import exact_top_k
from paylake.plans import retrieval
from paylake.sources import versions
from tests.conftest import data_dir


def test_sql_encoder_equals_the_python_one(spark):
    texts = ["", None, "...", "Refund refund, RATE!", "ŞİΣΑΣ ǅ x1 ١٢ a_b 𝒳 été", "a\u0000b\nc", "w " * 3000,
             " ".join(f"t{i}" for i in range(5000))]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for dim in (1, 7, 1024):
        encode = make_hash_encoder(dim)
        for r in rows.select("i", hash_embed("t", dim).alias("v")).collect():
            assert r.v == encode(texts[r.i]).tolist()


@pytest.fixture(scope="module")
def invented(spark):
    """Short texts over few words, with copies and texts without words; some questions share words with few texts."""
    chance = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(chance.choices(words, weights=range(1, 61), k=chance.randint(1, 25))) for _ in range(400)]
    texts += texts[:40] + ["...", "", None]
    questions = [" ".join(chance.choices(words, weights=range(1, 61), k=chance.randint(1, 6))) for _ in range(60)]
    questions += ["unheard of", "w0", "", None, questions[0]]
    return (spark.createDataFrame([(f"s{i % 7}", i, t) for i, t in enumerate(texts)], "tie1 string, tie2 long, body string"),
            spark.createDataFrame(list(enumerate(questions)), "qid long, text string"))


@pytest.mark.parametrize("rare_rows, few_pairs", [(1, 0), (300, 0), (20_000, 10**8)])
def test_posting_lists_find_what_a_comparison_of_all_vectors_finds(invented, rare_rows, few_pairs):
    texts, questions = invented
    found = search_postings(questions, text_postings(texts, "body", 64), 5, 64, rare_rows, few_pairs)
    every = exact_top_k(questions.select("qid", hash_embed("text", 64).alias("vec")),
                        texts.select("tie1", "tie2", hash_embed("body", 64).alias("vec")), 500)
    similarity, best = {}, {}
    for r in every.collect():
        similarity[r.qid, r.tie2] = r.similarity
        if r["rank"] <= 5:
            best[r.qid, r["rank"]] = r.similarity
    got = {(r.qid, r["rank"]): r for r in found.collect()}
    assert len(best) == 63 * 5 and set(got) == set(best)
    for at, r in got.items():
        # Rounding may swap different texts that are equally similar.
        assert r.similarity == pytest.approx(best[at], abs=1e-12)
        assert r.similarity == pytest.approx(similarity[r.qid, r.tie2], abs=1e-12)
    assert len({(r.qid, r.tie2) for r in got.values()}) == len(got)


@pytest.mark.parametrize("rare_rows", [1, 300])
def test_many_questions_find_the_same_texts(invented, monkeypatch, rare_rows):
    texts, questions = invented
    stored = text_postings(texts, "body", 64)
    in_place = {tuple(r) for r in search_postings(questions, stored, 5, 64, rare_rows, 0).collect()}
    monkeypatch.setattr(postings, "BROADCAST_TERMS", 0)
    assert {tuple(r) for r in search_postings(questions, stored, 5, 64, rare_rows, 0).collect()} == in_place


def test_pairs_of_questions_and_texts_are_summed_where_the_text_is(invented):
    texts, questions = invented
    terms = text_postings(questions, "text", 64).withColumnRenamed("weight", "asked").drop("norm")
    best = postings._best_in_place(terms, text_postings(texts, "body", 64), 5, 3)
    assert best.count() <= 63 * 5
    plan = best._jdf.queryExecution().executedPlan().toString()
    # One shuffle deals the postings, the other brings the best texts of each question together.
    assert plan.count("Exchange hashpartitioning") == 2 and "Partial" in plan


def test_pairs_of_questions_and_texts_never_become_rows(invented, monkeypatch):
    texts, questions = invented
    terms = text_postings(questions, "text", 64).withColumnRenamed("weight", "asked").drop("norm")
    stored = text_postings(texts, "body", 64)
    best = postings._best_in_place(terms, stored, 5, 3)
    assert "Join" not in best._jdf.queryExecution().executedPlan().toString()
    # Blocks of a few texts and questions give the same as one block.
    monkeypatch.setattr(postings, "BLOCK_CELLS", 700)
    small = postings._best_in_place(terms, stored, 5, 3)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, best.collect()))


def test_questions_get_five_texts_even_if_they_share_words_with_fewer(spark):
    texts = spark.createDataFrame([("a", i, t) for i, t in enumerate(["x y", "z", "x", "q", "r s", "...", "z z"])],
                                  "tie1 string, tie2 long, body string")
    questions = spark.createDataFrame([(1, "x"), (2, "none of these")], "qid long, text string")
    found = search_postings(questions, text_postings(texts, "body", 1 << 20), 5, 1 << 20).orderBy("qid", "rank").collect()
    assert [(r.tie2, round(r.similarity, 4)) for r in found] == [
        (2, 1.0), (0, 0.7071), (1, 0.0), (3, 0.0), (4, 0.0), (0, 0.0), (1, 0.0), (2, 0.0), (3, 0.0), (4, 0.0)]


def test_an_empty_store_answers_nothing(spark, tmp_root):
    chunks = retrieval.doc_chunks(spark, str(data_dir() / "sf0.001")).limit(0)
    retrieval.build_chunk_store(chunks, tmp_root)
    questions = spark.createDataFrame([(1, "x")], "case_id long, question string")
    assert retrieval.search_store(spark, tmp_root, questions).count() == 0


def listed_files(spark, folder, texts):
    """Write invented documents to files and list them."""
    (folder / "more").mkdir(parents=True)
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    rows = [(name, f"docs/{name}", "join_rules") for name in texts]
    return spark.createDataFrame(rows, "file string, source string, document_type string")


def test_an_index_is_built_from_listed_files(spark, tmp_path):
    body = "Inner joins keep only rows with a match. " * 4
    texts = {"a b+%.md": f"# Joins\r\n{body}\r\n\r\n", "more/é.txt": f"# Ünits\n{body}", "empty.md": ""}
    listed = listed_files(spark, tmp_path / "docs", texts)
    (tmp_path / "docs/other.md").write_text(f"# Not listed\n{body}")
    store = str(tmp_path / "store")
    found = retrieval.markdown_folder_index(spark, str(tmp_path / "docs"), listed, store)
    docs = spark.createDataFrame([(f"docs/{n}", "join_rules", t) for n, t in texts.items()], "source string, document_type string, text string")
    chunks = retrieval.document_chunks(retrieval.markdown_sections(docs))
    columns = ["source", "document_type", "heading_path", "heading", "chunk_index", "chunk_text"]
    assert found.count() == 2
    assert set(found.select(columns).collect()) == set(chunks.select(columns).collect())

    # A missing file fails the run, and searches still see the old store.
    before = set(found.select("chunk_id").collect())
    more = listed.union(spark.createDataFrame([("gone.md", "docs/gone.md", "join_rules")]))
    with pytest.raises(FileNotFoundError, match="gone.md"):
        retrieval.markdown_folder_index(spark, str(tmp_path / "docs"), more, store)
    assert set(retrieval.read_chunk_store(spark, store).select("chunk_id").collect()) == before


def test_a_failed_build_leaves_the_old_store(spark, tmp_root):
    root = str(data_dir() / "sf0.001")
    before = retrieval.semantic_index_build(spark, root, tmp_root).count()
    old = versions.current_version(spark, tmp_root)
    # Rows that fail while the new version is being written.
    broken = retrieval.doc_chunks(spark, root).withColumn("chunk_text", F.raise_error(F.lit("made up")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        retrieval.build_chunk_store(broken, tmp_root)
    assert versions.current_version(spark, tmp_root) == old
    assert retrieval.read_chunk_store(spark, tmp_root).count() == before > 0
    retrieval.semantic_index_build(spark, root, tmp_root)
    assert versions.current_version(spark, tmp_root) != old


def test_nothing_is_read_before_the_first_release(spark, tmp_root):
    with pytest.raises(FileNotFoundError):
        versions.current_version(spark, tmp_root)
