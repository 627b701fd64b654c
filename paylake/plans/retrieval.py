"""Semantic retrieval over the Markdown documentation.

Index: chunk every document by heading, embed each chunk, replace the chunk
store. Retrieve: embed each question with the same encoder and return the
chunks most similar by cosine. Evaluate: the share of cases whose top chunk's
heading path contains the expected topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.text import hash_embed
from paylake.operators.sections import chunk_stats as _chunk_stats
from paylake.operators.sections import document_chunks, markdown_sections
from paylake.operators.postings import search_postings, text_postings
from paylake.operators.vectors import exact_top_k, ivf_search, ivf_top_k
from paylake.session import new_run_folder
from paylake.sources.documents import read_listed_documents
from paylake.sources.ledger import Ledger
from paylake.sources.versions import current_version, new_version, read_current, release

#: Dimension of the feature-hashing encoder.
EMBED_DIM = 1024
#: Characters of chunk text shown with a search result.
PREVIEW_CHARS = 100


def doc_sections(spark: SparkSession, root: str) -> DataFrame:
    """Heading-delimited sections of every document with heading, full path and body."""
    return markdown_sections(Ledger.of(spark, root).table("semantic_docs"))


def doc_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Retrieval chunks: short bodies dropped, path prefixed, long chunks split by paragraph."""
    return document_chunks(doc_sections(spark, root))


def chunk_stats(spark: SparkSession, root: str) -> DataFrame:
    """Chunks per document and overall, with their sizes."""
    return _chunk_stats(doc_chunks(spark, root))


def build_chunk_store(chunks: DataFrame, store_path: str, dim: int = EMBED_DIM) -> None:
    """Embed chunks and replace the store at ``store_path`` with id, text, metadata and vector.

    The id is a SHA-256 of source, position and text, so a rerun over the
    same documents writes the same rows. The new chunks and their posting lists
    are released together once both are written; until then, and if anything
    fails, searches see the old ones.
    """
    spark, version = chunks.sparkSession, new_version(store_path)
    cid = F.sha2(F.concat_ws("\u0000", "source", F.col("chunk_index").cast("string"), "chunk_text"), 256)
    store = chunks.select(cid.alias("chunk_id"), "source", "document_type", "heading_path", "heading",
                          "chunk_index", "chunk_text", hash_embed("chunk_text", dim).alias("embedding"))
    store.write.parquet(f"{version}/chunks")
    texts = spark.read.parquet(f"{version}/chunks").select(
        F.col("source").alias("tie1"), F.col("chunk_index").cast("long").alias("tie2"), "chunk_text")
    # In order of bucket, so that a search skips what its questions do not ask for.
    (text_postings(texts, "chunk_text", dim).repartitionByRange("bucket", "tie1").sortWithinPartitions("bucket")
     .write.parquet(f"{version}/postings"))
    release(spark, store_path, version)


def read_chunk_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The chunks that the store holds now."""
    return read_current(spark, store_path, "chunks")


def semantic_index_build(spark: SparkSession, root: str, store_path: str | None = None,
                         dim: int = EMBED_DIM) -> DataFrame:
    """Chunk, embed and store every document; returns the store as written."""
    store_path = store_path or new_run_folder(spark, "chunk_store")
    build_chunk_store(doc_chunks(spark, root), store_path, dim)
    return read_chunk_store(spark, store_path)


def markdown_folder_index(spark: SparkSession, folder: str, listed: DataFrame, store_path: str,
                          dim: int = EMBED_DIM) -> DataFrame:
    """Build the store from the Markdown files in ``folder`` that ``listed`` names.

    ``listed`` has ``file``, ``source`` and ``document_type``. A listed file that is
    missing fails the run and leaves the store as it was; other files are ignored.
    Returns the store as written.
    """
    docs = read_listed_documents(spark, folder, listed)
    build_chunk_store(document_chunks(markdown_sections(docs)), store_path, dim)
    return read_chunk_store(spark, store_path)


def search_store(spark: SparkSession, store_path: str, questions: DataFrame, k: int = 5,
                 dim: int = EMBED_DIM, approximate: bool = False,
                 n_probe: int | None = None) -> DataFrame:
    """Top-k chunks of a store for each question (``case_id``, ``question``).

    The search is exact and compares a question only with chunks that share a
    word bucket with it. ``approximate`` uses the chunks' vectors and an
    inverted-file index instead (cells of similar vectors, ``n_probe`` cells per
    question), as other encoders need whose vectors have few zeros.
    """
    version = current_version(spark, store_path)
    store = spark.read.parquet(f"{version}/chunks")
    if approximate:
        queries = questions.select(F.col("case_id").alias("qid"), hash_embed("question", dim).alias("vec"))
        items = store.select(F.col("source").alias("tie1"), F.col("chunk_index").cast("long").alias("tie2"),
                             F.col("embedding").alias("vec"))
        ranked = ivf_search(queries, items, k, n_probe=n_probe)
    else:
        asked = questions.select(F.col("case_id").alias("qid"), F.col("question").alias("text"))
        ranked = search_postings(asked, spark.read.parquet(f"{version}/postings"), k, dim)
    meta = store.select(F.col("source").alias("tie1"), F.col("chunk_index").cast("long").alias("tie2"),
                        "heading_path", "chunk_text")
    return ranked.join(meta, ["tie1", "tie2"]).select(
        F.col("qid").alias("case_id"), F.col("rank").cast("int"), F.col("tie1").alias("source"),
        "heading_path", F.round("similarity", 4).alias("similarity"),
        F.substring("chunk_text", 1, PREVIEW_CHARS).alias("preview"))


def question_retrieval(spark: SparkSession, root: str, store_path: str | None = None,
                       k: int = 5, approximate: bool = False,
                       n_probe: int | None = None) -> DataFrame:
    """For every retrieval case, the ``k`` most similar stored chunks with scores and previews.

    Exact by default; ``approximate=True`` searches through the inverted-file
    index of the chunks' vectors.
    """
    if store_path is None:
        store_path = new_run_folder(spark, "chunk_store")
        build_chunk_store(doc_chunks(spark, root), store_path)
    cases = Ledger.of(spark, root).table("retrieval_cases")
    return search_store(spark, store_path, cases, k, approximate=approximate, n_probe=n_probe)


def retrieval_evaluation(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Share of cases whose top chunk's heading path contains the expected topic (case-insensitive)."""
    cases = Ledger.of(spark, root).table("retrieval_cases")
    top = (question_retrieval(spark, root, store_path, k=1)
           .select("case_id", "heading_path"))
    j = cases.join(top, "case_id", "left")
    hit = F.coalesce(F.lower("heading_path").contains(F.lower("expected_topic")), F.lit(False))
    g = j.agg(F.count_if(hit).cast("long").alias("passed"), F.count("*").cast("long").alias("total"))
    scaled = F.col("passed") * 100
    q = F.call_function("div", scaled, F.nullif(F.col("total"), F.lit(0)))
    r = scaled - q * F.col("total")
    half_even = (F.when(2 * r > F.col("total"), q + 1)
                 .when((2 * r == F.col("total")) & (q % 2 == 1), q + 1).otherwise(q))
    return g.select("passed", "total", half_even.cast("int").alias("hit_rate_pct"))


def _knn_output(ranked: DataFrame) -> DataFrame:
    return ranked.select(F.col("qid").alias("vec_id"), F.col("rank").cast("int"),
                         F.col("tie2").alias("neighbor_id"),
                         F.round("similarity", 4).alias("similarity"))


def embedding_knn(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Exact k most similar other vectors of every stored vector."""
    emb = Ledger.of(spark, root).table("embeddings")
    queries = emb.select(F.col("vec_id").alias("qid"), F.col("embedding").alias("vec"))
    items = emb.select(F.lit("").alias("tie1"), F.col("vec_id").alias("tie2"),
                       F.col("embedding").alias("vec"))
    return _knn_output(exact_top_k(queries, items, k, exclude_self=True))


def approx_embedding_knn(spark: SparkSession, root: str, k: int = 5, n_cells: int | None = None,
                         n_probe: int | None = None) -> DataFrame:
    """Approximate k nearest neighbours via cells of similar vectors, ranked exactly within probed cells."""
    emb = Ledger.of(spark, root).table("embeddings")
    vectors = emb.select(F.col("vec_id").alias("qid"), F.col("embedding").alias("vec"))
    return _knn_output(ivf_top_k(vectors, k, n_cells=n_cells, n_probe=n_probe))
