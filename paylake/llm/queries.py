"""The training-data jobs over the tables of one folder, with production settings.

Each function takes a session and the folder that holds the tables, and returns
one row per document with figures that let two runs or two tables be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import decontamination, katz, mixing, near_duplicates, quality, sharding
from paylake.llm.exact_copies import copy_groups
from paylake.llm.repeats import remove_repeats
from paylake.llm.token_counts import count_tokens
from paylake.session import new_run_folder


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts, repeats and compression bands of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality.measure_quality(docs)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of 150% of all words takes."""
    return mixing.mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in a random order over eight shards, with what each shard holds of it.

    The shards are written with all columns, one folder each; sizes and checksums are of the texts read back.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = new_run_folder(spark, "document_shards")
    shuffled = sharding.shuffle_into_shards(docs, row_bytes=sharding.byte_size(F.col("text")))
    shuffled.write.partitionBy("shard").parquet(path)
    # With its schema given, an empty table can be read too.
    return spark.read.schema(shuffled.schema).parquet(path).select(
        "doc_id", sharding.byte_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that every document quotes, and the words they cover."""
    found = decontamination.find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                               spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document under the vocabulary in the folder ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes that every document loses when repeated strings of 200 bytes are cut out."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        "kept_sha256")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document; one in seven is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = katz.train(docs.where(~held_out))
    return katz.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of exact copies of every document, and which of them stays."""
    return copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_folder(spark, "exact_copies"))
