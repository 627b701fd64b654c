"""Heading-aware chunking of Markdown documents.

Rules:

1. Text is split on ``\\n`` (``\\r`` stays); lines equal to ``---`` once
   stripped are dropped.
2. A heading is one to four ``#`` in column 0, white space, then at least one
   more character; its text is the rest, stripped. ``#####`` is body text.
3. A level-k heading sets level k and clears deeper levels; the path joins
   the set levels with `` > ``. Text before the first heading has an empty
   heading and path.
4. A section's body is its lines joined with ``\\n`` and stripped. For
   chunks, bodies under ``min_chars`` are dropped.
5. Chunk text is path, blank line, body (or the body alone without a path).
   Longer than ``max_chars``, it is cut into paragraphs at runs of two or
   more ``\\n`` and packed greedily; each later piece opens with
   ``<path> (continued)``. Paragraphs are never cut.

Line order matters, so lines are ordered by position within their
document; each document is one window partition, and all per-section and
per-chunk work is array arithmetic inside a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.text import WS, strip

#: Markdown heading: one to four '#', white space, then at least one character.
HEADING = rf"(?sU)^(#{{1,4}}){WS}+(.+)"
MIN_CHARS = 100
MAX_CHARS = 2000


def markdown_sections(docs: DataFrame) -> DataFrame:
    """One row per section with a non-empty body.

    Input columns: ``source``, ``document_type``, ``text``. Output adds
    ``section_index`` (0-based among the document's rows), ``heading``,
    ``heading_path``, ``body`` and ``body_length``.
    """
    lines = docs.select("source", "document_type",
                        F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    lines = lines.filter(strip("line") != "---")
    is_head = F.col("line").rlike(HEADING)
    lines = lines.select(
        "source", "document_type", "pos", "line", is_head.alias("is_head"),
        F.when(is_head, F.length(F.regexp_extract("line", HEADING, 1))).alias("level"),
        F.when(is_head, strip(F.regexp_extract("line", HEADING, 2))).alias("htext"))
    running = (Window.partitionBy("source").orderBy("pos")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = [F.last(F.when(F.col("level") <= k, F.struct(
        F.when(F.col("level") == k, F.col("htext")).alias("t"))), ignorenulls=True).over(running)["t"]
        for k in range(1, 5)]
    lines = lines.select(
        "source", "document_type", "pos", "line", "is_head", "htext",
        F.sum(F.col("is_head").cast("int")).over(running).alias("section_no"),
        F.concat_ws(" > ", *levels).alias("path"))
    sections = lines.groupBy("source", "document_type", "section_no").agg(
        F.max(F.when(F.col("is_head"), F.struct(F.col("htext").alias("heading"),
                                                 F.col("path").alias("heading_path")))).alias("h"),
        F.array_sort(F.collect_list(F.when(~F.col("is_head"), F.struct("pos", "line"))))
        .alias("body_lines"))
    body = strip(F.array_join(F.transform("body_lines", lambda x: x["line"]), "\n"))
    sections = sections.select(
        "source", "document_type", "section_no",
        F.coalesce(F.col("h.heading"), F.lit("")).alias("heading"),
        F.coalesce(F.col("h.heading_path"), F.lit("")).alias("heading_path"),
        body.alias("body")).filter(F.col("body") != "")
    order = Window.partitionBy("source").orderBy("section_no")
    return sections.select(
        "source", "document_type",
        (F.row_number().over(order) - 1).cast("int").alias("section_index"),
        "heading", "heading_path", "body", F.length("body").cast("int").alias("body_length"))


def _pack_paragraphs(text, path, max_chars: int):
    """Greedy paragraph packing of one chunk text, as an array of pieces."""
    paragraphs = F.split(text, "\n\n+", -1)
    header = F.when(path != "", F.array(F.concat(path, F.lit(" (continued)")))).otherwise(
        F.array().cast("array<string>"))
    header_len = F.when(path != "", F.length(path) + len(" (continued)")).otherwise(F.lit(0))
    init = F.struct(F.array().cast("array<string>").alias("done"),
                    F.array().cast("array<string>").alias("cur"),
                    F.lit(0).cast("long").alias("n"))

    def step(acc, p):
        close = (acc["n"] + F.length(p) > max_chars) & (F.size(acc["cur"]) > 0)
        return F.when(close, F.struct(
            F.concat(acc["done"], F.array(F.array_join(acc["cur"], "\n\n"))).alias("done"),
            F.concat(header, F.array(p)).alias("cur"),
            (header_len + F.length(p)).cast("long").alias("n"))).otherwise(F.struct(
                acc["done"].alias("done"), F.concat(acc["cur"], F.array(p)).alias("cur"),
                (acc["n"] + F.length(p)).cast("long").alias("n")))

    def finish(acc):
        return F.when(F.size(acc["cur"]) > 0,
                      F.concat(acc["done"], F.array(F.array_join(acc["cur"], "\n\n")))
                      ).otherwise(acc["done"])

    return F.aggregate(paragraphs, init, step, finish)


def document_chunks(sections: DataFrame, min_chars: int = MIN_CHARS,
                    max_chars: int = MAX_CHARS) -> DataFrame:
    """Retrieval chunks from sections: drop short bodies, prefix the path, split long chunks."""
    kept = sections.filter(F.col("body_length") >= min_chars)
    text = F.when(F.col("heading_path") != "",
                  F.concat("heading_path", F.lit("\n\n"), "body")).otherwise(F.col("body"))
    kept = kept.withColumn("chunk_text", text)
    pieces = F.when(F.length("chunk_text") <= max_chars, F.array("chunk_text")).otherwise(
        _pack_paragraphs(F.col("chunk_text"), F.col("heading_path"), max_chars))
    ex = kept.select("source", "document_type", "heading_path", "heading", "section_index",
                     F.posexplode(pieces).alias("piece", "text"))
    order = Window.partitionBy("source").orderBy("section_index", "piece")
    return ex.select(
        "source", "document_type", "heading_path", "heading",
        (F.row_number().over(order) - 1).cast("int").alias("chunk_index"),
        F.col("text").alias("chunk_text"), F.length("text").cast("int").alias("chunk_length"))


def chunk_stats(chunks: DataFrame) -> DataFrame:
    """Chunks per source and overall (source NULL) with min, max and total characters."""
    aggs = [F.count("*").cast("long").alias("chunk_count"),
            F.min("chunk_length").cast("int").alias("min_chars"),
            F.max("chunk_length").cast("int").alias("max_chars"),
            F.sum("chunk_length").cast("long").alias("total_chars")]
    per_source = chunks.groupBy("source").agg(*aggs)
    overall = per_source.agg(
        F.sum("chunk_count").cast("long").alias("chunk_count"),
        F.min("min_chars").cast("int").alias("min_chars"),
        F.max("max_chars").cast("int").alias("max_chars"),
        F.sum("total_chars").cast("long").alias("total_chars")
    ).filter(F.col("chunk_count") > 0).select(F.lit(None).cast("string").alias("source"), "*")
    return per_source.unionByName(overall)
