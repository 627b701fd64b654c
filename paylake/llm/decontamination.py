"""Find benchmark passages in training documents by winnowed fingerprints.

Every run of 13 words holds nine runs of 5 words; the one with the lowest hash is
the fingerprint of that stretch. Two texts that share 13 words share their
fingerprint too, so joining fingerprints misses nothing. Each hit is then extended
word by word on both sides, which drops chance matches and gives the exact span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.lookups import broadcast_if_small, key_filter, may_contain
from paylake.llm.words import ALNUM, Words, mix, pieces, sliding, split_words

WINDOW = 13
GRAM = 5
#: Share of a document's words, in percent, from which it counts as contaminated.
CONTAMINATED_PERCENT = 5
#: log2 of the bits in the filter that every task gets: 2 MB, however large the benchmark.
FILTER_BITS = 24

_CONTEXT = pa.struct([("hash", pa.int64()), ("at", pa.int32()),
                      ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])
_HITS = "array<struct<hash: long, at: int, before: array<string>, after: array<string>>>"


def _winnow(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Which 5-word runs have the lowest hash of some 13-word window of their text."""
    n, width = len(hashes), WINDOW - GRAM + 1
    chosen = np.zeros(n, bool)
    if n < WINDOW:
        return chosen
    grams = words.grams(hashes, GRAM)[0] | np.uint64(1)
    whole = np.arange(n) + WINDOW <= np.repeat(words.first[1:], words.counts)
    lowest = np.zeros(n + width - 1, np.uint64)
    found = sliding(np.minimum, grams, width)
    lowest[width - 1:width - 1 + len(found)] = np.where(whole[:len(found)], found, np.uint64(0))
    return sliding(np.maximum, lowest, width) == grams


def _fingerprints(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the fingerprints for items of ``size`` words, 13 standing for all longer ones."""
    gram = GRAM if size == WINDOW else size
    grams, whole = words.grams(hashes, gram)
    at = np.flatnonzero(_winnow(words, hashes) if size == WINDOW else whole)
    return at, mix(grams[at] + np.uint64(size))


def _context(words: Words, at: int, value: int, begin: int, end: int, size: int) -> dict:
    """A fingerprint with the words around it that one window with it can reach."""
    reach = WINDOW - GRAM if size == WINDOW else 0
    return {"hash": value, "at": at - begin,
            "before": [words.word(i) for i in range(at - 1, max(begin, at - reach) - 1, -1)],
            "after": [words.word(i) for i in range(at, min(end, at + size))]}


def _item_fingerprints(benchmark: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows (item, size, hash, before, after); short items are one window of their own size."""
    chosen = benchmark.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            words = split_words(part.column(1), ALNUM, lower=True)
            hashes, owner, items, sizes, found = words.hashes(), words.text_of(), [], [], []
            lengths = np.minimum(words.counts, WINDOW)
            for size in set(lengths.tolist()) - {0}:
                at, values = _fingerprints(words, hashes, size)
                for i, value in zip(at.tolist(), values.view(np.int64).tolist()):
                    text = owner[i]
                    if lengths[text] == size:
                        items.append(part.column(0)[text].as_py())
                        sizes.append(size)
                        found.append(_context(words, i, value, words.first[text], words.first[text + 1], size))
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(sizes, pa.int32()), pa.array(found, _CONTEXT)],
                ["item", "size", "hit"])

    return (chosen.mapInArrow(run, "item string, size int, hit struct<hash: long, at: int, before: array<string>, "
                                   "after: array<string>>")
            .select("item", "size", "hit.hash", "hit.before", "hit.after").distinct())


def _possible_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(row, id, n_words, hits): fingerprints of each document that pass the items' filter."""
    sizes = [r["size"] for r in items.select("size").distinct().collect()]  # 13 at most
    bitmap = docs.sparkSession.sparkContext.broadcast(key_filter(items, "hash", FILTER_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bitmap.value
        for part in pieces(batches, "text"):
            words = split_words(part.column(2), ALNUM, lower=True)
            hashes, owner = words.hashes(), words.text_of()
            hits: list[list] = [[] for _ in range(part.num_rows)]
            for size in sizes:
                at, values = _fingerprints(words, hashes, size)
                passed = may_contain(known, values)
                for i, value in zip(at[passed].tolist(), values[passed].view(np.int64).tolist()):
                    text = owner[i]
                    hits[text].append(_context(words, i, value, words.first[text], words.first[text + 1], size))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(words.counts), pa.array(hits, pa.list_(_CONTEXT))],
                ["row", "id", "n_words", "hits"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"row long, id {kind}, n_words long, hits {_HITS}")


def _shared(a: Column, b: Column) -> Column:
    """Number of leading elements that two arrays of words have in common."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _covered(spans: Column) -> Column:
    """Number of places that the spans (begin, end) cover."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("total"))

    def add(done: Column, span: Column) -> Column:
        new = span["end"] - F.greatest(done["upto"], span["begin"])
        return F.struct(F.greatest(done["upto"], span["end"]).alias("upto"),
                        (done["total"] + F.greatest(F.lit(0), new)).alias("total"))

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["total"])


def _overlap(docs: DataFrame, benchmark: DataFrame, item_column: str, item_text: str) -> DataFrame:
    items = _item_fingerprints(benchmark, item_column, item_text).checkpoint()
    found = _possible_hits(docs, items).select("row", "id", "n_words", F.explode_outer("hits").alias("hit"))
    # Rows without a hit get a hash of their own, so that they don't meet in one task.
    hits = found.select("row", "id", "n_words", "hit", F.coalesce("hit.hash", F.xxhash64("row")).alias("hash"))
    theirs = items.select("hash", "item", "size", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    left, right = _shared(F.col("hit.before"), F.col("item_before")), _shared(F.col("hit.after"), F.col("item_after"))
    real = left + right >= F.col("size")
    span = F.struct((F.col("hit.at") - left).alias("begin"), (F.col("hit.at") + right).alias("end"))
    return (hits.join(theirs, "hash", "left").groupBy("row", "id", "n_words")
            .agg(F.collect_set(F.when(real, F.col("item"))).alias("items"),
                 F.collect_set(F.when(real, span)).alias("spans"))
            .withColumn("n_hit", _covered(F.col("spans"))))


def _is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= CONTAMINATED_PERCENT * F.col("n_words"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """For every row of ``docs``, the benchmark items it quotes and the words they cover.

    An item is quoted if 13 of its words in a row occur, or all of them if it has
    fewer. Returns the id, ``n_words``, ``n_hit``, ``items`` (ids as strings,
    sorted, each once), ``spans`` (first word and end of each hit, which may
    overlap) and ``contaminated``. Null and empty texts have no words and quote
    nothing, items without words or id are never quoted. Repeated rows are judged
    one by one; other columns are ignored.
    """
    chosen = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                         F.col(text_column).alias("text"))
    return _overlap(chosen, benchmark, item_column, item_text).select(
        F.col("id").alias(id_column), "n_words", "n_hit", F.array_sort("items").alias("items"),
        F.array_sort("spans").alias("spans"), _is_contaminated().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all their columns.

    ``docs`` is read twice and must list its rows in the same order, as files do.
    """
    row = F.monotonically_increasing_id()
    chosen = docs.select(row.alias("row"), F.lit(None).cast("string").alias("id"), F.col(text_column).alias("text"))
    bad = _overlap(chosen, benchmark, item_column, item_text).where(_is_contaminated()).select("row").checkpoint()
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row.alias("row"))
    return whole.join(broadcast_if_small(bad), "row", "left_anti").select("doc.*")
