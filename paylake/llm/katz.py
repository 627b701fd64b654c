"""Score texts with a Katz backoff model of word pairs, trained on part of the corpus.

A pair seen in training has its Good-Turing discounted share of what follows its
first word. Any other word gets its own share of the text, times a backoff weight
that makes the shares after each word add up to one.

In logarithms a text's score is a sum over its words, of the word's share and its
backoff weight for what follows, and a sum over its known pairs, of what the pair
gains over backoff. So the model is two tables, words and pairs. Tasks hold the most
frequent rows of both; occurrences of all others are joined with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.lookups import key_filter, may_contain
from paylake.llm.words import NONBLANK, PIECE_BYTES, mix, pieces, split_words
from paylake.session import new_run_folder

#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Rows of each table that every task holds, some 30 MB; also bounds the share of a key that a join meets.
HELD_ROWS = 1_000_000
#: log2 of the bits in the filter for known pairs.
FILTER_BITS = 27

_STEP = np.uint64(0xD1342543DE82EF95)
#: Stand for the beginning of a text, as the word before the first, and for its end.
BEGIN, END = np.uint64(1), np.uint64(2)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word before, word) for every word of every text and its end."""
    words = split_words(texts, NONBLANK, lower=True)
    counts = words.counts + 1
    last = np.cumsum(counts) - 1
    token = np.full(int(counts.sum()), END)
    token[np.delete(np.arange(len(token)), last)] = words.hashes()
    before = np.append(BEGIN, token[:-1])
    before[last - counts + 1] = BEGIN
    return np.repeat(np.arange(len(texts)), counts), before, token


def pair_key(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """One key for two words in order."""
    return mix(before * _STEP + token)


def _count_pairs(docs: DataFrame) -> DataFrame:
    """(before, word, n): how often each word follows each other one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            _, before, token = _tokens(part.column(0))
            _, first, n = np.unique(pair_key(before, token), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(before[first].view(np.int64)), pa.array(token[first].view(np.int64)),
                                              pa.array(n)], ["before", "word", "n"])

    return docs.select("text").mapInArrow(run, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))


def _count_words(docs: DataFrame) -> DataFrame:
    """(key, n): how often each word, and the end, occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            found, n = np.unique(_tokens(part.column(0))[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _add_keys(pairs: DataFrame) -> DataFrame:
    """Replace the two words of a pair by its key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            before, token = (part.column(k).to_numpy().view(np.uint64) for k in (0, 1))
            key = pa.array(pair_key(before, token).view(np.int64))
            yield pa.RecordBatch.from_arrays([key, part.column(2), part.column(3)], ["key", "n", "gain"])

    return pairs.mapInArrow(run, "key long, n long, gain double")


def discounts(counts: dict[int, int]) -> dict[int, float]:
    """Good-Turing factors for the counts from 1 to ``DISCOUNTED``.

    ``counts`` tells how many things were seen once, twice and so on. Where there are
    too few of them for the estimate, half a count is taken off instead.
    """
    out = {}
    ones = counts.get(1, 0)
    common = (DISCOUNTED + 1) * counts.get(DISCOUNTED + 1, 0) / ones if ones else 1.0
    for r in range(1, DISCOUNTED + 1):
        share = (r + 1) * counts.get(r + 1, 0) / (r * counts[r]) if counts.get(r) else 0.0
        factor = (share - common) / (1 - common) if common < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


def _discounted(n: Column, factors: dict[int, float]) -> Column:
    """The count less its discount."""
    table = F.create_map(*(F.lit(x) for pair in factors.items() for x in pair))
    return n * F.coalesce(F.try_element_at(table, n.cast("int")), F.lit(1.0))


def _histogram(table: DataFrame) -> dict[int, int]:
    rows = table.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").agg(F.count("*").alias("times")).collect()
    return {r["n"]: r["times"] for r in rows}


@dataclass
class KatzModel:
    """``words`` has (key, n, share, weight) and ``pairs`` (key, n, gain), all in log10 but n.

    A word that is only the beginning has n = 0. ``unseen`` is the share of the unseen word.
    """

    words: DataFrame
    pairs: DataFrame
    tokens: int
    vocabulary: int
    unseen: float


def train(docs: DataFrame) -> KatzModel:
    """Count all texts of ``docs`` (column ``text``) and store the model under the checkpoint folder.

    Shares are exactly normalised: over all known words and one unseen word, they add
    up to one, alone and after any word.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "katz")
    _count_words(docs).write.parquet(f"{folder}/word_counts")
    words = spark.read.parquet(f"{folder}/word_counts")
    _count_pairs(docs).write.parquet(f"{folder}/pair_counts")
    counted = spark.read.parquet(f"{folder}/pair_counts")

    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    left = _discounted(F.col("n"), discounts(_histogram(words)))
    total = words.agg(F.sum(left)).first()[0] or 0.0
    # What the discounts took from known words is the unseen word's; half a count at least.
    spare = max(tokens - total, 0.5)
    share = left / F.lit(total + spare)
    words = words.withColumn("share", share)

    pair_left = _discounted(F.col("n"), discounts(_histogram(counted)))
    # Something follows every word but the end, of which there are as many as beginnings.
    end, begin = (F.lit(int(x)) for x in (END, BEGIN))
    seen = words.select(F.when(F.col("key") == end, begin).otherwise(F.col("key")).alias("before"), F.col("n").alias("followed"))
    known = (counted.join(words.select(F.col("key").alias("word"), "share"), "word")
             .select("before", "word", "n", "share", pair_left.alias("left")))
    sums = known.groupBy("before").agg(F.sum("left").alias("left"), F.sum("share").alias("shares"))
    # Half a count at least is left to words that never followed.
    whole = F.greatest(F.col("followed"), F.coalesce("left", F.lit(0.0)) + 0.5)
    weight = (1 - F.coalesce("left", F.lit(0.0)) / whole) / (1 - F.coalesce("shares", F.lit(0.0)))
    after = seen.join(sums, "before", "left").select("before", whole.alias("whole"), F.log10(weight).alias("weight"))
    after.write.parquet(f"{folder}/backoff")
    after = spark.read.parquet(f"{folder}/backoff")

    (words.join(after.select(F.col("before").alias("key"), "weight"), "key", "full")
     .select("key", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce(F.log10("share"), F.lit(0.0)).alias("share"),
             F.coalesce("weight", F.lit(0.0)).alias("weight")).write.parquet(f"{folder}/words"))
    gain = F.log10(F.col("left") / F.col("whole")) - F.col("weight") - F.log10("share")
    _add_keys(known.join(after, "before").select("before", "word", "n", gain.alias("gain"))).write.parquet(f"{folder}/pairs")
    return KatzModel(spark.read.parquet(f"{folder}/words"), spark.read.parquet(f"{folder}/pairs"),
                     tokens, vocabulary, float(np.log10(spare / (total + spare))))


def _most_frequent(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table by its count ``n``: at most ``HELD_ROWS`` of the most frequent rows, and the rest."""
    level = F.floor(8 * F.log2(F.col("n") + 1)).cast("int")  # some 500 levels at most
    sizes = table.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).orderBy(F.desc("level")).collect()
    total, least = 0, 1 << 30
    for size in sizes:
        total += size["rows"]
        if total > HELD_ROWS:
            break
        least = size["level"]
    return table.where(level >= least), table.where(level < least)


class _Held:
    """Rows of a table as sorted arrays, for lookup inside a task.

    Keys are hashes, so their first bits tell where to look, give or take a few
    places. A last row without values ends every search.
    """

    BITS = np.uint64(20)

    def __init__(self, table: DataFrame) -> None:
        rows = table.toArrow().combine_chunks()
        keys = rows.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], ~np.uint64(0))
        self.values = [np.append(rows.column(c).to_numpy()[order], 0).astype(np.float32 if c == "gain" else np.float64)
                       for c in rows.column_names if c != "key"]
        starts = np.arange(1 << int(self.BITS), dtype=np.uint64) << (np.uint64(64) - self.BITS)
        self.first = np.searchsorted(self.keys, starts).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is held, and where."""
        at = self.first[keys >> (np.uint64(64) - self.BITS)]
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        return self.keys[at] == keys, at


_REST = pa.struct([("key", pa.int64()), ("n", pa.int32()), ("m", pa.int32())])


def _rest(texts: int, owner: np.ndarray, *columns: np.ndarray) -> pa.Array:
    """For each text, the list of its (key, n, m)."""
    order = np.argsort(owner, kind="stable")
    places = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=texts))]).astype(np.int32)
    values = [pa.array(c[order].astype(kind)) for c, kind in zip(columns, (np.int64, np.int32, np.int32))]
    return pa.ListArray.from_arrays(pa.array(places), pa.StructArray.from_arrays(values, fields=list(_REST)))


def score_texts(docs: DataFrame, model: KatzModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text of ``docs``, its end included.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (by counts alone, each raised by one) and ``score``. Tokens are
    lower-cased runs without white space, and the end. A null text is empty and has
    only its end; repeated rows are scored one by one. Other columns are
    ignored.
    """
    floor = -float(np.log10(model.tokens + model.vocabulary + 1))
    held_words, other_words = _most_frequent(model.words)
    held_pairs, other_pairs = _most_frequent(model.pairs)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((_Held(held_words), _Held(held_pairs.select("key", "gain")), key_filter(other_pairs, "key", FILTER_BITS)))
    unseen = model.unseen

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, bitmap = shared.value
        # Small pieces, as the task also holds the tables.
        for part in pieces(batches, "text", PIECE_BYTES // 4):
            texts = part.num_rows
            owner, before, token = _tokens(part.column(2))
            known, at = words.find(token)
            n, share = (v[at] for v in words.values[:2])
            # The word before is looked up already, but for the beginning.
            start, nowhere = before == BEGIN, words.find(np.array([BEGIN]))
            led, back = (np.where(start, b[0], np.append(b[:1], a[:-1])) for a, b in zip((known, at), nowhere))
            weight = words.values[2][back]
            pair = pair_key(before, token)
            paired, place = pairs.find(pair)
            gain = pairs.values[0][place]
            # What isn't held counts as unseen until the join puts it right.
            score = np.where(known, share, unseen) + np.where(led, weight, 0) + np.where(paired, gain, 0)
            base = np.where(known, np.log10(n + 1), 0) + floor
            ask = ~paired & may_contain(bitmap, pair)
            asked = [(owner[~known], token[~known], 1, 0), (owner[~led], before[~led], 0, 1), (owner[ask], pair[ask], 1, 0)]
            rest = _rest(texts, np.concatenate([a[0] for a in asked]), np.concatenate([a[1] for a in asked]).view(np.int64),
                         *(np.concatenate([np.full(len(a[0]), a[k]) for a in asked]) for k in (2, 3)))
            sums = [np.bincount(owner, x, texts) for x in (base, score)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(np.bincount(owner, minlength=texts)),
                 pa.array(np.bincount(owner, known & (n > 0), texts).astype(np.int64)), *map(pa.array, sums), rest],
                ["row", "id", "n_tokens", "n_known", "base_score", "score", "rest"])

    chosen = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                         F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    first = chosen.mapInArrow(run, f"row long, id {kind}, n_tokens long, n_known long, base_score double, score double, "
                                   "rest array<struct<key: long, n: int, m: int>>")
    nothing = F.lit(0.0)
    table = (other_words.select("key", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"),
                                (F.col("share") - unseen).alias("share"), "weight")
             .union(other_pairs.select("key", F.lit(0), nothing, F.col("gain").cast("double"), nothing)))
    # One row per question, the first of which also carries what the task found itself.
    figures = ["id", "n_tokens", "n_known", "base_score", "score"]
    asked = first.select("row", *figures, F.posexplode_outer("rest").alias("place", "ask"))
    leading = F.coalesce(F.col("place") == 0, F.lit(True))
    asked = asked.select("row", *(F.when(leading, F.col(c)).alias(c) for c in figures), "ask.n", "ask.m",
                         F.coalesce("ask.key", "row").alias("key"))
    more = {"n_known": F.col("n") * F.col("known"), "base_score": F.col("n") * F.col("base"),
            "score": F.col("n") * F.col("share") + F.col("m") * F.col("weight")}
    total = lambda c: F.sum(F.coalesce(c, F.lit(0)) + F.coalesce(more[c], F.lit(0))).alias(c)
    return (asked.join(table, "key", "left").groupBy("row")
            .agg(F.max("id").alias(id_column), F.max("n_tokens").alias("n_tokens"), *map(total, more)).drop("row"))
