"""Group near-duplicate documents by the weighted overlap of their five-word runs.

A document is a bag: every run of five words with the number of times it occurs.
BagMinHash draws random points over each run's weight; the earliest point in each
of the signature's slots agrees between two bags with a probability equal to their
weighted Jaccard similarity. Bands of slots bring similar documents together, and
each proposed link is checked on the bags themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.components import connected_components
from paylake.llm.lookups import broadcast_if_small
from paylake.llm.words import ALNUM, Words, mix, pieces, split_words
from paylake.session import stored

SHINGLE = 5
#: Links join bags whose shared weight is at least this share of their joint weight.
SIMILARITY = 0.8
#: 24 bands of 5 slots miss a pair at the limit once in 14,000 times.
BANDS, SLOTS_PER_BAND = 24, 5
SLOTS = BANDS * SLOTS_PER_BAND

_STEP = np.uint64(0xD1342543DE82EF95)


def _text_keys(words: Words) -> list[bytes]:
    """A 16-byte digest of each text's words, equal for texts that differ only in case and punctuation."""
    inside = ALNUM[words.data]
    gap = np.zeros(len(inside), bool)
    gap[words.ends[words.ends < len(inside)]] = True
    kept = inside | (gap & ~inside)
    plain = np.where(inside, words.data, np.uint8(32))[kept]
    at = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
    return [hashlib.blake2b(plain[a:b].tobytes().rstrip(b" "), digest_size=16).digest() for a, b in zip(at, at[1:])]


def _bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, run, weight) for every distinct run of words in each text; a text of fewer than five words is one run."""
    hashes, owner = words.hashes(), words.text_of()
    grams, whole = words.grams(hashes, SHINGLE)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == size)
        grams[words.first[short]] = words.grams(hashes, size)[0][words.first[short]]
        whole[words.first[short]] = True
    at = np.flatnonzero(whole)
    _, first, weight = np.unique(mix(grams[at] + owner[at].astype(np.uint64) * _STEP), return_index=True, return_counts=True)
    return owner[at][first], grams[at][first], weight


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def signatures(texts: int, owner: np.ndarray, run: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """BagMinHash signatures, one row of ``SLOTS`` arrival times per text; infinite for an empty bag.

    Weights are cut into strips [0, 1), [1, 2), [2, 4), [4, 8) and so on. Each strip
    of a run has its own Poisson process, whose rate is the strip's width; a point
    counts if it falls below the run's weight. The same run thus gives the same
    points in every bag. Points are drawn only up to the time by which every slot is
    likely to be taken; bags with an empty slot are drawn again up to a later time.
    """
    out = np.full((texts, SLOTS), np.inf)
    total = np.bincount(owner, weight, texts)
    until = np.divide(SLOTS * (np.log(SLOTS) + 5), total, out=np.zeros(texts), where=total > 0)
    while len(owner):
        low, high = 0, 1
        here = np.arange(len(owner))
        while len(here := here[weight[here] > low]):
            _draw(out, owner[here], run[here], weight[here], until, low, high)
            low, high = high, 2 * high
        open_ = np.isinf(out).any(axis=1) & (total > 0)
        until = until * 2
        left = open_[owner]
        owner, run, weight = owner[left], run[left], weight[left]
    return out


def _draw(out: np.ndarray, owner, run, weight, until, low: int, high: int) -> None:
    """Enter the points of the strip from ``low`` to ``high`` into the signatures ``out``."""
    state = mix(run + np.array([high], np.uint64) * _STEP)
    time = np.zeros(len(run))
    while len(state):
        state = state + _STEP
        first = mix(state)
        time = time - np.log(_uniform(first)) / (high - low)
        going = time <= until[owner]
        owner, weight, state, time = owner[going], weight[going], state[going], time[going]
        second = mix(first[going] ^ _STEP)
        level = low + ((second >> np.uint64(32)) % np.uint64(high - low)).astype(np.int64)
        hit = level < weight
        slot = (second & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)
        np.minimum.at(out, (owner[hit], slot[hit].astype(np.int64)), time[hit])


def _band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash per band of slots, distinct between bands."""
    slots = signature.view(np.uint64).reshape(len(signature), BANDS, SLOTS_PER_BAND)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), slots.shape[:2])
    for k in range(SLOTS_PER_BAND):
        total = mix(total * _STEP + slots[:, :, k])
    return total.view(np.int64)


def _sign(docs: DataFrame) -> DataFrame:
    """(row, id, key, bands, runs) of every document; ``runs`` is the weight of its bag."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            words = split_words(part.column(2), ALNUM, lower=True)
            owner, run_of, weight = _bags(words)
            bands = _band_hashes(signatures(part.num_rows, owner, run_of, weight))
            runs = np.bincount(owner, weight, part.num_rows).astype(np.int64)
            places = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(_text_keys(words), pa.binary()),
                 pa.ListArray.from_arrays(places, pa.array(bands.ravel())), pa.array(runs)], ["row", "id", "key", "bands", "runs"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"row long, id {kind}, key binary, bands array<long>, runs long")


def _buckets(texts: DataFrame) -> DataFrame:
    """(row, runs, band, size, leaders) for every text in a bucket of two or more.

    The leader is the member that meets the most texts over all its buckets. Of many variants
    of one text, that is one in their midst: it leads most of their buckets and is similar to most of
    them, so each variant has few leaders to meet. Buckets of up to three also have a second leader.
    """
    members = texts.select("row", "runs", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "band"))
    members = members.join(members.groupBy("row").agg(F.sum("size").alias("met")), "row")
    place = F.struct("met", "row")
    ends = members.groupBy("band").agg(F.max(place).alias("first"), F.min(place).alias("last"))
    leaders = F.when(F.col("size") > 3, F.array("first.row")).otherwise(F.array("first.row", "last.row"))
    return members.join(ends, "band").select("row", "runs", "band", "size", leaders.alias("leaders"))


def _with_leaders(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of every member of a bucket with its leaders: all pairs, up to three members."""
    pairs = buckets.select("row", F.explode("leaders").alias("leader")).where("row <> leader")
    return pairs.select(F.least("row", "leader").alias("a"), F.greatest("row", "leader").alias("b")).distinct()


def _open_texts(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """(row, runs, label) of the texts that share a bucket with a text of another class.

    In buckets of up to three members, all have met.
    """
    members = buckets.where("size > 3").join(labels.withColumnRenamed("node", "row"), "row", "left").select(
        "row", "runs", "band", F.coalesce("label", "row").alias("label"))
    mixed = members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    return members.join(mixed, "band", "left_semi").select("row", "runs", "label").distinct()


def _with_elements(texts: DataFrame) -> DataFrame:
    """(row, runs, label, elements) of texts (row, runs, label, text).

    A run of words that occurs three times in a text gives three elements, so that the
    weight two bags share is the number of elements that their texts share.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            owner, gram, weight = _bags(split_words(part.column(3), ALNUM, lower=True))
            time = np.arange(int(weight.sum())) - np.repeat(np.cumsum(weight) - weight, weight)
            elements = mix(np.repeat(gram, weight) + time.astype(np.uint64) * _STEP)
            order = np.argsort(np.repeat(owner, weight), kind="stable")
            places = np.concatenate([[0], np.cumsum(np.bincount(owner, weight, part.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], pa.ListArray.from_arrays(pa.array(places), pa.array(elements[order].view(np.int64)))],
                ["row", "runs", "label", "elements"])

    return texts.select("row", "runs", "label", "text").mapInArrow(run, "row long, runs long, label long, elements array<long>")


def _between_classes(bags: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts of different classes that may be similar; no similar pair is missing.

    Each text's elements are put in order, the rarest first. Two similar texts share an
    element early in both orders, as what follows their first shared element bounds what
    they share. So texts meet only by their early elements, of which most occur nowhere else.
    """
    spread = bags.select("row", "runs", "label", F.explode("elements").alias("element"))
    shared = spread.groupBy("element").agg(F.count("*").alias("texts")).where("texts > 1")
    own = Window.partitionBy("row")
    # Elements of no other text come first; only their number matters.
    left = F.count("*").over(own) - F.row_number().over(own.orderBy("texts", "element")) + 1
    early = stored(spread.join(shared, "element").withColumn("left", left)
                   .where(F.col("left") >= SIMILARITY * F.col("runs") - 1e-9).drop("texts"))
    # The largest class of an element is only met by others, so its members need not meet each other.
    largest = (early.groupBy("element", "label").agg(F.count("*").alias("texts"))
               .groupBy("element").agg(F.max_by("label", F.struct("texts", "label")).alias("largest"), F.count("*").alias("classes"))
               .where("classes > 1").drop("classes"))
    early = early.join(largest, "element")
    other = early.where("label <> largest").drop("largest").toDF("element", "row2", "runs2", "label2", "left2")
    enough = F.least("left", "left2") * (1 + SIMILARITY) >= SIMILARITY * (F.col("runs") + F.col("runs2")) - 1e-9
    return (early.join(other, "element").where(F.expr("label <> label2 and (label = largest or row < row2)") & enough)
            .select(F.least("row", "row2").alias("a"), F.greatest("row", "row2").alias("b")).distinct())


def _similar(pairs: DataFrame) -> DataFrame:
    """Of the pairs (a, b, text_a, text_b), those whose bags overlap enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for y in pieces(batches, "text_a") for x in pieces(iter([y]), "text_b")):
            keys, weights, total = [], [], np.zeros(part.num_rows)
            for column in (2, 3):
                owner, gram, weight = _bags(split_words(part.column(column), ALNUM, lower=True))
                keys.append(mix(gram + owner.astype(np.uint64) * _STEP))
                weights.append((owner, weight))
                total += np.bincount(owner, weight, part.num_rows)
            _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            (owner, first), (_, second) = weights
            shared = np.bincount(owner[i], np.minimum(first[i], second[j]), part.num_rows)
            linked = shared * (1 + SIMILARITY) >= SIMILARITY * total - 1e-9
            yield part.select(["a", "b"]).filter(pa.array(linked))

    return pairs.mapInArrow(run, "a long, b long")


def _linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Of the stored pairs (a, b) of rows, those whose texts are similar."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct())
    bodies = stored(docs.select("row", "text").join(broadcast_if_small(wanted), "row"))
    return stored(_similar(pairs.join(bodies.toDF("a", "text_a"), "a").join(bodies.toDF("b", "text_b"), "b")
                           .select("a", "b", "text_a", "text_b")))


def _all_links(docs: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between similar texts, and the class label of every text that has one.

    Members of a bucket first meet its leaders, which joins most classes at a cost that
    grows with the members. Texts that still share a bucket with another class then meet
    where they share rare runs of words.
    """
    buckets = stored(_buckets(texts))
    links = _linked(docs, stored(_with_leaders(buckets)))
    labels = connected_components(links)
    open_texts = stored(_open_texts(buckets, labels))
    bags = stored(_with_elements(docs.select("row", "text").join(broadcast_if_small(open_texts), "row")))
    pairs = stored(_between_classes(bags))
    if pairs.isEmpty():
        return links, labels
    found = _linked(docs, pairs)
    if found.isEmpty():
        return links, labels
    return links.union(found), connected_components(found, labels)


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Signed documents, and for every distinct text (key) its class: smallest id and row, size, links of the text."""
    signed = stored(_sign(docs))
    texts = signed.groupBy("key").agg(F.min("row").alias("row"), F.first("bands").alias("bands"), F.first("runs").alias("runs"),
                                      F.min(F.struct("id", "row")).alias("best"), F.count("*").alias("copies"))
    texts = stored(texts)
    links, labels = _all_links(docs, texts)
    degree = links.select(F.explode(F.array("a", "b")).alias("row")).groupBy("row").agg(F.count("*").alias("n_links"))
    grouped = (texts.drop("bands", "runs").join(labels.withColumnRenamed("node", "row"), "row", "left")
               .join(degree, "row", "left").withColumn("label", F.coalesce("label", "row")))
    classes = grouped.groupBy("label").agg(F.min("best").alias("best"), F.sum("copies").alias("class_size"))
    return signed, grouped.drop("best").join(classes, "label").select(
        "key", "best", "class_size", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                       F.col(text_column).alias("text"))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The class of near duplicates that every row of ``docs`` belongs to.

    Returns the id, ``class_id`` (smallest id of the class), ``class_size`` (rows)
    and ``n_links`` (similar texts its own text was linked to). Words are lower-cased
    letters and digits; texts with equal words are copies. Null, empty and wordless
    texts are copies of each other. ``docs`` is read several times and must list its rows in
    the same order, as files do; other columns are ignored.
    """
    signed, classes = _classes(_rows(docs, id_column, text_column))
    return signed.select("id", "key").join(classes, "key").select(
        F.col("id").alias(id_column), F.col("best.id").alias("class_id"), "class_size", "n_links")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of every class, that with the smallest id, with all its columns."""
    signed, classes = _classes(_rows(docs, id_column, text_column))
    extra = stored(signed.select("row", "key").join(classes, "key").where("row <> best.row").select("row"))
    row = F.monotonically_increasing_id().alias("row")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row)
    return whole.join(broadcast_if_small(extra), "row", "left_anti").select("doc.*")
