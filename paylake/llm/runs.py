"""Find stretches of words that repeat with a fixed period, and fold each into one period.

Menus, counters, spun text and stuck generators repeat a phrase many times over. Such
a stretch is a run: its words equal those one period before, it is at least two
periods long, and no neighbouring word continues it.

Every run holds a Lyndon word, one smaller than all its own suffixes, of one period's
length, under the usual or the reversed order of words. The longest such word at a
place ends where the next smaller suffix begins. So each place gives two candidates,
and the common prefix of the two suffixes and of what stands before them, both from
suffix trees, shows how far the candidate extends to either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.suffix_tree import CommonPrefixes, SuffixTree
from paylake.llm.words import NONBLANK, Words, mix, pieces, split_words

#: Shortest run, in words.
MIN_LENGTH = 12
#: Stretches share a suffix tree up to so many words; a longer stretch has its own.
TREE_WORDS = 50_000


def repeated_stretches(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of all stretches in which every word lies in ``size`` words that the stretch holds twice.

    A run of at least 2 x ``size`` words is such a stretch or part of one: all but its
    first period stood there one period before. Prose has next to none.
    """
    grams, whole = words.grams(hashes, size)
    at, owner = np.flatnonzero(whole), words.text_of().astype(np.uint64)
    while True:
        key = mix(grams[at] ^ mix(owner[at] + np.uint64(1)))
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        found = at[twice]
        new = np.concatenate([[True], (found[1:] > found[:-1] + size) | (owner[found[1:]] != owner[found[:-1]])])[:len(found)]
        if len(found) == len(at) or not len(found):
            last = np.flatnonzero(np.concatenate([new[1:], [True]]))[:new.sum()]
            return found[new], found[last] + size
        at = found
        owner[at] = np.cumsum(new).astype(np.uint64)


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For every place, the next one of lower rank; for the last ones, the place itself."""
    ranks, out, open_ = rank.tolist(), list(range(len(rank))), []
    for i, own in enumerate(ranks):
        while open_ and ranks[open_[-1]] > own:
            out[open_.pop()] = i
        open_.append(i)
    return np.array(out)


def runs_of(text: np.ndarray, min_length: int) -> np.ndarray:
    """(start, length, period) of all runs in a sequence of texts.

    Words are numbers from 0 on. A different negative number stands before, between
    and after the texts, so that no run crosses from one into the next.
    """
    size = len(text)
    tree = SuffixTree(text.tolist())
    after = CommonPrefixes(*tree.tour())
    falling = np.empty(size, np.int64)
    falling[tree.tour(descending=True)[0]] = np.arange(size)
    del tree
    before = CommonPrefixes(*SuffixTree(text[::-1].tolist()).tour())
    found = []
    for rank in (after.rank, falling):
        j = _next_smaller(rank)
        i = np.flatnonzero((text >= 0) & (text[j] >= 0) & (j > np.arange(size)))
        j = j[i]
        begin = i - before(size - i, size - j)
        length = j + after(i, j) - begin
        keep = (length >= 2 * (j - i)) & (length >= min_length)
        found.append(np.stack([begin, length, j - i], axis=1)[keep])
    return np.unique(np.concatenate(found), axis=0)


def _runs(words: Words, min_length: int) -> np.ndarray:
    """(first word, length, period) of the runs of all texts of a batch, in order of first word and period."""
    hashes = words.hashes()
    starts, ends = repeated_stretches(words, hashes, -(-min_length // 2))
    found = [np.zeros((0, 3), np.int64)]
    group = np.cumsum(ends - starts) // TREE_WORDS
    for g in np.unique(group):
        spans = [(a, b) for a, b in zip(starts[group == g], ends[group == g])]
        places = np.concatenate([[-1], *(np.append(np.arange(a, b), -1) for a, b in spans)])
        text = np.unique(hashes[places], return_inverse=True)[1]
        marks = np.flatnonzero(places < 0)
        text[marks] = -1 - np.arange(len(marks))
        runs = runs_of(text, min_length)
        runs[:, 0] = places[runs[:, 0]]
        found.append(runs)
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by single spaces."""
    at = np.flatnonzero(kept)
    texts = np.searchsorted(at, words.first)
    lengths = words.ends[at] - words.starts[at]
    room = lengths + 1
    room[texts[1:][np.diff(texts) > 0] - 1] -= 1
    begin = np.cumsum(room) - room
    out = np.full(int(room.sum()), 32, np.uint8)
    shift = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[shift + np.repeat(begin, lengths)] = words.data[shift + np.repeat(words.starts[at], lengths)]
    offsets = np.append(begin, len(out))[texts].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(texts) - 1, pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def fold_runs(docs: DataFrame, min_length: int = MIN_LENGTH, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """The runs of every row of ``docs``, and its text with each run folded into its first period.

    Returns the id, ``n_words``, ``runs`` (start, length, period, in words from 0, by
    start and period) and ``text``, the words left, joined by single spaces. Words are
    runs without ASCII white space. A word goes if any run holds it beyond that run's
    first period. Null and empty texts have no runs and give an empty text. Repeated
    rows are treated one by one; other columns are ignored, whatever their names. One
    pass without a shuffle. A text is handled whole: a task needs about 1 KB for each
    word of its longest repeating stretch, and a few bytes for each other.
    """
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            words = split_words(part.column(1), NONBLANK)
            runs = _runs(words, min_length)
            gone = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
            np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
            text = np.searchsorted(words.first, runs[:, 0], "right") - 1
            fields = [pa.array(runs[:, 0] - words.first[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            places = np.searchsorted(runs[:, 0], words.first).astype(np.int32)
            lists = pa.ListArray.from_arrays(places, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(words.counts), lists, _joined(words, np.cumsum(gone)[:-1] == 0)],
                ["id", "n_words", "runs", "text"])

    kind = chosen.schema["id"].dataType.simpleString()
    found = chosen.mapInArrow(
        run, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
    return found.select(F.col("id").alias(id_column), "n_words", "runs", F.col("text").alias(text_column))


def run_report(docs: DataFrame) -> DataFrame:
    """The longest run of every document, and digests of all its runs and of what is left of its text.

    Of equally long runs, that which starts first counts, then that of the smallest period.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = fold_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                                   F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                                   F.sha2("text", 256).alias("collapsed_sha256"))
    length, period = F.col("best.length"), -F.col("best.period")
    return found.select("doc_id", "n_runs", (-F.col("best.start")).alias("start"), length.alias("length"), period.alias("period"),
                        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
