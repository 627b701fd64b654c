"""Cut out long byte strings that occur twice anywhere in a corpus.

Every window of 200 bytes is filed under its anchor, the lowest hash of the shorter
strings inside it; equal windows have equal anchors. Stretches of windows with one
anchor are compared whole first, which settles most copies. What is left, stretches
that agree with others only in part, goes to shards that each sort a suffix array
and compare neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.lookups import BROADCAST_ROWS, keep_likely, key_filter, may_contain
from paylake.llm.suffixes import repeated_starts
from paylake.llm.words import mix, pieces, sliding, text_bytes
from paylake.session import new_run_folder

LENGTH = 200
#: Bytes hashed for an anchor. Longer ones make more stretches, but leave fewer to sort.
ANCHOR = 110
#: Bytes that a shard sorts at once, on average.
SHARD_BYTES = 2 << 20
#: Different stretches under one anchor that may go to one shard; the windows of others are counted one by one.
SHARD_STRETCHES = 2_000
#: Windows whose hashes are held at once.
_BLOCK = 1 << 20
#: log2 of the bits in the filters for anchors and contents.
FILTER_BITS = 27

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = mix((np.arange(256, dtype=np.uint64) + np.uint64(7)) * np.uint64(_BASE))


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first window, number of windows, anchor, content hash, looped) of each stretch in a block of bytes.

    ``ends`` tells for each place where its text ends; windows stay inside a text. A
    stretch is looped if its anchor occurs in it twice, so that it may repeat itself.
    """
    n = len(data)
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, _BASE, np.uint64)))
    back = np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, _INVERSE, np.uint64)))
    total = np.append(np.uint64(0), np.cumsum(_LETTERS[data] * back))
    strings, reach = mix((total[ANCHOR:] - total[:-ANCHOR]) * powers[:n - ANCHOR + 1]), LENGTH - ANCHOR + 1
    anchors = sliding(np.minimum, strings, reach)
    margin = np.zeros(reach - 1, np.uint64)
    lowest = np.flatnonzero(sliding(np.maximum, np.concatenate([margin, anchors, margin]), reach) == strings)
    near = (strings[lowest[1:]] == strings[lowest[:-1]]) & (np.diff(lowest) <= reach)
    twins = strings[lowest[1:][near]]
    starts = np.flatnonzero(np.arange(len(anchors)) + LENGTH <= ends[:len(anchors)])
    anchors = anchors[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1) | (ends[starts[1:]] != ends[starts[:-1]])
    first = np.flatnonzero(new)
    width = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    content = mix((total[begin + width - 1 + LENGTH] - total[begin]) * powers[begin] + width.astype(np.uint64))
    return begin, width, anchors[first], content, np.isin(anchors[first], twins)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(bytes, row, place in the text, ``stretches``) of one block of windows after the other.

    Only texts longer than a block are cut, at places counted from their own beginning,
    so that a text has the same stretches whatever stands around it.
    """
    for part in pieces(batches, "text", _BLOCK):
        data, offsets = text_bytes(part.column(1))
        rows = part.column(0).to_numpy()
        long = np.flatnonzero(np.diff(offsets) > _BLOCK)
        borders = np.unique(np.concatenate([[0, len(data)], offsets[long + 1],
                                            *(np.arange(offsets[t], offsets[t + 1], _BLOCK) for t in long)]))
        for a, b in zip(borders, borders[1:]):
            b = min(b + LENGTH - 1, len(data))
            if b - a < LENGTH:
                continue
            text = np.searchsorted(offsets, np.arange(a, b), "right") - 1
            begin, *rest = stretches(data[a:b], np.minimum(offsets[text + 1], b) - a)
            owner = text[begin]
            yield data[a:b], rows[owner], begin + a - offsets[owner], begin, *rest


def _stretches(docs: DataFrame) -> DataFrame:
    """Rows (row, at, width, anchor, content, looped) of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, row, at, _, width, anchor, content, looped in _blocks(batches):
            # Anchors are the lowest of many hashes; spread them again.
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(at), pa.array(width), pa.array(mix(anchor).view(np.int64)),
                 pa.array(content.view(np.int64)), pa.array(looped)], ["row", "at", "width", "anchor", "content", "looped"])

    return docs.select("row", "text").mapInArrow(
        run, "row long, at long, width long, anchor long, content long, looped boolean")


def _cut_stretches(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (row, at, content and more) with the bytes of each stretch.

    Tasks find the stretches of their texts again and pass on those whose content may
    be wanted, so that no whole text is shuffled.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(key_filter(wanted, "content", FILTER_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, row, at, begin, width, _, content, _ in _blocks(batches):
            hit = np.flatnonzero(may_contain(bitmap.value, content))
            cut = [data[a:b].tobytes() for a, b in zip(begin[hit], begin[hit] + width[hit] + LENGTH - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(row[hit]), pa.array(at[hit]), pa.array(cut, pa.binary())],
                                             ["row", "at", "bytes"])

    found = docs.select("row", "text").mapInArrow(run, "row long, at long, bytes binary")
    places = wanted.drop("content")
    return found.join(F.broadcast(places) if places.count() <= BROADCAST_ROWS else places, ["row", "at"])


def _sort_shards(parts: DataFrame, shards: int) -> DataFrame:
    """Spans (row, begin, end) of the windows in ``parts`` that another part repeats, by one suffix array per shard."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = table.column("bytes").combine_chunks()
        lengths = np.array([len(x) for x in column.to_pylist()], np.int64)
        data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
        first = np.cumsum(lengths) - lengths
        allowed = np.arange(len(data)) + LENGTH <= np.repeat(first + lengths, lengths)
        found = np.flatnonzero(repeated_starts(data, allowed, LENGTH))
        owner = np.searchsorted(first, found, "right") - 1
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(found) != 1) | (np.diff(owner) != 0)
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(found))[:len(begin)] - 1
        part = owner[begin]
        place = table.column("at").to_numpy()[part] - first[part]
        return pa.table({"row": table.column("row").to_numpy()[part], "begin": found[begin] + place,
                         "end": found[last] + place + LENGTH})

    return (parts.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard")
            .applyInArrow(run, "row long, begin long, end long"))


def _count_windows(parts: DataFrame) -> DataFrame:
    """The same spans, found by counting every window; no group of parts meets in one task."""
    window = F.posexplode(F.transform(F.sequence(F.lit(1), F.length("bytes") - LENGTH + 1),
                                      lambda i: F.md5(F.substring("bytes", i, F.lit(LENGTH)))))
    windows = parts.select("row", "at", window.alias("place", "window"))
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    begin = F.col("at") + F.col("place")
    return windows.join(twice, "window").select("row", begin.alias("begin"), (begin + LENGTH).alias("end"))


def _merge(spans: DataFrame) -> DataFrame:
    """Sort the ``spans`` of every row and join those that touch or overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            owner = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
            begin, end = (x.to_numpy() for x in lists.flatten().flatten())
            order = np.lexsort([begin, owner])
            owner, begin, end = owner[order], begin[order], end[order]
            # Rows are set apart, so that no span reaches into the next row's.
            apart = owner * (int(end.max(initial=0)) + 1)
            reach = np.maximum.accumulate(end + apart)
            new = np.ones(len(begin), bool)
            new[1:] = (np.diff(owner) != 0) | (begin[1:] + apart[1:] > reach[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(begin))[:len(first)] - 1
            places = np.searchsorted(owner[first], np.arange(len(batch) + 1)).astype(np.int32)
            merged = pa.StructArray.from_arrays([pa.array(begin[first]), pa.array(reach[last] - apart[last])], ["begin", "end"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(places), merged)], ["row", "spans"])

    return spans.mapInArrow(run, "row long, spans array<struct<begin: long, end: long>>")


def _repeated_spans(docs: DataFrame) -> DataFrame:
    """(row, spans): where each document repeats 200 bytes, as merged and sorted (begin, end)."""
    spark, path = docs.sparkSession, new_run_folder(docs.sparkSession, "repeats")
    _stretches(docs).write.parquet(f"{path}/stretches")
    every = spark.read.parquet(f"{path}/stretches")
    every.groupBy("anchor").agg(F.count("*").alias("n"), F.max("looped").alias("looped")).where(
        "n > 1 or looped").select("anchor").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    # Most stretches have an anchor of their own; they are dropped before the join.
    likely = keep_likely(every, "anchor", key_filter(shared, "anchor", FILTER_BITS))
    likely.join(shared, "anchor").write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")

    # One stretch of each content; its windows are settled if it has a copy.
    kinds = found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.max("looped").alias("looped"),
                                               F.min(F.struct("row", "at")).alias("one"))
    copied = found.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "row", F.col("at").alias("begin"), (F.col("at") + F.col("width") + LENGTH - 1).alias("end"))
    mixed = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least"),
                                         F.max("looped").alias("looped"))
             .where("(kinds > 1 or looped) and least = 1").select("anchor", "kinds"))
    kinds.join(mixed, "anchor").select("one.row", "one.at", "content", "anchor", "kinds").write.parquet(f"{path}/left")
    _cut_stretches(docs, spark.read.parquet(f"{path}/left")).write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    few = F.col("kinds") <= SHARD_STRETCHES
    size = parts.where(few).agg(F.sum(F.length("bytes"))).first()[0] or 0
    spans = (copied.union(_sort_shards(parts.where(few), 1 + size // SHARD_BYTES))
             .union(_count_windows(parts.where(~few))))
    _merge(spans.groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))).write.parquet(f"{path}/spans")
    return spark.read.parquet(f"{path}/spans")


def _keep(data: bytes, spans: list[dict]) -> bytes:
    """What is left of a text."""
    borders = [0, *(x for span in spans for x in (span["begin"], span["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` without the bytes that lie in a repeated string of 200.

    All occurrences go, the first included, in the same document or another one;
    strings are judged on the input. Returns the id, ``n_bytes``, ``removed`` (spans
    of bytes, merged), ``kept`` (the remaining bytes, which may cut a character) and
    ``kept_sha256``. Null texts are empty, and texts under 200 bytes stay as they
    are. Repeated rows are copies of each other. ``docs`` is read several times and
    must list its rows in the same order, as files do; other columns are ignored.
    """
    chosen = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                         F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    spans = _repeated_spans(chosen)
    few = (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_ROWS
    marked = chosen.join(F.broadcast(spans) if few else spans.hint("merge"), "row", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            data, offsets = text_bytes(part.column(1))
            kept = [_keep(data[a:b].tobytes(), spans or [])
                    for a, b, spans in zip(offsets, offsets[1:], part.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(offsets)), pc.fill_null(part.column(2), pa.scalar([], part.column(2).type)),
                 pa.array(kept, pa.binary()), pa.array([hashlib.sha256(x).hexdigest() for x in kept])],
                ["id", "n_bytes", "removed", "kept", "kept_sha256"])

    kind = chosen.schema["id"].dataType.simpleString()
    return (marked.select("id", "text", "spans")
            .mapInArrow(run, f"id {kind}, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary, "
                             "kept_sha256 string").withColumnRenamed("id", id_column))
