"""Words of whole Arrow batches, found and hashed with numpy instead of per-row Python.

All word definitions used here depend on single bytes of the UTF-8 text only,
so one table lookup per byte finds the words of every text of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds a worker's memory whatever the batch holds.
PIECE_BYTES = 4 << 20

_BYTES = np.arange(256, dtype=np.int32)
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Letters, digits and everything outside ASCII: words without punctuation.
ALNUM = (((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90))
         | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))
#: Everything but ASCII white space: words as they stand between blanks.
NONBLANK = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix((_BYTES.astype(np.uint64) + np.uint64(1)) * _MULTIPLIER)


@dataclass
class Words:
    """The words of several texts: word i covers bytes starts[i] to ends[i] of
    ``data``; text t has the words first[t] to first[t + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def word(self, i: int) -> str:
        """Word i as a string."""
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        lengths = self.ends - self.starts
        if not len(lengths):
            return np.zeros(0, np.uint64)
        begin = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
        powers = np.multiply.accumulate(np.full(int(lengths.max()), _MULTIPLIER))
        letters = self.data[place + np.repeat(self.starts, lengths)]
        return mix(np.add.reduceat(_BYTE_VALUES[letters] * powers[place], begin))

    def grams(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they all
        belong to the same text."""
        n = len(hashes)
        out = np.zeros(n, np.uint64)
        if n >= size:
            total = np.zeros(n - size + 1, np.uint64)
            for k in range(size):
                total = total * _MULTIPLIER + hashes[k:n - size + 1 + k]
            out[:n - size + 1] = mix(total)
        last = np.repeat(self.first[1:], self.counts)
        return out, np.arange(n) + size <= last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and where each begins; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if pa.types.is_string(column.type):
        kind = np.int32
    else:
        column, kind = column.cast(pa.large_string()), np.int64
    _, places, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(places, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, is_word: np.ndarray, lower: bool = False) -> Words:
    """Find the words, maximal runs of bytes that ``is_word`` allows, of every text."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = is_word[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | border[:-1]))
    ends = np.flatnonzero(inside & (~after | border[1:])) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def pieces(batches: Iterator[pa.RecordBatch], text: str, piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``piece_bytes`` of text; a text is never cut."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(sizes) // piece_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of the ``width`` values from each place on, as far as there are so many."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:len(out) - step], out[step:])
        done += step
    return out


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text, given where each text's values begin."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
