"""Quality rules for documents: counts of words and repeats, and compression bands.

Prose compresses within a narrow range that widens a little with its length.
Text that compresses far better repeats itself; text that hardly compresses is
keys, encoded bytes or noise. Each text is compressed as a whole, and again in
fixed chunks, so that one bad stretch shows inside a long, otherwise good text.
The last chunk ends with the text and may overlap the one before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.words import NONBLANK, per_text, pieces, split_words

#: (texts of fewer bytes than this, lowest, highest ratio of raw to compressed bytes).
WHOLE_BANDS = ((500, 1.10, 2.2), (2_000, 1.25, 2.6), (8_000, 1.40, 3.0),
               (32_000, 1.50, 3.4), (float("inf"), 1.50, 3.8))
CHUNK_BYTES = 4096
#: The same limits for every chunk of ``CHUNK_BYTES``.
CHUNK_BAND = (1.25, 3.2)

MIN_WORDS = 50
#: Largest share of words, in percent, that may lie in repeated three-word runs.
MAX_REPEAT_PERCENT = 50

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "ratio double, min_chunk_ratio double, max_chunk_ratio double, "
            "base_failed boolean, kept boolean")

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _repeated_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(words) -> np.ndarray:
    """For each text, the words inside any three-word run that the text holds twice or more."""
    grams, whole = words.grams(words.hashes(), 3)
    at = np.flatnonzero(whole)
    text = words.text_of()[at]
    order = np.lexsort((grams[at], text))
    key, owner = grams[at][order], text[order]
    same = (key[1:] == key[:-1]) & (owner[1:] == owner[:-1])
    repeated = np.zeros(len(at), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    inside = np.zeros(len(words.starts) + 2, bool)
    for k in range(3):
        inside[at[order][repeated] + k] = True
    return per_text(inside[:len(words.starts)], words.first)


def _ratios(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """Whole-text ratio, then the lowest and highest ratio of its chunks, which cover every byte."""
    if not text:
        return 0.0, 0.0, 0.0
    whole = len(text) / len(packer.compress(text))
    if len(text) < CHUNK_BYTES:
        return whole, whole, whole
    last = len(text) - CHUNK_BYTES
    chunks = [CHUNK_BYTES / len(packer.compress(text[i:i + CHUNK_BYTES])) for i in (*range(0, last, CHUNK_BYTES), last)]
    return whole, min(chunks), max(chunks)


def _within_bands(size: int, whole: float, low: float, high: float) -> bool:
    lowest, highest = next(band[1:] for band in WHOLE_BANDS if size < band[0])
    if not lowest <= whole <= highest:
        return False
    return size < CHUNK_BYTES or (CHUNK_BAND[0] <= low and high <= CHUNK_BAND[1])


def _measure(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts, NONBLANK)
    data, offsets = words.data, words.offsets
    counts = words.counts
    in_word = NONBLANK[data] & ((data & 0xC0) != 0x80)
    repeats = _repeated_words(words)
    packer = zstandard.ZstdCompressor(level=3)
    rows = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        text = data[a:b].tobytes()
        rows.append((_repeated_lines(text), *_ratios(text, packer)))
    lines, whole, low, high = (np.array(x) for x in zip(*rows))
    failed = (counts < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * counts)
    good = np.array([_within_bands(*x) for x in zip(np.diff(offsets), whole, low, high)], bool)
    return [counts, per_text(in_word, offsets), per_text(_SYMBOL[data], offsets), lines, repeats,
            whole, low, high, failed, good & ~failed]


def measure_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures and verdict of every row of ``docs``, in one pass and without a shuffle.

    Returns the id and ``MEASURES``. Words are runs without ASCII white space.
    A null text counts as empty; an empty text has no words and fails. Repeated
    rows are judged one by one; other columns are ignored, whatever their names.
    """
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            columns = [part.column(0), *map(pa.array, _measure(part.column(1)))]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = chosen.schema["id"].dataType.simpleString()
    names = ["id", *(x.split()[0] for x in MEASURES.split(", "))]
    return chosen.mapInArrow(run, f"id {kind}, {MEASURES}").withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, in one pass without a shuffle."""
    place = docs.columns.index(text_column)
    marked = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, f"c{place}"):
            yield part.filter(pa.array(_measure(part.column(place))[-1]))

    return marked.mapInArrow(run, marked.schema).toDF(*docs.columns)
