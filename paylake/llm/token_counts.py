"""Count the tokens that a unigram vocabulary cuts texts into, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece inside a word in one pass.
Dynamic programming keeps, for each place, only the best score and its number of
pieces. No piece reaches from one word into the blank before the next, so words
are cut on their own, and frequent ones are remembered. Texts are normalised first, by
the rules in the vocabulary's own file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.words import pieces

#: Stands for a blank in vocabulary files.
BLANK = "▁"
#: Words whose counts a task remembers at most; it forgets all of them when there are more.
REMEMBERED = 500_000
#: An unknown character scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0

_SEGMENT = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


@dataclass
class Vocabulary:
    """Pieces with their scores; ``bytes_known`` if an unknown character is spelled out in bytes.

    ``model`` is the file with the rules for normalising; without it, only blanks are marked.
    """

    scores: dict[str, float]
    bytes_known: bool
    model: bytes = b""


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model file; bytes, control and unknown pieces match no text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return Vocabulary({model.id_to_piece(i): model.get_score(i) for i in plain}, any(map(model.is_byte, ids)),
                      model.serialized_model_proto())


class Counter:
    """Counts the pieces of the best segmentation under a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.scores, self.bytes_known = vocabulary.scores, vocabulary.bytes_known
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.seen: dict[str, int] = {}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model) if vocabulary.model else None
        # Words are cut on their own, which such a piece would make wrong.
        if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.scores):
            raise ValueError("the vocabulary has pieces that reach across words")

    def _segment(self, text: str) -> int:
        """Pieces of one word. Of equally good ways, that with the longest last piece wins.

        Neighbouring unknown characters are one piece, unless they are spelled out in bytes.
        """
        n = len(text)
        best, count = [0.0] + [float("-inf")] * n, [0] * (n + 1)
        after_unknown = [False] * (n + 1)
        settled = 0

        def settle(upto: int) -> None:
            """An unknown character is a way on where no piece consists of it alone."""
            for end in range(settled + 1, upto + 1):
                letter = text[end - 1]
                if letter not in self.scores and best[end - 1] + self.unknown > best[end]:
                    best[end] = best[end - 1] + self.unknown
                    more = len(letter.encode("utf-8", "replace")) if self.bytes_known else not after_unknown[end - 1]
                    count[end], after_unknown[end] = count[end - 1] + more, True

        for last, (length, score) in self.automaton.iter(text):
            if last > settled:
                settle(last)
                settled = last
            end, start = last + 1, last + 1 - length
            if best[start] + score > best[end]:
                best[end], count[end], after_unknown[end] = best[start] + score, count[start] + 1, False
        settle(n)
        return count[n]

    def count(self, text: str) -> int:
        """Pieces of a whole text; by default it is read as if a blank stood before it."""
        if not text:
            return 0
        text = self.model.normalize(text) if self.model else BLANK + text.replace(" ", BLANK)
        if BLANK not in self.scores and not self.bytes_known:
            # An unknown blank can belong to the same piece as the letter before it.
            return self._segment(text)
        total, seen = 0, self.seen
        for word in _SEGMENT.findall(text):
            known = seen.get(word)
            if known is None:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                known = seen[word] = self._segment(word)
            total += known
        return total


def count_tokens(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``n_chars`` and ``n_tokens`` of every row of ``docs``, in one pass without a shuffle.

    The vocabulary is read once and sent to the tasks; its size doesn't depend on
    the documents. Null and empty texts have no tokens; repeated rows are counted
    one by one, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))
    chosen = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for part in pieces(batches, "text"):
            texts = part.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(len, texts), pa.int64()), pa.array(map(counter.count, texts), pa.int64())],
                ["id", "n_chars", "n_tokens"])

    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, n_chars long, n_tokens long").withColumnRenamed("id", id_column)
