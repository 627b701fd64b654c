"""Text helpers: Unicode-aware stripping and the feature-hashing encoder.

The encoder is a stand-in for a hosted embedding model: lower-case the text,
split it at every run of characters that are neither Unicode letters nor
decimal digits, hash each token with MD5 (first eight hex digits, read as
an unsigned integer) into ``dim`` buckets, count, and scale to unit length.
It is built from SQL functions. Other encoders run in Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: White space as Python's ``str.strip`` sees it: Unicode White_Space plus
#: the four ASCII information separators.
WS = r"[\s\x1c-\x1f]"


def strip(col) -> Column:
    """Remove surrounding Unicode white space."""
    col = col if isinstance(col, Column) else F.col(col)
    return F.regexp_replace(col, rf"(?U)^{WS}+|{WS}+$", "")


def make_hash_encoder(dim: int = 1024):
    """A self-contained function mapping a text to its feature-hashing vector.

    Everything it needs is imported inside, so it can be shipped to Python
    workers that do not have this package installed.
    """

    def encode(text):
        import hashlib

        import numpy as np
        import regex

        counts = np.zeros(dim, dtype=np.float64)
        if text:
            for tok in regex.split(r"[^\p{L}\p{Nd}]+", text.lower()):
                if tok:
                    counts[int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % dim] += 1.0
        norm = float(np.sqrt(np.dot(counts, counts)))
        if norm > 0:
            counts /= norm
        return counts.astype(np.float32)

    return encode


def hash_embed_text(text: str | None, dim: int = 1024) -> np.ndarray:
    """Feature-hashing vector of one text (all zeros when it has no token)."""
    return make_hash_encoder(dim)(text)


def hashed_terms(text: Column, dim: int = 1024) -> Column:
    """The buckets that a text's tokens fall into, with their counts.

    A struct of ``terms`` (bucket, gap to the bucket before, count; in order of
    bucket), ``squares``, the sum of all squared counts, and ``last``, the last
    bucket (-1 without tokens). Null counts as empty.
    """
    tokens = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{Nd}]+"), lambda t: t != "")
    hashed = F.transform(tokens, lambda t: (F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long") % dim).cast("int"))
    kind = ("struct<terms: array<struct<bucket: int, gap: int, count: int>>, squares: long, "
            "bucket: int, gap: int, count: int>")
    start = F.from_json(F.lit('{"terms": [], "squares": 0, "bucket": -1, "gap": 0, "count": 0}'), kind)

    def closed(state: Column) -> Column:
        term = F.struct(*(state[c].alias(c) for c in ("bucket", "gap", "count")))
        return F.when(state["count"] > 0, F.array_append(state["terms"], term)).otherwise(state["terms"])

    def add(state: Column, bucket: Column) -> Column:
        same = state["bucket"] == bucket
        more = F.when(same, 2 * state["count"] + 1).otherwise(1).cast("long")
        return F.struct(F.when(same, state["terms"]).otherwise(closed(state)).alias("terms"),
                        (state["squares"] + more).alias("squares"), bucket.alias("bucket"),
                        F.when(same, state["gap"]).otherwise(bucket - state["bucket"] - 1).alias("gap"),
                        F.when(same, state["count"] + 1).otherwise(1).alias("count"))

    return F.aggregate(F.array_sort(hashed), start, add, lambda s: F.struct(
        closed(s).alias("terms"), s["squares"].alias("squares"), s["bucket"].alias("last")))


def _unit_vector(hashed: Column, dim: int) -> Column:
    """The counts of ``hashed_terms`` as a vector of ``dim`` floats of length one."""
    zero = F.lit(0).cast("float")
    pieces = F.transform(hashed["terms"], lambda t: F.array_append(
        F.array_repeat(zero, t["gap"]), (t["count"] / F.sqrt(hashed["squares"])).cast("float")))
    return F.flatten(F.array_append(pieces, F.array_repeat(zero, dim - 1 - hashed["last"])))


def hash_embed(col, dim: int = 1024, encoder=None, batch_encoder=None,
               batch_size: int = 20) -> Column:
    """Column expression embedding each text.

    The default is the feature-hashing encoder with ``dim`` buckets, without
    Python. ``encoder`` maps one text to a vector instead. A model client that
    embeds many texts per call can be given as ``batch_encoder`` (a list of texts
    to a list of vectors); it is called on consecutive groups of ``batch_size``
    texts. Either must be self-contained so it can be shipped to Python workers.
    """
    if encoder is None and batch_encoder is None:
        text = col if isinstance(col, Column) else F.col(col)
        # As an element of a list, the terms are computed once and used in several places.
        return F.transform(F.array(hashed_terms(text, dim)), lambda hashed: _unit_vector(hashed, dim))[0]

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _embed(texts: pd.Series) -> pd.Series:
        if batch_encoder is None:
            return pd.Series([encoder(t) for t in texts])
        values = texts.tolist()
        out = []
        for i in range(0, len(values), batch_size):
            out.extend(batch_encoder(values[i:i + batch_size]))
        return pd.Series(out)

    return _embed(col if isinstance(col, Column) else F.col(col))
