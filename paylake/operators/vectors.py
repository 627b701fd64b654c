"""Cosine nearest-neighbour search over vector columns.

Exact search compares every query with every item, which no index can
avoid. It is spread over (query block, item block) groups: each vector is
hashed to a block, queries are replicated to every item block and items to
every query block, and each group computes its similarity matrix with numpy
and keeps only its local top k (ties included) per query. Pairs are never
materialised as rows; only ``k`` candidates per query and block cross the
second shuffle, where a window picks the final ranks.

Approximate search is an inverted file: some items, drawn by hash, act as cell
centres for all others; each query meets only the members of its nearest cells
and ranks them with the same exact kernel. Cells travel in packs, so that a query is
sent once per pack and not once per cell; packs and queries are split into blocks, so
neither a dominant cell nor a popular one lands in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows per block and side in one similarity group, at least. Large tables have larger
#: blocks, as every vector is sent once per block of the other side.
BLOCK_ROWS = 2048
#: Bytes of vectors in a block, at most. While the blocks that keep all cores busy hold the table, the
#: bytes shuffled grow as it does; beyond, with its square. A task with full blocks takes some 550 MB.
BLOCK_BYTES = 32 << 20
#: Share of all items that each query meets by default. Vectors without cluster
#: structure need three quarters for 0.9 recall at k = 5; clustered embeddings
#: reach it with far fewer, so callers pass ``n_probe``.
PROBE_SHARE = 0.75
#: Cells per dimension at most; their centres travel with every task.
MAX_CELLS = 1024

_CAND_SCHEMA = T.StructType([
    T.StructField("qid", T.LongType()),
    T.StructField("tie1", T.StringType()),
    T.StructField("tie2", T.LongType()),
    T.StructField("similarity", T.DoubleType()),
])


def usable_vectors(df: DataFrame, vec: str) -> DataFrame:
    """Drop NULL vectors, vectors holding a NULL element, and zero-length vectors."""
    v = F.col(vec)
    ok = (v.isNotNull() & ~F.exists(v, lambda x: x.isNull())
          & F.exists(v, lambda x: x != 0))
    return df.filter(ok).withColumn("dim", F.size(vec))


def _local_top_k(k: int, exclude_self: bool):
    # Everything the kernel uses is defined in this closure, so it ships to
    # Python workers by value and needs no import of this package there.
    def _no_candidates() -> pd.DataFrame:
        """An empty result with the column types Arrow needs."""
        return pd.DataFrame({"qid": np.array([], dtype=np.int64),
                             "tie1": np.array([], dtype=object),
                             "tie2": np.array([], dtype=np.int64),
                             "similarity": np.array([], dtype=np.float64)})

    def units(vectors: pd.Series) -> np.ndarray:
        m = np.vstack(vectors.to_numpy()).astype(np.float64)
        m /= np.linalg.norm(m, axis=1, keepdims=True)
        return m

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        every, out = pdf[pdf["role"] == 1], []
        for dim, asked in pdf[pdf["role"] == 0].groupby("dim"):
            items = every[every["dim"] == dim]
            if len(items) == 0:
                continue
            items = items.iloc[np.lexsort((items["tie2"], items["tie1"].to_numpy(dtype=object).astype(str)))]
            im = units(items["vec"])
            # Of equal vectors only the first can be among the best, and one more if a query skips itself.
            copies = pd.DataFrame({"copy": np.unique(im, axis=0, return_inverse=True)[1].reshape(-1),
                                   "cell": items["cell"].to_numpy(np.int64), "id": items["tie2"].to_numpy()})
            seen = (~copies.duplicated()).groupby([copies["copy"], copies["cell"]]).cumsum().to_numpy()
            items, im = items[seen <= k + 1], im[seen <= k + 1]
            cell, tie1, tie2 = items["cell"].to_numpy(np.int64), items["tie1"].to_numpy(), items["tie2"].to_numpy()
            members = [(c, np.flatnonzero(cell == c)) for c in np.unique(cell)]
            for start in range(0, len(asked), 1024):
                part = asked.iloc[start:start + 1024]
                qm, qids = units(part["vec"]), part["qid"].to_numpy()
                wanted = np.unpackbits(np.vstack([np.frombuffer(x, np.uint8) for x in part["cells"]]), axis=1)
                least, pairs = np.full(len(part), -np.inf), []
                for tile in ((c, at[a:a + 4096]) for c, at in members for a in range(0, len(at), 4096)):
                    rows, cols = np.flatnonzero(wanted[:, tile[0]]), tile[1]
                    sims = qm[rows] @ im[cols].T
                    fresh = np.isneginf(least[rows])
                    if fresh.any() and len(cols) >= k:
                        known = sims[fresh]
                        if exclude_self:
                            known[qids[rows[fresh]][:, None] == tie2[cols]] = -np.inf
                        # A little less than the k-th best so far, as rounding differs from block to block.
                        least[rows[fresh]] = np.partition(known, -k, axis=1)[:, -k] - 1e-9
                    r, c = np.nonzero(sims >= least[rows][:, None])
                    pairs.append((rows[r], cols[c]))
                rows, cols = (np.concatenate(x) for x in zip(*pairs))
                if exclude_self:
                    other = qids[rows] != tie2[cols]
                    rows, cols = rows[other], cols[other]
                # Summed in one order whatever the block, so that copies tie everywhere.
                exact = (qm[rows] * im[cols]).sum(axis=1)
                order = np.lexsort((cols, -exact, rows))
                rows, cols, exact = rows[order], cols[order], exact[order]
                best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
                out.append(pd.DataFrame({"qid": qids[rows[best]], "tie1": tie1[cols[best]], "tie2": tie2[cols[best]],
                                         "similarity": exact[best]}))
        return pd.concat(out, ignore_index=True) if out else _no_candidates()
    return kernel


def _blocks(vectors: DataFrame, block_rows: int | None) -> int:
    """Into how many blocks to deal the vectors: few, but enough to keep all cores busy."""
    rows, dim = vectors.agg(F.count("*"), F.max("dim")).first()
    if block_rows or not rows:
        return max(1, math.ceil(rows / (block_rows or 1)))
    busy = math.ceil(math.sqrt(4 * vectors.sparkSession.sparkContext.defaultParallelism))
    return max(math.ceil(rows / max(1, BLOCK_BYTES // (4 * dim))), min(math.ceil(rows / BLOCK_ROWS), busy))


def _affinity(vectors: pd.Series, centers: np.ndarray) -> np.ndarray:
    """Dot product of every vector's direction with every centre."""
    m = np.vstack(vectors.to_numpy()).astype(np.float64)
    return (m / np.linalg.norm(m, axis=1, keepdims=True)) @ centers.T


def _centers(items: DataFrame, n_cells: int | None) -> dict[int, np.ndarray]:
    """Per dimension, the directions of about ``n_cells`` items drawn by the hash of their identity."""
    shares = {}
    for r in items.groupBy("dim").count().collect():
        cells = n_cells or min(MAX_CELLS, max(1, round(math.sqrt(r["count"] / 2))))
        shares[r["dim"]] = cells / r["count"]
    if not shares:
        return {}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("dim")]
    draw = F.shiftrightunsigned(F.xxhash64("tie1", "tie2"), 11) / F.lit(2.0 ** 53)
    drawn = {dim: [] for dim in shares}
    for r in items.filter(draw < share).select("dim", "vec").collect():
        drawn[r["dim"]].append(r["vec"])
    out = {}
    for dim, vecs in drawn.items():
        m = np.array(vecs or [np.ones(dim)], dtype=np.float64)
        out[dim] = m / np.linalg.norm(m, axis=1, keepdims=True)
    return out


def _assign(centers: dict[int, np.ndarray]):
    """Each item with the cell of its nearest centre and the weight that makes it a unit vector."""
    def run(batches):
        for pdf in batches:
            for dim, part in pdf.groupby("dim"):
                yield part.assign(cell=_affinity(part["vec"], centers[dim]).argmax(axis=1).astype(np.int32),
                                  weight=1 / np.linalg.norm(np.vstack(part["vec"].to_numpy()).astype(np.float64), axis=1))
    return run


def _probe(centers: dict[int, np.ndarray], sizes: dict[int, np.ndarray], packs: dict[int, list[int]],
           n_probe: int | None, k: int):
    """Each query with its nearest cells: ``n_probe`` or a share of all items, and always over ``k`` items.

    One row per pack of cells that it meets; ``cells`` has a bit for each cell of the pack.
    """
    def run(batches):
        for pdf in batches:
            for dim, part in pdf[pdf["dim"].isin(list(centers))].groupby("dim"):
                near = np.argsort(-_affinity(part["vec"], centers[dim]), axis=1, kind="stable")
                met = np.cumsum(sizes[dim][near], axis=1)
                wanted = k + 1 if n_probe else max(k + 1, PROBE_SHARE * sizes[dim].sum())
                count = np.maximum((met < wanted).sum(axis=1) + 1, n_probe or 1)
                chosen = np.zeros(near.shape, bool)
                np.put_along_axis(chosen, near, np.arange(near.shape[1]) < count[:, None], axis=1)
                for pack, (a, b) in enumerate(zip(packs[dim], packs[dim][1:])):
                    some = chosen[:, a:b].any(axis=1)
                    yield part[some].assign(pack=pack, cells=[x.tobytes() for x in np.packbits(chosen[some, a:b], axis=1)])
    return run


def _rank(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.desc("similarity"), "tie1", "tie2")
    return cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def exact_top_k(queries: DataFrame, items: DataFrame, k: int,
                exclude_self: bool = False, block_rows: int | None = None) -> DataFrame:
    """Exact cosine top-k of every query among items.

    ``queries``: ``qid`` bigint, ``vec`` array. ``items``: ``tie1`` string,
    ``tie2`` bigint (together the item's identity and its tie order) and
    ``vec``. Returns ``qid, tie1, tie2, similarity, rank`` with ranks by
    similarity descending, then ``tie1``, ``tie2``. With ``exclude_self`` an
    item whose ``tie2`` equals the query id is skipped.
    """
    q = usable_vectors(queries, "vec")
    it = usable_vectors(items, "vec")
    nq, ni = _blocks(q, block_rows), _blocks(it, block_rows)
    qs = q.select(F.lit(0).alias("role"), F.col("qid").cast("long"),
                  F.lit(None).cast("string").alias("tie1"), F.lit(None).cast("long").alias("tie2"),
                  F.col("vec").cast("array<float>").alias("vec"), "dim",
                  F.lit(None).cast("int").alias("cell"), F.lit(b"\x80").alias("cells"),
                  F.pmod(F.xxhash64("qid"), F.lit(nq)).alias("qb"),
                  F.explode(F.sequence(F.lit(0), F.lit(ni - 1))).alias("ib"))
    its = it.select(F.lit(1).alias("role"), F.lit(None).cast("long").alias("qid"),
                    F.col("tie1").cast("string"), F.col("tie2").cast("long"),
                    F.col("vec").cast("array<float>").alias("vec"), "dim",
                    F.lit(0).alias("cell"), F.lit(None).cast("binary").alias("cells"),
                    F.explode(F.sequence(F.lit(0), F.lit(nq - 1))).alias("qb"),
                    F.pmod(F.xxhash64("tie1", "tie2"), F.lit(ni)).alias("ib"))
    cands = (qs.unionByName(its).groupBy("qb", "ib")
             .applyInPandas(_local_top_k(k, exclude_self), _CAND_SCHEMA))
    return _rank(cands, k)


def ivf_top_k(vectors: DataFrame, k: int, n_cells: int | None = None, n_probe: int | None = None,
              block_rows: int | None = None) -> DataFrame:
    """Approximate cosine top-k of every vector among the others (inverted file).

    ``vectors``: ``qid`` bigint and ``vec``. Returns ``qid, tie1, tie2`` (the
    neighbour id), ``similarity`` and ``rank``.
    """
    items = vectors.select(F.lit("").alias("tie1"), F.col("qid").alias("tie2"), "vec")
    return ivf_search(vectors, items, k, True, n_cells, n_probe, block_rows)


def ivf_search(queries: DataFrame, items: DataFrame, k: int, exclude_self: bool = False,
               n_cells: int | None = None, n_probe: int | None = None,
               block_rows: int | None = None) -> DataFrame:
    """Approximate cosine top-k of every query among items, without comparing every pair.

    Inputs and output are those of :func:`exact_top_k`. Each dimension has its
    own cells. A query is ranked exactly against the members of its ``n_probe``
    nearest cells, by default of as many as hold ``PROBE_SHARE`` of the items;
    every query gets ``k`` rows where there are that many other items.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    it = usable_vectors(items, "vec").select(
        F.col("tie1").cast("string"), F.col("tie2").cast("long"), F.col("vec").cast("array<float>"), "dim")
    q = usable_vectors(queries, "vec").select(
        F.col("qid").cast("long"), F.col("vec").cast("array<float>"), "dim")
    centers = _centers(it, n_cells)
    assigned = it.mapInPandas(_assign(centers), "tie1 string, tie2 long, vec array<float>, dim int, cell int, weight double")
    # Queries look for the middle of a cell's members, which tells more than the item it grew from.
    sizes = {dim: np.zeros(len(c), np.int64) for dim, c in centers.items()}
    middles = {dim: c.copy() for dim, c in centers.items()}
    middle = Summarizer.mean(array_to_vector(F.col("vec").cast("array<double>")), F.col("weight"))
    for r in assigned.groupBy("dim", "cell").agg(F.count("*").alias("size"), middle.alias("middle")).collect():
        sizes[r["dim"]][r["cell"]] = r["size"]
        mean = r["middle"].toArray()
        middles[r["dim"]][r["cell"]] = mean / (np.linalg.norm(mean) or 1.0)
    # Neighbouring cells that hold about one block of items together make a pack; a large cell has several blocks.
    query_blocks, item_blocks = _blocks(q, block_rows), _blocks(it, block_rows)
    rows = max(1, math.ceil(sum(s.sum() for s in sizes.values()) / item_blocks))
    packs, place = {}, []
    for dim, s in sizes.items():
        pack_of = np.unique((np.cumsum(s) - s) // rows, return_inverse=True)[1]
        packs[dim] = [*np.searchsorted(pack_of, np.arange(pack_of[-1] + 1)).tolist(), len(s)]
        for pack, (a, b) in enumerate(zip(packs[dim], packs[dim][1:])):
            split = max(1, round(s[a:b].sum() / rows))
            place += [(dim, cell, pack, cell - a, split) for cell in range(a, b)]
    places = F.broadcast(it.sparkSession.createDataFrame(place, "dim int, at int, pack int, cell int, split int"))
    members = assigned.withColumnRenamed("cell", "at").join(places, ["dim", "at"]).select(
        F.lit(1).alias("role"), F.lit(None).cast("long").alias("qid"), "tie1", "tie2", "vec", "dim", "pack", "cell",
        F.lit(None).cast("binary").alias("cells"), F.pmod(F.xxhash64("tie1", "tie2"), "split").cast("int").alias("ib"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("qb"))
    probes = q.mapInPandas(_probe(middles, sizes, packs, n_probe, k),
                           "qid long, vec array<float>, dim int, pack int, cells binary")
    qs = probes.join(F.broadcast(places.select("dim", "pack", "split").distinct()), ["dim", "pack"]).select(
        F.lit(0).alias("role"), "qid", F.lit(None).cast("string").alias("tie1"),
        F.lit(None).cast("long").alias("tie2"), "vec", "dim", "pack", F.lit(None).cast("int").alias("cell"), "cells",
        F.explode(F.sequence(F.lit(0), F.col("split") - 1)).alias("ib"),
        F.pmod(F.xxhash64("qid"), F.lit(query_blocks)).cast("int").alias("qb"))
    cands = (qs.unionByName(members).groupBy("dim", "pack", "ib", "qb")
             .applyInPandas(_local_top_k(k, exclude_self), _CAND_SCHEMA))
    return _rank(cands, k)
