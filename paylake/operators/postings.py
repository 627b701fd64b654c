"""Search by posting lists: a question meets only the texts that share a bucket with it.

Vectors of hashed word counts are mostly zeros. Every text is stored as one row per
bucket that it fills, and the cosine of two texts is a sum over the buckets they share.

Pairs of a question and a text outnumber both tables by far. They never become rows: the
task that holds the texts multiplies blocks of them with blocks of questions, and only
what can be among the best ``k`` of a question leaves it.

Where the questions are too many to be sent to every task, pairs have to be shuffled.
Common buckets hold most rows and tell least. A question's rare buckets alone already
give ``k`` texts of a certain similarity. Where all its most common buckets together
cannot lift a text above that, they need not be searched: they are looked up afterwards,
only for the texts found by the others. The result is the same as with all buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.text import hashed_terms

#: Rows that the rare buckets of one question may hold together; its rarest bucket is always among them.
RARE_ROWS = 20_000
#: Up to so many pairs of a question and a posting, no bucket is worth skipping.
FEW_PAIRS = 100_000_000
#: Postings that one task holds, about.
TASK_POSTINGS = 1_000_000
#: Numbers in a block of texts or questions, at most.
BLOCK_CELLS = 1 << 23
#: Buckets of all questions together that may go to every task.
BROADCAST_TERMS = 1_000_000
#: Products of weights are summed as whole numbers of this unit, so that the order of summing
#: does not matter and copies of a text tie exactly. The sum stays near one at most.
UNIT = 2.0 ** -60


def text_postings(texts: DataFrame, text: str, dim: int) -> DataFrame:
    """One row per text and bucket that it fills.

    Returns all other columns, ``bucket``, ``weight`` (the value of the text's vector
    there) and ``norm``, the length of that vector, which rounding keeps from being one.
    """
    others = [c for c in texts.columns if c != text]

    def weigh(hashed: Column) -> Column:
        weight = lambda t: (t["count"] / F.sqrt(hashed["squares"])).cast("float")
        norm = F.aggregate(hashed["terms"], F.lit(0.0), lambda s, t: s + weight(t).cast("double") * weight(t), F.sqrt)
        return F.struct(norm.alias("norm"), F.transform(hashed["terms"], lambda t: F.struct(
            t["bucket"].alias("bucket"), weight(t).alias("weight"))).alias("terms"))

    # As an element of a list, the hashed terms are computed once and used in several places.
    weighted = F.transform(F.array(hashed_terms(F.col(text), dim)), weigh)
    return (texts.select(*others, F.explode(weighted).alias("text")).select(*others, "text.norm", F.explode("text.terms").alias("term"))
            .select(*others, "term.bucket", "term.weight", "norm"))


def _products(asked: DataFrame, postings: DataFrame, on: list[str]) -> DataFrame:
    """(qid, tie1, tie2, norm, dot) for every bucket that a question and a text share."""
    dot = F.col("asked").cast("double") * F.col("weight") / F.lit(UNIT)
    return asked.join(postings, on).select("qid", "tie1", "tie2", "norm", dot.cast("long").alias("dot"))


def _summed(products: DataFrame) -> DataFrame:
    return products.groupBy("qid", "tie1", "tie2", "norm").agg(F.sum("dot").alias("dot"))


def _score(dot: Column) -> Column:
    """The similarity times the length of the question's vector."""
    return dot * F.lit(UNIT) / F.col("norm")


def _able_products(terms: DataFrame, postings: DataFrame, k: int, rare_rows: int) -> DataFrame:
    """The products of all texts that can be among the best ``k`` of a question."""
    # At most one row per bucket, so its size is bounded by the number of buckets.
    buckets = postings.groupBy("bucket").agg(F.count("*").alias("rows"), F.max(F.col("weight") / F.col("norm")).alias("peak"))
    mine = Window.partitionBy("qid")
    rising = mine.orderBy("rows", "bucket")
    ranked = (terms.join(F.broadcast(buckets), "bucket").withColumn("most", F.col("asked") * F.col("peak"))
              .withColumn("rare", (F.sum("rows").over(rising) <= rare_rows) | (F.row_number().over(rising) == 1)))
    best = mine.orderBy(F.desc("score"))
    sure = (_summed(_products(ranked.where("rare"), postings, ["bucket"])).select("qid", _score(F.col("dot")).alias("score"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") == k)
            .select("qid", (F.col("score") * (1 - 1e-9)).alias("sure")))

    # The most common buckets, as long as all of them together stay below what is sure.
    together = F.sum("most").over(mine.orderBy(F.desc("rows"), F.desc("bucket")))
    later = ~F.col("rare") & F.coalesce(F.col("together") < F.col("sure"), F.lit(False))
    split = (ranked.join(sure, "qid", "left").withColumn("together", together)
             .select("qid", "bucket", "asked", "most", "sure", later.alias("later")))
    missing = F.coalesce(F.sum(F.when(F.col("later"), F.col("most"))), F.lit(0.0))
    limits = split.groupBy("qid").agg(F.coalesce(F.max("sure"), F.lit(0.0)).alias("sure"), missing.alias("missing"))
    found = _summed(_products(split.where("not later"), postings, ["bucket"])).join(limits, "qid")
    able = found.where(_score(F.col("dot")) + F.col("missing") >= F.col("sure"))
    asked = able.where("missing > 0").select("qid", "tie1", "tie2").join(split.where("later"), "qid")
    return able.select("qid", "tie1", "tie2", "norm", "dot").union(_products(asked, postings, ["bucket", "tie1", "tie2"]))


def _matches(asked: Broadcast, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For texts (tie1, tie2, norm, terms), the summed products of all that can be among the best ``k`` of a question.

    Texts and questions meet block by block as matrices over the buckets that are asked for.
    Of a question's pairs only those leave a block that reach its ``k``-th best score so far.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        qids, owner, bucket, weight = asked.value
        used, place = np.unique(bucket, return_inverse=True)
        if not len(used):
            return
        rows, most = max(1, BLOCK_CELLS // len(used)), max(1, min(512, BLOCK_CELLS // len(used)))
        least = np.zeros(len(qids))
        for part in (batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows)):
            part = part.take(pc.sort_indices(part, sort_keys=[("tie1", "ascending"), ("tie2", "ascending")], null_placement="at_start"))
            terms = part.column("terms")
            text = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
            found, value = (c.to_numpy(zero_copy_only=False) for c in terms.flatten().flatten())
            at = np.minimum(np.searchsorted(used, found), len(used) - 1)
            hit = used[at] == found
            held = np.zeros((len(terms), len(used)))
            np.add.at(held, (text[hit], at[hit]), value[hit])
            # Equal texts have equal scores, so only the first k of them can be among the best.
            copies = pd.DataFrame({"row": [x.tobytes() for x in held], "norm": part.column("norm").to_numpy()})
            first = np.flatnonzero(copies.groupby(["row", "norm"]).cumcount() < k)
            part, held = part.take(pa.array(first)), held[first]
            norm = part.column("norm").to_numpy()
            for start in range(0, len(qids), most):
                a, b = np.searchsorted(owner, [start, start + most])
                wanted = np.zeros((min(most, len(qids) - start), len(used)))
                np.add.at(wanted, (owner[a:b] - start, place[a:b]), weight[a:b])
                scores = wanted @ held.T / norm
                limit = least[start:start + most]
                if len(norm) >= k:
                    # A little less than the k-th best, as these sums are rounded.
                    np.maximum(limit, np.partition(scores, -k, axis=1)[:, -k] * (1 - 1e-9), out=limit)
                q, t = np.nonzero((scores >= limit[:, None]) & (scores > 0))
                step = max(1, BLOCK_CELLS // 4 // len(used))
                dots = [(wanted[q[i:i + step]] * held[t[i:i + step]] / UNIT).astype(np.int64).sum(axis=1) for i in range(0, len(q), step)]
                texts = part.take(pa.array(t))
                yield pa.RecordBatch.from_arrays(
                    [qids.take(pa.array(q + start)), *(texts.column(c) for c in ("tie1", "tie2", "norm")),
                     pa.array(np.concatenate([np.zeros(0, np.int64), *dots]))], ["qid", "tie1", "tie2", "norm", "dot"])
    return run


def _best_in_place(terms: DataFrame, postings: DataFrame, k: int, tasks: int) -> DataFrame:
    """For each question, the summed products of its best ``k`` texts, found in the tasks that hold the texts."""
    questions = terms.where("qid is not null").select("qid", "bucket", "asked").toArrow().combine_chunks()
    qids = pc.unique(questions.column("qid"))
    owner = pc.index_in(questions.column("qid"), qids).to_numpy()
    order = np.argsort(owner, kind="stable")
    columns = (questions.column(c).to_numpy()[order] for c in ("bucket", "asked"))
    asked = postings.sparkSession.sparkContext.broadcast((qids, owner[order], *columns))
    kinds = {f.name: f.dataType.simpleString() for f in [*terms.schema, *postings.schema]}
    texts = (postings.repartition(tasks, "tie1", "tie2").groupBy("tie1", "tie2", "norm")
             .agg(F.collect_list(F.struct("bucket", "weight")).alias("terms")))
    order = Window.partitionBy("qid").orderBy(F.desc("score"), "tie1", "tie2")
    return (texts.mapInArrow(_matches(asked, k), ", ".join(f"{c} {kinds[c]}" for c in ("qid", "tie1", "tie2", "norm")) + ", dot long")
            .withColumn("score", _score(F.col("dot"))).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
            .select("qid", "tie1", "tie2", "norm", "dot"))


def search_postings(questions: DataFrame, postings: DataFrame, k: int, dim: int, rare_rows: int = RARE_ROWS,
                    few_pairs: int = FEW_PAIRS) -> DataFrame:
    """The ``k`` texts most similar to each question by cosine.

    ``questions`` has ``qid`` and ``text``; ``postings`` comes from ``text_postings`` with
    the columns ``tie1`` and ``tie2``, which name a text and order ties. Returns ``qid``,
    ``tie1``, ``tie2``, ``similarity`` and ``rank``. Questions without words have no rows.
    Others get ``k`` rows where there are as many texts with words, the last ones perhaps
    with a similarity of 0.
    """
    terms = text_postings(questions.select("qid", "text"), "text", dim).select(
        "qid", "bucket", F.col("weight").alias("asked"), F.col("norm").alias("length"))
    rows = postings.count()
    pairs = rows * questions.count()
    if pairs <= few_pairs:
        products = _products(terms, postings, ["bucket"])
    elif terms.count() <= BROADCAST_TERMS:
        cores = postings.sparkSession.sparkContext.defaultParallelism
        products = _best_in_place(terms, postings, k, max(cores, rows // TASK_POSTINGS))
    else:
        products = _able_products(terms, postings, k, rare_rows)

    # The first texts of all, for questions that share a bucket with fewer than k.
    first = postings.select("tie1", "tie2", "norm").orderBy("tie1", "tie2").limit(2 * k * dim).distinct()
    first = first.orderBy("tie1", "tie2").limit(2 * k).agg(F.collect_list(F.struct("tie1", "tie2", "norm")).alias("first"))
    lengths = terms.groupBy("qid").agg(F.first("length").alias("length"))
    fill = (lengths.join(F.broadcast(first)).select("qid", F.explode("first").alias("text"))
            .select("qid", "text.*", F.lit(0).cast("long").alias("dot")))
    order = Window.partitionBy("qid").orderBy(F.desc("score"), "tie1", "tie2")
    return (_summed(products.union(fill)).withColumn("score", _score(F.col("dot")))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(lengths, "qid")
            .select("qid", "tie1", "tie2", (F.col("score") / F.col("length")).alias("similarity"), "rank"))
