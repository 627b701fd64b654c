"""Mix sources to target weights: every source gives a set number of words.

Documents of a source are put in a random but repeatable order by a hash of
their id and text. A source's words are then taken from the start of that order
until its budget is met, going round again where the budget exceeds the source.
Running totals over ranges of the hash find the key where each budget ends, so
no source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.lookups import broadcast_if_small

#: Up to so many sources, their cuts (under 100 bytes each) go to every task.
BROADCAST_SOURCES = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def budgets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a small table of (source, weight, source_size).

    The total, ``share`` times all sizes, is split by weight. A target stops at
    ``max_epochs`` times its source's size; what exceeds it is split again among
    the others. Sources fill up in order of size per weight, so running sums in
    that order show where the limit stops binding.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = (F.sum("source_size").over(everything) * F.lit(share)
            - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0)))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    # The first source below its limit fixes the words per unit of weight for all after it.
    level = F.when(left / weights * F.col("weight") <= cap, left / weights)
    return (sources.withColumn("level", level)
            .withColumn("level", F.first("level", ignorenulls=True).over(everything))
            .withColumn("target", F.coalesce(F.least(cap, F.col("level") * F.col("weight")), cap))
            .drop("level"))


def _keyed(docs: DataFrame, seed: int, id_column: str, source_column: str, text_column: str) -> list[Column]:
    """The source of a row and its place in the source's random order, from 0 to 2^63."""
    text = F.col(text_column)
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), text), 1)
    return [F.col(source_column).alias("source"), key.alias("key")]


def source_cuts(keyed: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """One row per source: its budget and where in its order the budget ends.

    ``keyed`` has (source, key, size). Returns ``of`` (the source), ``source_size``,
    ``target``, ``rounds`` (times the whole source is taken), ``cut_key``, and the
    words ``cut_rest`` still wanted of the ``cut_words`` that stand at that key.
    """
    # An even hash makes ranges of keys known beforehand: 65,536 of equal width.
    ranges = keyed.groupBy("source", F.shiftright("key", 47).alias("range")).agg(F.sum("size").alias("words"))
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    goal = F.floor("target").cast("long")
    plan = (budgets(sizes.withColumn("weight", weight), share, max_epochs)
            .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size")))
                        .otherwise(0).cast("long"))
            .withColumn("rest", goal - F.col("rounds") * F.col("source_size"))
            .withColumnRenamed("source", "of").drop("weight"))

    same = F.col("source").eqNullSafe(F.col("of"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    crossing = (ranges.withColumn("upto", upto).join(plan.select("of", "rest"), same)
                .where("upto > rest and upto - words <= rest")
                .select("of", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"),
                        F.col("range").alias("in")))
    near = (keyed.join(crossing, same & (F.shiftright("key", 47) == F.col("in")))
            .groupBy("source", "key", "rest").agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("key")))
            .where("upto > rest and upto - words <= rest")
            .select("source", F.col("key").alias("cut_key"), F.col("words").alias("cut_words"),
                    (F.col("rest") - F.col("upto") + F.col("words")).alias("cut_rest")))
    cuts = plan.drop("rest").join(near, same, "left").drop("source").checkpoint()
    # A source may hold most documents; beyond the limit, Spark splits its partition of the join.
    return broadcast_if_small(cuts, BROADCAST_SOURCES)


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number ``count``; all white space before that stays."""
    ends = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    return F.array_join(F.slice(F.split(text, ends), F.lit(1), count.cast("int")), "")


def _mixed(docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float, seed: int,
           id_column: str, source_column: str, text_column: str) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``texts``, what the mix takes of it, one for each time that it is taken.

    Only one row per source meets the texts, so they are not shuffled.
    """
    text, size = F.col(text_column), word_count(F.col(text_column)).alias("size")
    place = _keyed(docs, seed, id_column, source_column, text_column)
    cuts = source_cuts(docs.select(*place, size).checkpoint(), weights, share, max_epochs)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text.alias("text"), *place, size)
    part = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.floor(F.col("size") * F.col("cut_rest") / F.col("cut_words")))
            .otherwise(0))
    whole = (F.col("rounds") + F.coalesce(part == F.col("size"), F.lit(False)).cast("int")).cast("int")
    cut = F.when((part > 0) & (part < F.col("size")), F.array(first_words(F.col("text"), part))).otherwise(F.array())
    texts = F.when(F.col("size") > 0, F.concat(F.array_repeat("text", whole), cut)).otherwise(F.array())
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .select("row", "size", "source_size", "target", texts.alias("texts")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17, id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How many words of every document the mix of ``take_mix`` holds.

    Returns one row per row of ``docs``: its id, ``size``, ``source_size``, ``target``
    (its source's) and ``taken``, the words counted in the mix, where it may stand
    several times. Null texts have no words and give none. An empty table gives an
    empty result.
    """
    mixed = _mixed(docs, weights, share, max_epochs, seed, id_column, source_column, text_column)
    taken = F.aggregate("texts", F.lit(0).cast("long"), lambda n, text: n + word_count(text))
    return mixed.select(F.col("row")[id_column].alias(id_column), "size", "source_size", "target", taken.alias("taken"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
             max_epochs: float = 2.0, seed: int = 17, id_column: str = "doc_id",
             source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The mixed documents: the rows of ``docs``, each as often as the mix takes it.

    Sources in order of code point, null last, get ``weights`` in turn. Where a
    source's budget ends inside a document, only its first words are taken, so every
    source meets its target but for a few words. Equal rows have one place in the order
    and share alike what is taken there. Documents without words are not part of a mix.
    """
    mixed = _mixed(docs, weights, share, max_epochs, seed, id_column, source_column, text_column)
    columns = [F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns]
    return mixed.select("row", F.explode("texts").alias("text")).select(*columns)
