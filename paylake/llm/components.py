"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.session import stored


def connected_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``links`` has two columns of comparable ids, each pair once in either order.
    ``known`` holds the labels (node, label) that earlier links gave; the result
    then covers both. Returns (node, label).

    Every label that has lower neighbours takes the lowest of them, and all nodes jump
    to the label of their label. Links are then drawn between labels, and those within
    one label go, so that few are left after the first rounds. The number of rounds
    grows with the logarithm of a chain's length. Every round is written to a
    folder under the checkpoint root.
    """
    links = links.toDF("a", "b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    if known is not None:
        labels = labels.join(known.toDF("node", "known"), "node", "full").select("node", F.coalesce("known", "label").alias("label"))
    labels = stored(labels)
    if known is not None:
        links = _between_labels(links, labels)
    while True:
        lowest = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("low"))
        # Only a node that is its own label may move; any other would lose touch with its label.
        free = F.when(F.col("node") == F.col("label"), F.col("low"))
        hooked = labels.join(lowest, "node", "left").select(
            "node", F.col("label").alias("old"), F.coalesce(free, "label").alias("label"))
        moved = stored(hooked.join(labels.toDF("label", "far"), "label").select("node", "old", F.col("far").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels
        links = _between_labels(links, labels)


def _between_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links (a, b) drawn between the labels of their ends, the lower one first."""
    return stored(links.join(labels.toDF("a", "label_a"), "a").join(labels.toDF("b", "label_b"), "b").where("label_a <> label_b")
                  .select(F.least("label_a", "label_b").alias("a"), F.greatest("label_a", "label_b").alias("b")).distinct())
