"""Connected components of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votecast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest reachable id.

    Each pass gives an id the smallest label among its neighbours and then
    follows that label one step further, so long chains shrink geometrically.
    Neighbours are combined before the shuffle: an id with very many links is
    never gathered in one task. Every pass is written to the checkpoint folder.
    """
    both = materialize(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
                         .select("id", F.least("id", "m").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("m")))
        lowered = labels.join(near, "id").select("id", "component", F.least("component", "m").alias("m"))
        jump = labels.select(F.col("id").alias("m"), F.col("component").alias("far"))
        moved = materialize(lowered.join(jump, "m", "left")
                            .select("id", F.least("m", "far").alias("component"),
                                    (F.least("m", "far") < F.col("component")).alias("changed")))
        labels = moved.select("id", "component")
        if moved.where("changed").isEmpty():
            return labels
