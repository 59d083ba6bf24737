"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordpulse.llm.work import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns ``node``, ``component``.

    ``links`` holds the long columns ``a`` and ``b``; the component is the
    smallest node that can be reached.  In each round every node points to its
    smallest neighbour, links are redrawn between the nodes pointed to, and
    links within one node vanish.  A node with very many links is only
    aggregated, never gathered.  Self links and repeated links do no harm; an
    empty table gives an empty result.
    """
    links = stored(links.where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    first = True
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy(F.col("a").alias("child"))
                         .agg(F.least(F.min("b"), F.first("a")).alias("parent")), "parents")
        if first:
            labels = parents.select(F.col("child").alias("node"), F.col("parent").alias("component"))
        else:
            labels = stored(labels.join(parents, labels["component"] == parents["child"], "left")
                            .select("node", F.coalesce("parent", "component").alias("component")),
                            "labels")
        first = False
        left = parents.select(F.col("child").alias("a"), F.col("parent").alias("pa"))
        right = parents.select(F.col("child").alias("b"), F.col("parent").alias("pb"))
        links = stored(links.join(left, "a").join(right, "b").where("pa <> pb")
                       .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
                       .distinct(), "links")
    return labels
