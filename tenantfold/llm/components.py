"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantfold.runtime import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named after its smallest node.

    Each round, all nodes of one name take the smallest name next to any of them, and then the name which the node
    of that name has by now. So names travel along long chains in a number of rounds that grows with the logarithm of
    their length. Nodes are few or many; none of this gathers on the driver but the number of changes.
    """
    # One pass over the links gives both directions: a second one could find other links, if their choice is not fixed.
    there, back = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = cut_lineage(links.where("a != b").select(F.inline(F.array(there, back))).distinct())
    names = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")))
    while True:
        near = (
            both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        nearest = names.join(near, "node").select(F.col("component").alias("old"), F.least("component", "near").alias("next"))
        hooked = nearest.groupBy("old").agg(F.min("next").alias("next"))
        further = names.select(F.col("node").alias("next"), F.col("component").alias("further"))
        renamed = hooked.join(further, "next").select("old", F.least("next", "further").alias("component"))
        named = cut_lineage(names.withColumnRenamed("component", "old").join(renamed, "old").select("node", "old", "component"))
        changed = named.where("component != old").limit(1).count()
        names = named.drop("old")
        if not changed:
            return names
