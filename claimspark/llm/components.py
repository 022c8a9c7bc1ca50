"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.frames import checkpoint


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; root is the smallest node reachable.

    ``links`` has columns a and b with a > b. Each pass first moves every link
    to the smallest neighbour of its lower end, then ties all lower neighbours
    of a node to the smallest of them, until every node hangs directly on its
    root. Chains halve per pass; hubs cost one row per link, and each pass is
    checkpointed so that a lost executor costs no more than one pass.
    """
    links = checkpoint(links.distinct())
    while True:
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest.withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("low", "b").alias("b"))
        lowest = moved.groupBy("a").agg(F.min("b").alias("low"))
        tied = moved.join(lowest, "a")
        links = checkpoint(
            tied.select("a", F.col("low").alias("b"))
            .union(tied.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
        )
        several = links.groupBy("a").count().where("count > 1").select("a")
        hanging = links.select("a").join(links.select(F.col("b").alias("a")), "a", "left_semi")
        if several.union(hanging).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
