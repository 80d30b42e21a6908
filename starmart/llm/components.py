"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import staged


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and itself.

    With ``larger_only`` only neighbours above the node move, otherwise those below and the node itself.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written out, so that the join may split a node with very many links over several tasks.
    least = staged(links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
    joined = links.join(least, "a")
    if larger_only:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node it can reach.

    Large and small stars take turns until nothing changes; the number of turns
    grows with the logarithm of the number of nodes. Links stay in tables and
    counts alone reach the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, before = staged(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = staged(_to_smallest(_to_smallest(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
