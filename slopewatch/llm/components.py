"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewatch.llm.staging import cut_lineage


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the smallest node that ``node`` is linked to, itself included."""
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(smallest, "node").withColumn("low", F.least("low", "node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every linked node.

    ``links`` has two integer columns ``node`` and ``other``; direction,
    repeats and links to oneself do not matter. Nodes without a link to another
    node are not returned.

    Each pass hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, until nothing moves. The number of links
    never grows and the passes are about logarithmic in the longest chain. All
    links stay in Spark; the driver sees two totals per pass.
    """
    links = cut_lineage(
        links.where("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct()
    )
    before = None
    while True:
        totals = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if totals == before or not totals[0]:
            break
        before = totals
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        outer = (
            _with_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        ).distinct()
        inner = _with_smallest(outer)
        links = cut_lineage(
            inner.select(F.col("other").alias("node"), F.col("low").alias("other"))
            .union(inner.select("node", F.col("low").alias("other")))
            .where("node <> other")
            .distinct()
        )
    return links.select("node", F.col("other").alias("component"))
