"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlytics.plans.workspace import materialize


def _attach_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One step of the alternation: point neighbours of a node at the smallest of them.

    ``larger`` moves the neighbours above the node, else those below it.  Both
    steps keep what is connected with what, and neither gathers the neighbours
    of a node in one place.
    """
    if larger:
        sides = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        sides = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    smallest = sides.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    moved = sides.join(smallest, "node")
    if larger:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = (moved.select(F.col("other").alias("a"), F.col("low").alias("b"))
                 .union(smallest.select("node", "low")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long).

    The component is the smallest node that can be reached.  Links are moved
    towards the smallest neighbour, from above and from below in turn, until
    every node hangs on its component; that takes few turns even for long
    chains.  Each turn is written to the shared folder.  An empty table of links
    gives an empty result.
    """
    links = materialize(links.select("a", "b").where("a != b").distinct(), "links")
    seen = None
    while True:
        links = materialize(_attach_to_smallest(_attach_to_smallest(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
