"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b); component is the smallest id reachable.

    In each round every node points to the neighbour, or itself, with the smallest hash, and links
    are redrawn between the nodes pointed to, which leaves a constant share of the nodes at most. The
    pointers are followed back at the end. Neighbours are reduced by a partial aggregate, so a node
    with any number of links is never held in one task.
    """
    tie = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges = stored(links.where("a <> b").select(*tie).distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = F.struct(F.xxhash64("to", F.lit(len(steps))), "to")
        ends = F.explode(F.array(*(F.struct(F.col(x).alias("id"), F.col(y).alias("to")) for x, y in ("ab", "ba", "aa", "bb"))))
        step = stored(edges.select(ends.alias("_e")).select("_e.*").groupBy("id").agg(F.min(rank)["to"].alias("to")))
        steps.append(step)
        for end in "ab":
            edges = edges.join(step.withColumnsRenamed({"id": end, "to": "_to"}), end).drop(end).withColumnRenamed("_to", end)
        edges = stored(edges.where("a <> b").select(*tie).distinct())
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = steps.pop().withColumnRenamed("to", "root")
    while steps:
        later = roots.select(F.col("id").alias("to"), "root")
        roots = steps.pop().join(later, "to", "left").select("id", F.coalesce("root", "to").alias("root"))
    roots = stored(roots)
    least = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(least, "root").select("id", "component")
