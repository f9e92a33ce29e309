"""Connected components of a graph held as a table of edges.

Alternates two rewrites that keep connectivity and never add edges: every node's larger
neighbours are tied to its smallest neighbour, then its smaller ones are. The graph ends
as one star per component after about log(nodes) steps, also for long chains. Minima are
aggregated before the shuffle and stored before edges are joined to them: Spark broadcasts a
small table of minima, and of a large one it splits the tasks in which a node with very many
neighbours lands. It can do neither within the stage that aggregates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.llm.scratch import Scratch


def _tie_larger(edges: DataFrame, scratch: Scratch) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    least = scratch.save(least.select("a", F.least("a", "low").alias("low")))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    )


def _tie_smaller(edges: DataFrame, scratch: Scratch) -> DataFrame:
    least = scratch.save(edges.groupBy("a").agg(F.min("b").alias("low")))
    tied = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.union(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component`` for every node that has an edge in ``edges(a, b)``.

    ``component`` is the smallest node reachable. Repeated edges and loops do no harm;
    edges with a null end are ignored. No edges give an empty table.
    """
    start = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, n, digest = scratch.save_counted(start.distinct())
    while n:
        before, stale = (n, digest), stars
        stars, n, digest = scratch.save_counted(_tie_smaller(scratch.save(_tie_larger(stars, scratch)), scratch), n)
        scratch.drop(stale)
        if (n, digest) == before:
            break
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
