"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.sources.files import Workspace


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge.

    Each round points every node to its smallest neighbour, if that is smaller
    than itself, follows the pointers to their ends and merges what they join.
    At least half of the connected nodes vanish in a round, and only edges between
    merged nodes go on to the next. Repeated edges, loops and edges with a null
    end do no harm; a node that only has loops is its own component.
    """
    work = Workspace(edges.sparkSession, "components")
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).filter("x is not null and y is not null")
    left = work.keep(ends.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct())
    groups = work.keep(left.select(F.col("x").alias("node")).union(left.select("y")).distinct())
    groups = groups.select("node", F.col("node").alias("component"))
    left = left.filter("x != y")
    while not left.isEmpty():
        both = left.union(left.select("y", "x"))
        up = work.keep(both.groupBy("x").agg(F.min("y").alias("y")).select("x", F.least("x", "y").alias("up")))
        while True:
            above = up.select(F.col("x").alias("up"), F.col("up").alias("top"))
            up = work.keep(up.join(above, "up").select("x", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")))
            if up.filter("moved").isEmpty():
                break
            up = up.drop("moved")
        root = up.select("x", "up")
        groups = work.keep(
            groups.join(root, groups["component"] == root["x"], "left").select(
                "node", F.coalesce("up", "component").alias("component")
            )
        )
        left = left.join(root, "x").select(F.col("up").alias("x"), "y")
        left = left.join(root.withColumnRenamed("x", "y"), "y").select("x", F.col("up").alias("y")).filter("x != y")
        left = work.keep(left.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct())
    return work.finish(groups)
