"""Connected components of a graph held as an edge table.

Alternates two star operations (Kiveris et al., "Connected Components in
MapReduce and Beyond"): every node links its larger neighbours to the
smallest one, then its smaller neighbours. The graph turns into one star per
component after a number of rounds that grows with the logarithm of its size,
long chains included. No group of edges is ever gathered: each step is an
aggregate combined before its shuffle and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.runtime import RunFolder, new_run_folder


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.join(smallest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre only."""
    roles = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("linked")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("linked")))))
    nodes = roles.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked"))
    return nodes.where("links > 1 OR links = 1 AND linked = 1").isEmpty()


def connected_components(edges: DataFrame, folder: RunFolder | None = None) -> DataFrame:
    """Return (node, component) for every node of `edges`.

    `edges` has two columns of one orderable type; direction, repeats and
    self-loops do not matter, and edges with a null end are ignored. The
    component is its smallest node. A node that has only a self-loop is its
    own component. Each round's edges are written to `folder`, so a
    lost executor costs one round at most.
    """
    spark = edges.sparkSession
    left, right = edges.columns
    edges = edges.select(F.col(left).alias("x"), F.col(right).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    folder = folder or new_run_folder(spark)
    edges.write.parquet(folder.path("edges"))
    edges = spark.read.parquet(folder.path("edges"))
    stars = edges.where("x != y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
    stars, number = _small_star(stars), 0  # most repeated links of a node go at once
    while True:
        stars.write.parquet(folder.path(f"round-{number}"))
        stars = spark.read.parquet(folder.path(f"round-{number}"))
        if _all_stars(stars):
            break
        stars, number = _small_star(_large_star(stars)), number + 1
    nodes = edges.select(F.explode(F.array("x", "y")).alias("node")).distinct()
    return (nodes.join(stars.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))
