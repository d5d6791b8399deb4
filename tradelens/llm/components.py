"""Connected components of links between 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import stored


def is_flat(edges: DataFrame) -> bool:
    """Whether every node of the distinct ``edges`` (child, parent) is either a parent or a child of one parent."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return roles.groupBy("node").agg(F.sum("up") + F.max("down")).toDF("node", "roles").where("roles > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until every node hangs directly under its component:
    every node hangs its larger neighbours, then its smaller ones, under the
    smallest. Links with a null end and links from a node to itself are
    ignored. Minima are combined before each shuffle, and the joins let Spark
    split a node that has very many links.
    """
    down = lambda df, a, b: df.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges = stored(down(links.where("a is not null and b is not null"), "a", "b"), "links")
    while not is_flat(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.col("b").alias("x"), "least").union(lowest)
        edges = stored(down(small, "x", "least"), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
