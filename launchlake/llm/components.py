"""Connected components of a graph that is too large for one machine.

Alternates two rewrites of the edges, each joining a node's neighbours to the smallest
of them, until every node points at the smallest node of its component. The number of
turns grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlake.sources.store import Work

# A node with very many neighbours is spread over this many join keys.
_SPREAD = 16


def _large_star(edges: DataFrame) -> DataFrame:
    """Joins each node's larger neighbours to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("part")
    larger = both.where("b > a").withColumn("part", F.pmod(F.xxhash64("b"), F.lit(_SPREAD)).cast("int"))
    return larger.join(least.select("a", "m", parts), ["a", "part"]).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Joins each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node of ``edges`` that is not
    the smallest of its component. ``edges`` has two columns of ids; loops and repeats do no harm."""
    work = Work(edges.sparkSession, "components")
    first, second = edges.columns
    edges = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b")
    edges = work.materialize(edges.distinct(), "edges")
    state = None
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state or not row[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = tuple(row)
        edges = work.materialize(_small_star(_large_star(edges)), "edges")


def with_components(nodes: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """``nodes`` with ``component_id``, the smallest id reachable over ``edges``, itself included."""
    found = components(edges).select(F.col("id").alias("_node"), "component")
    joined = nodes.join(found, F.col(id_col) == F.col("_node"), "left")
    return joined.withColumn("component_id", F.coalesce("component", id_col)).drop("_node", "component")
