"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import write_stage


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest v of its u as ``low``.

    The smallest values are joined on the negated node id: Spark then shuffles both sides
    for the join itself, and adaptive execution can split a node that has very many edges.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("low")).select((-F.col("u")).alias("minus_u"), "low")
    return edges.join(low, -F.col("u") == F.col("minus_u")).select("u", "v", "low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_with_smallest(both).where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    return (_with_smallest(edges)
            .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                      F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges``, a table of two bigint columns.

    ``component`` is the smallest node reachable.  Alternates the large-star and small-star
    steps until the edges are stars around the smallest nodes, which takes a number of rounds
    logarithmic in the size of a component; each round is a few joins and one stored table.
    Loops and repeated edges do no harm; rows with a null end are ignored.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    current = write_stage(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    seen = None
    while True:
        mark = tuple(current.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        current = write_stage(_small_star(_large_star(current)), "edges")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select("v", "v").distinct())
