"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordkit.llm.common import materialise


def _toward_smaller(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One step of the two-phase star method: link neighbours to the smallest node nearby instead of to each other."""
    both = edges if not larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    linked = both.join(least, F.col("a") == F.col("n"))
    moved = linked.where(F.col("b") > F.col("a")) if larger_only else linked.where(F.col("b") != F.col("m"))
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        moved = moved.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``); the component is its smallest node.

    Alternates large-star and small-star steps (Kiveris et al., *Connected Components in MapReduce and
    Beyond*, 2014) until every node points at its component's smallest node. Each step is written to the
    shared checkpoint folder. Edges with a null end and self-loops are ignored.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    now, before = materialise(ordered.distinct()), None
    while True:
        mark = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select("b", "b").toDF("node", "component").distinct())
        now, before = materialise(_toward_smaller(_toward_smaller(now, True), False)), mark
