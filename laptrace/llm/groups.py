"""Connected components over links, with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laptrace.llm.text import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of links (a, b); root is the component's smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do. Both keep the
    number of links at or below the input's, and each result is written out.
    """

    def step(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = both.join(least, "a")
        if larger:
            return moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # a itself moves too; its least neighbour is the target
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).filter("a <> b").distinct()

    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    edges = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = edges.agg(mark).first()
    while before[0][0]:
        edges = saved(step(step(edges, True), False), "links")
        after = edges.agg(mark).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
