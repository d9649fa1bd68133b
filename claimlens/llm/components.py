"""Connected components of a large graph by random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a`` and ``b``, any order, repeats allowed).

    In each round every remaining node joins the neighbour (or itself) that comes
    first in a fresh random order, and the graph shrinks to the chosen nodes.
    A constant share of the nodes disappears in each round, also on long chains,
    so the rounds grow with the logarithm of the longest chain. The component's id
    is one of its nodes. Each round is written to the shared checkpoint folder.
    """
    edges = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = ends.withColumn("component", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b"))
        order = F.struct(F.xxhash64("b", F.lit(turn)), "b")
        step = saved(both.groupBy("a").agg(F.min(order)["b"].alias("to")), "contraction")
        labels = saved(
            labels.join(step, F.col("component") == F.col("a"), "left")
            .select("node", F.coalesce("to", "component").alias("component")),
            "components",
        )
        first, second = (step.select(F.col("a").alias(x), F.col("to").alias(y)) for x, y in (("a", "x"), ("b", "y")))
        edges = saved(
            edges.join(first, "a").join(second, "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links",
        )
    return labels
