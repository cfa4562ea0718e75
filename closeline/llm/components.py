"""Connected components of a link table, by alternating small and large stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.lineage import materialize


def _saved(links: DataFrame) -> DataFrame:
    """Written by two tasks per core at most: a link takes 16 bytes, so more tasks would mostly start and stop."""
    return materialize(links.coalesce(2 * links.sparkSession.sparkContext.defaultParallelism))


def _with(links: DataFrame, second: tuple[str, str]) -> DataFrame:
    """The links and, beside each, one more row made of the two named columns."""
    extra = F.struct(F.col(second[0]).alias("a"), F.col(second[1]).alias("b"))
    return links.select(F.inline(F.array(F.struct("a", "b"), extra)))


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours move to the smallest of them."""
    moved = links.join(nodes, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(nodes.where("a <> least").select("a", F.col("least").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours move to the smallest of its neighbourhood."""
    least = _with(links, ("b", "a")).groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node on a link; the component is the smallest node reachable.

    ``links`` has long columns a and b. Loops and repeated links are harmless,
    and so are nodes with very many links: minima are aggregated before they
    are shuffled, and adaptive execution can split the joins. Each step is
    checkpointed, so the plan stays short and survives lost executors.
    """
    # from here on, a is the larger end of each link
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = _saved(edges.distinct())
    while True:
        # the smaller ends count as their own neighbours: if no node has two, every component is a star
        nodes = _with(edges, ("b", "b")).groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"))
        nodes = _saved(nodes)
        if nodes.where("least <> most").isEmpty():
            return nodes.select(F.col("a").alias("node"), F.col("least").alias("component"))
        edges = _saved(_large_star(_saved(_small_star(edges, nodes))).distinct())
