"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.tables import stored


def _star(edges: DataFrame, towards_smaller: bool) -> DataFrame:
    """Links every node's neighbours to the smallest node around it.

    The large star moves a node's larger neighbours, the small star the node
    itself and its smaller neighbours.
    """
    if towards_smaller:
        around = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        around = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
    smallest = around.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    joined = around.join(smallest, "node")
    if towards_smaller:
        moved = joined.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            smallest.select(F.col("node").alias("a"), F.col("low").alias("b"))
        )
    else:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("low").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node with an edge; component is its smallest id.

    ``edges`` has the columns a and b.  Large and small stars alternate until
    every node hangs on its component's smallest one; each round is written
    to the shared folder.  Nodes without an edge to another node are absent.
    """
    links = stored(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "components")
    while True:
        moved = stored(_star(_star(links, False), True), "components")
        # Done when nodes only hang on nodes that hang on nothing themselves.
        roots = moved.select(F.col("b").alias("a")).distinct()
        hanging = moved.join(roots, "a", "left_semi").limit(1).count()
        twice = moved.groupBy("a").count().where("count > 1").limit(1).count() if not hanging else 1
        links = moved
        if not hanging and not twice:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
