"""Connected components of distributed links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b; of one type) with the lowest node that it reaches: node and component.

    In each round every node moves to the neighbour, or itself, that comes
    first in a fixed random order, and edges follow; long chains shorten
    quickly in such an order. Every step is a table in the shared work folder,
    so that joins on a node with very many edges can be split. Self-links,
    repeated edges and either direction are fine; no edges give no rows.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def ordered(column: str):
        return F.struct(F.xxhash64(column).alias("rank"), F.col(column).alias("node"))

    left = stored(edges.select("a", "b").distinct(), "edges")
    labels, step = None, 0
    while labels is None or not left.isEmpty():
        both = left.union(left.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(ordered("b")).alias("best"))
        moves = stored(nearest.select(F.col("a").alias("node"), F.least("best", ordered("a"))["node"].alias("to")),
                       f"moves-{step}")
        at_a, at_b = moves.toDF("a", "to_a"), moves.toDF("b", "to_b")
        moved = left.join(at_a, "a").join(at_b, "b").where("to_a <> to_b")
        left = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                      .distinct(), f"edges-{step}")
        if labels is None:
            labels = moves.toDF("node", "label")
        else:
            next_labels = labels.join(moves.toDF("label", "to"), "label", "left")
            labels = stored(next_labels.select("node", F.coalesce("to", "label").alias("label")), f"labels-{step}")
        step += 1
    lowest = stored(labels.groupBy("label").agg(F.min("node").alias("component")), "lowest")
    return labels.join(lowest, "label").select("node", "component")
