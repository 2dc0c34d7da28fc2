"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfleet.llm.common import staged


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node, root``, from edges ``a, b``.

    Nodes that are the smallest themselves, those without an edge included, are left out. Each round hangs the
    larger neighbours of a node, then the smaller ones, on the smallest of
    them; a long chain shrinks to a star in a few rounds. Every round is
    written to the shared folder, and only a checksum comes to the driver.
    """
    stars = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = None
    while (now := checksum(stars)) != before:
        before = now
        either = stars.union(stars.select("b", "a").toDF("a", "b"))
        smallest = either.groupBy("a").agg(F.min("b").alias("root"))
        hung = either.join(smallest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "root").alias("b")).distinct()
        smallest = hung.groupBy("a").agg(F.min("b").alias("root"))
        hung = hung.join(smallest, "a")
        stars = staged(hung.select("b", "root").where("b != root").union(hung.select("a", "root"))
                       .toDF("a", "b").distinct(), "edges")
    return stars.toDF("node", "root")


def checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
