"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.sources.storage import write_snapshot


def _to_smallest(links: DataFrame, node: str, other: str) -> DataFrame:
    """Hang what ``node`` is linked with on the smallest of it all.  The minimum
    is a partial aggregate, stored and joined back, so a node with very many links
    is never gathered and Spark can split it in the join."""
    least = write_snapshot(links.groupBy(node).agg(F.min(other).alias("least")), "least_neighbours", area="work")
    return links.join(least, node).withColumn("least", F.least("least", node))


def connected(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): ``root`` is the
    smallest node that it reaches.

    Each round hangs every node's larger neighbours on its smallest one, then
    every node's smaller neighbours likewise, until the links form stars.  The
    number of rounds grows with the logarithm of the longest path; each writes
    its links to the shared folder.
    """
    current = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    for _ in range(most_rounds):
        both = current.union(current.select("b", "a")).toDF("a", "b")
        larger = (_to_smallest(both, "a", "b").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")))
        near = _to_smallest(larger.distinct(), "a", "b")
        smaller = (near.select("b", "least").union(near.select("a", "least")).toDF("a", "b")
                   .where("a != b").distinct())
        current = write_snapshot(smaller, "component_links", area="work")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"the links did not settle in {most_rounds} rounds")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct().toDF("node", "root"))
