"""Connected components of a graph held as a table of links.

The links are rewired in rounds until every node points straight at the smallest node
it can reach: first each node sends its larger neighbours to its smallest one, then its
smaller neighbours. The number of rounds grows with the logarithm of a component's
size. Each round is stored in the shared checkpoint folder, so lost executors cost one
round at most, and only a count and a checksum of the links reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.jobs.context import materialize

#: Tasks that may share the links of one node.
PARTS = 256


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with ``m``, the smallest ``b`` of their ``a``; the links of a node with very many are spread over tasks."""
    spread = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    least = (
        spread.groupBy("a", "part")
        .agg(F.min("b").alias("m"))
        .groupBy("a")
        .agg(F.min("m").alias("m"), F.collect_list("part").alias("parts"))
        .select("a", "m", F.explode("parts").alias("part"))
    )
    return spread.join(least, ["a", "part"]).select("a", "b", "m")


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node now links to the node's smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours now link to the smallest of them."""
    return _with_least(links).select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has a link to another; ``component`` is the smallest reachable node.

    Links have no direction; repeated links, links of a node to itself and links with a
    null end change nothing. Without links the result is empty.
    """
    current = materialize(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("two"))
        .where("two")
        .select("a", "b")
        .distinct()
    )
    checksum = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = current.agg(*checksum).first()
    while before[0]:
        current = materialize(_small_star(_large_star(current)).distinct())
        after = current.agg(*checksum).first()
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
