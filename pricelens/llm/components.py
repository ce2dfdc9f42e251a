"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import cut_lineage


def _lowest(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the least node of its neighbourhood, itself included."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Group linked nodes.

    ``links`` has two columns of node ids. Returns ``node`` and ``component`` (the
    least node of its group) for every node with a link to another. Null nodes,
    links of a node to itself and repeated links change nothing.

    Alternates two steps until nothing moves: every node hands its larger, then
    its smaller neighbours to the least node around it. A hub's links are only
    aggregated and joined, never gathered in one place.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = cut_lineage(links), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_lowest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct())
        low = _lowest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(smaller.unionByName(low.select("a", F.col("low").alias("b")))
                            .where("a > b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
