"""Connected components of a link table, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.llm.working import stored


def with_least(links: DataFrame) -> DataFrame:
    """The links with ``low``, the smallest of ``a`` and all that it links to."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    # stored, so that the join can split a node with very many links
    least = stored(least.withColumn("low", F.least("a", "low")), "least-neighbours")
    return links.join(least, "a")


def settled(links: DataFrame) -> bool:
    """Whether every node has a single link, to a node that has none of its own."""
    several = links.groupBy("a").count().where("count > 1").select("a")
    onward = links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
    return several.union(onward.select("a")).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Each linked node (``id``) and the smallest node of its component (``label``).

    ``links`` has columns ``a`` and ``b``. Two steps alternate until all is settled: every
    node hands its larger neighbours to the smallest node it knows, then its smaller ones.
    Links never grow in number, and the number of rounds grows as the logarithm of a
    component's size. A component's own smallest node is not listed.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    while not settled(links):
        both_ways = links.union(links.select("b", "a"))
        larger = (with_least(both_ways).where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smaller = with_least(stored(larger, "links"))
        links = stored(
            smaller.select("a", F.col("low").alias("b"))
            .union(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("label"))
