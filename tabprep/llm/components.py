"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.tables import WorkTables


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected_components(links: DataFrame, work: WorkTables) -> DataFrame:
    """(node, root) for every value in the links (u, v), where ``root`` is the smallest value
    of the node's component.

    Alternates two steps until the links stop changing: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are.  Components end as stars
    around their smallest node.  The number of links never grows, and the number of rounds
    grows with the logarithm of the input.
    """
    current = work.keep(links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    digest = current.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    while True:
        both = _both_ways(current)
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = work.keep(larger, "larger")
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        previous, current = current, work.keep(smaller.union(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
        work.drop(previous)
        work.drop(larger)
        before, digest = digest, current.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if digest == before:
            break
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        current.select("v", "v").distinct()
    )
