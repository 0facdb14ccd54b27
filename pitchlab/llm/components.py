"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.session import write_and_reload


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Links every neighbour of a node to the least node around it.

    ``larger``: takes all neighbours and moves those above the node; otherwise
    takes the node and its lesser neighbours.
    """
    if larger:
        around = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = around.join(least, "u")
    if larger:
        moved = moved.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return moved.filter("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the least node it is connected to.

    ``links`` has the columns u and v of one type. Alternates two star
    operations until the links are stars; the rounds grow with the logarithm of
    the largest component, and each is written, so none repeats an earlier one.
    Returns node and component; nodes without a link to another node are absent.
    """
    spark = links.sparkSession
    edges = write_and_reload(links.filter("u != v").select("u", "v").distinct(), spark, "links")
    seen = None
    while True:
        edges = write_and_reload(_stars(_stars(edges, larger=True), larger=False), spark, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
