"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vexillo.session import checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) per linked node; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Links never
    outnumber those given, smallest neighbours are found by partial
    aggregation, and every round is written to the checkpoint folder. Rows
    with a null end are ignored.
    """
    checkpoint_dir(links.sparkSession)
    ordered = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.isnull(a).alias("_x"), F.isnull(b).alias("_y"))
    edges = ordered.where("NOT _x AND NOT _y AND u <> v").select("u", "v").distinct().checkpoint()
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        larger = larger.distinct().checkpoint()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _digest(edges: DataFrame) -> tuple:
    mixed = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), mixed).first())
