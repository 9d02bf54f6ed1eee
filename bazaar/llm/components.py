"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir


def _smallest(links: DataFrame) -> DataFrame:
    """Each node with the smaller of itself and its smallest neighbour."""
    return links.groupBy("node").agg(F.min("other").alias("_m")).select("node", F.least("node", "_m").alias("root"))


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component, which names it.

    ``links``: two integer columns; null ends and links of a node with itself are ignored. In turn, all
    larger neighbours of a node, then all smaller ones, are linked to the smallest, until each component
    is a star around its smallest node. Links never outnumber those given, and all work is in joins
    and grouped minima, so a node with very many links is no special case.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("other"),
                         (F.col(one) != F.col(other)).alias("_d")).where("_d").drop("_d").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("other", "node"))
        large = both.join(_smallest(both), "node").where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
        large = large.distinct()
        roots = _smallest(large)
        edges = (large.join(roots, "node").where("other != root").select(F.col("other").alias("node"), F.col("root").alias("other"))
                 .union(roots).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % F.lit(1 << 40))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("component"))
        state = now
