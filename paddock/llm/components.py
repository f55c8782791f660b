"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.storage import ensure_checkpoint_dir


def _with_least(links: DataFrame) -> DataFrame:
    """Links (u, v) with the smallest end that u is linked to, itself included.

    The minimum is combined before the shuffle and joined back, so that a node with very many links isn't
    gathered in one task."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns u and v), root being the smallest node it is joined to.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its smallest one, then
    its smaller neighbours.  The number of passes grows with the logarithm of the longest chain.  Nulls link
    nothing; links of a node to itself and repeated ones change nothing; no links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_least(large)
        edges = (small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(small.select("u", F.col("m").alias("v"))).where("u != v").distinct().checkpoint())
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state = now
