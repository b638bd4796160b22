"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.staging import discard, stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to over any path, from links ``a``, ``b``.

    Each round takes the smallest root among a node's neighbours and then the root of that root,
    so paths shorten by half. Rounds end when no root changes. Without links there are no nodes.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    changed = True
    while changed:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").select(F.col("a").alias("node"), "root")
        low = near.union(roots.select("node", "root")).groupBy("node").agg(F.min("root").alias("low"))
        jump = roots.select(F.col("node").alias("low"), F.col("root").alias("beyond"))
        moved = stage(low.join(jump, "low", "left").join(roots, "node").select(
            "node", F.least("low", "beyond").alias("root"), (F.least("low", "beyond") < F.col("root")).alias("moved")), "roots")
        changed = not moved.where("moved").isEmpty()
        discard(roots)
        roots = moved.select("node", "root")
    discard(both)
    return roots
