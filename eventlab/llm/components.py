"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has two columns of node ids.  Each round hangs every
    neighbourhood onto its smallest node, first upwards, then downwards,
    until only stars are left; long chains shrink by a power each round.
    All work is joins and aggregates with map-side combining.
    """
    a, b = links.columns
    links = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, turn = staging.save(links, "links-0"), 0
    while True:
        ends = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        smaller = F.col("other") < F.col("node")
        nodes = ends.groupBy("node").agg(
            F.least("node", F.min("other")).alias("component"), F.count_if(smaller).alias("hangs"), F.count_if(~smaller).alias("holds")
        )
        nodes = staging.save(nodes, f"nodes-{turn}")
        # Done when only stars are left: no node hangs on two others, or on one while another hangs on it.
        if nodes.filter("hangs > 1 or hangs = 1 and holds > 0").isEmpty():
            return nodes.select("node", "component")
        least = nodes.select(F.col("node").alias("low"), F.col("component").alias("least"))
        up = links.join(least, "low").select("high", F.col("least").alias("low"))
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(least, "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low")
        )
        # Where a node's neighbour moves to the smallest one, the node itself does through its own smallest link.
        following = staging.save(down.distinct(), f"links-{turn + 1}")
        staging.drop(f"links-{turn}")
        staging.drop(f"nodes-{turn}")
        links, turn = following, turn + 1
