"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (a, b): rows of node and root.

    Repeats two steps until nothing changes: every node's larger neighbours are
    linked to its smallest one, then its smaller neighbours are. Both keep the
    components and shorten paths, so a few rounds are enough. Each round's links are
    written to the shared folder, and only counts reach the driver. Links with
    a null end, and links of a node to itself, are ignored.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (
            large.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
            .where("a <> b")
            .distinct()
        )
        links = stored(small, "links")
        # The links are final when each node has one, to a root that has none.
        now = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
