"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.llm.tables import stored

#: Links that a file of a round holds, about. On a local file system each new file starts a process of its own to
#: set its permissions, so a few links must not end in as many files as there are shuffle partitions.
FILE_LINKS = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); a component is its smallest node.

    Alternates two steps until nothing changes: each node hangs its greater neighbours, then its
    smaller ones, on the smallest of them. Neighbours are never gathered in one place, and the number
    of rounds grows with the logarithm of the number of nodes.
    """
    greater, smaller = F.greatest("a", "b"), F.least("a", "b")
    links = links.select(greater.alias("a"), smaller.alias("b")).filter("a != b").distinct()
    links = stored(links, "links")
    cores = links.sparkSession.sparkContext.defaultParallelism
    before, n = None, links.count()
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.filter("a != b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        hung = links.join(least, "a").select("a", "b", "least")
        links = hung.select("a", F.col("least").alias("b")).union(hung.select("b", "least")).filter("a != b").distinct()
        links = stored(links.coalesce(max(cores, n // FILE_LINKS)), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before, n = now, now[0]
    # Every node now hangs directly on the smallest of its component.
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
