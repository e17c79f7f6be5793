"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for each node of ``links``.

    ``links`` has two columns of one orderable type; direction, repeated links
    and links of a node to itself don't matter. Each round ties every node's
    larger neighbours, then its smaller ones, to the smallest node it knows. That
    keeps the components and the number of links, and ends in stars around the
    roots after a number of rounds that grows with the logarithm of the nodes. The
    smallest nodes are stored before they are joined back, so that the join deals out
    both sides anew and can split a node with very many links.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    links, before = stored(links), None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == before or not state[0]:
            return links
        links, before = stored(small_star(stored(large_star(links))).distinct()), state


def large_star(links: DataFrame) -> DataFrame:
    """Ties the larger neighbours of each node to the smallest of the node and its neighbours."""
    both = links.select(F.col("root").alias("at"), F.col("node").alias("next")).unionAll(links.select("node", "root"))
    least = stored(both.groupBy("at").agg(F.least("at", F.min("next")).alias("root")))
    return both.where("next > at").join(least, "at").select(F.col("next").alias("node"), "root").distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Ties the smaller neighbours of each node, and the node, to the smallest of them."""
    least = stored(links.groupBy("node").agg(F.min("root").alias("least")))
    others = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return others.unionAll(least.select("node", F.col("least").alias("root")))
