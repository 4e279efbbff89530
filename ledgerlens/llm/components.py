"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``root``.

    ``links`` has two columns of one orderable type, in any names and order.
    Nodes without a link are left out; null ends and links of a node to itself
    have no effect.

    Every node starts with its own value as label, takes the smallest label of
    its neighbours, and then the label of the node that its label names, so
    labels travel twice as far each time.  Each join reads saved tables, which
    lets adaptive execution split a node with very many links over tasks.
    """
    a, b = links.columns
    forth = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node != other")
    edges = stored(forth.unionByName(forth.select(F.col("other").alias("node"), F.col("node").alias("other"))), "links")
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "labels")
    while True:
        seen = labels.select(F.col("node").alias("other"), "root")
        nearest = edges.join(seen, "other").groupBy("node").agg(F.min("root").alias("root"))
        # A node is its own neighbour, or the smallest node would forget itself.
        lowest = stored(
            nearest.unionByName(labels).groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("before")),
            "labels",
        )
        jumps = lowest.select(F.col("node").alias("root"), F.col("root").alias("next"))
        labels = stored(lowest.select("node", "root").join(jumps, "root").select("node", F.col("next").alias("root")), "labels")
        if lowest.where("root != before").isEmpty():
            return labels
