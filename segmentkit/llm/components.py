"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.config import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node that ``links`` (a, b) join to a smaller one.

    ``root`` is the smallest node reachable. Each pass hangs a node's larger neighbours, and
    then its smaller ones, on the smallest node that it knows (the alternating star method),
    until every node hangs on its root. The number of links never grows. Passes are
    checkpointed in the session's shared folder.
    """
    checkpoint_root(links.sparkSession)
    state = None
    tree = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct().checkpoint()
    while True:
        both = tree.unionByName(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("lowest"))
        larger = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("lowest"))
        smaller = larger.join(lowest, "node").where("root != lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        tree = smaller.unionByName(lowest.withColumnRenamed("lowest", "root")).distinct().checkpoint()
        found = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found == state:
            return tree
        state = found
