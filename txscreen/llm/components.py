"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.session import stage


def _priority(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("id"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns node and component_id.

    ``links`` has the integer columns ``a`` and ``b``. In each round every node
    joins its neighbour of lowest hash, and links between joined nodes vanish.
    As hashes are random, the number of nodes falls by a constant factor a
    round, whatever the shape of the graph. Each round is kept as a table in
    the shared folder. Nodes with many links are reduced before the shuffle.
    """
    edges = stage(links.filter("a != b").select("a", "b").distinct(), "links")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = F.min(_priority("b"))
        joined = both.groupBy("a").agg(F.least(lowest, F.first(_priority("a")))["id"].alias("to"))
        joined = stage(joined.withColumnRenamed("a", "from"), "joined")
        labels = labels.join(joined, F.col("root") == F.col("from"), "left").select("node", F.coalesce("to", "root").alias("root"))
        labels = stage(labels, "labels")
        moved = edges.join(joined, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        moved = moved.join(joined, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
        edges = stage(moved.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component_id"))
    return labels.join(smallest, "root").select("node", "component_id")
