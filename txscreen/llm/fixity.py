"""Fixity audit of web archive replicas with Merkle trees.

Records are hashed where they lie. Hashes of the records that begin in one range
of an archive's offsets give the range's hash, neighbouring ranges give the hash
of a wider range, and so on up to the root of the archive. Replicas with equal
roots are equal; below a differing root only differing ranges are opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.session import stage

# Bytes of the narrowest range; each level is FANOUT times as wide.
RANGE = 1 << 16
FANOUT = 16
# The root covers RANGE * FANOUT ** (LEVELS - 1) bytes: 64 GB, more than an archive file holds.
LEVELS = 6


def _ranges(hashes: DataFrame) -> DataFrame:
    """One hash for each archive and node, over the hashes below it in their order."""
    below = F.sort_array(F.collect_list(F.struct("place", "hash")))
    return hashes.groupBy("archive", "node").agg(F.sha2(F.to_json(below), 256).alias("hash"))


def record_hashes(records: DataFrame) -> DataFrame:
    """archive, place (offset), length and hash of each record; a null record counts as one without content.

    ``records`` has the columns archive, offset and record (binary).
    """
    content = F.coalesce("record", F.lit(b""))
    hashed = F.sha2(F.concat(F.when(F.col("record").isNull(), F.lit(b"null")).otherwise(F.lit(b"held")), content), 256)
    return records.select("archive", F.col("offset").alias("place"), F.octet_length(content).alias("length"), hashed.alias("hash"))


def build_tree(hashes: DataFrame) -> list[DataFrame]:
    """The ranges' hashes from the narrowest level to the roots, each level a stored table."""
    level = hashes.withColumn("node", F.floor(F.col("place") / RANGE))
    tree = [stage(_ranges(level), "ranges")]
    while len(tree) < LEVELS:
        wider = tree[-1].select("archive", F.col("node").alias("place"), "hash", F.floor(F.col("node") / FANOUT).alias("node"))
        tree.append(stage(_ranges(wider), "ranges"))
    return tree


def _differing(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in by]
    both = left.alias("l").join(right.alias("r"), same, "full").filter(~F.col("l.hash").eqNullSafe(F.col("r.hash")))
    return both.select(*(F.coalesce(f"l.{c}", f"r.{c}").alias(c) for c in by), F.col("l.hash").alias("left"), F.col("r.hash").alias("right"))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where two replicas differ: archive, offset and finding.

    Both have the columns archive, offset and record (binary). The finding is
    ``changed``, or ``missing`` or ``extra`` for a record that only the first or
    only the second replica has at that offset. Equal replicas give no row.
    Exactly repeated records count as one; an offset with different records is
    ``changed`` unless both replicas have the same ones.
    """
    leaves = [stage(record_hashes(r).distinct(), "records") for r in (first, second)]
    left, right = (build_tree(x) for x in leaves)
    open_nodes = _differing(left[-1], right[-1], ["archive", "node"]).select("archive", "node")
    for a, b in zip(left[-2::-1], right[-2::-1]):
        wider = F.floor(F.col("node") / FANOUT)
        inside = [_below(x, open_nodes, wider) for x in (a, b)]
        open_nodes = stage(_differing(*inside, ["archive", "node"]).select("archive", "node"), "open")
    records = [_below(x, open_nodes, F.floor(F.col("place") / RANGE)) for x in leaves]
    held = [r.groupBy("archive", "place").agg(F.sort_array(F.collect_set("hash")).alias("hash")) for r in records]
    found = _differing(*held, ["archive", "place"])
    finding = F.when(F.col("right").isNull(), "missing").when(F.col("left").isNull(), "extra").otherwise("changed")
    return found.select("archive", F.col("place").alias("offset"), finding.alias("finding"))


def _below(rows: DataFrame, nodes: DataFrame, node: Column) -> DataFrame:
    """The rows within the given nodes, by the node that each row belongs to."""
    opened = nodes.select(F.col("archive").alias("in_archive"), F.col("node").alias("in_node"))
    here = F.col("archive").eqNullSafe(F.col("in_archive")) & node.eqNullSafe(F.col("in_node"))
    return rows.join(opened, here, "left_semi")
