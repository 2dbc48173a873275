"""Shards that all have the mixture of the whole: stratified interleaving.

Rows are shuffled by a seeded hash within their source and ranked. Sorted by
fractional rank, every source is spread evenly over the whole order, so equal
cuts of it match the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscreen.llm.ranks import PARTS, add_rank


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", source: str = "source", seed: int = 7) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the gapless position in it) to every row.

    Shard sizes differ by one row at most, and each source's rows in a shard by
    about one from its share. A null source is a source of its own. Rows with
    equal keys are all placed; which of them comes first is open. Input columns
    named ``shard`` or ``slot`` are replaced. Rows are shuffled whole, so leave
    long texts out and join them later.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    hashed = F.xxhash64(F.lit(seed), F.col(key))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot"))).alias("row"),
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.shiftrightunsigned(hashed, 54).alias("high"),
        hashed.bitwiseAND((1 << 54) - 1).alias("low"),
    )
    # By the unsigned hash, whose upper bits are the part.
    in_source = add_rank(rows, "source", F.col("high"), ["low", "key"], "rank")
    # Each source starts at an offset of its own, or the rows of sources with one row would all meet.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), F.col("source")), F.lit(1 << 20)) / float(1 << 20)
    placed = in_source.withColumn("at", (F.col("rank") + offset) / F.col("rank_of"))
    part = F.least(F.floor(F.col("at") * PARTS), F.lit(PARTS - 1))
    ordered = add_rank(placed, None, part, ["at", "high", "low", "key"], "place")
    shard = F.expr(f"(place * {shards}) div place_of")
    first = F.expr(f"(shard * place_of + {shards - 1}) div {shards}")
    numbered = ordered.withColumn("shard", shard).withColumn("slot", F.col("place") - first)
    return numbered.select("row.*", F.col("shard").cast("int").alias("shard"), "slot")
