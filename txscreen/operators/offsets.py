"""Which messages of a topic were already handled, as ranges of offsets.

A highest offset does not tell: files with lower offsets can land later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_SCHEMA = "kafka_partition int, slot bigint, first bigint, last bigint"
# Ranges end at multiples of this, so that a large partition is sorted in many tasks.
SLOT = 65_536


def _slot() -> Column:
    return F.floor(F.col("kafka_offset") / SLOT).cast("long")


def offset_ranges(messages: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The ranges that the offsets of ``messages`` and the ranges ``known`` cover together."""
    offset = F.col("kafka_offset")
    ranges = messages.select("kafka_partition", _slot().alias("slot"), offset.alias("first"), offset.alias("last"))
    if known is not None:
        ranges = ranges.unionByName(known)
    order = Window.partitionBy("kafka_partition", "slot").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gaps = ranges.withColumn("gap", F.coalesce(F.col("first") > reached + 1, F.lit(False)).cast("int"))
    runs = gaps.withColumn("run", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("kafka_partition", "slot", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def outside(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages whose offsets lie in none of the ranges of their partition; ``messages`` may be a stream."""
    done = ranges.select(F.col("kafka_partition").alias("_partition"), F.col("slot").alias("_slot"), "first", "last")
    within = (F.col("kafka_partition") == F.col("_partition")) & (_slot() == F.col("_slot"))
    return messages.join(done, within & F.col("kafka_offset").between(F.col("first"), F.col("last")), "left_anti")


def unseen(messages: DataFrame, ranges: DataFrame, known: DataFrame | None) -> DataFrame:
    """``messages`` without those that ``known`` ranges cover.

    ``ranges`` are those of the messages. Only known ranges that overlap them
    matter; mostly there are none, and the messages stay where they are.
    """
    if known is None:
        return messages
    mine = ranges.select(*[F.col(c).alias(f"_{c}") for c in ("kafka_partition", "slot", "first", "last")])
    same = (F.col("kafka_partition") == F.col("_kafka_partition")) & (F.col("slot") == F.col("_slot"))
    overlap = known.join(mine, same & (F.col("first") <= F.col("_last")) & (F.col("last") >= F.col("_first")), "left_semi")
    return messages if overlap.isEmpty() else outside(messages, overlap)
