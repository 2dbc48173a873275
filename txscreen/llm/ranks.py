"""Gapless ranks of very large groups without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts into which each group's order is cut.
PARTS = 1024


def add_rank(rows: DataFrame, group: str | None, part: Column, order: list[str], into: str) -> DataFrame:
    """Add the rank from 0 of each row in its group, and ``{into}_of``, the size of the group.

    ``part`` is the row's part of its group's order, 0 to PARTS - 1: a function
    of the order columns that never falls and deals rows evenly. Ranks within a
    part are offset by the sizes of the parts before it, a table of at most
    PARTS rows a group. ``group`` None ranks all rows together. Rows equal in
    all order columns get consecutive ranks.
    """
    keys = [group] if group else []
    cut = rows.withColumn("_part", part.cast("int"))
    sizes = cut.groupBy(*keys, "_part").agg(F.count("*").alias("_size"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *(F.col(k).alias("_group") for k in keys),
        F.col("_part").alias("_in"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
        F.sum("_size").over(whole).alias(f"{into}_of"),
    )
    within = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)) - 1
    same = F.col("_part") == F.col("_in")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col("_group"))
    ranked = cut.withColumn(into, within.cast("long")).join(sizes, same)
    return ranked.withColumn(into, F.col(into) + F.col("_before")).drop("_part", "_in", "_before", "_group")
