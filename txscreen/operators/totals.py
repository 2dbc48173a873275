"""Attaching one-row totals to a grouped result without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``totals`` to every row of ``df``.

    The join is an equi-join on a constant key; the one-row side is broadcast.
    """
    key = "_totals_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(totals.withColumn(key, F.lit(1))), key).drop(key)


def count_distinct_with_null(col: str):
    """Distinct values of ``col`` where NULL counts as one more value."""
    return F.count_distinct(F.col(col)) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))
