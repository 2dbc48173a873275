"""Rows of one key that follow closely on one another, without a greatest length.

A window over all rows of a key would put a busy key into one task. Its
timeline is cut into days instead: every day finds its own breaks, and small
tables of one row a day carry the last time and the last beginning forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txscreen.config import MICROS_PER_SECOND
from txscreen.operators.history import user_key
from txscreen.session import stage

DAY_US = 86_400 * MICROS_PER_SECOND


def with_session_start(df: DataFrame, key: str, time: str, gap_seconds: int, out: str = "session_start") -> DataFrame:
    """Add the time at which each row's session began.

    A row that comes more than ``gap_seconds`` after the row before it of the
    same ``key`` (NULL is one key) opens a session. ``time`` must not be null;
    rows at equal times share a session, whatever their order.
    """
    gap = int(gap_seconds) * MICROS_PER_SECOND
    us = F.unix_micros(F.col(time))
    rows = df.withColumn("_key", user_key(F.col(key))).withColumn("_us", us).withColumn("_day", F.floor(us / DAY_US))
    in_day = Window.partitionBy("_key", "_day").orderBy("_us")
    so_far = in_day.rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)

    days = rows.groupBy("_key", "_day").agg(F.max("_us").alias("_last"))
    days = days.select("_key", "_day", F.max("_last").over(earlier).alias("_before"))
    timed = rows.join(days, ["_key", "_day"])
    previous = F.coalesce(F.lag("_us").over(in_day), F.col("_before"))
    opening = F.when(previous.isNull() | (F.col("_us") - previous > gap), F.col("_us"))
    found = stage(timed.withColumn("_opening", opening).withColumn("_begun", F.max("_opening").over(so_far)), "sessions")
    # The first rows of a day may continue a session of an earlier one.
    begun = found.groupBy("_key", "_day").agg(F.max("_begun").alias("_latest"))
    begun = begun.select("_key", "_day", F.max("_latest").over(earlier).alias("_carried"))
    joined = found.join(begun, ["_key", "_day"])
    return joined.withColumn(out, F.timestamp_micros(F.coalesce("_begun", "_carried"))).select(*df.columns, out)
