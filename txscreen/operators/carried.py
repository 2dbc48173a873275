"""Histories carried from one run to the next.

The rules read only a user's last few messages.  A history table keeps them in
the shape of the exported snapshot: ``user_id`` (NULL for the shared missing
user), ``times`` (epoch microseconds, oldest first) and ``amounts`` (oldest
first).  A later run adds them to its input as messages that came before all
others, so that the history operators need no second way to start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscreen.config import RuleConfig

HISTORY_SCHEMA = "user_id string, times array<bigint>, amounts array<double>"
# Marks rows that stand for earlier messages; they are judged by nobody.
CARRIED = "carried"
# 1900-01-02, before any broker's time.
_BEFORE_ALL = -2_208_900_000


def _last(array: Column, n: int) -> Column:
    return F.slice(array, F.greatest(F.size(array) - (n - 1), F.lit(1)), n)


def kept_entries(configs: Sequence[RuleConfig]) -> tuple[int, int]:
    """How many times and amounts the rules can still read."""
    return max(c.velocity_max_count for c in configs), max(c.rapid_history for c in configs) - 1


def history_of_snapshot(snapshot: DataFrame, configs: Sequence[RuleConfig]) -> DataFrame:
    """What the rules can still read of an exported snapshot.

    Its times count in array order, so each stands for the latest one up to it.
    """
    times, amounts = kept_entries(configs)
    places = _last(F.sequence(F.lit(1), F.size("times")), times)
    latest = F.transform(places, lambda i: F.array_max(F.slice("times", F.lit(1), i)))
    return snapshot.select(
        "user_id",
        F.when(F.size("times") > 0, latest).otherwise(F.array().cast("array<bigint>")).alias("times"),
        _last(F.col("amounts"), amounts).alias("amounts"),
    )


def carried_messages(history: DataFrame, messages: DataFrame) -> DataFrame:
    """The histories of the users in ``messages``, one row for each earlier message.

    The last time belongs to the last amount. Where one of the arrays is
    shorter, the oldest rows lack a time or an amount.
    """
    active = messages.select(F.col("user_id").alias("_active")).distinct()
    known = history.join(active, F.col("user_id").eqNullSafe(F.col("_active")), "left_semi")
    longest = F.greatest(F.size("times"), F.size("amounts"))
    ages = F.when(longest > 0, F.sequence(longest, F.lit(1), F.lit(-1)))
    rows = known.select("user_id", "times", "amounts", F.explode(ages).alias("_age"))

    def at(name: str) -> Column:
        return F.when(F.col("_age") <= F.size(name), F.try_element_at(F.col(name), -F.col("_age")))

    return rows.select(
        F.lit(True).alias(CARRIED),
        "user_id",
        F.timestamp_seconds(F.lit(_BEFORE_ALL) - F.col("_age")).alias("kafka_ts"),
        F.lit(-1).alias("kafka_partition"),
        (-F.col("_age")).cast("long").alias("kafka_offset"),
        F.timestamp_micros(at("times")).alias("event_time"),
        at("amounts").alias("amount"),
    )


def history_after(screened: DataFrame, configs: Sequence[RuleConfig]) -> DataFrame:
    """The history of every user in ``screened``, which holds carried rows and new messages with their effective time."""
    times, amounts = kept_entries(configs)
    arrival = ("kafka_ts", "kafka_partition", "kafka_offset")
    newest = Window.partitionBy("user_id").orderBy(*[F.col(c).desc() for c in arrival])
    last = screened.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= max(times, amounts))
    amount = F.when(F.col(CARRIED), F.col("amount")).otherwise(F.coalesce("amount", F.lit(0.0)))
    entry = F.struct((-F.col("_rank")).alias("r"), F.unix_micros("effective_time").alias("t"), amount.alias("a"))
    users = last.groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    return users.select(
        "user_id", _last(F.array_compact("_e.t"), times).alias("times"), _last(F.array_compact("_e.a"), amounts).alias("amounts")
    )
