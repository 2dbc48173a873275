"""Per-user history rules in arrival order, as a live detector applies them.

A late message takes the user's latest time so far (its effective time), so
times never fall along a user's arrivals and the rules need only the last few
messages: a user sends too fast if the message ``max_count`` places earlier
still lies in the window.

One shuffle moves the rows to their user and one sort orders them. The
timelines of busy users are cut into arrival slices, so that none fills a task.
A slice then begins with copies of the user's last messages before it, which
are judged by nobody.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscreen.config import DEFAULT_EXEC, DEFAULT_RULES, MICROS_PER_SECOND, ExecConfig, RuleConfig
from txscreen.operators.history import rising_amounts, slice_width_us, user_key

ARRIVAL_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")

_USER = "_arr_user"
_BUSY = "_arr_busy"
_SLICE = "_arr_slice"
_TIME = "_arr_time"
_AMOUNT = "_arr_amount"
_LATEST = "_arr_latest"
_BEFORE = "_arr_before"
_HELPERS = (_USER, _BUSY, _SLICE, _TIME, _AMOUNT, _LATEST, _BEFORE)


def _arrivals() -> tuple:
    """Windows over a user's slice: in arrival order, and from its start up to each row."""
    order = Window.partitionBy(_USER, _SLICE).orderBy(*ARRIVAL_ORDER)
    return order, order.rowsBetween(Window.unboundedPreceding, 0)


def _without_copies(rows: DataFrame, dedup: tuple[str, ...]) -> DataFrame:
    """Copies of a message are identical, so they are neighbours in arrival order; the first of each run stays."""
    if not dedup:
        return rows
    order, _ = _arrivals()
    key = F.struct(*dedup)
    marked = rows.withColumn("_arr_copy", F.coalesce(F.lag(key).over(order) == key, F.lit(False)))
    return marked.where(~F.col("_arr_copy")).drop("_arr_copy")


def _slice_starts(rows: DataFrame, keep: int, dedup: tuple[str, ...]) -> DataFrame:
    """For every slice the user's last ``keep`` messages before it, placed ahead of all others."""
    order, so_far = _arrivals()
    narrow = rows.select(_USER, _SLICE, *dict.fromkeys((*ARRIVAL_ORDER, *dedup)), _TIME, _AMOUNT)
    timed = _without_copies(narrow, dedup).select(
        _USER, _SLICE, _AMOUNT, F.max(_TIME).over(so_far).alias(_TIME),
        F.row_number().over(order).alias("n"), F.lead(F.lit(1), keep).over(order).alias("later"),
    )
    entry = F.struct("n", F.col(_TIME).alias("t"), F.col(_AMOUNT).alias("a"))
    tails = timed.where(F.col("later").isNull()).groupBy(_USER, _SLICE).agg(
        F.sort_array(F.collect_list(entry)).alias("tail"), F.max(_TIME).alias("latest")
    )
    slices = Window.partitionBy(_USER).orderBy(_SLICE)
    # The latest time up to each slice also holds for its late messages.
    earlier = F.max("latest").over(slices.rowsBetween(Window.unboundedPreceding, -1))
    settled = tails.withColumn("earlier", earlier).withColumn(
        "tail", F.transform("tail", lambda e: F.struct(F.greatest(e.t, F.col("earlier")).alias("t"), e.a.alias("a")))
    )
    before = F.flatten(F.collect_list("tail").over(slices.rowsBetween(-keep, -1)))
    starts = settled.select(_USER, _SLICE, before.alias("before")).select(
        _USER, _SLICE, F.posexplode(F.slice("before", F.greatest(F.size("before") - (keep - 1), F.lit(1)), keep)).alias("n", "e")
    )
    # Without an arrival time they sort first.
    return starts.select(
        _USER, _SLICE, F.lit(True).alias(_BEFORE), F.col("n").cast("long").alias("kafka_offset"),
        F.col("e.t").alias(_TIME), F.col("e.a").alias(_AMOUNT),
    )


def judge_arrivals(
    df: DataFrame,
    amount: Column,
    limits: Mapping[str, tuple[int, int]],
    cfg: RuleConfig = DEFAULT_RULES,
    exec_cfg: ExecConfig = DEFAULT_EXEC,
    dedup: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``effective_time``, ``rapid_flag`` and one velocity flag for each of ``limits``.

    ``limits`` maps a column to a trailing window in microseconds and the count
    that it may hold. Rows equal on ``dedup`` are copies of one message and are
    judged once. Rows without an amount or time must be their user's first.
    """
    keep = max(cfg.rapid_history - 1, *[count for _, count in limits.values()], 1)
    width = slice_width_us(MICROS_PER_SECOND, exec_cfg)
    rows = df.withColumn(_USER, user_key(F.col("user_id"))).withColumn(_TIME, F.unix_micros("event_time")).withColumn(_AMOUNT, amount)
    busy = rows.groupBy(_USER).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > exec_cfg.busy_user_rows)
    arrived = F.unix_micros("kafka_ts")
    rows = rows.join(F.broadcast(busy.select(_USER, F.lit(True).alias(_BUSY))), _USER, "left").withColumn(
        _SLICE, F.when(F.col(_BUSY), F.floor(arrived / width).cast("long"))
    )
    starts = _slice_starts(rows.where(_BUSY), keep, dedup)
    rows = _without_copies(rows.unionByName(starts, allowMissingColumns=True), dedup)

    order, so_far = _arrivals()
    earlier = [f"{_AMOUNT}_{i}" for i in range(1, cfg.rapid_history)]
    reached = {count: f"{_LATEST}_{count}" for _, count in limits.values()}
    # All in one pass over a user's rows: the latest time, also as it was some messages ago, and the last amounts.
    rows = rows.withColumns({
        _LATEST: F.max(_TIME).over(so_far),
        **{name: F.max(_TIME).over(order.rowsBetween(Window.unboundedPreceding, -count)) for count, name in reached.items()},
        **{name: F.lag(_AMOUNT, i).over(order) for i, name in enumerate(earlier, 1)},
    })
    amounts = [F.col(name) for name in (_AMOUNT, *earlier)]
    known = sum((a.isNotNull().cast("int") for a in amounts), F.lit(0))
    flags = {
        name: F.coalesce(F.col(reached[count]) > F.col(_LATEST) - window_us, F.lit(False)) for name, (window_us, count) in limits.items()
    }
    judged = rows.where(F.col(_BEFORE).isNull()).withColumns(
        {**flags, "effective_time": F.timestamp_micros(_LATEST), "rapid_flag": rising_amounts(amounts, known, cfg)}
    )
    return judged.drop(*_HELPERS, *earlier, *reached.values())
