"""Per-user history rules on tables: trailing counts and rising amounts.

Both rules look back along one user's timeline.  A plain window partitioned by
user would put every row of a heavy sender (or of the shared "no user" key)
into one task, so the timeline is cut into fixed time slices and the window
runs per (user, slice):

* **Trailing counts** only need rows younger than the window.  Each row is
  also copied, as read-only context, into the following slices whose start
  lies less than one window after it, so every slice sees all rows that can
  fall into the window of its own rows.  The count is ``row_number`` minus the
  rows that expired (a range frame), which is linear in the slice size and
  counts tied times only up to the current row.
* **Rising amounts** need the user's last few amounts however old they are.
  Rows deep inside a slice find them in their own slice.  The first rows of a
  slice take the missing tail from the preceding slices: the last amounts of
  every slice, taken from the input before it is moved, form a small table (a
  few values per user and slice) whose own window carries them forward, and it
  is joined back on (user, slice).

One shuffle on (user, slice) moves the rows and one sort orders them; landed
copies of a message (identical rows) are adjacent in that order and are
dropped there, without another shuffle or sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscreen.config import DEFAULT_EXEC, DEFAULT_RULES, MICROS_PER_SECOND, ExecConfig, RuleConfig

_UKEY = "_hist_ukey"
_SLICE = "_hist_slice"
_CTX = "_hist_ctx"
_RN = "_hist_rn"
_OWNED_RANK = "_hist_owned_rank"
_OWNED_N = "_hist_owned_n"
_LOCAL = "_hist_local"
_CARRY = "_hist_carry"
_NEXT = "_hist_next"


def user_key(user: Column) -> Column:
    """A non-null grouping key that keeps NULL users as one separate user."""
    return F.when(user.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), user))


@dataclass(frozen=True)
class HistorySpec:
    """What to compute along each user's timeline.

    ``windows`` maps an output column to a trailing window in microseconds.
    ``amount`` (a double column) enables the rising-amount flag, written to
    ``rapid_col``.  Rows without an amount count in the windows only; they must
    come before all other rows of their user.

    ``window_starts`` maps an output column to a trailing window and gives the
    earliest time in it; ``amounts_col`` keeps the amounts that the rising-amount
    flag was judged on (oldest first, the row's own last).
    """

    user: str
    time_us: str
    order: tuple[str, ...] = ()
    windows: tuple[tuple[str, int], ...] = ()
    amount: str | None = None
    rapid_col: str = "rapid_flag"
    dedup: tuple[str, ...] = ()
    window_starts: tuple[tuple[str, int], ...] = ()
    amounts_col: str | None = None


def rising_amount_flag(history: Column, cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """RAPID_INCREASE on an array of the last amounts, oldest first, current last.

    Fires when there are at least ``rapid_min_history`` entries, every entry is
    strictly below the next, and the current amount exceeds ``rapid_factor``
    times the mean of the earlier ones (summed oldest first).
    """
    return rising_amounts([F.try_element_at(history, F.lit(-i)) for i in range(1, cfg.rapid_history + 1)], F.size(history), cfg)


def rising_amounts(last: Sequence[Column], n: Column, cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """RAPID_INCREASE on the ``n`` last amounts, newest first, NULL beyond the oldest.

    Plain expressions, as this runs for every row.
    """
    rising, total = F.lit(True), F.lit(0.0)
    for older, later in zip(last[1:], last):
        rising = rising & F.coalesce(older < later, F.lit(True))
    for amount in reversed(last[1:]):
        total = total + F.coalesce(amount, F.lit(0.0))
    mean = total / (n - 1)
    return F.coalesce(
        (n >= F.lit(cfg.rapid_min_history)) & rising & (last[0] > mean * F.lit(float(cfg.rapid_factor))),
        F.lit(False),
    )


def slice_width_us(min_width_us: int, exec_cfg: ExecConfig) -> int:
    """Width of the time slices that cut each user's timeline (microseconds), at least one window."""
    return max(int(exec_cfg.split_seconds) * MICROS_PER_SECOND, int(min_width_us), MICROS_PER_SECOND)


def _carried_amounts(df: DataFrame, spec: HistorySpec, keep: int, own_slice: Column) -> DataFrame:
    """For every (user, slice): the last ``keep - 1`` amounts of the slices before it, oldest first.

    Only the last rows of a slice leave their task: Spark cuts each group before it moves it.
    """
    order = [spec.time_us, *spec.order, *[c for c in spec.dedup if c not in spec.order]]
    rows = df.select(
        user_key(F.col(spec.user)).alias(_UKEY), own_slice.alias(_SLICE), *order,
        F.col(spec.amount).alias("_hist_amount"),
    )
    newest = Window.partitionBy(_UKEY, _SLICE).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    # Copies of a message share one rank.
    rank = F.dense_rank() if spec.dedup else F.row_number()
    last = rows.withColumn(_RN, rank.over(newest)).where(F.col(_RN) < keep)
    if spec.dedup:
        last = last.dropDuplicates([_UKEY, _SLICE, _RN])
    # Every slice needs a row here, also one without amounts.
    entry = F.when(F.col("_hist_amount").isNotNull(), F.struct((-F.col(_RN)).alias("r"), F.col("_hist_amount").alias("a")))
    tails = last.groupBy(_UKEY, _SLICE).agg(F.sort_array(F.collect_list(entry)).alias("t"))
    prev = Window.partitionBy(_UKEY).orderBy(_SLICE).rowsBetween(-(keep - 1), -1)
    earlier = F.flatten(F.collect_list("t.a").over(prev))
    return tails.select(
        _UKEY, _SLICE, F.slice(earlier, F.greatest(F.size(earlier) - (keep - 2), F.lit(1)), keep - 1).alias(_CARRY)
    )


def apply_history(
    df: DataFrame,
    spec: HistorySpec,
    cfg: RuleConfig = DEFAULT_RULES,
    exec_cfg: ExecConfig = DEFAULT_EXEC,
) -> DataFrame:
    """Add one trailing-count column per window and, optionally, the rapid flag.

    ``spec.time_us`` must be non-null.  Rows are ordered per user by
    ``(time_us, *order)``, nulls first.  Rows equal on ``spec.dedup`` are
    copies of one message and are evaluated once.
    """
    widest = max([w for _, w in spec.windows + spec.window_starts], default=0)
    width = slice_width_us(widest, exec_cfg)
    t = F.col(spec.time_us)
    own_slice = F.expr(f"(`{spec.time_us}` - pmod(`{spec.time_us}`, {width})) div {width}")
    base = df.withColumn(_UKEY, user_key(F.col(spec.user))).withColumn("_hist_own", own_slice)
    if widest > 0:
        # Slices whose start lies less than `widest` after this row need it as context.
        last = F.expr(f"(`{spec.time_us}` + {widest} - 1 - pmod(`{spec.time_us}` + {widest} - 1, {width})) div {width}")
        base = base.withColumn(_SLICE, F.explode(F.sequence(F.col("_hist_own"), last)))
    else:
        base = base.withColumn(_SLICE, F.col("_hist_own"))
    base = base.withColumn(_CTX, F.col(_SLICE) != F.col("_hist_own")).drop("_hist_own")

    parted = base.repartition(_UKEY, _SLICE)
    order = list(spec.order) + [c for c in spec.dedup if c not in spec.order]
    order_cols = [t, *[F.col(c).asc_nulls_first() for c in order]]
    w = Window.partitionBy(_UKEY, _SLICE).orderBy(*order_cols)
    if spec.dedup:
        # Copies of a message are identical, so they sit next to each other in
        # this order; keep the first of each run.
        key = F.struct(*[F.col(c) for c in spec.dedup])
        parted = parted.withColumn("_hist_dup", F.coalesce(F.lag(key).over(w) == key, F.lit(False)))
        parted = parted.where(~F.col("_hist_dup")).drop("_hist_dup")
    out = parted.withColumn(_RN, F.row_number().over(w))
    for name, win_us in spec.windows:
        expired = Window.partitionBy(_UKEY, _SLICE).orderBy(t).rangeBetween(Window.unboundedPreceding, -int(win_us))
        out = out.withColumn(name, F.col(_RN) - F.count(F.lit(1)).over(expired))
    for name, win_us in spec.window_starts:
        # The row after the last expired one opens the window; growing frames keep this linear.
        expired = Window.partitionBy(_UKEY, _SLICE).orderBy(t).rangeBetween(Window.unboundedPreceding, -int(win_us))
        first = F.min(t).over(w.rowsBetween(Window.unboundedPreceding, 0))
        out = out.withColumn(_NEXT, F.lead(t).over(w)).withColumn(name, F.coalesce(F.max(_NEXT).over(expired), first)).drop(_NEXT)

    if spec.amount is None:
        return out.where(~F.col(_CTX)).drop(_UKEY, _SLICE, _CTX, _RN)

    keep = cfg.rapid_history
    owned_amount = F.when(~F.col(_CTX), F.col(spec.amount))
    out = (
        out.withColumn(_LOCAL, F.array_compact(F.array(*[F.lag(owned_amount, i).over(w) for i in range(keep - 1, -1, -1)])))
        .withColumn(
            _OWNED_RANK,
            F.sum(F.when(~F.col(_CTX), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn(_OWNED_N, F.sum(F.when(~F.col(_CTX), 1).otherwise(0)).over(Window.partitionBy(_UKEY, _SLICE)))
        .where(~F.col(_CTX))
    )

    carry = _carried_amounts(df, spec, keep, own_slice)
    joined = out.join(carry, [_UKEY, _SLICE], "left")
    full = F.when(F.col(_OWNED_RANK) >= keep, F.col(_LOCAL)).otherwise(
        F.concat(F.coalesce(F.col(_CARRY), F.array().cast("array<double>")), F.col(_LOCAL))
    )
    hist = F.slice(full, F.greatest(F.size(full) - (keep - 1), F.lit(1)), keep)
    if spec.amounts_col:
        joined = joined.withColumn(spec.amounts_col, hist)
    return joined.withColumn(spec.rapid_col, rising_amount_flag(hist, cfg)).drop(
        _UKEY, _SLICE, _CTX, _RN, _LOCAL, _OWNED_RANK, _OWNED_N, _CARRY
    )
