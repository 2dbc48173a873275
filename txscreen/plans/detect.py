"""The two detectors on tables.

* **Full profile** (five rules): HIGH_VALUE, HIGH_VELOCITY, RISK_COUNTRY,
  ROUND_AMOUNT and RAPID_INCREASE; the two history rules follow each user's
  rows in a chosen order.
* **Stateless profile** (three per-row rules) with positional reason slots; a
  single map-only stage, no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.config import DEFAULT_EXEC, DEFAULT_RULES, ExecConfig, RuleConfig
from txscreen.functions import rules
from txscreen.functions.timeparse import iso_event_time
from txscreen.operators.arrival import judge_arrivals
from txscreen.operators.carried import CARRIED, carried_messages
from txscreen.operators.history import HistorySpec, apply_history
from txscreen.operators.reasons import labelled, reasons_positional, stateless_suspicious

VELOCITY_COUNT = "trailing_count"
VELOCITY_FLAG = "velocity_flag"
# Earlier than any event time that a message can carry (year 0).
_NO_TIME_US = -70_000_000_000_000_000

# A label and a condition on one decoded message: a column or SQL text.
Rule = tuple[str, Column | str]
# Rule settings and the UTC instant from which they judge messages.
DatedRules = tuple[dt.datetime, RuleConfig]


def _full_rules(cfg: RuleConfig, too_fast: Column) -> list[Rule]:
    """The five built-in rules in their fixed order."""
    amount = F.col("amount")
    return [
        ("HIGH_VALUE", rules.high_value(amount, cfg)),
        ("HIGH_VELOCITY", too_fast),
        ("RISK_COUNTRY", rules.risk_country(F.col("country"), cfg)),
        ("ROUND_AMOUNT", rules.round_amount(amount, cfg)),
        ("RAPID_INCREASE", F.col("rapid_flag")),
    ]


def _reasons(cfg: RuleConfig, dated_rules: Sequence[DatedRules], too_fast: Callable[[RuleConfig], Column]) -> Column:
    """The labels of the built-in rules, by the settings in force when a message arrived."""
    reasons = labelled(_full_rules(cfg, too_fast(cfg)))
    for valid_from, dated in sorted(dated_rules, key=lambda e: e[0]):
        reasons = F.when(F.col("kafka_ts") >= F.lit(valid_from), labelled(_full_rules(dated, too_fast(dated)))).otherwise(reasons)
    return reasons


def _history_amount(df: DataFrame) -> Column:
    """The amount that a row adds to its user's history: a missing one is 0, except in carried rows."""
    amount = rules.rule_amount(F.col("amount"))
    return F.when(F.col(CARRIED), F.col("amount")).otherwise(amount) if CARRIED in df.columns else amount


def with_extra_reasons(df: DataFrame, extra_rules: Sequence[Rule]) -> DataFrame:
    """Append the labels of the caller's own rules to ``reasons``, in list order.

    A missing amount counts as 0 in the conditions; a condition that is
    neither true nor false does not fire.
    """
    if not extra_rules:
        return df
    conditions = [(label, F.expr(c) if isinstance(c, str) else c) for label, c in extra_rules]
    tested = df.withColumn("_amount", F.col("amount")).withColumn("amount", rules.rule_amount(F.col("amount")))
    found = tested.withColumn("reasons", F.concat("reasons", labelled(conditions)))
    return found.withColumn("amount", F.col("_amount")).drop("_amount")


def evaluate_full(
    df: DataFrame,
    cfg: RuleConfig = DEFAULT_RULES,
    exec_cfg: ExecConfig = DEFAULT_EXEC,
    time_col: str = "event_time",
    order: tuple[str, ...] = ("transaction_id",),
    dedup: tuple[str, ...] = (),
    extra_rules: Sequence[Rule] = (),
    dated_rules: Sequence[DatedRules] = (),
    evidence: bool = False,
) -> DataFrame:
    """Evaluate all five rules on every row and add ``reasons`` (compact form).

    ``time_col`` (a non-null TIMESTAMP) drives the velocity window; rows of one
    user are ordered by ``(time_col, *order)``.  Also adds ``trailing_count``
    and ``rapid_flag``.  Flagged or not, every row feeds the history.

    ``extra_rules`` are tested besides the five.  A message that arrived
    (``kafka_ts``) at or after the instant of an entry of ``dated_rules`` is
    judged by the latest such entry instead of ``cfg``, over the same history;
    the rising-amount rule always follows ``cfg``.

    ``evidence`` also keeps what the history rules saw: ``window_start``, the
    earliest time counted, and ``last_amounts``, the row's own amount last.
    """
    prepared = df.withColumn("_rule_amount", _history_amount(df)).withColumn(
        "_time_us", F.coalesce(F.unix_micros(F.col(time_col)), F.lit(_NO_TIME_US))
    )
    counts = {cfg.velocity_window_us: VELOCITY_COUNT}
    for _, dated in dated_rules:
        counts.setdefault(dated.velocity_window_us, f"_count_{dated.velocity_window_us}")
    spec = HistorySpec(
        user="user_id",
        time_us="_time_us",
        order=tuple(order),
        windows=tuple((name, width) for width, name in counts.items()),
        amount="_rule_amount",
        dedup=tuple(dedup),
        window_starts=(("window_start", cfg.velocity_window_us),) if evidence else (),
        amounts_col="last_amounts" if evidence else None,
    )
    hist = apply_history(prepared, spec, cfg, exec_cfg)
    if evidence:
        hist = hist.withColumn("window_start", F.timestamp_micros("window_start"))
    reasons = _reasons(cfg, dated_rules, lambda c: F.col(counts[c.velocity_window_us]) > F.lit(c.velocity_max_count))
    judged = hist.withColumn("reasons", reasons).drop("_rule_amount", "_time_us", *[c for c in counts.values() if c != VELOCITY_COUNT])
    return with_extra_reasons(judged, extra_rules)


def evaluate_arrivals(
    accepted: DataFrame,
    cfg: RuleConfig = DEFAULT_RULES,
    exec_cfg: ExecConfig = DEFAULT_EXEC,
    history: DataFrame | None = None,
    dedup: tuple[str, ...] = (),
    extra_rules: Sequence[Rule] = (),
    dated_rules: Sequence[DatedRules] = (),
) -> DataFrame:
    """Five-rule evaluation in arrival order, as a live detector sees messages.

    Velocity uses the effective time (latest event time so far per user), so a
    late message counts at the user's current time.  Users continue the
    ``history`` of an earlier run; the result then also holds their earlier
    messages, marked in the column ``carried``.  Adds ``effective_time``,
    ``velocity_flag`` and ``rapid_flag`` (both by ``cfg``) and ``reasons``.
    """
    if history is not None:
        earlier = carried_messages(history, accepted)
        accepted = accepted.withColumn(CARRIED, F.lit(False)).unionByName(earlier, allowMissingColumns=True)
    flags = {(cfg.velocity_window_us, cfg.velocity_max_count): VELOCITY_FLAG}
    for i, (_, dated) in enumerate(dated_rules):
        flags.setdefault((dated.velocity_window_us, dated.velocity_max_count), f"_velocity_flag_{i}")
    limits = {name: limit for limit, name in flags.items()}
    judged = judge_arrivals(accepted, _history_amount(accepted), limits, cfg, exec_cfg, dedup)
    reasons = _reasons(cfg, dated_rules, lambda c: F.col(flags[c.velocity_window_us, c.velocity_max_count]))
    judged = judged.withColumn("reasons", reasons).drop(*[name for name in limits if name != VELOCITY_FLAG])
    return with_extra_reasons(judged, extra_rules)


def detect_stateless(df: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Rows on which a per-row rule fired, with their three reason slots.

    A plain superset of the rule conditions (amount from the lower of the two
    amount thresholds on, or a risky country) goes first so the scan can skip row
    groups by their statistics; the exact conditions follow.  NaN amounts fire
    no rule, so a row group skipped despite holding one loses nothing.
    """
    floor = min(float(cfg.high_value), float(cfg.round_floor))
    coarse = (F.col("amount") >= F.lit(floor)) | F.col("country").isin(*cfg.risk_countries)
    return reasons_positional(df.where(coarse).where(stateless_suspicious(cfg)), cfg)


def archive_rejection(df: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``reject_reason`` for typed archive rows.

    A row cannot be evaluated by the full profile when its amount is NaN or
    infinite, or when its ``timestamp`` text is not ISO-8601.
    """
    amount = F.col("amount")
    non_finite = amount.isNotNull() & (F.isnan(amount) | (F.abs(amount) == F.lit(float("inf"))))
    return df.withColumn("event_time", iso_event_time(F.col("timestamp"))).withColumn(
        "reject_reason",
        F.when(non_finite, F.lit("non_finite_amount")).when(F.col("event_time").isNull(), F.lit("bad_timestamp")),
    )


# Per-user order of archive rows: time, then every transaction column.
ARCHIVE_ORDER = ("transaction_id", "amount", "country", "timestamp")


def evaluate_full_archive(
    archive: DataFrame, cfg: RuleConfig = DEFAULT_RULES, exec_cfg: ExecConfig = DEFAULT_EXEC
) -> DataFrame:
    """Five-rule evaluation of every evaluable archive row (repeats included)."""
    ok = archive_rejection(archive).where(F.col("reject_reason").isNull()).drop("reject_reason")
    return evaluate_full(ok, cfg, exec_cfg, time_col="event_time", order=ARCHIVE_ORDER)
