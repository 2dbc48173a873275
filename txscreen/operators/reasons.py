"""Assembling alerts: reason arrays, the suspicious filter and the stamp."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.config import DEFAULT_RULES, RuleConfig
from txscreen.functions import rules

TX_COLUMNS = ("transaction_id", "user_id", "amount", "country", "timestamp")


def labelled(conditions: list[tuple[str, Column]]) -> Column:
    """Labels whose condition holds, in list order, without gaps."""
    none = F.array().cast("array<string>")
    return F.concat(none, *[F.when(cond, F.array(F.lit(label))).otherwise(none) for label, cond in conditions])


def positional(conditions: list[tuple[str, Column]]) -> Column:
    """One slot per condition: its label, or NULL where it does not hold."""
    return F.array(*[F.when(cond, F.lit(label)).otherwise(F.lit(None).cast("string")) for label, cond in conditions])


def stateless_conditions(cfg: RuleConfig = DEFAULT_RULES) -> list[tuple[str, Column]]:
    amount, country = F.col("amount"), F.col("country")
    return [
        ("HIGH_VALUE", rules.stateless_high_value(amount, cfg)),
        ("RISK_COUNTRY", rules.risk_country(country, cfg)),
        ("ROUND_AMOUNT", rules.round_amount_truncated(amount, cfg)),
    ]


def reasons_positional(df: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add the stateless detector's three reason slots as ``reasons``."""
    return df.withColumn("reasons", positional(stateless_conditions(cfg)))


def stateless_suspicious(cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """The OR of the three per-row rules (the stateless detector's filter)."""
    conds = [c for _, c in stateless_conditions(cfg)]
    return conds[0] | conds[1] | conds[2]


def filter_suspicious(df: DataFrame, profile: str = "full") -> DataFrame:
    """Keep rows on which at least one rule of the profile fired."""
    if profile == "full":
        return df.where(F.size("reasons") > 0)
    if profile == "stateless":
        return df.where(F.exists("reasons", lambda x: x.isNotNull()))
    raise ValueError(f"unknown profile {profile!r}")


def clock_column(clock: _dt.datetime | str | None) -> Column:
    """The detection time: a fixed instant when given, else the query's start time."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, str):
        return F.to_timestamp(F.lit(clock))
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=_dt.timezone.utc)
    return F.lit(clock).cast("timestamp")


def stamp_alerts(df: DataFrame, profile: str = "full", clock=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project transaction columns and reasons and add ``detected_at``.

    The full profile keeps microseconds; the stateless one truncates to
    milliseconds.  Incoming ``detected_at`` columns are replaced.
    """
    stamp = clock_column(clock)
    if profile == "stateless":
        stamp = F.date_trunc("millisecond", stamp)
    return df.select(*TX_COLUMNS, *keep, "reasons", stamp.alias("detected_at"))
