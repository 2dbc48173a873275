"""The per-row screening rules as Spark column expressions.

Each rule is a boolean :class:`~pyspark.sql.Column`; none of them raises on
odd input, so a rule can be applied to any typed transaction table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txscreen.config import DEFAULT_RULES, RuleConfig


def _finite(amount: Column) -> Column:
    return ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))


def rule_amount(amount: Column) -> Column:
    """The amount the five-rule detector evaluates: a missing amount is 0."""
    return F.coalesce(amount, F.lit(0.0))


def high_value(amount: Column, cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """HIGH_VALUE: amount at or above the threshold; a missing amount is 0.

    NaN never fires (Spark orders NaN above every number, so it is excluded
    explicitly); +Infinity fires.
    """
    a = rule_amount(amount)
    return F.coalesce(~F.isnan(a) & (a >= F.lit(float(cfg.high_value))), F.lit(False))


def stateless_high_value(amount: Column, cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """HIGH_VALUE as the SQL job evaluates it: a null amount does not fire."""
    return F.coalesce(~F.isnan(amount) & (amount >= F.lit(float(cfg.high_value))), F.lit(False))


def risk_country(country: Column, cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """RISK_COUNTRY: exact, case-sensitive match against the risk list."""
    return F.coalesce(country.isin(*cfg.risk_countries), F.lit(False))


def round_amount(amount: Column, cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """ROUND_AMOUNT, exact form: above the floor and an exact multiple of the step."""
    a = rule_amount(amount)
    return F.coalesce(
        _finite(a) & (a > F.lit(float(cfg.round_floor))) & (a % F.lit(float(cfg.round_step)) == 0),
        F.lit(False),
    )


def round_amount_truncated(amount: Column, cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """ROUND_AMOUNT, truncating form: the integer part (toward zero) must fit a
    32-bit signed integer and be a multiple of the step."""
    as_int = amount.try_cast("int")
    return F.coalesce(
        _finite(amount)
        & (amount > F.lit(float(cfg.round_floor)))
        & (as_int % F.lit(int(cfg.round_step)) == 0),
        F.lit(False),
    )
