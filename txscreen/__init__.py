"""txscreen: screening payment transactions for suspicious activity on Spark.

Tables and streams of JSON transactions are decoded, unreadable messages are
quarantined, and configurable rules (high value, risky country, round amount,
bursts of activity, rapidly rising amounts) produce alerts with reasons.
"""

from txscreen.config import DEFAULT_EXEC, DEFAULT_RULES, ExecConfig, RuleConfig

__all__ = ["RuleConfig", "ExecConfig", "DEFAULT_RULES", "DEFAULT_EXEC"]
