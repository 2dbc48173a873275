"""Rule thresholds and execution settings.

The defaults are the published behaviour of the five-rule and three-rule
detectors; every query takes a :class:`RuleConfig` so that sweeps and
back-tests can vary one setting at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

# Reason labels, in the fixed order the five-rule detector evaluates them.
HIGH_VALUE = "HIGH_VALUE"
HIGH_VELOCITY = "HIGH_VELOCITY"
RISK_COUNTRY = "RISK_COUNTRY"
ROUND_AMOUNT = "ROUND_AMOUNT"
RAPID_INCREASE = "RAPID_INCREASE"
FULL_LABELS = (HIGH_VALUE, HIGH_VELOCITY, RISK_COUNTRY, ROUND_AMOUNT, RAPID_INCREASE)
# The three positional slots of the stateless detector.
STATELESS_LABELS = (HIGH_VALUE, RISK_COUNTRY, ROUND_AMOUNT)

MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds of the screening rules (defaults match the legacy detectors)."""

    high_value: float = 5000.0
    velocity_window_seconds: int = 300
    velocity_max_count: int = 5
    risk_countries: tuple[str, ...] = ("XX", "YY", "ZZ")
    round_floor: float = 3000.0
    round_step: float = 1000.0
    rapid_history: int = 5
    rapid_min_history: int = 3
    rapid_factor: float = 2.0

    @property
    def velocity_window_us(self) -> int:
        return int(self.velocity_window_seconds) * MICROS_PER_SECOND

    def with_window(self, seconds: int) -> "RuleConfig":
        return RuleConfig(**{**self.__dict__, "velocity_window_seconds": int(seconds)})


@dataclass(frozen=True)
class ExecConfig:
    """How the per-user history work is split across tasks.

    Each user's timeline is cut into time slices of ``split_seconds``, so that
    a user who sends a large share of all traffic is spread over many tasks
    instead of one.  The width is fixed: it does not depend on the data, and an
    odd timestamp cannot stretch it.  A slice holds what one user sends in that
    time.  Slices are never narrower than the velocity window; rows near a
    slice edge are copied into the next slice as read-only context.

    In arrival order only users with more than ``busy_user_rows`` messages are
    cut; the others fit a task as they are.
    """

    split_seconds: int = 3600
    busy_user_rows: int = 50_000


DEFAULT_RULES = RuleConfig()
DEFAULT_EXEC = ExecConfig()
