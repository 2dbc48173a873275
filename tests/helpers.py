"""Small builders for hand-made transaction rows."""

from __future__ import annotations

import datetime as dt

TX_SCHEMA = "transaction_id string, user_id string, amount double, country string, timestamp string"
BASE = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def iso(seconds: float) -> str:
    t = BASE + dt.timedelta(microseconds=round(seconds * 1_000_000))
    return t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def tx_rows(user: str, amounts=None, times=None, country="PT"):
    """Rows for one user; ids sort in row order so ties keep that order."""
    n = len(amounts if amounts is not None else times)
    amounts = amounts if amounts is not None else [10.0] * n
    times = times if times is not None else [i * 10 for i in range(n)]
    return [(f"{user}-{i:04d}", user, a, country, iso(t)) for i, (a, t) in enumerate(zip(amounts, times))]
