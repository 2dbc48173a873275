"""The sliced history operator against a direct model of the two history rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txscreen.config import ExecConfig, RuleConfig
from txscreen.plans.detect import evaluate_full

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
CFG = RuleConfig(velocity_window_seconds=30, velocity_max_count=3)


def model(rows, cfg=CFG):
    """rows: (tid, user, amount, seconds). Returns {tid: (trailing_count, rapid)}."""
    out = {}
    users = {r[1] for r in rows}
    for u in users:
        mine = sorted((r for r in rows if r[1] == u), key=lambda r: (r[3], r[0]))
        for i, r in enumerate(mine):
            count = sum(1 for s in mine[: i + 1] if s[3] > r[3] - cfg.velocity_window_seconds)
            hist = [s[2] for s in mine[max(0, i - 4): i + 1]]
            rising = len(hist) >= 3 and all(a < b for a, b in zip(hist, hist[1:]))
            total = 0.0
            for x in hist[:-1]:
                total += x
            out[r[0]] = (count, bool(rising and hist[-1] > total / (len(hist) - 1) * 2))
    return out


row = st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.integers(0, 400))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.sampled_from([1, 45, 120, 3600]))
def test_matches_model(spark, raw, split):
    rows = [(f"t{i:03d}", u, float(a), s) for i, (u, a, s) in enumerate(raw)]
    df = spark.createDataFrame(
        [(t, u, a, BASE + dt.timedelta(seconds=s)) for t, u, a, s in rows],
        "transaction_id string, user_id string, amount double, event_time timestamp",
    ).withColumn("country", F.lit("PT"))
    got = {
        r.transaction_id: (r.trailing_count, r.rapid_flag)
        for r in evaluate_full(df, CFG, ExecConfig(split_seconds=split)).collect()
    }
    assert got == model(rows)
