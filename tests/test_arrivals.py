"""The history rules in arrival order against a direct model of a live detector; the messages are made up for the test."""

import datetime as dt
import random

from txscreen.config import ExecConfig, RuleConfig
from txscreen.operators.carried import CARRIED, HISTORY_SCHEMA, history_after
from txscreen.plans.detect import evaluate_arrivals

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
CFG = RuleConfig(velocity_window_seconds=30, velocity_max_count=3)
SCHEMA = (
    "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, user_id string, amount double, country string, event_time timestamp"
)


def live(messages):
    """Message by message: effective second, velocity flag and rapid flag by offset."""
    latest, times, amounts, out = {}, {}, {}, {}
    for offset, _, user, amount, second in sorted(set(messages), key=lambda m: (m[1], m[0])):
        latest[user] = now = max(latest.get(user, second), second)
        times.setdefault(user, []).append(now)
        last = (amounts.setdefault(user, []) + [amount or 0.0])[-5:]
        amounts[user] = last
        count = sum(t > now - CFG.velocity_window_seconds for t in times[user])
        rising = len(last) >= 3 and all(a < b for a, b in zip(last, last[1:]))
        out[offset] = (now, count > CFG.velocity_max_count, bool(rising and last[-1] > sum(last[:-1]) / (len(last) - 1) * 2))
    return out


def test_cut_timelines_equal_a_live_detector(spark):
    rng = random.Random(7)
    messages = []
    for offset in range(600):
        arrived = rng.randrange(3000)
        late = rng.choice([0, 0, 0, 5, 400])
        user = rng.choice(["busy", "busy", "busy", None, f"u{offset % 40}"])
        amount = rng.choice([None, *[float(2**i) for i in range(12)]])
        messages += [(offset, arrived, user, amount, arrived - late)] * rng.choice([1, 1, 1, 2])
    expected = live(messages)
    assert {flag for _, flag, _ in expected.values()} == {flag for _, _, flag in expected.values()} == {True, False}

    def second(n):
        return START + dt.timedelta(seconds=n)

    for busy, ends in ((20, [3000]), (20, [1100, 3000]), (10_000, [3000])):
        got, begin, history = {}, 0, spark.createDataFrame([], HISTORY_SCHEMA)
        for end in ends:
            part = [(0, o, second(a), u, x, "PT", second(t)) for o, a, u, x, t in messages if begin <= a < end]
            judged = evaluate_arrivals(
                spark.createDataFrame(part, SCHEMA), CFG, ExecConfig(split_seconds=60, busy_user_rows=busy),
                history=history, dedup=("kafka_partition", "kafka_offset"),
            )
            for r in judged.where(f"NOT {CARRIED}").collect():
                assert r.kafka_offset not in got
                seconds = int((r.effective_time.astimezone(dt.timezone.utc) - START).total_seconds())
                got[r.kafka_offset] = (seconds, r.velocity_flag, r.rapid_flag)
            history = spark.createDataFrame(history_after(judged, [CFG]).collect(), HISTORY_SCHEMA)
            begin = end
        assert got == expected
