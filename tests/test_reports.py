"""Accuracy and consistency laws of the reports, checked against exact answers."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from txscreen.plans import archive, topic


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_users_per_hour_within_bound(spark, base):
    approx = {r.hour: (r.messages, r.approx_users) for r in topic.distinct_users_per_hour_approx(spark, base).collect()}
    acc = topic.decode_transactions(spark, base).withColumn("hour", F.date_trunc("hour", "kafka_ts"))
    exact = {
        r.hour: (r.messages, r.users)
        for r in acc.groupBy("hour").agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("users")).collect()
    }
    assert approx.keys() == exact.keys()
    for hour, (messages, users) in exact.items():
        got_messages, estimate = approx[hour]
        assert got_messages == messages
        if users < 50:
            assert estimate == users, hour
        else:
            assert abs(estimate - users) <= 0.05 * users, hour


def test_amount_quantiles_within_rank_bound(spark, base):
    acc = topic.decode_transactions(spark, base).where(F.col("amount").isNotNull())
    values = {}
    for r in acc.select("country", "amount").collect():
        values.setdefault(r.country, []).append(r.amount)
    for r in topic.amount_quantiles_by_country_approx(spark, base).collect():
        vs = sorted(values[r.country])
        n = len(vs)
        assert r.messages == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            lo, hi = bisect.bisect_left(vs, v) + 1, bisect.bisect_right(vs, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.country, q)


def test_top_users_within_bound(spark, base):
    acc = topic.decode_transactions(spark, base).where(F.col("user_id").isNotNull())
    exact = {r.user_id: r.n for r in acc.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = topic.approx_top_users(spark, base).collect()
    assert len(got) == min(20, len(exact))
    for r in got:
        assert exact[r.user_id] <= r.approx_messages <= exact[r.user_id] + 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    returned = {r.user_id for r in got}
    assert all(u in returned for u, n in exact.items() if n > twentieth + 0.001 * total)


def test_velocity_sweep_laws(spark, base):
    cells = {(r.window_minutes, r.max_count): r.flagged for r in archive.velocity_limit_sweep(spark, base).collect()}
    assert len(cells) == 12
    for w in (1, 5, 15, 60):
        assert cells[(w, 3)] >= cells[(w, 5)] >= cells[(w, 10)]
    for k in (3, 5, 10):
        assert cells[(1, k)] <= cells[(5, k)] <= cells[(15, k)] <= cells[(60, k)]
    assert cells[(5, 5)] == archive.rule_high_velocity(spark, base).where("flag").count()


def test_threshold_sweep_matches_detector(spark, base):
    sweep = {r.threshold: r.alerts for r in archive.threshold_sweep_high_value(spark, base).collect()}
    assert sweep[5000.0] == archive.detect_full_archive(spark, base).count()
