"""Exported per-user state against a direct computation from the archive rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from txscreen.plans import archive
from txscreen.plans.detect import archive_rejection


def test_user_state_export_matches_model(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    as_of = dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc)
    got = {r.user_id: (list(r.times), list(r.amounts)) for r in archive.user_state_export(spark, base, as_of=as_of).collect()}
    rows = (
        archive_rejection(spark.read.parquet(os.path.join(base, "tx_archive.parquet")))
        .where(F.col("reject_reason").isNull() & F.col("user_id").isNotNull())
        .select("user_id", F.unix_micros("event_time").alias("t"), "transaction_id", "amount", "country", "timestamp")
        .collect()
    )
    cutoff = int(as_of.timestamp() * 1_000_000)
    per_user = {}
    for r in rows:
        if r.t <= cutoff:
            per_user.setdefault(r.user_id, []).append(r)

    def order(r):
        return (r.t, *[(x is not None, x) for x in (r.transaction_id, r.amount, r.country, r.timestamp)])

    want = {}
    for user, rs in per_user.items():
        rs.sort(key=order)
        times = [r.t for r in rs[-5:] if r.t > cutoff - 300_000_000]
        amounts = [0.0 if r.amount is None else r.amount for r in rs[-4:]]
        want[user] = (times, amounts)
    assert got == want
