"""Streaming detector: equal to the batch run, across restarts and warm starts.

Topic payloads built here are made up for the test.
"""

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from txscreen.plans import streams as S
from txscreen.plans import topic as TP
from txscreen.streaming import jobs as J

BASE = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def _land(df, folder, index):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{index:04d}"))


def test_stream_equals_batch_across_restarts(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    topic = spark.read.parquet(os.path.join(base, "tx_topic.parquet"))
    us = F.unix_micros("kafka_ts")
    lo, hi = topic.agg(F.min(us), F.max(us)).first()
    seg = F.least(F.floor((us - F.lit(lo)) * 3 / F.lit(hi - lo + 1)), F.lit(2))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "job")
    for i in range(3):
        part = topic.where(seg == i)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"seg{i}"))
        S.run_full_stream(spark, os.path.join(landing, "seg*"), out)
    cols = ["kafka_partition", "kafka_offset", "reasons", F.array_sort(F.map_entries("extras")).alias("extras")]
    streamed = S.full_stream_alerts(spark, out).select(*cols)
    batch = TP.topic_alerts_arrival_order(spark, base).select(*cols)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
    rejected = S.full_stream_rejected(spark, out)
    assert rejected.count() == TP.quarantine_records(spark, base).count()


def _message(i, user, amount, seconds):
    t = BASE + dt.timedelta(seconds=seconds)
    payload = {"transaction_id": f"T{i:04d}", "user_id": user, "amount": amount, "country": "PT",
               "timestamp": t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")}
    return (0, i, BASE + dt.timedelta(seconds=i), bytearray(json.dumps(payload).encode()))


def _model(seed_times, seed_amounts, messages, window_us=300_000_000):
    """Brute force over the whole history (seed entries first, then messages)."""
    effs, amounts, out = [], list(seed_amounts), []
    running = None
    for t in seed_times:
        running = t if running is None else max(running, t)
        effs.append(running)
    for event_us, amount in messages:
        running = event_us if running is None else max(running, event_us)
        effs.append(running)
        amounts.append(amount)
        count = sum(1 for e in effs if e > running - window_us)
        hist = amounts[-5:]
        rising = len(hist) >= 3 and all(a < b for a, b in zip(hist, hist[1:]))
        total = 0.0
        for x in hist[:-1]:
            total += x
        out.append((count > 5, rising and hist[-1] > total / (len(hist) - 1) * 2))
    return out


def test_warm_start_matches_model(spark, tmp_path):
    base_us = int(BASE.timestamp() * 1_000_000)
    seeds = {"w1": ([base_us - 200_000_000, base_us - 100_000_000, base_us - 50_000_000], [1.0, 2.0, 3.0, 4.0]),
             "w2": ([], [500.0]), "w3": ([base_us - 600_000_000], [])}
    plan = [("w1", 9.0, 0), ("w1", 30.0, 5), ("w1", 1.0, 10), ("w1", 2.0, 20), ("w2", 10.0, 0), ("w2", 20.0, 1),
            ("w2", 41.0, 2), ("w3", 5.0, 0), ("w3", 11.0, 1), ("w3", 23.0, 2), ("w4", 1.0, 0), ("w4", 2.0, 1),
            ("w4", 5.0, -30)]
    rows = [_message(i, u, a, s) for i, (u, a, s) in enumerate(plan)]
    topic = spark.createDataFrame(rows, J.TOPIC_SCHEMA)
    landing = str(tmp_path / "landing")
    topic.write.parquet(landing)
    snapshot = spark.createDataFrame(
        [(u, BASE, t, a) for u, (t, a) in seeds.items()], "user_id string, as_of timestamp, times array<bigint>, amounts array<double>"
    )
    out = str(tmp_path / f"job-{uuid.uuid4().hex[:6]}")
    stream = J.read_topic_files(spark, landing)
    J.start_full_stream(stream, f"{out}/out", f"{out}/ckpt", snapshot=snapshot, write_evaluated=True).awaitTermination()
    got = {r.kafka_offset: (r.velocity_flag, r.rapid_flag) for r in J.read_output(spark, f"{out}/out", "evaluated").collect()}
    for user in ("w1", "w2", "w3", "w4"):
        idx = [i for i, p in enumerate(plan) if p[0] == user]
        msgs = [(base_us + plan[i][2] * 1_000_000, plan[i][1]) for i in idx]
        seed_t, seed_a = seeds.get(user, ([], []))
        assert [got[i] for i in idx] == _model(seed_t, seed_a, msgs), user


def test_restart_keeps_history(spark, tmp_path):
    # One user: 100..500 from PT then 6000 from XX, ten seconds apart; stop after the third row.
    amounts = [100.0, 200.0, 300.0, 400.0, 500.0, 6000.0]
    rows = []
    for i, a in enumerate(amounts):
        t = BASE + dt.timedelta(seconds=10 * i)
        payload = {"transaction_id": f"R{i}", "user_id": "r1", "amount": a, "country": "XX" if i == 5 else "PT",
                   "timestamp": t.strftime("%Y-%m-%dT%H:%M:%SZ")}
        rows.append((0, i, t, bytearray(json.dumps(payload).encode())))
    topic = spark.createDataFrame(rows, J.TOPIC_SCHEMA)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "job")
    topic.where("kafka_offset < 3").coalesce(1).write.parquet(os.path.join(landing, "a"))
    S.run_full_stream(spark, os.path.join(landing, "*"), out)
    topic.where("kafka_offset >= 3").coalesce(1).write.parquet(os.path.join(landing, "b"))
    S.run_full_stream(spark, os.path.join(landing, "*"), out)
    alerts = S.full_stream_alerts(spark, out).collect()
    assert [(a.transaction_id, a.reasons) for a in alerts] == [
        ("R5", ["HIGH_VALUE", "HIGH_VELOCITY", "RISK_COUNTRY", "ROUND_AMOUNT", "RAPID_INCREASE"])
    ]


def test_minute_counts_survive_restarts(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    once = S.alerts_per_minute_stream(spark, base)
    topic = spark.read.parquet(os.path.join(base, "alert_topic.parquet"))
    us = F.unix_micros("kafka_ts")
    lo, hi = topic.agg(F.min(us), F.max(us)).first()
    seg = F.least(F.floor((us - F.lit(lo)) * 2 / F.lit(hi - lo + 1)), F.lit(1))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for i in range(2):
        topic.where(seg == i).coalesce(1).write.parquet(os.path.join(landing, f"s{i}"))
        stream = J.read_topic_files(spark, os.path.join(landing, "s*"))
        J.start_alert_minute_counts(stream, out, str(tmp_path / "ckpt")).awaitTermination()
    restarted = J.minute_count_totals(spark, out)
    assert once.count() == restarted.count() > 0
    assert once.exceptAll(restarted).count() == 0
