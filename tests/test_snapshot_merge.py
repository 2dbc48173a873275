"""Snapshot merge against a direct computation, and reruns guarded by offsets."""

import os

from pyspark.sql import functions as F

from txscreen.plans import topic


def test_merge_matches_model(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = {r.user_id: (r.as_of, list(r.times), list(r.amounts)) for r in topic.user_history_merge(spark, base).collect()}
    as_of = spark.read.parquet(os.path.join(base, "tx_topic.parquet")).agg(F.max("kafka_ts")).first()[0]
    cutoff = int(as_of.timestamp() * 1_000_000) - 300_000_000
    want = {r.user_id: (list(r.times), list(r.amounts)) for r in spark.read.parquet(os.path.join(base, "user_history.parquet")).collect()}
    msgs = (
        topic.decode_transactions(spark, base)
        .where(F.col("user_id").isNotNull())
        .select("user_id", "kafka_ts", "kafka_partition", "kafka_offset", "amount", F.unix_micros("event_time").alias("t"))
        .collect()
    )
    for m in sorted(msgs, key=lambda m: (m.kafka_ts, m.kafka_partition, m.kafka_offset)):
        times, amounts = want.setdefault(m.user_id, ([], []))
        times.append(m.t)
        amounts.append(0.0 if m.amount is None else m.amount)
    assert set(got) == set(want)
    for user, (times, amounts) in want.items():
        g_as_of, g_times, g_amounts = got[user]
        assert g_as_of == as_of
        assert g_times == [t for t in times if t > cutoff], user
        assert g_amounts == amounts, user


def test_rerun_merges_nothing_twice(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    table = str(tmp_path / "snapshot")
    first = sorted(map(tuple, topic.update_snapshot_table(spark, base, table).collect()), key=repr)
    second = sorted(map(tuple, topic.update_snapshot_table(spark, base, table).collect()), key=repr)
    assert first == second
    assert first == sorted(map(tuple, topic.user_history_merge(spark, base).collect()), key=repr)
