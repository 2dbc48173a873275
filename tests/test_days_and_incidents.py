"""Daily runs, corrections, incidents and the quality of the alert topics.

Payloads built here are made up for the test.
"""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from txscreen.operators.sessions import with_session_start
from txscreen.plans import alerts, daily, streams, topic
from txscreen.sources.alerts import classify_alerts

KEY = ["kafka_partition", "kafka_offset"]


def by_message(df, column="reasons"):
    return {(r.kafka_partition, r.kafka_offset): r[column] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_days_add_up_to_one_run(spark, data_dir, tmp_path, folder):
    base, run = os.path.join(data_dir, folder), str(tmp_path / "run")
    balance = daily.daily_screening_run(spark, base, run).orderBy("kafka_date").collect()

    def raised():
        return daily.read_days(spark, run, "alerts", "kafka_partition int, kafka_offset bigint, reasons array<string>")

    whole = by_message(streams.detect_full_warm_start(spark, base))
    assert by_message(raised()) == whole and raised().count() == len(whole) == sum(r.alerts for r in balance)
    assert all(r.messages == r.rejected + r.alerts + r.unflagged for r in balance)
    messages = topic.source_replay(spark, base).groupBy(F.to_date("kafka_ts").alias("d")).count()
    assert {r.kafka_date: r.messages for r in balance} == {r.d: r["count"] for r in messages.collect()}
    accepted = topic.decode_transactions(spark, base).select("user_id", F.to_date("kafka_ts").alias("d")).distinct().collect()
    known = {r.user_id for r in spark.read.parquet(f"{base}/user_history.parquet").collect()}
    for r in balance:
        today = {a.user_id for a in accepted if a.d == r.kafka_date} - {None}
        known |= today
        assert (r.active_users, r.known_users) == (len(today), len(known))
    # A day that is run again replaces its output and changes no number.
    days = [r.kafka_date for r in balance]
    tables = [spark.read.parquet(f"{base}/{name}.parquet") for name in ("tx_topic", "user_history")]
    daily.screen_day(tables[0], days[2], run, days[1], tables[1])
    again = daily.read_days(spark, run, "balance", daily.BALANCE_SCHEMA).select(*balance[0].__fields__).orderBy("kafka_date")
    assert again.collect() == balance and raised().count() == len(whole)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrections_turn_live_alerts_into_settled_ones(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    rows = topic.alert_corrections(spark, base).collect()
    current = by_message(streams.detect_full_stream(spark, base))
    assert rows and {r.action for r in rows} <= {"raise", "retract", "change"}
    for r in rows:
        key = (r.kafka_partition, r.kafka_offset)
        assert current.pop(key, []) == r.live_reasons != r.settled_reasons
        assert set(r.live_reasons) ^ set(r.settled_reasons) <= {"HIGH_VELOCITY", "RAPID_INCREASE"}
        assert r.action == ("raise" if not r.live_reasons else "retract" if not r.settled_reasons else "change")
        if r.settled_reasons:
            current[key] = r.settled_reasons
    assert current == by_message(topic.detect_full_topic_backfill(spark, base))


def test_sessions_equal_a_walk_through_the_times(spark):
    rng = random.Random(8)
    start = dt.datetime(2026, 2, 2, 23, tzinfo=dt.timezone.utc)
    rows = []
    for user in ("a", "b", None):
        at = start
        for _ in range(300):
            at += dt.timedelta(seconds=rng.choice([0, 1, 600, 1799, 1800, 1801, 5000, 200_000]))
            rows.append((user, at))
    rng.shuffle(rows)
    got = with_session_start(spark.createDataFrame(rows, "u string, t timestamp").repartition(3), "u", "t", 1800).collect()
    want, before = {}, {}
    for user, at in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        begun, last = before.get(user, (at, at))
        want[user, at] = begun if at - last <= dt.timedelta(seconds=1800) else at
        before[user] = want[user, at], at
    found = {(r.u, r.t.astimezone(dt.timezone.utc)): r.session_start.astimezone(dt.timezone.utc) for r in got}
    assert found == want and len(got) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incidents_hold_every_alert_once(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    want = {}
    for a in sorted(alerts.alert_dedup(spark, base).collect(), key=lambda a: (a.user_id or "", a.user_id is None, a.detected_at)):
        groups = want.setdefault(a.user_id, [])
        if not groups or a.detected_at - groups[-1][-1].detected_at > dt.timedelta(minutes=30):
            groups.append([])
        groups[-1].append(a)
    expected = sorted((
        (u, g[0].detected_at, g[-1].detected_at, len(g), len({a.transaction_id for a in g} - {None}), sorted({x for a in g for x in a.labels}),
         sorted({a.profile for a in g}), max((a.amount for a in g if a.amount is not None), default=None))
        for u, groups in want.items() for g in groups), key=repr)
    assert sorted(map(tuple, alerts.alert_incidents(spark, base).collect()), key=repr) == expected


def test_alert_errors_in_order(spark):
    good = {"reasons": ["HIGH_VALUE", None], "detected_at": "2026-02-03T10:00:00Z", "amount": 5}
    cases = [
        (good, None), (good | {"detected_at": "2026-02-03 10:00:00.123", "reasons": []}, None), (good | {"amount": None}, None),
        ({k: v for k, v in good.items() if k != "reasons"} | {"amount": "5"}, "bad_reasons"), (good | {"reasons": None}, "bad_reasons"),
        (good | {"reasons": "HIGH_VALUE"}, "bad_reasons"), (good | {"reasons": ["A", 1], "detected_at": 4}, "bad_reasons"),
        (good | {"detected_at": None, "amount": "5"}, "bad_detected_at"), (good | {"detected_at": "2026-02-03"}, "bad_detected_at"),
        (good | {"detected_at": "2026-02-03T10:00:00+00:00"}, "bad_detected_at"), (good | {"detected_at": "2026-02-31T10:00:00Z"}, "bad_detected_at"),
        (good | {"amount": "5"}, "bad_amount"), (good | {"amount": True}, "bad_amount"), ([], "not_object"),
    ]
    texts = [json.dumps(c).encode() for c, _ in cases] + [None, b"\xff", b"{'a':1}"]
    at = dt.datetime(2026, 2, 3)
    raw = spark.createDataFrame([(0, i, at, t and bytearray(t)) for i, t in enumerate(texts)],
                                "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary")
    found = [r.error for r in classify_alerts(raw).orderBy("kafka_offset").collect()]
    assert found == [e for _, e in cases] + ["null_value", "not_utf8", "invalid_json"]


def test_quality_counts_both_topics(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    want = {}
    for name in ("alert_topic", "alert_topic_open"):
        raw = spark.read.parquet(f"{base}/{name}.parquet").dropDuplicates(KEY)
        for r in classify_alerts(raw).where("error IS NOT NULL").collect():
            want.setdefault((r.kafka_ts.date(), r.error), []).append(r.kafka_ts)
    got = {(r.kafka_date, r.error): (r.messages, r.first_offset_ts, r.last_offset_ts) for r in alerts.alert_topic_quality(spark, base).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def test_days_are_read_from_one_decoded_topic(spark, tmp_path, monkeypatch):
    calls, classify = [], daily.T.classify_transactions
    monkeypatch.setattr(daily.T, "classify_transactions", lambda raw: calls.append(1) or classify(raw))
    rows = []
    for i, day in enumerate((2, 3, 5)):
        at = dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
        payload = {"transaction_id": f"T{i}", "user_id": "u", "amount": 9000, "timestamp": at.strftime("%Y-%m-%dT%H:%M:%SZ")}
        rows.append((0, i, at, bytearray(json.dumps(payload).encode())))
    raw = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary")
    snapshot = spark.createDataFrame([], "user_id string, times array<bigint>, amounts array<double>")
    daily.screen_days(raw, snapshot, str(tmp_path / "run"))
    balance = daily.read_days(spark, str(tmp_path / "run"), "balance", daily.BALANCE_SCHEMA).orderBy("kafka_date").collect()
    assert [(r.kafka_date.day, r.messages, r.alerts) for r in balance] == [(2, 1, 1), (3, 1, 1), (5, 1, 1)]
    assert len(calls) == 1
