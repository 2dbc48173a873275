"""Evidence behind alerts, repaired messages and alerts that never arrived.

Payloads and alerts built here are made up for the test.
"""

import datetime as dt
import json
import os
from functools import reduce
from operator import add

import pytest

from txscreen.config import ExecConfig
from txscreen.plans import review, topic

UTC = dt.timezone.utc
TOPIC = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary"


def key(r):
    return r.kafka_partition, r.kafka_offset


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_evidence_equals_a_walk_through_each_history(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    users = {}
    for m in topic.decode_transactions(spark, base).collect():
        users.setdefault(m.user_id, []).append(m)
    want = {}
    for messages in users.values():
        messages.sort(key=lambda m: (m.event_time, m.transaction_id is not None, (m.transaction_id or "").encode(), *key(m)))
        for i, m in enumerate(messages):
            burst = [x.event_time for x in messages[: i + 1] if x.event_time > m.event_time - dt.timedelta(minutes=5)]
            before = [x.amount or 0.0 for x in messages[max(0, i - 4) : i]]
            want[key(m)] = (len(burst), min(burst), before, reduce(add, before) / len(before) if before else None)
    alerts = {key(r): r.reasons for r in topic.detect_full_topic_backfill(spark, base).collect()}
    rows = review.alert_evidence(spark, base).collect()
    assert len(rows) == len(alerts) and {key(r): r.reasons for r in rows} == alerts
    for r in rows:
        assert (r.window_count, r.window_start, r.previous_amounts, r.previous_mean) == want[key(r)]
        assert ("HIGH_VELOCITY" in r.reasons) == (r.window_count > 5)
        amounts = [*r.previous_amounts, r.amount or 0.0]
        rising = len(amounts) >= 3 and all(a < b for a, b in zip(amounts, amounts[1:])) and amounts[-1] > 2 * r.previous_mean
        assert ("RAPID_INCREASE" in r.reasons) == rising


def test_bursts_reach_over_slice_edges(spark, tmp_path):
    """A window that opens in an earlier slice keeps its true start; tied times count up to the row itself."""
    edge = dt.datetime(2026, 2, 3, 10, 0, tzinfo=UTC)
    offsets = [-301, -300, -299, -10, -10, 0, 0, 1, 289, 290]
    rows = []
    for i, s in enumerate(offsets):
        sent = {"transaction_id": f"t{i}", "user_id": "u", "amount": 9000, "timestamp": (edge + dt.timedelta(seconds=s)).isoformat()}
        rows.append((0, i, edge, bytearray(json.dumps(sent).encode())))
    spark.createDataFrame(rows + rows[3:5], TOPIC).write.parquet(str(tmp_path / "tx_topic.parquet"))
    for width in (300, 3600):
        got = {r.kafka_offset: r for r in review.alert_evidence(spark, str(tmp_path), exec_cfg=ExecConfig(width)).collect()}
        assert len(got) == len(offsets)
        for i, s in enumerate(offsets):
            burst = [x for x in offsets[: i + 1] if x > s - 300]
            start = got[i].window_start.astimezone(UTC)
            assert (got[i].window_count, start) == (len(burst), edge + dt.timedelta(seconds=burst[0]))


MARK = b"\xef\xbb\xbf"
ARRIVED = dt.datetime(2026, 2, 3, 10, tzinfo=UTC)
SENT = dt.datetime(2026, 2, 3, 9, 30, tzinfo=UTC)


def sent(**changes):
    fields = {"transaction_id": "t", "user_id": None, "amount": 7000, "country": "DE", "timestamp": "2026-02-03T09:30:00Z"} | changes
    return json.dumps({k: v for k, v in fields.items() if v != "absent"}).encode()


# payload, repairs (None: stays rejected), amount, whether the arrival time stands in
REPAIRS = [
    (sent(), [], 7000.0, False),
    (MARK + sent(), ["byte_order_mark"], 7000.0, False),
    (sent(amount="7000.50"), ["amount"], 7000.5, False),
    (sent(amount="-7e3", country="XX"), ["amount"], -7000.0, False),
    (sent(amount={"value": 8000, "currency": "EUR"}), ["amount"], 8000.0, False),
    (sent(timestamp="absent"), ["event_time"], 7000.0, True),
    (sent(timestamp=None), ["event_time"], 7000.0, True),
    (sent(timestamp=1770111000), ["event_time"], 7000.0, True),
    (sent(timestamp=["x"]), ["event_time"], 7000.0, True),
    (sent(timestamp="yesterday", amount="absent", country="XX"), ["event_time"], None, True),
    (MARK + sent(amount="9000", timestamp="03.02.2026"), ["byte_order_mark", "amount", "event_time"], 9000.0, True),
    (MARK + MARK + sent(), None, "invalid_json", False),
    (b" " + MARK + sent(), None, "invalid_json", False),
    (MARK, None, "invalid_json", False),
    (MARK + b"[]", None, "not_object", False),
    (sent(amount=" 7000"), None, "bad_amount", False),
    (sent(amount="7,000"), None, "bad_amount", False),
    (sent(amount="07000"), None, "bad_amount", False),
    (sent(amount="7000d"), None, "bad_amount", False),
    (sent(amount="1e999"), None, "bad_amount", False),
    (sent(amount=None), None, "bad_amount", False),
    (sent(amount=[7000]), None, "bad_amount", False),
    (sent(amount={"value": "7000"}), None, "bad_amount", False),
    (sent(amount={"Value": 7000}), None, "bad_amount", False),
    (sent(amount="7000", country=["DE"]), None, "bad_field", False),
    (sent(user_id=True, timestamp=None), None, "bad_field", False),
    (b"\xff", None, "not_utf8", False),
    (None, None, "null_value", False),
]


def test_only_plain_faults_are_repaired(spark, tmp_path):
    rows = [(0, i, ARRIVED, text and bytearray(text)) for i, (text, *_) in enumerate(REPAIRS)]
    spark.createDataFrame(rows + rows, TOPIC).write.parquet(str(tmp_path / "tx_topic.parquet"))
    found = review.detect_with_repairs(spark, str(tmp_path), str(tmp_path / "out")).collect()
    got = {r.kafka_offset: (r.repairs, r.amount, r.event_time.astimezone(UTC)) for r in found}
    assert len(found) == len(got)
    assert got == {i: (fixed, amount, ARRIVED if late else SENT) for i, (_, fixed, amount, late) in enumerate(REPAIRS) if fixed is not None}
    rejected = spark.read.parquet(str(tmp_path / "out/rejected")).collect()
    assert len(rejected) == sum(fixed is None for _, fixed, *_ in REPAIRS)
    for r in rejected:
        text, _, error, _ = REPAIRS[r.kafka_offset]
        assert (r.error, r.value_text) == (error, text.decode(errors="replace") if text is not None else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairs_lose_no_message(spark, data_dir, tmp_path, folder):
    """Screened and rejected messages are all messages; without faulty ones the backfill's alerts come out."""
    base = os.path.join(data_dir, folder)
    review.detect_with_repairs(spark, base, str(tmp_path / "out"))
    still = {key(r) for r in spark.read.parquet(str(tmp_path / "out/rejected")).collect()}
    assert still and still < {key(r) for r in topic.quarantine_records(spark, base).collect()}
    good = topic.decode_transactions(spark, base).select("kafka_partition", "kafka_offset")
    clean = topic.tx_topic(spark, base).join(good, ["kafka_partition", "kafka_offset"], "left_semi")
    clean.write.parquet(str(tmp_path / "clean/tx_topic.parquet"))
    rows = review.detect_with_repairs(spark, str(tmp_path / "clean")).collect()
    assert all(r.repairs == [] for r in rows)
    same = ("transaction_id", "user_id", "amount", "country", "event_time", "reasons")
    backfill = topic.detect_full_topic_backfill(spark, base).collect()
    assert {key(r): [r[c] for c in same] for r in rows} == {key(r): [r[c] for c in same] for r in backfill}


def test_delivery_differences(spark):
    def alerts(*rows):
        form = "transaction_id string, user_id string, amount double, country string, timestamp string"
        return spark.createDataFrame([(i, u, a, "DE", "2026-02-03T09:30:00Z") for i, u, a in rows], form)

    expected = alerts(("lost", "u", 1.0), ("fine", "u", 1.0), ("retried", "u", 1.0), ("retried", "u", 1.0), (None, None, None), ("twice", "u", 2.0))
    received = alerts(("fine", "u", 1.0), ("retried", "u", 1.0), (None, None, None), ("twice", "u", 2.0), ("twice", "u", 2.0), ("twice", "U", 2.0))
    got = {(r.transaction_id, r.user_id): (r.expected, r.received, r.status) for r in review.delivery_differences(expected, received).collect()}
    assert got == {("lost", "u"): (1, 0, "lost"), ("retried", "u"): (2, 1, "lost"), ("twice", "u"): (1, 2, "repeated"), ("twice", "U"): (0, 1, "stray")}
    assert review.delivery_differences(expected.limit(0), received.limit(0)).count() == 0
