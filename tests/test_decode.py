"""Strict decoding of topic messages and the quarantine law.

All payloads here are made up for the test.
"""

import datetime as dt

from txscreen.sources import topic as T
from txscreen.sources.alerts import decode_alerts, dedup_alerts, rejected_alerts

TS = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
GOOD = '"transaction_id": "A1", "user_id": "u1", "country": "PT", "timestamp": "2026-03-02T12:00:00Z"'

PAYLOADS = [
    # (payload bytes or None, expected error or None)
    ('{' + GOOD + ', "amount": 10.5}', None),
    ('  {' + GOOD + ', "amount": 10}\n', None),
    ('{' + GOOD + '}', None),
    ('{' + GOOD + ', "amount": 1, "amount": 2}', None),
    (None, "null_value"),
    (b'{"amount": 1, "user_id": "\xff\xfe"}', "not_utf8"),
    ("", "invalid_json"),
    ("{'amount': 1}", "invalid_json"),
    ('{"amount": NaN}', "invalid_json"),
    ('{"amount": Infinity}', "invalid_json"),
    ('﻿{' + GOOD + ', "amount": 1}', "invalid_json"),
    ('{' + GOOD + ', "amount": 1', "invalid_json"),
    ('{' + GOOD + ', "amount": 1} {"x": 2}', "invalid_json"),
    ("null", "not_object"),
    ("[1, 2]", "not_object"),
    ('{' + GOOD + ', "amount": null}', "bad_amount"),
    ('{' + GOOD + ', "amount": "6000"}', "bad_amount"),
    ('{' + GOOD + ', "amount": true}', "bad_amount"),
    ('{"transaction_id": "A1", "user_id": ["u1"], "amount": 1, "timestamp": "2026-03-02T12:00:00Z"}', "bad_field"),
    ('{"transaction_id": "A1", "user_id": "u1", "amount": 1}', "bad_timestamp"),
    ('{"transaction_id": "A1", "user_id": "u1", "amount": 1, "timestamp": "02/03/2026 12:00"}', "bad_timestamp"),
    ('{"transaction_id": "A1", "user_id": "u1", "amount": 1, "timestamp": 1772582400000}', "bad_timestamp"),
]


def _topic(spark, payloads):
    rows = []
    for i, (p, _) in enumerate(payloads):
        value = None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))
        rows.append((0, i, TS, bytearray(value) if value is not None else None))
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary")


def test_error_kinds(spark):
    raw = _topic(spark, PAYLOADS)
    accepted = {r.kafka_offset for r in T.decode_transactions(raw).collect()}
    rejected = {r.kafka_offset: r.error for r in T.quarantine_records(raw).collect()}
    for i, (_, error) in enumerate(PAYLOADS):
        if error is None:
            assert i in accepted and i not in rejected, i
        else:
            assert rejected.get(i) == error, (i, rejected.get(i), error)
    assert len(accepted) + len(rejected) == len(PAYLOADS)


def test_fields_and_last_key_wins(spark):
    raw = _topic(spark, PAYLOADS[:4])
    rows = {r.kafka_offset: r for r in T.decode_transactions(raw).collect()}
    assert rows[0].amount == 10.5 and rows[0].user_id == "u1"
    assert rows[2].amount is None
    assert rows[3].amount == 2.0
    assert rows[0].event_time == TS.replace(tzinfo=None)


def test_numeric_user_id_is_one_user(spark):
    payloads = [
        ('{"user_id": 48213, "amount": 1, "timestamp": "2026-03-02T12:00:00Z"}', None),
        ('{"user_id": "48213", "amount": 1, "timestamp": "2026-03-02 12:00:00"}', None),
    ]
    rows = T.decode_transactions(_topic(spark, payloads)).collect()
    assert {r.user_id for r in rows} == {"48213"}


def test_copies_of_a_message_count_once(spark):
    raw = _topic(spark, PAYLOADS[:2])
    doubled = raw.unionByName(raw)
    assert T.decode_transactions(doubled).count() == 2


def test_passthrough_extras(spark):
    payloads = [
        ('{' + GOOD + ', "amount": 1, "merchant": "  Café ", "device": {"os": "x", "v": [1, 2]},'
         ' "reasons": ["OLD"], "detected_at": "yesterday"}', None),
        ('{' + GOOD + ', "amount": 1}', None),
    ]
    c = T.passthrough_extras(T.classify_transactions(_topic(spark, payloads)))
    rows = {r.kafka_offset: r.extras for r in c.collect()}
    assert rows[0] == {"merchant": '"  Café "', "device": '{"os":"x","v":[1,2]}'}
    assert rows[1] == {}


def _alerts(spark, payloads):
    rows = [(0, i, TS + dt.timedelta(seconds=i), bytearray(p.encode("utf-8"))) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary")


def test_alert_profiles_and_dedup(spark):
    full = '{"transaction_id": "A", "amount": 6000, "reasons": ["HIGH_VALUE"], "detected_at": "2026-02-02T10:00:00.123456Z"}'
    stateless = ('{"transaction_id": "A", "user_id": null, "amount": 6000.0, "country": null, "timestamp": null,'
                 ' "reasons": ["HIGH_VALUE", null, "ROUND_AMOUNT"], "detected_at": "2026-02-02 10:00:00.123"}')
    bad = '{"transaction_id": "A", "reasons": "HIGH_VALUE", "detected_at": "2026-02-02T10:00:00Z"}'
    raw = _alerts(spark, [full, stateless, full, bad])
    decoded = {r.kafka_offset: r for r in decode_alerts(raw).collect()}
    assert decoded[0].profile == "full" and decoded[0].labels == ["HIGH_VALUE"]
    assert decoded[1].profile == "stateless" and decoded[1].reasons == ["HIGH_VALUE", None, "ROUND_AMOUNT"]
    assert decoded[1].labels == ["HIGH_VALUE", "ROUND_AMOUNT"]
    assert {r.kafka_offset: r.error for r in rejected_alerts(raw).collect()} == {3: "bad_reasons"}
    dedup = {r.kafka_offset: r.copies for r in dedup_alerts(decode_alerts(raw, keep=("payload_sha256",))).collect()}
    assert dedup == {0: 2, 1: 1}
