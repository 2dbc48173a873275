"""What each report returns on a few rows whose answer can be worked out by hand.

All messages and transactions here are made up for the test.
"""

import datetime as dt
import math
import os
import re

import pytest

from txscreen.plans import alerts, archive, topic

UTC = dt.timezone.utc
TOPIC = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary"
DAY = dt.date(2026, 2, 3)
NEXT = dt.date(2026, 2, 4)


def at(clock, day=DAY):
    return dt.datetime.combine(day, dt.time.fromisoformat(clock), UTC)


MESSAGES = [
    (at("10:00:00"), b'{"transaction_id":"a","user_id":"u1","amount":10,"country":"DE","timestamp":"2026-02-03T09:59:00Z"}'),
    (at("10:00:10"), b'{"transaction_id":"a","user_id":"u1","amount":10,"country":"DE","timestamp":"2026-02-03T09:59:00Z"}'),
    (at("10:01:00"), b'{"transaction_id":"a","user_id":null,"amount":10,"country":"de","timestamp":"2026-02-03T09:55:59+00:00"}'),
    (at("10:02:00"), b'{"transaction_id":null,"user_id":17,"amount":10,"country":" xx ","timestamp":"2026-02-03 10:03:01"}'),
    (at("11:00:00"), b'{"transaction_id":"b","user_id":"17","amount":6000,"country":null,"timestamp":"2026-02-03T10:55:00Z"}'),
    (at("11:01:00"), b'{"transaction_id":"A","user_id":" u1","amount":1,"country":"","timestamp":"2026-02-03T11:02:00Z"}'),
    (at("11:02:00"), b'{"transaction_id":"c","amount":1,"timestamp":"2026-02-03T11:02:00Z","note":{}}'),
    (at("00:00:00", NEXT), b'{"transaction_id":"d","user_id":"u1","amount":1,"country":"DE","timestamp":17}'),
    (at("00:01:00", NEXT), b'{"user_id":"u1","amount":"1","timestamp":""}'),
    (at("00:02:00", NEXT), b"[]"),
    (at("00:03:00", NEXT), None),
    (at("00:04:00", NEXT), b'{"amount":"2","timestamp":'),
    (at("00:05:00", NEXT), b'{"amount":'),
]


def plain(value):
    return value.astimezone(UTC) if isinstance(value, dt.datetime) else value


def rows(df):
    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=repr)


def expect(df, *want):
    assert rows(df) == sorted(want, key=repr)


def land(spark, folder, messages):
    """A landed topic in which every message lies twice."""
    once = [(0, i, when, text and bytearray(text)) for i, (when, text) in enumerate(messages)]
    spark.createDataFrame(once * 2, TOPIC).write.parquet(f"{folder}/tx_topic.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = land(spark, tmp_path_factory.mktemp("tables"), MESSAGES)
    history = [("u1", at("09:00:00"), [], []), ("U1", at("09:00:00"), [], [])]
    spark.createDataFrame(history, topic.SNAPSHOT_SCHEMA).write.parquet(f"{folder}/user_history.parquet")
    return folder


def test_lateness(spark, base):
    expect(topic.late_arrival_report(spark, base), (at("10:00:00"), 4, 1, 1, 301.0, -61.0), (at("11:00:00"), 3, 0, 0, 300.0, -60.0))
    expect(topic.ingest_lag_quantiles(spark, base), (DAY, 7, 60.0, 301.0, 301.0, 301.0))


def test_producer_health(spark, base):
    first = {"bad_timestamp": "00:00:00", "bad_amount": "00:01:00", "not_object": "00:02:00", "null_value": "00:03:00"}
    alone = [(NEXT, error, 1, at(clock, NEXT), at(clock, NEXT)) for error, clock in first.items()]
    expect(topic.rejected_by_error(spark, base), *alone, (NEXT, "invalid_json", 2, at("00:04:00", NEXT), at("00:05:00", NEXT)))
    ten = at("10:00:00")
    expect(
        topic.payload_field_census(spark, base),
        ("transaction_id", "string", 7, ten), ("transaction_id", "null", 1, at("10:02:00")),
        ("user_id", "string", 6, ten), ("user_id", "null", 1, at("10:01:00")), ("user_id", "number", 1, at("10:02:00")),
        ("amount", "number", 8, ten), ("amount", "string", 1, at("00:01:00", NEXT)),
        ("country", "string", 6, ten), ("country", "null", 1, at("11:00:00")),
        ("timestamp", "string", 8, ten), ("timestamp", "number", 1, at("00:00:00", NEXT)),
        ("note", "object", 1, at("11:02:00")),
    )
    expect(topic.timestamp_format_census(spark, base), ("iso_utc", 5, 5), ("iso_offset", 1, 1), ("iso_no_zone", 1, 1), ("number", 1, 0), ("other", 1, 0))
    expect(topic.user_id_form_counts(spark, base), ("string", 2, 1), ("null", 1, 1), ("number", 1, 1), ("digits", 1, 1), ("padded", 1, 1), ("absent", 1, 1))
    expect(topic.country_code_audit(spark, base), ("de", 1, 1, False), (" xx ", 1, 1, True), ("", 1, 1, False), (None, 2, 2, False))


def test_repeated_ids(spark, base):
    firsts = topic.dedup_transactions(spark, base).select("transaction_id", "kafka_offset", "copies")
    expect(firsts, ("a", 0, 3), (None, 3, 1), ("b", 4, 1), ("A", 5, 1), ("c", 6, 1))
    expect(topic.duplicate_transaction_ids(spark, base), ("a", 3, 2, 2, at("10:00:00"), at("10:01:00")))


def test_senders(spark, base):
    heavy = [
        ("u1", 2, 2 / 7, at("10:00:00"), at("10:00:10")), (None, 2, 2 / 7, at("10:01:00"), at("11:02:00")), ("17", 2, 2 / 7, at("10:02:00"), at("11:00:00")),
    ]
    expect(topic.heavy_hitter_users(spark, base), *heavy, (" u1", 1, 1 / 7, at("11:01:00"), at("11:01:00")))
    expect(topic.heavy_hitter_users(spark, base, min_share=2 / 7), *heavy)
    expect(topic.new_users_since_snapshot(spark, base), ("17", 2, at("10:02:00"), 1), (" u1", 1, at("11:01:00"), 0))


def test_velocity_by_arrival(spark, tmp_path):
    """Messages without a usable time count too; one that came exactly five minutes ago does not."""
    clocks = ["10:58:00", "10:58:00", "10:59:00", "11:00:00", "11:01:00", "11:02:00", "11:03:00"]
    sent = [(at(c), b'{"user_id":"v","timestamp":"soon"}' if i % 2 else b'{"user_id":"v","timestamp":"2026-02-03T10:00:00Z"}') for i, c in enumerate(clocks)]
    folder = land(spark, tmp_path, [*sent, (at("11:03:00"), b'{"user_id":"v","amount":"1","timestamp":"soon"}')])
    found = topic.velocity_by_arrival_time(spark, folder).select("kafka_offset", "trailing_count", "flag")
    expect(found, *[(i, n, n > 5) for i, n in enumerate([1, 2, 3, 4, 5, 6, 5])])


def test_disagreements_and_rejected_archive_rows(spark, tmp_path):
    burst = [(f"b{i}", "v", 5.0, "DE", f"2026-02-03T10:00:0{i}Z") for i in range(6)]
    endless, cut, same, late = ("n", "u", math.inf, "XX", "2026-02-03T10:00:00Z"), ("c", "u", 4000.5, "DE", "2026-02-03T10:00:00Z"), \
        ("s", "w", 4000.0, "DE", "2026-02-03T10:00:00Z"), ("t", "u", 1.0, "YY", "noon")
    form = "transaction_id string, user_id string, amount double, country string, timestamp string"
    spark.createDataFrame([*burst, endless, cut, same, late], form).write.parquet(str(tmp_path / "tx_archive.parquet"))
    expect(
        archive.compare_profiles(spark, str(tmp_path)),
        (*burst[5], ["HIGH_VELOCITY"], [None, None, None], ["HIGH_VELOCITY"], []),
        (*endless, None, ["HIGH_VALUE", "RISK_COUNTRY", None], [], ["HIGH_VALUE", "RISK_COUNTRY"]),
        (*cut, [], [None, None, "ROUND_AMOUNT"], [], ["ROUND_AMOUNT"]),
        (*late, None, [None, "RISK_COUNTRY", None], [], ["RISK_COUNTRY"]),
    )
    expect(archive.archive_quarantine(spark, str(tmp_path)), (*endless, "non_finite_amount"), (*late, "bad_timestamp"))


ISO = re.compile(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", re.ASCII)


def delay(alert, text):
    """Seconds from the transaction's own time to its alert, if it has a usable time."""
    if text is None or not ISO.fullmatch(text):
        return None
    try:
        sent = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return (plain(alert.detected_at) - (sent if sent.tzinfo else sent.replace(tzinfo=UTC))) / dt.timedelta(seconds=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alert_reports(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    found = alerts.alert_dedup(spark, base).collect()
    texts = {(r.kafka_partition, r.kafka_offset): r.timestamp for r in alerts.decode_alerts(spark, base).collect()}
    counts, lags, users, wrong = {}, {}, {}, []
    for a in found:
        group = plain(a.detected_at).date(), a.profile
        for label in {*a.labels, "ALL"}:
            counts[*group, label] = counts.get((*group, label), 0) + 1
        lags.setdefault(group, []).append(delay(a, texts[a.kafka_partition, a.kafka_offset]))
        users.setdefault(a.user_id, []).append(a)
        amount = (a.amount or 0.0) if a.profile == "full" else a.amount
        whole = amount if a.profile == "full" or amount is None else float(int(amount))
        tests = [amount is not None and amount >= 5000, a.country in ("XX", "YY", "ZZ"), amount is not None and amount > 3000 and whole % 1000 == 0]
        labels = ("HIGH_VALUE", "RISK_COUNTRY", "ROUND_AMOUNT")
        expected, reported = [x for x, fires in zip(labels, tests) if fires], [x for x in a.labels if x in labels]
        if expected != reported:
            wrong.append((a.kafka_partition, a.kafka_offset, a.profile, a.transaction_id, a.amount, a.country, expected, reported))
    expect(alerts.alert_reason_counts(spark, base), *[(*k, n) for k, n in counts.items()])
    expect(alerts.alert_recheck(spark, base), *wrong)
    want = []
    for group, values in lags.items():
        timed = sorted(v for v in values if v is not None)
        ranks = [timed[math.ceil(q * len(timed)) - 1] if timed else None for q in (0.5, 0.99, 1)]
        want.append((*group, len(values), len(timed), *ranks))
    expect(alerts.alert_detection_lag(spark, base), *want)
    expect(alerts.alert_user_summary(spark, base), *[
        (u, len(own), len({a.transaction_id for a in own} - {None}), len({plain(a.detected_at).date() for a in own}),
         min(plain(a.detected_at) for a in own), max(plain(a.detected_at) for a in own), sorted({a.profile for a in own}))
        for u, own in users.items()
    ])
