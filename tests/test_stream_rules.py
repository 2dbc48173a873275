"""Own rules, dated settings and publishing in the five-rule stream.

Topic payloads built here are made up for the test.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from txscreen.config import RuleConfig
from txscreen.operators.carried import CARRIED, HISTORY_SCHEMA, history_after
from txscreen.plans import streams, topic
from txscreen.plans.detect import evaluate_arrivals
from txscreen.streaming import jobs

KEY = ["kafka_partition", "kafka_offset"]
START = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def message(offset, **fields):
    at = START + dt.timedelta(seconds=offset)
    payload = {"transaction_id": f"T{offset}", "user_id": "u", "amount": 10.0, "country": "PT",
               "timestamp": at.strftime("%Y-%m-%dT%H:%M:%SZ")} | fields
    return 0, offset, at, bytearray(json.dumps({k: v for k, v in payload.items() if v != "absent"}).encode())


def land(spark, folder, rows):
    spark.createDataFrame(rows, jobs.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def reasons_of(rows):
    return {r.kafka_offset: r.reasons for r in rows}


def by_message(df):
    return {(r.kafka_partition, r.kafka_offset): r.reasons for r in df.collect()}


def test_own_rules_are_the_same_in_stream_and_table(spark, tmp_path):
    rows = [message(0, amount=-5, country="XX"), message(1, country=""), message(2, amount="absent", country=None),
            message(3), message(4, amount=6000)]
    land(spark, str(tmp_path / "topic"), rows)
    rules = [*streams.EXTRA_RULES, ("SMALL", F.col("amount") <= 0), ("NEVER", F.lit(None).cast("boolean"))]
    streams.run_full_stream(spark, str(tmp_path / "topic"), str(tmp_path / "job"), extra_rules=rules)
    alerts = streams.full_stream_alerts(spark, str(tmp_path / "job")).collect()
    assert reasons_of(alerts) == {
        0: ["RISK_COUNTRY", "REFUND", "SMALL"], 1: ["NO_COUNTRY"], 2: ["NO_COUNTRY", "SMALL"],
        4: ["HIGH_VALUE", "ROUND_AMOUNT"],
    }
    assert {r.kafka_offset: r.amount for r in alerts} == {0: -5.0, 1: 10.0, 2: None, 4: 6000.0}
    accepted = topic.T.decode_transactions(spark.createDataFrame(rows, jobs.TOPIC_SCHEMA))
    table = evaluate_arrivals(accepted, extra_rules=rules).where(F.size("reasons") > 0)
    assert reasons_of(table.collect()) == reasons_of(alerts)


def test_own_rules_leave_the_built_in_labels_alone(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    plain = by_message(streams.detect_full_stream(spark, base))
    assert by_message(streams.detect_custom_rules(spark, base, extra_rules=())) == plain
    more = by_message(streams.detect_custom_rules(spark, base))
    own = {label for label, _ in streams.EXTRA_RULES}
    assert {k: kept for k, v in more.items() if (kept := [x for x in v if x not in own])} == plain


def test_settings_change_without_a_break_in_history(spark, tmp_path):
    change = START + dt.timedelta(seconds=6)
    wide = RuleConfig(high_value=50.0, velocity_window_seconds=600, velocity_max_count=7, risk_countries=("PT",))
    # Two batches; the second begins after the change and needs seven times from before it.
    rows = [message(i, user_id="a") for i in range(6)] + [message(i, user_id="a", country="ES") for i in range(6, 12)]
    for part in (rows[:8], rows[8:]):
        land(spark, str(tmp_path / "topic"), part)
        streams.run_full_stream(spark, str(tmp_path / "topic"), str(tmp_path / "job"), dated_rules=[(change, wide)])
    got = reasons_of(streams.full_stream_alerts(spark, str(tmp_path / "job")).collect())
    assert got == {5: ["HIGH_VELOCITY"], **{i: ["HIGH_VELOCITY"] for i in range(7, 12)}}


def test_first_settings_alone_change_nothing(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    dated = streams.detect_dated_settings(spark, base, settings=streams.DATED_RULES[:1])
    assert by_message(dated) == by_message(streams.detect_full_stream(spark, base))
    assert dated.select(F.year("valid_from")).distinct().collect() == [(1970,)]


def test_failing_receiver_gets_every_alert_in_the_end(spark, tmp_path):
    source, job = str(tmp_path / "topic"), str(tmp_path / "job")
    received, calls = [], []

    def receive(messages, batch_id):
        calls.append(batch_id)
        for i, row in enumerate(messages.orderBy(*KEY).collect()):
            if len(calls) == 2 and i == 1:
                raise ConnectionError("the receiver went away")
            received.append(row)

    land(spark, source, [message(0, amount=7000), message(1)])
    streams.run_full_stream(spark, source, job, publish=receive)
    odd = {"note": None, "user_id": 48213, "device": {"os": ["a", 1.5]}, "reasons": ["OLD"], "detected_at": 3, "country": "absent"}
    land(spark, source, [message(2, amount=8000, **odd), message(3, amount=9000), message(4, country="XX")])
    with pytest.raises(Exception, match="the receiver went away"):
        streams.run_full_stream(spark, source, job, publish=receive)
    streams.run_full_stream(spark, source, job, publish=receive)
    assert sorted({r.kafka_offset for r in received}) == [0, 2, 3, 4]
    assert [r.kafka_offset for r in received].count(0) == 1
    sent = json.loads(next(r.value for r in received if r.kafka_offset == 2))
    assert sent.pop("detected_at").endswith("Z")
    assert sent == {"transaction_id": "T2", "user_id": 48213, "amount": 8000, "timestamp": "2026-03-02T12:00:02Z",
                    "note": None, "device": {"os": ["a", 1.5]}, "reasons": ["HIGH_VALUE", "ROUND_AMOUNT"]}
    assert streams.full_stream_alerts(spark, job).count() == 4


def test_published_messages_match_the_alerts(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    columns = [*KEY, "transaction_id", "reasons"]
    got = streams.publish_alerts_stream(spark, base).select(*columns).collect()
    assert sorted(got, key=repr) == sorted(streams.detect_full_stream(spark, base).select(*columns).collect(), key=repr)


def test_batches_equal_one_run_and_keep_little(spark):
    """One user sends two thirds of all messages, nobody the rest; four batches give what one gives."""
    rows = [message(i * 40 % 997, user_id="hot" if i % 3 else None, amount=float(i * i % 211)) for i in range(400)]
    whole = topic.T.decode_transactions(spark.createDataFrame(rows, jobs.TOPIC_SCHEMA))
    rows.sort(key=lambda r: r[2])
    history, got = spark.createDataFrame([], HISTORY_SCHEMA), {}
    for k in range(0, 400, 100):
        part = topic.T.decode_transactions(spark.createDataFrame(rows[k : k + 100], jobs.TOPIC_SCHEMA))
        judged = evaluate_arrivals(part, history=history)
        got |= reasons_of(r for r in judged.collect() if not r[CARRIED])
        history = spark.createDataFrame(history_after(judged, [RuleConfig()]).collect(), HISTORY_SCHEMA)
    assert got == reasons_of(evaluate_arrivals(whole).collect())
    assert {r.user_id: (len(r.times), len(r.amounts)) for r in history.collect()} == {"hot": (5, 4), None: (5, 4)}


def test_velocity_with_a_lateness_bound_goes_on_from_batch_to_batch(spark, tmp_path):
    """Late messages count what is still within their window; too late ones are dropped, copies count once."""
    source, job = str(tmp_path / "topic"), str(tmp_path / "job")

    def at(offset, seconds, **fields):
        return message(offset, timestamp=(START + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ"), **fields)

    def run(*rows):
        land(spark, source, rows)
        stream = jobs.read_topic_files(spark, source)
        jobs.start_watermarked_velocity(stream, f"{job}/out", f"{job}/checkpoint").awaitTermination()
        return {r.kafka_offset: r.trailing_count for r in jobs.read_output(spark, f"{job}/out", "velocity").collect()}

    first = [at(0, 0), at(1, 100), at(2, 100), at(3, 900), at(4, 900, user_id=None), at(5, 0, amount="much")]
    assert run(*first) == {0: 1, 1: 2, 2: 3, 3: 1, 4: 1}
    # The watermark is now at 300 seconds. Offset 1 lands again.
    assert run(at(6, 300), at(7, 301), at(8, 399), at(9, 1000), at(10, 900), first[1]) == {
        0: 1, 1: 2, 2: 3, 3: 1, 4: 1, 7: 3, 8: 4, 9: 3, 10: 2}
    kept = spark.read.parquet(f"{job}/out/recent/batch=000000000001")
    assert {r.kafka_offset for r in kept.collect()} == {3, 4, 7, 8, 9, 10}


def test_alerts_without_unknown_fields_are_the_same_alerts(spark, tmp_path):
    rows = [message(0, amount=7000, note="x"), message(1), message(2, country="XX")]
    land(spark, str(tmp_path / "tx_topic.parquet"), [*rows, rows[0], rows[2]])
    with_fields = topic.topic_alerts_arrival_order(spark, str(tmp_path))
    without = topic.topic_alerts_arrival_order(spark, str(tmp_path), extras=False)
    assert without.columns == [c for c in with_fields.columns if c != "extras"]
    assert by_message(without) == by_message(with_fields) and without.count() == 2
