"""Wire formats: exact round trips and the alert log line."""

import json
import math
import os

from pyspark.sql import functions as F

from txscreen.plans import archive
from txscreen.sinks.messages import alert_lines


def _key(values):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in values)


def test_transaction_messages_round_trip(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_dir, folder)
        src = spark.read.parquet(os.path.join(base, "tx_archive.parquet"))
        finite = src.where(F.col("amount").isNull() | ~(F.isnan("amount") | (F.abs("amount") == float("inf"))))
        back = archive.publish_transactions(spark, base).select(
            F.from_json("value", "transaction_id string, user_id string, amount double, country string, timestamp string").alias("t")
        ).select("t.*")
        assert sorted(map(_key, back.collect()), key=repr) == sorted(map(_key, finite.collect()), key=repr)
        keys = [list(json.loads(r.value)) for r in archive.publish_transactions(spark, base).limit(50).collect()]
        assert all(k == [c for c in ("transaction_id", "user_id", "amount", "country", "timestamp") if c in k] for k in keys)


def test_full_alert_messages(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    alerts = archive.detect_full_archive(spark, base).collect()
    msgs = [json.loads(r.value) for r in archive.publish_alerts_full(spark, base).collect()]
    assert sorted((m.get("transaction_id"), tuple(m["reasons"])) for m in msgs) == sorted(
        (a.transaction_id, tuple(a.reasons)) for a in alerts
    )
    assert all(m["detected_at"] == "2026-03-01T00:00:00.000000Z" for m in msgs)
    assert all(None not in m.values() for m in msgs)


def test_stateless_alert_messages(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    msgs = [json.loads(r.value) for r in archive.publish_alerts_stateless(spark, base).collect()]
    assert msgs and all(
        list(m) == ["transaction_id", "user_id", "amount", "country", "timestamp", "reasons", "detected_at"] for m in msgs
    )
    assert all(len(m["reasons"]) == 3 and m["detected_at"] == "2026-03-01 00:00:00.000" for m in msgs)


def test_alert_log_line(spark):
    df = spark.createDataFrame(
        [("7A0C55E1B2D94F03", ["HIGH_VALUE", "ROUND_AMOUNT"]), (None, ["RISK_COUNTRY"])],
        "transaction_id string, reasons array<string>",
    )
    lines = sorted(r.line for r in alert_lines(df).collect())
    assert lines == [
        "FLINK ALERT: 7A0C55E1B2D94F03 - ['HIGH_VALUE', 'ROUND_AMOUNT']",
        "FLINK ALERT: None - ['RISK_COUNTRY']",
    ]


def test_stream_alert_message_keeps_extras_and_omits_nulls(spark):
    import datetime as dt

    from txscreen.sinks.messages import full_alert_messages_with_extras

    df = spark.createDataFrame(
        [("T1", None, 6000.0, "XX", None, ["HIGH_VALUE"], {"merchant": '"Café"', "device": '{"a":[1,2]}'},
          dt.datetime(2026, 3, 1))],
        "transaction_id string, user_id string, amount double, country string, timestamp string, "
        "reasons array<string>, extras map<string,string>, detected_at timestamp",
    )
    (msg,) = [json.loads(r.value) for r in full_alert_messages_with_extras(df).collect()]
    assert msg == {
        "merchant": "Café",
        "device": {"a": [1, 2]},
        "transaction_id": "T1",
        "amount": 6000.0,
        "country": "XX",
        "reasons": ["HIGH_VALUE"],
        "detected_at": "2026-03-01T00:00:00.000000Z",
    }
