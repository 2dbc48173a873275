"""Payloads, table writes and streams at their edges."""

import datetime as dt

from txscreen.sources.topic import decode_transactions, quarantine_records
from txscreen.sinks.tables import read_table, replace_table
from txscreen.streaming import jobs

GOOD = '{"transaction_id":"a","user_id":"u","amount":%s,"country":"PT","timestamp":"2026-03-02T10:00:00Z"}'
AT = dt.datetime(2026, 3, 2, 10)


def topic(spark, rows):
    return spark.createDataFrame([(p, o, t, bytearray(v, "utf-8")) for p, o, t, v in rows], jobs.TOPIC_SCHEMA)


def test_only_one_whole_value_is_accepted(spark):
    payloads = [GOOD % 5, GOOD % 5 + "]", GOOD % 5 + "] x", GOOD % 5 + ", 1", GOOD % "1e400", " " + GOOD % 7 + " ", ""]
    raw = topic(spark, [(0, i, AT, p) for i, p in enumerate(payloads)])
    assert sorted(r.kafka_offset for r in decode_transactions(raw).collect()) == [0, 5]
    errors = {r.kafka_offset: r.error for r in quarantine_records(raw).collect()}
    assert errors == {1: "invalid_json", 2: "invalid_json", 3: "invalid_json", 4: "bad_amount", 6: "invalid_json"}


def test_unfinished_version_leaves_the_table_as_it_was(spark, tmp_path):
    base = str(tmp_path / "table")
    replace_table(spark.range(100), base)
    unfinished = tmp_path / "table" / "v=00000001"
    unfinished.mkdir()
    (unfinished / "part-0").write_text("half a file")
    assert read_table(spark, base).count() == 100
    replace_table(spark.range(3), base)
    assert read_table(spark, base).count() == 3


def test_lagging_partition_loses_nothing_across_restarts(spark, tmp_path):
    """Partition 1 lands hours behind; alerts and rejected messages add up to what was sent."""
    source, out = str(tmp_path / "topic"), str(tmp_path / "out")
    runs = [
        [(0, 0, AT, GOOD % 6000), (0, 1, AT + dt.timedelta(hours=5), GOOD % 7000)],
        [(1, 0, AT - dt.timedelta(hours=4), GOOD % 8000), (0, 1, AT + dt.timedelta(hours=5), GOOD % 7000)],
        [(1, 1, AT - dt.timedelta(hours=3), "{"), (1, 2, AT - dt.timedelta(hours=3), GOOD % 9000)],
    ]
    for rows in runs:
        topic(spark, rows).coalesce(1).write.mode("append").parquet(source)
        for start, name in ((jobs.start_full_stream, "full"), (jobs.start_stateless_stream, "stateless")):
            stream = jobs.read_topic_files(spark, source)
            start(stream, f"{out}/{name}", f"{out}/{name}-checkpoint").awaitTermination()
    for name in ("full", "stateless"):
        alerts = [(r.kafka_partition, r.kafka_offset) for r in jobs.read_output(spark, f"{out}/{name}", "alerts").collect()]
        rejected = [(r.kafka_partition, r.kafka_offset) for r in jobs.read_output(spark, f"{out}/{name}", "rejected").collect()]
        assert sorted(alerts) == [(0, 0), (0, 1), (1, 0), (1, 2)]
        assert rejected == [(1, 1)]
