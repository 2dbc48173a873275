"""Tables that repeated jobs extend: stops, late arrivals and bounded reading."""

import os

import pytest
from pyspark.sql import functions as F

from txscreen.plans import topic
from txscreen.sinks import increments


def test_changes_add_up_over_many_increments(spark, tmp_path):
    base, schema, want = str(tmp_path / "table"), "k bigint, v bigint", {}
    for number in range(45):
        known = increments.increments_before(spark, base, number, schema)
        rows = [(number % 7, number), (100 + number // 9, number)]
        want |= dict(rows)
        increments.write_changed(spark.createDataFrame(rows, schema).coalesce(1), known, base, number, ["k"])
    assert increments.next_increment(spark, base) == 45
    read = increments.increments_before(spark, base, 45, schema)
    assert dict(map(tuple, increments.newest(read, ["k"]).collect())) == want
    assert read.select(increments.NUMBER).distinct().count() == 5


@pytest.fixture
def growing(spark, data_dir, tmp_path):
    """A topic of which a part has landed, and a function that lands the rest."""
    source, base = os.path.join(data_dir, "sf0.001"), str(tmp_path / "base")
    rows = spark.read.parquet(os.path.join(source, "tx_topic.parquet"))
    late = F.col("kafka_offset") % 10 < 3
    spark.read.parquet(os.path.join(source, "user_history.parquet")).write.parquet(f"{base}/user_history.parquet")
    rows.where(~late).write.parquet(f"{base}/tx_topic.parquet")
    return source, base, lambda: rows.where(late).write.mode("append").parquet(f"{base}/tx_topic.parquet")


def amounts(snapshot):
    return {r.user_id: sorted(r.amounts) for r in snapshot.collect()}


def test_messages_that_land_during_a_run_are_merged_by_the_next(spark, growing, tmp_path, monkeypatch):
    source, base, land = growing
    merge = topic.merge_snapshot
    monkeypatch.setattr(topic, "merge_snapshot", lambda *args: (land(), merge(*args))[1])
    first = topic.update_snapshot_table(spark, base, str(tmp_path / "snapshot"))
    monkeypatch.undo()
    before = first.select(F.sum(F.size("amounts"))).first()[0]
    second = topic.update_snapshot_table(spark, base, str(tmp_path / "snapshot"))
    want = amounts(topic.user_history_merge(spark, source))
    assert amounts(second) == want
    assert before < sum(map(len, want.values()))


@pytest.mark.parametrize("table", ["as_of", "offsets"])
def test_a_stop_between_the_steps_merges_nothing_twice(spark, growing, tmp_path, monkeypatch, table):
    source, base, land = growing
    target, place = str(tmp_path / "snapshot"), topic.increment_path
    topic.update_snapshot_table(spark, base, target)
    land()

    def stop(folder, number):
        if folder.endswith(table):
            raise InterruptedError(table)
        return place(folder, number)

    monkeypatch.setattr(topic, "increment_path", stop)
    with pytest.raises(InterruptedError):
        topic.update_snapshot_table(spark, base, target)
    monkeypatch.undo()
    want = amounts(topic.user_history_merge(spark, source))
    for _ in range(2):
        assert amounts(topic.update_snapshot_table(spark, base, target)) == want


def test_loads_write_only_new_rows_and_keep_what_does_not_decode(spark, growing, tmp_path):
    source, base, land = growing
    table = str(tmp_path / "archive")
    first = topic.topic_to_archive_load(spark, base, table).count()
    land()
    both = topic.topic_to_archive_load(spark, base, table)
    again = topic.topic_to_archive_load(spark, base, table)
    sizes = [spark.read.parquet(increments.increment_path(f"{table}/rows", i)).count() if i < 2 else 0 for i in range(3)]
    assert sizes[0] == first and sum(sizes) == both.count() == again.count()
    whole = topic.topic_to_archive_load(spark, source)
    assert again.exceptAll(whole).count() == whole.exceptAll(again).count() == 0
    rejected = spark.read.parquet(f"{table}/rejected")
    keys = topic.source_replay(spark, source).select("kafka_partition", "kafka_offset")
    assert rejected.count() + again.count() == keys.count() and rejected.where("error IS NULL OR kafka_ts IS NULL").count() == 0


def test_an_empty_topic_loads_as_an_empty_table(spark, growing, tmp_path):
    source, _, _ = growing
    base = str(tmp_path / "empty")
    spark.read.parquet(os.path.join(source, "tx_topic.parquet")).limit(0).write.parquet(f"{base}/tx_topic.parquet")
    for _ in range(2):
        assert topic.topic_to_archive_load(spark, base, str(tmp_path / "archive")).count() == 0
