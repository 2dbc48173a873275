"""Lower offsets that land later are neither backlog nor merged yet."""

import os

from pyspark.sql import functions as F

from txscreen.operators.offsets import SLOT, offset_ranges, outside
from txscreen.plans import topic
from txscreen.streaming import jobs


def test_ranges_join_and_keep_gaps(spark):
    def messages(*offsets):
        return spark.createDataFrame([(0, o) for o in offsets], "kafka_partition int, kafka_offset long")

    first = offset_ranges(messages(3, 4, 4, 9, SLOT - 1, SLOT))
    both = offset_ranges(messages(5, 8, 1), first)
    assert sorted((r["first"], r["last"]) for r in both.collect()) == [(1, 1), (3, 5), (8, 9), (SLOT - 1, SLOT - 1), (SLOT, SLOT)]
    assert sorted(r.kafka_offset for r in outside(messages(1, 2, 3, 5, 7, 9, SLOT, SLOT + 1), both).collect()) == [2, 7, SLOT + 1]


def test_live_start_keeps_late_lower_offsets(spark, data_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "tx_topic.parquet"))
    late = F.col("kafka_offset") % 10 < 3
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    rows.where(~late).write.parquet(landing)

    def run():
        stream = spark.readStream.schema(jobs.TOPIC_SCHEMA).parquet(landing)
        live = jobs.live_marker_filter(spark, stream, spark.read.parquet(landing), str(tmp_path / "since"))
        query = live.writeStream.format("parquet").option("path", out).option("checkpointLocation", str(tmp_path / "checkpoint"))
        query.trigger(availableNow=True).start().awaitTermination()
        return spark.read.schema(jobs.TOPIC_SCHEMA).parquet(out).count()

    assert run() == 0
    rows.where(late).write.mode("append").parquet(landing)
    assert run() == rows.where(late).count() > 0


def test_snapshot_merges_late_lower_offsets(spark, data_dir, tmp_path):
    source, base = os.path.join(data_dir, "sf0.001"), str(tmp_path / "base")
    rows = spark.read.parquet(os.path.join(source, "tx_topic.parquet"))
    late = F.col("kafka_offset") % 10 < 3
    spark.read.parquet(os.path.join(source, "user_history.parquet")).write.parquet(f"{base}/user_history.parquet")
    rows.where(~late).write.parquet(f"{base}/tx_topic.parquet")
    topic.update_snapshot_table(spark, base, str(tmp_path / "snapshot"))
    rows.where(late).write.mode("append").parquet(f"{base}/tx_topic.parquet")
    merged = topic.update_snapshot_table(spark, base, str(tmp_path / "snapshot"))
    amounts = {r.user_id: sorted(r.amounts) for r in merged.collect()}
    assert amounts == {r.user_id: sorted(r.amounts) for r in topic.user_history_merge(spark, source).collect()}
