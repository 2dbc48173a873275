"""Laws the topic jobs promise, on the smallest and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from txscreen.plans import topic


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accepted_plus_rejected_is_every_message(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    keys = ["kafka_partition", "kafka_offset"]
    accepted = topic.decode_transactions(spark, base).select(*keys)
    rejected = topic.quarantine_records(spark, base).select(*keys)
    everything = topic.source_replay(spark, base).select(*keys)
    assert accepted.join(rejected, keys).count() == 0
    assert accepted.unionByName(rejected).exceptAll(everything).count() == 0
    assert everything.exceptAll(accepted.unionByName(rejected)).count() == 0
    assert everything.count() == everything.distinct().count()


def test_archive_load_is_idempotent(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    table = str(tmp_path / "archive")
    first = topic.topic_to_archive_load(spark, base, table_dir=table).count()
    second = topic.topic_to_archive_load(spark, base, table_dir=table)
    assert second.count() == first
    assert second.select("kafka_partition", "kafka_offset").distinct().count() == first


def test_alert_upsert_never_duplicates(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    table = topic.alert_table_upsert(spark, base, table_dir=str(tmp_path / "alerts"), runs=3)
    keys = table.select("kafka_partition", "kafka_offset")
    assert keys.count() == keys.distinct().count()
    once = topic.topic_alerts_arrival_order(spark, base).select("kafka_partition", "kafka_offset", "reasons")
    assert table.select("kafka_partition", "kafka_offset", "reasons").exceptAll(once).count() == 0
    assert once.count() == table.count()
    assert table.select(F.countDistinct("detected_at")).first()[0] == 1
