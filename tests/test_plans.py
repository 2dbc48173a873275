"""Physical plan properties: shuffles and Python stay where they belong."""

import os

from txscreen.operators.carried import HISTORY_SCHEMA
from txscreen.plans.detect import evaluate_arrivals, evaluate_full_archive
from txscreen.session import short_scans
from txscreen.sources.topic import decode_transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_full_detector_batch_plan(spark, data_dir):
    tx = spark.read.parquet(os.path.join(data_dir, "sf0.001", "tx_archive.parquet"))
    plan = _plan(evaluate_full_archive(tx))
    assert "Python" not in plan and "Pandas" not in plan
    # Full rows move once, hashed on (user, slice). The rising-amount carry moves only the last rows of
    # each slice, which are chosen before the exchange.
    assert plan.count("REPARTITION_BY_COL") == 1
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("Exchange hashpartitioning(_hist_ukey") >= 1


def test_decoding_tells_field_types_without_patterns(spark, data_dir):
    topic = spark.read.parquet(os.path.join(data_dir, "sf0.001", "tx_topic.parquet"))
    assert "regexp_extract" not in _plan(decode_transactions(topic))


def test_decoding_takes_the_fields_from_the_parse_together(spark, data_dir):
    topic = spark.read.parquet(os.path.join(data_dir, "sf0.001", "tx_topic.parquet"))
    plan = _plan(decode_transactions(topic))
    assert "$.user_id" not in plan and "$.amount" not in plan


def test_arrivals_are_judged_in_two_passes_over_a_user(spark, data_dir):
    """One pass drops copies and one judges; four more prepare the slices of busy users."""
    topic = spark.read.parquet(os.path.join(data_dir, "sf0.001", "tx_topic.parquet"))
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    judged = evaluate_arrivals(decode_transactions(topic), history=history, dedup=("kafka_partition", "kafka_offset"))
    assert _plan(judged).count("Window [") == 2 + 4


def test_scans_form_several_tasks_for_each_core(spark):
    name = "spark.sql.files.minPartitionNum"
    spark.conf.unset(name)
    short_scans(spark)
    assert int(spark.conf.get(name)) > spark.sparkContext.defaultParallelism
    spark.conf.set(name, "3")
    short_scans(spark)
    assert spark.conf.get(name) == "3"
    spark.conf.unset(name)
