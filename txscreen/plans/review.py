"""Jobs for analysts who review the five-rule screening of the topic.

They judge messages in event-time order, as the topic backfill does, and show
what lies behind an alert, what malformed messages would have raised, and which
alerts never arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.config import DEFAULT_EXEC, DEFAULT_RULES, ExecConfig, RuleConfig
from txscreen.operators.reasons import filter_suspicious
from txscreen.plans.detect import evaluate_full
from txscreen.plans.topic import tx_topic
from txscreen.session import new_run_dir, stage
from txscreen.sources import topic as T
from txscreen.sources.repairs import repaired_transactions

EVENT_ORDER = ("transaction_id", *T.KAFKA_KEY)
# What an alert tells about its transaction, whoever sent it.
ALERT_FIELDS = ("transaction_id", "user_id", "amount", "country", "timestamp")


def alert_evidence(spark: SparkSession, base_dir: str, cfg: RuleConfig = DEFAULT_RULES,
                   exec_cfg: ExecConfig = DEFAULT_EXEC) -> DataFrame:
    """Each five-rule alert with the burst it belongs to and the amounts it was compared with.

    The evidence is what the rules themselves counted, kept from the same pass.
    """
    accepted = T.classify_transactions(tx_topic(spark, base_dir)).where(F.col("error").isNull())
    messages = stage(accepted.select(*T.DECODED_COLUMNS), "topic-evidence-input")
    judged = evaluate_full(messages, cfg, exec_cfg, order=EVENT_ORDER, dedup=T.KAFKA_KEY, evidence=True)
    earlier = F.slice("last_amounts", 1, F.size("last_amounts") - 1)
    found = filter_suspicious(judged, "full").withColumn("previous_amounts", earlier)
    total = F.aggregate("previous_amounts", F.lit(0.0), lambda acc, x: acc + x)
    return found.select(
        *T.KAFKA_KEY, "transaction_id", "user_id", "event_time", "amount", "reasons",
        F.col("trailing_count").cast("long").alias("window_count"), "window_start", "previous_amounts",
        F.when(F.size("previous_amounts") > 0, total / F.size("previous_amounts")).alias("previous_mean"),
    )


def detect_with_repairs(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        cfg: RuleConfig = DEFAULT_RULES, exec_cfg: ExecConfig = DEFAULT_EXEC) -> DataFrame:
    """Screen the topic with malformed messages repaired where their meaning is plain.

    Repaired messages join the histories of all others.  Those that stay
    rejected are written to the table ``rejected`` under ``out_dir`` (by default
    a fresh folder of the shared folder).
    """
    messages = stage(repaired_transactions(tx_topic(spark, base_dir)), "topic-repaired")
    rejected = messages.where(F.col("error").isNotNull()).dropDuplicates(list(T.KAFKA_KEY))
    rejected.select(*T.KAFKA_KEY, "kafka_ts", "value_text", "error").write.parquet(
        f"{out_dir or new_run_dir(spark, 'repaired-screening')}/rejected"
    )
    screened = messages.where(F.col("error").isNull()).drop("error", "value_text")
    judged = evaluate_full(screened, cfg, exec_cfg, order=EVENT_ORDER, dedup=T.KAFKA_KEY)
    return filter_suspicious(judged, "full").select(
        *T.KAFKA_KEY, "transaction_id", "user_id", "amount", "country", "event_time", "reasons", "repairs"
    )


def delivery_differences(expected: DataFrame, received: DataFrame) -> DataFrame:
    """Lost, repeated and stray alerts: where the numbers expected and received differ.

    Received alerts do not say which message they came from, so alerts are
    matched by the five transaction fields; missing values match each other.
    Both sides are counted in one aggregation, so an alert sent over and over
    is summed before it is moved.
    """
    sides = expected.select(*ALERT_FIELDS, F.lit(1).alias("e"), F.lit(0).alias("r")).unionByName(
        received.select(*ALERT_FIELDS, F.lit(0).alias("e"), F.lit(1).alias("r"))
    )
    counts = sides.groupBy(*ALERT_FIELDS).agg(F.sum("e").alias("expected"), F.sum("r").alias("received"))
    status = (
        F.when(F.col("received") < F.col("expected"), F.lit("lost"))
        .when(F.col("expected") == 0, F.lit("stray"))
        .otherwise(F.lit("repeated"))
    )
    return counts.where(F.col("expected") != F.col("received")).withColumn("status", status)
