"""Streaming jobs run to completion over a landed topic.

Each job reads the topic folder as a stream, runs until the available data is
processed (``availableNow``), and returns what it wrote, read back.  Output
and checkpoints go to a fresh folder under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.config import DEFAULT_RULES, RuleConfig
from txscreen.plans.detect import DatedRules, Rule
from txscreen.session import load_table, new_run_dir, short_scans, utc_session
from txscreen.streaming import jobs as J

FULL_ALERTS_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, transaction_id string, user_id string, amount double, "
    "country string, timestamp string, event_time timestamp, reasons array<string>, "
    "extras map<string,string>, detected_at timestamp"
)
STATELESS_ALERTS_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, transaction_id string, user_id string, amount double, "
    "country string, timestamp string, reasons array<string>, detected_at timestamp"
)


def topic_path(base_dir: str, name: str = "tx_topic") -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def run_full_stream(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    cfg: RuleConfig = DEFAULT_RULES,
    snapshot: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    **options,
) -> None:
    """Start (or resume) the five-rule stream over ``source_path`` and wait for it to drain.

    ``options`` go to :func:`txscreen.streaming.jobs.start_full_stream`.
    """
    utc_session(spark)
    short_scans(spark)
    stream = J.read_topic_files(spark, source_path, max_files_per_trigger)
    query = J.start_full_stream(stream, f"{out_dir}/out", f"{out_dir}/checkpoint", cfg, snapshot, **options)
    query.awaitTermination()


def full_stream_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return J.read_output(spark, f"{out_dir}/out", "alerts", FULL_ALERTS_SCHEMA)


def full_stream_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    return J.read_output(
        spark, f"{out_dir}/out", "rejected",
        "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value_text string, error string",
    )


def detect_full_stream(spark: SparkSession, base_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Five-rule screening of the topic read as a stream; returns the alerts written."""
    out = new_run_dir(spark, "detect-full-stream")
    run_full_stream(spark, topic_path(base_dir), out, cfg)
    return full_stream_alerts(spark, out)


def detect_full_warm_start(spark: SparkSession, base_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Five-rule stream whose users start from the exported history snapshot."""
    utc_session(spark)
    out = new_run_dir(spark, "detect-full-warm")
    run_full_stream(spark, topic_path(base_dir), out, cfg, snapshot=load_table(spark, base_dir, "user_history"))
    return full_stream_alerts(spark, out)


# Rules added to the five by default: refunds, and payments that name no country.
EXTRA_RULES = (
    ("REFUND", "amount < 0"),
    ("NO_COUNTRY", "country IS NULL OR country = ''"),
)


def detect_custom_rules(spark: SparkSession, base_dir: str, extra_rules: Sequence[Rule] = EXTRA_RULES,
                        cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Five-rule stream screening with the caller's own rules besides the built-in ones.

    Tables take the same list: see :func:`txscreen.plans.detect.evaluate_arrivals`.
    """
    out = new_run_dir(spark, "detect-custom-rules")
    run_full_stream(spark, topic_path(base_dir), out, cfg, extra_rules=extra_rules)
    return full_stream_alerts(spark, out).drop("extras", "detected_at")


def _midnight(year: int, month: int, day: int) -> dt.datetime:
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


# Settings in force from each instant on.
DATED_RULES = (
    (_midnight(1970, 1, 1), DEFAULT_RULES),
    (
        _midnight(2026, 3, 5),
        RuleConfig(high_value=8000.0, velocity_window_seconds=600, velocity_max_count=8, risk_countries=("XX", "YY")),
    ),
)


def detect_dated_settings(spark: SparkSession, base_dir: str, settings: Sequence[DatedRules] = DATED_RULES) -> DataFrame:
    """Five-rule stream screening whose thresholds change over time, over one unbroken history.

    Each message is judged by the settings in force when it arrived
    (``valid_from`` names them); a wider window reaches back across the change.
    """
    out = new_run_dir(spark, "detect-dated-settings")
    run_full_stream(spark, topic_path(base_dir), out, dated_rules=settings)
    arrived = load_table(spark, base_dir, "tx_topic").select(*J.KEY, "kafka_ts").dropDuplicates(J.KEY)
    instants = F.array(*[F.lit(valid_from) for valid_from, _ in settings])
    latest = F.array_max(F.filter(instants, lambda t: t <= F.col("kafka_ts")))
    alerts = full_stream_alerts(spark, out).drop("extras", "detected_at")
    return alerts.join(arrived, J.KEY).withColumn("valid_from", latest).drop("kafka_ts")


def publish_alerts_stream(spark: SparkSession, base_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Publish the five-rule stream's alerts as they are raised; returns the messages as a receiver gets them.

    The receiver here is a folder. Any function of a batch of messages and its
    number can take its place, for example
    ``lambda messages, _: write_kafka(messages, servers, topic)``.
    """
    out = new_run_dir(spark, "publish-alerts")

    def receive(messages: DataFrame, batch_id: int) -> None:
        messages.write.mode("append").parquet(f"{out}/received")

    run_full_stream(spark, topic_path(base_dir), out, cfg, publish=receive)
    value = F.parse_json("value")
    received = spark.read.schema("kafka_partition int, kafka_offset bigint, value string").parquet(f"{out}/received")
    return received.select(
        *J.KEY,
        F.try_variant_get(value, "$.transaction_id", "string").alias("transaction_id"),
        F.try_variant_get(value, "$.reasons", "array<string>").alias("reasons"),
        "value",
    )


def run_stateless_stream(spark, source_path: str, out_dir: str, cfg: RuleConfig = DEFAULT_RULES,
                         max_files_per_trigger: int | None = None) -> None:
    utc_session(spark)
    stream = J.read_topic_files(spark, source_path, max_files_per_trigger)
    J.start_stateless_stream(stream, f"{out_dir}/out", f"{out_dir}/checkpoint", cfg).awaitTermination()


def detect_stateless_stream(spark: SparkSession, base_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Three-rule screening of the topic read as a stream from its first record."""
    out = new_run_dir(spark, "detect-stateless-stream")
    run_stateless_stream(spark, topic_path(base_dir), out, cfg)
    return J.read_output(spark, f"{out}/out", "alerts", STATELESS_ALERTS_SCHEMA)


def stream_user_history(spark: SparkSession, base_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per-message velocity and rising-amount flags from the streaming detector's state."""
    utc_session(spark)
    out = new_run_dir(spark, "stream-user-history")
    stream = J.read_topic_files(spark, topic_path(base_dir))
    J.start_full_stream(stream, f"{out}/out", f"{out}/checkpoint", cfg, write_evaluated=True).awaitTermination()
    return J.read_output(
        spark, f"{out}/out", "evaluated",
        "kafka_partition int, kafka_offset bigint, user_id string, event_time timestamp, "
        "effective_time timestamp, velocity_flag boolean, rapid_flag boolean",
    )


def stream_velocity_watermarked(spark: SparkSession, base_dir: str, lateness: str = "10 minutes",
                                cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Event-time velocity on the topic stream with a lateness bound and expiring state."""
    utc_session(spark)
    out = new_run_dir(spark, "stream-velocity-wm")
    stream = J.read_topic_files(spark, topic_path(base_dir))
    J.start_watermarked_velocity(stream, f"{out}/out", f"{out}/checkpoint", lateness, cfg).awaitTermination()
    return J.read_output(
        spark, f"{out}/out", "velocity",
        "kafka_partition int, kafka_offset bigint, user_id string, event_time timestamp, trailing_count bigint, flag boolean",
    )


def alerts_per_minute_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute alert counts by label, maintained from the alert topic stream."""
    utc_session(spark)
    out = new_run_dir(spark, "alerts-per-minute")
    stream = J.read_topic_files(spark, topic_path(base_dir, "alert_topic"))
    J.start_alert_minute_counts(stream, f"{out}/out", f"{out}/checkpoint").awaitTermination()
    return J.minute_count_totals(spark, f"{out}/out")


def start_live_stream(spark: SparkSession, source_dir: str, out_dir: str, cfg: RuleConfig = DEFAULT_RULES):
    """Five-rule stream that skips the messages already landed at its first start."""
    utc_session(spark)
    stream = spark.readStream.schema(J.TOPIC_SCHEMA).parquet(source_dir)
    backlog = spark.read.schema(J.TOPIC_SCHEMA).parquet(source_dir)
    live = J.live_marker_filter(spark, stream, backlog, f"{out_dir}/live_since")
    return J.start_full_stream(live, f"{out_dir}/out", f"{out_dir}/checkpoint", cfg)
