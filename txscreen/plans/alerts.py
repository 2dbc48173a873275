"""Reports over the alert topic both legacy detectors wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.config import DEFAULT_RULES, RuleConfig, STATELESS_LABELS
from txscreen.functions import rules
from txscreen.functions.timeparse import iso_event_time
from txscreen.operators.quantiles import exact_quantiles
from txscreen.operators.reasons import labelled
from txscreen.operators.sessions import with_session_start
from txscreen.session import load_table, utc_session
from txscreen.sources import alerts as A


def alert_topic(spark: SparkSession, base_dir: str, name: str = "alert_topic") -> DataFrame:
    utc_session(spark)
    return load_table(spark, base_dir, name)


def decode_alerts(spark, base_dir) -> DataFrame:
    """One typed row per readable alert message (unreadable ones: :func:`rejected_alerts`)."""
    return A.decode_alerts(alert_topic(spark, base_dir))


def rejected_alerts(spark, base_dir) -> DataFrame:
    """Dead-letter rows of the alert topic with their text and reason."""
    return A.rejected_alerts(alert_topic(spark, base_dir))


def _dedup(spark, base_dir) -> DataFrame:
    return A.dedup_alerts(A.decode_alerts(alert_topic(spark, base_dir), keep=("payload_sha256",)))


def alert_dedup(spark, base_dir) -> DataFrame:
    """Each distinct alert payload once (first arrival) with its copy count."""
    return _dedup(spark, base_dir).select(
        "kafka_partition", "kafka_offset", "profile", "transaction_id", "user_id", "amount", "country", "labels",
        "detected_at", "copies",
    )


def alert_reason_counts(spark, base_dir) -> DataFrame:
    """Per detection date, profile and label: deduplicated alerts carrying it, plus 'ALL'."""
    d = _dedup(spark, base_dir).withColumn("detected_date", F.to_date("detected_at"))
    tags = F.concat(F.array_distinct("labels"), F.array(F.lit("ALL")))
    return (
        d.select("detected_date", "profile", F.explode(tags).alias("label"))
        .groupBy("detected_date", "profile", "label")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


def alert_detection_lag(spark, base_dir) -> DataFrame:
    """Daily exact quantiles of detection delay (seconds) per detector."""
    d = (
        _dedup(spark, base_dir)
        .withColumn("detected_date", F.to_date("detected_at"))
        .withColumn("_lag_us", F.unix_micros("detected_at") - F.unix_micros(iso_event_time(F.col("timestamp"))))
    )
    keys = ["detected_date", "profile"]
    counts = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count("_lag_us").alias("timed"),
        (F.max("_lag_us") / 1e6).alias("max_lag"),
    )
    q = exact_quantiles(d, keys, "_lag_us", {"p50": 0.5, "p99": 0.99})
    out = counts.join(q.drop("n", "max_value"), keys, "left")
    return out.select(
        *keys, "alerts", "timed", (F.col("p50") / 1e6).alias("p50"), (F.col("p99") / 1e6).alias("p99"), "max_lag"
    )


def alert_recheck(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Alerts whose per-row labels differ from the rules recomputed on their own fields."""
    d = _dedup(spark, base_dir)
    amount, country = F.col("amount"), F.col("country")
    full = labelled(
        [
            ("HIGH_VALUE", rules.high_value(amount, cfg)),
            ("RISK_COUNTRY", rules.risk_country(country, cfg)),
            ("ROUND_AMOUNT", rules.round_amount(amount, cfg)),
        ]
    )
    stateless = labelled(
        [
            ("HIGH_VALUE", rules.stateless_high_value(amount, cfg)),
            ("RISK_COUNTRY", rules.risk_country(country, cfg)),
            ("ROUND_AMOUNT", rules.round_amount_truncated(amount, cfg)),
        ]
    )
    expected = F.when(F.col("profile") == "full", full).otherwise(stateless)
    reported = F.filter("labels", lambda x: x.isin(*STATELESS_LABELS))
    out = d.select(
        "kafka_partition", "kafka_offset", "profile", "transaction_id", "amount", "country",
        expected.alias("expected"), reported.alias("reported"),
    )
    return out.where(F.col("expected") != F.col("reported"))


def alert_user_summary(spark, base_dir) -> DataFrame:
    """Per user: deduplicated alerts, transactions, active days and detectors involved."""
    d = _dedup(spark, base_dir)
    return d.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct(F.to_date("detected_at")).alias("active_days"),
        F.min("detected_at").alias("first_detected"),
        F.max("detected_at").alias("last_detected"),
        F.sort_array(F.collect_set("profile")).alias("profiles"),
    )


INCIDENT_GAP_SECONDS = 1800


def alert_incidents(spark, base_dir, gap_seconds: int = INCIDENT_GAP_SECONDS) -> DataFrame:
    """Each user's alerts that follow within ``gap_seconds`` on one another, as one incident to review."""
    alerts = with_session_start(_dedup(spark, base_dir), "user_id", "detected_at", gap_seconds)
    label = F.explode_outer("labels").alias("label")
    # Labels are few; they are gathered apart so that they do not multiply the other rows.
    labels = alerts.select("user_id", "session_start", label).groupBy("user_id", "session_start").agg(
        F.sort_array(F.collect_set("label")).alias("labels")
    )
    incidents = alerts.groupBy("user_id", "session_start").agg(
        F.max("detected_at").alias("last_detected"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sort_array(F.collect_set("profile")).alias("profiles"),
        F.max("amount").alias("max_amount"),
    )
    same = incidents["user_id"].eqNullSafe(labels["user_id"]) & (incidents["session_start"] == labels["session_start"])
    return incidents.join(labels, same).select(
        incidents["user_id"], incidents["session_start"].alias("first_detected"), "last_detected", "alerts", "transactions",
        "labels", "profiles", "max_amount",
    )


def alert_topic_quality(spark, base_dir) -> DataFrame:
    """Per arrival date and error: messages of both alert topics that cannot be decoded."""
    topics = [A.rejected_alerts(alert_topic(spark, base_dir, name)) for name in ("alert_topic", "alert_topic_open")]
    rejected = topics[0].unionByName(topics[1])
    return rejected.groupBy(F.to_date("kafka_ts").alias("kafka_date"), "error").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("kafka_ts").alias("first_offset_ts"),
        F.max("kafka_ts").alias("last_offset_ts"),
    )
