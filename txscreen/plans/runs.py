"""Batch runs that write their outputs: alert tables, dead letters, messages, snapshots.

Each run takes ``(spark, base_dir, out_dir)`` and writes named outputs under
``out_dir``.  Tables are versioned and replaced atomically, so rerunning a run
(for example a backfill of the same range) replaces its earlier result.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from txscreen.plans import alerts, archive, topic
from txscreen.sinks import messages
from txscreen.sinks.tables import replace_table


def run_archive_backtest(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, int]:
    """Five-rule back-test of the archive: ``alerts`` table and ``quarantine`` table."""
    return {
        "alerts": replace_table(archive.detect_full_archive(spark, base_dir), f"{out_dir}/alerts"),
        "quarantine": replace_table(archive.archive_quarantine(spark, base_dir), f"{out_dir}/quarantine"),
    }


def run_topic_backfill(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, int]:
    """Event-time re-screening of the topic: ``alerts`` (replacing an earlier backfill) and ``rejected``."""
    return {
        "alerts": replace_table(topic.detect_full_topic_backfill(spark, base_dir), f"{out_dir}/alerts"),
        "rejected": replace_table(topic.quarantine_records(spark, base_dir), f"{out_dir}/rejected"),
    }


def run_alert_decode(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, int]:
    """Typed alert table and dead letters of the alert topic."""
    return {
        "alerts": replace_table(alerts.decode_alerts(spark, base_dir), f"{out_dir}/alerts"),
        "rejected": replace_table(alerts.rejected_alerts(spark, base_dir), f"{out_dir}/rejected"),
    }


def run_publish(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """JSON-lines folders in the topics' wire formats, the alert log, and unpublishable rows."""
    messages.write_json_lines(archive.publish_transactions(spark, base_dir), f"{out_dir}/transactions", "overwrite")
    replace_table(messages.unpublishable_transactions(archive.archive(spark, base_dir)), f"{out_dir}/unpublishable")
    messages.write_json_lines(archive.publish_alerts_full(spark, base_dir), f"{out_dir}/alerts_full", "overwrite")
    messages.write_json_lines(archive.publish_alerts_stateless(spark, base_dir), f"{out_dir}/alerts_stateless", "overwrite")
    archive.alert_log(spark, base_dir).write.mode("overwrite").text(f"{out_dir}/alert_log")


def run_state_export(spark: SparkSession, base_dir: str, out_dir: str, **kwargs) -> int:
    """Write the per-user state snapshot exported from the archive."""
    return replace_table(archive.user_state_export(spark, base_dir, **kwargs), f"{out_dir}/snapshot")
