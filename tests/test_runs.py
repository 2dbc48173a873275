"""Batch runs write what their queries return."""

import os

from txscreen.plans import alerts, archive, runs, topic
from txscreen.sinks.tables import read_table


def test_runs_write_their_outputs(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    out = str(tmp_path)
    runs.run_archive_backtest(spark, base, f"{out}/backtest")
    assert read_table(spark, f"{out}/backtest/alerts").count() == archive.detect_full_archive(spark, base).count()
    assert read_table(spark, f"{out}/backtest/quarantine").count() == archive.archive_quarantine(spark, base).count()
    first = runs.run_topic_backfill(spark, base, f"{out}/backfill")
    again = runs.run_topic_backfill(spark, base, f"{out}/backfill")
    assert again["alerts"] == first["alerts"] + 1
    assert read_table(spark, f"{out}/backfill/rejected").count() == topic.quarantine_records(spark, base).count()
    runs.run_alert_decode(spark, base, f"{out}/alerts")
    assert read_table(spark, f"{out}/alerts/alerts").count() == alerts.decode_alerts(spark, base).count()
    runs.run_publish(spark, base, f"{out}/publish")
    assert spark.read.text(f"{out}/publish/transactions").count() == archive.publish_transactions(spark, base).count()
    assert spark.read.text(f"{out}/publish/alert_log").count() == archive.alert_log(spark, base).count()
    runs.run_state_export(spark, base, f"{out}/state")
    assert read_table(spark, f"{out}/state/snapshot").count() == archive.user_state_export(spark, base).count()
