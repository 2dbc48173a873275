"""The topic screened in daily batches, each day carrying on the users' histories of the day before.

A run folder holds one sub-folder a day in each of its tables: ``alerts``,
``rejected``, ``history`` (what the next day starts from) and ``balance`` (one
row that accounts for every message). Running a day again replaces its folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.config import DEFAULT_RULES, RuleConfig
from txscreen.operators.carried import CARRIED, HISTORY_SCHEMA, history_after, history_of_snapshot
from txscreen.plans.detect import evaluate_arrivals
from txscreen.session import enable_json_last_key_wins, load_table, new_run_dir, passing_tables, utc_session
from txscreen.sinks.increments import NUMBER, newest
from txscreen.sources import topic as T
from txscreen.streaming.jobs import alerts_as_sent, with_alert_texts

KEY = list(T.KAFKA_KEY)
BALANCE_SCHEMA = "messages bigint, rejected bigint, alerts bigint, unflagged bigint, active_users bigint, known_users bigint"


def _day_path(run_dir: str, table: str, day: dt.date) -> str:
    return f"{run_dir.rstrip('/')}/{table}/kafka_date={day.isoformat()}"


def screen_day(
    topic: DataFrame, day: dt.date, run_dir: str, before: dt.date | None, snapshot: DataFrame, cfg: RuleConfig = DEFAULT_RULES
) -> None:
    """Screen the messages that arrived on ``day`` (UTC) and write the day's part of every table.

    Histories come from the day ``before``, or from ``snapshot`` on the first day.
    """
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    arrived = topic.where((F.col("kafka_ts") >= F.lit(start)) & (F.col("kafka_ts") < F.lit(start + dt.timedelta(days=1))))
    with passing_tables(topic.sparkSession, "daily-messages") as keep:
        screen_decoded(keep(_decoded(arrived), "messages"), day, run_dir, before, snapshot, cfg)


def _decoded(topic: DataFrame) -> DataFrame:
    enable_json_last_key_wins(topic.sparkSession)
    return T.classify_transactions(topic).select(*T.DECODED_COLUMNS, "value_text", "error")


def screen_decoded(
    decoded: DataFrame, day: dt.date, run_dir: str, before: dt.date | None, snapshot: DataFrame, cfg: RuleConfig = DEFAULT_RULES
) -> None:
    """:func:`screen_day` on the day's messages when they are decoded already."""
    spark = decoded.sparkSession
    if before is None:
        history = history_of_snapshot(snapshot, [cfg])
    else:
        history = spark.read.schema(HISTORY_SCHEMA).parquet(_day_path(run_dir, "history", before))

    def put(df: DataFrame, table: str) -> DataFrame:
        df.write.mode("overwrite").parquet(_day_path(run_dir, table, day))
        return spark.read.schema(df.schema).parquet(_day_path(run_dir, table, day))

    with passing_tables(spark, "daily") as keep:
        bad = decoded.where(F.col("error").isNotNull()).select(*KEY, "kafka_ts", "value_text", "error")
        rejected = put(bad.dropDuplicates(KEY), "rejected")
        accepted = decoded.where(F.col("error").isNull())
        judged = evaluate_arrivals(accepted.drop("error"), cfg, history=history, dedup=T.KAFKA_KEY)
        screened = keep(with_alert_texts(judged), "screened")
        new = screened.where(~F.col(CARRIED))
        alerts = put(alerts_as_sent(new.where(F.size("reasons") > 0)).drop("value"), "alerts")

        def numbered(df: DataFrame, number: int) -> DataFrame:
            return df.withColumn(NUMBER, F.lit(number))

        known = put(newest(numbered(history, 0).unionByName(numbered(history_after(screened, [cfg]), 1)), ["user_id"]), "history")
        judged_now, active = new.agg(F.count("*"), F.count_distinct("user_id")).first()
        refused, raised = rejected.count(), alerts.count()
        row = (refused + judged_now, refused, raised, judged_now - raised, active, known.where("user_id IS NOT NULL").count())
        put(spark.createDataFrame([row], BALANCE_SCHEMA).coalesce(1), "balance")


def screen_days(topic: DataFrame, snapshot: DataFrame, run_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> None:
    """Screen every day on which messages arrived, oldest first.

    The topic is read and decoded once, into a table with a folder for each day.
    """
    with passing_tables(topic.sparkSession, "daily-messages") as keep:
        decoded = keep(_decoded(topic).withColumn("day", F.to_date("kafka_ts")), "messages", "day")
        days = [r.day for r in decoded.select("day").distinct().orderBy("day").collect()]
        for before, day in zip([None, *days], days):
            screen_decoded(decoded.where(F.col("day") == F.lit(day)).drop("day"), day, run_dir, before, snapshot, cfg)


def read_days(spark: SparkSession, run_dir: str, table: str, schema: str) -> DataFrame:
    """A table of a run over all its days."""
    return spark.read.schema(f"kafka_date date, {schema}").parquet(f"{run_dir.rstrip('/')}/{table}")


def daily_screening_run(spark: SparkSession, base_dir: str, run_dir: str | None = None, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Five-rule screening of the topic day by day, from the exported user histories on; returns the daily balance."""
    utc_session(spark)
    run_dir = run_dir or new_run_dir(spark, "daily-screening")
    screen_days(load_table(spark, base_dir, "tx_topic"), load_table(spark, base_dir, "user_history"), run_dir, cfg)
    columns = [part.split()[0] for part in BALANCE_SCHEMA.split(", ")]
    return read_days(spark, run_dir, "balance", BALANCE_SCHEMA).select("kafka_date", *columns)
