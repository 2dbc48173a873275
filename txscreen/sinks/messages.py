"""JSON message formats of the transaction and alert topics.

Every transport (a topic, a JSON-lines folder, the console) carries one
``value`` text column, so the same DataFrames feed any sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.functions.payload import object_map
from txscreen.functions.timeparse import full_detected_at_text, stateless_detected_at_text
from txscreen.operators.reasons import TX_COLUMNS

# Prefix of the legacy detector's console line for each alert.
ALERT_LINE_PREFIX = "FLINK ALERT: "


def _finite_or_null(df: DataFrame):
    a = F.col("amount")
    return a.isNull() | ~(F.isnan(a) | (F.abs(a) == F.lit(float("inf"))))


def transaction_messages(df: DataFrame) -> DataFrame:
    """``value``: one compact JSON object per row; NULL columns are omitted.

    Rows whose amount is NaN or infinite cannot be written as strict JSON and
    are left out; :func:`unpublishable_transactions` lists them.
    """
    ok = df.where(_finite_or_null(df))
    return ok.select(F.to_json(F.struct(*TX_COLUMNS)).alias("value"))


def unpublishable_transactions(df: DataFrame) -> DataFrame:
    """Rows that strict JSON cannot carry, with the reason."""
    return df.where(~_finite_or_null(df)).withColumn("error", F.lit("non_finite_amount"))


def full_alert_messages(alerts: DataFrame) -> DataFrame:
    """Five-rule alerts: present fields, ``reasons``, ``detected_at`` with microseconds and Z."""
    return alerts.select(
        F.to_json(
            F.struct(*TX_COLUMNS, "reasons", full_detected_at_text(F.col("detected_at")).alias("detected_at"))
        ).alias("value")
    )


def full_alert_messages_with_extras(alerts: DataFrame) -> DataFrame:
    """Five-rule alerts that also carry the message's unknown fields.

    Extras are JSON texts; they are parsed back to variants so nested values
    keep their JSON shape, then merged with the transaction fields.  NULL
    transaction fields are omitted, as in :func:`full_alert_messages`.
    """
    extras = F.transform_values(F.col("extras"), lambda _, x: F.parse_json(x))
    base = F.struct(*TX_COLUMNS, "reasons", full_detected_at_text(F.col("detected_at")).alias("detected_at"))
    fields = F.map_filter(
        F.try_variant_get(F.to_variant_object(base), "$", "map<string,variant>"),
        lambda _, v: v.isNotNull() & ~F.is_variant_null(v),
    )
    merged = F.map_concat(F.map_filter(extras, lambda k, _: ~k.isin(*TX_COLUMNS, "reasons", "detected_at")), fields)
    return alerts.select(F.to_json(merged).alias("value"))


def alert_message(sent: Column, reasons: Column, detected_at: Column) -> Column:
    """A five-rule alert that keeps every field of the transaction as it was sent.

    ``sent`` is the message's variant. Unknown fields, nulls and numeric ids
    stay; incoming ``reasons`` and ``detected_at`` give way to the alert's own.
    """
    own = F.to_variant_object(F.struct(reasons.alias("reasons"), full_detected_at_text(detected_at).alias("detected_at")))
    fields = F.map_filter(object_map(sent), lambda name, _: ~name.isin("reasons", "detected_at"))
    return F.to_json(F.map_concat(fields, object_map(own)), {"ignoreNullFields": "false"})


def stateless_alert_messages(alerts: DataFrame) -> DataFrame:
    """Three-rule alerts: all seven keys, NULLs written, millisecond ``detected_at`` text."""
    return alerts.select(
        F.to_json(
            F.struct(*TX_COLUMNS, "reasons", stateless_detected_at_text(F.col("detected_at")).alias("detected_at")),
            {"ignoreNullFields": "false"},
        ).alias("value")
    )


def alert_lines(alerts: DataFrame) -> DataFrame:
    """``line``: prefix, transaction id (``None`` when missing) and the reason list."""
    quoted = F.transform("reasons", lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return alerts.select(
        F.concat(
            F.lit(ALERT_LINE_PREFIX),
            F.coalesce(F.col("transaction_id"), F.lit("None")),
            F.lit(" - ["),
            F.array_join(quoted, ", "),
            F.lit("]"),
        ).alias("line")
    )


def write_json_lines(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write a ``value`` column as a JSON-lines folder (one message per line)."""
    messages.select("value").write.mode(mode).text(path)


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a ``value`` column to a Kafka topic as unkeyed messages.

    Needs Spark's Kafka connector on the classpath.  Kafka writes are
    at-least-once; consumers de-duplicate on the payload (see alert dedup).
    """
    (
        messages.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
