"""Repair transaction messages whose meaning is plain although they break the format.

Three faults have one obvious reading: a byte order mark before the JSON, an
amount sent as text or wrapped in an object, and a missing or unusable time, for
which the broker's arrival time stands in.  Nothing else is guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscreen.functions import payload as P
from txscreen.sources import topic as T

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def repaired_transactions(raw: DataFrame) -> DataFrame:
    """Decoded messages with the names of their ``repairs`` and the ``error`` that remains.

    ``error`` is NULL for messages that can be evaluated.  Only the others keep
    their original text, in ``value_text``.  Landed copies are not removed.
    """
    marked = F.coalesce(F.substring("value", 1, 3) == F.lit(BYTE_ORDER_MARK), F.lit(False))
    unmarked = F.when(F.col("_marked"), F.expr("substring(value, 4)")).otherwise(F.col("value"))
    c = T.classify_transactions(
        raw.withColumn("_original", F.col("value")).withColumn("_marked", marked).withColumn("value", unmarked)
    )

    v, kind = F.col("_v"), F.col("_t_amount")
    text = P.field_text(v, "amount")
    wrapped = P.json_type(F.try_variant_get(v, "$.amount.value", "variant")) == "number"
    number = F.when((kind == "string") & text.rlike(JSON_NUMBER), text.try_cast("double")).when(
        (kind == "object") & wrapped, F.try_variant_get(v, "$.amount.value", "double")
    )
    c = c.withColumn("_number", F.when(F.abs(number) < float("inf"), number))

    def nested(name):
        return F.coalesce(F.col(f"_t_{name}").isin("object", "array", "boolean"), F.lit(False))

    # ``error`` names the first fault only, so a repaired one may hide another.
    repairable = F.col("error").isin("bad_amount", "bad_field", "bad_timestamp")
    remaining = (
        F.when(~repairable, F.col("error"))
        .when((F.col("error") == "bad_amount") & F.col("_number").isNull(), F.lit("bad_amount"))
        .when(nested("transaction_id") | nested("user_id") | nested("country"), F.lit("bad_field"))
        .when(F.coalesce("event_time", "kafka_ts").isNull(), F.lit("bad_timestamp"))
    )
    repairs = F.array_compact(F.array(
        F.when(F.col("_marked"), F.lit("byte_order_mark")),
        F.when(F.col("_number").isNotNull(), F.lit("amount")),
        F.when(F.col("event_time").isNull(), F.lit("event_time")),
    ))
    decoded = {
        "amount": F.coalesce("amount", "_number"),
        "event_time": F.coalesce("event_time", "kafka_ts"),
    }
    return c.select(
        *[decoded[name].alias(name) if name in decoded else F.col(name) for name in T.DECODED_COLUMNS],
        repairs.alias("repairs"),
        remaining.alias("error"),
        F.when(remaining.isNotNull(), P.payload_text(F.col("_original"))).alias("value_text"),
    )
