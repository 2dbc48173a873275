"""Decoding the alert topic, which both detectors write in their own forms.

* Full detector: the transaction fields it received (absent ones omitted,
  extras kept), ``reasons`` without gaps and ``detected_at`` as
  ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` (fraction omitted when zero).
* Stateless detector: exactly five transaction fields (NULL when absent),
  three positional ``reasons`` slots and ``detected_at`` as
  ``yyyy-MM-dd HH:mm:ss.SSS``.

The detection-time layout tells the profile apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscreen.functions import payload as P
from txscreen.operators.fence import fence
from txscreen.sources.topic import with_payload

FULL_DETECTED_AT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6})?Z$"
STATELESS_DETECTED_AT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"

ALERT_COLUMNS = (
    "kafka_partition",
    "kafka_offset",
    "kafka_ts",
    "profile",
    "transaction_id",
    "user_id",
    "amount",
    "country",
    "timestamp",
    "reasons",
    "labels",
    "detected_at",
)


def classify_alerts(raw: DataFrame) -> DataFrame:
    """Typed alert fields plus ``error`` (NULL for readable alerts)."""
    df = with_payload(raw)
    v = F.col("_v")
    df = df.select(
        "*",
        P.json_type(P.field(v, "amount")).alias("_t_amount"),
        P.json_type(P.field(v, "reasons")).alias("_t_reasons"),
        P.json_type(P.field(v, "detected_at")).alias("_t_detected_at"),
        F.try_variant_get(v, "$.reasons", "array<variant>").alias("_reasons_v"),
    )
    slots_ok = F.forall(
        F.col("_reasons_v"), lambda x: x.isNull() | P.json_type(x).isin("string", "null")
    )
    reasons_ok = (F.col("_t_reasons") == "array") & F.coalesce(slots_ok, F.lit(False))
    det = F.when(F.col("_t_detected_at") == "string", P.field_text(v, "detected_at"))
    profile = F.when(det.rlike(FULL_DETECTED_AT), F.lit("full")).when(det.rlike(STATELESS_DETECTED_AT), F.lit("stateless"))
    detected_at = (
        F.when(profile == "full", F.try_to_timestamp(det, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X")))
        .when(profile == "stateless", F.try_to_timestamp(det, F.lit("yyyy-MM-dd HH:mm:ss.SSS")))
    )
    df = df.withColumn("profile", profile).withColumn("detected_at", detected_at)
    amount_ok = F.col("_t_amount").isNull() | F.col("_t_amount").isin("number", "null")
    error = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(~F.col("_obj"), F.lit("not_object"))
        .when(~F.coalesce(reasons_ok, F.lit(False)), F.lit("bad_reasons"))
        .when(F.col("detected_at").isNull(), F.lit("bad_detected_at"))
        .when(~amount_ok, F.lit("bad_amount"))
    )
    reasons = F.transform(F.col("_reasons_v"), lambda x: F.try_variant_get(x, "$", "string"))
    classified = df.select(
        *raw.columns,
        "value_text",
        "profile",
        P.field_text(v, "transaction_id").alias("transaction_id"),
        P.field_text(v, "user_id").alias("user_id"),
        F.when(F.col("_t_amount") == "number", F.try_variant_get(v, "$.amount", "double")).alias("amount"),
        P.field_text(v, "country").alias("country"),
        P.field_text(v, "timestamp").alias("timestamp"),
        reasons.alias("reasons"),
        F.array_compact(reasons).alias("labels"),
        "detected_at",
        error.alias("error"),
        F.sha2(F.col("value"), 256).alias("payload_sha256"),
    )
    return fence(classified)


def decode_alerts(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readable alert messages, each (partition, offset) once (copies are identical,
    so they are decoded first and de-duplicated on the decoded columns)."""
    c = classify_alerts(raw).where(F.col("error").isNull()).select(*ALERT_COLUMNS, *keep)
    return c.dropDuplicates(["kafka_partition", "kafka_offset"])


def rejected_alerts(raw: DataFrame) -> DataFrame:
    """Alert messages that cannot be read, with their text and the reason."""
    c = classify_alerts(raw).where(F.col("error").isNotNull())
    c = c.select("kafka_partition", "kafka_offset", "kafka_ts", "value_text", "error")
    return c.dropDuplicates(["kafka_partition", "kafka_offset"])


def dedup_alerts(decoded_with_digest: DataFrame) -> DataFrame:
    """First arrival of each distinct alert payload, with its number of copies.

    An at-least-once sink writes the same bytes again at a new offset; those
    copies share one payload.  One aggregation keyed by the payload's SHA-256
    digest (computed before any shuffle, so raw payloads are never moved)
    keeps the earliest (kafka_ts, partition, offset) and counts the messages.
    """
    arrival = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    row = F.struct(*[c for c in ALERT_COLUMNS])
    agg = decoded_with_digest.groupBy("payload_sha256").agg(
        F.min_by(row, arrival).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select("first.*", "copies")
