"""Landed topic tables: one row per consumed record.

A landed topic has ``kafka_partition``, ``kafka_offset``, ``kafka_ts`` and the
raw ``value`` bytes.  Ranges may have been landed twice; rows equal on
(partition, offset) are copies of one message.

:func:`classify_transactions` reads each payload once and derives everything
the transaction jobs need: the typed fields, the event time, and the first
reason a message cannot be evaluated (``error``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscreen.functions import payload as P
from txscreen.functions.timeparse import iso_event_time, iso_zone_kind
from txscreen.operators.fence import fence
from txscreen.session import enable_json_last_key_wins

KAFKA_KEY = ("kafka_partition", "kafka_offset")
TX_FIELDS = ("transaction_id", "user_id", "amount", "country", "timestamp")
ALERT_OWNED_FIELDS = ("reasons", "detected_at")


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset)."""
    return raw.dropDuplicates(list(KAFKA_KEY))


def source_replay(raw: DataFrame) -> DataFrame:
    """Every message once, with its payload as text and as bytes."""
    return distinct_messages(raw).select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        P.payload_text(F.col("value")).alias("value_text"),
        F.col("value").alias("value_bytes"),
    )


def _parsed_payload(raw: DataFrame) -> DataFrame:
    """Add ``value_text``, ``_utf8`` and ``_parsed``, the parse that :func:`txscreen.functions.payload.single_value` reads."""
    enable_json_last_key_wins(raw.sparkSession)
    return (
        raw.withColumn("value_text", P.payload_text(F.col("value")))
        .withColumn("_utf8", F.col("value").isNotNull() & P.is_utf8(F.col("value")))
        .withColumn("_parsed", F.when(F.col("_utf8"), P.parse_with_end(F.col("value_text"))))
    )


def with_payload(raw: DataFrame) -> DataFrame:
    """Add ``value_text``, ``_v`` (the parsed variant, NULL when not one strict
    JSON value) and ``_obj`` (whether it is an object)."""
    return (
        _parsed_payload(raw)
        .withColumn("_v", P.single_value(F.col("_parsed")))
        .drop("_parsed")
        .withColumn("_obj", F.col("_v").isNotNull() & P.is_object_text(F.col("value_text")))
    )


def classify_transactions(raw: DataFrame) -> DataFrame:
    """Typed transaction fields plus ``error`` (NULL for evaluable messages).

    Error kinds, first that applies: null_value, not_utf8, invalid_json,
    not_object, bad_amount, bad_field, bad_timestamp.
    """
    fields = f"struct<{', '.join(f'{name}: variant' for name in TX_FIELDS)}>"
    sent = {name: F.col(f"_fields.{name}") for name in TX_FIELDS}
    # All five fields are taken from the parse in one go; only an object has them.
    parsed = _parsed_payload(raw).drop("value_text").withColumn("_fields", P.single_value(F.col("_parsed"), fields))
    parsed = parsed.select("*", *[P.json_type(fv).alias(f"_t_{name}") for name, fv in sent.items()])
    parsed = parsed.withColumn("timestamp", F.when(F.col("_t_timestamp") == "string", P.scalar_text(sent["timestamp"])))
    parsed = parsed.withColumn("event_time", iso_event_time(F.col("timestamp")))
    # Everything derived from the parse is computed below this fence, once.
    df = fence(parsed).withColumn("_obj", F.col("_fields").isNotNull())
    v = P.single_value(F.col("_parsed"))
    types = {name: F.col(f"_t_{name}") for name in TX_FIELDS}

    def scalar(t):
        return t.isNull() | t.isin("string", "number", "null")

    # A number too large for a double would be read as infinity.
    amount = F.try_variant_get(sent["amount"], "$", "double")
    finite = F.abs(amount) < float("inf")
    amount_ok = types["amount"].isNull() | ((types["amount"] == "number") & F.coalesce(finite, F.lit(False)))
    fields_ok = scalar(types["transaction_id"]) & scalar(types["user_id"]) & scalar(types["country"])
    unreadable = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(~F.col("_obj"), F.when(v.isNull(), F.lit("invalid_json")).otherwise(F.lit("not_object")))
    )
    error = (
        unreadable.when(~amount_ok, F.lit("bad_amount"))
        .when(~fields_ok, F.lit("bad_field"))
        .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
    )
    bad_ts_shape = F.col("_t_timestamp").isin("object", "array", "boolean")
    # The stateless detector also accepts a null amount and never parses the time.
    error_stateless = (
        unreadable.when(~(amount_ok | (types["amount"] == "null")), F.lit("bad_amount"))
        .when(~fields_ok, F.lit("bad_field"))
        .when(bad_ts_shape, F.lit("bad_timestamp"))
    )
    classified = df.select(
        *[c for c in raw.columns],
        error_stateless.alias("error_stateless"),
        F.when(~bad_ts_shape, P.scalar_text(sent["timestamp"])).alias("timestamp_text"),
        P.payload_text(F.col("value")).alias("value_text"),
        v.alias("_v"),
        "_obj",
        P.scalar_text(sent["transaction_id"]).alias("transaction_id"),
        P.scalar_text(sent["user_id"]).alias("user_id"),
        F.when(F.col("_t_amount") == "number", amount).alias("amount"),
        P.scalar_text(sent["country"]).alias("country"),
        "timestamp",
        "event_time",
        error.alias("error"),
        F.when(F.col("_obj"), types["amount"].isNull()).alias("amount_absent"),
        *[f"_t_{name}" for name in TX_FIELDS],
    )
    return classified


DECODED_COLUMNS = (
    "kafka_partition",
    "kafka_offset",
    "kafka_ts",
    "transaction_id",
    "user_id",
    "amount",
    "country",
    "timestamp",
    "event_time",
)


def classified_messages(raw: DataFrame) -> DataFrame:
    """Classified messages, each (partition, offset) once.

    Landed copies of a message are identical, so they are classified first and
    de-duplicated afterwards: the de-duplication shuffle then carries only the
    decoded columns a job reads, not the raw payloads.
    """
    return classify_transactions(raw).dropDuplicates(list(KAFKA_KEY))


def decode_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Evaluable messages as typed transactions (each message once)."""
    c = classify_transactions(raw).where(F.col("error").isNull()).select(*DECODED_COLUMNS, *keep)
    return c.dropDuplicates(list(KAFKA_KEY))


def quarantine_records(raw: DataFrame) -> DataFrame:
    """Messages that cannot be evaluated, with the first error that applies."""
    c = classify_transactions(raw).where(F.col("error").isNotNull())
    c = c.select("kafka_partition", "kafka_offset", "kafka_ts", "value_text", "error")
    return c.dropDuplicates(list(KAFKA_KEY))


def passthrough_extras(classified: DataFrame) -> DataFrame:
    """Add ``extras``: unknown top-level fields as JSON text, never NULL."""
    return classified.withColumn("extras", P.extras_map(F.col("_v"), TX_FIELDS + ALERT_OWNED_FIELDS))


def timestamp_layout(classified: DataFrame) -> DataFrame:
    """Add ``layout`` of the payload's timestamp field (objects only)."""
    v = F.col("_v")
    t = F.col("_t_timestamp")
    text = P.field_text(v, "timestamp")
    layout = (
        F.when(t.isNull(), F.lit("absent"))
        .when(t == "null", F.lit("null"))
        .when(t == "number", F.lit("number"))
        .when(t == "string", F.coalesce(iso_zone_kind(text), F.lit("other")))
        .otherwise(F.lit("other"))
    )
    return classified.withColumn("layout", layout)


def user_id_form(classified: DataFrame) -> DataFrame:
    """Add ``form`` of the payload's user_id field."""
    t = F.col("_t_user_id")
    uid = F.col("user_id")
    form = (
        F.when(t.isNull(), F.lit("absent"))
        .when(t == "null", F.lit("null"))
        .when(t == "number", F.lit("number"))
        .when(uid.rlike(r"^\s|\s$"), F.lit("padded"))
        .when(uid.rlike(r"^[0-9]+$"), F.lit("digits"))
        .otherwise(F.lit("string"))
    )
    return classified.withColumn("form", form)


def field_census_rows(raw: DataFrame) -> DataFrame:
    """One row per (message, top-level key) of every strict JSON object."""
    df = fence(with_payload(raw)).where(F.col("_obj"))
    rows = df.select(
        "kafka_partition", "kafka_offset", "kafka_ts", F.explode(P.object_map(F.col("_v"))).alias("field", "fv")
    ).select("kafka_partition", "kafka_offset", "kafka_ts", "field", P.json_type(F.col("fv")).alias("json_type"))
    return rows.dropDuplicates([*KAFKA_KEY, "field"])
