"""Event-time parsing for payload ``timestamp`` text.

Accepted layout: ISO-8601 date, ``T`` or one space, ``HH:mm:ss``, an optional
fraction of 1 to 6 digits, and an optional ``Z`` or ``+HH:MM``/``-HH:MM``
offset; text without a zone is UTC.  Anything else yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def iso_event_time(text: Column) -> Column:
    """Parse ``text`` into a UTC TIMESTAMP, or NULL when it is not ISO-8601."""
    # In a text of this layout, only an offset has its sign in this place.
    zoned = (F.substring(text, -1, 1) == "Z") | F.substring(text, -6, 1).isin("+", "-")
    return F.when(text.rlike(ISO_PATTERN), F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp"))


def iso_zone_kind(text: Column) -> Column:
    """'iso_utc', 'iso_offset' or 'iso_no_zone' for parseable text, else NULL."""
    zone = F.regexp_extract(text, ISO_PATTERN, 4)
    parsed = iso_event_time(text)
    return (
        F.when(parsed.isNull(), F.lit(None).cast("string"))
        .when(zone == "Z", F.lit("iso_utc"))
        .when(zone == "", F.lit("iso_no_zone"))
        .otherwise(F.lit("iso_offset"))
    )


def full_detected_at_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffffZ`` (six fraction digits, UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def stateless_detected_at_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` (milliseconds, no zone)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")
