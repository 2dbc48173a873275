"""Synthetic transaction tables of any size, for load tests.

Every field of row ``id`` is drawn from ``xxhash64(id, seed, field)``, so the
table does not depend on how Spark partitions the work.  The value ranges are
those of the legacy random producer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ranges of the legacy producer: 20 users, six countries, amounts 1.00 to 10000.00,
# ten-character ids from upper-case letters and digits.
USER_COUNT = 20
COUNTRIES = ("PT", "ES", "FR", "DE", "US", "BR")
MIN_CENTS, MAX_CENTS = 100, 1_000_000
ID_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
ID_LENGTH = 10
# Mean spacing of generated events and the spread around it (milliseconds).
STEP_MS, JITTER_MS = 550, 450


def _draw(seed: int, field: str, k: int):
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(k))


def generate_transactions(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    start: dt.datetime = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc),
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` transactions: transaction_id, user_id, amount, country, timestamp."""
    ids = spark.range(rows, numPartitions=partitions) if partitions else spark.range(rows)
    chars = [
        F.substring(F.lit(ID_ALPHABET), (_draw(seed, f"tid{i}", len(ID_ALPHABET)) + 1).cast("int"), 1)
        for i in range(ID_LENGTH)
    ]
    cents = _draw(seed, "amount", MAX_CENTS - MIN_CENTS + 1) + MIN_CENTS
    start_ms = int(start.timestamp() * 1000)
    ts_ms = F.lit(start_ms) + F.col("id") * STEP_MS + _draw(seed, "ts", JITTER_MS)
    return ids.select(
        F.concat(*chars).alias("transaction_id"),
        F.concat(F.lit("user_"), (_draw(seed, "user", USER_COUNT) + 1).cast("string")).alias("user_id"),
        (cents / F.lit(100.0)).alias("amount"),
        F.element_at(F.array(*[F.lit(c) for c in COUNTRIES]), (_draw(seed, "country", len(COUNTRIES)) + 1).cast("int")).alias("country"),
        F.date_format(F.timestamp_millis(ts_ms), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
    )
