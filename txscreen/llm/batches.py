"""How many texts Python workers get at once."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

ROWS, BYTES = 1000, 8 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Let the session hand rows to Python in small batches, so that many long texts never fill a worker.

    Smaller limits that the session already has stay. A single longer text is
    a batch of its own.
    """
    conf = docs.sparkSession.conf
    for name, most in (("maxRecordsPerBatch", ROWS), ("maxBytesPerBatch", BYTES)):
        key = f"spark.sql.execution.arrow.{name}"
        number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", conf.get(key).strip().lower()).groups()
        now = int(number) << 10 * " kmgtp".index(unit or " ")
        if not 0 < now <= most:
            conf.set(key, str(most))
    return docs
