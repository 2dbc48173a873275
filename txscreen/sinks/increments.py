"""Tables that a repeated job extends, one numbered folder for each run or micro-batch.

An increment holds what its run changed; every WHOLE_EVERY-th one holds the
whole table. So writing costs what changed, and reading opens a bounded number
of folders. Writing a number again replaces that increment, which makes a
repeated run or a replayed micro-batch harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_EVERY = 20
NUMBER = "increment"


def increment_path(base: str, number: int) -> str:
    return f"{base.rstrip('/')}/{NUMBER}={number:012d}"


def next_increment(spark: SparkSession, base: str) -> int:
    """One more than the last finished increment under ``base``.

    A job that writes several tables asks the one it writes last: if it stops
    before that, its next run takes the same number and replaces what it left.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    storage = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = storage.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base, f"{NUMBER}=*/_SUCCESS")) or []
    return max((int(s.getPath().getParent().getName().split("=")[1]) + 1 for s in done), default=0)


def is_whole(number: int) -> bool:
    """Whether the increment ``number`` must hold the whole table."""
    return number % WHOLE_EVERY == 0


def increments_before(spark: SparkSession, base: str, number: int, schema: str) -> DataFrame | None:
    """The increments before ``number`` from the last whole one on, with their numbers; None before the first."""
    if number == 0:
        return None
    first = (number - 1) // WHOLE_EVERY * WHOLE_EVERY
    paths = [increment_path(base, i) for i in range(first, number)]
    return spark.read.schema(f"{schema}, {NUMBER} bigint").option("basePath", base).parquet(*paths)


def all_increments(spark: SparkSession, base: str, number: int, schema: str) -> DataFrame:
    """All increments before ``number``, for tables to which rows are only added."""
    if number == 0:
        return spark.createDataFrame([], schema)
    paths = [increment_path(base, i) for i in range(number)]
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).drop(NUMBER)


def newest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """For every key the row of the latest increment."""
    others = [c for c in rows.columns if c not in (*key, NUMBER)]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), NUMBER).alias("_latest"))
    return latest.select(*key, "_latest.*").select(*[c for c in rows.columns if c != NUMBER])


def write_changed(changed: DataFrame, known: DataFrame | None, base: str, number: int, key: Sequence[str]) -> None:
    """Write the changed rows, or the whole table if it is time for one.

    ``known`` is what :func:`increments_before` returned for ``number``.
    """
    if known is not None and is_whole(number):
        changed = newest(known.unionByName(changed.withColumn(NUMBER, F.lit(number).cast("long"))), key)
    changed.write.mode("overwrite").parquet(increment_path(base, number))
