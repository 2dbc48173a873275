"""Versioned tables in a shared folder: atomic replace.

A table lives under ``base``: each write goes to a new ``v=<n>`` folder, and the
highest version with Spark's ``_SUCCESS`` file is current.  That file appears in
one step after all data, so readers never see a half-written table and a write
that stops at any point leaves the previous version in place.  (A table format with transactions, where available, does the same.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def latest_version(spark: SparkSession, base: str) -> int | None:
    """The highest version whose write has completed."""
    fs, folder = _fs(spark, base)
    if not fs.exists(folder):
        return None
    done = []
    for status in fs.listStatus(folder):
        path = status.getPath()
        complete = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
        if path.getName().startswith("v=") and fs.exists(complete):
            done.append(int(path.getName()[2:]))
    return max(done, default=None)


def read_table(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame | None:
    """The current version of the table, or None when nothing was written yet."""
    v = latest_version(spark, base)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{base.rstrip('/')}/v={v:08d}")


def replace_table(df: DataFrame, base: str, partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as the next version and make it current; returns the version."""
    spark = df.sparkSession
    current = latest_version(spark, base)
    version = 0 if current is None else current + 1
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base.rstrip('/')}/v={version:08d}")
    return version
