"""Session helpers: table loading and a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  Only when it is
    unset (a local session, as in tests) is a private folder created and
    registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
    local = tempfile.mkdtemp(prefix="txscreen-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the shared folder for one run of a job."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def enable_json_last_key_wins(spark: SparkSession) -> None:
    """Let repeated keys in a JSON object resolve to their last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def utc_session(spark: SparkSession) -> None:
    """Dates and zone-less timestamps in these jobs are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def short_scans(spark: SparkSession) -> None:
    """Let a scan form several tasks for each core unless the session sets their number.

    With one for each, a single further task doubles the time of the scan.
    """
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", str(4 * spark.sparkContext.defaultParallelism))


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used where several passes read the same expensive rows (for example
    decoded JSON): each pass then scans only the typed columns it needs, and
    the lineage is cut, so a lost executor recomputes from the table.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def passing_tables(spark: SparkSession, purpose: str) -> Iterator[Callable[..., DataFrame]]:
    """Yields a function that writes a table under a name and reads it back; the tables go when the block ends.

    Columns named after that divide the table into folders.  The tables are read
    once or twice, so no dictionaries of their values are built.
    """
    folder = new_run_dir(spark, purpose)

    def keep(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
        df.write.partitionBy(*partition_by).option("parquet.enable.dictionary", "false").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    try:
        yield keep
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
