"""Streaming screening jobs over a landed topic read as a stream.

A topic reader yields ``kafka_partition, kafka_offset, kafka_ts, value``; the
same code serves Kafka (``readStream.format("kafka")``) and landed files.

Every micro-batch is judged by the operators that judge tables. What they need
from earlier batches lies beside the output in two small tables: the last
messages of each user (``history``) and the ranges of offsets already handled
(``offsets``). A batch writes its outputs and its part of both tables into
folders named after its number. If it is replayed after a failure, it starts
from the same predecessors and replaces them, so results are exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txscreen.config import DEFAULT_RULES, RuleConfig
from txscreen.functions import payload as P
from txscreen.operators.carried import CARRIED, HISTORY_SCHEMA, history_after, history_of_snapshot
from txscreen.operators.history import HistorySpec, apply_history
from txscreen.operators.offsets import RANGES_SCHEMA, offset_ranges, outside, unseen
from txscreen.operators.reasons import TX_COLUMNS, clock_column, reasons_positional, stateless_suspicious
from txscreen.plans.detect import DatedRules, Rule, evaluate_arrivals
from txscreen.session import enable_json_last_key_wins, passing_tables
from txscreen.sinks.increments import NUMBER, increment_path, increments_before, is_whole, newest, write_changed
from txscreen.sinks.messages import alert_lines, alert_message, stateless_alert_messages
from txscreen.sources import topic as T

TOPIC_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic (a folder of Parquet files, or one file) as a stream.

    File streams watch folders; a single file is read through a glob that
    matches only that file.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def read_topic_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream with the landed-topic columns.

    ``starting="latest"`` skips the backlog on a first start; a restart always
    continues from the checkpointed offsets.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        "value",
    )


KEY = list(T.KAFKA_KEY)

# Gets the alert messages of a micro-batch (coordinates and ``value``) and its number.
Publisher = Callable[[DataFrame, int], None]


def new_messages(landed: DataFrame, ranges: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """The messages of a micro-batch that no earlier one had, after noting their offsets.

    Copies within the batch stay. A partition may land any time after the
    others: nothing is dropped for its age.
    """
    known = increments_before(landed.sparkSession, f"{out_dir}/offsets", batch_id, RANGES_SCHEMA)
    if known is not None:
        known = known.drop(NUMBER)
    noted = offset_ranges(landed, known) if known is not None and is_whole(batch_id) else ranges
    noted.write.mode("overwrite").parquet(increment_path(f"{out_dir}/offsets", batch_id))
    return unseen(landed, ranges, known)


FULL_ALERT_COLUMNS = (
    "kafka_partition",
    "kafka_offset",
    "transaction_id",
    "user_id",
    "amount",
    "country",
    "timestamp",
    "event_time",
    "reasons",
    "extras",
    "detected_at",
)


EVALUATED_COLUMNS = (
    "kafka_partition",
    "kafka_offset",
    "user_id",
    "event_time",
    "effective_time",
    "velocity_flag",
    "rapid_flag",
)


RECENT_COLUMNS = (*KEY, "user_id", "event_time")


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:012d}"


ALERT_TEXTS = ("transaction_id", "country", "timestamp", "value_text")


def with_alert_texts(judged: DataFrame) -> DataFrame:
    """``judged`` with the texts of alerts only, as those of other messages are not read again."""
    return judged.withColumns({name: F.when(F.size("reasons") > 0, F.col(name)) for name in ALERT_TEXTS})


def alerts_as_sent(flagged: DataFrame, clock=None) -> DataFrame:
    """Alert rows with unknown fields (``extras``), detection time and wire form (``value``), from their payload texts."""
    sent = flagged.withColumn("_v", F.parse_json("value_text")).withColumn("detected_at", clock_column(clock))
    return sent.select(
        *[c for c in FULL_ALERT_COLUMNS if c not in ("extras", "detected_at")],
        P.extras_map(F.col("_v"), T.TX_FIELDS + T.ALERT_OWNED_FIELDS).alias("extras"),
        "detected_at",
        alert_message(F.col("_v"), F.col("reasons"), F.col("detected_at")).alias("value"),
    )


def start_full_stream(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    cfg: RuleConfig = DEFAULT_RULES,
    snapshot: DataFrame | None = None,
    trigger: dict | None = None,
    log_to_console: bool = False,
    write_evaluated: bool = False,
    extra_rules: Sequence[Rule] = (),
    dated_rules: Sequence[DatedRules] = (),
    publish: Publisher | None = None,
) -> StreamingQuery:
    """Run the five-rule detector on a stream.

    Writes per micro-batch: ``alerts`` (Parquet), ``alert_messages`` (JSON
    lines that keep the transaction as it was sent), ``alert_log`` (text lines)
    and ``rejected`` (Parquet dead letters); with ``write_evaluated`` also the
    per-message history flags (``evaluated``).  Users start from ``snapshot``
    on the first batch.  ``extra_rules`` and ``dated_rules`` are those of
    :func:`txscreen.plans.detect.evaluate_full`.

    ``publish`` sends the batch's alert messages, read from the stored alerts,
    to any sink.  If it fails, the stream stops, and its next start repeats the
    batch: messages can then be sent twice, but none is lost.

    Messages are judged in arrival order within a micro-batch, and batches one
    after the other.
    """
    spark = stream.sparkSession
    enable_json_last_key_wins(spark)
    configs = [cfg, *[dated for _, dated in dated_rules]]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def put(df: DataFrame, name: str):
            df.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/{name}", batch_id))

        with passing_tables(spark, "screening") as keep:
            decoded = T.classify_transactions(batch).select(*T.DECODED_COLUMNS, "value_text", "error")
            landed = keep(decoded, "messages")
            messages = new_messages(landed, keep(offset_ranges(landed), "ranges"), out_dir, batch_id)
            rejected = messages.where(F.col("error").isNotNull()).select(*KEY, "kafka_ts", "value_text", "error")
            put(rejected.dropDuplicates(KEY), "rejected")

            known = increments_before(spark, f"{out_dir}/history", batch_id, HISTORY_SCHEMA)
            if known is None and snapshot is not None:
                known = history_of_snapshot(snapshot, configs).withColumn(NUMBER, F.lit(-1).cast("long"))
            history = spark.createDataFrame([], HISTORY_SCHEMA) if known is None else newest(known, ["user_id"])
            accepted = messages.where(F.col("error").isNull())
            judged = evaluate_arrivals(
                accepted.drop("error"), cfg, history=history, dedup=T.KAFKA_KEY, extra_rules=extra_rules, dated_rules=dated_rules
            )
            screened = keep(with_alert_texts(judged), "screened")
            write_changed(history_after(screened, configs), known, f"{out_dir}/history", batch_id, ["user_id"])

            new = screened.where(~F.col(CARRIED))
            if write_evaluated:
                put(new.select(*EVALUATED_COLUMNS), "evaluated")
            put(alerts_as_sent(new.where(F.size("reasons") > 0)), "alerts")
        alerts = spark.read.parquet(_batch_path(f"{out_dir}/alerts", batch_id))
        alerts.select("value").write.mode("overwrite").text(_batch_path(f"{out_dir}/alert_messages", batch_id))
        lines = alert_lines(alerts)
        lines.write.mode("overwrite").text(_batch_path(f"{out_dir}/alert_log", batch_id))
        if log_to_console:
            for row in lines.toLocalIterator():
                print(row.line, flush=True)
        if publish is not None:
            publish(alerts.select(*KEY, "value"), batch_id)

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


STATELESS_ALERT_COLUMNS = ("kafka_partition", "kafka_offset", *TX_COLUMNS, "reasons", "detected_at")


def start_stateless_stream(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    cfg: RuleConfig = DEFAULT_RULES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run the three-rule detector on a stream; alerts, JSON messages and dead letters."""
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with passing_tables(spark, "screening") as keep:
            error = F.col("error_stateless")
            decoded = T.classify_transactions(batch).select(
                *KEY, "kafka_ts", "transaction_id", "user_id", "amount", "country",
                F.col("timestamp_text").alias("timestamp"), F.when(error.isNotNull(), F.col("value_text")).alias("value_text"),
                error.alias("error"),
            )
            landed = keep(decoded, "messages")
            messages = new_messages(landed, keep(offset_ranges(landed), "ranges"), out_dir, batch_id)
            rejected = messages.where(F.col("error").isNotNull()).select(*KEY, "kafka_ts", "value_text", "error")
            rejected.dropDuplicates(KEY).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/rejected", batch_id))
            suspicious = messages.where(F.col("error").isNull() & stateless_suspicious(cfg)).dropDuplicates(KEY)
            alerts = reasons_positional(suspicious, cfg).withColumn("detected_at", F.date_trunc("millisecond", F.current_timestamp()))
            alerts.select(*STATELESS_ALERT_COLUMNS).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/alerts", batch_id))
        alerts = spark.read.parquet(_batch_path(f"{out_dir}/alerts", batch_id))
        stateless_alert_messages(alerts).write.mode("overwrite").text(_batch_path(f"{out_dir}/alert_messages", batch_id))

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_output(spark: SparkSession, out_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Everything a streaming job wrote to output ``name`` across all batches and runs."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(f"{out_dir.rstrip('/')}/{name}").drop("batch")


def start_watermarked_velocity(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    cfg: RuleConfig = DEFAULT_RULES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Event-time velocity with a lateness bound; per-user state expires.

    The watermark lies ``lateness`` before the latest event time of all earlier
    micro-batches. Messages that are not after it are dropped. ``recent`` holds,
    beside the output, the messages that a later one can still count.
    """
    spark = stream.sparkSession
    window = F.expr(f"INTERVAL {int(cfg.velocity_window_seconds)} SECONDS")
    spec = HistorySpec(
        user="user_id", time_us="event_us", order=("is_new", *KEY), windows=(("trailing_count", cfg.velocity_window_us),), dedup=T.KAFKA_KEY
    )

    def watermark(times: DataFrame) -> Column:
        latest = times.agg(F.max(F.unix_micros("event_time"))).first()[0]
        return F.timestamp_micros(F.lit(latest).cast("long")) - F.lit(lateness).cast("interval")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with passing_tables(spark, "velocity") as keep:
            landed = keep(T.classify_transactions(batch).select(*RECENT_COLUMNS, "error"), "messages")
            messages = new_messages(landed, keep(offset_ranges(landed), "ranges"), out_dir, batch_id)
            rows = messages.where(F.col("error").isNull()).select(*RECENT_COLUMNS)
            earlier = spark.createDataFrame([], rows.schema)
            if batch_id > 0:
                earlier = spark.read.schema(rows.schema).parquet(_batch_path(f"{out_dir}/recent", batch_id - 1))
                rows = rows.where(F.coalesce(F.col("event_time") > watermark(earlier), F.lit(True)))
            both = rows.withColumn("is_new", F.lit(True)).unionByName(earlier.withColumn("is_new", F.lit(False)))
            counted = apply_history(both.withColumn("event_us", F.unix_micros("event_time")), spec, cfg).where("is_new")
            count = F.col("trailing_count").cast("long")
            judged = counted.select(*RECENT_COLUMNS, count.alias("trailing_count"), (count > cfg.velocity_max_count).alias("flag"))
            judged.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/velocity", batch_id))
        judged = spark.read.schema(judged.schema).parquet(_batch_path(f"{out_dir}/velocity", batch_id))
        seen = judged.select(*RECENT_COLUMNS).unionByName(earlier)
        recent = seen.where(F.col("event_time") > watermark(seen) - window)
        recent.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/recent", batch_id))

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _versions_below(spark: SparkSession, base: str, limit: int) -> int | None:
    """The greatest ``batch=<id>`` folder under ``base`` with id below ``limit``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    ids = [i for i in ids if i < limit]
    return max(ids) if ids else None


MINUTE_COUNTS_SCHEMA = "minute timestamp, label string, alerts bigint"


def start_alert_minute_counts(
    stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per-minute alert counts by label from the alert topic stream.

    Each micro-batch adds its counts to the previous totals and writes the new
    totals as ``totals/batch=<id>`` (a replayed batch rebuilds the same folder
    from the same predecessor, so nothing is counted twice), plus the updated
    rows of the minutes it touched as ``updates/batch=<id>``.  Totals only
    grow by addition, so nothing arriving late is ever dropped.
    """
    from txscreen.sources import alerts as A

    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with passing_tables(spark, "minute-counts") as keep:
            labels = F.when(F.col("error").isNull(), F.concat(F.array_distinct("labels"), F.array(F.lit("ALL"))))
            landed = keep(A.classify_alerts(batch).select(*KEY, "kafka_ts", labels.alias("labels")), "messages")
            messages = new_messages(landed, keep(offset_ranges(landed), "ranges"), out_dir, batch_id).dropDuplicates(KEY)
            tagged = messages.select(F.date_trunc("minute", "kafka_ts").alias("minute"), F.explode("labels").alias("label"))
            partial = keep(tagged.groupBy("minute", "label").agg(F.count(F.lit(1)).alias("alerts")), "counts")
            add_counts(partial, batch_id)

    def add_counts(partial: DataFrame, batch_id: int) -> None:
        prev_id = _versions_below(spark, f"{out_dir}/totals", batch_id)
        if prev_id is None:
            totals = partial
        else:
            prev = spark.read.schema(MINUTE_COUNTS_SCHEMA).parquet(_batch_path(f"{out_dir}/totals", prev_id))
            totals = prev.unionByName(partial).groupBy("minute", "label").agg(F.sum("alerts").cast("long").alias("alerts"))
        totals.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/totals", batch_id))
        fresh = spark.read.schema(MINUTE_COUNTS_SCHEMA).parquet(_batch_path(f"{out_dir}/totals", batch_id))
        fresh.join(partial.select("minute", "label"), ["minute", "label"], "left_semi").write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/updates", batch_id)
        )

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def minute_count_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-minute totals (the latest batch's totals)."""
    latest = _versions_below(spark, f"{out_dir}/totals", 2**62)
    if latest is None:
        return spark.createDataFrame([], MINUTE_COUNTS_SCHEMA)
    return spark.read.schema(MINUTE_COUNTS_SCHEMA).parquet(_batch_path(f"{out_dir}/totals", latest))


def live_marker_filter(spark: SparkSession, stream: DataFrame, backlog: DataFrame, marker_dir: str) -> DataFrame:
    """Skip the backlog present at the first start of a file-landed topic.

    The first start records the offset ranges of ``backlog``, the topic as it
    has landed by then; every later restart reuses this record. All other
    messages are screened, also lower offsets that land later. (On Kafka use
    ``read_topic_kafka(..., starting="latest")`` instead.)
    """
    from txscreen.sinks.tables import read_table, replace_table

    landed = read_table(spark, marker_dir)
    if landed is None:
        replace_table(offset_ranges(backlog), marker_dir)
        landed = read_table(spark, marker_dir)
    return outside(stream, landed)
