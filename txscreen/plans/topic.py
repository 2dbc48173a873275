"""Jobs over the landed transaction topic (``tx_topic``).

Messages are read once per job: a strict JSON parse into a variant, from which
types, fields and the quarantine reason are derived inside the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.config import DEFAULT_EXEC, DEFAULT_RULES, ExecConfig, RuleConfig
from txscreen.functions.timeparse import iso_event_time
from txscreen.operators.history import HistorySpec, apply_history
from txscreen.operators.offsets import RANGES_SCHEMA, offset_ranges, unseen
from txscreen.operators.quantiles import exact_quantiles
from txscreen.operators.reasons import clock_column, filter_suspicious
from txscreen.operators.totals import count_distinct_with_null, with_totals
from txscreen.plans.detect import evaluate_arrivals, evaluate_full
from txscreen.session import load_table, new_run_dir, passing_tables, stage, utc_session
from txscreen.sinks.increments import (
    NUMBER, all_increments, increment_path, increments_before, is_whole, newest, next_increment, write_changed,
)
from txscreen.sources import topic as T

ALERT_OUTPUT = (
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

# Name under which the replayed topic is registered for SQL.
REPLAY_VIEW = "transactions_replay"


def tx_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    utc_session(spark)
    return load_table(spark, base_dir, "tx_topic")


def source_replay(spark, base_dir, view: str = REPLAY_VIEW) -> DataFrame:
    """The whole topic as a table (one row per message), registered as ``view``."""
    out = T.source_replay(tx_topic(spark, base_dir))
    out.createOrReplaceTempView(view)
    return out


def decode_transactions(spark, base_dir) -> DataFrame:
    """Evaluable messages as typed transactions with their event time."""
    return T.decode_transactions(tx_topic(spark, base_dir))


def quarantine_records(spark, base_dir) -> DataFrame:
    """Messages that cannot be evaluated, with the first error that applies."""
    return T.quarantine_records(tx_topic(spark, base_dir))


def _classified(spark, base_dir) -> DataFrame:
    return T.classified_messages(tx_topic(spark, base_dir))


def _accepted(spark, base_dir, extras: bool = False, digest: bool = False) -> DataFrame:
    """Evaluable messages, each once; optionally with ``extras`` and a payload digest.

    Both are computed before de-duplication so raw payloads never enter a shuffle.
    """
    c = T.classify_transactions(tx_topic(spark, base_dir)).where(F.col("error").isNull())
    if extras:
        c = T.passthrough_extras(c)
    if digest:
        c = c.withColumn("payload_sha256", F.sha2(F.col("value"), 256))
    return c.dropDuplicates(list(T.KAFKA_KEY))


def passthrough_fields(spark, base_dir) -> DataFrame:
    """Unknown payload fields of each evaluable message, as JSON text."""
    return _accepted(spark, base_dir, extras=True).select("kafka_partition", "kafka_offset", "extras")


# --- screening ------------------------------------------------------------


def topic_alerts_arrival_order(spark, base_dir, clock=None, cfg: RuleConfig = DEFAULT_RULES, extras: bool = True) -> DataFrame:
    """Batch run of the five-rule topic screening in arrival order (alert rows, optionally without ``extras``).

    Landed copies of a message are dropped inside the history shuffle.
    """
    accepted = T.classify_transactions(tx_topic(spark, base_dir)).where(F.col("error").isNull())
    columns = [c for c in ALERT_OUTPUT if extras or c != "extras"]
    if extras:
        accepted = T.passthrough_extras(accepted)
    acc = stage(accepted.select(*T.DECODED_COLUMNS, *(["extras"] if extras else [])), "topic-accepted")
    flagged = filter_suspicious(evaluate_arrivals(acc, cfg, dedup=T.KAFKA_KEY), "full")
    return flagged.withColumn("detected_at", clock_column(clock)).select(*columns)


def detect_full_topic_backfill(spark, base_dir, clock=None, cfg: RuleConfig = DEFAULT_RULES,
                               exec_cfg: ExecConfig = DEFAULT_EXEC) -> DataFrame:
    """Re-screen the whole topic in event-time order (late messages judged where they belong).

    Landed copies of a message are dropped inside the history shuffle, so the
    topic is shuffled once.
    """
    classified = T.classify_transactions(tx_topic(spark, base_dir))
    accepted = T.passthrough_extras(classified.where(F.col("error").isNull())).select(
        *T.DECODED_COLUMNS, "extras"
    )
    # Decoded once; the history passes (slice sizing, rows, carried tails) read the staged table.
    acc = stage(accepted, "topic-backfill-input")
    evaluated = evaluate_full(
        acc,
        cfg,
        exec_cfg,
        time_col="event_time",
        order=("transaction_id", "kafka_partition", "kafka_offset"),
        dedup=T.KAFKA_KEY,
    )
    flagged = filter_suspicious(evaluated, "full")
    return flagged.withColumn("detected_at", clock_column(clock)).select(*ALERT_OUTPUT)


def alert_corrections(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """What to raise, retract or change among the live alerts once every message is judged at its own time.

    Live alerts follow arrival order, settled ones event time. Each side keeps
    only its alerts before the two are compared.
    """
    acc = stage(_accepted(spark, base_dir).select(*T.DECODED_COLUMNS), "topic-accepted")
    live = filter_suspicious(evaluate_arrivals(acc, cfg), "full").select(*T.KAFKA_KEY, F.col("reasons").alias("live"))
    settled = filter_suspicious(
        evaluate_full(acc, cfg, order=("transaction_id", "kafka_partition", "kafka_offset")), "full"
    ).select(*T.KAFKA_KEY, F.col("reasons").alias("settled"))
    none = F.array().cast("array<string>")
    both = live.join(settled, list(T.KAFKA_KEY), "full_outer").select(
        *T.KAFKA_KEY, F.coalesce("live", none).alias("live_reasons"), F.coalesce("settled", none).alias("settled_reasons")
    )
    action = (
        F.when(F.size("live_reasons") == 0, F.lit("raise")).when(F.size("settled_reasons") == 0, F.lit("retract")).otherwise(F.lit("change"))
    )
    differing = both.where(F.col("live_reasons") != F.col("settled_reasons")).withColumn("action", action)
    return differing.join(acc.select(*T.KAFKA_KEY, "transaction_id", "user_id", "event_time"), list(T.KAFKA_KEY)).select(
        *T.KAFKA_KEY, "transaction_id", "user_id", "event_time", "action", "live_reasons", "settled_reasons"
    )


def velocity_by_arrival_time(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES, exec_cfg: ExecConfig = DEFAULT_EXEC):
    """Velocity timed by broker arrival, the closest replay of wall-clock counting."""
    c = _classified(spark, base_dir).where(F.col("error").isNull() | (F.col("error") == "bad_timestamp"))
    c = stage(c.select("kafka_partition", "kafka_offset", "kafka_ts", "user_id"), "topic-arrivals")
    spec = HistorySpec(
        user="user_id",
        time_us="_arr_us",
        order=("kafka_partition", "kafka_offset"),
        windows=(("trailing_count", cfg.velocity_window_us),),
    )
    out = apply_history(c.withColumn("_arr_us", F.unix_micros("kafka_ts")), spec, cfg, exec_cfg)
    return out.select(
        "kafka_partition", "kafka_offset", "user_id", "kafka_ts", "trailing_count",
        (F.col("trailing_count") > cfg.velocity_max_count).alias("flag"),
    )


# --- volume and skew ------------------------------------------------------


def heavy_hitter_users(spark, base_dir, min_share: float = 0.01) -> DataFrame:
    """Users sending at least ``min_share`` of all evaluable messages."""
    acc = _accepted(spark, base_dir)
    per_user = acc.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("kafka_ts").alias("first_seen"), F.max("kafka_ts").alias("last_seen")
    )
    total = acc.agg(F.count(F.lit(1)).alias("_total"))
    out = with_totals(per_user, total).withColumn("share", F.col("messages") / F.col("_total"))
    return out.where(F.col("share") >= min_share).select("user_id", "messages", "share", "first_seen", "last_seen")


def distinct_users_per_hour_approx(spark, base_dir, lg_k: int = 14) -> DataFrame:
    """Per arrival hour: messages and an HLL estimate of distinct paying users.

    Sketches merge map-side, so the cost does not depend on how users are spread.
    """
    acc = _accepted(spark, base_dir).withColumn("hour", F.date_trunc("hour", "kafka_ts"))
    out = acc.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg(F.col("user_id"), lg_k).alias("_sk")
    )
    return out.select("hour", "messages", F.hll_sketch_estimate("_sk").cast("double").alias("approx_users"))


def amount_quantiles_by_country_approx(spark, base_dir, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of amounts per country (values from the data)."""
    acc = _accepted(spark, base_dir).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = acc.groupBy("country").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return out.select("country", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_users(spark, base_dir, k: int = 20) -> DataFrame:
    """The ``k`` heaviest senders.

    Counts are combined map-side per user and only the top ``k`` of each
    partition reach the final merge, so the counts returned are exact (zero
    error, within any approximate bound).
    """
    acc = _accepted(spark, base_dir).where(F.col("user_id").isNotNull())
    counts = acc.groupBy("user_id").agg(F.count(F.lit(1)).alias("approx_messages"))
    return counts.orderBy(F.col("approx_messages").desc(), F.col("user_id")).limit(k)


# --- lateness -------------------------------------------------------------


def _with_lag(spark, base_dir) -> DataFrame:
    return _accepted(spark, base_dir).withColumn(
        "_lag_us", F.unix_micros("kafka_ts") - F.unix_micros("event_time")
    )


def late_arrival_report(spark, base_dir, late_seconds: int = 300, future_seconds: int = 60) -> DataFrame:
    """Per arrival hour: messages, late and future-dated counts, lag extremes."""
    d = _with_lag(spark, base_dir).withColumn("hour", F.date_trunc("hour", "kafka_ts"))
    return d.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_lag_us") > late_seconds * 1_000_000).alias("late"),
        F.count_if(F.col("_lag_us") < -future_seconds * 1_000_000).alias("future"),
        (F.max("_lag_us") / 1e6).alias("max_lag_seconds"),
        (F.min("_lag_us") / 1e6).alias("min_lag_seconds"),
    )


def ingest_lag_quantiles(spark, base_dir) -> DataFrame:
    """Per arrival date: exact nearest-rank p50/p90/p99 of ingest lag (seconds)."""
    d = _with_lag(spark, base_dir).withColumn("kafka_date", F.to_date("kafka_ts"))
    q = exact_quantiles(d, ["kafka_date"], "_lag_us", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select(
        "kafka_date",
        F.col("n").alias("messages"),
        *[(F.col(c) / 1e6).alias(c) for c in ("p50", "p90", "p99")],
        (F.col("max_value") / 1e6).alias("max_lag"),
    )


# --- producer health ------------------------------------------------------


def rejected_by_error(spark, base_dir) -> DataFrame:
    """Daily quarantined messages per error kind."""
    q = quarantine_records(spark, base_dir).withColumn("kafka_date", F.to_date("kafka_ts"))
    return q.groupBy("kafka_date", "error").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("kafka_ts").alias("first_offset_ts"),
        F.max("kafka_ts").alias("last_offset_ts"),
    )


def payload_field_census(spark, base_dir) -> DataFrame:
    """Top-level payload fields with their JSON types, counts and first arrival."""
    rows = T.field_census_rows(tx_topic(spark, base_dir))
    return rows.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("messages"), F.min("kafka_ts").alias("first_seen"))


def country_code_audit(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Country values on evaluable messages that are not two letters A-Z."""
    acc = _accepted(spark, base_dir).where(~F.coalesce(F.col("country").rlike(r"\A[A-Z]{2}\z"), F.lit(False)))
    out = acc.groupBy("country").agg(F.count(F.lit(1)).alias("messages"), count_distinct_with_null("user_id").alias("users"))
    cleaned = F.upper(F.regexp_replace(F.col("country"), r"^\s+|\s+$", ""))
    return out.withColumn("would_be_risky", F.coalesce(cleaned.isin(*cfg.risk_countries), F.lit(False)))


def timestamp_format_census(spark, base_dir) -> DataFrame:
    """Payloads per timestamp layout, and how many give a usable event time."""
    c = T.timestamp_layout(_classified(spark, base_dir).where(F.col("_obj")))
    return c.groupBy("layout").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("layout").startswith("iso_")).alias("usable")
    )


def user_id_form_counts(spark, base_dir) -> DataFrame:
    """Evaluable messages per form of user id (numeric, padded, digits, missing...)."""
    c = T.user_id_form(_accepted(spark, base_dir))
    return c.groupBy("form").agg(F.count(F.lit(1)).alias("messages"), count_distinct_with_null("user_id").alias("users"))


# --- duplicates -----------------------------------------------------------


def dedup_transactions(spark, base_dir) -> DataFrame:
    """One row per transaction id (first arrival) with its message count.

    Messages without an id are kept one by one.
    """
    acc = _accepted(spark, base_dir)
    cols = list(T.DECODED_COLUMNS)
    arrival = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    with_id = acc.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min_by(F.struct(*cols), arrival).alias("r"), F.count(F.lit(1)).alias("copies")
    )
    firsts = with_id.select("r.*", "copies")
    no_id = acc.where(F.col("transaction_id").isNull()).select(*cols, F.lit(1).cast("long").alias("copies"))
    return firsts.unionByName(no_id)


def duplicate_transaction_ids(spark, base_dir) -> DataFrame:
    """Transaction ids carried by several messages: retries (one payload) or conflicts."""
    acc = _accepted(spark, base_dir, digest=True).where(F.col("transaction_id").isNotNull())
    out = acc.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("payload_sha256").alias("payloads"),
        count_distinct_with_null("user_id").alias("users"),
        F.min("kafka_ts").alias("first_seen"),
        F.max("kafka_ts").alias("last_seen"),
    )
    return out.where(F.col("messages") >= 2)


# --- per-user state -------------------------------------------------------


def user_history(spark: SparkSession, base_dir: str) -> DataFrame:
    utc_session(spark)
    return load_table(spark, base_dir, "user_history")


def new_users_since_snapshot(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Topic users without snapshot history: messages, first arrival and alerts."""
    acc = _accepted(spark, base_dir).where(F.col("user_id").isNotNull())
    known = user_history(spark, base_dir).select("user_id")
    new = acc.join(known, "user_id", "left_anti")
    volume = new.groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"), F.min("kafka_ts").alias("first_seen"))
    alerts = (
        filter_suspicious(
            evaluate_arrivals(stage(_accepted(spark, base_dir).select(*T.DECODED_COLUMNS), "topic-accepted"), cfg),
            "full",
        )
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    return volume.join(alerts, "user_id", "left").select(
        "user_id", "messages", "first_seen", F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts")
    )


def user_history_audit(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per snapshot row: array sizes, order, window/stale/future times, last amounts."""
    h = user_history(spark, base_dir)
    return audit_snapshot(h, cfg)


def audit_snapshot(h: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    as_of = F.unix_micros("as_of")
    lower = as_of - F.lit(cfg.velocity_window_us)
    times = F.col("times")
    n = F.size(times)
    ordered = F.forall(
        F.zip_with(F.slice(times, 1, F.greatest(n - 1, F.lit(0))), F.slice(times, 2, F.greatest(n - 1, F.lit(0))), lambda a, b: a <= b),
        lambda x: x,
    )
    keep = cfg.rapid_history - 1
    amounts = F.col("amounts")
    return h.select(
        "user_id",
        F.size("times").alias("n_times"),
        F.size("amounts").alias("n_amounts"),
        F.when(n <= 1, F.lit(True)).otherwise(ordered).alias("times_sorted"),
        F.size(F.filter(times, lambda t: (t > lower) & (t <= as_of))).alias("in_window"),
        F.size(F.filter(times, lambda t: t <= lower)).alias("stale"),
        F.size(F.filter(times, lambda t: t > as_of)).alias("future"),
        F.slice(amounts, F.greatest(F.size(amounts) - (keep - 1), F.lit(1)), keep).alias("last_amounts"),
        F.size(F.filter(amounts, lambda a: F.isnan(a) | (F.abs(a) == F.lit(float("inf"))))).alias("non_finite"),
    )


def merge_snapshot(snapshot: DataFrame, accepted: DataFrame, as_of: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Next snapshot from ``snapshot`` and new evaluable messages (one-row ``as_of`` frame, column ``_as_of``)."""
    acc = accepted.where(F.col("user_id").isNotNull())
    entry = F.struct(
        F.col("kafka_ts"), F.col("kafka_partition"), F.col("kafka_offset"),
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("a"), F.unix_micros("event_time").alias("t"),
    )
    new = acc.groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("_new"))
    merged = with_totals(snapshot.select("user_id", "times", "amounts").join(new, "user_id", "full_outer"), as_of)
    lower = F.unix_micros("_as_of") - F.lit(cfg.velocity_window_us)
    empty_t, empty_a = F.array().cast("array<bigint>"), F.array().cast("array<double>")
    all_times = F.concat(F.coalesce("times", empty_t), F.coalesce(F.transform("_new", lambda e: e["t"]), empty_t))
    all_amounts = F.concat(F.coalesce("amounts", empty_a), F.coalesce(F.transform("_new", lambda e: e["a"]), empty_a))
    return merged.select(
        "user_id",
        F.col("_as_of").alias("as_of"),
        F.filter(all_times, lambda t: t > lower).alias("times"),
        all_amounts.alias("amounts"),
    )


SNAPSHOT_SCHEMA = "user_id string, as_of timestamp, times array<bigint>, amounts array<double>"


def update_snapshot_table(spark, base_dir: str, snapshot_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Merge the topic's new messages into the snapshot table at ``snapshot_dir``.

    The first run starts from ``user_history``; later ones write only the users
    that sent something.  A run records the offset ranges of exactly the rows
    it read, so messages that land meanwhile are merged by the next one.  The
    ranges are written last and finish the run: one that stops before is
    repeated from the same state.
    """
    number = next_increment(spark, f"{snapshot_dir}/offsets")
    known = increments_before(spark, f"{snapshot_dir}/snapshot", number, SNAPSHOT_SCHEMA)
    if known is None:
        known = user_history(spark, base_dir).withColumn(NUMBER, F.lit(-1).cast("long"))
    seen = increments_before(spark, f"{snapshot_dir}/offsets", number, RANGES_SCHEMA)
    seen = None if seen is None else seen.drop(NUMBER)
    with passing_tables(spark, "snapshot") as keep:
        landed = keep(T.classify_transactions(tx_topic(spark, base_dir)).select(*T.DECODED_COLUMNS, "error"), "messages")
        ranges = keep(offset_ranges(landed), "ranges")
        as_of = keep(landed.agg(F.max("kafka_ts").alias("_as_of")), "as_of")
        new = unseen(landed, ranges, seen).where(F.col("error").isNull() & F.col("user_id").isNotNull()).dropDuplicates(list(T.KAFKA_KEY))
        touched = newest(known, ["user_id"]).join(new.select("user_id").distinct(), "user_id", "left_semi")
        write_changed(merge_snapshot(touched, new, as_of, cfg), known, f"{snapshot_dir}/snapshot", number, ["user_id"])
        as_of.write.mode("overwrite").parquet(increment_path(f"{snapshot_dir}/as_of", number))
        noted = offset_ranges(landed, seen) if is_whole(number) else ranges
        noted.write.mode("overwrite").parquet(increment_path(f"{snapshot_dir}/offsets", number))
    return read_snapshot_table(spark, snapshot_dir, cfg)


def read_snapshot_table(spark, snapshot_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The snapshot after the last finished run, as of the latest arrival it knew."""
    number = next_increment(spark, f"{snapshot_dir}/offsets")
    rows = newest(increments_before(spark, f"{snapshot_dir}/snapshot", number, SNAPSHOT_SCHEMA), ["user_id"])
    as_of = spark.read.schema("_as_of timestamp").parquet(increment_path(f"{snapshot_dir}/as_of", number - 1))
    lower = F.unix_micros("_as_of") - F.lit(cfg.velocity_window_us)
    return with_totals(rows, as_of).select(
        "user_id", F.col("_as_of").alias("as_of"), F.filter("times", lambda t: t > lower).alias("times"), "amounts"
    )


def user_history_merge(spark, base_dir, new_as_of=None, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Next snapshot: prior history followed by each user's new topic messages.

    amounts: snapshot amounts then new amounts in arrival order; times:
    snapshot then new event times, keeping those inside the trailing window of
    ``new_as_of`` (default: the latest arrival on the topic).
    """
    if new_as_of is None:
        as_of = tx_topic(spark, base_dir).agg(F.max("kafka_ts").alias("_as_of"))
    else:
        if isinstance(new_as_of, dt.datetime) and new_as_of.tzinfo is None:
            new_as_of = new_as_of.replace(tzinfo=dt.timezone.utc)
        as_of = spark.range(1).select(F.lit(new_as_of).cast("timestamp").alias("_as_of"))
    return merge_snapshot(user_history(spark, base_dir), _accepted(spark, base_dir), as_of, cfg)


# --- keyed tables ---------------------------------------------------------


ARCHIVE_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, transaction_id string, user_id string, amount double, "
    "country string, timestamp string, event_date date"
)


def load_archive(spark, base_dir: str, table_dir: str) -> None:
    """Append the topic's new messages to the archive at ``table_dir``, and what does not decode to its ``rejected``.

    A load writes only messages whose offsets no earlier one held.  Its offsets
    are written last and finish it: a load that stops before is repeated.
    """
    number = next_increment(spark, f"{table_dir}/offsets")
    seen = increments_before(spark, f"{table_dir}/offsets", number, RANGES_SCHEMA)
    seen = None if seen is None else seen.drop(NUMBER)
    error = F.col("error_stateless")
    with passing_tables(spark, "archive-load") as keep:
        decoded = T.classify_transactions(tx_topic(spark, base_dir)).select(
            *T.KAFKA_KEY, "kafka_ts", "transaction_id", "user_id", "amount", "country", F.col("timestamp_text").alias("timestamp"),
            F.to_date(iso_event_time(F.col("timestamp_text"))).alias("event_date"),
            F.when(error.isNotNull(), F.col("value_text")).alias("value_text"), error.alias("error"),
        )
        landed = keep(decoded, "messages")
        ranges = keep(offset_ranges(landed), "ranges")
        new = unseen(landed, ranges, seen).dropDuplicates(list(T.KAFKA_KEY))
        rows = new.where(F.col("error").isNull()).drop("kafka_ts", "value_text", "error")
        rows.write.mode("overwrite").partitionBy("event_date").parquet(increment_path(f"{table_dir}/rows", number))
        rejected = new.where(F.col("error").isNotNull()).select(*T.KAFKA_KEY, "kafka_ts", "value_text", "error")
        rejected.write.mode("overwrite").parquet(increment_path(f"{table_dir}/rejected", number))
        noted = offset_ranges(landed, seen) if is_whole(number) else ranges
        noted.write.mode("overwrite").parquet(increment_path(f"{table_dir}/offsets", number))


def topic_to_archive_load(spark, base_dir, table_dir: str | None = None) -> DataFrame:
    """Land decoded messages as a typed table partitioned by event date; returns the table after the load.

    Loading offsets again adds nothing.
    """
    table_dir = table_dir or new_run_dir(spark, "archive-load")
    load_archive(spark, base_dir, table_dir)
    loads = next_increment(spark, f"{table_dir}/offsets")
    columns = [part.split()[0] for part in ARCHIVE_SCHEMA.split(", ")]
    return all_increments(spark, f"{table_dir}/rows", loads, ARCHIVE_SCHEMA).select(*columns)


ALERT_TABLE_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, transaction_id string, user_id string, amount double, "
    "country string, timestamp string, event_time timestamp, reasons array<string>, detected_at timestamp"
)


def alert_table_upsert(spark, base_dir, table_dir: str | None = None, runs: int = 2,
                       cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Screen the topic ``runs`` times and merge each run's alerts by message key.

    Reruns and replays never duplicate an alert; a rerun's row replaces the
    earlier one (newer ``detected_at``).  Returns the table after the last run.
    """
    table_dir, key = table_dir or new_run_dir(spark, "alert-table"), list(T.KAFKA_KEY)
    for _ in range(runs):
        number = next_increment(spark, table_dir)
        known = increments_before(spark, table_dir, number, ALERT_TABLE_SCHEMA)
        write_changed(topic_alerts_arrival_order(spark, base_dir, cfg=cfg, extras=False), known, table_dir, number, key)
    return newest(increments_before(spark, table_dir, next_increment(spark, table_dir), ALERT_TABLE_SCHEMA), key)
