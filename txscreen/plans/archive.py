"""Jobs over the typed transaction archive (batch back-tests and reports).

Every job takes ``(spark, base_dir)`` and reads ``tx_archive`` from that
folder; the DataFrame-level functions they wrap are reusable on any typed
transaction table with the same five columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txscreen.config import DEFAULT_EXEC, DEFAULT_RULES, FULL_LABELS, ExecConfig, RuleConfig
from txscreen.functions import rules
from txscreen.operators.history import HistorySpec, apply_history
from txscreen.operators.totals import with_totals
from txscreen.operators.reasons import (
    TX_COLUMNS,
    filter_suspicious as _filter,
    reasons_positional as _positional,
    stamp_alerts as _stamp,
    stateless_suspicious,
)
from txscreen.plans.detect import ARCHIVE_ORDER, archive_rejection, evaluate_full_archive
from txscreen.session import load_table, utc_session
from txscreen.sinks import messages

# Fixed detection time of archive back-tests, so reruns give identical rows.
DEFAULT_CLOCK = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def archive(spark: SparkSession, base_dir: str) -> DataFrame:
    utc_session(spark)
    return load_table(spark, base_dir, "tx_archive")


def _flag(df: DataFrame, flag) -> DataFrame:
    return df.select(*TX_COLUMNS, flag.alias("flag"))


# --- per-row rules -------------------------------------------------------


def rule_high_value(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES):
    """HIGH_VALUE on every archive row (a missing amount counts as 0)."""
    return _flag(archive(spark, base_dir), rules.high_value(F.col("amount"), cfg))


def rule_risk_country(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES):
    """RISK_COUNTRY on every archive row (exact, case-sensitive codes)."""
    return _flag(archive(spark, base_dir), rules.risk_country(F.col("country"), cfg))


def rule_round_amount(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES):
    """ROUND_AMOUNT, exact-multiple form, on every archive row."""
    return _flag(archive(spark, base_dir), rules.round_amount(F.col("amount"), cfg))


def rule_round_amount_truncated(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES):
    """ROUND_AMOUNT, integer-part form, on every archive row."""
    return _flag(archive(spark, base_dir), rules.round_amount_truncated(F.col("amount"), cfg))


# --- history rules -------------------------------------------------------


def _evaluable(spark, base_dir) -> DataFrame:
    return archive_rejection(archive(spark, base_dir)).where(F.col("reject_reason").isNull()).drop("reject_reason")


def trailing_counts(df: DataFrame, windows_us: dict[str, int], exec_cfg: ExecConfig = DEFAULT_EXEC) -> DataFrame:
    """Per-user trailing counts (one column per window) in archive order."""
    spec = HistorySpec(
        user="user_id",
        time_us="_time_us",
        order=ARCHIVE_ORDER,
        windows=tuple(windows_us.items()),
    )
    return apply_history(df.withColumn("_time_us", F.unix_micros("event_time")), spec, exec_cfg=exec_cfg).drop("_time_us")


def rule_high_velocity(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES, exec_cfg: ExecConfig = DEFAULT_EXEC):
    """Trailing count per evaluable row and HIGH_VELOCITY (count above the limit)."""
    out = trailing_counts(_evaluable(spark, base_dir), {"trailing_count": cfg.velocity_window_us}, exec_cfg)
    return out.select(
        *TX_COLUMNS, "event_time", "trailing_count", (F.col("trailing_count") > cfg.velocity_max_count).alias("flag")
    )


def rule_rapid_increase(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES, exec_cfg: ExecConfig = DEFAULT_EXEC):
    """RAPID_INCREASE per evaluable row, amounts in archive order."""
    df = _evaluable(spark, base_dir)
    spec = HistorySpec(user="user_id", time_us="_time_us", order=ARCHIVE_ORDER, amount="_amt")
    prepared = df.withColumn("_time_us", F.unix_micros("event_time")).withColumn("_amt", rules.rule_amount(F.col("amount")))
    out = apply_history(prepared, spec, cfg, exec_cfg)
    return out.select(*TX_COLUMNS, "event_time", F.col("rapid_flag").alias("flag"))


# --- reasons, filters and alerts ----------------------------------------


def evaluated(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES, exec_cfg: ExecConfig = DEFAULT_EXEC) -> DataFrame:
    """Every evaluable archive row with its five-rule ``reasons``."""
    return evaluate_full_archive(archive(spark, base_dir), cfg, exec_cfg)


def reasons_compact(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES):
    """Labels of the five rules that fired, per evaluable row (possibly empty)."""
    return evaluated(spark, base_dir, cfg).select(*TX_COLUMNS, "event_time", "reasons")


def reasons_positional(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES):
    """Three positional reason slots per archive row."""
    return _positional(archive(spark, base_dir), cfg).select(*TX_COLUMNS, "reasons")


def filter_suspicious(spark, base_dir, profile: str = "full", cfg: RuleConfig = DEFAULT_RULES):
    """Rows on which a rule of the profile fired (full by default)."""
    if profile == "full":
        return _filter(reasons_compact(spark, base_dir, cfg), "full")
    df = archive(spark, base_dir)
    return _positional(df.where(stateless_suspicious(cfg)), cfg).select(
        *TX_COLUMNS, F.lit(None).cast("timestamp").alias("event_time"), "reasons"
    )


def stamp_alerts(spark, base_dir, profile: str = "full", clock=None, cfg: RuleConfig = DEFAULT_RULES):
    """Suspicious rows as alerts with ``detected_at`` in the profile's precision.

    ``clock`` defaults to the time of the run (one value for every row).
    """
    return _stamp(filter_suspicious(spark, base_dir, profile, cfg), profile, clock)


def detect_full_archive(spark, base_dir, clock=DEFAULT_CLOCK, cfg: RuleConfig = DEFAULT_RULES):
    """Five-rule back-test of the archive: one alert per flagged evaluable row."""
    flagged = _filter(evaluated(spark, base_dir, cfg), "full")
    return _stamp(flagged, "full", clock, keep=("event_time",)).select(
        *TX_COLUMNS, "event_time", "reasons", "detected_at"
    )


def archive_quarantine(spark, base_dir) -> DataFrame:
    """Archive rows the five-rule detector cannot evaluate, with the reason."""
    return archive_rejection(archive(spark, base_dir)).where(F.col("reject_reason").isNotNull()).drop("event_time")


def detect_stateless_archive(spark, base_dir, clock=DEFAULT_CLOCK, cfg: RuleConfig = DEFAULT_RULES):
    """Three-rule back-test: one alert per row on which a per-row rule fired."""
    from txscreen.plans.detect import detect_stateless

    return _stamp(detect_stateless(archive(spark, base_dir), cfg), "stateless", clock)


# --- comparing the two detectors ----------------------------------------


def _both_profiles(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Every archive row with ``reasons_full`` (NULL when rejected) and
    ``reasons_stateless``; rejected rows are kept via a union, not a join."""
    df = archive_rejection(archive(spark, base_dir))
    ok = df.where(F.col("reject_reason").isNull()).drop("reject_reason")
    full = evaluate_full_archive_rows(ok, cfg).withColumnRenamed("reasons", "reasons_full")
    rejected = df.where(F.col("reject_reason").isNotNull()).select(
        *TX_COLUMNS, F.lit(None).cast("array<string>").alias("reasons_full")
    )
    both = full.select(*TX_COLUMNS, "reasons_full").unionByName(rejected)
    return _positional(both, cfg).withColumnRenamed("reasons", "reasons_stateless")


def evaluate_full_archive_rows(ok: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    from txscreen.plans.detect import evaluate_full

    return evaluate_full(ok, cfg, time_col="event_time", order=ARCHIVE_ORDER)


def compare_profiles(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES):
    """Archive rows where the five-rule and three-rule detectors disagree."""
    both = _both_profiles(spark, base_dir, cfg)
    full = F.coalesce(F.col("reasons_full"), F.array().cast("array<string>"))
    stateless = F.array_compact(F.col("reasons_stateless"))
    out = both.withColumn("full_only", F.array_except(full, stateless)).withColumn(
        "stateless_only", F.array_except(stateless, full)
    )
    return out.where((F.size("full_only") > 0) | (F.size("stateless_only") > 0)).select(
        *TX_COLUMNS, "reasons_full", "reasons_stateless", "full_only", "stateless_only"
    )


def profile_diff_summary(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES):
    """Per label: rows where both detectors, or only one, produced it."""
    both = _both_profiles(spark, base_dir, cfg)
    full = F.coalesce(F.col("reasons_full"), F.array().cast("array<string>"))
    stateless = F.col("reasons_stateless")
    aggs = []
    for label in FULL_LABELS:
        in_full, in_st = F.array_contains(full, label), F.coalesce(F.array_contains(stateless, label), F.lit(False))
        aggs += [
            F.count_if(in_full & in_st).alias(f"{label}|both"),
            F.count_if(in_full & ~in_st).alias(f"{label}|full_only"),
            F.count_if(~in_full & in_st).alias(f"{label}|stateless_only"),
        ]
    wide = both.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(label).alias("label"),
                    F.col(f"`{label}|both`").alias("both"),
                    F.col(f"`{label}|full_only`").alias("full_only"),
                    F.col(f"`{label}|stateless_only`").alias("stateless_only"),
                )
                for label in FULL_LABELS
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


# --- reports over the five-rule results ----------------------------------


def rule_hit_counts_daily(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES):
    """Per event date and label: rows evaluated, label hits and alerts."""
    ev = evaluated(spark, base_dir, cfg).withColumn("event_date", F.to_date("event_time"))
    aggs = [F.count(F.lit(1)).alias("evaluated"), F.count_if(F.size("reasons") > 0).alias("alerts")]
    aggs += [F.count_if(F.array_contains("reasons", label)).alias(label) for label in FULL_LABELS]
    daily = ev.groupBy("event_date").agg(*aggs)
    per_label = F.explode(
        F.array(*[F.struct(F.lit(label).alias("label"), F.col(label).alias("hits")) for label in FULL_LABELS])
    )
    return daily.select("event_date", "evaluated", "alerts", per_label.alias("x")).select(
        "event_date", "x.label", "evaluated", "x.hits", "alerts"
    )


def alerts_per_user(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES):
    """Per user: rows evaluated, alerts, hits per rule, first and last alert time."""
    ev = evaluated(spark, base_dir, cfg)
    alert = F.size("reasons") > 0
    return ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(alert).alias("alerts"),
        *[F.count_if(F.array_contains("reasons", label)).alias(label.lower()) for label in FULL_LABELS],
        F.min(F.when(alert, F.col("event_time"))).alias("first_alert"),
        F.max(F.when(alert, F.col("event_time"))).alias("last_alert"),
    )


def top_alerted_users(spark, base_dir, limit: int = 100, cfg: RuleConfig = DEFAULT_RULES):
    """The users with most five-rule alerts (ties broken by user id)."""
    per_user = alerts_per_user(spark, base_dir, cfg).where(F.col("user_id").isNotNull() & (F.col("alerts") > 0))
    top = per_user.orderBy(F.col("alerts").desc(), F.col("user_id").asc()).limit(limit)
    w = Window.orderBy(F.col("alerts").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "alerts", "transactions")


def threshold_sweep_high_value(
    spark, base_dir, thresholds=(1000.0, 2000.0, 3000.0, 5000.0, 10000.0, 20000.0), cfg: RuleConfig = DEFAULT_RULES
):
    """Rows reaching each high-value threshold and the alerts that would result."""
    ev = evaluated(spark, base_dir, cfg)
    amount = rules.rule_amount(F.col("amount"))
    other = F.exists("reasons", lambda x: x != F.lit("HIGH_VALUE"))
    aggs = []
    for i, t in enumerate(thresholds):
        hv = ~F.isnan(amount) & (amount >= F.lit(float(t)))
        aggs += [F.count_if(hv).alias(f"hv{i}"), F.count_if(hv | other).alias(f"al{i}")]
    wide = ev.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(float(t)).alias("threshold"), F.col(f"hv{i}").alias("high_value"), F.col(f"al{i}").alias("alerts"))
                for i, t in enumerate(thresholds)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def velocity_limit_sweep(
    spark, base_dir, windows_minutes=(1, 5, 15, 60), limits=(3, 5, 10), exec_cfg: ExecConfig = DEFAULT_EXEC
):
    """Rows and users the velocity rule flags for a grid of windows and limits.

    All windows are counted in one pass over the per-user timeline.
    """
    cols = {f"c{m}": int(m) * 60 * 1_000_000 for m in windows_minutes}
    counted = trailing_counts(_evaluable(spark, base_dir), cols, exec_cfg)
    grid = F.explode(
        F.array(
            *[
                F.struct(F.lit(int(m)).alias("window_minutes"), F.lit(int(k)).alias("max_count"), (F.col(f"c{m}") > k).alias("hit"))
                for m in windows_minutes
                for k in limits
            ]
        )
    )
    cells = counted.select("user_id", grid.alias("g")).select("user_id", "g.*")
    flagged = cells.where("hit")
    per_cell_user = flagged.groupBy("window_minutes", "max_count", "user_id").agg(F.count(F.lit(1)).alias("n"))
    found = per_cell_user.groupBy("window_minutes", "max_count").agg(
        F.sum("n").alias("flagged"), F.count(F.lit(1)).alias("users")
    )
    all_cells = counted.sparkSession.createDataFrame(
        [(int(m), int(k)) for m in windows_minutes for k in limits], "window_minutes int, max_count int"
    )
    return all_cells.join(found, ["window_minutes", "max_count"], "left").select(
        "window_minutes",
        "max_count",
        F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
    )


def alert_rate_by_country(spark, base_dir, cfg: RuleConfig = DEFAULT_RULES):
    """Per country (exact text) and event date: rows, alerts and alert rate."""
    ev = evaluated(spark, base_dir, cfg).withColumn("event_date", F.to_date("event_time"))
    out = ev.groupBy("country", "event_date").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.size("reasons") > 0).alias("alerts")
    )
    return out.withColumn("alert_rate", F.col("alerts") / F.col("transactions"))


# --- data quality -------------------------------------------------------


def archive_dedup(spark, base_dir):
    """Distinct archive rows with the number of copies of each.

    Grouping treats NULLs as equal and every NaN as one value.
    """
    df = archive(spark, base_dir)
    return df.groupBy(*TX_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def archive_quality_profile(spark, base_dir):
    """One-row profile of the archive's defects."""
    df = archive_rejection(archive(spark, base_dir))
    amount = F.col("amount")
    non_finite = amount.isNotNull() & (F.isnan(amount) | (F.abs(amount) == F.lit(float("inf"))))
    totals = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_transaction_id"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(amount.isNull()).alias("null_amount"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_if(non_finite).alias("non_finite_amount"),
        F.count_if(amount < 0).alias("negative_amount"),
        F.count_if(amount == 0).alias("zero_amount"),
        F.count_if(F.col("event_time").isNull()).alias("bad_timestamp"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    distinct_rows = archive_dedup(spark, base_dir).agg(F.count(F.lit(1)).alias("distinct_rows"))
    ids = (
        df.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("repeated_ids"))
    )
    return with_totals(with_totals(totals, distinct_rows), ids).select(
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "null_transaction_id",
        "null_user_id",
        "null_amount",
        "null_country",
        "non_finite_amount",
        "negative_amount",
        "zero_amount",
        "bad_timestamp",
        "rejected",
        "repeated_ids",
    )


# --- detector state export ----------------------------------------------


def user_state_export(spark, base_dir, as_of=dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc), cfg: RuleConfig = DEFAULT_RULES):
    """Each user's detector state at ``as_of``, in the snapshot's shape.

    times: event times (epoch microseconds) of the user's last rows inside the
    trailing window; amounts: the last amounts the rising-amount rule reads.
    Computed as one aggregation: each user keeps only bounded top-k arrays.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    df = _evaluable(spark, base_dir).where(F.col("user_id").isNotNull() & (F.col("event_time") <= as_of_col))
    order = F.struct(F.unix_micros("event_time").alias("t"), *[F.col(c).alias(c) for c in ARCHIVE_ORDER])
    keep_amounts = cfg.rapid_history - 1
    keep_times = cfg.velocity_max_count
    lower = F.unix_micros(as_of_col) - F.lit(cfg.velocity_window_us)
    entry = F.struct(order.alias("o"), rules.rule_amount(F.col("amount")).alias("a"))
    ranked = df.select("user_id", entry.alias("e"), (F.unix_micros("event_time") > lower).alias("recent"))
    w_desc = Window.partitionBy("user_id").orderBy(F.col("e.o").desc())
    last = ranked.withColumn("rk", F.row_number().over(w_desc)).where(F.col("rk") <= max(keep_amounts, keep_times))
    agg = last.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("rk") <= keep_amounts, F.col("e")))).alias("am"),
        F.sort_array(F.collect_list(F.when((F.col("rk") <= keep_times) & F.col("recent"), F.col("e.o.t")))).alias("tm"),
    )
    return agg.select(
        "user_id",
        as_of_col.alias("as_of"),
        F.col("tm").cast("array<bigint>").alias("times"),
        F.transform("am", lambda e: e["a"]).alias("amounts"),
    )


# --- publishing ----------------------------------------------------------


def publish_transactions(spark, base_dir):
    """Archive rows as transaction-topic messages (``value`` JSON text)."""
    return messages.transaction_messages(archive(spark, base_dir)).select("value")


def publish_alerts_full(spark, base_dir, clock=DEFAULT_CLOCK):
    """Five-rule alerts in the full detector's JSON wire format."""
    return messages.full_alert_messages(detect_full_archive(spark, base_dir, clock))


def publish_alerts_stateless(spark, base_dir, clock=DEFAULT_CLOCK):
    """Three-rule alerts in the stateless job's JSON wire format."""
    return messages.stateless_alert_messages(detect_stateless_archive(spark, base_dir, clock))


def alert_log(spark, base_dir, clock=DEFAULT_CLOCK):
    """One human-readable line per five-rule alert."""
    return messages.alert_lines(detect_full_archive(spark, base_dir, clock))
