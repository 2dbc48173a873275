"""Per-row rules and both history rules against hand-worked cases."""

import pytest
from helpers import TX_SCHEMA, tx_rows

from txscreen.operators.reasons import TX_COLUMNS, filter_suspicious
from txscreen.plans.detect import detect_stateless, evaluate_full_archive

HV, VEL, RC, RA, RI = "HIGH_VALUE", "HIGH_VELOCITY", "RISK_COUNTRY", "ROUND_AMOUNT", "RAPID_INCREASE"

PER_ROW = [
    (4999.99, "PT", [], None),
    (5000.0, "PT", [HV, RA], [HV, None, RA]),
    (5000.01, "PT", [HV], [HV, None, RA]),
    (5500.0, "PT", [HV], [HV, None, None]),
    (3000.0, "PT", [], None),
    (3000.50, "PT", [], [None, None, RA]),
    (3999.99, "PT", [], None),
    (4000.0, "PT", [RA], [None, None, RA]),
    (4000.75, "PT", [], [None, None, RA]),
    (-4000.0, "PT", [], None),
    (10.0, "XX", [RC], [None, RC, None]),
    (10.0, "xx", [], None),
    (6000.0, "ZZ", [HV, RC, RA], [HV, RC, RA]),
    (None, "YY", [RC], [None, RC, None]),
    (5500.0, None, [HV], [HV, None, None]),
    (3000000000.0, "PT", [HV, RA], [HV, None, None]),
    (float("inf"), "PT", [], [HV, None, None]),
    (float("nan"), "XX", [], [None, RC, None]),
]


def _per_row_df(spark):
    rows = [(f"t{i:02d}", f"u{i:02d}", a, c, "2026-03-02T00:00:00Z") for i, (a, c, _, _) in enumerate(PER_ROW)]
    return spark.createDataFrame(rows, TX_SCHEMA)


def test_per_row_full_profile(spark):
    got = {r.transaction_id: r.reasons for r in filter_suspicious(evaluate_full_archive(_per_row_df(spark)), "full").collect()}
    for i, (_, _, full, _) in enumerate(PER_ROW):
        tid = f"t{i:02d}"
        if i >= 16:  # non-finite amounts are rejected by the full profile
            assert tid not in got
        elif full:
            assert got[tid] == full, tid
        else:
            assert tid not in got, tid


def test_per_row_stateless_profile(spark):
    got = {r.transaction_id: r.reasons for r in detect_stateless(_per_row_df(spark)).collect()}
    for i, (_, _, _, slots) in enumerate(PER_ROW):
        tid = f"t{i:02d}"
        assert got.get(tid) == slots, tid


VELOCITY_CASES = [
    ("burst", [0, 10, 20, 30, 40, 50, 60], [6, 7]),
    ("five_minutes", [0, 60, 120, 180, 240, 300], []),
    ("just_inside", [0, 60, 120, 180, 240, 299.999999], [6]),
    ("tied", [0, 0, 0, 0, 0, 0, 0], [6, 7]),
    ("expiry", [0, 1, 2, 3, 4, 5, 400], [6]),
    ("bucket_edge", [270, 280, 290, 300, 310, 320], [6]),
    ("slice_edge", [3590, 3595, 3599, 3600, 3601, 3602, 7300], [6]),
]

RAPID_CASES = [
    ("short", [10, 100], []),
    ("shortest", [10, 20, 31], [3]),
    ("twice", [10, 20, 30], []),
    ("tie", [10, 10, 100], []),
    ("drop", [50, 10, 20, 100], []),
    ("drop_leaves", [900, 10, 20, 30, 40, 51], [6]),
    ("zero", [0, 1, 2], [3]),
    ("negative", [-30, -20, -10], [3]),
    ("keeps", [10, 20, 40, 80, 160, 320], [3, 4, 5, 6]),
    ("left_fold", [0.1, 0.2, 0.3, 0.4], []),
]


def _flagged(spark, rows, label):
    df = spark.createDataFrame(rows, TX_SCHEMA)
    out = evaluate_full_archive(df).collect()
    by_user = {}
    for r in out:
        if label in r.reasons:
            by_user.setdefault(r.user_id, []).append(int(r.transaction_id.split("-")[1]) + 1)
    return {k: sorted(v) for k, v in by_user.items()}


def test_velocity_cases(spark):
    rows = []
    for name, times, _ in VELOCITY_CASES:
        rows += tx_rows(name, times=times)
    got = _flagged(spark, rows, VEL)
    for name, _, expect in VELOCITY_CASES:
        assert got.get(name, []) == expect, name


def test_rapid_cases(spark):
    rows = []
    for name, amounts, _ in RAPID_CASES:
        rows += tx_rows(name, amounts=[float(a) for a in amounts], times=[i * 400 for i in range(len(amounts))])
    got = _flagged(spark, rows, RI)
    for name, _, expect in RAPID_CASES:
        assert got.get(name, []) == expect, name


def test_rapid_across_slices(spark):
    # One row per hour: every row lands in its own slice, so the history comes
    # entirely from the carried tails.
    amounts = [900, 10, 20, 30, 40, 51, 52, 200]
    rows = tx_rows("sparse", amounts=[float(a) for a in amounts], times=[i * 3 * 3600 for i in range(len(amounts))])
    assert _flagged(spark, rows, RI).get("sparse", []) == [6, 8]


def test_all_five_rules(spark):
    rows = tx_rows("p1", amounts=[100.0, 200.0, 300.0, 400.0, 500.0])
    rows.append(("p1-0005", "p1", 6000.0, "XX", tx_rows("x", times=[50])[0][4]))
    out = filter_suspicious(evaluate_full_archive(spark.createDataFrame(rows, TX_SCHEMA)), "full").collect()
    assert [(r.transaction_id, r.reasons) for r in out] == [("p1-0005", [HV, VEL, RC, RA, RI])]


@pytest.mark.parametrize("split", [1, 3600, 86400])
def test_split_width_does_not_change_results(spark, split):
    from txscreen.config import ExecConfig
    from txscreen.plans.detect import evaluate_full, archive_rejection

    rows = []
    for name, times, _ in VELOCITY_CASES:
        rows += tx_rows(name, times=[t * 37 for t in times], amounts=[float(10 + i * i * 7) for i in range(len(times))])
    df = archive_rejection(spark.createDataFrame(rows, TX_SCHEMA)).drop("reject_reason")
    base = sorted((r.transaction_id, r.reasons) for r in evaluate_full(df).collect())
    other = sorted((r.transaction_id, r.reasons) for r in evaluate_full(df, exec_cfg=ExecConfig(split_seconds=split)).collect())
    assert base == other


def test_slice_width_is_fixed_and_holds_a_window():
    from txscreen.config import ExecConfig
    from txscreen.operators.history import slice_width_us

    assert slice_width_us(300_000_000, ExecConfig(split_seconds=3600)) == 3_600_000_000
    assert slice_width_us(300_000_000, ExecConfig(split_seconds=1)) == 300_000_000


def test_amount_at_the_threshold_raises_an_alert(spark):
    from txscreen.config import RuleConfig
    from txscreen.plans.detect import detect_stateless

    df = spark.createDataFrame(tx_rows("edge", amounts=[3000.0, 2999.0]), TX_SCHEMA)
    assert [r.amount for r in detect_stateless(df, RuleConfig(high_value=3000.0)).collect()] == [3000.0]
