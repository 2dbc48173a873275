"""The synthetic generator draws each row independently of partitioning."""

from txscreen.plans.detect import detect_stateless
from txscreen.sources.generator import COUNTRIES, generate_transactions


def test_same_rows_for_any_partitioning(spark):
    a = sorted(generate_transactions(spark, 500, seed=3, partitions=1).collect())
    b = sorted(generate_transactions(spark, 500, seed=3, partitions=7).collect())
    assert a == b
    assert {r.country for r in a} <= set(COUNTRIES)
    assert all(1.0 <= r.amount <= 10000.0 and len(r.transaction_id) == 10 for r in a)
    assert len({r.user_id for r in a}) == 20


def test_screening_a_generated_table(spark):
    tx = generate_transactions(spark, 2000, seed=1)
    flagged = detect_stateless(tx).collect()
    assert all(r.reasons[0] == "HIGH_VALUE" or r.reasons[2] == "ROUND_AMOUNT" for r in flagged)
    assert len(flagged) == tx.where("amount >= 5000 or (amount > 3000 and cast(amount as int) % 1000 = 0)").count()
