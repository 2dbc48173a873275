from txscreen.llm.batches import BYTES, ROWS, in_small_batches


def test_only_larger_limits_are_lowered(spark):
    rows, size = (f"spark.sql.execution.arrow.max{n}PerBatch" for n in ("Records", "Bytes"))
    session = spark.newSession()
    session.conf.set(rows, "10")
    session.conf.set(size, "64m")
    in_small_batches(session.range(1))
    assert session.conf.get(rows) == "10" and session.conf.get(size) == str(BYTES)
    session.conf.set(rows, "-1")
    in_small_batches(session.range(1))
    assert session.conf.get(rows) == str(ROWS)
