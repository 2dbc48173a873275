"""Runs against a search by definition; the repeating texts are made up for the test."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txscreen.llm.periodic_runs import find_runs, periodic_runs


def by_definition(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, end, q) for (start, end), q in found.items())


block = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=30), st.integers(1, 60), st.lists(st.integers(0, 3), max_size=3), st.floats(0.5, 4))


@settings(max_examples=500, deadline=None)
@given(st.lists(block, max_size=4))
def test_equals_the_definition(blocks):
    words = []
    for root, width, tail, times in blocks:
        # A block that repeats a shorter one out of step hides periods from the synchronising sets.
        whole = (root * width)[:width] + tail
        words += (whole * 5)[: int(len(whole) * times)]
    assert find_runs(np.array(words, np.int64)) == by_definition(words)


def test_long_periods():
    rng = random.Random(1)
    part = [rng.randrange(10**6) for _ in range(20_000)]
    words = part + part + part[:7]
    assert find_runs(np.array(words)) == [(0, len(words), 20_000)]


def test_texts(spark):
    ten = " ".join("abcdefghij")
    texts = [None, "", " \n ", "one two", f"x {ten}\n{ten}  {ten} y", f"x {ten}\n{ten}  {ten} y", "a " * 12, "a " * 11, f"{ten} {ten} k",
             "é b " * 40_000, "A a " * 6]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    found = {r.doc_id: r.f for r in docs.select("doc_id", periodic_runs(F.col("text")).alias("f")).collect()}
    runs = {i: [tuple(r) for r in f.runs] for i, f in found.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(1, 30, 10)], 5: [(1, 30, 10)], 6: [(0, 12, 1)], 7: [], 8: [(0, 20, 10)],
                    9: [(0, 40_000, 1)], 10: [(0, 12, 2)]}
    assert [found[i].kept for i in (0, 2, 3, 5, 6, 9)] == ["", "", "one two", f"x {ten} y", "a", "é b"]
    assert docs.limit(0).select(periodic_runs(F.col("text"))).count() == 0
