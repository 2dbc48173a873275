"""The lexicon automaton against edit distances, and a model learnt from made-up texts.

The insults and all texts here are made up for the test.
"""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txscreen.llm import toxicity

TERMS = ("blorp", "grumblefoot", "snee", "snorkwit")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=8), min_size=1, max_size=5, unique=True), st.lists(st.text("abc", min_size=1, max_size=9), max_size=20))
def test_automaton_equals_edit_distance(terms, words):
    found = toxicity.find_mentions([" ".join(words)], tuple(terms))[0]
    want = []
    for word in words:
        near = [(distance(word, t), k) for k, t in enumerate(terms)]
        near = [(d, k) for d, k in near if d == 0 or (d == 1 and len(terms[k]) >= toxicity.MISSPELLED_FROM)]
        if near:
            want.append((word, terms[min(near)[1]], min(near)[0]))
    assert [(word, term, edits) for _, word, term, edits, _ in found] == want


def test_mentions_and_quotation():
    texts = ["You BLORP!", "", "he said \"blorp\" again", "a bl0rp, a blrp; blorps snees", "x" * 50_000 + " snorkwit", "«snee» 漢字 snee"]
    found = toxicity.find_mentions(texts, TERMS)
    assert found[0] == [(4, "blorp", "blorp", 0, False)]
    assert found[1] == []
    assert found[2] == [(9, "blorp", "blorp", 0, True)]
    assert [(w, e) for _, w, _, e, _ in found[3]] == [("bl0rp", 1), ("blrp", 1), ("blorps", 1)]
    assert found[4] == [(50_001, "snorkwit", "snorkwit", 0, False)]
    assert [q for *_, q in found[5]] == [True, False]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 8))) for _ in range(300)]
    rows = []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(40)] + ["blarp"] * (i % 7 == 1)
        if i % 5 == 0:
            words += rng.sample(TERMS, 2)
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i % 5 == 0), "clash"))
    rows += [(1000, None, 1, "clash"), (1001, "", 0, "clash"), (1002, "you snorkwit", None, "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity_note string")


def test_learns_terms_and_leaves_clean_texts_alone(labelled):
    model = toxicity.learn_toxicity(labelled, labelled.filter("doc_id % 3 > 0"))
    assert model.terms == TERMS
    assert "blarp" in model.harmless  # one edit from a term, but usual in harmless texts
    scores = {r.doc_id: (r.toxic, r.toxicity) for r in toxicity.with_toxicity(labelled, model).collect()}
    assert len(scores) == 903
    assert all((s >= 0.3) == (t == 1) for i, (t, s) in scores.items() if i < 1000 and i % 3 == 0)
    assert scores[1000][1] == scores[1001][1] < 0.1 and scores[1002][1] > 0.3


def test_empty_and_one_sided_tables(labelled):
    for some in (labelled.limit(0), labelled.filter("toxic = 0")):
        model = toxicity.learn_toxicity(labelled, some)
        assert model.terms == ()
        assert toxicity.with_toxicity(labelled, model).agg(F.max("toxicity")).first()[0] < 0.3
        assert toxicity.with_toxicity(labelled.limit(0), model).count() == 0
