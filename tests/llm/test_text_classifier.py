"""The text quality classifier. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tradeflow.llm import text_classifier

SCHEMA = "doc_id bigint, text string, label int"


def made_up_texts(count: int, seed: int) -> list[tuple[int, str, int]]:
    """Sentences (label 1), and word lists, stuttering and symbols (label 0)."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(2000)]
    rows = []
    for at in range(count):
        picked = rng.choices(words, k=rng.randint(30, 200))
        spoiled = {0: " | ".join(picked), 1: " ".join(w for w in picked for _ in range(6)),
                   2: " ".join(f"{w}$$$" for w in picked)}.get(at % 6)
        rows.append((at, spoiled or " ".join(picked) + ".", int(spoiled is None)))
    return rows


def test_new_texts_get_their_label(spark):
    model = text_classifier.train(spark.createDataFrame(made_up_texts(400, 1), SCHEMA))
    found = text_classifier.score_texts(spark.createDataFrame(made_up_texts(300, 2), SCHEMA), model).collect()
    assert len(found) == 300
    assert np.mean([(row.score >= 0.7) == row.label for row in found]) >= 0.98


def test_odd_texts_have_a_score(spark):
    model = text_classifier.train(spark.createDataFrame(made_up_texts(100, 1) + [(1, None, 1), (2, "x", None)], SCHEMA))
    texts = [None, "", " \n\t", "one", "one", "x" * 3_000_000, "word " * 500_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("score", F.lit("old"))
    found = {row.doc_id: row.score for row in text_classifier.score_texts(docs, model).collect()}
    assert len(found) == len(texts) and all(0 <= score <= 1 for score in found.values())
    assert found[0] == found[1] == found[2] and found[3] == found[4]
    assert text_classifier.score_texts(docs.limit(0), model).count() == 0


def test_without_labelled_texts_nothing_is_known(spark):
    model = text_classifier.train(spark.createDataFrame([], SCHEMA))
    assert text_classifier.score_texts(spark.createDataFrame([("a b",)], "text string"), model).first().score == 0.5


def test_features_equal_plain_counts():
    """Frequencies by hand: equal n-grams share a place, whatever stands around them."""
    texts = [b"the cat, the dog", b"", b"the the the", b"cat"]
    owner, places, values = text_classifier._features(texts)
    of = [dict(zip(places[owner == at], values[owner == at] ** 2)) for at in range(4)]
    assert [round(sum(text.values()), 9) for text in of] == [1, 0, 1, 1]
    # 5 words and marks, 4 pairs; "the" stands there twice.
    assert sorted(np.round(np.array(list(of[0].values())) * 9)) == [1] * 7 + [2]
    # the, again, again; (the, again), (again, again)
    assert sorted(np.round(np.array(list(of[2].values())) * 5)) == [1, 1, 1, 2]
    assert set(of[3]) < set(of[0]) and len(set(of[2]) & set(of[0])) == 1


def test_sample_is_bounded(spark):
    rows = spark.range(20_000)
    assert 800 < text_classifier.bounded_sample(rows, "id", 1000).count() < 1200
    assert text_classifier.bounded_sample(rows, "id", 50_000).count() == 20_000
