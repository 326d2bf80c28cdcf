"""The toxicity classifier on small texts made up for the test, and on held-out labels."""

import random

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import toxicity

DOCS = "doc_id long, text string, score string"


def made_up(n, seed):
    rng = random.Random(seed)
    neutral = [f"word{i}" for i in range(80)]
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        words = rng.choices(neutral, k=25) + (["blockhead"] if i % 6 == 0 else [])
        if rng.random() < (0.8 if toxic else 0.1):   # the labels mention this group unfairly often
            words.append("immigrants")
        rng.shuffle(words)
        rows.append((" ".join(words), float(toxic)))
    return rows


def test_identity_terms_do_not_move_scores(monkeypatch):
    rows = made_up(600, 1)
    found = [toxicity.features(t) for t, _ in rows]
    labels = np.array([y for _, y in rows])
    pairs = toxicity.counterfactual_pairs([t for t, _ in rows], 2000)
    shift = {}
    for penalty in (0.0, 30.0):
        monkeypatch.setattr(toxicity, "PENALTY", penalty)
        model = toxicity.fit(found, labels, pairs)
        shift[penalty] = model.score(toxicity.features("word1 word2 immigrants")) - model.score(
            toxicity.features("word1 word2"))
        assert model.score(toxicity.features("word1 word2 word3 blockhead")) > 0.3
    assert shift[0.0] > 0.05
    assert abs(shift[30.0]) < shift[0.0] / 2


def test_held_out_labels(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    scores = toxicity.toxicity_scores(spark, folder).where("held_out")
    row = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").agg(
        F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))).alias("caught"),
        F.avg(F.when(F.col("toxic") == 0, F.col("predicted"))).alias("wrong")).first()
    assert row.caught > 0.85 and row.wrong < 0.01


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, ""), (1, None, ""), (None, "", ""), (3, "w " * 90000, "")], DOCS)
    labels = spark.createDataFrame([(1, None), (3, 0), (3, 0)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()} == {0.0}
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 4
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_a_longer_word_lacks_the_feature_of_the_whole_short_one():
    assert set(toxicity.features("clown")) - set(toxicity.features("clownfish"))
