"""The byte-level network on held-out labels and on texts made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import quality


def test_gradient_matches_differences():
    net = quality.start_network(3)
    net = {k: v.astype(np.float64) for k, v in net.items()}
    text, total = "some text of more than one chunk " * 12, {k: np.zeros_like(v) for k, v in net.items()}
    quality._gradient(net, text, 1.0, total)
    loss = lambda: -np.log(quality.predict(net, text))
    for name, place in (("hidden", (3, 2)), ("out", (1,)), ("hidden_bias", (0,)), ("filters", (1, ord("e"), 4)),
                        ("filters", (0, ord("t"), 2))):
        net[name][place] += 1e-6
        above = loss()
        net[name][place] -= 2e-6
        slope = (above - loss()) / 2e-6
        net[name][place] += 1e-6
        assert abs(slope - total[name][place]) < 1e-5


def test_long_texts_do_not_depend_on_segments(monkeypatch):
    net, text = quality.start_network(1), "ein längerer Text, " * 3000
    whole = quality.predict(net, text)
    monkeypatch.setattr(quality, "SEGMENT", 7)
    assert abs(quality.predict(net, text) - whole) < 1e-6


def test_held_out_labels(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    scores = quality.quality_scores(spark, folder).where("held_out")
    row = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").agg(
        F.avg(F.when(F.col("quality") == 0, 1 - F.col("predicted"))).alias("caught"),
        F.avg(F.when(F.col("quality") == 1, F.col("predicted"))).alias("kept")).first()
    assert row.caught > 0.9 and row.kept > 0.98


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, ""), (1, None, ""), (None, "", "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.score for r in quality.score_documents(docs, quality.train(docs, labels)).collect()} == {0.5}
    assert quality.score_documents(docs.limit(0), quality.start_network()).collect() == []
