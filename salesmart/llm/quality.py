"""Quality scores from a byte-level convolutional network written in numpy.

Learned filters slide over the bytes of the whole text. Overlapping chunks keep
each filter's strongest response, a small hidden layer reads every chunk, and the
average over the chunks gives one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.labelled import is_held_out, labelled_sample

SAMPLE = 1500       # labelled documents the network is fitted on, at most
STEPS = 400         # batches the network learns from
BATCH = 16          # documents per step
FILTERS = 16
WIDTH = 5           # bytes a filter sees
STRIDE = 128        # bytes between chunks; a chunk is two strides long
HIDDEN = 8
SEGMENT = 1 << 13   # strides convolved at once, to bound memory on long texts
GOOD_FROM = 0.7     # lowest score that counts as good


def start_network(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {name: rng.normal(0, scale, shape).astype(np.float32) for name, scale, shape in (
        ("filters", 0.3, (WIDTH, 256, FILTERS)), ("hidden", 0.3, (FILTERS, HIDDEN)),
        ("hidden_bias", 0.1, HIDDEN), ("out", 0.3, HIDDEN), ("bias", 0.0, 1))}


def _convolve(net: dict[str, np.ndarray], raw: np.ndarray, places: bool):
    """Strongest response of each filter per step of bytes, and where it lies."""
    steps = -(-len(raw) // STRIDE)
    padded = np.zeros(steps * STRIDE + WIDTH - 1, np.uint8)
    padded[:len(raw)] = raw
    best, at = [], []
    for first in range(0, steps, SEGMENT):
        count = min(SEGMENT, steps - first) * STRIDE
        part = padded[first * STRIDE:first * STRIDE + count + WIDTH - 1]
        response = net["filters"][0].take(part[:count], axis=0)
        for i in range(1, WIDTH):
            response += net["filters"][i].take(part[i:i + count], axis=0)
        response = response.reshape(-1, STRIDE, FILTERS)
        best.append(response.max(axis=1))
        if places:
            at.append(response.argmax(axis=1) + (first + np.arange(len(response))[:, None]) * STRIDE)
    return np.concatenate(best), np.concatenate(at) if places else None, padded


def _forward(net: dict[str, np.ndarray], text: str | None, places: bool = False):
    raw = np.frombuffer((text or "").encode() or b"\0", np.uint8)
    best, at, padded = _convolve(net, raw, places)
    later = np.concatenate((best[1:], best[-1:])) if len(best) > 1 else best
    pooled = np.maximum(best, later)[:max(len(best) - 1, 1)]
    seen = np.tanh(pooled)
    hidden = np.tanh(seen @ net["hidden"] + net["hidden_bias"])
    score = 1 / (1 + np.exp(-float(hidden.mean(axis=0) @ net["out"] + net["bias"][0])))
    return score, (best, at, padded, pooled, seen, hidden)


def predict(net: dict[str, np.ndarray], text: str | None) -> float:
    return _forward(net, text)[0]


def _gradient(net: dict[str, np.ndarray], text: str, label: float, total: dict[str, np.ndarray]) -> float:
    score, (best, at, padded, pooled, seen, hidden) = _forward(net, text, places=True)
    error = score - label
    total["bias"] += error
    total["out"] += error * hidden.mean(axis=0)
    inner = error / len(hidden) * net["out"] * (1 - hidden ** 2)
    total["hidden"] += seen.T @ inner
    total["hidden_bias"] += inner.sum(axis=0)
    outer = (inner @ net["hidden"].T) * (1 - seen ** 2)
    # The response behind a chunk's maximum lies in its first or its second step.
    rows = np.arange(len(pooled))[:, None] + (best[:len(pooled)] < pooled)
    places = np.take_along_axis(at, rows, axis=0)
    for i in range(WIDTH):
        np.add.at(total["filters"][i], (padded[places + i], np.arange(FILTERS)[None, :]), outer)
    return error


def fit(texts: list[str], labels: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit the network by Adam on whole texts."""
    net, rng = start_network(seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in net.items()}
    spread = {k: np.zeros_like(v) for k, v in net.items()}
    # The documents in random order, over and over.
    rounds = -(-STEPS * BATCH // max(len(texts), 1))
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(rounds)])
    for step in range(1, STEPS + 1 if texts else 1):
        chosen = order[(step - 1) * BATCH:step * BATCH]
        total = {k: np.zeros_like(v) for k, v in net.items()}
        for i in chosen:
            _gradient(net, texts[i], labels[i], total)
        rate = 0.02 * (1 - step / (STEPS + 1))
        for k in net:
            gradient = total[k] / len(chosen)
            mean[k] += 0.1 * (gradient - mean[k])
            spread[k] += 0.01 * (gradient ** 2 - spread[k])
            net[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-6)
    return net


def train(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Fit the network on a sample of the documents labelled ``quality`` 0 or 1.

    Without labels nothing is learnt and every score is one half.
    """
    rows = sorted(labelled_sample(docs, labels, "quality", SAMPLE).collect(), key=lambda row: row.doc_id)
    net = fit([row.text or "" for row in rows], np.array([row.label for row in rows]))
    if not rows:
        net["out"][:] = 0
    return net


def score_documents(docs: DataFrame, net: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``, by its whole text.

    Null texts score as empty ones; repeated rows and null ids are scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches):
        for batch in batches:
            scores = [predict(shared.value, text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double").select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, from a network fitted on the ``labels`` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_documents(docs, train(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
