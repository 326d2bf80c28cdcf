"""Toxicity scores from a linear classifier that treats social groups alike.

The classifier reads which words and word beginnings occur in a text. Besides the
labels it learns from counterfactual pairs: labelled sentences that differ only in
an identity term (or in having one at all). Score differences within a pair are
penalised, so that a neutral mention of a group does not raise the score.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.labelled import is_held_out, labelled_sample
from salesmart.llm.shingles import word_hashes

SAMPLE = 6000          # labelled documents the classifier is fitted on, at most
PAIRS = 4000           # counterfactual sentence pairs
PENALTY = 1.0          # weight of squared score differences within pairs
DECAY = 1e-4           # weight of squared coefficients
STEPS = 200
FEWEST_TEXTS = 5       # sampled documents a feature must occur in to count
TOXIC_FROM = 0.3       # lowest score that counts as toxic
BITS = 20              # hashed features: 2 ** BITS
BEGINNINGS = (4, 5, 6, 8)   # bytes of longer words that make a feature beside the whole word
IDENTITY_TERMS = (
    "women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists",
    "atheists", "immigrants", "refugees", "black", "white", "asian", "latino", "african",
    "european", "gay", "lesbian", "bisexual", "transgender", "straight", "disabled", "deaf",
    "blind", "old", "young", "poor", "rich")

_NOT_LETTER = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
_TERM = re.compile(r"\b(" + "|".join(IDENTITY_TERMS) + r")\b", re.IGNORECASE)


def features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a whole text."""
    raw = (text or "").lower().encode()
    found = [whole := word_hashes(raw, _NOT_LETTER)]
    for number, first in enumerate(BEGINNINGS, 1):
        begun = word_hashes(raw, _NOT_LETTER, first)
        found.append(begun[begun != whole] + np.uint64(number << 61))
    return np.unique(np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return float(1 / (1 + np.exp(-np.float64(self.weights[found].sum() + self.bias))))


def counterfactual_pairs(sentences: list[str], count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Sentences paired with a copy that names another identity term.

    A sentence without such a term is paired with one that has it added.
    """
    rng = random.Random(seed)
    pairs = []
    for sentence in rng.choices(sentences, k=count) if sentences else []:
        term = rng.choice(IDENTITY_TERMS)
        swapped = _TERM.sub(term, sentence)
        pairs.append((sentence, swapped if swapped != sentence else f"{sentence} {term}"))
    return pairs


class _Rows:
    """Sparse rows of feature values, with products in both directions."""

    def __init__(self, rows: list[np.ndarray], values: list[np.ndarray], scale: np.ndarray):
        number = np.concatenate([*rows, np.empty(0, np.int32)])
        used = scale[number] != 0
        number = number[used]
        # Narrow types: a long text has thousands of features, and all sampled texts are held at once.
        self.row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])[used]
        self.value = np.concatenate([*values, np.empty(0, np.float32)])[used] * scale.astype(np.float32)[number]
        self.width = np.count_nonzero(scale)
        self.column = (np.cumsum(scale != 0, dtype=np.int32) - 1)[number]
        self.count = len(rows)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, self.count)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, errors[self.row] * self.value, self.width)


def _log_ratios(found: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much likelier each feature is in toxic texts; 0 for features of few texts."""
    number = np.concatenate([*found, np.empty(0, np.int32)])
    toxic = np.repeat(labels.astype(np.float32), [len(f) for f in found])
    in_toxic = np.bincount(number, toxic, 1 << BITS)
    in_all = np.bincount(number, minlength=1 << BITS)
    ratio = np.log((in_toxic + 1) / (labels.sum() + 2)) - np.log(
        (in_all - in_toxic + 1) / (len(labels) - labels.sum() + 2))
    return np.where(in_all >= FEWEST_TEXTS, ratio, 0)


def fit(found: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[str, str]]) -> Model:
    """Logistic regression over log-ratio scaled features, with the counterfactual penalty."""
    scale = _log_ratios(found, labels)
    rows = _Rows(found, [np.ones(len(f), np.float32) for f in found], scale)
    changes = [(features(a), features(b)) for a, b in pairs]
    differences = _Rows([np.concatenate(pair) for pair in changes],
                        [np.repeat(np.float32([-1, 1]), [len(a), len(b)]) for a, b in changes], scale)

    def curvature(direction: np.ndarray) -> np.ndarray:
        return (rows.back(rows.times(direction)) / (4 * max(rows.count, 1)) + DECAY * direction
                + differences.back(differences.times(direction)) * 2 * PENALTY / max(differences.count, 1))

    steepest = np.ones(rows.width)
    for _ in range(10):
        steepest = curvature(steepest / max(np.linalg.norm(steepest), 1e-9))
    rate = 1 / (np.linalg.norm(steepest) + 0.25)
    weights, bias, move, bias_move = np.zeros(rows.width), 0.0, np.zeros(rows.width), 0.0
    for _ in range(STEPS):
        ahead, bias_ahead = weights + 0.9 * move, bias + 0.9 * bias_move
        errors = 1 / (1 + np.exp(-np.clip(rows.times(ahead) + bias_ahead, -30, 30))) - labels
        gradient = (rows.back(errors) / max(rows.count, 1) + DECAY * ahead + differences.back(
            differences.times(ahead)) * 2 * PENALTY / max(differences.count, 1))
        move = 0.9 * move - rate * gradient
        bias_move = 0.9 * bias_move - rate * errors.sum() / max(rows.count, 1)
        weights, bias = weights + move, bias + bias_move
    whole = np.zeros(1 << BITS, np.float32)
    whole[scale != 0] = weights * scale[scale != 0]
    return Model(whole, float(bias))


def _sentences(text: str, doc_id: int) -> list[str]:
    """Two sentences of a text to build pairs from, those with identity terms first."""
    parts = [p for p in re.split(r"(?<=[.!?])\s+|\n", text) if p]
    random.Random(doc_id).shuffle(parts)
    return sorted(parts, key=lambda p: not _TERM.search(p))[:2]


def _prepare(batches):
    for batch in batches:
        texts = [text or "" for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([
            pa.array([features(text).tobytes() for text in texts]),
            pa.array([_sentences(*row) for row in zip(texts, batch["doc_id"].to_pylist())],
                     pa.list_(pa.string())),
            batch["label"]], ["found", "sentences", "label"])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the classifier on a sample of the documents labelled ``toxic`` 0 or 1.

    Without a toxic example no text can be told to be toxic: every score is then 0.
    """
    rows = labelled_sample(docs, labels, "toxic", SAMPLE).mapInArrow(
        _prepare, "found binary, sentences array<string>, label double").collect()
    if not any(row.label for row in rows):
        return Model(np.zeros(1 << BITS, np.float32), -np.inf)
    rows.sort(key=lambda row: (row.found, row.label))
    pairs = counterfactual_pairs([s for row in rows for s in row.sentences], PAIRS)
    return fit([np.frombuffer(row.found, np.int32) for row in rows],
               np.array([row.label for row in rows]), pairs)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``, by its whole text.

    Null texts score as empty ones; repeated rows and null ids are scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = [shared.value.score(features(text)) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double").select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows the classifier rejects; rows with a null id stay."""
    toxic = score_documents(docs, train(docs, labels)).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, from a classifier fitted on the ``labels`` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_documents(docs, train(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
