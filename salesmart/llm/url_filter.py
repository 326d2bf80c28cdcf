"""Judge page addresses by host and path rules, and by a small learnt classifier.

Rules name a host (subdomains included) and the beginning of a path. Where no rule
fits, a logistic regression on hashed character n-grams of host and path decides;
it is fitted on a small table of labelled addresses.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shingles import byte_ngrams

SAMPLE = 20000     # labelled addresses the classifier is fitted on, at most
BITS = 16          # hashed features: 2 ** BITS
SIZES = (3, 4, 5)  # characters of an n-gram
STEPS = 300
DECAY = 1e-3
BLOCK_FROM = 0.5   # lowest score that blocks an address


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``rules`` (``host/path`` to verdict) that fits, or null."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def features(host: str, path: str) -> np.ndarray:
    """Distinct hashed n-grams; the same letters count differently in host and path."""
    found = [byte_ngrams(f"^{part}$".encode(), size) + np.uint64(salt << 60)
             for salt, part in enumerate((host, path), 1) for size in SIZES]
    return np.unique(np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def fit(addresses: list[tuple[str, str]], blocked: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression; without addresses it allows everything."""
    weights, bias = np.zeros(1 << BITS), 0.0
    if not addresses:
        return weights, -np.inf
    found = [features(*address) for address in addresses]
    row, column = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
    scale = np.array([max(len(f), 1) for f in found]) ** -0.5
    for _ in range(STEPS):
        errors = 1 / (1 + np.exp(-(np.bincount(row, weights[column]) * scale + bias))) - blocked
        weights -= 4 * (np.bincount(column, (errors * scale)[row], 1 << BITS) / len(found) + DECAY * weights)
        bias -= errors.mean()
    return weights, bias


def block_score(host: str, path: str, weights: np.ndarray, bias: float) -> float:
    found = features(host, path)
    with np.errstate(over="ignore"):
        return float(1 / (1 + np.exp(-(weights[found].sum() / max(len(found), 1) ** 0.5 + bias))))


def train(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Fit the classifier on addresses (``url``) marked ``blocked`` 0 or 1; null marks are left out."""
    rows = (labelled.where("blocked is not null").select("url", "blocked").distinct()
            .orderBy(F.xxhash64("url"), "url", "blocked").limit(SAMPLE)
            .select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "blocked").collect())
    return fit([(row.host, row.path) for row in rows], np.array([float(row.blocked) for row in rows]))


def judge_pages(pages: DataFrame, rules: dict[str, str], labelled: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages``.

    ``score`` is the classifier's, for blocking; ``verdict`` is the rule's where one
    fits. An address that is null or has no ``://`` has an empty host and path.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train(labelled))

    def score(batches):
        for batch in batches:
            scores = [block_score(host, path, *shared.value)
                      for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["host"], batch["path"], pa.array(scores, pa.float64())],
                ["page_id", "host", "path", "score"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    scored = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
                          ).mapInArrow(score, f"page_id {id_type}, host string, path string, score double")
    verdicts = reduce(lambda chain, rule: chain.when(F.col("rule") == rule, F.lit(rules[rule])), rules, F)
    learnt = F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow")
    return scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "rule",
        (verdicts.otherwise(learnt) if rules else learnt).alias("verdict"), "score")
