"""Find benchmark passages in documents with one Aho-Corasick automaton.

Benchmark questions and answers are normalised to lower-case words and cut into
windows of ten consecutive words. All windows go into one automaton, which reads
each normalised document once. Matches map back to words and to character
offsets of the original text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
AUTOMATON_BYTES = 16 << 20   # benchmark text per automaton; more text takes further passes
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SCHEMA = ("row struct<{fields}>, text string, n_words long, "
           "hits array<struct<first:int,last:int>>, spans array<struct<start:int,end:int>>, "
           "items array<long>")


def words(text: str | None) -> list[bytes]:
    """Letters and digits of any script in runs, with A-Z lower-cased."""
    return _WORD.findall((text or "").encode().lower())


def _joined(parts: list[bytes]) -> str:
    # One character per byte, so offsets in the automaton are byte offsets.
    return (b" " + b" ".join(parts) + b" ").decode("latin-1")


def windows(text: str | None) -> list[tuple[str, int]]:
    """(window, its number of words); a shorter text is a window of its own."""
    parts = words(text)
    if not parts:
        return []
    size = min(WINDOW, len(parts))
    return [(_joined(parts[i:i + size]), size) for i in range(len(parts) - size + 1)]


def build_automaton(items: list[tuple[int, str]]) -> ahocorasick.Automaton:
    found = defaultdict(set)
    for item_id, text in items:
        for window in windows(text):
            found[window].add(item_id)
    automaton = ahocorasick.Automaton()
    for (window, size), ids in found.items():
        automaton.add_word(window, (size, tuple(ids)))
    automaton.make_automaton()
    return automaton


def _merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _original_spans(text: str, hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in ``text`` of the ranges of words."""
    raw = text.encode()
    places = [match.span() for match in _WORD.finditer(raw.lower())]
    cuts = [offset for first, last in hits for offset in (places[first][0], places[last][1])]
    chars, position = [], 0
    for before, after in pairwise([0, *cuts]):
        position += len(raw[before:after].decode())
        chars.append(position)
    return list(zip(chars[::2], chars[1::2]))


def scan(text: str | None, automaton: ahocorasick.Automaton, hits=(), items=()):
    """(number of words, hit word ranges, their spans in ``text``, item ids), all hits so far included."""
    parts = words(text)
    joined = _joined(parts)
    matches = list(automaton.iter(joined)) if parts and len(automaton) else []
    if matches:
        spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 0x20)
        last = np.searchsorted(spaces, [end for end, _ in matches]) - 1
        hits = _merge([*hits, *((int(w) - size + 1, int(w)) for w, (_, (size, _)) in zip(last, matches))])
        items = sorted({*items, *(i for _, (_, ids) in matches for i in ids)})
    return len(parts), list(hits), _original_spans(text, hits) if hits else [], list(items)


def _scanner(items: list[tuple[int, str]], schema: pa.Schema):
    def run(batches):
        automaton = build_automaton(items)
        for batch in batches:
            found = [scan(text, automaton, [(h["first"], h["last"]) for h in hits], before)
                     for text, hits, before in zip(batch["text"].to_pylist(), batch["hits"].to_pylist(),
                                                   batch["items"].to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch["row"], batch["text"],
                pa.array([f[0] for f in found], pa.int64()),
                pa.array([[{"first": a, "last": b} for a, b in f[1]] for f in found], schema.field("hits").type),
                pa.array([[{"start": a, "end": b} for a, b in f[2]] for f in found], schema.field("spans").type),
                pa.array([f[3] for f in found], schema.field("items").type)],
                names=["row", "text", "n_words", "hits", "spans", "items"])
    return run


_RANGES = pa.schema([
    ("hits", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.int64()))])


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Benchmark passages in every row of ``docs``.

    Returns the id, ``n_words``, ``hits`` (ranges of word positions inside a
    matching window, both ends included), ``spans`` (the same as character offsets
    of the original text, end excluded) and ``items`` (sorted ids of the matching
    benchmark rows). ``benchmark`` has ``item_id`` and ``text``; rows with a null
    id or without words match nothing, repeated rows count once. Null texts have no
    words. The benchmark is read in parts that fit one automaton each; every part
    takes one more pass over the documents inside the same stage.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / AUTOMATON_BYTES))
    numbered = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("long"), "text",
        F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).alias("part"))
    id_type = docs.schema[id_column].dataType.simpleString()
    found = docs.select(
        F.struct(F.col(id_column).alias("id")).alias("row"), F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first:int,last:int>>").alias("hits"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.array().cast("array<long>").alias("items"))
    for part in range(parts):
        items = [(r.item_id, r.text) for r in numbered.where(F.col("part") == part).distinct().collect()]
        found = found.mapInArrow(_scanner(items, _RANGES), _SCHEMA.format(fields=f"id:{id_type}"))
    return found.select(F.col("row.id").alias(id_column), "n_words", "hits", "spans", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; rows with a null id stay."""
    hit = find_passages(docs, benchmark).where(F.size("hits") > 0).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti")


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document is inside passages of the benchmark, and of which items."""
    found = find_passages(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
