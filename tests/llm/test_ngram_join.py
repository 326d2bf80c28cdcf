"""The shingle join against brute force, on texts made up for the test."""

import random
import re

import pytest

from salesmart.llm import ngram_join

SCHEMA = "doc_id long, text string, size long, rep string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def made_up_documents():
    rng = random.Random(5)
    words = [f"wörd{i}" for i in range(400)]
    passage = rng.choices(words, k=40)
    rows = []
    for group in range(12):
        base = rng.choices(words, k=rng.choice([6, 30, 90, 200]))
        for _ in range(rng.choice([1, 2, 30])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [" ".join(passage + rng.choices(words, k=60)) for _ in range(40)]
    rows += [None, "", " \t\n", "One", "one", "one two", "one two three four five", "a " * 5000]
    rng.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


def result(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(docs).collect()}


def test_links_match_brute_force(spark):
    rows = made_up_documents()
    assert result(spark, rows) == brute_force(rows)


def test_blocks_and_chunks_do_not_change_the_result(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(ngram_join, "BUCKET_BYTES", 5000)
    monkeypatch.setattr(ngram_join, "CHUNK_BYTES", 2000)
    rows = made_up_documents()
    assert result(spark, rows) == brute_force(rows)


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(7, "a b c d e f", 0, ""), (7, "a b c d e f", 0, ""),
                                  (9, "A b c d e F", 0, ""), (None, "a b c d e f", 0, "")], SCHEMA)
    found = sorted(((r.doc_id or 0, r.component_id) for r in ngram_join.link_documents(docs).collect()))
    assert found == [(0, None), (7, 7), (7, 7), (9, 7)]
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 7]


@pytest.mark.parametrize("rows", [[], [(1, None, 0, "")]])
def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert ngram_join.link_documents(docs).count() == len(rows)
