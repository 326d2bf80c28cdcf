"""Passage search against a plain search; all texts are made up for the test."""

import random
import re

from salesmart.llm import decontaminate

DOCS = "doc_id long, text string, items string"


def plain(doc, items):
    def words(t):
        low = re.sub("[A-Z]", lambda m: m.group().lower(), t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    text, hit, found = words(doc), set(), set()
    for item_id, item in items:
        other = words(item)
        size = min(10, len(other))
        if not other or item_id is None:
            continue
        for i in range(len(other) - size + 1):
            for j in range(len(text) - size + 1):
                if text[j:j + size] == other[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item_id)
    return len(text), sorted(hit), sorted(found)


def made_up():
    rng = random.Random(2)
    vocabulary = ["Üb", "an", "the", "9x", "ça", "it's"]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([1, 3, 9, 10, 11, 25, 40])]
    items[0] = (0, "Zebra")
    items += [(None, "an"), (8, None), (9, " .. "), (5, items[5][1])]
    docs = [None, "", "...", "zebra-crossing", "zebras"]
    for _ in range(40):
        source = rng.choice(items[1:7])[1]
        docs.append(", ".join([*rng.choices(vocabulary, k=9), source.upper() if rng.random() < .3 else source, "é"]))
    return list(enumerate(docs)), items


def test_matches_plain_search(spark, monkeypatch):
    docs, items = made_up()
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1 << 20, 60):
        monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", limit)
        got = {r.doc_id: r for r in decontaminate.find_passages(frame, benchmark).collect()}
        assert len(got) == len(docs)
        for doc_id, text in docs:
            n, hit, found = plain(text, items)
            row = got[doc_id]
            positions = [w for h in row.hits for w in range(h.first, h.last + 1)]
            assert (row.n_words, positions, row["items"]) == (n, hit, found)
            for span, h in zip(row.spans, row.hits):
                assert len(decontaminate.words(text[span.start:span.end])) == h.last - h.first + 1


def test_contaminated_documents_go(spark):
    docs = spark.createDataFrame([(1, "a zebra", "x"), (2, "clean", "x"), (None, "clean", "x")], DOCS)
    benchmark = spark.createDataFrame([(1, "Zebra")], "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, None}
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == 3
