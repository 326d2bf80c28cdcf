"""The manifest against a tree built in one piece."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    order = (row[0], row[1], row[2], row[3], row[4])
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in order))


def plain_tree(nodes):
    """(root, siblings of every node from the bottom up) of one binary tree."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            if place ^ 1 < len(nodes):
                proofs[leaf].append(nodes[place ^ 1])
            places[leaf] = place // 2
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def plain_manifest(rows):
    parts = defaultdict(list)
    for row in rows:
        parts[row[2]].append(row)
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: plain_tree([plain_leaf(r) for r in sorted(parts[p], key=lambda r: r[0])]) for p in order}
    root, upper = plain_tree([trees[p][0] for p in order])
    return {row[0]: (plain_leaf(row), trees[p][0], root, sha("".join(proof + up)))
            for p, up in zip(order, upper)
            for row, proof in zip(sorted(parts[p], key=lambda r: r[0]), trees[p][1])}


@pytest.mark.parametrize("height", [1, 10])
def test_matches_a_tree_built_in_one_piece(spark, height):
    rows = [(i, "web", "en", i, f"text {i}") for i in range(21)]
    rows += [(100 + i, None, None, None, None) for i in range(3)]
    rows += [(200, "", "", 0, ""), (300, "a", "Ωmega", 5, "naïve\n"), (301, "a", "Ωmega", 5, "x" * 100_000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("clash")).withColumn("tree", F.lit(1))
    got = merkle.merkle_manifest(docs.repartition(3), merkle.DOCUMENT_COLUMNS, "doc_id", "lang", height=height).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == plain_manifest(rows)
    assert all(r.verified and r.folded_root == r.root and sha("".join(r.proof)) == r.proof_sha256 for r in got)


def test_changed_values_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "web", "en", i, "text") for i in range(9)], SCHEMA)
    changed = {"n_chars": F.when(F.col("doc_id") == 4, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    got = merkle.merkle_manifest(docs, merkle.DOCUMENT_COLUMNS, "doc_id", "lang", changed, keep_proofs=False)
    assert {r.doc_id for r in got.collect() if not r.verified and r.folded_root != r.root} == {4}
    assert "proof" not in got.columns


def test_repeated_rows_null_keys_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "web", "en", 1, "a"), (1, "web", "en", 1, "a"), (None, None, "en", 1, "b")],
                                 SCHEMA)
    got = merkle.merkle_manifest(docs, merkle.DOCUMENT_COLUMNS, "doc_id", "lang").collect()
    assert len(got) == 3 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    empty = merkle.merkle_manifest(docs.limit(0), merkle.DOCUMENT_COLUMNS, "doc_id", "lang")
    assert empty.collect() == []


def test_one_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, "web", "en", 1, "a")], SCHEMA)
    row = merkle.merkle_manifest(docs, merkle.DOCUMENT_COLUMNS, "doc_id", "lang").first()
    assert row.leaf == row.subroot == row.root and row.verified and row.proof == []
