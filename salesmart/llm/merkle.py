"""Merkle manifest of a dataset: one root digest that vouches for every row.

Every row is a leaf, the SHA-256 of its values. The leaves of one part of the dataset
(a language, say) form a binary tree in key order; its root is the part's subroot, and
the subroots form the tree above, whose root stands for the whole dataset.

Trees are cut into superblocks of 1024 neighbouring nodes. A first pass reduces each
superblock to its top node, which is a node of the next, 1024 times smaller, level. On
the way back, the nodes of a superblock are cogrouped with the digests outside of it
that its top needs on the way to the root; one task then finishes the local levels,
joins every row's proof and folds it. No task holds more than a superblock.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.keys import surrogate_key
from salesmart.session import checkpoint_root

HEIGHT = 10   # levels of the tree inside one superblock of 2 ** HEIGHT nodes

_NODE = "tree long, position long, size long, digest string"
_PATH = "tree long, position long, subroot string, root string, before array<string>, after array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of all values: ``-`` for null, else the UTF-8 length, a colon and the value as text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def local_levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """A superblock's nodes and the levels above them; ``size`` counts the nodes of the whole tree."""
    levels = [nodes]
    for _ in range(min(height, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What is hashed before and after the node of ``place`` on each level; an empty text for nothing."""
    before, after = [], []
    for level in levels[:-1]:
        before.append(level[place - 1] if place % 2 else "")
        after.append("" if place % 2 else "".join(level[place + 1:place + 2]))
        place //= 2
    return before, after


def fold(node: str | None, before: Sequence[str], after: Sequence[str]) -> str | None:
    """The root that ``node`` and its proof lead to."""
    for left, right in zip(before, after):
        node = node and digest(left + node + right)
    return node


def _top_node(height: int, nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    first = nodes.iloc[0]
    top = local_levels(list(nodes["digest"]), int(first["size"]), height)[-1][0]
    return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] >> height],
                         "size": [((first["size"] - 1) >> height) + 1], "digest": [top]})


def _ways_up(height: int, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The way of every node of a superblock to the root, given that of the superblock's top."""
    nodes, top = nodes.sort_values("position"), outer.iloc[0]
    levels = local_levels(list(nodes["digest"]), int(nodes["size"].iloc[0]), height)
    ways = [siblings(levels, place) for place in range(len(nodes))]
    return pd.DataFrame({
        "tree": nodes["tree"], "position": nodes["position"], "subroot": top["subroot"], "root": top["root"],
        "before": [[*before, *top["before"]] for before, _ in ways],
        "after": [[*after, *top["after"]] for _, after in ways]})


def _prove_rows(height: int, keep_proofs: bool, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    ways = _ways_up(height, nodes, outer)
    proofs = [["".join(pair) for pair in zip(*way) if any(pair)] for way in zip(ways["before"], ways["after"])]
    folded = [fold(*row) for row in zip(nodes["received"], ways["before"], ways["after"])]
    proved = pd.DataFrame({
        "key": nodes["key"], "leaf": nodes["digest"], "subroot": ways["subroot"], "root": ways["root"],
        "proof_sha256": [digest("".join(proof)) for proof in proofs], "folded_root": folded,
        "verified": [root == found for root, found in zip(ways["root"], folded)]})
    return proved.assign(proof=proofs) if keep_proofs else proved


class _Superblocks:
    """Passes over the levels of all trees, one task per superblock."""

    def __init__(self, height: int):
        self.height = height

    def _grouped(self, nodes: DataFrame):
        return nodes.groupBy("tree", F.shiftright("position", self.height).alias("superblock"))

    def join(self, nodes: DataFrame, outer: DataFrame, work, fields: str) -> DataFrame:
        """``work`` on the nodes of each superblock and the way up of its top."""
        return self._grouped(nodes).cogroup(outer.groupBy("tree", "position")).applyInPandas(work, fields)

    def up(self, nodes: DataFrame, size: int) -> list[DataFrame]:
        """``nodes`` and the levels of superblock tops above them, until each tree is one node."""
        levels, height = [nodes], self.height
        while size > 1:
            below = levels[-1].select("tree", "position", "size", "digest")
            levels.append(self._grouped(below).applyInPandas(
                lambda group: _top_node(height, group), _NODE).checkpoint())
            size = ((size - 1) >> height) + 1
        return levels

    def down(self, levels: list[DataFrame], ways: DataFrame) -> DataFrame:
        """From the ways up of the highest level's nodes to those of the lowest."""
        height = self.height
        for nodes in reversed(levels[:-1]):
            ways = self.join(nodes, ways, lambda group, outer: _ways_up(height, group, outer), _PATH)
        return ways


def merkle_manifest(rows: DataFrame, columns: Sequence[str], key: str, part: str,
                    received: Mapping[str, Column] | None = None, keep_proofs: bool = True,
                    height: int = HEIGHT) -> DataFrame:
    """Leaf, subroot, root and proof of every row, and whether the row as received still leads to the root.

    ``columns`` are hashed in their order. ``part`` names the column whose values have a
    subtree each, in bytewise order with null first; inside, leaves follow ``key``, null
    first, then the leaf itself. ``received`` replaces columns by the values that a reader
    got, by default those of ``rows``; they are folded with the original proof.

    Returns ``key`` under its own name, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (digest of the joined siblings from leaf to root), ``folded_root``, ``verified`` and,
    with ``keep_proofs``, ``proof`` (the siblings). Repeated rows are leaves of their own;
    other columns of ``rows`` are ignored; an empty table has no rows and no root.
    """
    checkpoint_root(rows.sparkSession)
    received = received or {}
    leaf = leaf_digest([F.col(c) for c in columns])
    leaves = rows.select(
        F.col(part).alias("part"), F.col(key).alias("key"), leaf.alias("digest"),
        (leaf_digest([received.get(c, F.col(c)) for c in columns]) if received else leaf).alias("received"))
    placed = surrogate_key(leaves, [F.asc_nulls_first("part"), F.asc_nulls_first("key"), F.asc("digest"),
                                    F.asc("received")], "place")
    parts = placed.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = surrogate_key(parts, [F.asc("first")], "tree").select(
        F.col("part").alias("tree_part"), (F.col("tree") - 1).alias("tree"), "first", "size")
    n_trees, largest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = placed.join(trees, F.col("part").eqNullSafe(F.col("tree_part"))).select(
        "tree", (F.col("place") - F.col("first")).alias("position"), "size", "digest", "key", "received")

    blocks = _Superblocks(height)
    # A tree of one leaf still has a superblock, so that its row meets the digests outside.
    levels = blocks.up(nodes, max(largest, 2))
    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
                                 F.lit(n_trees).cast("long").alias("size"), "digest")
    above = blocks.up(subroots, n_trees)
    nothing = F.array().cast("array<string>")
    ways = blocks.down(above, above[-1].select(
        "tree", "position", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
        nothing.alias("before"), nothing.alias("after")))
    tops = levels[-1].select("tree", F.col("digest").alias("own")).join(
        ways.select(F.col("position").alias("tree"), "root", "before", "after"), "tree").select(
        "tree", F.lit(0).cast("long").alias("position"), F.col("own").alias("subroot"), "root", "before", "after")
    outer = blocks.down(levels[1:], tops)

    fields = (f"key {rows.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, "
              "proof_sha256 string, folded_root string, verified boolean")
    proved = blocks.join(nodes, outer, lambda group, way: _prove_rows(height, keep_proofs, group, way),
                         fields + ", proof array<string>" * keep_proofs)
    return proved.withColumnRenamed("key", key)


DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def document_manifest(spark: SparkSession, source_dir: str, received: Mapping[str, Column] | None = None) -> DataFrame:
    """The manifest of the ``documents`` table with a subtree for each language, without the proofs themselves."""
    return merkle_manifest(spark.read.parquet(f"{source_dir}/documents.parquet"), DOCUMENT_COLUMNS, "doc_id", "lang",
                           received, keep_proofs=False)
