"""Near-duplicate documents by an exact Jaccard join on word shingles.

Documents link when their sets of five-word shingles have a Jaccard similarity
of at least 75%. The join is a prefix filter with adaptive multi-match prefixes:
all shingles are ordered from rare to frequent, and two similar documents must
then share at least L shingles among the first ``size - needed overlap + L`` of
each. Every document picks the L whose prefix is estimated to cost least in
postings read and candidates verified, and a pair is verified only when it
shares the smaller of its two L.

How the work is spread:

1. Blocks of documents count their shingles; sorted 32-bit keys and counts go to
   key buckets, and a coarse frequency per key comes back. One row per block and
   bucket replaces one per shingle, and a shingle of every document is counted
   in its block first, so no key is hot.
2. Documents with too few shared shingles to reach the threshold are finished.
   The rest collapse to one row per distinct shingle set.
3. Sets that share a prefix shingle form clusters. Each set is compared with its
   cluster's pivot; only sets that do not link to it meet the cluster's other
   members, in blocks. A large group of copies thus costs one comparison per
   member, and no list of pairs is ever written.

Shingles are 64-bit hashes. A false match needs two hashes to collide within one
pair of documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.shingles import mix, shingle_set
from salesmart.session import checkpoint_root

BLOCK_BYTES = 8 << 20      # text per block of documents
BUCKET_BYTES = 16 << 20    # text whose shingles fall in one key bucket
CHUNK_BYTES = 32 << 20     # shingle sets on either side of one comparison task
MAX_MATCHES = 16           # largest number of shared prefix shingles asked for
_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)


def needed_overlap(size: int) -> int:
    """Fewest shingles a set of ``size`` shares with any set it links to."""
    return (75 * size + 99) // 100


def links(overlap, size_a, size_b):
    """Whether the similarity reaches 75%, in whole numbers."""
    return 100 * overlap >= 75 * (size_a + size_b - overlap)


def _keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> _32) % np.uint64(buckets) << _32) | (hashes & _LOW)


def _texts(table: pa.Table) -> list[bytes | None]:
    return table["text"].cast(pa.binary()).to_pylist()


def _token_lists(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The tokens of each binary value, read in place."""
    return [np.frombuffer(value.as_buffer(), np.int64) for value in column]


def _count_block(buckets: int) -> Callable[[pa.Table], pa.Table]:
    def count(table: pa.Table) -> pa.Table:
        sets = [shingle_set(text) for text in _texts(table)]
        keys, counts = np.unique(_keys(np.concatenate(sets), buckets), return_counts=True)
        rows = []
        cuts = np.flatnonzero(np.diff(keys >> _32)) + 1
        for part, number in zip(np.split(keys, cuts), np.split(counts.astype(np.uint32), cuts)):
            if len(part):
                rows.append({"block": table["block"][0].as_py(), "bucket": int(part[0] >> _32),
                             "keys": (part & _LOW).astype(np.uint32).tobytes(),
                             "counts": number.tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([
            ("block", pa.int64()), ("bucket", pa.int64()),
            ("keys", pa.binary()), ("counts", pa.binary())]))
    return count


def _frequency_classes(table: pa.Table) -> pa.Table:
    """Add up a bucket's counts; 0 marks a shingle of one document, 8 more a doubling."""
    keys = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()])
    _, position = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(position, weights=counts)
    classes = np.minimum(np.ceil(8 * np.log2(total)), 255).astype(np.uint8)[position]
    ends = np.cumsum([len(k) for k in keys])
    return pa.table({"block": table["block"], "bucket": table["bucket"],
                     "classes": [part.tobytes() for part in np.split(classes, ends[:-1])]},
                    schema=pa.schema([("block", pa.int64()), ("bucket", pa.int64()),
                                      ("classes", pa.binary())]))


def choose_prefix(size: int, frequencies: np.ndarray) -> tuple[int, int]:
    """(prefix length, matches asked for) with the lowest estimated cost.

    ``frequencies`` are those of the set's shared shingles, ascending; the others
    come before them in every prefix and match nothing. Reading a posting costs
    one, verifying a candidate about a tenth of the set, and asking for L matches
    leaves at most one candidate per L postings read.
    """
    needed = needed_overlap(size)
    most = min(needed, MAX_MATCHES)
    matches = np.arange(1, most + 1)
    lengths = len(frequencies) - needed + matches
    postings = np.cumsum(frequencies)[lengths - 1]
    best = int(np.argmin(postings * (1 + (size / 10) / matches)))
    return int(lengths[best]), int(matches[best])


_PROFILE = ("id long, size long, digest binary, shared binary, prefix int, matches int")


def _profile_block(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def profile(docs: pa.Table, classes: pa.Table) -> pa.Table:
        sets = [shingle_set(text) for text in _texts(docs)]
        keys = np.unique(_keys(np.concatenate(sets), buckets)) if sets else np.empty(0, np.uint64)
        by_bucket = sorted(zip(classes["bucket"].to_pylist(), classes["classes"].to_pylist()))
        found = np.frombuffer(b"".join(part for _, part in by_bucket), np.uint8)
        rows = []
        for doc_id, hashes in zip(docs["id"].to_pylist(), sets):
            size = len(hashes)
            row = {"id": doc_id, "size": size, "digest": None, "shared": None,
                   "prefix": None, "matches": None}
            if size:
                rank = found[np.searchsorted(keys, _keys(hashes, buckets))]
                shared = np.flatnonzero(rank)
                if len(shared) >= needed_overlap(size):
                    order = shared[np.lexsort((hashes[shared], rank[shared]))]
                    row["prefix"], row["matches"] = choose_prefix(size, 2.0 ** (rank[order] / 8))
                    row["shared"] = hashes[order].tobytes()
                    row["digest"] = np.array([size, hashes.sum(), mix(hashes).sum()],
                                             np.uint64).tobytes()
            rows.append(row)
        return pa.Table.from_pylist(rows, pa.schema([
            ("id", pa.int64()), ("size", pa.int64()), ("digest", pa.binary()),
            ("shared", pa.binary()), ("prefix", pa.int32()), ("matches", pa.int32())]))
    return profile


def _profiles(docs: DataFrame, total_bytes: int) -> DataFrame:
    """Set size per document, and the ordered shared shingles where links are possible."""
    blocks = max(1, math.ceil(total_bytes / BLOCK_BYTES))
    buckets = max(1, math.ceil(total_bytes / BUCKET_BYTES))
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    counted = blocked.groupBy("block").applyInArrow(
        _count_block(buckets), "block long, bucket long, keys binary, counts binary")
    classes = counted.groupBy("bucket").applyInArrow(
        _frequency_classes, "block long, bucket long, classes binary")
    return blocked.groupBy("block").cogroup(classes.groupBy("block")).applyInArrow(
        _profile_block(buckets), _PROFILE)


def _postings(batches):
    for batch in batches:
        for rep, shared, prefix in zip(batch["rep"].to_pylist(), batch["shared"].to_pylist(),
                                       batch["prefix"].to_pylist()):
            tokens = np.frombuffer(shared, np.int64)[:prefix]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens), pa.array(np.full(len(tokens), rep, np.int64))], ["token", "rep"])


def _pivot_overlap(batches):
    for batch in batches:
        overlap = [len(np.intersect1d(a, b, assume_unique=True))
                   for a, b in zip(_token_lists(batch["shared"]), _token_lists(batch["pivot_shared"]))]
        yield pa.RecordBatch.from_arrays(
            [batch["rep"], pa.array(overlap, pa.int64())], ["rep", "overlap"])


class _Index:
    """Postings of many token lists, to count how often each is hit by another list."""

    def __init__(self, lists: list[np.ndarray]):
        tokens = np.concatenate(lists)
        owners = np.repeat(np.arange(len(lists), dtype=np.int32), [len(x) for x in lists])
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owners, self.size = tokens[order], owners[order], len(lists)

    def hits(self, tokens: np.ndarray) -> np.ndarray:
        low = np.searchsorted(self.tokens, tokens, "left")
        length = np.searchsorted(self.tokens, tokens, "right") - low
        skipped = np.cumsum(length) - length
        rows = np.arange(length.sum()) + np.repeat(low - skipped, length)
        return np.bincount(self.owners[rows], minlength=self.size)


def _compare(table: pa.Table) -> pa.Table:
    """Link the rows marked ``probe`` with the other rows of one comparison task.

    A row already connected to the probe is skipped; the links form a forest.
    """
    probe = np.array(table["probe"].to_pylist())
    reps, sizes, matches, prefix, group = (
        np.array(table[c].to_pylist()) for c in ("rep", "size", "matches", "prefix", "linked_to"))
    sets = _token_lists(table["shared"])
    edges = []
    members = np.flatnonzero(~probe)
    if len(members) and probe.any():
        prefixes = _Index([sets[i][:prefix[i]] for i in members])
        whole = _Index([sets[i] for i in members])
        label = group[members].copy()
        for p in np.flatnonzero(probe):
            own = members[reps[members] == reps[p]]
            mine = label[np.searchsorted(members, own[0])] if len(own) else reps[p]
            hit = prefixes.hits(sets[p][:prefix[p]]) >= np.minimum(matches[members], matches[p])
            candidates = np.flatnonzero(hit & (label != mine))
            if len(candidates):
                overlap = whole.hits(sets[p])[candidates]
                good = candidates[links(overlap, sizes[p], sizes[members[candidates]])]
                for other in np.unique(label[good]):
                    edges.append((reps[p], reps[members[good[label[good] == other][0]]]))
                    label[label == other] = mine
    return pa.table({"a": pa.array([e[0] for e in edges], pa.int64()),
                     "b": pa.array([e[1] for e in edges], pa.int64())})


def _similar_sets(sets: DataFrame) -> DataFrame:
    """Component of each distinct set that links to another: (node, component)."""
    postings = sets.select("rep", "shared", "prefix").mapInArrow(_postings, "token long, rep long")
    first = postings.groupBy("token").agg(F.min("rep").alias("b"), F.count("*").alias("n"))
    clusters = connected_components(
        postings.join(first.where("n > 1"), "token").select(F.col("rep").alias("a"), "b"))
    members = sets.join(clusters.withColumnRenamed("node", "rep"), "rep").withColumnRenamed(
        "component", "cluster").withColumn("n_shared", F.length("shared") / 8)
    pivots = members.groupBy("cluster").agg(
        F.min_by(F.struct(F.col("rep").alias("pivot"), F.col("size").alias("pivot_size")),
                 F.struct(-F.col("n_shared") / F.col("size"), "rep")).alias("p"),
        F.min("size").alias("smallest")).select("cluster", "p.*", "smallest")
    pivot_sets = pivots.join(sets.select(F.col("rep").alias("pivot"),
                                         F.col("shared").alias("pivot_shared")), "pivot")
    overlaps = (members.join(pivot_sets, "cluster").select("rep", "shared", "pivot_shared")
                .mapInArrow(_pivot_overlap, "rep long, overlap long"))
    joined = (members.join(pivots, "cluster").join(overlaps, "rep")
              .withColumn("linked", links(F.col("overlap"), F.col("size"), F.col("pivot_size")))
              .withColumn("linked_to", F.when(F.col("linked"), F.col("pivot")).otherwise(F.col("rep")))
              # No partner can be smaller than the cluster's smallest set.
              .withColumn("open", ~F.col("linked") & links(
                  F.col("n_shared"), F.col("size"), F.greatest("smallest", "n_shared")))
              .checkpoint())
    weight = F.col("n_shared") * 8 / CHUNK_BYTES
    chunks = joined.groupBy("cluster").agg(
        F.greatest(F.ceil(F.sum(F.when(F.col("open"), weight))), F.lit(1)).alias("probes"),
        F.greatest(F.ceil(F.sum(weight)), F.lit(1)).alias("groups"),
        F.max("open").alias("any_open"), F.count("*").alias("n"))
    work = joined.join(chunks.where("any_open and n > 2").drop("any_open", "n"), "cluster")
    columns = ["cluster", "rep", "size", "shared", "prefix", "matches", "linked_to"]
    spread = F.xxhash64("rep")
    members_side = work.select(
        *columns, F.lit(False).alias("probe"), F.pmod(spread, "groups").alias("group"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("probes") - 1)).alias("part"))
    probe_side = work.where("open").select(
        *columns, F.lit(True).alias("probe"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"),
        F.pmod(spread, "probes").alias("part"))
    rest = members_side.unionByName(probe_side).groupBy("cluster", "group", "part").applyInArrow(
        _compare, "a long, b long")
    return connected_components(
        joined.where("linked").select(F.col("rep").alias("a"), F.col("pivot").alias("b"))
        .unionByName(rest))


def link_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Null, empty and blank texts have no shingles and link with nothing.
    Repeated rows each come back; rows with a null id come back with a null
    component and link nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    profiles = _profiles(texts, total).checkpoint()
    sets = (profiles.where("digest is not null and id is not null").groupBy("digest")
            .agg(F.min("id").alias("rep"), F.first("size").alias("size"),
                 F.first("shared").alias("shared"), F.first("prefix").alias("prefix"),
                 F.first("matches").alias("matches")).checkpoint())
    found = sets.select("digest", "rep").join(
        _similar_sets(sets).withColumnRenamed("node", "rep"), "rep", "left")
    return profiles.join(found, "digest", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "rep", "id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``docs`` without near duplicates: the row with the smallest id of each group stays.

    Repeated rows of one id count as copies of each other. Rows with a null id stay.
    """
    kept = (link_documents(docs, id_column, text_column)
            .where(F.col(id_column) == F.col("component_id")).select(id_column).distinct())
    survivors = docs.join(kept, id_column, "left_semi").dropDuplicates([id_column])
    return survivors.unionByName(docs.where(F.col(id_column).isNull()))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document in the ``documents`` table."""
    return link_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
