"""Pack tokenised documents into training sequences with bounded-space online packing.

Each partition keeps a fixed number of open windows. A document's full windows
leave at once; its rest goes to the open window it fits best. When it fits none,
the fullest window is topped up with the head of the rest and emitted. What stays
open at the end of the partitions is merged in groups. Only a group's last tokens
cannot fill a window: they become sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root

LENGTH = 2048            # tokens per sequence
OPEN_WINDOWS = 64        # windows a partition keeps open
MERGED_PARTITIONS = 64   # partitions whose open windows are merged by one task
END_OF_TEXT = 1
END_MARK = "<|endoftext|>"   # one token where a text holds it
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space too long for the splitting pattern; its last character belongs to the next word.
_LONG_SPACE = re.compile(rf"(?<![{_SPACE}])([{_SPACE}]{{100000,}})(?=[{_SPACE}][^{_SPACE}])")
_COLUMNS = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
            ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
            ("offset", pa.int64()), ("home", pa.int64()), ("ids", pa.binary())]
_SCHEMA = pa.schema(_COLUMNS)
_DDL = ", ".join(f"{name} {'binary' if name == 'ids' else 'long'}" for name, _ in _COLUMNS)


@lru_cache(maxsize=1)
def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary from a file of base64 tokens and ranks; the end mark has the id after them."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text, however long its runs of white space are."""
    return [token for part in _LONG_SPACE.split(text) for token in (
        encoding.encode(part, allowed_special="all") if END_MARK in part else encoding.encode_ordinary(part))]


@dataclass
class Piece:
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:at]),
                Piece(self.doc_id, self.start + at, self.doc_tokens, self.ids[at:]))


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    def add(self, piece: Piece) -> None:
        if len(piece.ids):
            self.pieces.append(piece)
            self.used += len(piece.ids)


class Packer:
    """Best-fit packing that never holds more than ``open_windows`` windows."""

    def __init__(self, length: int = LENGTH, open_windows: int = OPEN_WINDOWS):
        self.length, self.limit, self.open = length, open_windows, []

    def add(self, piece: Piece) -> list[Window]:
        """Place a document; return the windows that are now full."""
        done = []
        while len(piece.ids) >= self.length:
            head, piece = piece.split(self.length)
            done.append(Window([head], self.length))
        size = len(piece.ids)
        if not size:
            return done
        fitting = [w for w in self.open if w.used + size <= self.length]
        if fitting:
            best = max(fitting, key=lambda w: w.used)
        elif len(self.open) < self.limit:
            best = Window()
            self.open.append(best)
        else:
            fullest = max(self.open, key=lambda w: w.used)
            head, piece = piece.split(self.length - fullest.used)
            fullest.add(head)
            self.open.remove(fullest)
            done.append(fullest)
            best = Window()
            self.open.append(best)
        best.add(piece)
        if best.used == self.length:
            self.open.remove(best)
            done.append(best)
        return done


def merge_pieces(pieces: list[Piece], length: int = LENGTH) -> list[Window]:
    """Fill windows in order; the last tokens make windows of falling powers of two."""
    left = sum(len(p.ids) for p in pieces)
    done, window, room = [], Window(), 0
    for piece in pieces:
        while len(piece.ids):
            if not room:
                window = Window()
                done.append(window)
                room = min(length, 1 << (left.bit_length() - 1)) if left < length else length
            head, piece = piece.split(min(room, len(piece.ids)))
            window.add(head)
            room -= len(head.ids)
            left -= len(head.ids)
    return done


def _rows(window: Window, sequence_id: int | None, home: int | None = None) -> list[tuple]:
    rows, offset = [], 0
    for p in window.pieces:
        raw = p.ids.astype("<u4").tobytes()
        rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(raw), p.doc_tokens,
                     sequence_id, offset, home, raw if sequence_id is None else None))
        offset += len(p.ids)
    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), _COLUMNS)], schema=_SCHEMA)


def _pack_partition(vocabulary: str):
    def run(batches):
        encoding, packer = load_encoding(vocabulary), Packer()
        partition, sequences = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array([*token_ids(encoding, text or ""), END_OF_TEXT], np.uint32)
                for window in packer.add(Piece(doc_id, 0, len(ids), ids)):
                    # Even halves are numbered by partitions, odd halves by merged groups.
                    rows += _rows(window, (2 * partition << 32) + sequences)
                    sequences += 1
            if rows:
                yield _batch(rows)
        rows = [row for window in packer.open for row in _rows(window, None, partition)]
        if rows:
            yield _batch(rows)
    return run


def _merge_group(table: pa.Table) -> pa.Table:
    left = sorted(table.select(["home", "doc_id", "start", "doc_tokens", "ids"]).to_pylist(),
                  key=lambda r: (r["home"], r["doc_id"] is None, r["doc_id"] or 0, r["start"], r["ids"]))
    group = left[0]["home"] // MERGED_PARTITIONS
    pieces = [Piece(r["doc_id"], r["start"], r["doc_tokens"], np.frombuffer(r["ids"], "<u4")) for r in left]
    rows = [row for n, window in enumerate(merge_pieces(pieces))
            for row in _rows(window, (2 * group + 1 << 32) + n)]
    return pa.Table.from_batches([_batch(rows)])


def pack(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per piece of a document in a packed sequence.

    ``vocabulary`` is the path of a rank file that every executor can read. Texts
    become plain tokens (strings of special tokens are ordinary text) and an end
    token. Columns: ``doc_id``, ``start`` and ``length`` of the piece in its document,
    ``ids_crc32`` of its ids as little-endian 32-bit words, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Null and empty texts have the
    end token alone; every input row is packed, repeated rows and null ids included.
    """
    checkpoint_root(docs.sparkSession)
    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pack_partition(vocabulary), _DDL).checkpoint()
    merged = (packed.where("sequence_id is null")
              .groupBy(F.floor(F.col("home") / MERGED_PARTITIONS)).applyInArrow(_merge_group, _DDL))
    return packed.where("sequence_id is not null").unionByName(merged).drop("home", "ids")


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet"), default_vocabulary())
