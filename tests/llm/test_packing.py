"""Packing is checked by putting the pieces together again; texts are made up for the test."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from salesmart.llm import packing

DOCS = "doc_id long, text string, offset string"


def made_up():
    rng = random.Random(3)
    texts = [None, "", " ", "<|endoftext|>", "a  <|endoftext|> b <|endoftext|>\n<|endoftext", "x" * 3000, "naïve 日本 " * 4000]
    texts += [" ".join(rng.choices(["alpha", "beta,", "Gamma\n", "δ"], k=rng.randrange(1, 900))) for _ in range(300)]
    return list(enumerate(texts))


def test_every_token_lies_in_one_piece(spark):
    rows = made_up()
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS).repartition(3)
    pieces = packing.pack(frame, packing.default_vocabulary()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == {i for i, _ in rows}
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    lengths = []
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        lengths.append(at)
    assert all(n == 2048 or n < 2048 and n & (n - 1) == 0 for n in lengths)
    assert sum(n < 2048 for n in lengths) <= 11


def test_long_white_space_keeps_its_ids():
    encoding = packing.load_encoding(packing.default_vocabulary())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for run in (" " * 120000, "\n" * 100001, "\t \u3000" * 40000):
        for text in (run, f"a{run}", f"{run}b", f"a{run}b{run}1"):
            assert packing.token_ids(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids
    assert packing.token_ids(encoding, f"a{' ' * 3_000_000}b")


def test_open_windows_stay_bounded():
    packer = packing.Packer(length=100, open_windows=4)
    rng = random.Random(1)
    emitted = 0
    for i in range(2000):
        size = rng.randrange(1, 250)
        emitted += sum(w.used for w in packer.add(packing.Piece(i, 0, size, np.zeros(size))))
        assert len(packer.open) <= 4
    assert emitted > 0


def test_repeated_null_and_missing_rows(spark):
    frame = spark.createDataFrame([(1, "a", ""), (1, "a", ""), (None, "b", "")], DOCS)
    assert len(packing.pack(frame, packing.default_vocabulary()).collect()) >= 3
    assert packing.pack(frame.limit(0), packing.default_vocabulary()).collect() == []
