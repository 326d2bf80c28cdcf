"""Round trips of chat turns; every turn here is made up for the test."""

import hashlib
import itertools
import random

from salesmart.llm import chat_format

TURNS = "conv_id long, turn long, role string, text string, formatted string"


def test_any_mix_of_control_strings_reads_back(spark):
    parts = ["[INST]", "[/INST]", "</s>", "<", "[", "\\", "/s>", "INST]", "a", "$1", "\n", "é😀", "<\\/s>", "[\\\\INST]"]
    rng = random.Random(4)
    texts = ["".join(p) for p in itertools.product(parts, repeat=2)]
    texts += ["".join(rng.choices(parts, k=8)) for _ in range(300)] + [None, "", "long " * 50000]
    roles = ["user", "assistant", "system", None, "</s>", "a[/INST]b"]
    rows = [(i // 7, i % 7, roles[i % 6], t, "x") for i, t in enumerate(texts)]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, TURNS))
    got = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, turns in itertools.groupby(rows, key=lambda r: r[0]):
        turns = list(turns)
        row = got[conv]
        learned = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))


def test_plain_text_is_not_changed(spark):
    rows = [(1, 1, "assistant", "fine \\ <s> [x]", ""), (1, 0, "user", "hello", "")]
    row = chat_format.format_conversations(spark.createDataFrame(rows, TURNS)).first()
    assert row.formatted == "[INST]user[/INST]hello</s>[INST]assistant[/INST]fine \\ <s> [x]</s>"
    (span,) = row.loss_spans
    assert row.formatted[span.start:span.start + span.length] == "fine \\ <s> [x]"


def test_ties_nulls_and_empty_tables(spark):
    rows = [(None, None, None, None, ""), (None, None, None, None, ""), (2, 0, "user", "b", ""), (2, 0, "user", "a", "")]
    got = {r.conv_id: r for r in chat_format.format_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert got[None].formatted == "[INST][/INST]</s>" * 2
    assert got[2].formatted.index("]a<") < got[2].formatted.index("]b<")
    assert chat_format.format_conversations(spark.createDataFrame([], TURNS)).collect() == []
