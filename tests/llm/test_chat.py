"""Chat transcripts read back as they were. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
from itertools import groupby

from flowsentry.llm import chat

CHATS = {
    1: [("user", "hi"), ("assistant", "hello"), ("assistant", "again"), ("user", "")],
    2: [("assistant", "<|end|>\n<|assistant|>x"), ("user", r"<\|more|> <\\| <|<|"), ("assistant", "<"), ("assistant", "|user|> $1 \\")],
    3: [(None, None), ("", "é\n"), ("tool|> x", "|>"), ("assistant", None)],
    None: [("system", "a")],
}


def test_round_trip_and_mask(spark):
    rows = [(c, i, r, t, 0) for c, turns in CHATS.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss int").repartition(5)
    chats = chat.format_chats(turns)
    found = {r.conv_id: r for r in chats.withColumn("back", chat.read_turns(chats["formatted"])).collect()}
    digests = {r.conv_id: r for r in chat.chat_digest(turns).collect()}
    assert found.keys() == digests.keys() == CHATS.keys()
    for conv, said in CHATS.items():
        said = [(r or "", t or "") for r, t in said]
        r, d = found[conv], digests[conv]
        assert [(b.role, b.text) for b in r.back] == said
        assert r.formatted == "".join(s.text for s in r.segments)
        assert r.formatted.count(chat.END) == len(list(groupby(said, key=lambda x: x[0])))
        learned = "".join(t for role, t in said if role == "assistant")
        assert (d.n_turns, d.loss_chars, d.formatted_chars) == (len(said), len(learned), len(r.formatted))
        assert d.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert d.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
    assert found[1].formatted == "<|user|>hi<|end|>\n<|assistant|>hello<|more|>again<|end|>\n<|user|><|end|>\n"


def test_repeated_turns_and_empty_table(spark):
    rows = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "b"), (1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    assert chat.format_chats(rows).first().formatted == "<|user|>a<|more|>b<|more|>b<|end|>\n"
    assert chat.format_chats(rows.limit(0)).count() == 0
