"""Chats rebuilt from events and formatted for training. All chats are made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from logloom.llm import chat_format
from logloom.llm.chat_format import Template

EVENTS = "conv_id long, seq long, turn long, kind string, role string, text string"


def plain_fold(events: list[tuple]) -> dict:
    """The final messages {(conv_id, turn): (role, text)}, event by event."""
    out = {}
    for conv, _, turn, kind, role, text in sorted(events, key=lambda e: e[:2]):
        old_role, old = out.get((conv, turn), ("", ""))
        if kind == "regenerate":
            for key in [k for k in out if k[0] == conv and k[1] >= turn]:
                del out[key]
            old_role, old = "", ""
        out[conv, turn] = (role if role is not None else old_role, (text or "") if kind == "edit" else old + (text or ""))
    return out


def test_events_in_any_order(spark):
    rng = np.random.default_rng(8)
    kinds, roles, texts = ["delta"] * 5 + ["edit", "regenerate"], ["user", "assistant", None], ["a", "bc ", "é😀", None, "\\"]
    pick = lambda values: values[rng.integers(len(values))]
    events = [(int(rng.integers(40)), seq, int(rng.integers(5)), pick(kinds), pick(roles), pick(texts)) for seq in range(900)]
    shuffled = [events[i] for i in rng.permutation(len(events))]
    got = chat_format.fold_events(spark.createDataFrame(shuffled, EVENTS)).collect()
    assert {(r.conv_id, r.turn): (r.role, r.text) for r in got} == plain_fold(events) and len(got) == len(plain_fold(events))


def test_any_text_comes_back(spark):
    parts = ["</s>", "[INST]", "<|end|>", "<", "|end|>", "\\", "\n", "", "s>", "<|message|>", "<<s>s>", "$1"]
    texts = ["".join(p) for p in itertools.product(parts, repeat=3)]
    rows = [(i // 50, i, "assistant" if i % 2 else texts[-i], t) for i, t in enumerate(texts)]
    out = chat_format.format_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    whole = chat_format.whole_text(F.col("segments"))
    got = out.select("conv_id", "segments", whole.alias("whole"), chat_format.read_turns(whole).alias("turns"), chat_format.learned_text(F.col("segments")).alias("learned"))
    for r in got.collect():
        own = [row for row in rows if row[0] == r.conv_id]
        assert [tuple(t) for t in r.turns] == [row[2:] for row in own]
        assert r.learned == "".join(row[3] for row in own if row[2] == "assistant")
        assert r.whole.count(Template().end) == len(own)
        assert not any(s in r.whole for s in Template().reserved)


def test_empty_log(spark):
    none = chat_format.format_messages(chat_format.fold_events(spark.createDataFrame([(None, 1, 1, "delta", "user", "lost")], EVENTS)))
    assert none.count() == 0
