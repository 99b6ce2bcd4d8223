"""Conversation repair against all possible edits, on made-up turns."""

import hashlib
import itertools
import random
import re

import pytest

from qreplay.llm import role_grammar
from qreplay.llm.conversation_repair import repair_conversations, summarize_repairs


def cheapest(turns):
    """The smallest (cost, edits), with up to two insertions in every gap."""
    gap = [("", 0, ""), ("I", 3, "u"), ("I", 3, "a"), ("II", 6, "ua"), ("II", 6, "au")]
    choices = [gap]
    for turn in turns:
        cut = 3 * turn.isupper()
        kept = [("K", cut, turn.lower()), ("R", 3 + cut, "u"), ("R", 3 + cut, "a")]
        choices += [[("D", 4, ""), *(kept if turn != "-" else [])], gap]
    legal = (p for p in itertools.product(*choices) if re.fullmatch("(s?(ua)+)?", "".join(c[2] for c in p)))
    return min((sum(c[1] for c in p), "".join(c[0] for c in p)) for p in legal)


def parsed(turns, step):
    cost, edits, parses = 0, "", role_grammar.START
    for i in range(0, len(turns), step):
        more, settled, parses = role_grammar.advance(parses, turns[i : i + step])
        cost, edits = cost + more, edits + settled
    more, rest = role_grammar.finish(parses)
    return cost + more, edits + rest


def test_edits_are_the_cheapest():
    chosen = random.Random(2)
    letters = "suaxSUA-"
    cases = [*map("".join, itertools.product(letters, repeat=2)), *("".join(chosen.choices(letters, k=3)) for _ in range(40)), ""]
    for turns in cases:
        assert parsed(turns, 256) == parsed(turns, 1) == cheapest(turns), turns


def test_long_conversations_settle_on_the_way():
    turns = "".join(random.Random(3).choices("suaUA-", [1, 5, 5, 1, 1, 1], k=2000))
    assert parsed(turns, 7) == parsed(turns, 2000)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi!", "x"), (1, 1, "user", "Hi!", "x"), (1, 4, "assistant", "Yes. ", None),
        (2, None, None, None, None), (2, 3, "user", "One\n", None),
        (3, 5, "user", "So?", None), (3, 6, "user", "And?", None), (3, None, "assistant", "Well.", None),
        (None, 1, "user", "Ü?", None), (None, 2, "assistant", "Ä.", None),
    ]
    return spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, place string").repartition(3)


def test_repairs_and_summary(turns):
    repaired = repair_conversations(turns)
    found = {r["id"]: r.asDict() for r in summarize_repairs(repaired).collect()}
    first = found[1]
    assert (first["gaps"], first["duplicate"], first["illegal"], first["cost"], first["audit"]) == (2, 1, 1, 4, "KKDK")
    assert first["repaired_sha256"] == hashlib.sha256(b"system:Be brief.\nuser:Hi!\nassistant:Yes. ").hexdigest()
    assert (found[2]["blank"], found[2]["truncated"], found[2]["cost"], found[2]["audit"]) == (1, 1, 8, "DD")
    assert (found[2]["gaps"], found[2]["repaired_sha256"]) == (0, hashlib.sha256().hexdigest())
    assert found[3]["audit"] == "IKKR" and found[3]["cost"] == 6
    assert found[None]["audit"] == "KK"
    rows = repaired.where("id = 3").orderBy("place").select("edit", "old_role", "role", "text").collect()
    assert list(map(tuple, rows)) == [
        ("I", None, "user", ""), ("K", "assistant", "assistant", "Well."), ("K", "user", "user", "So?"), ("R", "user", "assistant", "And?")
    ]


def test_no_turns(turns):
    nothing = repair_conversations(turns.limit(0))
    assert nothing.collect() == [] and summarize_repairs(nothing).collect() == []
