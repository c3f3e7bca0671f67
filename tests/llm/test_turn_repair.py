"""Conversation repair against brute force. All conversations are made up for the tests."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tradeflow.llm import turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    seen, found = set(), []
    for role, text in turns:
        ended = text.rstrip(" \t\n\v\f\r")
        found.append("blank" if not ended else "duplicate" if (role, text) in seen
                     else "" if ended[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def sound(roles: str) -> bool:
    rest = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or rest != "" and rest == "ua" * (len(rest) // 2)


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Try every edit of every turn, with up to two insertions before each and at the end."""
    options = []
    for (role, text), fault in zip(turns, faults(turns)):
        ways = [(3, "D", None)]
        if fault in ("", "truncated"):
            more = int(fault == "truncated")
            ways += [(more, "K", (role, text)), (2 + more, "R", ("user", text)), (2 + more, "R", ("assistant", text))]
        options += [INSERTED, ways]
    best = None
    for choice in product(*options, INSERTED):
        left = [t for _, _, turn in choice if turn for t in (turn if isinstance(turn, list) else [turn])]
        if sound("".join(role[:1] or "o" for role, _ in left)):
            found = sum(cost for cost, _, _ in choice), "".join(edit for _, edit, _ in choice), left
            best = min(best or found, found, key=lambda way: way[:2])
    return best


USER, ASSISTANT = ("user", ""), ("assistant", "")
INSERTED = [(0, "", None), (2, "I", [USER]), (2, "I", [ASSISTANT]), (4, "II", [USER, ASSISTANT]),
            (4, "II", [ASSISTANT, USER])]


def check(spark, conversations: dict[int, list[tuple[int | None, str | None, str | None]]]) -> dict:
    rows = [(conv, *turn) for conv, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    repaired = turn_repair.repair_conversations(
        spark.createDataFrame(rows, SCHEMA).withColumn("cost", F.lit("clash")).repartition(3))
    found = {row.conv_id: row for row in repaired.conversations.collect()}
    left: dict[int, list] = {conv: [] for conv in conversations}
    for row in repaired.turns.orderBy("conv_id", "segment", "step").collect():
        left[row.conv_id].append((row.role, row.text))
    assert set(found) == {conv for conv, turns in conversations.items() if turns}
    return {conv: (row, left[conv]) for conv, row in found.items()}


def test_repair_equals_brute_force(spark):
    rng = random.Random(2)
    texts = ["Yes.", "No!", "Well", " ", "Why?", "", "So it is.", "And"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool"]
    conversations = {conv: [(2 * turn if conv % 3 else turn, rng.choice(roles), rng.choice(texts))
                            for turn in range(rng.randint(1, 4))] for conv in range(60)}
    for conv, (row, left) in check(spark, conversations).items():
        turns = [(role, text) for _, role, text in conversations[conv]]
        cost, audit, want = cheapest(turns)
        assert (row.cost, row.audit, left) == (cost, audit, want), turns
        kinds = faults(turns)
        assert [row.blank, row.duplicate, row.truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        initials = ["o" if role == "tool" else role[0] for role, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == (len(turns) - 1 if conv % 3 else 0)


def test_long_conversations_are_cut_into_segments(spark, monkeypatch):
    """Short segments give the same result as whole conversations."""
    rng = random.Random(3)
    conversations = {conv: [(turn, rng.choice(["user", "assistant", "system"]), rng.choice(["A.", "B", " ", f"{turn}."]))
                            for turn in range(300)] for conv in range(4)}
    whole = check(spark, conversations)
    monkeypatch.setattr(turn_repair, "SEGMENT_BITS", 3)
    for conv, (row, left) in check(spark, conversations).items():
        assert (row, left) == whole[conv]
        assert sound("".join(role[0] for role, _ in left))


def test_odd_rows(spark):
    found = check(spark, {
        1: [(None, "user", "Hi."), (None, None, "Hi."), (5, "assistant", None)],
        2: [(1, "user", "Same.")] * 5000 + [(2, "assistant", "Yes.")],
        3: [(0, "system", "Only this.")],
        4: [(-(2 ** 62), "user", "A."), (2 ** 62, "assistant", "B.")]})
    assert (found[1][0].audit, found[1][0].cost, found[1][0].gaps) == ("RRD", 7, 0)
    assert found[2][0].audit == "K" + "D" * 4999 + "K" and found[2][0].duplicate == found[2][0].illegal == 4999
    assert found[2][1] == [("user", "Same."), ("assistant", "Yes.")]
    assert (found[3][0].audit, found[3][0].cost, found[3][1]) == ("D", 3, [])
    assert found[4][0].gaps == 2 ** 63 - 1
    nothing = turn_repair.repair_conversations(spark.createDataFrame([(None, 1, "user", "Lost.")], SCHEMA))
    assert nothing.turns.count() == nothing.conversations.count() == 0


def test_rules_take_frequent_pairs(spark):
    rules = turn_repair.learn_rules(spark.createDataFrame([("BCBCBC", 10), ("A", 5), ("ABCBC", 1)], "turns string, times long"))
    assert rules[0][1] == "BC"
    plain, short = turn_repair.Grammar([]), turn_repair.Grammar(rules)
    for turns in ("ABCBCBC", "BCBCBCBCBC", "CBCB", "A"):
        costs = [{way: cost for way, (cost, _) in grammar.part(turns).ways.items()} for grammar in (plain, short)]
        texts = [{way: turn_repair.rope_text(rope) for way, (_, rope) in grammar.part(turns).ways.items()}
                 for grammar in (plain, short)]
        assert costs[0] == costs[1] and texts[0] == texts[1]


@pytest.mark.parametrize("state, closing", [(0, ""), (1, "II"), (2, "I"), (3, "")])
def test_open_conversations_are_completed(state, closing):
    assert turn_repair.CLOSING[state][1] == closing
