"""Repair the turn structure of conversations at the lowest cost.

A sound conversation is a system turn, if any, and then user and assistant turns
in alternation, the assistant's last. Turns may be kept, given another role,
deleted or inserted. Only a turn's role and fault matter for that, so each
conversation becomes a string of symbols, and millions of conversations share a
few strings. Frequent pairs of symbols become rules of a grammar (Re-Pair), and
each rule has one matrix: the lowest cost, and the edits, to get from any state
of a conversation to any other. The matrices of a rule's two halves give its own,
so the work done for a rule serves all conversations in which it occurs.

Long conversations are cut into segments. Texts stay out of all this; they are
joined to the turns that remain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import materialize

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
FULL_ROLE = {"u": "user", "a": "assistant"}

#: States of a conversation (0: empty, 1: system, 2: user is last, 3: sound and
#: complete) and where a role's initial leads from each.
STATES = range(4)
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SOUND = (0, 3)
#: Neighbours that may follow each other.
SOUND_PAIRS = ("su", "ua", "au")

#: Stands for a missing turn number, which comes first.
NO_TURN = -(1 << 63)

#: A turn's symbol comes from its role's initial (o: any other) and its fault.
INITIALS = "suao"
NO_FAULT, TRUNCATED, UNWANTED = range(3)
SYMBOLS = {chr(ord("A") + 4 * fault + at): (initial, fault)
           for fault in (NO_FAULT, TRUNCATED, UNWANTED) for at, initial in enumerate(INITIALS)}

#: Turns of a segment are at most 2^12, but for copies of one turn.
SEGMENT_BITS = 12
#: Rounds of pair replacement and the most rules that each adds.
ROUNDS = 6
RULES_A_ROUND = 16
#: Strings of at most ``SHORT`` turns that a task remembers with their matrices (about 50 MB).
REMEMBERED, SHORT = 5000, 64
WHITE = " \t\n\x0b\f\r"

#: Edits as a string, or as two such parts that follow each other.
Rope = str | tuple
#: The lowest cost and its edits by first and last state.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def rope_text(rope: Rope) -> str:
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += (part[1], part[0])
    return "".join(parts)


def _offer(matrix: Matrix, way: tuple[int, int], cost: int, rope: Rope) -> None:
    """Take a way if it is cheaper, or as cheap and its edits come first in the alphabet."""
    known = matrix.get(way)
    if known is None or cost < known[0] or cost == known[0] and rope_text(rope) < rope_text(known[1]):
        matrix[way] = cost, rope


def insertions() -> Matrix:
    """Ways that only insert turns. None comes back to a state it had been in."""
    matrix = {(state, state): (0, "") for state in STATES}
    for _ in STATES:
        for (start, end), (cost, rope) in list(matrix.items()):
            for (state, initial), after in STEPS.items():
                if state == end and initial in FULL_ROLE:
                    _offer(matrix, (start, after), cost + COST[INSERT], rope + INSERT)
    return matrix


def symbol_matrix(initial: str, fault: int) -> Matrix:
    """Ways past one turn, with any insertions before it."""
    ways: Matrix = {}
    for state in STATES:
        _offer(ways, (state, state), COST[DELETE], DELETE)
        for edit, into in ((KEEP, initial), (REROLE, "u"), (REROLE, "a")):
            if fault != UNWANTED and (state, into) in STEPS:
                _offer(ways, (state, STEPS[state, into]), COST[edit] + TRUNCATED_COST * fault, edit)
    return product(insertions(), ways)


def product(first: Matrix, second: Matrix) -> Matrix:
    """The best ways through both parts."""
    matrix: Matrix = {}
    for (start, middle), (cost, rope) in first.items():
        for (state, end), (more, rest) in second.items():
            if state == middle:
                _offer(matrix, (start, end), cost + more, (rope, rest))
    return matrix


@dataclass(frozen=True)
class Part:
    """A run of turns: its matrix, its outer roles and the unsound pairs of roles within."""

    ways: Matrix
    first: str
    last: str
    illegal: int

    def __add__(self, other: Part) -> Part:
        clash = self.last + other.first not in SOUND_PAIRS
        return Part(product(self.ways, other.ways), self.first, other.last, self.illegal + other.illegal + clash)


class Grammar:
    """Rules, each a symbol for two others, and the part that each symbol stands for."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = rules
        self._parts = {symbol: Part(symbol_matrix(*turn), turn[0], turn[0], 0) for symbol, turn in SYMBOLS.items()}
        for symbol, pair in rules:
            self._parts[symbol] = self._parts[pair[0]] + self._parts[pair[1]]

    def part(self, turns: str) -> Part:
        """The part that a string of turns stands for."""
        for symbol, pair in self.rules:
            turns = turns.replace(pair, symbol)
        parts = [self._parts[symbol] for symbol in turns]
        # Halves first, so that edits are joined in parts of like length.
        while len(parts) > 1:
            parts = [parts[at] + parts[at + 1] if at + 1 < len(parts) else parts[at] for at in range(0, len(parts), 2)]
        return parts[0]


    def remembering(self) -> Callable[[str], Part]:
        """``part``, but the last few thousand short strings are remembered."""
        short = lru_cache(REMEMBERED)(self.part)
        return lambda turns: short(turns) if len(turns) <= SHORT else self.part(turns)


def learn_rules(strings: DataFrame) -> list[tuple[str, str]]:
    """The most frequent pairs of symbols in ``turns``, a column of strings, each
    counted ``times`` times. Pairs that replacements created count from the next
    round on; pairs that compete for a symbol are never taken in the same round."""
    rules: list[tuple[str, str]] = []
    for _ in range(ROUNDS):
        turns = F.col("turns")
        for symbol, pair in rules:
            turns = F.replace(turns, F.lit(pair), F.lit(symbol))
        chars = strings.select(F.split(turns, "").alias("chars"), "times").where("size(chars) > 1")
        lefts, rights = (F.slice("chars", at, F.size("chars") - 1) for at in (1, 2))
        pairs = chars.select("times", F.explode(F.zip_with(lefts, rights, lambda a, b: F.concat(a, b))).alias("pair"))
        found = (pairs.groupBy("pair").agg(F.sum("times").alias("times")).where("times > 1")
                 .orderBy(F.desc("times"), "pair").limit(RULES_A_ROUND).collect())
        used = set(), set()
        for row in found:
            left, right = row.pair
            if left not in used[1] and right not in used[0]:
                rules.append((chr(0x100 + len(rules)), row.pair))
                used[0].add(left)
                used[1].add(right)
        if not found:
            break
    return rules


#: The cheapest insertions that complete a conversation from each state.
CLOSING = {start: min((cost, rope_text(rope)) for (state, end), (cost, rope) in insertions().items()
                      if state == start and end in SOUND) for start in STATES}


def cheapest_ways(segments: list[dict]) -> list[tuple[int, int]]:
    """The states before and after each segment of a conversation on the cheapest
    way through it whose edits come first in the alphabet.

    A segment has ``ways``: the state before and after, the cost, and the place of
    the edits in the alphabet among those of all its ways. No edits of a segment
    are the beginning of others that cost as much, so they compare one segment at
    a time. Different states may share the first edits, and all of them are followed.
    """
    left = [{state: cost for state, (cost, _) in CLOSING.items()}]
    for segment in reversed(segments):
        ahead: dict[int, int] = {}
        for way in segment["ways"]:
            total = way["cost"] + left[-1][way["after"]]
            ahead[way["before"]] = min(ahead.get(way["before"], total), total)
        left.append(ahead)
    left.reverse()
    reached, steps = {0}, []
    for segment, now, then in zip(segments, left, left[1:]):
        best = [way for way in segment["ways"]
                if way["before"] in reached and way["cost"] + then[way["after"]] == now[way["before"]]]
        first = min(way["rank"] for way in best)
        steps.append({way["after"]: way["before"] for way in best if way["rank"] == first})
        reached = set(steps[-1])
    after, found = min(reached), []
    for step in reversed(steps):
        found.append((step[after], after))
        after = step[after]
    return found[::-1]


def remaining_turns(edits: str, state: int, roles: list[str], sizes: list[int]) -> list[dict]:
    """The turns that ``edits`` leave, from ``state`` on: their place among the
    edits, their row (null if inserted) and their role. Row i stands for
    ``sizes[i]`` equal turns, of which only the first can remain."""
    found, row, later_copies = [], 0, 0
    for step, edit in enumerate(edits):
        if edit != INSERT and later_copies:
            later_copies -= 1
            continue
        if edit != DELETE:
            initial = roles[row][:1] if edit == KEEP else next(i for i in FULL_ROLE if (state, i) in STEPS)
            state = STEPS[state, initial]
            found.append({"step": step, "row": None if edit == INSERT else row,
                          "role": roles[row] if edit == KEEP else FULL_ROLE[initial]})
        if edit != INSERT:
            later_copies = sizes[row] - 1
            row += 1
    return found


_WAYS = "ways array<struct<before int, after int, cost bigint, rank int>>"
_WAYS_TYPE = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()),
                                 ("rank", pa.int32())]))
_ROWS = "rows array<struct<place bigint, turns string, at bigint, role string, text_hash string>>"
_STEPS = "steps array<struct<step int, row int, role string>>"
_STEPS_TYPE = pa.list_(pa.struct([("step", pa.int32()), ("row", pa.int32()), ("role", pa.string())]))
_CHOICE = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("before", pa.int32()), ("after", pa.int32()),
                     ("closing", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64())])


def _measure(grammar: Grammar):
    """The ways through each segment, its outer roles and unsound pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_of = grammar.remembering()
        for batch in batches:
            found = []
            for turns in batch.column(2).to_pylist():
                part = part_of(turns)
                texts = {way: rope_text(rope) for way, (_, rope) in part.ways.items()}
                ranks = {text: rank for rank, text in enumerate(sorted(set(texts.values())))}
                found.append({"first": part.first, "last": part.last, "illegal": part.illegal, "ways": [
                    {"before": way[0], "after": way[1], "cost": cost, "rank": ranks[texts[way]]}
                    for way, (cost, _) in part.ways.items()]})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([row[name] for row in found], kind) for name, kind in (
                    ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()), ("ways", _WAYS_TYPE)))],
                ["conv_id", "segment", "first", "last", "illegal", "ways"])
    return run


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way to take through each segment. Segments come in order, those of one
    conversation together; each has a few numbers, however long it is."""
    rows = (row for batch in batches for row in batch.to_pylist())
    found = []
    for conv_id, group in groupby(rows, key=lambda row: row["conv_id"]):
        segments = list(group)
        last = "o"
        for at, (segment, (before, after)) in enumerate(zip(segments, cheapest_ways(segments))):
            cost = next(way["cost"] for way in segment["ways"] if (way["before"], way["after"]) == (before, after))
            more, closing = CLOSING[after] if at == len(segments) - 1 else (0, "")
            clash = at > 0 and last + segment["first"] not in SOUND_PAIRS
            last = segment["last"]
            found.append({"conv_id": conv_id, "segment": segment["segment"], "before": before, "after": after,
                          "closing": closing, "cost": cost + more, "illegal": segment["illegal"] + clash})
        if len(found) >= 10_000:
            yield pa.RecordBatch.from_pylist(found, _CHOICE)
            found = []
    yield pa.RecordBatch.from_pylist(found, _CHOICE)


def _edit(grammar: Grammar):
    """The edits of each segment and the turns that they leave."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_of = grammar.remembering()
        for batch in batches:
            audits, steps = [], []
            for row in batch.drop_columns(["rows"]).to_pylist():
                edits = rope_text(part_of(row["turns"]).ways[row["before"], row["after"]][1]) + row["closing"]
                audits.append(edits)
                steps.append(remaining_turns(edits, row["before"], row["roles"], row["sizes"]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("conv_id", "segment", "cost", "illegal", "rows")),
                 pa.array(audits, pa.string()), pa.array(steps, _STEPS_TYPE)],
                ["conv_id", "segment", "cost", "illegal", "rows", "audit", "steps"])
    return run


@dataclass(frozen=True)
class Repair:
    """Repaired conversations.

    ``turns`` has the turns that remain, in the order of ``segment`` and ``step``:
    ``conv_id, segment, step, turn, role, text``. ``conversations`` has one row for
    each: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.
    """

    turns: DataFrame
    conversations: DataFrame


def repair_conversations(rows: DataFrame) -> Repair:
    """Repair a table with ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns come in the order of ``turn``, nulls first; those of the same number
    by role and a hash of their text. A turn is blank without a visible character,
    else a duplicate if its role and text came earlier in the conversation, else
    truncated if it doesn't end in ``.``, ``!`` or ``?``. Blank and duplicate turns
    are deleted (3 each); other turns are kept, deleted (3) or get another role
    (2), and a truncated turn that stays costs 1. Turns with an empty text may be
    inserted (2). The result has an optional system turn first and then pairs of
    user and assistant, or nothing. Among the cheapest edits those win whose
    ``audit`` (K, R, D, I in order) comes first in the alphabet.

    ``gaps`` counts missing turn numbers between the first and last, ``illegal``
    neighbours in the given order that can't follow each other. Null texts and
    roles count as empty; rows without ``conv_id`` belong to no conversation and
    are left out. Other columns don't matter.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    ended = F.rtrim(text, F.lit(WHITE))
    at = F.coalesce(F.col("turn").cast("bigint"), F.lit(NO_TURN))
    given = rows.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), at.alias("at"), role.alias("role"),
        F.md5(text).alias("text_hash"), text.alias("text"), (ended == "").alias("blank"), (~F.right(ended, F.lit(1)).isin(*".!?")).alias("cut"))
    turn = ["conv_id", "at", "role", "text_hash"]
    counted = materialize(given.groupBy(*turn, "blank", "cut").agg(F.count("*").alias("copies")))
    firsts = counted.groupBy("conv_id", "role", "text_hash").agg(F.min("at").alias("first_at"))
    later = F.col("at") > F.col("first_at")
    fault = F.when(F.col("blank") | later, UNWANTED).when(F.col("cut"), TRUNCATED).otherwise(NO_FAULT)
    initial = F.position(F.left("role", F.lit(1)), F.lit(INITIALS[:-1]))
    initial = F.when((F.col("role") == "") | (initial == 0), len(INITIALS)).otherwise(initial) - 1
    symbol = [F.char(F.lit(ord("A")) + 4 * kind + initial) for kind in (fault, F.lit(UNWANTED))]
    ordered = materialize(
        counted.join(firsts, ["conv_id", "role", "text_hash"])
        .withColumns({"duplicates": F.when(F.col("blank"), 0).otherwise(F.col("copies") - (~later).cast("int")),
                      "truncated": (fault == TRUNCATED).cast("int"),
                      "turns": F.concat(symbol[0], F.repeat(symbol[1], (F.col("copies") - 1).cast("int")))})
        .repartitionByRange(*turn).sortWithinPartitions(*turn).withColumn("place", F.monotonically_increasing_id()))

    cut = ordered.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(
        F.sort_array(F.collect_list(F.struct("place", "turns", "at", "role", "text_hash"))).alias("rows"))
    segments = materialize(cut.withColumn("turns", F.array_join("rows.turns", "")))
    strings = materialize(segments.groupBy("turns").agg(F.count("*").alias("times")))
    grammar = Grammar(learn_rules(strings))
    measured = segments.select("conv_id", "segment", "turns").mapInArrow(
        _measure(grammar), f"conv_id bigint, segment bigint, first string, last string, illegal bigint, {_WAYS}")
    chosen = (measured.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
              .mapInArrow(_choose, "conv_id bigint, segment bigint, before int, after int, closing string, "
                                   "cost bigint, illegal bigint"))
    edited = materialize(
        segments.join(chosen, ["conv_id", "segment"])
        .withColumns({"roles": F.col("rows.role"), "sizes": F.transform("rows.turns", F.length)})
        .mapInArrow(_edit(grammar), f"conv_id bigint, segment bigint, cost bigint, illegal bigint, {_ROWS}, "
                                    f"audit string, {_STEPS}"))

    texts = given.groupBy(*turn).agg(F.max("text").alias("text"))
    steps = edited.select("conv_id", "segment", "rows", F.inline("steps").alias("step", "row", "new_role"))
    row = F.get("rows", F.col("row"))
    turns = (steps.select("conv_id", "segment", "step", "new_role", *(row[name].alias(name) for name in turn[1:]))
             .join(texts, turn, "left")
             .select("conv_id", "segment", "step", F.when(F.col("at") != NO_TURN, F.col("at")).alias("turn"),
                     F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))

    numbered = F.when(F.col("at") != NO_TURN, F.col("at"))
    faults = ordered.groupBy("conv_id").agg(
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum("duplicates").alias("duplicate"), F.sum("truncated").cast("bigint").alias("truncated"))
    span = F.max("number").cast("decimal(38, 0)") - F.min("number") + 1 - F.count("number")
    gaps = (ordered.select("conv_id", numbered.alias("number")).distinct().groupBy("conv_id")
            .agg(F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps")))
    audits = F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"]
    totals = edited.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                           F.array_join(audits, "").alias("audit"))
    conversations = gaps.join(faults, "conv_id").join(totals, "conv_id")
    return Repair(turns, conversations)
