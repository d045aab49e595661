"""Repair the structure of conversations at the least cost, with an audit of every edit.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn.
Turns may be kept, given another role, deleted, or inserted with an empty text. Blank turns and
repeated ones must go; keeping a text that breaks off costs something. Among the cheapest repairs
the one whose audit, a string of edit letters, comes first in ASCII order is taken.

The search runs over turns and the four states a conversation can be in. Edits so far are linked
nodes that share their beginnings. Each node knows its ancestors 1, 2, 4, ... steps up and a rolling
hash of its audit, so two audits of one cost are compared by searching for their longest common
prefix, not letter by letter.

Conversations are cut into segments of bounded length, wherever Spark's ranges or ``SEGMENT_TURNS``
cut them. A segment is solved for every state it may start in, and the segments' solutions are then
chained, so one huge conversation is spread over many tasks and gives the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedbackflow.session import pin

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3  # faults; 0 is none
SEGMENT_TURNS = 20_000

# States: nothing yet, after a system, a user or an assistant turn. A conversation may end in the
# first and the last. NEXT is the state after the one user or assistant turn that may follow.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}

SPACES = " \t\n\v\f\r"


class Audits:
    """Audit strings as linked nodes; node 0 is the empty one."""

    def __init__(self, modulus: int = 2**61 - 1):
        self.modulus = modulus
        self.edits, self.depths, self.hashes, self.above = [""], [0], [0], [()]

    def add(self, node: int, edit: str) -> int:
        above = [node]
        while len(self.above[above[-1]]) >= len(above):
            above.append(self.above[above[-1]][len(above) - 1])
        self.edits.append(edit)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * 1_000_003 + ord(edit)) % self.modulus)
        self.above.append(tuple(above))
        return len(self.edits) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.edits[node])
            node = self.above[node][0]
        return "".join(reversed(letters))

    def _lift(self, node: int, depth: int) -> int:
        steps = self.depths[node] - depth
        while steps:
            power = steps.bit_length() - 1
            node, steps = self.above[node][power], steps - (1 << power)
        return node

    def comes_first(self, a: int, b: int) -> bool:
        """Whether the audit of ``a`` is the smaller string."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._lift(a, depth), self._lift(b, depth)
        if self.hashes[x] != self.hashes[y]:
            for power in reversed(range(len(self.above[x]))):
                if power < len(self.above[x]):
                    up, over = self.above[x][power], self.above[y][power]
                    if self.hashes[up] != self.hashes[over]:
                        x, y = up, over
            # Equal beginnings are the same node. If these aren't, their hashes collide.
            if self.above[x][0] == self.above[y][0] and self.edits[x] != self.edits[y]:
                return self.edits[x] < self.edits[y]
        elif x == y:
            return self.depths[a] < self.depths[b]
        return self.text(a) < self.text(b)


def solve(turns: list[tuple[str, int]], entry: int,
          audits: Audits | None = None) -> dict[int, tuple[int, str]]:
    """Cheapest (cost, audit) to each state after ``turns``, coming from the state ``entry``.

    A turn is the initial of its role and its fault.
    """
    audits = audits or Audits()

    def offer(best, state, cost, node, edit):
        old = best.get(state)
        if old and old[0] < cost:
            return False
        new = audits.add(node, edit)
        if old and old[0] == cost and not audits.comes_first(new, old[1]):
            return False
        best[state] = cost, new
        return True

    def with_inserts(best):
        waiting = set(best)
        while waiting:
            state = min(waiting, key=lambda s: best[s][0])
            waiting.remove(state)
            cost, node = best[state]
            if offer(best, NEXT[state], cost + COSTS[INSERT], node, INSERT):
                waiting.add(NEXT[state])
        return best

    best = with_inserts({entry: (0, 0)})
    for initial, fault in turns:
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + COSTS[DELETE], node, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST * (fault == TRUNCATED)
            target = INITIALS.get(initial)
            if target == NEXT[state] or (target == SYSTEM and state == EMPTY):
                offer(after, target, cost + COSTS[KEEP], node, KEEP)
            offer(after, NEXT[state], cost + COSTS[REROLE], node, REROLE)
        best = with_inserts(after)
    return {state: (cost, audits.text(node)) for state, (cost, node) in best.items()}


def states_after(turns: list[tuple[str, int]], entry: int, audit: str) -> str:
    """The state after each edit of an audit, as digits."""
    states, state, number = [], entry, 0
    for edit in audit:
        if edit in (REROLE, INSERT):
            state = NEXT[state]
        elif edit == KEEP:
            state = INITIALS[turns[number][0]]
        number += edit != INSERT
        states.append(str(state))
    return "".join(states)


def number_turns(rows: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the order of conversations, stored.

    ``rows`` has conv_id, turn, role and text. A conversation's turns are ordered by turn, nulls
    first, then by role and text. Null roles and texts count as empty.
    """
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return pin(turns.repartitionByRange("conv_id", "turn")
               .sortWithinPartitions("conv_id", "turn", "role", "text")
               .withColumn("part", F.spark_partition_id())
               .withColumn("place", F.monotonically_increasing_id()))


def _faults(numbered: DataFrame) -> DataFrame:
    """part, place, conv_id, turn, the role's initial and the fault of each turn."""
    first = numbered.groupBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)).agg(
        F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    text = F.rtrim("text", F.lit(SPACES))
    return numbered.select(
        "part", "place", "conv_id", F.col("turn").cast("long").alias("turn"),
        F.substring("role", 1, 1).alias("initial"), (text == "").alias("blank"),
        (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("broken"),
    ).join(first, "place", "left").select(
        "part", "place", "conv_id", "turn", "initial",
        F.when(F.col("blank"), BLANK).when(F.col("is_first").isNull(), DUPLICATE)
        .when(F.col("broken"), TRUNCATED).otherwise(0).alias("fault"))


_COUNTS = ["turns", "blank", "duplicate", "truncated", "illegal", "distinct_turns"]
_SEGMENT = pa.schema([
    ("place", pa.int64()), *[(name, pa.int64()) for name in _COUNTS],
    ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("first_initial", pa.string()),
    ("last_initial", pa.string()),
    ("solutions", pa.list_(pa.struct([("entry", pa.int32()), ("state", pa.int32()),
                                      ("cost", pa.int64()), ("audit", pa.string()),
                                      ("states", pa.string())])))])
_SEGMENT_SQL = ("place long, " + ", ".join(f"{name} long" for name in _COUNTS)
                + ", first_turn long, last_turn long, first_initial string, last_initial string, "
                  "solutions array<struct<entry:int,state:int,cost:long,audit:string,states:string>>")


def _sql_id(table: DataFrame) -> str:
    return table.schema["conv_id"].dataType.simpleString()


def _arrow_id(table: DataFrame) -> pa.DataType:
    return to_arrow_type(table.schema["conv_id"].dataType)


def _legal(a: str, b: str) -> bool:
    return a + b in ("su", "ua", "au")


def _segment(rows: list[tuple[int, int | None, str, int]], starts: bool) -> dict:
    """Summary of consecutive turns (place, turn, initial, fault) of one conversation."""
    turns = [turn for _, turn, _, _ in rows if turn is not None]
    initials = [initial for _, _, initial, _ in rows]
    faults = [fault for _, _, _, fault in rows]
    own = [(initial, fault) for _, _, initial, fault in rows]
    return {
        "place": rows[0][0], "turns": len(rows), "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
        "illegal": sum(not _legal(a, b) for a, b in zip(initials, initials[1:], strict=False)),
        "distinct_turns": len(set(turns)), "first_turn": min(turns, default=None),
        "last_turn": max(turns, default=None), "first_initial": initials[0],
        "last_initial": initials[-1],
        "solutions": [{"entry": entry, "state": state, "cost": cost, "audit": audit,
                       "states": states_after(own, entry, audit)}
                      for entry in ((EMPTY,) if starts else range(4))
                      for state, (cost, audit) in solve(own, entry).items()]}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000):
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting = []
    yield pa.RecordBatch.from_pylist(waiting, schema)


def _summarise(segment_turns: int, id_type: pa.DataType):
    schema = pa.schema([("conv_id", id_type), *_SEGMENT])

    def segments(rows: Iterator[dict]) -> Iterator[dict]:
        part = None
        for (own_part, conv_id), turns in groupby(rows, itemgetter("part", "conv_id")):
            # The first conversation of a part may have begun in the part before.
            starts, part = own_part == part, own_part
            taken = map(itemgetter("place", "turn", "initial", "fault"), turns)
            while segment := list(islice(taken, segment_turns)):
                yield {"conv_id": conv_id, **_segment(segment, starts)}
                starts = False

    return lambda batches: _in_batches(segments(_rows(batches)), schema)


_PLAN = pa.schema([
    ("gaps", pa.int64()), *[(name, pa.int64()) for name in _COUNTS[1:5]], ("cost", pa.int64()),
    ("audit", pa.string()),
    ("pieces", pa.list_(pa.struct([("place", pa.int64()), ("position", pa.int64()),
                                   ("audit", pa.string()), ("states", pa.string())])))])
_PLAN_SQL = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
             "audit string, pieces array<struct<place:long,position:long,audit:string,states:string>>")


def _chain(segments: Iterator[dict]) -> dict:
    """The plan of one conversation from its segments in order."""
    best = {EMPTY: (0, "", ())}
    totals = dict.fromkeys(_COUNTS, 0)
    first = last = None
    before = None
    for segment in segments:
        found: dict[int, tuple[int, str, tuple]] = {}
        for move in segment["solutions"]:
            if move["entry"] in best:
                cost, audit, pieces = best[move["entry"]]
                new = (cost + move["cost"], audit + move["audit"],
                       (*pieces, (segment["place"], len(audit), move["audit"], move["states"])))
                if move["state"] not in found or new[:2] < found[move["state"]][:2]:
                    found[move["state"]] = new
        best = found
        for name in _COUNTS:
            totals[name] += segment[name]
        if before is not None:
            totals["illegal"] += not _legal(before, segment["first_initial"])
        before = segment["last_initial"]
        if segment["first_turn"] is not None:
            totals["distinct_turns"] -= segment["first_turn"] == last
            first = segment["first_turn"] if first is None else first
            last = segment["last_turn"]
    cost, audit, pieces = min(best[state] for state in (EMPTY, ASSISTANT) if state in best)
    gaps = 0 if first is None else last - first + 1 - totals["distinct_turns"]
    return {"gaps": gaps, **{name: totals[name] for name in _COUNTS[1:5]}, "cost": cost,
            "audit": audit,
            "pieces": [dict(zip(("place", "position", "audit", "states"), p, strict=True))
                       for p in pieces]}


def _plan(id_type: pa.DataType):
    schema = pa.schema([("conv_id", id_type), *_PLAN])

    def plans(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, segments in groupby(rows, itemgetter("conv_id")):
            yield {"conv_id": conv_id, **_chain(segments)}

    return lambda batches: _in_batches(plans(_rows(batches)), schema)


def plan_repairs(numbered: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row per conversation of ``number_turns``, stored.

    ``gaps`` counts turn numbers missing between the least and the greatest; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault; ``illegal`` counts neighbours
    whose roles may not follow each other; ``cost`` and ``audit`` are the repair's. ``pieces`` says
    which turns each part of the audit is about.
    """
    segments = (_faults(numbered).repartition("part").sortWithinPartitions("part", "place")
                .mapInArrow(_summarise(segment_turns, _arrow_id(numbered)),
                            f"conv_id {_sql_id(numbered)}, {_SEGMENT_SQL}"))
    return pin(segments.repartition("conv_id").sortWithinPartitions("conv_id", "place")
               .mapInArrow(_plan(_arrow_id(numbered)), f"conv_id {_sql_id(numbered)}, {_PLAN_SQL}"))


def _edits(id_type: pa.DataType):
    schema = pa.schema([("conv_id", id_type), ("position", pa.int64()), ("edit", pa.string()),
                        ("place", pa.int64()), ("new_role", pa.string())])

    def edits(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            place = row["place"]
            for number, (edit, state) in enumerate(zip(row["audit"], row["states"], strict=True)):
                yield {"conv_id": row["conv_id"], "position": row["position"] + number,
                       "edit": edit, "place": None if edit == INSERT else place,
                       "new_role": ROLES[int(state)] if edit in (INSERT, REROLE) else None}
                place += edit != INSERT

    return lambda batches: _in_batches(edits(_rows(batches)), schema)


def edited_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``position``, ``edit``, ``role`` and ``text`` of every edit, deletions included.

    Without the rows whose edit is D these are the repaired conversations, ordered by position.
    """
    edits = plans.select("conv_id", F.inline("pieces")).mapInArrow(
        _edits(_arrow_id(plans)), f"conv_id {_sql_id(plans)}, position long, edit string, "
                                  "place long, new_role string")
    return edits.join(numbered.select("place", "role", "text"), "place", "left").select(
        "conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def _digest(id_type: pa.DataType):
    schema = pa.schema([("conv_id", id_type), ("repaired_sha256", pa.string())])

    def digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, turns in groupby(rows, itemgetter("conv_id")):
            digest, between = hashlib.sha256(), b""
            for turn in turns:
                if turn["edit"] != DELETE:
                    digest.update(between + f"{turn['role']}:{turn['text']}".encode())
                    between = b"\n"
            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    return lambda batches: _in_batches(digests(_rows(batches)), schema)


def repair_report(rows: DataFrame) -> DataFrame:
    """Faults, cost and audit of each conversation, and a digest of its repaired turns.

    The digest is of ``role:text`` lines. Repeated rows are repeated turns, so they count as
    duplicates. Rows with a null conv_id are one conversation. Other columns are left out, and an
    empty table gives an empty result.
    """
    numbered = number_turns(rows)
    plans = plan_repairs(numbered)
    digests = (edited_turns(numbered, plans).repartition("conv_id")
               .sortWithinPartitions("conv_id", "position")
               .mapInArrow(_digest(_arrow_id(plans)),
                           f"conv_id {_sql_id(plans)}, repaired_sha256 string")
               .withColumnRenamed("conv_id", "digest_of"))
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        "repaired_sha256")
