"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty or runs user, assistant, user, assistant, ...,
possibly after one system turn. Keeping, re-assigning, deleting and inserting
turns have costs, and dynamic programming (Viterbi) finds the cheapest way to a
sound conversation. It streams: for each of the four states a conversation can be
in, a leaf of a backpointer tree holds the best edits so far. Branches without a
living leaf are pruned by reference counts, and as soon as all leaves share an
ancestor, the edits up to it are final and leave the task. Memory holds only the
edits still open, whatever the length of the conversation; turns that wait for
their edit go to a temporary file when they are many.

Of equally cheap repairs the one whose edit letters are least in ASCII order wins.
Two histories of the same turns and cost never continue each other, so a rank per
leaf, renewed with every turn, compares complete histories without reading them
again.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import deque
from collections.abc import Iterator
from functools import cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # of every truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}
# Role initials that may follow a state; "" is the start.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
# Two insertions and a deletion at most let any history go on like any other one:
# a history that costs still more than the cheapest can't win.
_CATCH_UP = 2 * COSTS[INSERT] + COSTS[DELETE]
_WHITE = " \t\n\v\f\r"
_IN_MEMORY = 8 << 20
_EDIT_SCHEMA = ("conv_id string, step bigint, edit string, role string, text string, turn string, "
                "given_role string, fault string")


@cache
def _insertions(state: str) -> list[tuple[int, str, str]]:
    """Cost, edits and states of inserting no, one or two turns after ``state``."""
    found, last = [(0, "", "")], [("", state)]
    for count in (1, 2):
        last = [(path + r, r) for path, at in last for r in _NEXT[at] if r in ROLES]
        found += [(count * COSTS[INSERT], INSERT * count, path) for path, _ in last]
    return found


@cache
def _moves(initial: str, fault: str | None) -> list[tuple[str, str, int, str, str]]:
    """What can happen with a turn: (state before, after, cost, edits, states passed).

    Of the ways between two states only the best one matters.
    """
    best: dict[tuple[str, str], tuple] = {}
    kept = TRUNCATED_COST if fault == "truncated" else 0
    for before in _NEXT:
        for cost, edits, path in _insertions(before):
            at = (before + path)[-1:]
            options = [(DELETE, at, COSTS[DELETE])]
            if fault in (None, "truncated"):
                options += [(REROLE, r, COSTS[REROLE] + kept) for r in _NEXT[at] if r in ROLES]
                if initial and initial in _NEXT[at]:
                    options.append((KEEP, initial, COSTS[KEEP] + kept))
            for edit, after, price in options:
                way = (cost + price, edits + edit, path + after)
                best[before, after] = min(way, best.get((before, after), way))
    return [(*states, *way) for states, way in best.items()]


class _Node:
    """The edits of one turn on one branch; ``states`` has a state for every edit but deletions."""

    __slots__ = ("parent", "edits", "states", "children", "level")

    def __init__(self, parent: _Node | None, edits: str, states: str, level: list[_Node]) -> None:
        self.parent, self.edits, self.states, self.level = parent, edits, states, level
        self.children = 0
        level.append(self)
        if parent:
            parent.children += 1


class _Waiting:
    """First in, first out; what exceeds some megabytes lies in a temporary file."""

    def __init__(self) -> None:
        self._file = SpooledTemporaryFile(_IN_MEMORY)
        self._read = self._written = 0

    def push(self, turn: tuple) -> None:
        self._file.seek(self._written)
        pickle.dump(turn, self._file)
        self._written = self._file.tell()

    def pop(self) -> tuple:
        self._file.seek(self._read)
        turn = pickle.load(self._file)
        self._read = self._file.tell()
        if self._read == self._written:
            self._read = self._written = 0
            self._file.seek(0)
            self._file.truncate()
        return turn


class Repair:
    """Repairs one conversation turn by turn; yields (edit, role, text, *turn) once final."""

    def __init__(self) -> None:
        self._waiting = _Waiting()
        self._levels: deque[list[_Node]] = deque()  # living nodes per open turn
        self._leaves: dict[str, tuple[int, int, _Node | None]] = {"": (0, 0, None)}

    def add(self, turn: tuple) -> Iterator[tuple]:
        """``turn`` starts with role, text and fault."""
        self._waiting.push(turn)
        best: dict[str, tuple] = {}
        for before, after, cost, edits, states in _moves(turn[0][:1], turn[2]):
            if before in self._leaves:
                total, rank, _ = self._leaves[before]
                way = (total + cost, rank, edits, states, before)
                if after not in best or way < best[after]:
                    best[after] = way
        most = min(way[0] for way in best.values()) + _CATCH_UP
        best = {after: way for after, way in best.items() if way[0] <= most}
        ranks = {history: i for i, history in enumerate(sorted({w[1:3] for w in best.values()}))}
        level: list[_Node] = []
        leaves = {after: (cost, ranks[rank, edits], _Node(self._leaves[before][2], edits, states, level))
                  for after, (cost, rank, edits, states, before) in best.items()}
        for _, _, node in self._leaves.values():
            while node and not node.children:
                node.level.remove(node)
                node = node.parent
                if node:
                    node.children -= 1
        self._leaves = leaves
        self._levels.append(level)
        while len(self._levels) > 1 and len(self._levels[0]) == 1:
            yield from self._settle(self._levels.popleft()[0])

    def _settle(self, node: _Node) -> Iterator[tuple]:
        node.parent = None
        role, text, *rest = self._waiting.pop()
        for edit, state in zip(node.edits[:-1], node.states):
            yield edit, ROLES[state], "", None, None
        edit, state = node.edits[-1], node.states[-1:]
        yield edit, ROLES[state] if edit == REROLE else role, text, role, *rest

    def finish(self) -> Iterator[tuple]:
        endings = [(cost + price, rank, edits, states, before)
                   for before, (cost, rank, _) in self._leaves.items()
                   for price, edits, states in _insertions(before) if (before + states)[-1:] in _ENDS]
        _, _, edits, states, before = min(endings)
        node, path = self._leaves[before][2], []
        while node and len(path) < len(self._levels):
            path.append(node)
            node = node.parent
        while path:
            yield from self._settle(path.pop())
        for edit, state in zip(edits, states):
            yield edit, ROLES[state], "", None, None


def _identity(*columns: str) -> Column:
    """A digest that differs wherever one of the texts differs; nulls are equal."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.md5(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-"))
                            for t in texts]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation sound, in order.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as
    empty, a null ``conv_id`` is a conversation of its own. Turns go by ``turn``, nulls
    first, equal ones by role and text. The first fault of a turn counts: ``blank``,
    ``duplicate`` (same role and text as an earlier one) or ``truncated`` (doesn't end
    in ``.``, ``!`` or ``?``); the first two must go. Returns ``conv_id``, ``step`` (from
    0), ``edit`` (K, R, D or I: keep, change the role, delete, insert), the resulting
    ``role`` and ``text``, and the ``turn``, ``given_role`` and ``fault`` it had; those
    three are null for inserted turns. The rows of a conversation lie together in one
    partition, in order of ``step``. All turns of one conversation pass through one
    task, since each edit depends on those before, but never at once.
    """
    place = F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63)))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")
                        ).withColumns({"said": _identity("conv_id", "role", "text"), "place": place})
    repeated = rows.groupBy("said").agg(F.min("place").alias("first"), F.max("place").alias("last")
                                        ).where("first < last").select("said", "first")
    ordered = (rows.join(repeated, "said", "left")
               .repartition("conv_id")
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
               .select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text",
                       F.coalesce(F.col("place") > F.col("first"), F.lit(False)).alias("seen")))

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in _EDIT_SCHEMA.split(", ")]
        out, current, step, previous = [], None, 0, None

        def note(conv: str | None, edits: Iterator[tuple]) -> None:
            nonlocal step
            for edit, role, text, given_role, fault, *turn in edits:
                out.append((conv, step, edit, role, text, *(turn or [None]), given_role, fault))
                step += 1

        for batch in batches:
            for conv, turn, role, text, seen in batch.itertuples(index=False):
                if current is None or conv != previous[0]:
                    if current:
                        note(previous[0], current.finish())
                    current, step, previous = Repair(), 0, None
                said = text.strip(_WHITE)
                fault = ("blank" if not said
                         else "duplicate" if seen or previous == (conv, turn, role, text)
                         else None if said[-1] in ".!?" else "truncated")
                note(conv, current.add((role, text, fault, turn)))
                previous = conv, turn, role, text
            yield pd.DataFrame(out, columns=columns)
            out.clear()
        if current:
            note(previous[0], current.finish())
            yield pd.DataFrame(out, columns=columns)

    types = {"conv_id": turns.schema["conv_id"].dataType, "turn": turns.schema["turn"].dataType}
    edits = ordered.mapInPandas(repair, _EDIT_SCHEMA)
    return edits.withColumns({name: F.col(name).cast(kind) for name, kind in types.items()})


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose order of rows it needs.

    ``gaps`` counts turn numbers missing between the first and last, ``blank``,
    ``duplicate`` and ``truncated`` the faults, ``illegal`` the neighbours whose given
    roles don't follow each other; ``cost`` and ``audit`` are those of the edits, and
    ``repaired_sha256`` digests the result, a line ``role:text`` per turn.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, state = [], None
        for batch in batches:
            for conv, step, edit, role, text, turn, given, fault in batch.itertuples(index=False):
                if step == 0:
                    if state:
                        rows.append(state.row())
                    state = _Summary(conv)
                state.add(edit, role, text, turn, given, fault)
            yield pd.DataFrame(rows, columns=["conv_id", *counts, "audit", "repaired_sha256"])
            rows = []
        if state:
            yield pd.DataFrame([state.row()],
                               columns=["conv_id", *counts, "audit", "repaired_sha256"])

    texts = edits.select(F.col("conv_id").cast("string"), "step", "edit", "role", "text",
                         F.col("turn").cast("string"), "given_role", "fault")
    found = texts.mapInPandas(summarise, "conv_id string, " + "".join(
        f"{c} bigint, " for c in counts) + "audit string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(edits.schema["conv_id"].dataType))


class _Summary:
    def __init__(self, conv: str | None) -> None:
        self.conv, self.audit, self.digest = conv, [], hashlib.sha256()
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], 0)
        self.first_turn = self.last_turn = self.last_role = None
        self.turns = 0
        self.separator = b""

    def add(self, edit: str, role: str, text: str, turn: str | None, given: str | None,
            fault: str | None) -> None:
        self.audit.append(edit)
        self.counts["cost"] += COSTS[edit] + (
            TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if fault:
            self.counts[fault] += 1
        if edit != DELETE:
            self.digest.update(self.separator + f"{role}:{text}".encode())
            self.separator = b"\n"
        if edit == INSERT:
            return
        if self.last_role is not None and self.last_role + given[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_role = given[:1]
        if turn is not None and turn != self.last_turn:
            self.first_turn = self.first_turn or turn
            self.last_turn = turn
            self.turns += 1

    def row(self) -> tuple:
        gaps = int(self.last_turn) - int(self.first_turn) + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.counts.values(), "".join(self.audit), self.digest.hexdigest())
