"""Find the faults of damaged conversations, and repair their structure with the fewest changes.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Turns may be blank, repeat an earlier one or break off. Each
turn is kept, given another role or deleted, and empty turns may be inserted;
the cheapest edits that lead to a sound conversation win, and of equally cheap
ones those whose letters (Delete, Insert, Keep, Rerole) come first in the
alphabet.

Conversations may have any length, so all turns are put in order once and then
worked on in blocks of consecutive turns:

1. A node is a place before a turn together with the role written last. Dynamic
   programming gives each node the least cost to the end. What lies beyond a
   block enters as the costs at its border.
2. The edits that keep to the least cost lead from node to node. Nodes are
   ranked by the letters of their least path, first by one letter, then by two,
   four and so on: twice the length takes the rank of the node itself and that
   of the node which its pointer reaches, and doubles the pointer.
3. Each node takes the edit whose letter and next node rank lowest. The doubled
   pointers mark the nodes on the path from the start of each conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.runtime import new_run_folder

# Turns in a block: 2 ** BLOCK_BITS.
BLOCK_BITS = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"

LETTERS = "DIKR"
# What was written last. A role's number is also that of its initial in a turn; 0 stands for any other role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"u": "user", "a": "assistant"}
INITIALS = " sua"
# The role that an inserted or reroled turn takes after each state.
NEXT = (USER, USER, ASSISTANT, USER)
MAY_FOLLOW = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
LEGAL_PAIRS = {"su", "ua", "au"}
NONE, TRUNCATED, DELETED = range(3)
_FAR = 1 << 60


@dataclass(frozen=True)
class Costs:
    """What each edit costs; `truncated` comes on top for a turn that breaks off and stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def edits(self, kind: int, state: int) -> list[tuple[str, int, int]]:
        """The edits of a turn, other than inserting before it: (letter, cost, state after it)."""
        initial, fault = kind % 4, kind // 4
        edits = [("D", self.delete, state)]
        if fault != DELETED:
            extra = self.truncated if fault == TRUNCATED else 0
            edits.append(("R", self.rerole + extra, NEXT[state]))
            if (state, initial) in MAY_FOLLOW:
                edits.append(("K", extra, initial))
        return edits

    def with_insertions(self, costs: list[int]) -> tuple[int, ...]:
        """Costs from one place on, if empty turns may be inserted there first."""
        for _ in range(3):  # from the start, two turns lead to any other state
            costs = [min(cost, self.insert + costs[NEXT[state]]) for state, cost in enumerate(costs)]
        return tuple(min(cost, _FAR) for cost in costs)

    def at_end(self) -> tuple[int, ...]:
        return self.with_insertions([0, _FAR, _FAR, 0])


def costs_to_go(kinds: list[int], beyond: tuple[int, ...], costs: Costs) -> np.ndarray:
    """The least cost from each place and state to the end; `beyond` holds those after the last turn."""
    @lru_cache(maxsize=None)
    def before(kind: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
        least = costs.with_insertions([min(cost + after[then] for _, cost, then in costs.edits(kind, state)) for state in range(4)])
        low = min(least)
        return low, tuple(cost if cost == _FAR else cost - low for cost in least)

    # Costs relative to the lowest take few values, so that most turns are a look-up.
    total, relative = 0, beyond
    found = [beyond]
    for kind in reversed(kinds):
        low, relative = before(kind, relative)
        total += low
        found.append(tuple(_FAR if cost == _FAR else total + cost for cost in relative))
    return np.array(found[::-1], dtype=np.int64)


@dataclass
class Paths:
    """The least path from every node of a block; node 4 * place + state is a place before a turn."""

    go: np.ndarray
    letter: np.ndarray
    following: np.ndarray
    pointers: list[np.ndarray]

    def follow(self, starts: np.ndarray) -> tuple[list[str], list[str], list[int]]:
        """At each place on the paths from `starts`: the letters, the initials of the roles written and the state after."""
        on_path = np.zeros(len(self.go), dtype=bool)
        on_path[starts] = True
        for pointer in reversed(self.pointers):
            on_path[pointer[on_path]] = True
        path = np.flatnonzero(on_path)
        path = path[np.lexsort((-self.go[path], path // 4))]  # inserting lowers the cost to go
        letters, written, after = ([value] * (len(self.go) // 4) for value in ("", "", START))
        for place, edit, state in zip((path // 4).tolist(), self.letter[path].tolist(), (self.following[path] % 4).tolist(), strict=True):
            if edit:
                letters[place] += LETTERS[edit - 1]
                written[place] += INITIALS[state] if LETTERS[edit - 1] != "D" else ""
                after[place] = state
        return letters, written, after


def _doubled(pointer: np.ndarray) -> list[np.ndarray]:
    """Pointers over one edit, two, four and so on, until all reach the end."""
    pointers = [pointer]
    while (pointers[-1][pointers[-1]] != pointers[-1]).any():
        pointers.append(pointers[-1][pointers[-1]])
    return pointers


def rank_paths(go: np.ndarray, kinds: np.ndarray, ends: np.ndarray, closes: np.ndarray, costs: Costs) -> Paths:
    """Find each node's least path along edits that keep to the least cost.

    `go` has the costs to go by place and state. A conversation has one place
    more than turns, its end: `ends` marks these, and `closes` those at which
    empty turns may still be inserted. `kinds` gives the turn behind a place.
    """
    go = go.ravel()
    nodes = np.arange(len(go))
    place, state = nodes // 4, nodes % 4
    price = np.full((12, 4, len(LETTERS)), _FAR, dtype=np.int64)
    then = np.zeros_like(price)
    for kind in range(12):
        for s in range(4):
            for letter, cost, after in [*costs.edits(kind, s), ("I", costs.insert, NEXT[s])]:
                price[kind, s, LETTERS.index(letter)], then[kind, s, LETTERS.index(letter)] = cost, after
    price, then = price[kinds[place], state], then[kinds[place], state]
    forward = np.array([letter != "I" for letter in LETTERS])
    price[np.ix_(ends[place], forward)] = _FAR
    price[ends[place] & ~closes[place]] = _FAR
    target = np.where(price < _FAR, 4 * (place[:, None] + forward) + then, nodes[:, None])
    optimal = (price < _FAR) & (price + go[target] == go[:, None])
    at_end = ~optimal.any(axis=1)

    def least(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's edit whose letter and next node rank lowest, and that node; 0 and itself at the end."""
        order = np.where(optimal, np.arange(len(LETTERS)) * len(nodes) + rank[target], _FAR)
        best = order.argmin(axis=1)
        return np.where(at_end, 0, best + 1), np.where(at_end, nodes, target[nodes, best])

    rank, pointer = least(np.zeros_like(nodes))
    for pointer in _doubled(pointer):
        rank = np.unique(rank * len(nodes) + rank[pointer], return_inverse=True)[1]
    letter, following = least(rank)
    return Paths(go, letter, following, _doubled(following))


def _segments(table: pa.Table) -> tuple[pa.Table, list[int], list[int]]:
    """The turns of a block in order, and where each conversation begins and ends."""
    table = table.sort_by("at")
    keys = table["key"].to_pylist()
    first = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
    return table, first, [*first[1:], len(keys)]


def _border_costs(costs: Costs) -> Callable[[pa.Table], pa.Table]:
    """For the first and last conversation of a block: the least cost from each state before it to each after it."""
    def measure(table: pa.Table) -> pa.Table:
        table, first, last = _segments(table)
        kinds = table["kind"].to_pylist()
        rows = []
        for number in sorted({0, len(first) - 1}):
            turns = kinds[first[number]:last[number]]
            exits = [tuple(0 if s == state else _FAR for s in range(4)) for state in range(4)]
            through = np.stack([costs_to_go(turns, beyond, costs)[0] for beyond in exits], axis=1)
            rows.append({"key": table["key"][first[number]].as_py(), "block": table["block"][0].as_py(), "through": through.ravel().tolist()})
        return pa.Table.from_pylist(rows, pa.schema([("key", pa.string()), ("block", pa.int64()), ("through", pa.list_(pa.int64()))]))
    return measure


def _costs_beyond(costs: Costs) -> Callable[[pa.Table], pa.Table]:
    """For one conversation's blocks: the costs to go after each, null after the last, and whether an earlier one exists."""
    def add_up(table: pa.Table) -> pa.Table:
        beyond, rows = None, []
        blocks = table.sort_by([("block", "descending")]).to_pylist()
        for row in blocks:
            rows.append({"key": row["key"], "block": row["block"], "beyond": beyond, "entered": row is not blocks[-1]})
            after = np.array(beyond or costs.at_end(), dtype=np.int64)
            beyond = np.minimum((np.array(row["through"]).reshape(4, 4) + after).min(axis=1), _FAR).tolist()
        return pa.Table.from_pylist(rows, pa.schema([("key", pa.string()), ("block", pa.int64()), ("beyond", pa.list_(pa.int64())),
                                                     ("entered", pa.bool_())]))
    return add_up


def _block_edits(costs: Costs) -> Callable[[pa.Table], pa.Table]:
    """Each turn's edits: one choice, or one for every state in which a conversation may enter the block."""
    def choose(table: pa.Table) -> pa.Table:
        table, first, last = _segments(table)
        turns, beyond = table["kind"].to_pylist(), table["beyond"].to_pylist()
        layers = [costs_to_go(turns[a:b], tuple(beyond[a] or costs.at_end()), costs) for a, b in zip(first, last, strict=True)]
        end_places = np.cumsum([len(layer) for layer in layers]) - 1
        begins = np.append(0, end_places[:-1] + 1)
        ends, closes = np.zeros((2, end_places[-1] + 1), dtype=bool)
        ends[end_places] = True
        closes[end_places] = [beyond[a] is None for a in first]
        kinds = np.zeros(len(ends), dtype=np.int64)
        kinds[~ends] = turns
        paths = rank_paths(np.concatenate(layers), kinds, ends, closes, costs)
        choices = [paths.follow(4 * begins)]
        if table["entered"][0].as_py():
            choices += [paths.follow(4 * begins[:1] + state) for state in range(1, 4)]
        rows = []
        for number, (a, b) in enumerate(zip(first, last, strict=True)):
            for place in range(begins[number], end_places[number]):
                closing = end_places[number] if place == end_places[number] - 1 else None
                possible = choices if not number else choices[:1]
                rows.append(([letters[place] + (letters[closing] if closing else "") for letters, _, _ in possible],
                             [written[place] + (written[closing] if closing else "") for _, written, _ in possible],
                             [after[place] for _, _, after in possible]))
        edits, written, after = zip(*rows, strict=True)
        return pa.table({"key": table["key"], "block": table["block"], "at": table["at"], "edits": pa.array(edits, pa.list_(pa.string())),
                         "written": pa.array(written, pa.list_(pa.string())), "after": pa.array(after, pa.list_(pa.int32()))})
    return choose


def _entries(table: pa.Table) -> pa.Table:
    """The state in which a conversation enters each of its blocks."""
    table, state, entry = table.sort_by("block"), START, []
    for after in table["after"].to_pylist():
        entry.append(state)
        state = after[state if len(after) > 1 else 0]
    return pa.table({"key": table["key"], "block": table["block"], "entry": pa.array(entry, pa.int32())})


def repair_structure(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                     text_col: str = "text", costs: Costs = Costs()) -> DataFrame:
    """Return one row per turn with its fault and its edits.

    Columns: key (the conversation id as text with "=" before it, empty if
    null), conversation, turn, role, text, at (ascends in the order of the
    turns), fault (blank, duplicate, truncated or null), edits (letters: those
    of empty turns inserted before the turn, its own, and after the last turn
    those inserted at the end) and written (the initials of the roles that
    these edits write).

    Turns sort by number, nulls first, then by role and text. A null role or
    text counts as one space. A turn is blank without any character but ASCII
    white space, a duplicate if an earlier one has its role and text, and
    truncated if it does not end in a full stop, exclamation or question mark.
    Rows without a conversation id form one conversation. Other columns of
    `turns` are ignored. No turns give no rows.
    """
    spark = turns.sparkSession
    folder = new_run_folder(spark)
    rows = turns.select(F.coalesce(F.concat(F.lit("="), F.col(conversation_col).cast("string")), F.lit("")).alias("key"),
                        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    # The ranges are cut by the beginnings of texts, as these boundaries pass through the driver.
    (rows.repartitionByRange("key", "turn", "role", F.substring("text", 1, 40)).sortWithinPartitions("key", "turn", "role", "text")
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(folder.path("ordered")))
    ordered = spark.read.parquet(folder.path("ordered"))

    content = [F.xxhash64("role", "text").alias("content"), F.xxhash64(F.lit(1), "text", "role").alias("content_2")]
    ended = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    marked = ordered.select("key", "at", F.shiftright("at", BLOCK_BITS).alias("block"), *content, (ended == "").alias("blank"),
                            (~F.substring(ended, -1, 1).isin(".", "!", "?")).alias("truncated"),
                            F.coalesce(*(F.when(initial == c, i) for i, c in enumerate(INITIALS) if i), F.lit(0)).alias("initial"))
    same = ["key", "content", "content_2"]
    repeated = marked.groupBy(same).agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = (F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate").when(F.col("truncated"), "truncated"))
    faults = marked.join(repeated, same, "left").select("key", "at", "block", "initial", fault.alias("fault"))
    kind = F.col("initial") + 4 * F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNull(), NONE).otherwise(DELETED)
    faults.withColumn("kind", kind.cast("int")).drop("initial").write.parquet(folder.path("faults"))
    faults = spark.read.parquet(folder.path("faults"))

    blocks = faults.select("key", "at", "block", "kind")
    beyond = (blocks.groupBy("block").applyInArrow(_border_costs(costs), "key string, block long, through array<long>")
              .groupBy("key").applyInArrow(_costs_beyond(costs), "key string, block long, beyond array<long>, entered boolean"))
    (blocks.join(beyond, ["key", "block"], "left").groupBy("block")
     .applyInArrow(_block_edits(costs), "key string, block long, at long, edits array<string>, written array<string>, after array<int>")
     .write.parquet(folder.path("edits")))
    edits = spark.read.parquet(folder.path("edits"))
    # Only the first and last conversation of a block can go on in another.
    spans = edits.groupBy("key", "block").agg(F.max_by("after", "at").alias("after"))
    several = spans.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    entries = spans.join(several, "key", "left_semi").groupBy("key").applyInArrow(_entries, "key string, block long, entry int")
    # An only choice serves every state.
    chosen = F.when(F.size("edits") > 1, F.coalesce("entry", F.lit(START))).otherwise(0)
    edits = edits.join(entries, ["key", "block"], "left").select("at", F.get("edits", chosen).alias("edits"), F.get("written", chosen).alias("written"))
    return ordered.join(faults.select("at", "fault"), "at").join(edits, "at")


_REPORT = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
           "audit": "string", "repaired_sha256": "string"}


class _Report:
    """Counts and digest of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.first = self.last = self.initial = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.separator = b""

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str, written: str, costs: Costs) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if self.initial is not None and self.initial + role[:1] not in LEGAL_PAIRS:
            self.illegal += 1
        self.initial = role[:1]
        if fault:
            self.faults[fault] += 1
        roles = iter(written)
        for edit in edits:
            if edit == "D":
                self.cost += costs.delete
                continue
            new = next(roles)
            if edit == "I":
                self.cost += costs.insert
                piece = ROLES[new] + ":"
            else:
                self.cost += (costs.rerole if edit == "R" else 0) + (costs.truncated if fault == "truncated" else 0)
                piece = (ROLES[new] if edit == "R" else role) + ":" + text
            self.digest.update(self.separator + piece.encode())
            self.separator = b"\n"
        self.audit.append(edits)

    def values(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def structure_report(repaired: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation of `repair_structure`: its faults, the edits and a digest of the repaired text.

    gaps counts missing turn numbers, illegal the neighbouring turns whose
    roles may not follow each other. The digest covers `role:text` of each
    remaining turn, joined by line ends. It can only be taken in order, so
    that a conversation streams through one task, which holds one turn and
    the edits' letters.
    """
    kind = repaired.schema["conversation"].dataType.simpleString()
    columns = ("turn", "role", "text", "fault", "edits", "written")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, conversation, current = None, None, None
        names = ["conversation", *_REPORT]

        def rows(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("conversation", batch["conversation"].type)] + [
                (name, pa.int64() if t == "long" else pa.string()) for name, t in _REPORT.items()])
            done = []
            for k, c, *turn in zip(*(batch[name].to_pylist() for name in ("key", "conversation", *columns)), strict=True):
                if current is None or k != key:
                    if current:
                        done.append((conversation, *current.values()))
                    key, conversation, current = k, c, _Report()
                current.add(*turn, costs)
            yield rows(done)
        if current:
            yield rows([(conversation, *current.values())])

    return (repaired.select("key", "at", "conversation", *columns).repartition("key").sortWithinPartitions("key", "at")
            .mapInArrow(report, ", ".join([f"conversation {kind}", *(f"{name} {t}" for name, t in _REPORT.items())])))
