"""Repair the order of roles in conversations at the lowest cost, and render them for training.

A legal conversation is an optional system turn followed by user and assistant
turns in alternation, the user first and the assistant last. Three repairs
make any sequence legal: merge a turn into the one before, give it another
role, or insert an empty turn. Dynamic programming over the automaton of legal
turns picks the cheapest mix of them.

Both passes stream over turns sorted by conversation: one backwards, which
leaves every turn with the best repair for each state, one forwards, which
follows them. A task holds one turn and a few numbers, however long the
conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

ROLES = ("system", "user", "assistant")
# Other names for the roles in chat exports.
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant",
           "developer": "system"}
# The state is the role of the last turn written; "start" before the first.
STATES = ("start", *ROLES)
NEXT = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, RELABEL, INSERT = 2, 3, 4
# Inserted turns that lead to a role which may not come next; no step needs more than one.
_VIA = {(state, role): next((via for via in NEXT[state] if role in NEXT[via]), None)
        for state, role in product(STATES, ROLES) if role not in NEXT[state]}


def _steps(state: str, role: str | None) -> Iterator[tuple[int, str, str, str]]:
    """Ways to write a turn: (cost, action, inserted role or "", role written)."""
    for target in ROLES:
        change = 0 if target == role or role is None else RELABEL
        if target == state:
            yield change + MERGE, "merge", "", target
        if target in NEXT[state]:
            yield change, "relabel" if change or role is None else "keep", "", target
        elif via := _VIA.get((state, target)):
            yield change + INSERT, "relabel" if change or role is None else "keep", via, target


_CHOICES = {(state, role): list(_steps(state, role)) for state in STATES for role in (*ROLES, None)}
# What it takes to end: the assistant speaks last.
_END = {"start": 0, "system": 2 * INSERT, "user": INSERT, "assistant": 0}
_CLOSING = {"system": ("user", "assistant"), "user": ("assistant",)}


END_OF_TURN = "<|end|>\n"


def _open_turn(role: str) -> str:
    return f"<|{role}|>\n"


def escape_marks(text: Column | str) -> Column:
    """The text with a backslash, or one more, in each `<|`, so that it holds no mark of a turn."""
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape_marks(text: Column | str) -> Column:
    """The text as it was before `escape_marks`."""
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Backward pass: `plan` gets the number of the best step for each state, `after` the number of later turns."""
    key, cost, after = object(), _END, 0
    for batch in batches:
        plans, later = [], []
        for conversation, role in zip(batch["key"].to_pylist(), batch["role"].to_pylist(), strict=True):
            after += 1
            if conversation != key:
                key, cost, after = conversation, _END, 0
            best = {state: min((step[0] + cost[step[3]], i) for i, step in enumerate(_CHOICES[state, role])) for state in STATES}
            cost = {state: value for state, (value, _) in best.items()}
            plans.append([i for _, i in best.values()])
            later.append(after)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(plans, pa.list_(pa.int32())), pa.array(later, pa.int64())],
            [*batch.schema.names, "plan", "after"])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forward pass: take each turn's best step from the state reached, and write it.

    A turn's end mark comes with what follows it, because a merged turn continues it.
    """
    key, state, position = object(), "start", 0
    for batch in batches:
        out = []
        for conversation, role, text, plan, after in zip(
                *(batch[c].to_pylist() for c in ("key", "role", "text", "plan", "after")), strict=True):
            position += 1
            if conversation != key:
                key, state, position = conversation, "start", 0
            cost, action, inserted, new_role = _CHOICES[state, role][plan[STATES.index(state)]]
            if action == "merge":
                written = "\n" + text
            else:
                opening = "" if state == "start" else END_OF_TURN
                empty = _open_turn(inserted) + END_OF_TURN if inserted else ""
                written = opening + empty + _open_turn(new_role) + text
            state = new_role
            closing = _CLOSING.get(state, ()) if after == 0 else ()
            if after == 0:
                written += END_OF_TURN + "".join(_open_turn(r) + END_OF_TURN for r in closing)
            out.append((position, action, new_role, [inserted] if inserted else [], list(closing), cost + INSERT * len(closing), written))
        columns = list(zip(*out, strict=True)) or [()] * len(_REPAIR)
        yield pa.RecordBatch.from_arrays(
            [batch["row"], *(pa.array(c, t) for c, (_, _, t) in zip(columns, _REPAIR, strict=True))],
            ["row", *(name for name, _, _ in _REPAIR)])


_REPAIR = (("position", LongType(), pa.int64()), ("action", StringType(), pa.string()), ("new_role", StringType(), pa.string()),
           ("inserted_before", ArrayType(StringType()), pa.list_(pa.string())),
           ("inserted_after", ArrayType(StringType()), pa.list_(pa.string())),
           ("cost", IntegerType(), pa.int32()), ("rendered", StringType(), pa.string()))


def repair_roles(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Return one row per input turn, with its repair and its piece of the rendered conversation.

    Columns: row (the input row as a struct, so that no names clash), position
    in the conversation from 0, action (keep, relabel or merge), new_role, the
    roles of empty turns inserted before and after it, cost, and rendered.
    Joined by position, a conversation's rendered pieces are its training
    text; they stay apart because one conversation may have any length. No
    text can open or close a turn: marks inside texts are escaped, and
    `unescape_marks` takes that back.

    Turns sort by turn number, nulls last, then by role and text. An unknown
    or null role takes any role at no cost, and a null text is empty. Rows
    without a conversation id form one conversation. Repeated rows are turns
    of their own.
    """
    role = F.lower(F.trim(role_col))
    named = F.coalesce(*(F.when(role == other, own) for other, own in ALIASES.items()), role)
    rows = turns.select(
        F.struct("*").alias("row"), F.coalesce(F.col(conversation_col).cast("string"), F.lit("")).alias("key"),
        F.when(named.isin(*ROLES), named).alias("role"), escape_marks(F.coalesce(text_col, F.lit(""))).alias("text"),
        F.col(turn_col).alias("turn"))
    planned = (rows.repartition("key")
               .sortWithinPartitions("key", F.desc_nulls_first("turn"), F.desc("role"), F.desc("text")).drop("turn"))
    planned = planned.mapInArrow(_plan, StructType([*planned.schema.fields]).add("plan", ArrayType(IntegerType())).add("after", LongType()))
    result = StructType([planned.schema["row"]])
    for name, kind, _ in _REPAIR:
        result = result.add(name, kind)
    return planned.repartition("key").sortWithinPartitions("key", F.desc("after")).mapInArrow(_follow, result)


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of every conversation with its repair and its rendered text."""
    repaired = repair_roles(spark.read.parquet(f"{folder}/conversations.parquet"))
    return repaired.select("row.conv_id", "row.turn", *(name for name, _, _ in _REPAIR))
