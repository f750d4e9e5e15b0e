"""Repair the order of roles in conversations, at the least cost.

A conversation should be an optional system turn followed by pairs of a user and an assistant turn, or be
empty. The parser reads the turns in order and follows all ways to repair them at once. A finished pair is reduced
as soon as its assistant turn is shifted, so the top of a stack tells all that later turns need to know about it. The
ways therefore form a graph with one node per top: those that meet at a top are merged, and the cheapest stays.

Turns settle as soon as all remaining ways agree on them. A task then passes them on, so it holds the last few
turns of one conversation and a digest of each earlier one, however long the conversation is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from murmur.llm.samples import in_order, rows_to_batch

START, SYSTEM, ASKED, ANSWERED = range(4)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# What any top can do, every other can do after two insertions and a deletion at most, so a way behind by more is lost.
FARTHEST_BEHIND = 2 * INSERT_COST + DELETE_COST
SETTLE_AFTER = 64  # turns

WHITE = " \t\n\v\f\r"
ENDINGS = ".!?"

SCRIPT = (
    "step long, turn long, role string, text string, fault string, edit string, cost long, new_role string, "
    "illegal boolean, new_turn boolean"
)


def merge(tops: dict, top: int, cost: int, audit: str) -> None:
    """Keep the cheaper way to a stack top; of equally cheap ones the one whose edits are the least in ASCII order.

    Equally cheap edits of the same turns differ before either of them ends, so later edits never turn the choice.
    """
    if top not in tops or (cost, audit) < tops[top]:
        tops[top] = (cost, audit)


def insert_turns(tops: dict) -> dict:
    """Add the ways that insert one or two turns here; more would only lead back to the same tops."""
    tops = dict(tops)
    for _ in range(2):
        for top, (cost, audit) in list(tops.items()):
            role = "a" if top == ASKED else "u"
            merge(tops, SHIFT[top, role], cost + INSERT_COST, audit + INSERT)
    return tops


def read_turn(tops: dict, initial: str, fault: str | None) -> dict:
    """Follow every way over one turn with the given first letter of its role."""
    after: dict = {}
    for top, (cost, audit) in insert_turns(tops).items():
        merge(after, top, cost + DELETE_COST, audit + DELETE)
        if fault in ("blank", "duplicate"):
            continue
        kept = cost + (TRUNCATED_COST if fault else 0)
        if (top, initial) in SHIFT:
            merge(after, SHIFT[top, initial], kept, audit + KEEP)
        role = "a" if top == ASKED else "u"
        if role != initial:
            merge(after, SHIFT[top, role], kept + REROLE_COST, audit + REROLE)
    least = min(after.values())[0]
    return {top: way for top, way in after.items() if way[0] <= least + FARTHEST_BEHIND}


class Repair:
    """The repair of one conversation whose turns arrive one by one."""

    def __init__(self) -> None:
        self.tops: dict = {START: (0, "")}
        self.waiting: list[tuple] = []  # turns that have no settled edit yet
        self.top, self.step = START, 0  # after the settled edits
        self.seen: set[bytes] = set()
        self.last_role: str | None = None
        self.last_turn: tuple = ()

    def fault(self, role: str, text: str) -> str | None:
        digest = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        repeated = digest in self.seen
        self.seen.add(digest)
        said = text.rstrip(WHITE)
        if not said:
            return "blank"
        return "duplicate" if repeated else None if said[-1] in ENDINGS else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> list[tuple]:
        """Read the next turn and return the edits that have settled."""
        fault = self.fault(role, text)
        illegal = self.last_role is not None and self.last_role[:1] + role[:1] not in ("su", "ua", "au")
        new_turn = turn is not None and self.last_turn != (turn,)
        self.last_role, self.last_turn = role, (turn,)
        self.waiting.append((turn, role, text, fault, illegal, new_turn))
        self.tops = read_turn(self.tops, role[:1], fault)
        if len(self.waiting) % SETTLE_AFTER:
            return []
        agreed = os.path.commonprefix([audit for _, audit in self.tops.values()])
        self.tops = {top: (cost, audit[len(agreed) :]) for top, (cost, audit) in self.tops.items()}
        return self.settle(agreed)

    def end(self) -> list[tuple]:
        """Close the conversation where it may end and return the remaining edits."""
        ways = insert_turns(self.tops)
        return self.settle(min(ways[top] for top in (START, ANSWERED) if top in ways)[1])

    def settle(self, edits: str) -> list[tuple]:
        rows, read = [], 0
        for edit in edits:
            if edit == INSERT:
                turn, role, text, fault, illegal, new_turn = None, None, "", None, False, False
            else:
                turn, role, text, fault, illegal, new_turn = self.waiting[read]
                read += 1
            cost = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
            new_role = None
            if edit != DELETE:
                cost += TRUNCATED_COST if fault else 0
                initial = role[:1] if edit == KEEP else "a" if self.top == ASKED else "u"
                new_role = role if edit == KEEP else ROLES[initial]
                self.top = SHIFT[self.top, initial]
            rows.append((self.step, turn, role, text, fault, edit, cost, new_role, illegal, new_turn))
            self.step += 1
        del self.waiting[:read]
        return rows


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation: one row per turn, and one per inserted turn.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Turns are taken in order of turn (nulls
    first), then role and text, so repeated rows stand side by side. A null role or text counts as empty, and rows
    without a conv_id form one conversation.

    fault is null or the first that applies: 'blank', 'duplicate' (role and text occurred earlier), 'truncated' (no
    end of sentence). edit is K (keep, free), R (another role, 1), D (delete, 2) or I (insert an empty turn, 5).
    Blank and duplicate turns must go; keeping a truncated one costs 5 more. new_role is null for deleted turns, and
    turn and role are null for inserted ones. step numbers the edits of a conversation. illegal marks a turn whose
    role may not follow the one before it, new_turn the first row with its turn number.
    """
    result = StructType([turns.schema["conv_id"], *StructType.fromDDL(SCRIPT).fields])
    schema = to_arrow_schema(result)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, Repair()
        for batch in batches:
            edits: list[tuple] = []
            for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if (conv,) != current:
                    edits += [(*(current or ()), *row) for row in state.end()]
                    current, state = (conv,), Repair()
                edits += [(conv, *row) for row in state.add(*turn)]
            yield rows_to_batch(edits, schema)
        yield rows_to_batch([(*(current or ()), *row) for row in state.end()], schema)

    return in_order(turns).mapInArrow(repair, result)


def in_step_order(value: Column) -> Column:
    """Aggregate: the non-null values of a conversation's edits, joined in order."""
    pairs = F.collect_list(F.when(value.isNotNull(), F.struct("step", value.alias("value"))))
    return F.transform(F.sort_array(pairs), lambda pair: pair["value"])


def report(edits: DataFrame, *more: Column) -> DataFrame:
    """One row per conversation of ``repair_turns``: numbers of faults, the cost, and the letters of all edits in order.

    gaps counts the turn numbers missing between the lowest and the highest. ``more`` are further aggregates.
    """
    distinct = F.count_if("new_turn")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    return edits.groupBy("conv_id").agg(
        F.when(distinct > 0, F.max("turn") - F.min("turn") + 1 - distinct).otherwise(0).alias("gaps"),
        *faults,
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(in_step_order(F.col("edit")), "").alias("audit"),
        *more,
    )
