"""Repair of conversations whose turns are missing, blank, repeated, cut short or out of turn.

A repaired conversation is empty or has an optional system turn and then pairs of
a user's and an assistant's turn.  Among all ways to edit a conversation into that
form, the cheapest one is found by dynamic programming from its end.

The turns of a conversation reach one task in order, twice.  The first time they
come backward and without their texts; the least cost from every fourth, tenth or
n-th turn on is stored, with about as many stored costs as turns between two of
them.  The second time they come forward; the costs between two stored ones are
worked out again, and each turn is edited and passed on.  A task thus holds only
about the square root of a conversation's turns, whatever their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# What has been said so far: nothing, the system's turn, then a user's or an assistant's turn last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ALLOWED = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
# The turn that may be inserted, or made of another one, in each state.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

_SPACES = "\t\n\x0b\x0c\r "
_BACKWARD, _FORWARD, _TEXT = range(3)
_OUTPUT_BYTES = 1 << 23

Costs = tuple[int, int, int, int]


class Turn(NamedTuple):
    """A turn with the number of its copies, which directly follow it, and the fault of the first."""

    turn: int | None
    role: str
    copies: int
    fault: int


class Edited(NamedTuple):
    """One edit and the turn that it leaves; a deleted turn keeps its old role and text."""

    edit: str
    turn: int | None
    role: str
    text: str


def _with_inserts(costs: list[int]) -> Costs:
    """Costs when turns may first be inserted."""
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


_NEVER = 1 << 62
AT_END: Costs = _with_inserts([0, _NEVER, _NEVER, 0])


def _choices(turn: Turn, after: Costs, state: int) -> Iterator[tuple[int, str, int]]:
    """Cost, edit and next state for each way to use up the first copy of ``turn``, in the order of the edits' names."""
    yield DELETE_COST + after[state], DELETE, state
    if turn.fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if turn.fault == TRUNCATED else 0
        if (allowed := _ALLOWED.get((state, turn.role[:1]))) is not None:
            yield extra + after[allowed], KEEP, allowed
        yield extra + REROLE_COST + after[_NEXT[state]], REROLE, _NEXT[state]


def costs_before(turn: Turn, after: Costs) -> Costs:
    """Least cost from ``turn`` on in each state, given the least costs after it."""
    best = [min(cost for cost, _, _ in _choices(turn, after, state)) for state in range(4)]
    copies = DELETE_COST * (turn.copies - 1)
    return _with_inserts([cost + copies for cost in best])


class Checkpoints:
    """Least costs from some turns on, stored going backward; about as many as there are turns between two of them."""

    def __init__(self, turns: Iterable[Turn]):
        self.spacing, self.count, self.costs = 1, 0, AT_END
        self.stored: dict[int, Costs] = {0: AT_END}
        for turn in turns:
            self.costs = costs_before(turn, self.costs)
            self.count += 1
            if self.count % self.spacing == 0:
                self.stored[self.count] = self.costs
            if len(self.stored) > 2 * self.spacing + 2:
                self.spacing *= 2
                self.stored = {n: costs for n, costs in self.stored.items() if n % self.spacing == 0}


def _edit_block(turns: list[tuple[Turn, str]], after: Costs, state: int) -> tuple[list[Edited], int]:
    """Cheapest edits of successive turns, the least by name among equally cheap ones, and the state they lead to."""
    costs = [after]
    for turn, _ in reversed(turns):
        costs.append(costs_before(turn, costs[-1]))
    edits: list[Edited] = []
    for (turn, text), now, then in zip(turns, costs[:0:-1], costs[-2::-1], strict=True):
        copies = DELETE_COST * (turn.copies - 1)
        while True:
            found = {edit: following for cost, edit, following in _choices(turn, then, state) if cost + copies == now[state]}
            if INSERT_COST + now[_NEXT[state]] == now[state]:
                found[INSERT] = _NEXT[state]
            edit, state = min(found.items())
            if edit != INSERT:
                break
            edits.append(Edited(INSERT, None, _ROLES[state], ""))
        edits.append(Edited(edit, turn.turn, _ROLES[state] if edit == REROLE else turn.role, text))
        edits += [Edited(DELETE, turn.turn, turn.role, text)] * (turn.copies - 1)
    return edits, state


def repair(checkpoints: Checkpoints, forward: Iterable[tuple[Turn, str]]) -> Iterator[Edited]:
    """Cheapest edits of one conversation in order; the costs are those of the same turns."""
    left, state, block = checkpoints.count, _START, []
    for turn, text in forward:
        block.append((turn, text))
        left -= 1
        if left % checkpoints.spacing == 0:
            edits, state = _edit_block(block, checkpoints.stored[left], state)
            yield from edits
            block = []
    while state in (_SYSTEM, _USER):
        state = _NEXT[state]
        yield Edited(INSERT, None, _ROLES[state], "")


def _turns_both_ways(conversations: DataFrame) -> DataFrame:
    """Every turn without its text, to be read backward, and every turn and text, to be read forward.

    Copies and earlier turns with the same role and text are found by aggregates
    over digests, so that no task has to remember a conversation's texts.
    """
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    visible = F.rtrim("text", F.lit(_SPACES))
    fault = F.when(visible == "", BLANK).when(F.substring(visible, -1, 1).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    turns = rows.groupBy("conv_id", "turn", "role", "digest").agg(F.count(F.lit(1)).alias("copies"), F.max(fault).alias("fault"))
    place = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    turns = turns.withColumn("fault", F.when((place > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))

    way = F.explode(F.array(F.lit(_BACKWARD), F.lit(_FORWARD))).alias("way")
    both = turns.select("*", way).unionByName(rows.withColumn("way", F.lit(_TEXT)), allowMissingColumns=True)
    backward = F.col("way") == _BACKWARD
    reverse = [F.when(backward, F.col(name)).desc_nulls_last() for name in ("turn", "role", "digest")]
    order = ["conv_id", (~backward).asc(), *reverse, F.col("turn").asc_nulls_first(), "role", "digest", "way"]
    return both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "way", "turn", "role", "copies", "fault", "text")


def _with_texts(records: Iterator[tuple]) -> Iterator[tuple[Turn, str]]:
    """Turns with their texts; the text of a turn comes in the records after it, once for every copy."""
    turn = None
    for _, way, *values, text in records:
        if way == _FORWARD:
            turn = Turn(*values)
        elif turn:
            yield turn, text
            turn = None


class _Tally:
    """Counts over the turns of one conversation as they pass by."""

    def __init__(self):
        self.faults, self.illegal, self.last_role = [0] * 4, 0, None
        self.first = self.last = None
        self.different = 0

    def over(self, turns: Iterable[tuple[Turn, str]]) -> Iterator[tuple[Turn, str]]:
        for turn, text in turns:
            self.faults[turn.fault] += 1
            self.faults[BLANK if turn.fault == BLANK else DUPLICATE] += turn.copies - 1
            role = turn.role[:1]
            self.illegal += turn.copies - 1 + (self.last_role is not None and self.last_role + role not in ("su", "ua", "au"))
            self.last_role = role
            if turn.turn is not None and turn.turn != self.last:
                self.first = turn.turn if self.first is None else self.first
                self.last = turn.turn
                self.different += 1
            yield turn, text

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.different if self.different else 0


def _report(conv_id, checkpoints: Checkpoints, turns: Iterable[tuple[Turn, str]]) -> Iterator[tuple]:
    tally, audit, digest, between = _Tally(), [], hashlib.sha256(), ""
    for edited in repair(checkpoints, tally.over(turns)):
        audit.append(edited.edit)
        if edited.edit != DELETE:
            digest.update(f"{between}{edited.role}:{edited.text}".encode())
            between = "\n"
    cost = checkpoints.costs[_START]
    yield conv_id, tally.gaps, *tally.faults[1:], tally.illegal, cost, "".join(audit), digest.hexdigest()


def _edited_turns(conv_id, checkpoints: Checkpoints, turns: Iterable[tuple[Turn, str]]) -> Iterator[tuple]:
    for place, edited in enumerate(repair(checkpoints, turns)):
        yield conv_id, place, *edited


def _for_each_conversation(conversations: DataFrame, rows_of: Callable[..., Iterator[tuple]], columns: str) -> DataFrame:
    """The rows that ``rows_of`` makes of every conversation, with its id first and then ``columns``."""
    names = ["conv_id", *(column.split()[0] for column in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)
        rows, size = [], 0
        for conv_id, own in groupby(records, itemgetter(0)):
            ways = groupby(own, lambda record: record[1] == _BACKWARD)
            checkpoints = Checkpoints(Turn(*values) for _, _, *values, _ in next(ways)[1])
            for row in rows_of(conv_id, checkpoints, _with_texts(next(ways)[1])):
                rows.append(row)
                size += 100 + sum(len(x) for x in row if isinstance(x, str))
                if size > _OUTPUT_BYTES:
                    yield pa.record_batch([list(x) for x in zip(*rows, strict=True)], names)
                    rows, size = [], 0
        if rows:
            yield pa.record_batch([list(x) for x in zip(*rows, strict=True)], names)

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return _turns_both_ways(conversations).mapInArrow(run, f"conv_id {id_type}, {columns}")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every turn of ``conversations`` (conv_id, turn, role, text) with its edit, and the turns inserted between them.

    Returns conv_id, place (from 0), edit (K: kept, R: given another role, D: deleted,
    I: inserted), turn, role and text.  Without the deleted turns, each conversation
    has the form that the module describes.

    Turns come in the order of their numbers, null first; those with the same number
    by role.  A null role or text counts as a space.  Blank turns and repeated ones
    (same role and text as an earlier turn) are always deleted.  Keeping a turn that
    does not end in ``.``, ``!`` or ``?`` has a cost too, but less than deleting it.  Of
    equally cheap edits, those whose letters come first are taken.  Rows with a null
    conv_id make up one conversation.  Other columns are left out.
    """
    return _for_each_conversation(conversations, _edited_turns, "place long, edit string, turn long, role string, text string")


def repair_reports(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and how it is repaired: one row for each conv_id.

    gaps: turn numbers missing between the first and the last one; blank, duplicate,
    truncated: turns with that fault, the first that holds; illegal: neighbours whose
    roles do not follow each other; cost and audit: cost and letters of the edits of
    ``repaired_turns``; repaired_sha256: digest of the repaired turns as lines ``role:text``.
    """
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return _for_each_conversation(conversations, _report, f"{counts}, audit string, repaired_sha256 string")
