"""Repair the structure of conversations with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. Each way to edit a
conversation into that form is a path through a small graph, turn by turn. A path's weight is one integer: its high
digits are the cost, below them stand the letters of its edits, each at its own fixed place, with zeros after the last.
The smallest integer is thus the cheapest way and, among equally cheap ones, the first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Letters of the edits, in the alphabet's order: delete the turn, insert one before it, keep it, change its role.
EDITS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Turns that one integer covers. Longer conversations are joined from blocks of this many.
BLOCK = 256

#: What has been written so far: nothing, a system turn, a user turn last, an assistant turn last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may follow, by what has been written.
NEXT_ROLE = {EMPTY: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"user": USER, "assistant": ASSISTANT}
SOUND_ENDS = (EMPTY, ASSISTANT)

FAULTS = ("fine", "blank", "duplicate", "truncated")
ROLES = "?sua"
#: One letter for each fault and role initial; other initials than s, u and a count as "?".
CODES = "ABCDEFGHIJKLMNOP"

_BITS = 3
Paths = dict[tuple[int, int], tuple[int, str]]


def _cheapest(codes: str, begins: tuple[int, ...], last: bool) -> Paths:
    """Cost and letters of the best edits between any two states, for one block of turns."""
    places = 2 * len(codes) + 1
    counter = places.bit_length()  # the lowest digits count the letters, so that the next one finds its place
    letters = places * _BITS

    def add(weight: int, cost: int, edit: str) -> int:
        used = weight & ((1 << counter) - 1)
        letter = (EDITS.index(edit) + 1) << (counter + letters - _BITS * (used + 1))
        return weight + (cost << (counter + letters)) + letter + 1

    def relax(nodes: dict[int, int], state: int, weight: int) -> None:
        if state not in nodes or weight < nodes[state]:
            nodes[state] = weight

    def with_insertions(nodes: dict[int, int]) -> dict[int, int]:
        # Two insertions in one place never pay: they lead back to a state that was open without them.
        out = dict(nodes)
        for state, weight in nodes.items():
            relax(out, AFTER[NEXT_ROLE[state]], add(weight, INSERT_COST, "I"))
        return out

    found: Paths = {}
    for begin in begins:
        nodes = {begin: 0}
        for code in codes:
            fault, role = divmod(CODES.index(code), len(ROLES))
            extra = TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
            following: dict[int, int] = {}
            for state, weight in with_insertions(nodes).items():
                relax(following, state, add(weight, DELETE_COST, "D"))
                if FAULTS[fault] in ("blank", "duplicate"):
                    continue
                wanted = NEXT_ROLE[state]
                relax(following, AFTER[wanted], add(weight, REROLE_COST + extra, "R"))
                if ROLES[role] == wanted[0]:
                    relax(following, AFTER[wanted], add(weight, extra, "K"))
                elif state == EMPTY and ROLES[role] == "s":
                    relax(following, SYSTEM, add(weight, extra, "K"))
            nodes = following
        for end, weight in (with_insertions(nodes) if last else nodes).items():
            digits = f"{(weight >> counter) & ((1 << letters) - 1):0{places}o}"
            audit = "".join(EDITS[int(digit) - 1] for digit in digits.rstrip("0"))
            found[begin, end] = weight >> (counter + letters), audit
    return found


def _joined(left: Paths, right: Paths) -> Paths:
    out: Paths = {}
    for (begin, middle), (cost, audit) in left.items():
        for (other, end), (more, letters) in right.items():
            if middle == other:
                way = cost + more, audit + letters
                out[begin, end] = min(out.get((begin, end), way), way)
    return out


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the edits for a conversation, given as one letter of ``CODES`` for each turn."""
    blocks = [codes[at:at + BLOCK] for at in range(0, len(codes), BLOCK)] or [""]
    every = tuple(NEXT_ROLE)
    paths = [_cheapest(block, every if i else (EMPTY,), i == len(blocks) - 1) for i, block in enumerate(blocks)]
    while len(paths) > 1:  # neighbours in pairs, so that letters are copied a few times only
        paths = [reduce(_joined, paths[at:at + 2]) for at in range(0, len(paths), 2)]
    return min(way for (_, end), way in paths[0].items() if end in SOUND_ENDS)


def number_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Each turn as ``id, place, turn, role, text, fault``, with places counted from 1 in every conversation.

    Turns are ordered by turn number, null first; turns that tie, by role and text. The fault is the first that holds:
    ``blank`` (white space only), ``duplicate`` (role and text of an earlier turn), ``truncated`` (the last character
    that is not white space is none of ``.!?``), or ``fine``. A null role or text counts as an empty one.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((role_col, "role"), (text_col, "text"))))
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    same = Window.partitionBy("id", "role", "text").orderBy("place")
    end = F.right(F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     ")), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated").otherwise("fine"))
    return (rows.withColumn("place", F.row_number().over(order))
            .withColumn("new_turn", F.col("turn").isNotNull() & ~F.lag("turn").over(order).eqNullSafe(F.col("turn")))
            .withColumn("fault", fault))


def _code() -> Column:
    """The letter of ``CODES`` for a turn's fault and role."""
    fault = F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1
    role = F.greatest(F.position(F.left("role", F.lit(1)), F.lit(ROLES)), F.lit(1)) - 1
    return F.substring(F.lit(CODES), (fault * len(ROLES) + role + 1).cast("int"), F.lit(1))


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """One row per conversation of :func:`number_turns`: what is wrong with it and the cheapest repair.

    Columns: ``id``; ``gaps``, turn numbers missing between the first and the last; turns that are ``blank``,
    ``duplicate`` and ``truncated``; ``illegal``, neighbouring turns whose roles must not follow each other; the
    repair's ``cost``; and ``audit``, its edits in order as letters: K keep, R change the role, D delete, I insert an
    empty turn. Only one letter for each turn, not the texts, is brought together for a conversation.
    """
    def count(fault: str) -> Column:
        return F.count_if(F.col("fault") == fault).alias(fault)

    codes = F.array_sort(F.collect_list(F.struct("place", _code().alias("code"))))
    found = numbered.groupBy("id").agg(
        F.coalesce(F.max("turn").cast("long") - F.min("turn").cast("long") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *(count(fault) for fault in FAULTS[1:]), codes.alias("codes"))
    found = found.withColumn("codes", F.array_join("codes.code", ""))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("codes").to_pylist()
            plans = [cheapest_edits(own) for own in codes]
            columns = [batch.column(name) for name in ("id", "gaps", *FAULTS[1:])]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(map(_illegal, codes), pa.int64()), pa.array([cost for cost, _ in plans], pa.int64()),
                 pa.array([audit for _, audit in plans], pa.string())],
                ["id", "gaps", *FAULTS[1:], "illegal", "cost", "audit"])

    id_type = numbered.schema["id"].dataType.simpleString()
    return found.mapInArrow(plan, f"id {id_type}, gaps long, blank long, duplicate long, truncated long, "
                                  "illegal long, cost long, audit string")


def _illegal(codes: str) -> int:
    roles = [ROLES[CODES.index(code) % len(ROLES)] for code in codes]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def apply_repairs(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns of the repaired conversations: ``id, step, place, edit, role, text``, ordered by ``step``.

    ``place`` is that of the turn in :func:`number_turns`, or null for one that the repair inserts.
    """
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, audit in zip(batch.column(0), batch.column(1).to_pylist()):
                own = written_turns(audit)
                ids = pa.repeat(name, len(own))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array([turn[i] for turn in own], kind) for i, kind in
                            enumerate((pa.int32(), pa.int32(), pa.string(), pa.string())))],
                    ["to", "step", "at", "edit", "due"])

    id_type = numbered.schema["id"].dataType.simpleString()
    written = (plans.select("id", "audit").mapInArrow(steps, f"to {id_type}, step int, at int, edit string, due string"))
    same = F.col("to").eqNullSafe(F.col("id")) & (F.col("at") == F.col("place"))
    return written.join(numbered.select("id", "place", "role", "text"), same, "left").select(
        F.col("to").alias("id"), "step", F.col("at").alias("place"), "edit",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("due")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def written_turns(audit: str) -> list[tuple[int, int | None, str, str]]:
    """Each turn that an audit writes: its number, the place of the turn it comes from, the edit and the role due."""
    turns, place, due = [], 0, "user"
    rest = sum(edit != "D" for edit in audit)
    for edit in audit:
        place += edit != "I"
        if edit == "D":
            continue
        if rest % 2 and not turns:
            due = "system"  # pairs make an even number, so the first of an odd number is the system turn
        turns.append((len(turns), None if edit == "I" else place, edit, due))
        due = "assistant" if due == "user" else "user"
    return turns


def text_digests(written: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of :func:`apply_repairs`, its turns as ``role:text`` in lines: ``of, repaired_sha256``.

    A digest needs its text in order, so one task reads a conversation; it holds only the turn at hand.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, current, state = [], [], None, None
        for batch in batches:
            for name, turn in zip(batch.column(0), batch.column(1).to_pylist()):
                if state is None or name != current:
                    if state is not None:
                        ids.append(current.as_py())
                        digests.append(state.hexdigest())
                    current, state = name, hashlib.sha256(turn.encode())
                else:
                    state.update(b"\n" + turn.encode())
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(digests)], names)
                ids, digests = [], []
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current.as_py()], current.type), pa.array([state.hexdigest()])], names)

    names = ["of", "repaired_sha256"]
    id_type = written.schema["id"].dataType.simpleString()
    return (written.repartition("id").sortWithinPartitions("id", "step")
            .select("id", F.concat("role", F.lit(":"), "text").alias("turn"))
            .mapInArrow(digest, f"of {id_type}, repaired_sha256 string"))
