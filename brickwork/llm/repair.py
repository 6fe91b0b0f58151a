"""Cheapest repair of conversations whose turns were lost, emptied, repeated or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Keeping, relabelling, deleting and inserting turns are weighted deductions
over items "the first k turns are repaired and the last one spoke as ...". An agenda pops items
by cost, then by the letters of their edits; both only grow along a deduction, so an item is
final when it is popped, and the search ends with the goal.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
# Turns searched at once; longer conversations carry their open repairs to the next stretch.
STRETCH = 256

# Who spoke last: nobody, the system, a user, or an assistant. Repairs may end in ENDS.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOBODY, ASSISTANT)
_FOLLOWS = {(NOBODY, "s"): SYSTEM, (NOBODY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_NEXT = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_SOUND = {"su", "ua", "au"}

_SPACE = r"\x20\x09-\x0D"


def edit_costs(initial: str, fault: int) -> dict[str, int]:
    """The edits a turn allows, with their costs."""
    if fault in (BLANK, DUPLICATE):
        return {DELETE: COST[DELETE]}
    more = TRUNCATED_COST if fault == TRUNCATED else 0
    return {KEEP: more, REROLE: COST[REROLE] + more, DELETE: COST[DELETE]}


def lightest(turns: list[tuple[str, int]], entries: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str, int]]:
    """Lightest repairs of ``turns`` (initial of the role, fault), by who spoke last.

    ``entries`` holds the cost and edits of the repairs before, by who spoke last there. The
    result adds the entry each repair began with. If these are the ``last`` turns, it is only
    the best complete repair.
    """
    # Items are (turns behind, who spoke last); edits of turn k are (k, letter). Edits weigh
    # their cost alone, and the deduction that applies one appends its letter.
    n = len(turns)
    agenda: list[tuple] = [(cost, edits, (0, str(who)), who) for who, (cost, edits) in entries.items()]
    agenda += [(cost, "", (k, letter), -1) for k, (initial, fault) in enumerate(turns) for letter, cost in edit_costs(initial, fault).items()]
    agenda.append((COST[INSERT], "", (n, INSERT), -1))
    heapq.heapify(agenda)
    final: dict[tuple[int, str], tuple] = {}

    def deduce(item: tuple, edit: tuple) -> None:
        cost, edits, (k, who), origin = item
        letter = edit[2][1]
        before = int(who)
        if letter == KEEP:
            after = _FOLLOWS.get((before, turns[k][0]))
        else:
            after = before if letter == DELETE else _NEXT[before]
        if after is not None:
            made = (k + (letter != INSERT), str(after))
            if made not in final:
                heapq.heappush(agenda, (cost + edit[0], edits + letter, made, origin))

    while agenda:
        popped = heapq.heappop(agenda)
        name = k, kind = popped[2]
        if name in final:
            continue
        final[name] = popped
        if kind == INSERT:
            for item in [i for i in final.values() if i[2][1].isdigit()]:
                deduce(item, popped)
        elif kind.isdigit():
            if last and k == n and int(kind) in ENDS:
                return {int(kind): (popped[0], popped[1], popped[3])}
            for edit in (final.get((k, KEEP)), final.get((k, REROLE)), final.get((k, DELETE)), final.get((n, INSERT))):
                if edit:
                    deduce(popped, edit)
        else:
            for who in range(4):
                if (k, str(who)) in final:
                    deduce(final[k, str(who)], popped)
    return {who: (final[n, str(who)][0], final[n, str(who)][1], final[n, str(who)][3]) for who in range(4) if (n, str(who)) in final}


@dataclass
class Search:
    """Repairs of a conversation that is read stretch by stretch.

    ``open`` holds, by who spoke last: cost, a short text that orders the repairs' edits like
    the whole ones, and the edits themselves as a chain of pieces.
    """

    open: dict[int, tuple[int, str, tuple | None]] = field(default_factory=lambda: {NOBODY: (0, "0", None)})

    def extend(self, turns: list[tuple[str, int]], last: bool) -> None:
        found = lightest(turns, {who: (cost, order) for who, (cost, order, _) in self.open.items()}, last)
        made, rank, base = {}, 0, None
        for who, (cost, edits, origin) in sorted(found.items(), key=lambda f: f[1][1]):
            _, order, chain = self.open[origin]
            # Edits that another's begin with keep their place before it; all others are ranked.
            if base is None or not edits.startswith(base):
                rank, base = rank + (base is not None), edits
            made[who] = (cost, f"{rank}{edits[len(base) :]}", (chain, edits[len(order) :]))
        self.open = made

    def best(self) -> tuple[int, str]:
        """Cost and edits of the complete repair that the last stretch left."""
        ((cost, _, chain),) = self.open.values()
        pieces = []
        while chain:
            chain, piece = chain
            pieces.append(piece)
        return cost, "".join(reversed(pieces))


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with null roles and texts as one space and ``key``, which tells contents apart."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    named = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    return named.withColumn("key", F.struct(F.xxhash64("role", "text").alias("one"), F.xxhash64(F.lit(1), "role", "text").alias("two")))


def _own_fault(text: Column) -> Column:
    """Blank or truncated, from the text alone; zero if neither."""
    return F.when(~text.rlike(f"[^{_SPACE}]"), BLANK).when(~text.rlike(rf"[.!?][{_SPACE}]*\z"), TRUNCATED).otherwise(0)


PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by number, nulls first; those of one number by role and a hash of their
    content. A turn is ``blank`` (only white space), else ``duplicate`` (role and text as in an
    earlier turn), else ``truncated`` (it does not end a sentence); each is counted once.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow each other.
    ``audit`` has a letter for each edit of the cheapest repair, the first in ASCII order of
    equally cheap ones: Keep, Rerole, Delete, Insert. Null roles and texts count as one space.
    An empty table gives no row; other columns are ignored.

    Texts stay where they are: only hashes and faults are shuffled, and a task reads its
    conversations as a stream.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    placed = _placed(turns).select("conv_id", "turn", "role", "key", _own_fault(F.col("text")).alias("fault"))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy("turn")) > 1
    marked = placed.repartition("conv_id").withColumn("fault", F.when((F.col("fault") != BLANK) & repeated, DUPLICATE).otherwise(F.col("fault")))
    ordered = marked.sortWithinPartitions("conv_id", "turn", "role", "key", F.col("fault") == DUPLICATE)
    narrow = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        done: list[tuple] = []
        conv, search, waiting = None, None, []
        faults, illegal, before, low, high, distinct = [0] * 4, 0, None, None, None, 0

        def close() -> None:
            search.extend(waiting, True)
            gaps = high - low + 1 - distinct if distinct else 0
            done.append((conv, gaps, *faults[1:], illegal, *search.best()))

        for batch in batches:
            for name, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if search is None or name != conv:
                    if search:
                        close()
                    conv, search, waiting = name, Search(), []
                    faults, illegal, before, low, high, distinct = [0] * 4, 0, None, None, None, 0
                if len(waiting) == STRETCH:
                    search.extend(waiting, False)
                    waiting = []
                waiting.append((initial, fault))
                faults[fault] += 1
                illegal += before is not None and before + initial not in _SOUND
                before = initial
                if turn is not None:
                    distinct += turn != high
                    low, high = turn if low is None else low, turn
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, batch.schema.field("conv_id").type if k == 0 else None) for k, c in enumerate(zip(*done, strict=True))], names)
                done.clear()
            ids = batch.schema.field("conv_id").type
        if search:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c, ids if k == 0 else None) for k, c in enumerate(zip(*done, strict=True))], names)

    return narrow.mapInArrow(plan, f"conv_id {kind}, {PLAN}")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``edit``, ``role``, ``text``.

    ``plans`` is what ``plan_repairs`` found for the same ``turns``. Each conversation's edits and
    turns meet in one task as a sorted stream; rows of a conversation leave it together and in
    order. A conversation of which nothing is left has no row.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("struct<one:bigint,two:bigint>").alias("key"))
    both = edits.unionByName(_placed(turns).withColumn("part", F.lit(1)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "key")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, who, place = "", 0, NOBODY, 0
        conv = None
        for batch in batches:
            out: list[tuple] = []

            def inserted() -> None:
                nonlocal at, who, place
                while audit[at : at + 1] == INSERT:
                    who = _NEXT[who]
                    out.append((conv, place, INSERT, _ROLES[who], ""))
                    at, place = at + 1, place + 1

            for name, part, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part == 0:
                    conv, audit, at, who, place = name, text, 0, NOBODY, 0
                    inserted()
                    continue
                edit, at = audit[at], at + 1
                if edit == KEEP:
                    who = _FOLLOWS[who, role[:1]]
                elif edit == REROLE:
                    who = _NEXT[who]
                    role = _ROLES[who]
                if edit != DELETE:
                    out.append((name, place, edit, role, text))
                    place += 1
                inserted()
            if out:
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.schema.field("conv_id").type), *map(pa.array, columns[1:])], ["conv_id", "place", "edit", "role", "text"])

    return ordered.select("conv_id", "part", "role", "text").mapInArrow(apply, f"conv_id {kind}, place long, edit string, role string, text string")


def transcript_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each transcript: its turns as ``role:text``, joined by newlines.

    ``repaired`` comes straight from ``repaired_turns``, whose order this relies on; texts are
    hashed as they stream by.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running, ids = None, None, None
        for batch in batches:
            done = []
            ids = batch.schema.field("conv_id").type
            for name, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = name, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], ids), pa.array([d[1] for d in done])], ["conv_id", "repaired_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conv], ids), pa.array([running.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")
