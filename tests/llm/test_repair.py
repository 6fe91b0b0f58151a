"""Conversation repair against a search over all edits, on turns made up for the test."""

import hashlib
import itertools
import re

import numpy as np

from brickwork.llm import repair

SOUND = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\x0b\x0c\r"


def all_repairs(turns, limit):
    """Every sequence of edits of at most ``limit`` cost that leaves a sound conversation."""
    found = []

    def go(k, roles, edits, cost, at_most=4):
        if cost > limit:
            return
        if k == len(turns) and SOUND.fullmatch("".join(roles)):
            found.append((cost, edits, tuple(roles)))
        if not edits.endswith("I" * at_most):
            for r in "ua":
                go(k, [*roles, r], edits + "I", cost + 2)
        if k == len(turns):
            return
        initial, fault = turns[k]
        go(k + 1, roles, edits + "D", cost + 3)
        if fault not in (1, 2):
            more = fault == 3
            go(k + 1, [*roles, initial], edits + "K", cost + more)
            for r in "ua":
                go(k + 1, [*roles, r], edits + "R", cost + 2 + more)

    go(0, [], "", 0)
    return min(found)


def searched(turns):
    search = repair.Search()
    for at in range(0, max(len(turns), 1), repair.STRETCH):
        search.extend(turns[at : at + repair.STRETCH], at + repair.STRETCH >= len(turns))
    return search.best()


def test_agenda_finds_the_first_of_the_cheapest_repairs(monkeypatch):
    rng = np.random.default_rng(3)
    cases = [[("suat"[i], int(f)) for i, f in zip(rng.choice(4, n, p=[0.2, 0.35, 0.35, 0.1]), rng.choice(4, n, p=[0.7, 0.1, 0.1, 0.1]))] for n in range(6) for _ in range(60)]
    for size in (256, 1, 2):
        monkeypatch.setattr(repair, "STRETCH", size)
        for turns in cases:
            cost, edits = searched(turns)
            assert (cost, edits) == all_repairs(turns, cost)[:2]


def test_long_conversations_are_repaired_stretch_by_stretch(monkeypatch):
    rng = np.random.default_rng(4)
    turns = [("suat"[i], int(f)) for i, f in zip(rng.choice(4, 3_000, p=[0.02, 0.48, 0.48, 0.02]), rng.choice(4, 3_000, p=[0.8, 0.05, 0.05, 0.1]))]
    in_parts = searched(turns)
    monkeypatch.setattr(repair, "STRETCH", 10_000)
    assert in_parts == searched(turns)


def described(rows):
    """The expected plan and transcript of one conversation, by its rules one by one."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = text.rstrip(SPACE)
        fault = 1 if not bare else 2 if (role, text) in seen else 3 if bare[-1] not in ".!?" else 0
        seen.add((role, text))
        turns.append((role[:1] or "?", fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, roles = all_repairs(turns, searched(turns)[0])
    left, roles, rest = [], iter(roles), iter(rows)
    for edit in audit:
        row = next(rest) if edit != "I" else (None, "", "")
        if edit != "D":
            role = {"u": "user", "a": "assistant"}.get(next(roles)) if edit in "RI" else (next(roles), row[1])[1]
            left.append(f"{role}:{row[2]}")
    counts = [sum(f == k for _, f in turns) for k in (1, 2, 3)]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest())


CONVERSATIONS = {
    "sound": [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello. \n")],
    "odd": [(None, None, None), (None, "user", "x."), (4, "user", "x."), (9, "tool", "cut"), (9, "assistant", " "), (9, "assistant", "")],
    "blank": [(3, "user", " \t"), (3, "user", " \t")],
    "nameless": [(1, "", "Who?"), (2, "assistant", "Me")],
    None: [(1, "assistant", "One."), (5, "user", "Two.")],
}


def test_plans_and_transcripts_follow_the_rules(spark):
    rows = [(c, t, r, x, 7, "kept") for c, turns in CONVERSATIONS.items() for t, r, x in turns]
    table = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string, cost int, audit string")
    plans = repair.plan_repairs(table)
    hashes = {r.conv_id: r.repaired_sha256 for r in repair.transcript_hashes(repair.repaired_turns(table, plans)).collect()}
    got = {r.conv_id: (*r[1:], hashes.get(r.conv_id, hashlib.sha256().hexdigest())) for r in plans.collect()}
    assert got == {c: described(turns) for c, turns in CONVERSATIONS.items()}
    empty = table.limit(0)
    assert repair.plan_repairs(empty).count() == repair.repaired_turns(empty, repair.plan_repairs(empty)).count() == 0
