"""Packing of tokenised documents into fixed windows with little padding.

Every document is cut into full windows and one tail. The tails' length histogram (one count
per length, whatever the corpus) decides how they share windows: non-negative least squares
finds how often to repeat each of many exact two- and three-piece fillings, the rounded
repeats are taken, and what remains is packed greedily, largest first. The plan is a small
table; each piece finds its sequence from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickwork.llm.common import blocks, load_tokenizer, plain_stops, stored, tokenizer_json

WINDOW = 2048
# Pieces ranked together in one task.
RANK_ROWS = 50_000
WORKER_CHUNKS = 1_000_000

PIECES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """One row per piece: full windows of each document's ids, then its tail.

    The ids are the tokenizer's without added special tokens, followed by ``end_id``; a null
    or empty text gives that id alone. ``ids_crc32`` covers the ids as little-endian unsigned
    32-bit numbers. The tokenizer must drop white space, so chunks between spaces can be
    encoded apart and kept in a bounded worker cache.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer, folder))
    closing = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(content.value).encode_batch_fast
        known: dict[str, bytes] = {}

        def ids(text: str) -> Iterator[bytes]:
            for part in blocks(text):
                # The tokenizer lower-cases and drops white space itself; doing so here for
                # ASCII leaves fewer distinct chunks.
                part = part.encode().lower().decode().replace("\n", " ")
                if plain_stops(part):
                    part = part.replace(", ", " , ").replace(". ", " . ")
                chunks = part.split(" ")
                try:
                    yield b"".join(map(known.__getitem__, chunks))
                except KeyError:
                    if len(known) > WORKER_CHUNKS:
                        known.clear()
                    missing = [c for c in set(chunks) if c not in known]
                    found = encode(missing, add_special_tokens=False)
                    known.update((c, array("I", e.ids).tobytes()) for c, e in zip(missing, found, strict=True))
                    yield b"".join(map(known.__getitem__, chunks))
            yield closing

        for batch in batches:
            keys, rows = [], []
            for k, text in enumerate(batch.column(1).to_pylist()):
                whole = memoryview(b"".join(ids(text or "")))
                n = len(whole) // 4
                for start in range(0, n, window):
                    part = whole[4 * start : 4 * (start + window)]
                    keys.append(k)
                    rows.append((start, len(part) // 4, zlib.crc32(part), n))
            numbers = np.array(rows, "int64").reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keys, pa.int64())), *map(pa.array, numbers)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()))


def fillings(lengths: np.ndarray, window: int, per_length: int = 24) -> np.ndarray:
    """Two- and three-piece combinations of the given lengths that fill the window exactly.

    Rows hold three lengths, the third 0 in a pair. All pairs are listed, and for each length
    ``per_length`` spread-out triples.
    """
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    pairs = [(a, window - a, 0) for a in lengths if 2 * a >= window and there[window - a]]
    triples = []
    for a in lengths:
        second = lengths[(lengths <= a) & (lengths < window - a) & (2 * lengths >= window - a)]
        second = second[there[window - a - second]]
        triples += [(a, b, window - a - b) for b in second[np.unique(np.linspace(0, len(second) - 1, per_length).astype(int))]] if len(second) else []
    return np.array(pairs + triples, dtype=np.int64).reshape(-1, 3)


def repeats(combos: np.ndarray, counts: np.ndarray, sweeps: int = 30) -> np.ndarray:
    """How often to repeat each filling: least squares against the histogram, none below 0.

    Solved by coordinate descent, which keeps the sum of squares falling at every step.
    """
    left = counts.astype(float).tolist()
    members = [[int(x) for x in row if x] for row in combos]
    times = [0.0] * len(members)
    for _ in range(sweeps):
        moved = 0.0
        for j, row in enumerate(members):
            norm = sum(row.count(x) for x in row)
            step = max(-times[j], sum(left[x] for x in row) / norm)
            if step:
                times[j] += step
                for x in row:
                    left[x] -= step
                moved += abs(step)
        if moved < 1e-3 * max(1.0, sum(times)):
            break
    return np.array(times)


@dataclass
class Plan:
    """Runs of equal sequences: ``length`` pieces of rank ``first`` on go to them in turn."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray  # pieces of this length in one sequence
    sequence: np.ndarray  # id of the run's first sequence
    offset: np.ndarray  # of the first such piece in its sequence
    sequences: int
    padding: int


def plan_sequences(counts: np.ndarray, window: int = WINDOW) -> Plan:
    """Decide the sequences from ``counts[length]``, each piece in exactly one of them."""
    left = counts.astype(np.int64).copy()
    used = np.zeros_like(left)
    runs: list[tuple[int, int, int, int, int]] = []
    total = padding = 0

    def take(row: dict[int, int], times: int) -> None:
        nonlocal total, padding
        offset = 0
        for length, each in row.items():
            runs.append((length, int(used[length]), each, total, offset))
            used[length] += each * times
            left[length] -= each * times
            offset += each * length
        total += times
        padding += 0 if offset & (offset - 1) == 0 else (window - offset) * times

    if left[window]:
        take({window: 1}, int(left[window]))
    combos = fillings(np.flatnonzero(left), window)
    wanted = repeats(combos, left)
    for j in np.argsort(-wanted, kind="stable"):
        row: dict[int, int] = {}
        for x in combos[j]:
            if x:
                row[int(x)] = row.get(int(x), 0) + 1
        times = min([round(float(wanted[j])), *(int(left[x]) // n for x, n in row.items())])
        if times > 0:
            take(row, times)
    # What remains: fill a window with the largest pieces that fit, and repeat that filling.
    while len(rest := np.flatnonzero(left)):
        row, room = {}, window
        free = left.copy()
        while room and len(fit := rest[: np.searchsorted(rest, room, "right")]) and len(fit := fit[free[fit] > 0]):
            x = int(fit[-1])
            n = int(min(free[x], room // x))
            row[x] = n
            free[x] -= n
            room -= n * x
        take(row, min(int(left[x]) // n for x, n in row.items()))
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    return Plan(*table, sequences=total, padding=padding)


def pack(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """Each piece of each document with its ``sequence_id`` and its ``offset`` there.

    Pieces as in ``cut_documents``. Sequences are gapless from offset 0; a sequence whose
    fill is a power of two needs no padding, others are padded to ``window``. Repeated rows
    are packed each, an empty table gives no row, other columns are ignored.
    """
    pieces = stored(cut_documents(docs, tokenizer, folder, end_id, window))
    counts = np.zeros(window + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[r["length"]] = r["count"]
    plan = plan_sequences(counts, window)
    shared = docs.sparkSession.sparkContext.broadcast(plan)
    # Ranks within a length: each group is ranked in parts, so that no task gets a whole one.
    parts = int(counts.sum()) // RANK_ROWS + 1
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = split.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = before.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    ranked = split.withColumn("rank", F.row_number().over(order) - 1).join(before, ["length", "part"])

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = shared.value
        key = p.length << 48 | p.first
        for f in frames:
            length, rank = f["length"].to_numpy(), f.pop("rank").to_numpy()
            at = np.searchsorted(key, length << 48 | rank, "right") - 1
            turn, slot = np.divmod(rank - p.first[at], p.each[at])
            yield f.assign(sequence_id=p.sequence[at] + turn, offset=p.offset[at] + slot * length)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()) + ", sequence_id long, offset long"
    return ranked.select(*columns, (F.col("rank") + F.col("before")).alias("rank")).mapInPandas(place, schema)
