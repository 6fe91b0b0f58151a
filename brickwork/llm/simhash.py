"""SimHash near-duplicate detection with bit-sliced comparison.

Each distinct fingerprint is compared with those that share two of its four 16-bit quarters;
two bits can spoil at most two quarters, so no pair within that distance is missed. A group's
fingerprints are stored as bit planes: one bitwise operation handles 64 fingerprints, and
carry-save counters add up their distances. Groups yield chains instead of all pairs, and
connected components join them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.llm.common import dealt_pairs, stored
from brickwork.llm.components import smallest_reachable

BITS = 64
QUARTER = 16
SEED = 42
SHINGLE = 3
RADIUS = 2
# Fingerprints of one group that a task compares with each other at once.
TILE = 8_192
# Groups up to this size are compared together, pair by pair.
SMALL = 8
_PART = 1 << 22


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The text's SimHash: a bit is 1 if it is set in over half of its shingles' hashes.

    Words lie between ASCII white space; A-Z count as lower case. Fewer words than a shingle
    form one; without words the fingerprint is 0. Long texts are hashed in parts.
    """
    hashed = partial(xxhash.xxh64_intdigest, seed=SEED)
    data = text.encode().lower()
    ones, total, carried, at = np.zeros(BITS, np.int64), 0, [], 0
    while at < len(data):
        end = at + _PART
        while end < len(data) and data[end] not in b" \t\n\r\v\f":
            end += 1
        words = carried + data[at:end].split()
        at = end
        if len(words) < shingle and at < len(data):
            carried = words
            continue
        made = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle or total else [b" ".join(words)] * bool(words)
        hashes = np.fromiter(map(hashed, made), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        carried = words[len(words) - shingle + 1 :] if shingle > 1 else []
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(made, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row i holds bit i of every value, 64 values to a word."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((-(-len(values) // 64) * 64, BITS), np.uint8)
    padded[: len(values)] = bits
    return np.ascontiguousarray(np.packbits(padded.T, axis=1, bitorder="little")).view("<u8")


def within(planes: np.ndarray, count: int, radius: int = RADIUS) -> np.ndarray:
    """Positions of the ``count`` values behind ``planes`` with at most ``radius`` bits set.

    Bits are added into counters that are themselves bit planes; a value whose count passes
    the radius is out, and once all are out the rest of the planes is skipped.
    """
    counters = np.zeros((max(1, radius.bit_length()), planes.shape[1]), np.uint64)
    out = np.zeros(planes.shape[1], np.uint64)
    ones = ~np.uint64(0)
    for i in range(BITS):
        carry = planes[i].copy()
        for c in counters:
            c ^= carry
            carry &= ~c
        over, equal = carry, np.full_like(out, ones)
        for bit in range(len(counters) - 1, -1, -1):
            if radius >> bit & 1:
                equal &= counters[bit]
            else:
                over |= equal & counters[bit]
                equal &= ~counters[bit]
        out |= over
        if i % 8 == 7 and (out == ones).all():
            return np.zeros(0, np.int64)
    return np.flatnonzero(np.unpackbits((~out).view(np.uint8), bitorder="little")[:count])


def near(value: int, planes: np.ndarray, count: int, radius: int = RADIUS) -> np.ndarray:
    """Positions of the ``count`` values behind ``planes`` within ``radius`` bits of ``value``."""
    flip = np.array([-(value >> i & 1) for i in range(BITS)], np.int64).view(np.uint64)
    return within(planes ^ flip[:, None], count, radius)


def chains(values: np.ndarray, others: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius`` between two sets of values (or in one).

    A value reached already by the one that found it isn't linked to it again, so a set of
    near copies gives about as many links as it has values.
    """
    planes = bit_planes(others)
    group = {int(v): int(v) for v in np.concatenate([values, others])}

    def root(v: int) -> int:
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    links = []
    for v in values.tolist():
        for w in others[near(v, planes, len(others), radius)].tolist():
            a, b = root(v), root(w)
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((v, w))
    return links


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs of ``bits`` within ``radius``.

    Groups beyond ``TILE`` members are dealt into tiles, and every pair of tiles is compared
    in a task of its own.
    """
    if not 0 <= radius <= 2:
        raise ValueError("four quarters find pairs of at most two differing bits")
    quarters = [F.shiftrightunsigned("bits", QUARTER * i).bitwiseAND((1 << QUARTER) - 1) for i in range(4)]
    keys = [F.lit(n << 2 * QUARTER) + F.shiftleft(quarters[i], QUARTER) + quarters[j] for n, (i, j) in enumerate(combinations(range(4), 2))]
    keyed = distinct.select("bits", F.explode(F.array(*keys)).alias("key"))
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def found(last: bool) -> pa.RecordBatch:
            """Links of the held groups; rows are sorted, and the last group may go on."""
            rows = np.concatenate(held, axis=1)
            cuts = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1
            if not last:
                end = cuts[-1] if len(cuts) else 0
                held[:] = [rows[:, end:]]
                rows, cuts = rows[:, :end], cuts[:-1]
            starts = np.append(0, cuts) if rows.shape[1] else np.zeros(0, np.int64)
            sizes = np.diff(np.append(starts, rows.shape[1]))
            low, high, own, bits = *rows[1:4], rows[4].view(np.uint64)
            few = np.repeat(np.where((sizes <= SMALL) & (low[starts] == high[starts]), np.arange(len(sizes)), -1), sizes)
            pairs = []
            for step in range(1, SMALL):
                i = np.flatnonzero((few[step:] == few[:-step]) & (few[step:] >= 0))
                i = i[within(bit_planes(bits[i] ^ bits[i + step]), len(i), radius)]
                pairs.append(np.stack([bits[i], bits[i + step]], axis=1))
            for k in np.flatnonzero((sizes > SMALL) | (low[starts] != high[starts])):
                at = slice(starts[k], starts[k] + sizes[k])
                one, two = (bits[at][own[at] == side[starts[k]]] for side in (low, high))
                pairs.append(np.array(chains(one, two, radius), np.uint64).reshape(-1, 2))
            made = np.concatenate(pairs).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(made[:, 0]), pa.array(made[:, 1])], ["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            yield found(False)
        if held:
            yield found(True)

    dealt = dealt_pairs(keyed, "key", "bits", TILE)
    return dealt.select("key", "low", "high", "own", "bits").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits; a component has
    the smallest ``doc_id`` reachable. Null and empty texts have fingerprint 0 and link like
    any other. Repeated rows each give a row with the same component, an empty table gives
    none, other columns are ignored; rows without a ``doc_id`` link others but name no
    component unless nothing else does.
    """
    marked = stored(fingerprints(docs, shingle))
    classes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    reached = smallest_reachable(links(classes.select("bits"), radius)).withColumnRenamed("node", "bits")
    rooted = classes.join(reached, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of_bits = rooted.select("bits", "root").join(named, "root").select("bits", "component_id")
    return marked.join(of_bits, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
