"""MinHash fingerprints of documents, and near copies found through their bands.

A text's shingles of five words are hashed once; many universal hash functions then give
each shingle as many values, and the fingerprint keeps the low byte of each function's
smallest. The share of equal bytes, less chance hits, estimates the Jaccard similarity.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.llm.common import dealt_pairs, sized, stored, written
from brickwork.llm.components import smallest_reachable
from brickwork.llm.shingles import mixed, parts, shingle_hashes, similar

SHINGLE = 5
FUNCTIONS = 256
BAND = 8
SIMILAR = 0.8
# Texts of one band that a task verifies together.
TILE = 256
_PIECE = 2_048


@cache
def _universal(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20_011)
    return rng.integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 1 << 32, n, dtype=np.uint32)


def signature(hashes: np.ndarray, functions: int = FUNCTIONS) -> np.ndarray:
    """The smallest value of each hash function; all ones for no shingles."""
    factor, shift = _universal(functions)
    least = np.full(functions, ~np.uint32(0))
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(x), _PIECE):
        np.minimum(least, (x[at : at + _PIECE, None] * factor + shift).min(axis=0), out=least)
    return least


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``FUNCTIONS`` bytes for each text."""
    found = np.zeros((len(texts), FUNCTIONS), np.uint8)
    cut = [(k, part) for k, t in enumerate(texts) for part in parts(t.encode(), SHINGLE)]
    hashes, n = shingle_hashes([p for _, p in cut], SHINGLE)
    ends = np.cumsum(n)
    least: dict[int, np.ndarray] = {}
    for (k, _), a, b in zip(cut, ends - n, ends, strict=True):
        own = signature(hashes[a:b])
        least[k] = np.minimum(least[k], own) if k in least else own
    for k, own in least.items():
        found[k] = own & np.uint32(0xFF)
    return found


def likeness(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of fingerprints, row by row."""
    chance = 1 / 256
    return np.clip(((one == two).mean(axis=-1) - chance) / (1 - chance), 0, 1)


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` dealt by ranges of ``doc_id``, each range followed by the next one's first row.

    Rows come sorted by ``range``, ``ahead`` and id, so that a task meets each document's
    successor right after it. The bounds are quantiles of the ids, one for each partition;
    the text is shuffled once, compressed, as ``packed``.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key")
    ids = docs.select(key)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([zlib.compress((t or "").encode(), 1) for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "key", "tie")), packed], ["doc_id", "key", "tie", "packed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", key, F.xxhash64("text").alias("tie"), "text").mapInArrow(pack, f"doc_id {kind}, key long, tie long, packed binary")
    bounds = sorted(set(ids.agg(F.percentile_approx("key", [i / n for i in range(1, n)] or [0.5], 10_000)).first()[0] or []))
    own = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col("key"))) if len(bounds) else F.lit(0)
    own = own if len(bounds) < 64 else _bucket(bounds)
    heads = sorted((r["range"], r["key"]) for r in ids.groupBy(own.alias("range")).agg(F.min("key").alias("key")).collect())
    ahead = [(key, heads[i - 1][0]) for i, (_, key) in enumerate(heads)]
    first = F.broadcast(spark.createDataFrame(ahead, "key long, before int"))
    homes = F.filter(F.array(F.struct(own.alias("range"), F.lit(False).alias("ahead")), F.struct(F.col("before").alias("range"), F.lit(True).alias("ahead"))), lambda h: h["range"].isNotNull())
    dealt = keyed.join(first, "key", "left").select("doc_id", "packed", "tie", "key", F.explode(homes).alias("home")).select("doc_id", "packed", "tie", "key", "home.*")
    return dealt.repartition(n, "range").sortWithinPartitions("range", "ahead", "key", "tie")


def _bucket(bounds: list[int]):
    """``width_bucket`` of ``key`` for many bounds: a binary search as nested conditions."""

    def search(low: int, high: int):
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(F.col("key") < bounds[mid], search(low, mid)).otherwise(search(mid + 1, high))

    return search(0, len(bounds))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited text replaces the last half of the code points (rounded down) by as many first
    ones, or all, of the next document by ``doc_id``; the last document is followed by the
    first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the fingerprint to the edited text's
    (``near_edited``) and to the next document's (``near_next``). A null text counts as empty;
    texts without words are alike. Rows with equal ids follow each other by the hash of their
    texts, null ids come first. An empty table gives no row, other columns are ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in batches:
            # In small runs, as a batch holds its texts three times.
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pydict()
                texts = [zlib.decompress(t).decode() for t in rows["packed"]]
                own = fingerprints(texts)
                pairs = []
                for i, text in enumerate(texts):
                    if held is not None:
                        pairs.append((*held, text, own[i]))
                    held = None if rows["ahead"][i] else (rows["doc_id"][i], text, own[i])
                if not pairs:
                    continue
                ids, texts, prints, following, next_prints = zip(*pairs, strict=True)
                edited = [t[: len(t) - len(t) // 2] + f[: len(t) // 2] for t, f in zip(texts, following, strict=True)]
                prints, next_prints, edited_prints = np.stack(prints), np.stack(next_prints), fingerprints(edited)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids, batch.schema.field("doc_id").type),
                    "n_chars": pa.array(map(len, texts), pa.int64()),
                    "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edited],
                    "fingerprint": [p.tobytes().hex() for p in prints],
                    "edited_fingerprint": [p.tobytes().hex() for p in edited_prints],
                    "near_edited": likeness(prints, edited_prints),
                    "near_next": likeness(prints, next_prints),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_next(docs).select("doc_id", "packed", "ahead").mapInArrow(
        compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def _meeting(marked: DataFrame) -> DataFrame:
    """``band`` and ``text_hash`` of all texts that share a band with a different text.

    Bands travel packed into arrays, one for each part of the hash space that a block of texts
    touches, and leave out repeated texts, so that their shuffle stays small. A band is cut to
    32 bits within its part; the few that then meet by chance are told apart by the comparison.
    """
    count = max(int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions")), 32)

    def distinct(part: np.ndarray, band: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((text, band, part))
        part, band, text = part[order], band[order], text[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (part[1:] != part[:-1]) | (band[1:] != band[:-1]) | (text[1:] != text[:-1])
        return part[fresh], band[fresh], text[fresh]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            bands = np.concatenate([b for b, _ in held]).view(np.uint64)
            part, band, text = distinct((bands % np.uint64(count)).astype(np.int32), (bands // np.uint64(count)).astype(np.uint32), np.concatenate([t for _, t in held]))
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            runs = list(zip(edges[:-1], edges[1:], strict=True))
            held.clear()
            return pa.RecordBatch.from_pydict({"part": part[edges[:-1]], "bands": [band[a:b].tobytes() for a, b in runs], "texts": [text[a:b].tobytes() for a, b in runs]})

        for batch in batches:
            if batch.num_rows:
                bands = batch.column("bands").flatten().to_numpy()
                held.append((bands, np.repeat(batch.column("text_hash").to_numpy(), len(bands) // batch.num_rows)))
            if sum(len(b) for b, _ in held) > 1 << 20:
                yield packed()
        if held:
            yield packed()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = None, []

        def met() -> pa.RecordBatch:
            band, text = (np.concatenate([np.frombuffer(h[k], t) for h in held]) for k, t in ((0, np.uint32), (1, np.int64)))
            part, band, text = distinct(np.full(len(band), own, np.int64), band, text)
            same = np.concatenate([[False], band[1:] == band[:-1], [False]])
            several = same[1:] | same[:-1]
            return pa.RecordBatch.from_pydict({"band": (part << 32 | band)[several], "text_hash": text[several]})

        for batch in batches:
            for part, bands, texts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != own and held:
                    yield met()
                    held = []
                own = part
                held.append((bands, texts))
        if held:
            yield met()

    parts = marked.select("text_hash", "bands").mapInArrow(pack, "part int, bands binary, texts binary")
    return parts.repartition("part").sortWithinPartitions("part").mapInArrow(meet, "band long, text_hash long")


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs``: the smallest id among its near copies.

    Fingerprints are cut into bands of eight functions. Different texts that agree in a band
    meet in Spark, where their whole shingle sets are compared; those with a similarity of at
    least 0.8 link, and linked texts form a class. A pair of exactly 0.8 meets with a
    probability above 0.99. Equal texts always share a class, null counts as empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(FUNCTIONS // BAND, dtype=np.uint64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                bands = mixed(mixed(fingerprints(rows.column("text").to_pylist()).view("<u8")) + numbers).view(np.int64)
                offsets = pa.array(np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_hash"), pa.ListArray.from_arrays(offsets, pa.array(bands.ravel()))], ["doc_id", "text_hash", "bands"])

    marked = written(texts.mapInArrow(cut, f"doc_id {kind}, text_hash long, bands array<long>"))
    members = written(_meeting(marked))
    # Bands with the same texts would only repeat the comparison.
    alike = members.groupBy("band").agg(F.sum(F.col("text_hash").cast("decimal(38,0)")).alias("texts"), F.count("*").alias("rows"))
    chosen = stored(alike.groupBy("texts", "rows").agg(F.min("band").alias("band")).select("band"))
    members = stored(members.join(sized(chosen), "band"))

    firsts = marked.groupBy("text_hash").agg(F.min("doc_id").alias("first"))
    wanted = stored(members.select("text_hash").distinct().join(firsts, "text_hash"))
    # One row of each text is read again.
    read = texts.join(sized(wanted), "text_hash").where(F.col("doc_id").eqNullSafe(F.col("first"))).select("text_hash", "text").dropDuplicates(["text_hash"])

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Half a hash tells the shingles of two texts apart and takes half the room.
                own = np.unique(np.concatenate([shingle_hashes([p], SHINGLE)[0] >> np.uint64(32) for p in parts(text.encode(), SHINGLE)]).astype(np.uint32))
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([own.view(np.int32)], pa.list_(pa.int32()))], ["text_hash", "shingles"])

    sets = written(read.mapInArrow(shingled, "text_hash long, shingles array<int>"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []

        def links() -> pa.RecordBatch:
            a = b = np.zeros(0, np.int64)
            if len(held) > 1:
                match = np.tril(similar([s for _, s in held], SIMILAR), -1)
                # Links between texts that others connect already are left out.
                names = np.array([name for name, _ in held])
                i, j = np.nonzero(match)
                root = np.arange(len(held))
                keep = []
                for k, (x, y) in enumerate(zip(i.tolist(), j.tolist(), strict=True)):
                    if root[x] != root[y]:
                        root[root == root[x]] = root[y]
                        keep.append(k)
                a, b = names[i[keep]], names[j[keep]]
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True)
            for (band, low, high, name), shingles in zip(keys, batch.column(4), strict=True):
                if cell != (band, low, high):
                    yield links()
                    cell, held = (band, low, high), []
                held.append((name, shingles.values.to_numpy()))
        yield links()

    dealt = dealt_pairs(members.join(sets, "text_hash"), "band", "text_hash", TILE)
    found = dealt.select("band", "low", "high", "text_hash", "shingles").mapInArrow(verify, "a long, b long")
    reached = smallest_reachable(found).withColumnRenamed("node", "text_hash")
    rooted = firsts.join(reached, "text_hash", "left").withColumn("root", F.coalesce("root", "text_hash"))
    classes = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("class_id")), "root").select("text_hash", "class_id")
    return marked.select("doc_id", "text_hash").join(classes, "text_hash").select("doc_id", "class_id")
