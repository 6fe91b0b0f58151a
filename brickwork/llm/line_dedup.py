"""Removal of lines that repeat an earlier line, exactly or nearly, anywhere in the corpus.

An exact set-similarity join over lines. A line's tokens are its shingles of five words. All
lines order their tokens by rarity; two lines with a Jaccard similarity of at least 0.8 then
share one of their first few tokens, so only those are shuffled. Tokens that one line alone
has are dropped at once, and so are pairs that share too few of them. Whole sets are read
again for the lines left and verified. Where many lines share a token, no pairs are made:
their sets meet in tiles, and matrix products count what they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.llm.common import dealt_pairs, sized, stored, written
from brickwork.llm.shingles import mixed, shingle_hashes, similar

SHINGLE = 5
SIMILAR = 0.8
# Lines of fewer words repeat by chance.
LEAST_WORDS = 5
# Token frequencies are counted by the top bits of the hash, so their table has a fixed size.
FREQUENCY_BITS = 16
TILE = 1_024
# A token that more sets have is crowded.
FEW = 16
# So many token sets are remembered by each task that reads lines.
REMEMBERED = 1 << 16
_BYTES = 1 << 18


def _low_bits(n: int) -> np.uint64:
    return np.uint64((1 << n) - 1)


def frequency_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each token class by its number of tokens over all texts, rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for texts in _runs(batch.column(0).to_pylist()):
                lines = [x for t in texts for x in t.encode().split(b"\n")]
                total += np.bincount(shingle_hashes(lines, SHINGLE)[0] >> np.uint64(64 - FREQUENCY_BITS), minlength=len(total))
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["class", "n"])

    total = np.zeros(1 << FREQUENCY_BITS, np.int64)
    for r in docs.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect():
        total[r["class"]] = r["n"]
    ranks = np.empty(len(total), np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(len(total), dtype=np.uint64)
    return ranks


def _runs(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive texts of about ``_BYTES`` together."""
    run, held = [], 0
    for t in texts:
        run.append(t or "")
        held += len(run[-1])
        if held > _BYTES:
            yield run
            run, held = [], 0
    if run:
        yield run


def token_sets(lines: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct tokens in the common order, line after line, and their number.

    A token is its class's frequency rank followed by the rest of its hash, which keeps it as
    distinct as the hash and puts rare ones first.
    """
    hashes, n = shingle_hashes(lines, SHINGLE)
    rest = np.uint64(64 - FREQUENCY_BITS)
    tokens = ranks[hashes >> rest] << rest | hashes & _low_bits(64 - FREQUENCY_BITS)
    line = np.repeat(np.arange(len(lines), dtype=np.uint64), n)
    bits = np.uint64(max(1, len(lines).bit_length()))
    order = np.argsort(line << (np.uint64(64) - bits) | tokens >> bits)
    tokens, line = tokens[order], line[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])
    return tokens[new], np.bincount(line[new].astype(np.int64), minlength=len(lines))


def unseen(whole: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Whether each set comes for the first time, as far as ``seen`` remembers; updates it.

    ``seen`` holds the latest set of each slot, so its size is fixed. A set may be forgotten
    and count as new again, but a new one never counts as seen.
    """
    new = np.zeros(len(whole), bool)
    new[np.unique(whole, return_index=True)[1]] = True
    slot = whole & (len(seen) - 1)
    new &= seen[slot] != whole
    seen[slot] = whole
    return new


def read_lines(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_hash``, ``line`` (its number), ``whole`` (hash of its token set),
    ``size`` and ``prefix`` of every line with enough words.

    A line that a task has just seen gets an empty prefix, so one that much of the corpus
    repeats doesn't send every occurrence to the tasks of its tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # No slot starts with a set that belongs there.
        seen = ~np.arange(REMEMBERED)
        for batch in batches:
            at = 0
            for texts in _runs(batch.column("text").to_pylist()):
                split = [t.encode().split(b"\n") for t in texts]
                lines = [x for s in split for x in s]
                sizes = np.fromiter(map(len, split), np.int64, len(split))
                number = np.arange(len(lines)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                tokens, n = token_sets(lines, shared.value)
                ends = np.cumsum(n)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(tokens), dtype=np.uint64)])
                whole = mixed(sums[ends] - sums[ends - n] + n.astype(np.uint64)).view(np.int64)
                # Sets of fewer than four tokens resemble only equal ones.
                first = np.where(n > 3, n - np.ceil(SIMILAR * n - 1e-9).astype(np.int64) + 1, 0)
                own = np.flatnonzero([len(x.split(None, LEAST_WORDS)) >= LEAST_WORDS for x in lines])
                starts, first = (ends - n)[own], np.where(unseen(whole[own], seen), first[own], 0)
                offsets = np.append(0, np.cumsum(first))
                pick = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], first)
                rows = pa.array(np.repeat(np.arange(at, at + len(texts)), sizes)[own])
                at += len(texts)
                prefix = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens[pick].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), pa.array(number[own].astype(np.int32)), pa.array(whole[own]), pa.array(n[own].astype(np.int32)), prefix],
                    ["doc_id", "text_hash", "line", "whole", "size", "prefix"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return keyed.mapInArrow(read, f"doc_id {kind}, text_hash long, line int, whole long, size int, prefix array<long>")


def shared_tokens(lines: DataFrame) -> DataFrame:
    """``token``, ``whole``, ``size``, ``place`` of prefix tokens that ``n`` different sets have."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), np.int64)
        for batch in [*batches, None]:
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            # One row of each of a token's sets is enough.
            new = np.ones(held.shape[1], bool)
            new[1:] = (held[:2, 1:] != held[:2, :-1]).any(axis=0)
            held = held[:, new]
            # The last token may go on in the next batch.
            done = held.shape[1] if batch is None or not held.shape[1] else np.searchsorted(held[0], held[0, -1])
            ready, held = held[:, :done], held[:, done:]
            _, at, n = np.unique(ready[0], return_inverse=True, return_counts=True)
            ready = np.concatenate([ready, n[at][None]])[:, n[at] > 1]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, ready)), ["token", "whole", "size", "place", "n"])

    tokens = lines.select("whole", "size", F.posexplode("prefix").alias("place", "token")).select("token", "whole", "size", "place")
    return tokens.repartition("token").sortWithinPartitions("token", "whole").mapInArrow(keep, "token long, whole long, size long, place long, n long")


def read_sets(docs: DataFrame, wanted: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``whole`` and ``tokens`` of the lines in ``wanted``, read from their texts.

    A set comes once, however many rows repeat its document: it must not meet itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    by_text = stored(wanted.groupBy(F.col("first.doc_id").alias("in_doc"), F.col("first.text_hash").alias("in_text")).agg(F.collect_set(F.struct("first.line", "whole")).alias("lines")))
    same = docs["doc_id"].eqNullSafe(F.col("in_doc")) & (F.xxhash64(docs["text"]) == F.col("in_text"))
    texts = docs.select("doc_id", "text").join(sized(by_text, wanted.count()), same).select("text", "lines")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128).to_pydict()
                lines, names = [], []
                for text, wanted in zip(part["text"], part["lines"], strict=True):
                    split = text.encode().split(b"\n")
                    lines += [split[w["line"]] for w in wanted]
                    names += [w["whole"] for w in wanted]
                tokens, n = token_sets(lines, shared.value)
                sets = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)).astype(np.int32)), pa.array(tokens.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), sets], ["whole", "tokens"])

    return texts.mapInArrow(read, "whole long, tokens array<long>").dropDuplicates(["whole"])


def fitting(size: np.ndarray, place: np.ndarray, i: np.ndarray, j: np.ndarray | int) -> np.ndarray:
    """Whether sets i and j, which share the token at ``place``, can be similar enough.

    Their sizes must be close, and before and after that token they must have enough in common.
    """
    most = np.minimum(place[i], place[j]) + np.minimum(size[i] - place[i], size[j] - place[j])
    close = np.minimum(size[i], size[j]) >= SIMILAR * np.maximum(size[i], size[j]) - 1e-9
    return close & (most >= SIMILAR / (1 + SIMILAR) * (size[i] + size[j]) - 1e-9)


def candidates(members: DataFrame) -> DataFrame:
    """Pairs of sets that may match, for tokens that few sets have.

    Returns ``later``, ``earlier``, ``common`` (tokens that gave this pair) and ``needed``
    (prefix tokens that two similar sets of these sizes share at least).
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), np.int64)
        for batch in [*batches, None]:
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            # The last token may go on in the next batch.
            end = held.shape[1] if batch is None or not held.shape[1] else np.flatnonzero(held[0] != held[0, -1])[-1:].sum() + (held[0] != held[0, -1]).any()
            (token, whole, size, place), held = held[:, :end], held[:, end:]
            later, earlier = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for step in range(1, min(FEW, end)):
                i = np.flatnonzero(token[step:] == token[:-step])
                later.append(i + step)
                earlier.append(i)
            j, i = np.concatenate(later), np.concatenate(earlier)
            fit = fitting(size, place, i, j)
            j, i = j[fit], i[fit]
            overlap = np.ceil(SIMILAR / (1 + SIMILAR) * (size[i] + size[j]) - 1e-9)
            needed = np.maximum(1, overlap - np.ceil(SIMILAR * np.maximum(size[i], size[j]) - 1e-9) + 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(whole[j]), pa.array(whole[i]), pa.array(needed)], ["later", "earlier", "needed"])

    dealt = members.repartition("token").sortWithinPartitions("token", "first")
    found = dealt.select("token", "whole", "size", "place").mapInArrow(pair, "later long, earlier long, needed long")
    return found.groupBy("later", "earlier").agg(F.count("*").alias("common"), F.max("needed").alias("needed"))


def matching(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``whole`` of the later sets of ``pairs`` that really match the earlier one."""
    one, two = (sets.select(F.col("whole").alias(side), F.col("tokens").alias(f"{side}_tokens")) for side in ("later", "earlier"))
    common = F.size(F.array_intersect("later_tokens", "earlier_tokens"))
    enough = common >= SIMILAR / (1 + SIMILAR) * (F.size("later_tokens") + F.size("earlier_tokens")) - 1e-9
    return pairs.select("later", "earlier").join(one, "later").join(two, "earlier").where(enough).select(F.col("later").alias("whole"))


def later_matches(sets: list[np.ndarray], tiles: np.ndarray | None) -> np.ndarray:
    """Positions of the sets that an earlier one matches; only across ``tiles`` if given."""
    match = similar(sets, SIMILAR)
    if tiles is not None:
        match &= tiles[:, None] != tiles
    return np.flatnonzero(np.tril(match, -1).any(axis=1))


def crowded_matches(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``whole`` of the sets that an earlier one with the same crowded token matches."""
    # Tokens with the same sets would only repeat the comparison.
    alike = members.groupBy("token").agg(F.sum(F.xxhash64("whole").cast("decimal(38,0)")).alias("sets"), F.count("*").alias("rows"))
    chosen = stored(alike.groupBy("sets", "rows").agg(F.min("token").alias("token")).select("token"))
    placed = members.join(sized(chosen), "token").join(sets, "whole")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []

        def found() -> pa.RecordBatch:
            names = []
            if len(held) > 1:
                tiles = np.array([own for own, _, _ in held]) if cell[1] != cell[2] else None
                names = [held[k][1] for k in later_matches([t for _, _, t in held], tiles)]
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int64())], ["whole"])

        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True)
            for (token, low, high, own, whole), tokens in zip(keys, batch.column(5), strict=True):
                if cell != (token, low, high):
                    yield found()
                    cell, held = (token, low, high), []
                held.append((own, whole, tokens.values.to_numpy()))
        yield found()

    dealt = dealt_pairs(placed, "token", "whole", TILE, ("first",))
    return dealt.select("token", "low", "high", "own", "whole", "tokens").mapInArrow(compare, "whole long")


def near_repeats(lines: DataFrame, firsts: DataFrame, docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``whole`` of the token sets that a similar set precedes."""
    members = written(shared_tokens(lines).join(firsts.select("whole", "first"), "whole"))
    crowded = members.where(F.col("n") > FEW)
    crowd = stored(crowded.select("whole").distinct())
    pairs = candidates(members.where(F.col("n") <= FEW))
    # All tokens that a set without a crowded one shares have been counted.
    pairs = pairs.join(sized(crowd.select(F.col("whole").alias("later"), F.lit(True).alias("crowded"))), "later", "left")
    pairs = stored(pairs.where("crowded OR common >= needed").select("later", "earlier"))
    wanted = stored(pairs.select("later").union(pairs.select("earlier")).union(crowd).distinct().withColumnRenamed("later", "whole"))
    sets = written(read_sets(docs, firsts.join(wanted, "whole").select("whole", "first"), ranks))
    return matching(pairs, sets).union(crowded_matches(crowded, sets)).distinct()


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``repeats``, the sorted numbers of lines to remove.

    A line goes if an earlier one, by document id and place, has the same token set or one
    with a similarity of at least 0.8, whether or not that one goes too. Lines of fewer than
    five words stay. Rows that repeat both id and text count as one.
    """
    ranks = frequency_ranks(docs)
    lines = written(read_lines(docs, ranks))
    place = F.struct("doc_id", "text_hash", "line")
    firsts = written(lines.groupBy("whole").agg(F.min(place).alias("first"), F.max(place).alias("last")))
    near = near_repeats(lines, firsts, docs, ranks).withColumn("near", F.lit(True))
    again = stored(firsts.join(near, "whole", "left").where("near OR first <> last").select("whole", "first", "near"))
    repeats = lines.select("doc_id", "text_hash", "line", "whole").join(sized(again), "whole").where(F.col("near").isNotNull() | (place != F.col("first")))
    return repeats.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("line")).alias("repeats"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines in ``text``, and ``n_removed``, how many went.

    Every row stays, though its text may end up empty; null texts and other columns stay as
    they are. An empty table stays empty.
    """
    found = stored(find_repeats(docs).select(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text"), "repeats"))
    same = docs["doc_id"].eqNullSafe(found["in_doc"]) & (F.xxhash64(docs["text"]) == found["in_text"])
    joined = docs.join(sized(found, limit=500_000), same, "left")
    kept = F.element_at(
        F.transform(
            F.array(F.split(docs["text"], "\n")),
            lambda lines: F.concat_ws("\n", F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), found["repeats"]), lambda i: F.get(lines, i))),
        ),
        1,
    )
    text = F.when(found["repeats"].isNull(), docs["text"]).otherwise(kept)
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns], F.coalesce(F.size(found["repeats"]), F.lit(0)).alias("n_removed"))
