"""Benchmark decontamination with DataFrame expressions only.

Every benchmark item is a set of windows of consecutive words. Document words are hashed, each
window position gets one hash, and a hash join with the benchmark's windows (broadcast while
they are few) finds the hits. Rows of that join hold a place and a hash, never the text; only
documents with a hit are read again, to compare the words. One further hash that always
matches brings every document through the same join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickwork.llm.common import sized, stored

WINDOW = 10
# Outside words: everything in ASCII but digits and letters.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ALWAYS = 0


def words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(lowered, _GAP + "+"), lambda w: w != "")


def _window_hashes(hashes: Column, length: int) -> Column:
    """One hash for each run of ``length`` word hashes."""
    runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - length), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(length)]))
    return F.when(F.size(hashes) >= length, runs).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows: ``hash``, ``length``, ``window`` (joined words), ``items`` that have it.

    An item of fewer words than a window is one window; items without words or id have none.
    """
    split = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0)))
    cut = split.select("item", "w", F.explode(starts).alias("at")).select("item", F.slice("w", F.col("at") + 1, F.lit(window)).alias("w"))
    hashed = F.expr(f"CASE size(h) {' '.join(f'WHEN {n} THEN xxhash64({", ".join(f'h[{k}]' for k in range(n))})' for n in range(1, window + 1))} END")
    cut = cut.select("item", F.size("w").alias("length"), F.concat_ws(" ", "w").alias("window"), F.transform("w", lambda w: F.xxhash64(w)).alias("h"))
    return cut.select("item", "length", "window", hashed.alias("hash")).groupBy("hash", "length", "window").agg(F.array_sort(F.collect_set("item")).alias("items"))


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where benchmark windows occur in each document.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (first word and number of words
    of each occurrence, sorted) and ``items`` (ids as strings, sorted). Rows that repeat both
    id and text give one row. An empty benchmark hits nothing; other columns are ignored.
    """
    windows = stored(benchmark_windows(benchmark, window))
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most ``window`` numbers
    count = windows.count()
    always = windows.sparkSession.range(1).select(F.lit(_ALWAYS).cast("long").alias("hash"), F.lit(0).alias("length"), F.lit("").alias("window"), F.lit(None).cast("array<string>").alias("items"))

    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("h"))
    # Hashes of all windows of the first length, then of the next, then the one for all.
    at = [_window_hashes(F.col("h"), n) for n in lengths]
    placed = split.select("doc_id", "text_hash", F.size("h").alias("n_words"), F.posexplode(F.concat(*at, F.array(F.lit(_ALWAYS).cast("long")))).alias("place", "hash"))
    start, before = F.lit(None).cast("int"), F.lit(0)
    for n in lengths:
        start = F.when(F.col("length") == n, F.col("place") - before).otherwise(start)
        before = before + F.greatest(F.col("n_words") - n + 1, F.lit(0))
    hits = placed.join(sized(windows.unionByName(always), count), "hash").where((F.col("length") > 0) | (F.col("place") == before))
    hit = F.when(F.col("length") > 0, F.struct(start.alias("start"), "length", "window", "items"))
    found = stored(hits.select("doc_id", "text_hash", "n_words", hit.alias("hit")).groupBy("doc_id", "text_hash", "n_words").agg(F.collect_set("hit").alias("hits")))

    # Hashes may agree by chance, so the words of the hit documents are compared.
    likely = found.where(F.size("hits") > 0).select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_text"), "hits")
    texts = docs.select("doc_id", "text").join(sized(likely, limit=50_000), F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("hit_text")))

    def same(w: Column) -> Column:
        return F.filter("hits", lambda h: F.array_join(F.slice(w, h["start"] + 1, h["length"]), " ") == h["window"])

    # The one-element transform keeps the split from being repeated for each hit.
    real = texts.select("hit_id", "hit_text", F.element_at(F.transform(F.array(words(F.col("text"))), same), 1).alias("real")).dropDuplicates(["hit_id", "hit_text"])
    real = real.select(
        "hit_id", "hit_text",
        F.array_sort(F.array_distinct(F.transform("real", lambda h: F.struct(h["start"].alias("start"), h["length"].alias("length"))))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("real", lambda h: h["items"])))).alias("items"),
    )
    joined = found.join(sized(stored(real), limit=200_000), found["doc_id"].eqNullSafe(F.col("hit_id")) & (found["text_hash"] == F.col("hit_text")), "left")
    nothing = {"spans": "array<struct<start:int,length:int>>", "items": "array<string>"}
    return joined.select("doc_id", "text_hash", "n_words", *[F.coalesce(F.col(c), F.array().cast(kind)).alias(c) for c, kind in nothing.items()])


def merged_spans(spans: Column) -> Column:
    """Sorted spans joined where they overlap or touch: arrays of ``start`` and ``end``."""

    def add(done: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        last = F.element_at(done, -1)
        one = F.array(F.struct(s["start"].alias("start"), end.alias("end")))
        joined = F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], end).alias("end")))
        return F.when(F.size(done) == 0, one).when(last["end"] >= s["start"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), joined)).otherwise(F.concat(done, one))

    return F.aggregate(spans, F.array().cast("array<struct<start:int,end:int>>"), add)


def words_hit(spans: Column) -> Column:
    """How many words lie in any of the sorted spans."""

    def add(done: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        fresh = F.greatest(end - F.greatest(s["start"], done["end"]), F.lit(0))
        return F.struct((done["n"] + fresh).alias("n"), F.greatest(done["end"], end).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda done: done["n"])


def remove_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, drop_share: float = 1.0) -> DataFrame:
    """``docs`` without the passages that occur in the benchmark.

    Hit words go together with the gap after each. A document with at least ``drop_share`` of
    its words hit goes as a whole. Clean documents, null texts and all columns stay as they
    are.
    """
    hit = find_hits(docs, benchmark, window).where(F.size("spans") > 0)
    hit = stored(hit.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_text"), merged_spans(F.col("spans")).alias("hit_spans"), (words_hit(F.col("spans")) >= drop_share * F.col("n_words")).alias("hit_all")))
    joined = docs.join(sized(hit, limit=200_000), docs["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(docs["text"]) == hit["hit_text"]), "left")
    # One piece for each word with the gap behind it, after the gap before the first word.
    pieces = F.split(F.concat(F.lit(" "), docs["text"]), f"(?<={_GAP})(?={_LETTER})")
    starts = F.concat(F.array(F.lit(-1)), F.transform(hit["hit_spans"], lambda s: s["end"]))
    ends = F.concat(F.transform(hit["hit_spans"], lambda s: s["start"]), F.array(F.lit(1 << 30)))

    def kept(pieces: Column) -> Column:
        return F.concat_ws("", F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(pieces, a + 2, b - a))))

    # The one-element transform keeps the split from being repeated for each span.
    cut = F.substring(F.element_at(F.transform(F.array(pieces), kept), 1), 2, 1 << 30)
    text = F.when(hit["hit_id"].isNull() & hit["hit_text"].isNull(), docs["text"]).otherwise(cut)
    return joined.where(hit["hit_all"].isNull() | ~hit["hit_all"]).select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
