"""Token counts by a two-tier lookup of pre-token lengths.

Byte-level BPE never joins bytes across a space that starts a word, so a text's token count
is the sum of the counts of its space-led chunks. One pass over all texts finds the chunks
that are frequent in each task; their token counts form a table of bounded size that every
worker gets. Chunks outside it are encoded once and kept in a worker's own bounded cache.
No chunk is ever shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.llm.common import blocks, load_tokenizer, plain_stops, spaced_chunks, tokenizer_json

# Each task proposes this many chunks, and the table keeps the most frequent of them.
TASK_CHUNKS = 4_096
TABLE_CHUNKS = 65_536
# Longer chunks are rare and would unbound the table's size.
CHUNK_CHARS = 48
WORKER_CHUNKS = 400_000


def _without_stops(part: str) -> tuple[str, int]:
    """``part`` without the commas and full stops that are tokens of their own; their number."""
    if not plain_stops(part):
        return part, 0
    return part.replace(", ", " ").replace(". ", " "), part.count(", ") + part.count(". ")


def frequent_chunks(docs: DataFrame) -> list[str]:
    """The most frequent space-led chunks over all texts, without their space."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for part in blocks(text or ""):
                    seen.update(spaced_chunks(_without_stops(part)[0])[1:])
                if len(seen) > WORKER_CHUNKS:  # keeps the state small; only speed depends on it
                    seen = Counter(dict(seen.most_common(WORKER_CHUNKS // 4)))
        top = [(k, n) for k, n in seen.most_common(TASK_CHUNKS) if len(k) <= CHUNK_CHARS and n > 1]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["chunk", "n"])

    found = docs.select("text").mapInArrow(count, "chunk string, n long")
    ranked = found.groupBy("chunk").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "chunk").limit(TABLE_CHUNKS)
    return [r.chunk for r in ranked.collect()]


def count_tokens(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    Counts equal the tokenizer's own on the whole text, without special tokens added. A null
    text counts as empty: 0 bytes and 0 tokens. Repeated rows each give a row, an empty table
    gives none, other columns are ignored. ``tokenizer`` must be a byte-level BPE file.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(tokenizer_json(tokenizer, folder))
    chunks = frequent_chunks(docs)
    encoded = load_tokenizer(content.value).encode_batch([f" {c}" for c in chunks], add_special_tokens=False)
    table = spark.sparkContext.broadcast({c: len(e.ids) for c, e in zip(chunks, encoded, strict=True)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(content.value).encode_batch_fast
        known = dict(table.value)

        def tokens(text: str) -> int:
            total = 0
            for i, part in enumerate(blocks(text)):
                part, stops = _without_stops(part)
                total += stops
                led = spaced_chunks(part)
                head = led[0]
                del led[0]
                if i == 0 and head:
                    total += len(encode([head], add_special_tokens=False)[0].ids)
                try:
                    total += sum(map(known.__getitem__, led))
                except KeyError:
                    missing = [c for c in set(led) if c not in known]
                    if len(known) + len(missing) > WORKER_CHUNKS + len(table.value):
                        known.clear()
                        known.update(table.value)
                        missing = [c for c in set(led) if c not in known]
                    found = encode([f" {c}" for c in missing], add_special_tokens=False)
                    known.update((c, len(e.ids)) for c, e in zip(missing, found, strict=True))
                    total += sum(map(known.__getitem__, led))
            return total

        for batch in batches:
            n = pa.array([tokens(t) if t else 0 for t in batch.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
