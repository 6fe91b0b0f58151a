"""What the corpus operators share: table access, stored intermediates, text slicing."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwork.session import ensure_workers_import, work_dir

# A table of at most this many narrow rows (tens of megabytes) may be broadcast.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_workers_import(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, cut from its lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, as compressed Parquet: for intermediates with a row for each line.

    The folder stays below the shared checkpoint folder, as readers of the result need it.
    """
    path = f"{work_dir(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sized(small: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``limit`` rows; a shuffle join else.

    ``small`` must hold narrow rows of bounded width. Pass ``rows`` where the count is known.
    """
    return F.broadcast(small) if (small.count() if rows is None else rows) <= limit else small


def dealt_pairs(members: DataFrame, key: str, member: str, tile: int, order: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``members`` so placed that every two of the same ``key`` meet in one task.

    Keys with a single row are left out. A key's rows are dealt by ``member`` into tiles of
    about ``tile``; cell (``low``, ``high``) holds two tiles, or one if they are equal, and
    ``own`` is a row's tile. Rows come sorted by key, cell and ``order``. ``members`` may bring
    the number of a key's rows as ``n``.
    """
    if "n" not in members.columns:
        members = members.join(members.groupBy(key).agg(F.count("*").alias("n")).where("n > 1"), key)
    tiles = F.ceil(F.col("n") / tile).cast("int")
    tiled = members.withColumn("tiles", tiles).withColumn("own", F.pmod(F.xxhash64(member), F.col("tiles")).cast("int"))
    met = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    cells = met.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("n", "tiles", "other")
    return cells.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", *order)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_TOKENIZERS: dict[int, object] = {}


def load_tokenizer(content: str):
    """The tokenizer of a file's content, parsed once per Python worker."""
    key = hash(content)
    if key not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        made = Tokenizer.from_str(content)
        made.no_truncation()
        made.no_padding()
        _TOKENIZERS[key] = made
    return _TOKENIZERS[key]


_BREAK = re.compile(r" (?=\S)")
_RUN = re.compile(r" (?=\s|\Z)")


def blocks(text: str, size: int = 1 << 20) -> Iterator[str]:
    """``text`` in consecutive parts of about ``size`` characters.

    Each part but the first starts with a space that a non-space follows, so no word is cut
    and both tokenizers treat the parts as they treat the whole. Bounds the memory that one
    very long text takes.
    """
    at = 0
    while len(text) - at > size:
        cut = _BREAK.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


# A comma or full stop before a space that does not follow a letter or digit directly.
_LOOSE = re.compile(r"[\W_][.,] ")


def plain_stops(text: str) -> bool:
    """True if each comma and full stop before a space ends a word.

    Both tokenizers then treat it as a piece of its own, so it can be split off exactly,
    which leaves far fewer distinct chunks.
    """
    return not _LOOSE.search(text)


def spaced_chunks(text: str) -> list[str]:
    """``text`` cut before every space that a non-space follows; the spaces are dropped.

    The first chunk had no space before it, all others had one.
    """
    return _BREAK.split(text) if _RUN.search(text) else text.split(" ")
