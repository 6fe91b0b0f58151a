"""Training texts from conversations, one for each participant's point of view.

Each participant in turn is the assistant whose words are learned; all others are named
users. Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A rendered text holds the turns whose numbers fall in one stretch of this many, so one very
# long conversation becomes many rows instead of one.
PART_TURNS = 512
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
NARRATOR = "system"
NAMELESS = "unknown"


def _plain(text: Column) -> Column:
    """Text that can't be taken for a marker of the format."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Each conversation as seen by each participant.

    ``turns`` has ``conv_id``, ``turn`` (its number), ``role`` (who speaks) and ``text``. Returns
    ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text`` and ``learned``: the character
    spans (from ``start`` to before ``end``) of the speaker's words and their end markers.

    ``system`` turns frame the conversation for everyone and are nobody's view. A null role
    is the participant ``unknown``, a null text an empty one. Turns without a number come
    last, in a part of their own. Repeated rows are rendered once; different rows of the same
    number follow each other by role and text. Conversations with only system turns give no
    row, nor does an empty table; other columns are ignored.
    """
    role = F.coalesce(F.when(F.trim("role") != "", F.regexp_replace(F.trim("role"), r"\s+", "_")), F.lit(NAMELESS))
    part = F.coalesce(F.floor(F.col("turn") / part_turns).cast("long"), F.lit((1 << 62)))
    said = turns.select("conv_id", part.alias("part"), F.struct("turn", _plain(role).alias("role"), _plain(F.coalesce("text", F.lit(""))).alias("text")).alias("said"))
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("said")).alias("said"))
    speakers = turns.select("conv_id", _plain(role).alias("speaker")).distinct().where(F.col("speaker") != NARRATOR)
    views = parts.join(speakers.withColumnRenamed("conv_id", "in_conv"), F.col("conv_id").eqNullSafe(F.col("in_conv")))

    def head(s: Column) -> Column:
        name = F.when(s["role"] == F.col("speaker"), "assistant").when(s["role"] == NARRATOR, NARRATOR).otherwise(F.concat(F.lit("user name="), s["role"]))
        return F.concat(F.lit(OPEN), name, F.lit("\n"))

    pieces = F.transform("said", lambda s: F.struct(head(s).alias("head"), F.concat(s["text"], F.lit(CLOSE)).alias("body"), (s["role"] == F.col("speaker")).alias("own")))

    def advance(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(p["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return views.select("conv_id", "speaker", "part", F.size("said").alias("n_turns"), pieces.alias("p")).select(
        "conv_id", "speaker", "part", "n_turns",
        F.concat_ws("", F.transform("p", lambda p: F.concat(p["head"], p["body"]))).alias("text"),
        F.aggregate("p", nothing, advance, lambda done: done["spans"]).alias("learned"),
    )
