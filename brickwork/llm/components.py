"""Connected components of a graph of links, by repeated star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.llm.common import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node ties its larger neighbours to its
    smallest neighbour, then each ties its smaller ones. The number of rounds grows with the
    logarithm of the longest chain. Nodes are only ever grouped for a minimum, so a node with
    very many links is summed where they lie. Loops and null ends are ignored.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    ends, before = stored(ends), None
    while True:
        now = ends.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("hi", "lo"), F.lit(1 << 30)))).first()
        if now == before or not now[0]:
            return ends.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
                ends.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
            )
        before = now
        both = ends.unionByName(ends.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least"))
        large = both.where("lo > hi").join(least, "hi")
        large = large.select(F.col("lo").alias("hi"), F.least("hi", "least").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least, "hi").select(
            F.explode(F.array(F.struct(F.col("hi"), F.col("least").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("e")
        )
        ends = stored(small.select("e.*").where("hi <> lo").distinct())
