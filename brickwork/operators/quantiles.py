"""Exact quantiles of whole columns without holding every distinct value in one task.

Spark's ``percentile`` keeps a map of each distinct value; for a continuous column (model
residuals, ratios) that map grows with the table and is merged in one task. Here a
``percentile_approx`` sketch (bounded memory) only proposes a value bracket around each
wanted rank; exact counts below and inside the bracket are then taken in one pass,
a bracket that misses its rank is widened, and a bracket still holding more than
``max_bracket`` rows is narrowed again with a sketch of its own rows. The wanted order
statistic is finally picked from a sorted bracket of at most ``max_bracket`` values, so
the result is exact and every task's state stays bounded.

Quantiles interpolate linearly between order statistics, as ``percentile`` does.
Columns with few distinct values (most feature columns repeat a handful of regional or
monthly values) keep Spark's ``percentile``, whose state is then small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
# Bins per group and pass when medians of many groups are narrowed down at once.
BINS = 4_096
MAX_BRACKET = 50_000
# Columns with at most this many distinct values (estimated) use Spark's ``percentile``.
DISTINCT_LIMIT = 100_000


def _positions(n: int, probs: list[float]) -> list[tuple[int, int, float]]:
    """Per probability: lower and upper 0-based ranks and the weight of the upper one."""
    out = []
    for p in probs:
        h = p * (n - 1)
        lo = math.floor(h)
        out.append((lo, min(lo + 1, n - 1), h - lo))
    return out


def order_statistics(
    df: DataFrame,
    columns: list[str],
    ranks: dict[str, list[int]],
    counts: dict[str, int] | None = None,
    accuracy: int = ACCURACY,
    max_bracket: int = MAX_BRACKET,
) -> dict[tuple[str, int], float]:
    """The value at each 0-based rank (ascending, nulls ignored) of each column.

    Columns are read as doubles. Each narrowing round is two Spark aggregates over all
    unresolved (column, rank) pairs at once; tables of at most ``max_bracket`` rows per
    column need no round. A round leaves about ``8 / accuracy`` of a bracket, so they go on until
    every bracket fits.
    """
    if accuracy <= 8:
        raise ValueError("an accuracy of 8 or less doesn't narrow a bracket")
    vals = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)])
    if counts is None:
        row = vals.agg(*[F.count(f"v{i}").alias(f"n{i}") for i in range(len(columns))]).first()
        counts = {c: row[f"n{i}"] for i, c in enumerate(columns)}
    # State per (column index, rank): [lower bound, upper bound, rows below lower, rows in bracket];
    # a None bound is open.
    todo = {
        (i, r): [None, None, 0, counts[c]]
        for i, c in enumerate(columns)
        for r in sorted(set(ranks.get(c, [])))
        if 0 <= r < counts[c]
    }
    result: dict[tuple[str, int], float] = {}

    def inside(i: int, state) -> F.Column:
        v = F.col(f"v{i}")
        cond = v.isNotNull()
        if state[0] is not None:
            cond = cond & (v >= F.lit(state[0]))
        if state[1] is not None:
            cond = cond & (v <= F.lit(state[1]))
        return cond

    while big := [key for key in sorted(todo) if todo[key][3] > max_bracket]:
        # Propose a narrower bracket from a sketch of each large bracket's own rows.
        eps = 3.0 / accuracy
        sketch = []
        for k, (i, r) in enumerate(big):
            state = todo[(i, r)]
            local = (r - state[2]) / max(state[3] - 1, 1)
            probs = [max(0.0, local - eps), min(1.0, local + eps)]
            sketch.append(F.percentile_approx(F.when(inside(i, state), F.col(f"v{i}")), probs, accuracy).alias(f"q{k}"))
        proposed = vals.agg(*sketch).first()
        # Exact counts at the proposed bounds, inside the current bracket.
        checks = []
        for k, (i, r) in enumerate(big):
            lo, hi = proposed[f"q{k}"]
            v = F.col(f"v{i}")
            within = inside(i, todo[(i, r)])
            checks += [
                F.count_if(within & (v < F.lit(lo))).alias(f"a{k}"),
                F.count_if(within & (v <= F.lit(lo))).alias(f"b{k}"),
                F.count_if(within & (v < F.lit(hi))).alias(f"c{k}"),
                F.count_if(within & (v <= F.lit(hi))).alias(f"d{k}"),
            ]
        counted = vals.agg(*checks).first()
        for k, (i, r) in enumerate(big):
            state = todo[(i, r)]
            lo, hi = proposed[f"q{k}"]
            below_lo, upto_lo, below_hi, upto_hi = (counted[f"{x}{k}"] for x in "abcd")
            want = r - state[2]
            # A rank that falls on a run of equal values at a bound is resolved at once.
            if below_lo <= want < upto_lo:
                result[(columns[i], r)] = lo
                del todo[(i, r)]
                continue
            if below_hi <= want < upto_hi:
                result[(columns[i], r)] = hi
                del todo[(i, r)]
                continue
            first, last = 0, state[3]
            if below_lo <= want:
                state[0], first = lo, below_lo
            if upto_hi > want:
                state[1], last = hi, upto_hi
            state[2] += first
            state[3] = last - first
    # Pick each rank from its sorted bracket, one bounded group per (column, rank).
    if todo:
        keys = sorted(todo)
        picks = F.array(
            *[
                F.when(inside(i, todo[(i, r)]), F.struct(F.lit(k).alias("key"), F.col(f"v{i}").alias("v")))
                for k, (i, r) in enumerate(keys)
            ]
        )
        chosen = (
            vals.select(F.explode(F.filter(picks, lambda p: p.isNotNull())).alias("p"))
            .groupBy(F.col("p.key").alias("key"))
            .agg(F.sort_array(F.collect_list("p.v")).alias("vs"))
        )
        for row in chosen.collect():
            i, r = keys[row.key]
            result[(columns[i], r)] = row.vs[r - todo[(i, r)][2]]
    return result


def exact_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], distinct_limit: int = DISTINCT_LIMIT, **kwargs
) -> dict[str, list[float | None]]:
    """Per column, the quantiles at ``probs``, interpolated as ``percentile`` does; None when empty.

    One pass counts each column and estimates its distinct values. A column with few
    distinct values goes to ``percentile``, whose state is one entry per distinct value;
    the others go through the bracket search of ``order_statistics``.
    """
    vals = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    row = vals.agg(
        *[F.count(c).alias(f"n_{k}") for k, c in enumerate(columns)],
        *[F.approx_count_distinct(c).alias(f"d_{k}") for k, c in enumerate(columns)],
    ).first()
    counts = {c: row[f"n_{k}"] for k, c in enumerate(columns)}
    few = [c for k, c in enumerate(columns) if counts[c] and row[f"d_{k}"] <= distinct_limit]
    many = [c for c in columns if counts[c] and c not in few]
    out: dict[str, list[float | None]] = {c: [None] * len(probs) for c in columns if not counts[c]}
    if few:
        exact = vals.agg(*[F.percentile(c, probs).alias(c) for c in few]).first()
        out.update({c: [float(v) for v in exact[c]] for c in few})
    if many:
        ranks = {c: [r for lo, hi, _ in _positions(counts[c], probs) for r in (lo, hi)] for c in many}
        stats = order_statistics(vals, many, ranks, counts={c: counts[c] for c in many}, **kwargs)
        for c in many:
            out[c] = [stats[(c, lo)] + w * (stats[(c, hi)] - stats[(c, lo)]) for lo, hi, w in _positions(counts[c], probs)]
    return out


def kth_smallest(df: DataFrame, column: str, k: int, **kwargs) -> float | None:
    """The k-th smallest non-null value (1-based), or None when there are fewer than k."""
    return order_statistics(df, [column], {column: [k - 1]}, **kwargs).get((column, k - 1))


def _narrowed_medians(values: DataFrame, bins: int) -> DataFrame:
    """``key``, ``column`` and ``median`` of the non-null numbers ``value`` by key and column.

    Every pass counts a group's values in equal bins between the smallest and largest that are
    left, and keeps the bin with the wanted rank, until that holds one value. A group's state is
    its bins, however many rows or distinct values it has.
    """
    sizes = values.groupBy("key", "column").agg(F.count("value").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    ranks = F.array_distinct(F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)))
    left = sizes.select("key", "column", "low", "high", F.explode(ranks).alias("rank")).withColumn("place", F.col("rank")).checkpoint()
    found = left.where("low = high")
    while True:
        left = left.where("low < high")
        if left.isEmpty():
            return found.groupBy("key", "column").agg(F.avg("low").alias("median"))
        inside = values.join(left, ["key", "column"]).where(F.col("value").between(F.col("low"), F.col("high")))
        # Halves keep the difference of very large numbers finite.
        share = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        counts = inside.groupBy("key", "column", "rank", "place", F.least(F.floor(share * bins), F.lit(bins - 1)).alias("bin")).agg(
            F.count("value").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
        )
        upto = F.sum("n").over(Window.partitionBy("key", "column", "rank").orderBy("bin"))
        # ``place`` is the rank among the values of the bin.
        passed = counts.withColumn("place", F.col("place") - upto + F.col("n")).where((F.col("place") >= 0) & (F.col("place") < F.col("n")))
        left = passed.select("key", "column", "low", "high", "rank", "place").checkpoint()
        found = found.unionByName(left.where("low = high"))


def grouped_medians(df: DataFrame, groups: list[str], columns: list[str], distinct_limit: int = DISTINCT_LIMIT, bins: int = BINS) -> DataFrame:
    """``groups`` and the exact median of each of ``columns``, nulls ignored; null groups are one.

    Columns with few distinct values go to ``percentile``, whose state is small then; the
    others are narrowed down with bounded state.
    """
    estimates = df.agg(*[F.approx_count_distinct(c).alias(str(k)) for k, c in enumerate(columns)]).first()
    many = [c for k, c in enumerate(columns) if estimates[k] > distinct_limit]
    few = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), *[F.median(c).alias(c) for c in columns if c not in many])
    if many:
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in many])
        values = df.select(F.struct(*groups).alias("key"), F.explode(pairs).alias("pair")).select("key", "pair.*").where("value IS NOT NULL")
        medians = _narrowed_medians(values, bins)
        wide = medians.groupBy("key").agg(*[F.max(F.when(F.col("column") == c, F.col("median"))).alias(c) for c in many])
        few = few.withColumn("key", F.struct(*groups)).join(wide, "key", "left")
    return few.select(*groups, *columns)
