"""Repeatable sampling, trimming and the train/test split.

Draws come from ``functions.random``: a hash of a salt, a seed and the key, so the same
rows are chosen whatever the partitioning, and recomputed tasks choose identically.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.functions.random import row_hash, uniform

SEED = 42
TEST_FRACTION = 0.2


def sample_fraction(df: DataFrame, fraction: float, seed: int = SEED, key: str = "transaction_id") -> DataFrame:
    """Rows whose key draws below ``fraction``; rows sharing a key go together."""
    return df.where(uniform(F.col(key), seed, "sample") < fraction)


def sample_cap(df: DataFrame, n: int = 50_000, seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement, chosen by row content.

    Every row gets a 64-bit hash of the seed and its content; the ``n`` smallest are kept
    (ties broken by content). Only rows below a bar that slightly more than ``n`` pass are
    sorted, so no task gets more than that, however many partitions there are. The bar is
    raised if too few pass.
    """
    cols = [F.col(c) for c in df.columns]
    order = row_hash(seed, *cols)
    share = (n + 6 * math.sqrt(n) + 10) / max(df.count(), 1)
    passed = df
    while share < 1:
        passed = df.where(order < int(share * 2**64) - 2**63)
        if passed.count() >= n:
            break
        passed, share = df, share * 2
    return passed.orderBy(order, *cols).limit(n)


def price_bounds(df: DataFrame, lower: float, upper: float, column: str = "price") -> tuple[float | None, float | None]:
    """Exact percentiles (linear between order statistics) from one aggregate; two scalars reach the driver."""
    row = df.agg(F.percentile(column, [lower, upper]).alias("q")).first()
    if row is None or row.q is None:
        return None, None
    return row.q[0], row.q[1]


def trim_quantiles(df: DataFrame, lower: float = 0.01, upper: float = 0.99, start_year: int = 2015, column: str = "price") -> DataFrame:
    """Rows from ``start_year`` with ``column`` inside its ``lower``/``upper`` percentiles, inclusive."""
    recent = df.where(F.col("year") >= start_year)
    lo, hi = price_bounds(recent, lower, upper, column)
    if lo is None:
        return recent.limit(0)
    return recent.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def with_split(df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED, key: str = "transaction_id") -> DataFrame:
    """Adds ``is_test``: a fixed function of the seed and the key, true with ``test_fraction``."""
    return df.withColumn("is_test", uniform(F.col(key), seed, "split") < test_fraction)


def with_folds(df: DataFrame, k: int = 5, seed: int = SEED, key: str = "transaction_id", salt: str = "fold") -> DataFrame:
    """Adds ``fold`` in 1..k from the key; rows sharing a key share a fold."""
    return df.withColumn("fold", (F.floor(uniform(F.col(key), seed, salt) * k) + 1).cast("int"))


def with_draw(df: DataFrame, name: str, salt: str, seed: int = SEED, key: str = "transaction_id") -> DataFrame:
    """Adds a uniform draw column for nested subsets (a row in a fraction is in every larger one)."""
    return df.withColumn(name, uniform(F.col(key), seed, salt))
