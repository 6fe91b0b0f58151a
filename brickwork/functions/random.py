"""Repeatable pseudo-random numbers keyed by row content.

A draw is a pure function of a salt, a seed and a key, so samples and splits do not
depend on partitioning, task retries or executor loss. Each use passes its own salt,
so for example the test split and the cross-validation folds are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(key: Column, seed: int, salt: str) -> Column:
    """A value in [0, 1): the first 32 bits of md5('salt:seed:key') over 2^32."""
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string")))
    return F.conv(digest.substr(1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def row_hash(seed: int, *cols: Column) -> Column:
    """A 64-bit hash of the seed and the given columns (whole-row content)."""
    return F.xxhash64(F.lit(seed), *cols)
