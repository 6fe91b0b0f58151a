"""Validation steps that fail a job clearly instead of multiplying rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    pass


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise if any key combination repeats. Runs one aggregate; only a sample key reaches the driver."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        row = dup[0].asDict()
        raise DuplicateKeyError(f"repeated {what} key {row}")
