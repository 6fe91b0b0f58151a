"""Exact quantiles with bounded state against NumPy and Spark's ``percentile``."""

import random

import numpy as np
from pyspark.sql import functions as F

from brickwork.operators.quantiles import exact_quantiles, kth_smallest

PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.9, 1.0]


def _table(spark, n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cont = rng.gauss(0, 1) if i % 17 else None
        # Heavy ties: a third of rows share one value.
        tied = 250_000.0 if i % 3 == 0 else float(rng.randrange(1, 40) * 1000)
        rows.append((cont, tied, float(i % 2)))
    return spark.createDataFrame(rows, "cont double, tied double, two double")


def test_small_brackets_force_narrowing_rounds(spark):
    df = _table(spark)
    cols = ["cont", "tied", "two"]
    got = exact_quantiles(df, cols, PROBS, distinct_limit=0, max_bracket=40, accuracy=100)
    few = exact_quantiles(df, cols, PROBS)
    pdf = df.toPandas()
    for c in cols:
        want = np.percentile(pdf[c].dropna().to_numpy(), [100 * p for p in PROBS], method="linear")
        assert np.allclose(got[c], want, rtol=0, atol=1e-12), c
    spark_q = df.agg(*[F.percentile(c, PROBS).alias(c) for c in cols]).first()
    for c in cols:
        assert np.allclose(got[c], spark_q[c], rtol=0, atol=1e-12), c
        assert np.allclose(few[c], spark_q[c], rtol=0, atol=1e-12), c


def test_kth_smallest_and_empty_columns(spark):
    df = _table(spark, n=500)
    values = sorted(v for v in df.toPandas()["cont"] if v == v)
    for k in (1, 7, len(values) // 2, len(values)):
        assert kth_smallest(df, "cont", k, max_bracket=10, accuracy=50) == values[k - 1]
    assert kth_smallest(df, "cont", len(values) + 1) is None
    empty = df.where(F.lit(False))
    assert exact_quantiles(empty, ["cont"], [0.5]) == {"cont": [None]}
