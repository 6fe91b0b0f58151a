"""Boosted trees: few Spark jobs for many rounds, and the same model however the rows are dealt."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from brickwork.models import boosting
from brickwork.models.fit import regressor


@pytest.fixture()
def rows(spark):
    made = spark.range(600).select(
        "id", (F.col("id") % 37).cast("double").alias("a"), (F.col("id") % 2).cast("double").alias("b"), F.rand(3).alias("c")
    ).withColumn("log_price", 11 + F.col("a") / 20 + F.col("b") * (F.col("a") > 20).cast("double"))
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(made).cache()


def test_jobs_do_not_grow_with_the_rounds(spark, rows):
    sc = spark.sparkContext
    rows.count()
    sc.setJobGroup("boosting", "boosted trees")
    try:
        model = regressor("boosted_trees", maxIter=40, featureFraction=1.0).fit(rows)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("boosting")) < 40
    error = model.transform(rows).agg(F.avg(F.abs(F.col("log_price") - F.col("predicted_log_price")))).first()[0]
    assert error < 0.03


def test_shares_do_not_change_the_model(spark, rows, monkeypatch):
    def predictions():
        model = regressor("boosted_trees", maxIter=5, maxDepth=4).fit(rows)
        return [r[0] for r in model.transform(rows).orderBy("id").select("predicted_log_price").collect()]

    whole = predictions()
    monkeypatch.setattr(boosting, "ROWS_PER_SHARE", 250)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    assert len(set(whole)) > 20 and predictions() == pytest.approx(whole, abs=1e-9)


@pytest.mark.parametrize("n", [0, 5000])
def test_bundles_give_the_sums_of_every_feature(n):
    rng = np.random.default_rng(5)
    month, kind = rng.integers(0, 48, n), rng.integers(0, 12, n)
    # A category as 12 columns, five figures that follow the month, and two columns of their own.
    columns = [*(kind == k for k in range(12)), *(month * k % 48 for k in (1, 5, 7, 11, 13)), rng.integers(0, 64, n), rng.integers(0, 64, n)]
    sizes = [2] * 12 + [48] * 5 + [64] * 2
    bins = np.stack(columns).astype(np.uint8)
    bundles = boosting.bundled(bins, sizes)
    assert sorted(f for b in bundles for f in b.features) == list(range(19))
    assert len(bundles) <= 6 and all(b.bins.shape[1] <= boosting.MAX_COMBINATIONS for b in bundles)

    residual = rng.integers(-1000, 1000, n).astype(float)
    share = boosting.Share(residual, rng.integers(0, 2**62, n).astype(np.uint64), bundles)
    # The root is split by column 13: bins up to 20 go left.
    nodes = [[n, 0.0, 1.0, 1, 2, 13, 20], [0.0, 0.0, *boosting.NO_SPLIT], [0.0, 0.0, *boosting.NO_SPLIT]]
    features = np.array([0, 3, 12, 16, 18])
    found = share.sums(nodes, [2, 1], features, sizes, 1.0, 0, 1.0)
    for slot, rows in enumerate((bins[13] > 20, bins[13] <= 20)):
        for f, part in zip(features, np.split(found[:, slot], np.cumsum([sizes[f] for f in features])[:-1], axis=1)):
            assert part[0].tolist() == np.bincount(bins[f][rows], minlength=sizes[f]).tolist()
            assert part[1].tolist() == np.bincount(bins[f][rows], residual[rows], sizes[f]).tolist()
