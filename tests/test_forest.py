"""Random forests: few Spark jobs, the trees' rules, and the same model however rows are dealt."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from brickwork.models import forest
from brickwork.models.fit import ModelStore, regressor


@pytest.fixture()
def rows(spark):
    kinds = [(F.col("id") % 5 == k).cast("double").alias(f"kind{k}") for k in range(5)]
    made = spark.range(3000).select("id", (F.col("id") % 37).cast("double").alias("a"), F.rand(3).alias("b"), *kinds)
    made = made.withColumn("log_price", 11 + F.col("a") / 20 + 2 * F.col("kind3") + (F.col("b") > 0.5).cast("double"))
    return VectorAssembler(inputCols=["a", "b", *[f"kind{k}" for k in range(5)]], outputCol="features").transform(made).cache()


def test_a_forest_takes_few_jobs_and_keeps_its_limits(spark, rows, scratch):
    sc = spark.sparkContext
    rows.count()
    sc.setJobGroup("forest", "random forest")
    try:
        model = regressor("random_forest", numTrees=30).fit(rows)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("forest")) < 15
    scored = model.transform(rows)
    assert scored.agg(F.avg(F.abs(F.col("log_price") - F.col("predicted_log_price")))).first()[0] < 0.1
    nodes = model.nodes
    assert len(model.treeWeights) == 30 and nodes["count"].min() >= 20 and nodes["id"].max() < 2**16 - 1
    roots = nodes[nodes["id"] == 0]["count"]
    assert len(set(roots)) > 1 and abs(roots.mean() - 3000) < 60

    model.save(f"{scratch}/forest")
    loaded = forest.ForestModel.load(f"{scratch}/forest")
    assert loaded.uid == model.uid and loaded.transform(rows).exceptAll(scored).isEmpty()


def test_large_nodes_are_split_by_all_tasks_with_the_same_result(rows, monkeypatch):
    def nodes():
        return np.sort(regressor("random_forest", numTrees=4, maxDepth=6).fit(rows).nodes, order=["tree", "id"])

    whole = nodes()
    monkeypatch.setattr(forest, "ROWS_PER_NODE", 500)
    assert len(whole) > 40 and nodes().tolist() == whole.tolist()
