"""Reports on models, attributions and valuations, on invented results and a small fitted model."""

import datetime
import logging
import math

import pytest
from pyspark.sql import functions as F

from brickwork.models import fit as M
from brickwork.plans import jobs, modelling
from brickwork.sources.indicators import DEFAULT_FIELDS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_errors_are_measured_in_pounds_and_fit_in_logs(spark):
    table = spark.createDataFrame([(100.0, math.log(100), math.log(110), 110.0), (200.0, math.log(200), math.log(180), 180.0)], "price double, log_price double, predicted_log_price double, predicted_price double")
    got = M.regression_metrics(table).first()
    spread = (math.log(2) / 2) ** 2 * 2
    assert (got.mae_gbp, got.n_test) == (pytest.approx(15), 2) and got.rmse_gbp == pytest.approx(math.sqrt(250))
    assert got.r2 == pytest.approx(1 - (math.log(1.1) ** 2 + math.log(0.9) ** 2) / spread)


def test_grid_reports(spark, monkeypatch):
    grid = spark.createDataFrame([("ols", fs, mae, 2 * mae, r2, 8, 2) for fs, mae, r2 in (("A", 100.0, 0.5), ("B", 80.0, 0.6), ("C", 60.0, 0.75))], modelling.GRID_SCHEMA)
    monkeypatch.setattr(modelling, "train_model_grid", lambda spark, tables: grid)
    assert rows(modelling.model_comparison_pivot(spark, "")) == [("ols", "mae_gbp", 100.0, 80.0, 60.0), ("ols", "r2", 0.5, 0.6, 0.75), ("ols", "rmse_gbp", 200.0, 160.0, 120.0)]
    got = {r.step: (r.mae_improvement_pct, r.r2_gain) for r in modelling.pairwise_improvement(spark, "").collect()}
    assert got == {"A_to_B": (pytest.approx(20), pytest.approx(0.1)), "B_to_C": (pytest.approx(25), pytest.approx(0.15))}


def test_attribution_reports(spark, monkeypatch):
    facts = {"num__floor_area": (1.0, 80.0), "num__median_age": (-2.0, 40.0), "num__base_rate_pct": (0.5, 5.0), "cat__property_type_D": (0.25, None)}
    made = [(f"t{i}", f, 0.1 * i, a * (-1) ** i, 12.0, raw) for i in range(9) for f, (a, raw) in facts.items()]
    table = spark.createDataFrame(made + made[:4], "key string, feature string, value double, attribution double, base_value double, raw_value double")
    monkeypatch.setattr(modelling, "_attributions", lambda spark, tables: table)
    ranked = [(r["rank"], r.feature, r.mean_abs_attribution) for r in modelling.feature_importance(spark, "").orderBy("rank").collect()]
    assert ranked == [(1, "num__median_age", 2.0), (2, "num__floor_area", 1.0), (3, "num__base_rate_pct", 0.5), (4, "cat__property_type_D", 0.25)]
    assert rows(modelling.category_importance(spark, "")) == [("Demographic", 2.0), ("Macro", 0.5), ("Structural", 1.25)]
    chosen = modelling.representative_explanations(spark, "").collect()
    assert len(chosen) == 20 and {(r.position, r.transaction_id) for r in chosen} == {(k, f"t{k}") for k in (0, 2, 4, 6, 8)}
    dependence = modelling.attribution_dependence(spark, "")
    assert {(r.feature, r.raw_value) for r in dependence.collect()} == {("num__floor_area", 80.0), ("num__base_rate_pct", 5.0)}


REQUESTS = [
    (1, "D", 80.0, 4, "C", "North"), (2, "d", 80.0, 4, "C", "North"), (3, "F", 5.0, 4, "C", "North"), (4, "F", 500.0, 21, "C", "North"),
    (5, "F", 10.0, 1, "Z", "North"), (6, "F", 10.0, 1, "G", "Nowhere"), (7, None, 80.0, 4, "C", "North"),
]


@pytest.fixture()
def requests_dir(spark, scratch):
    spark.createDataFrame(REQUESTS, "request_id long, property_type string, floor_area double, num_rooms int, energy_rating string, region string").write.parquet(f"{scratch}/valuation_requests.parquet")
    text = '{"North": {%s}}' % ", ".join(f'"{f}": {i}' for i, f in enumerate(DEFAULT_FIELDS))
    spark.createDataFrame([(text,)], "json_text string").write.parquet(f"{scratch}/region_defaults.parquet")
    return scratch


def test_requests_are_completed_or_given_a_reason(spark, requests_dir):
    got = {r.request_id: r for r in modelling.complete_requests(spark, requests_dir).collect()}
    assert {i: r.reason for i, r in got.items()} == {1: None, 2: "bad_type", 3: "bad_area", 4: "bad_rooms", 5: "bad_rating", 6: "unknown_region", 7: "bad_type"}
    assert [i for i, r in got.items() if r.valid] == [1] and [got[1][f] for f in DEFAULT_FIELDS] == list(range(len(DEFAULT_FIELDS)))


def test_valuations_and_their_drivers(spark, requests_dir, monkeypatch):
    train = spark.range(300).select(
        F.concat(F.lit("t"), "id").alias("transaction_id"), F.when(F.col("id") % 2 == 0, "D").otherwise("F").alias("property_type"),
        F.lit("C").alias("energy_rating"), (50 + F.col("id") % 60).cast("double").alias("floor_area"),
    ).withColumn("log_price", 11 + F.col("floor_area") / 100 + F.when(F.col("property_type") == "D", 0.5).otherwise(0.0))
    own = modelling.Modelling(spark, requests_dir)
    saved = own.fit_variant("small", "boosted_trees", "A", train, maxIter=30, maxDepth=3, stepSize=0.1)
    monkeypatch.setattr(modelling.Modelling, "best", lambda self: ("small", saved))
    values = {r.request_id: r for r in modelling.value_properties(spark, requests_dir).collect()}
    assert len(values) == 7 and math.log(values[1].predicted_price) == pytest.approx(12.3, abs=0.1)
    assert values[1].price_text == f"GBP {values[1].predicted_price:,.0f}" and values[1].unseen_levels == []
    assert values[2].predicted_price is None and values[2].price_text is None and values[2].unseen_levels == ["cat__property_type_d"]
    drivers = modelling.top_drivers(spark, requests_dir).orderBy("rank").collect()
    assert {r.request_id for r in drivers} == {1} and [r["rank"] for r in drivers] == list(range(1, len(drivers) + 1))
    assert drivers[0].share_pct == 100 and all(abs(a.attribution) >= abs(b.attribution) for a, b in zip(drivers, drivers[1:]))
    assert all((r.direction == "up") == (r.attribution > 0) for r in drivers)


def test_stages_log_what_they_count(spark, data_root, scratch, caplog, monkeypatch):
    monkeypatch.setattr("brickwork.plans.workspace.work_dir", lambda spark: scratch)
    with caplog.at_level(logging.INFO, "brickwork"):
        coverage = {r.metric: r.value for r in jobs.match_coverage(spark, f"{data_root}/sf0.001").collect()}
        jobs.match_certificates(spark, f"{data_root}/sf0.001")
    said = {r.getMessage().split(":")[0]: r.getMessage() for r in caplog.records}
    assert said["clean_sales"].startswith(f"clean_sales: rows {coverage['raw_sales']} (100.00%)")
    assert f"rows {coverage['region_matched']} (100.00%)" in said["enriched"] and "null saon" in said["enriched"]
    assert f"matched {coverage['matched']} (" in said["matched"] and said["candidates"] == f"candidates: pairs {coverage['candidate_pairs']} (100.00%)"
    pairs = jobs.certificate_candidates(spark, f"{data_root}/sf0.001")
    assert pairs.count() == coverage["candidate_pairs"] and coverage["matched"] == coverage["sales_with_candidate"] <= coverage["with_house_number"]
    assert pairs.where("abs(gap_days) > 730").count() == 0
    assert datetime.date(2015, 1, 1) <= jobs.match_certificates(spark, f"{data_root}/sf0.001").where("lmk_key IS NOT NULL").agg(F.min("date_of_transfer")).first()[0]
