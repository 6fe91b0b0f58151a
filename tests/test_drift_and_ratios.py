"""Grouped medians, feature drift and valuation ratios against direct computation, on invented rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from brickwork.operators import drift, quantiles, ratios
from brickwork.sources.sinks import write_parquet
from brickwork.sources.tables import read_years


@pytest.mark.parametrize("limit", [0, 10**9])
def test_grouped_medians_are_exact(spark, limit):
    rng = np.random.default_rng(4)
    table = pd.DataFrame({"region": rng.choice(["N", "S", None], 900), "kind": rng.choice(["D", "F"], 900), "a": rng.normal(size=900) * 10.0 ** rng.integers(-9, 9, 900), "b": rng.integers(0, 3, 900).astype(float)})
    table.loc[::9, "a"] = None
    table.loc[table["kind"] == "F", "b"] = None
    rows = [[None if v != v else v for v in r] for r in table.itertuples(index=False)]
    df = spark.createDataFrame(rows, "region string, kind string, a double, b double")
    got = {(r.region, r.kind): (r.a, r.b) for r in quantiles.grouped_medians(df, ["region", "kind"], ["a", "b"], distinct_limit=limit, bins=8).collect()}
    expected = table.fillna({"region": "-"}).groupby(["region", "kind"])[["a", "b"]].median()
    assert len(got) == len(expected) == 6
    for (region, kind), row in expected.iterrows():
        a, b = got[None if region == "-" else region, kind]
        assert a == pytest.approx(row["a"], rel=1e-12) and (b is None if np.isnan(row["b"]) else b == row["b"])


def test_drift_is_the_largest_gap_between_distributions(spark):
    rng = np.random.default_rng(9)
    old, new = np.round(rng.normal(0, 1, 700), 2), np.round(rng.normal(0.4, 1, 300), 2)
    rows = [(False, float(v), None, "x" if i % 2 else None) for i, v in enumerate(old)] + [(True, float(v) if i % 10 else None, 1.0, "x" if i % 4 else "y") for i, v in enumerate(new)]
    df = spark.createDataFrame(rows, "recent boolean, size double, late double, kind string")
    got = {r.feature: r for r in drift.feature_drift(df, ["size", "late"], ["kind"]).collect()}
    known = new[np.arange(300) % 10 > 0]
    gap = max(abs((old <= x).mean() - (known <= x).mean()) for x in np.concatenate([old, known]))
    assert got["size"].distance == pytest.approx(gap) and (got["size"].baseline_null_pct, got["size"].recent_null_pct) == (0.0, 10.0)
    assert got["kind"].distance == pytest.approx((abs(0.5 - 0.75) + 0.5 + 0.25) / 2) and got["kind"].kind == "categorical"
    assert got["late"].distance is None and [got[f]["rank"] for f in ("kind", "size", "late")] == [1, 2, 3]


def test_ratios_of_even_and_uneven_valuations(spark):
    rows = [("N", "D", 100.0, 110.0), ("N", "D", 200.0, 180.0), ("N", "D", 400.0, 400.0), ("S", "F", 50.0, 75.0)]
    df = spark.createDataFrame(rows, "region_name string, property_type string, price double, predicted_price double")
    got = {r.region_name: tuple(r)[2:] for r in ratios.ratio_study(df).collect()}
    assert got["N"] == (3, 1.0, pytest.approx(100 * 0.2 / 3), pytest.approx(1.0 / (690 / 700)))
    assert got["S"] == (1, 1.5, 0.0, 1.0)
    doubled = ratios.ratio_study(df.withColumn("predicted_price", F.col("predicted_price") * 2)).where("region_name = 'N'").first()
    assert tuple(doubled)[2:] == (3, 2.0, pytest.approx(got["N"][2]), pytest.approx(got["N"][3]))


def test_only_the_chosen_years_are_read(spark, scratch):
    path = write_parquet(spark.createDataFrame([(y, y) for y in (2019, 2020, 2021)], "value int, year int"), f"{scratch}/table", ["year"])
    chosen = read_years(spark, path, [2020, 2021, 2030])
    assert sorted(tuple(r) for r in chosen.collect()) == [(2020, 2020), (2021, 2021)] and not any("2019" in f for f in chosen.inputFiles())
    with pytest.raises(ValueError):
        read_years(spark, path, [1999])
