"""Statistics against direct NumPy/pandas computations on small tables."""

import datetime

import numpy as np
import pandas as pd
import pytest

from brickwork.operators import prepare, profiling, sampling


def test_trim_bounds_interpolate(spark):
    df = spark.createDataFrame([(float(p), 2020) for p in (1, 2, 3, 10)], "price double, year int")
    assert sampling.price_bounds(df, 0.01, 0.99) == (pytest.approx(1.03), pytest.approx(9.79))
    assert sorted(r.price for r in sampling.trim_quantiles(df).collect()) == [2.0, 3.0]


def test_histogram_last_bin_and_constant(spark):
    df = spark.createDataFrame([(float(v), 1.0) for v in range(101)], "price double, log_price double")
    h = profiling.histogram(df, ("price", "log_price")).toPandas()
    price = h[h.column_name == "price"].sort_values("bin")
    assert len(price) == 100 and price["count"].sum() == 101 and price["count"].iloc[-1] == 2
    const = h[h.column_name == "log_price"]
    assert const["lower"].min() == pytest.approx(0.5) and const["upper"].max() == pytest.approx(1.5)
    assert const["count"].sum() == 101


def test_correlation_matches_pandas_and_nulls_constant(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"a": rng.normal(size=200), "b": rng.normal(size=200), "c": np.ones(200)})
    pdf.loc[::7, "b"] = np.nan
    pdf["d"] = pdf["a"] * 3 + rng.normal(size=200) * 0.1
    df = spark.createDataFrame(pdf)
    got = {(r.col_a, r.col_b): (r.r, r.n_pairs) for r in profiling.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    ref = pdf.corr()
    for (a, b), (r, n) in got.items():
        if a == "c" or b == "c":
            assert r is None
        else:
            assert r == pytest.approx(ref.loc[a, b], abs=1e-12)
    assert got[("a", "b")][1] == int(pdf["b"].notna().sum())


def test_vif_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3)) + 1
    x[:, 2] = x[:, 0] + 0.5 * x[:, 1] + rng.normal(size=300) * 0.3
    pdf = pd.DataFrame(x, columns=["a", "b", "c"])
    got = {r.column_name: r.vif for r in profiling.vif_table(spark.createDataFrame(pdf), ["a", "b", "c"]).collect()}
    for i, col in enumerate("abc"):
        others = np.delete(x, i, axis=1)
        coef, *_ = np.linalg.lstsq(others, x[:, i], rcond=None)
        rss = np.sum((x[:, i] - others @ coef) ** 2)
        assert got[col] == pytest.approx(np.sum(x[:, i] ** 2) / rss, rel=1e-8)


def test_vif_zero_and_collinear_columns():
    g = np.array([[4.0, 2.0, 0.0], [2.0, 1.0, 0.0], [0.0, 0.0, 0.0]])
    out = profiling.vif_from_gram(g)
    assert out[0] == float("inf") and out[1] == float("inf") and out[2] is None


def test_box_stats(spark):
    values = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("g", v) for v in values], "grp string, log_price double")
    r = profiling.box_stats(df, "grp").first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert (r.q1, r.median, r.q3) == (q1, med, q3)
    assert r.whisker_high == 4.0 and r.n_outliers == 1


def test_forward_fill_crosses_months(spark):
    rows = [
        ("R", datetime.date(2020, 1, 30), "a", None),
        ("R", datetime.date(2020, 1, 31), "b", 3.0),
        ("R", datetime.date(2020, 2, 1), "c", None),
        ("R", datetime.date(2020, 4, 1), "d", 5.0),
        ("R", datetime.date(2020, 5, 1), "e", None),
    ]
    df = spark.createDataFrame(rows, "region_name string, date_of_transfer date, transaction_id string, net_additions double")
    got = [r.net_additions for r in prepare.forward_fill(df, ("net_additions",)).orderBy("transaction_id").collect()]
    assert got == [None, 3.0, 3.0, 5.0, 5.0]


def test_group_median_imputation(spark):
    rows = [("D", "R", 1.0, 1), ("D", "R", None, None), ("D", "R", 4.0, 3), ("F", "R", None, None)]
    df = spark.createDataFrame(rows, "property_type string, region_name string, floor_area double, gap_days int")
    got = [(r.floor_area, r.gap_days) for r in prepare.impute_group_median(df).orderBy("property_type", "floor_area").collect()]
    assert sorted(got, key=repr) == sorted([(1.0, 1), (2.5, 2), (4.0, 3), (None, None)], key=repr)


def test_samples_ignore_partitioning(spark):
    df = spark.range(2000).selectExpr("cast(id as string) as transaction_id", "id")
    a = sorted(r.transaction_id for r in sampling.sample_fraction(df, 0.3).collect())
    b = sorted(r.transaction_id for r in sampling.sample_fraction(df.repartition(7), 0.3).collect())
    assert a == b and abs(len(a) - 600) <= 4 * np.sqrt(2000 * 0.21) + 1
    c1 = sorted(r.id for r in sampling.sample_cap(df, 50).collect())
    c2 = sorted(r.id for r in sampling.sample_cap(df.repartition(5), 50).collect())
    assert c1 == c2 and len(c1) == 50
    assert sampling.sample_cap(df, 5000).count() == 2000


def test_vif_of_columns_of_very_different_size(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=400)
    x = np.column_stack([0.1 * (1 + 0.2 * base), 1e7 * (2 + base + 0.1 * rng.normal(size=400)), 30 + rng.normal(size=400), rng.integers(0, 2, 400)])
    got = {r.column_name: r.vif for r in profiling.vif_table(spark.createDataFrame(pd.DataFrame(x, columns=list("abcd"))), list("abcd")).collect()}
    for i, name in enumerate("abcd"):
        others = np.delete(x, i, axis=1) / np.abs(np.delete(x, i, axis=1)).max(axis=0)
        left = x[:, i] - others @ np.linalg.lstsq(others, x[:, i], rcond=None)[0]
        assert abs(got[name] / ((x[:, i] ** 2).sum() / (left**2).sum()) - 1) < 1e-6
