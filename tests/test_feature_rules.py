"""Enrichment, indicators, profiles and pressure on invented rows, with values worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from brickwork.functions.dates import decade, season
from brickwork.operators import cleaning, enrich, indicators, profiling, sampling
from brickwork.sources.indicators import DEFAULT_FIELDS, region_defaults_table
from brickwork.sources.sinks import read_csv_report, write_csv_report

DAY = datetime.date(2020, 2, 10)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.fixture(scope="module")
def enriched(spark):
    sales = [
        ("a", 200_000.0, "N11AA", 2020, 2), ("b", 100_000.0, "N11AA", 2020, 3), ("c", 300_000.0, "S11AA", 2020, 2), ("wales", 1e5, "CF11AA", 2020, 2),
    ]
    schema = ", ".join(f"{c} {'double' if c == 'price' else 'int' if c in ('year', 'month', 'quarter') else 'date' if c == 'date_of_transfer' else 'string'}" for c in cleaning.CLEAN_SALES_COLUMNS)
    known = spark.createDataFrame(sales, "transaction_id string, price double, postcode_nospace string, year int, month int")
    clean = spark.createDataFrame([], schema).unionByName(known.withColumn("date_of_transfer", F.lit(DAY)), allowMissingColumns=True)
    lookup = spark.createDataFrame(
        [("N1 1AA", "N11AA", "E1", "North", "D1", 54.0, -1.0), ("S1 1AA", "S11AA", "E2", "South", "D2", 51.0, 0.0)],
        "postcode string, postcode_nospace string, region_code string, region_name string, laua string, lat double, long double",
    )
    dated = spark.createDataFrame([("policy_rate", 2020, 2, 0.75), ("mortgage_approvals", 2020, 2, 70.0)], "series_id string, year int, month int, value double")
    period = spark.createDataFrame(
        [("consumer_prices", 2020, 2, 108.0, 1.7), ("weekly_earnings", 2020, 2, 500.0, 2.0)], "series_id string, year int, month int, value double, yoy_pct double"
    )
    panels = spark.createDataFrame(
        [("population", "North", 2020, 1_000.0, 2.0), ("net_additions", "North", 2020, 10.0, None), ("gva_per_head", "North", 2020, 2_000.0, None),
         ("population", "South", 2020, 500.0, 1.0), ("net_additions", "South", 2020, 0.0, None), ("median_age", "North", 2020, 41.5, None)],
        "sheet string, region_name string, year int, value double, growth_pct double",
    )
    census = spark.createDataFrame([("North", 990.0, 60.0, 20.0)], "region_name string, census_population_2021 double, owner_occupier_pct double, private_rental_pct double")
    return enrich.enrich_sales(clean, lookup, dated, period, panels, census).cache(), dated, panels, lookup


def test_enrichment_joins_and_ratios(enriched):
    df = enriched[0]
    assert rows(df, "transaction_id", "region_name", "base_rate_pct", "cpi_yoy_pct", "population", "owner_occupier_pct") == [
        ("a", "North", 0.75, 1.7, 1_000.0, 60.0), ("b", "North", None, None, 1_000.0, 60.0), ("c", "South", 0.75, 1.7, 500.0, None),
    ]
    got = {r.transaction_id: r for r in df.collect()}
    assert got["a"].price_to_annual_income == pytest.approx(200_000 / 26_000) and got["b"].price_to_annual_income is None
    assert got["a"].housing_pressure_index == pytest.approx(2.0) and got["c"].housing_pressure_index is None
    assert got["a"].decade == 2020 and got["a"].season == "Winter" and got["b"].season == "Spring"


def test_repeated_series_keys_are_refused(enriched):
    _, dated, _, _ = enriched
    period = dated.withColumn("yoy_pct", F.lit(None).cast("double")).limit(0)
    with pytest.raises(ValueError):
        enrich.monthly_indicators(dated.union(dated), period)


def test_density_and_late_indicators(spark, enriched):
    df, dated, panels, lookup = enriched
    areas = spark.createDataFrame([("D1", 50.0)], "laua string, area_km2 double")
    density = indicators.population_density(lookup, areas, panels)
    assert rows(density) == [("North", 2020, 20.0), ("South", 2020, None)]
    district = spark.createDataFrame([("median_household_income", "D1", 2020, 30_000.0), ("unemployment_rate", "D1", 2020, 4.0)], "measure string, laua string, year int, value double")
    full = indicators.attach_indicators(df, dated, district, panels, density)
    assert rows(full, "transaction_id", "mortgage_approvals", "median_household_income", "median_age", "population_density", "gva_total_millions") == [
        ("a", 70.0, 30_000.0, 41.5, 20.0, 2.0), ("b", None, 30_000.0, 41.5, 20.0, 2.0), ("c", 70.0, None, None, None, None),
    ]


def test_defaults_document_and_reports(spark, scratch):
    doc = spark.createDataFrame([('{"North": {"median_age": 40, "base_rate_pct": 5.25}, "South": {"median_age": null}}',)], "json_text string")
    got = {r.region_name: r for r in region_defaults_table(doc).collect()}
    assert got["North"].median_age == 40.0 and got["North"].base_rate_pct == 5.25 and got["South"].median_age is None
    assert list(got["North"].asDict()) == ["region_name", *DEFAULT_FIELDS]
    table = spark.createDataFrame([("a, \"b\"", 1, 0.1), (None, None, None)], "name string, n int, share double")
    assert rows(read_csv_report(spark, write_csv_report(table, f"{scratch}/report.csv"), "name string, n int, share double")) == rows(table)


SOLD = "transaction_id string, date_of_transfer date, laua string, region_name string, year int, price double, population double, population_growth_pct double, net_additions double"


def test_summary_nulls_and_defaults(spark):
    df = spark.createDataFrame([("a", DAY, "D1", "North", 2020, 1.0, 5.0, None, 2.0), ("b", DAY, "D1", "South", 2014, 3.0, None, None, 2.0), ("c", None, "D1", "North", 2020, 2.0, 8.0, None, 2.0)], SOLD)
    assert rows(profiling.dataset_summary(df)) == [(3, 9, DAY, DAY, ["North", "South"], 2)]
    assert rows(profiling.null_profile(df)) == [("date_of_transfer", 33.3), ("population", 33.3), ("population_growth_pct", 100.0)]
    assert rows(profiling.group_medians(df, "region_name", ("population", "net_additions", "absent"))) == [("North", 6.5, 2.0, None)]


def test_high_correlations_keep_table_order(spark):
    names = ["a", "b", "c"]
    pairs = {("a", "b"): -0.9, ("a", "c"): 0.85, ("b", "c"): None}
    both = [(x, y, r) for (x, y), r in pairs.items()] + [(y, x, r) for (x, y), r in pairs.items()] + [(n, n, 1.0) for n in names]
    assert rows(profiling.high_correlations(spark.createDataFrame(both, "col_a string, col_b string, r double"), names)) == [("a", "b", -0.9)]


def test_split_is_fixed_by_transaction(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("transaction_id"))
    split = sampling.with_split(df)
    assert split.where("is_test").count() / 20_000 == pytest.approx(0.2, abs=0.01)
    again = sampling.with_split(df.repartition(7).union(df.limit(100)))
    assert again.distinct().count() == 20_000 and again.join(split, ["transaction_id", "is_test"], "left_anti").count() == 0
