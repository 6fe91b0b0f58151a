"""Indicators that complete the feature table: density, approvals, district income and more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.operators.checks import assert_unique
from brickwork.operators.joins import bounded_broadcast

DISTRICT_MEASURES = ("median_household_income", "unemployment_rate")


def population_density(lookup: DataFrame, areas: DataFrame, panels: DataFrame) -> DataFrame:
    """Regional population per square kilometre by year.

    A region's area sums the areas of its districts (those of the postcode lookup that
    have an area); a district in several regions counts in each. Zero or missing area
    gives null.
    """
    districts = lookup.select("region_name", "laua").distinct()
    region_area = districts.join(areas, "laua").groupBy("region_name").agg(F.sum("area_km2").alias("area_km2"))
    pop = panels.where(F.col("sheet") == "population").select("region_name", "year", F.col("value").alias("population"))
    density = F.when(F.col("area_km2") != 0, F.try_divide(F.col("population"), F.col("area_km2")))
    return pop.join(F.broadcast(region_area), "region_name", "left").select(
        "region_name", "year", density.alias("population_density")
    )


def attach_indicators(
    matched: DataFrame,
    dated: DataFrame,
    district: DataFrame,
    panels: DataFrame,
    density: DataFrame,
) -> DataFrame:
    """Left-join mortgage approvals, district income and unemployment, median age and density.

    Keys are validated unique first, so every input row appears exactly once.
    """
    approvals = dated.where(F.col("series_id") == "mortgage_approvals").select(
        "year", "month", F.col("value").alias("mortgage_approvals")
    )
    assert_unique(approvals, ["year", "month"], "mortgage approvals")
    by_district = district.where(F.col("measure").isin(*DISTRICT_MEASURES))
    assert_unique(by_district, ["measure", "laua", "year"], "district indicator")
    wide = by_district.groupBy("laua", "year").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in DISTRICT_MEASURES]
    )
    age = panels.where(F.col("sheet") == "median_age").select("region_name", "year", F.col("value").alias("median_age"))
    assert_unique(age, ["region_name", "year"], "median age")
    assert_unique(density, ["region_name", "year"], "population density")
    out = (
        matched.join(bounded_broadcast(approvals), ["year", "month"], "left")
        .join(bounded_broadcast(wide), ["laua", "year"], "left")
        .join(bounded_broadcast(age), ["region_name", "year"], "left")
        .join(bounded_broadcast(density), ["region_name", "year"], "left")
        .withColumn("gva_total_millions", F.col("gva_per_head_gbp") * F.col("population") / 1_000_000)
    )
    return out.select(
        *matched.columns,
        "mortgage_approvals",
        "median_household_income",
        "unemployment_rate",
        "median_age",
        "population_density",
        "gva_total_millions",
    )
