"""Enrichment of clean sales with region, monthly series, regional panels and census.

The region lookup grows with the postcode directory, so its join is left to Catalyst
and AQE (broadcast when small, otherwise a sort-merge join whose skewed partitions -
one development postcode can hold a tenth of all sales - are split by AQE). Every
other dimension is small and fixed-size; each is broadcast only after its row count
is checked, and each is validated unique on its key so sales never multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.functions.dates import decade, season
from brickwork.operators.checks import assert_unique
from brickwork.operators.joins import bounded_broadcast

ENRICHED_COLUMNS = (
    "transaction_id", "price", "date_of_transfer", "postcode", "property_type", "duration",
    "paon", "saon", "street", "locality", "town_city", "district", "county", "year", "month",
    "quarter", "is_new_build", "property_type_label", "duration_label", "postcode_area",
    "postcode_nospace", "region_code", "region_name", "laua", "lat", "long", "base_rate_pct",
    "cpi_index", "cpi_yoy_pct", "avg_weekly_earnings_gbp", "gva_per_head_gbp", "net_additions",
    "population", "population_growth_pct", "net_migration_total", "census_population_2021",
    "owner_occupier_pct", "private_rental_pct", "price_to_annual_income",
    "housing_pressure_index", "log_price", "decade", "season",
)


def attach_region(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join on the postcode key; sales outside England or the directory drop."""
    return sales.join(lookup.drop("postcode"), "postcode_nospace", "inner")


def monthly_indicators(dated: DataFrame, period: DataFrame) -> DataFrame:
    """One row per (year, month): policy rate, price index and change, weekly earnings."""
    rate = dated.where(F.col("series_id") == "policy_rate").select(
        "year", "month", F.col("value").alias("base_rate_pct")
    )
    cpi = period.where(F.col("series_id") == "consumer_prices").select(
        "year", "month", F.col("value").alias("cpi_index"), F.col("yoy_pct").alias("cpi_yoy_pct")
    )
    pay = period.where(F.col("series_id") == "weekly_earnings").select(
        "year", "month", F.col("value").alias("avg_weekly_earnings_gbp")
    )
    for name, t in (("policy rate", rate), ("consumer prices", cpi), ("weekly earnings", pay)):
        assert_unique(t, ["year", "month"], name)
    return rate.join(cpi, ["year", "month"], "full").join(pay, ["year", "month"], "full")


# Panel sheets and the columns they become on the sales table.
PANEL_COLUMNS = {
    "gva_per_head": "gva_per_head_gbp",
    "net_additions": "net_additions",
    "population": "population",
    "net_migration": "net_migration_total",
}


def annual_indicators(panels: DataFrame, sheets: dict[str, str] = PANEL_COLUMNS) -> DataFrame:
    """One row per (region_name, year) with one column per panel sheet, plus population growth."""
    used = panels.where(F.col("sheet").isin(*sheets))
    assert_unique(used, ["sheet", "region_name", "year"], "regional panel")
    cols = [F.max(F.when(F.col("sheet") == s, F.col("value"))).alias(c) for s, c in sheets.items()]
    if "population" in sheets:
        cols.append(F.max(F.when(F.col("sheet") == "population", F.col("growth_pct"))).alias("population_growth_pct"))
    return used.groupBy("region_name", "year").agg(*cols)


def derive_features(df: DataFrame) -> DataFrame:
    """Ratios, pressure index, log price and calendar features."""
    pressure = F.when(
        F.col("net_additions") != 0,
        F.try_divide(F.col("population_growth_pct") / 100 * F.col("population"), F.col("net_additions")),
    )
    return df.withColumns(
        {
            "price_to_annual_income": F.try_divide(F.col("price"), F.col("avg_weekly_earnings_gbp") * 52),
            "housing_pressure_index": pressure,
            "log_price": F.ln("price"),
            "decade": decade(F.col("year")),
            "season": season(F.col("month")),
        }
    )


def enrich_sales(
    sales: DataFrame,
    lookup: DataFrame,
    dated: DataFrame,
    period: DataFrame,
    panels: DataFrame,
    census: DataFrame,
) -> DataFrame:
    """Clean sales with region, monthly and annual indicators, census controls and derived features."""
    monthly = bounded_broadcast(monthly_indicators(dated, period))
    annual = bounded_broadcast(annual_indicators(panels))
    assert_unique(census, ["region_name"], "census")
    controls = bounded_broadcast(census)
    out = (
        attach_region(sales, lookup)
        .join(monthly, ["year", "month"], "left")
        .join(annual, ["region_name", "year"], "left")
        .join(controls, "region_name", "left")
    )
    return derive_features(out).select(*ENRICHED_COLUMNS)
