"""Readers of the landed input tables.

Every input is a Parquet table in one folder, one ``<name>.parquet`` per table. The
readers return lazy DataFrames, so Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickwork.session import path_exists

# Input tables and the columns every job relies on.
SALES = "price_paid"
CERTIFICATES = "epc_certificates"
POSTCODES = "postcode_directory"
REQUESTS = "valuation_requests"
REGIONS = "region_codes"
SERIES = "series_lines"
PANELS = "panel_cells"
CENSUS = "census_obs"
INDICATORS = "district_indicators"
AREAS = "district_area"
DEFAULTS = "region_defaults"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_years(spark: SparkSession, path: str, years: list[int]) -> DataFrame:
    """The given years of a table written by year; those it lacks are skipped.

    Only these years' files are listed and read. Fails if the table has none of them.
    """
    found = [f"{path}/year={y}" for y in sorted(set(years)) if path_exists(spark, f"{path}/year={y}")]
    if not found:
        raise ValueError(f"no rows of {sorted(set(years))} in {path}")
    return spark.read.option("basePath", path).parquet(*found)
