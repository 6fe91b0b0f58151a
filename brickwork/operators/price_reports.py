"""Yearly price reports per district and region: affordability and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def affordability(sales: DataFrame, incomes: DataFrame) -> DataFrame:
    """Median price over median household income per district and year.

    ``sales`` has ``laua``, ``year`` and ``price``, ``incomes`` one row per ``laua`` and
    ``year``. The change compares with the calendar year before; rank 1 is least affordable.
    """
    prices = sales.groupBy("laua", "year").agg(F.count(F.lit(1)).alias("n_sales"), F.median("price").alias("median_price"))
    rows = prices.join(incomes.where("median_household_income > 0"), ["laua", "year"])
    ratio = F.col("median_price") / F.col("median_household_income")
    rows = rows.withColumn("affordability_ratio", ratio)
    district = Window.partitionBy("laua").orderBy("year")
    before = F.when(F.lag("year").over(district) == F.col("year") - 1, F.lag("affordability_ratio").over(district))
    return rows.select(
        "laua", "year", "n_sales", "median_price", "median_household_income", "affordability_ratio",
        (100 * (F.col("affordability_ratio") / before - 1)).alias("change_pct"),
        F.rank().over(Window.partitionBy("year").orderBy(F.desc("affordability_ratio"))).alias("rank_in_year"),
    )


def yearly_medians(sales: DataFrame) -> DataFrame:
    """Number of sales and median price per region and year."""
    return sales.groupBy("region_name", "year").agg(F.count(F.lit(1)).alias("n"), F.median("price").alias("median"))


def revisions(first: DataFrame, now: DataFrame) -> DataFrame:
    """How far the medians of ``now`` moved from those first published; both as ``yearly_medians``."""
    first = first.select("region_name", "year", F.col("n").alias("n_first"), F.col("median").alias("median_first"))
    rows = now.withColumnsRenamed({"n": "n_now", "median": "median_now"}).join(first, ["region_name", "year"], "left")
    return rows.select(
        "region_name", "year", F.coalesce("n_first", F.lit(0)).cast("long").alias("n_first"), "n_now", "median_first", "median_now",
        (100 * (F.col("median_now") / F.col("median_first") - 1)).alias("revision_pct"),
    )
