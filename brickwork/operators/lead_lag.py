"""By how many months regional house prices follow changes of macroeconomic series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Series that are percentages themselves change in points.
IN_POINTS = ("policy_rate",)
MAX_LAG = 24
LEAST_MONTHS = 24
# Changes in percent that differ by less than this are equal but for rounding.
ROUNDING = 1e-9


def month_number(year: Column, month: Column) -> Column:
    """Months since year 0, so that neighbours differ by one."""
    return year * 12 + month - 1


def yearly_change(values: DataFrame, key: str, in_points: tuple[str, ...] = ()) -> DataFrame:
    """``key``, ``at`` and ``change`` of ``value`` on the same month a year earlier.

    ``at`` is a month number and appears once per key. In percent, but in points for the keys
    named. Months without that earlier month, or with a zero there, are left out.
    """
    earlier = F.max("value").over(Window.partitionBy(key).orderBy("at").rangeBetween(-12, -12))
    points = F.col("value") - F.col("earlier")
    percent = 100 * F.try_divide(points, F.col("earlier"))
    changes = values.withColumn("earlier", earlier).where("earlier <> 0")
    return changes.select(key, "at", F.when(F.col(key).isin(*in_points), points).otherwise(percent).alias("change")).where("change IS NOT NULL")


def lead_lag(prices: DataFrame, series: DataFrame, regions: DataFrame, names: tuple[str, ...], first_year: int, last_year: int) -> DataFrame:
    """Correlation of price changes with series changes ``lag_months`` earlier, for every lag.

    ``prices`` has ``region_name``, ``at``, ``value``; ``series`` has ``series_id``, ``at``,
    ``value``; ``names`` are the series to report. ``is_best`` marks the strongest lag of a region
    and series. All tables here are monthly, so they stay small however many sales there are.
    """
    months = F.col("at").between(first_year * 12, last_year * 12 + 11)
    price = yearly_change(prices, "region_name").where(months).withColumnRenamed("change", "y")
    lags = F.explode(F.sequence(F.lit(0), F.lit(MAX_LAG))).alias("lag_months")
    moved = yearly_change(series, "series_id", IN_POINTS).select("series_id", "at", F.col("change").alias("x"), lags)
    pairs = price.join(moved.withColumn("at", F.col("at") + F.col("lag_months")), "at")
    varying = (F.max("x") - F.min("x") > ROUNDING) & (F.max("y") - F.min("y") > ROUNDING)
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    known = pairs.groupBy("region_name", "series_id", "lag_months").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.when((F.count(F.lit(1)) >= LEAST_MONTHS) & varying, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"),
    )
    every = regions.select("region_name", F.explode(F.array(*map(F.lit, names))).alias("series_id")).select("*", lags)
    strongest = Window.partitionBy("region_name", "series_id").orderBy(F.abs("r").desc_nulls_last(), "lag_months")
    return every.join(known, ["region_name", "series_id", "lag_months"], "left").select(
        "region_name",
        "series_id",
        "lag_months",
        F.coalesce("n_months", F.lit(0)).cast("bigint").alias("n_months"),
        "r",
        (F.col("r").isNotNull() & (F.row_number().over(strongest) == 1)).alias("is_best"),
    )
