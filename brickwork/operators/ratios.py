"""Ratios of predicted to paid prices, by which the fairness of valuations is judged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.operators.joins import bounded_broadcast
from brickwork.operators.quantiles import grouped_medians


def ratio_study(valued: DataFrame, groups: tuple[str, ...] = ("region_name", "property_type")) -> DataFrame:
    """How evenly ``predicted_price`` follows ``price`` within and between groups.

    ``dispersion_pct`` is the mean distance of the ratios from their median, in percent of it.
    ``price_related_differential`` is above 1 where dear homes are valued too low against
    cheap ones.
    """
    rated = valued.select(*groups, "price", "predicted_price", (F.col("predicted_price") / F.col("price")).alias("ratio"))
    medians = grouped_medians(rated, list(groups), ["ratio"]).select(F.struct(*groups).alias("group"), F.col("ratio").alias("median_ratio"))
    joined = rated.withColumn("group", F.struct(*groups)).join(bounded_broadcast(medians), "group")
    return joined.groupBy(*groups, "median_ratio").agg(
        F.count(F.lit(1)).alias("n_sales"),
        (100 * F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.first("median_ratio")).alias("dispersion_pct"),
        (F.avg("ratio") / (F.sum("predicted_price") / F.sum("price"))).alias("price_related_differential"),
    ).select(*groups, "n_sales", "median_ratio", "dispersion_pct", "price_related_differential")
