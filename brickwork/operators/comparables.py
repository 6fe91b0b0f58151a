"""The most comparable recent sales of a home: same region and type, closest in floor area.

Only the best few sales of each floor area can ever be chosen, so all others go before the
shuffle. What is left is ordered by area, and every hundredth of a square metre learns its few
neighbours on either side. A request then looks up one place in that order, not the sales of
its region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECENT_DAYS = 365
CHOSEN = 5


def recent_sales(matched: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Sales with a floor area, transferred less than ``days`` before the latest of all."""
    latest = matched.agg(F.max("date_of_transfer")).first()[0]
    return matched.where(F.col("floor_area").isNotNull() & (F.date_diff(F.lit(latest), F.col("date_of_transfer")) < days))


def comparable_sales(requests: DataFrame, sales: DataFrame, chosen: int = CHOSEN) -> DataFrame:
    """For each request the ``chosen`` sales closest in floor area, ``rank`` 1 being the closest.

    ``requests`` has ``request_id``, ``region``, ``property_type`` and ``floor_area``; ``sales`` has
    ``region_name``, ``property_type``, ``floor_area``, ``transaction_id``, ``date_of_transfer`` and
    ``price``. Sales equal in the last four count once. Differences in area are compared in
    hundredths; ties go to the later sale, then the smaller ``transaction_id``, the lower price
    and the smaller area. Requests without any comparable sale have no row.
    """
    group = ["region", "property_type"]
    facts = ["transaction_id", "date_of_transfer", "price", "floor_area"]
    known = sales.select(F.col("region_name").alias("region"), "property_type", *facts).dropna(subset=["floor_area"]).dropDuplicates()
    by_area = Window.partitionBy(*group, "floor_area").orderBy(F.desc("date_of_transfer"), "transaction_id", "price")
    best = known.withColumn("place", F.row_number().over(by_area)).where(F.col("place") <= chosen)

    def hundredth(area: str) -> Column:
        return F.floor(F.col(area) * 100)

    # Rounding can make neighbouring hundredths equal, so one more than chosen is looked at.
    areas = best.groupBy(*group, hundredth("floor_area").alias("at")).agg(F.collect_list(F.struct(*facts)).alias("here"))
    in_order = Window.partitionBy(*group).orderBy("at")
    near = areas.select(*group, "at", F.flatten(F.collect_list("here").over(in_order.rowsBetween(-chosen, chosen + 1))).alias("near"))

    asked = requests.select(*group, "floor_area").dropna().distinct().withColumn("at", hundredth("floor_area"))
    both = near.unionByName(asked, allowMissingColumns=True)
    before = Window.partitionBy(*group).orderBy("at", F.col("near").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    smallest = Window.partitionBy(*group).orderBy("at", F.col("near").isNull()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = both.select(
        *group, "floor_area",
        F.coalesce(F.last("near", ignorenulls=True).over(before), F.first("near", ignorenulls=True).over(smallest)).alias("near"),
    ).where(F.col("floor_area").isNotNull() & F.col("near").isNotNull())

    def keyed(sale: Column) -> Column:
        off = F.round(sale["floor_area"] - F.col("floor_area"), 2)
        return F.struct(F.abs(off).alias("distance"), (-F.unix_date(sale["date_of_transfer"])).alias("age"), *[sale[c].alias(c) for c in ("transaction_id", "price", "floor_area", "date_of_transfer")], off.alias("area_diff"))

    closest = found.select(*group, "floor_area", F.slice(F.array_sort(F.transform("near", keyed)), 1, chosen).alias("closest"))
    listed = requests.select("request_id", *group, "floor_area").join(closest, [*group, "floor_area"]).select("request_id", F.posexplode("closest").alias("place", "sale"))
    return listed.select(
        "request_id", (F.col("place") + 1).alias("rank"), "sale.transaction_id", "sale.date_of_transfer", "sale.price", "sale.floor_area",
        # Adding zero turns a negative zero into a plain one.
        (F.col("sale.area_diff") + 0.0).alias("area_diff"), (F.col("sale.price") / F.col("sale.floor_area")).alias("price_per_sqm"),
    )
