"""Region and district of sales whose postcode the directory lacks, from sales of the same place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickwork.functions.text import normalize_postcode, postcode_key, strip
from brickwork.operators.cleaning import latest_per_key


def postcode_places(directory: DataFrame) -> DataFrame:
    """``region_code`` and ``laua`` per postcode of any country; the earliest directory line counts."""
    rows = directory.select(
        postcode_key(normalize_postcode(F.col("pcds"))).alias("postcode_nospace"), "line_no", F.col("rgn25cd").alias("region_code"), F.col("lad25cd").alias("laua")
    )
    return latest_per_key(rows.where("postcode_nospace IS NOT NULL"), ["postcode_nospace"], [F.col("line_no")]).drop("line_no")


def usual_place(located: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``keys`` and, as struct ``name``, the place that most located sales with these keys have.

    Ties go to the smallest district code, then region code. Sales are summed up before the
    shuffle, so a busy key sends one row for each of its places and tasks.
    """
    counts = located.groupBy(*keys, "laua", "region_code").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*keys).agg(F.min(F.struct(-F.col("n"), "laua", "region_code")).alias("best"), F.sum("n").alias("all"))
    place = F.struct(F.lit(name).alias("method"), F.col("best.region_code"), F.col("best.laua"), (-F.col("best.col1") / F.col("all")).alias("share"))
    return best.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], place.alias(name))


def recover_locations(sales: DataFrame, directory: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per sale whose postcode is missing from the directory, with its likely place.

    Located sales of the same district and county decide; without any, those of the same
    postcode area. ``share`` is the part of them that has the chosen place. Sales for which
    nothing decides keep nulls. Recovered sales never decide for others.
    """

    def plain(c: str) -> Column:
        return F.upper(strip(F.col(c)))

    named = sales.select("transaction_id", "date_of_transfer", "postcode_nospace", "postcode_area", plain("district").alias("district"), plain("county").alias("county"))
    places = postcode_places(directory)
    located = named.join(places, "postcode_nospace")
    lost = named.join(places, "postcode_nospace", "left_anti")
    districts = usual_place(located.where("district IS NOT NULL"), ["district", "county"], "district")
    areas = usual_place(located.where("postcode_area IS NOT NULL"), ["postcode_area"], "area")
    same_district = (F.col("district_district") == lost["district"]) & F.col("district_county").eqNullSafe(lost["county"])
    found = (
        lost.join(districts.withColumnRenamed("district", "by_district"), same_district, "left")
        .join(areas.withColumnRenamed("area", "by_area"), F.col("area_postcode_area") == lost["postcode_area"], "left")
        .select("transaction_id", "date_of_transfer", "postcode_nospace", F.coalesce("by_district", "by_area").alias("place"))
        .select("transaction_id", "date_of_transfer", "postcode_nospace", "place.*")
    )
    return found.join(F.broadcast(regions.select("region_code", "region_name")), "region_code", "left").select(
        "transaction_id", "date_of_transfer", "postcode_nospace", "method", "region_code", "region_name", "laua", "share"
    )
