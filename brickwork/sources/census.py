"""Census controls per region from population and tenure observation feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.functions.text import parse_number

# Lower-cased tenure label fragments that mark owner occupation and private renting.
OWNER_TERMS = ("owned", "owner")
PRIVATE_RENT_TERMS = ("private rented", "private rental")


def _contains_any(c, terms):
    cond = F.lit(False)
    for t in terms:
        cond = cond | c.contains(t)
    return cond


def census_controls(obs: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per known region found in either feed.

    ``census_population_2021`` is the population row with the largest ``row_no``; an
    owner-occupier or private-rental tenure label sets the matching percentage, the
    qualifying row with the largest ``row_no`` winning.
    """
    names = F.broadcast(regions.select(F.col("region_name")).distinct())
    label = F.lower(F.col("c2021_tenure_9_name"))
    is_owner = (F.col("feed") == "tenure") & _contains_any(label, OWNER_TERMS)
    is_rent = (F.col("feed") == "tenure") & ~_contains_any(label, OWNER_TERMS) & _contains_any(label, PRIVATE_RENT_TERMS)
    value = parse_number(F.col("obs_value"))

    def pick(cond):
        return F.max_by(value, F.when(cond, F.col("row_no")))

    return (
        obs.withColumnRenamed("geography_name", "region_name")
        .join(names, "region_name")
        .groupBy("region_name")
        .agg(
            pick(F.col("feed") == "population").alias("census_population_2021"),
            pick(is_owner).alias("owner_occupier_pct"),
            pick(is_rent).alias("private_rental_pct"),
        )
    )
