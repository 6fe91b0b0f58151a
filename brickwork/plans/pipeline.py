"""Pipeline stages from raw tables to the feature table, each written once per workspace."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brickwork.operators import cleaning, enrich, indicators, locations, matching
from brickwork.operators.joins import fits_broadcast
from brickwork.plans.workspace import Workspace
from brickwork.sources import tables as T
from brickwork.sources.census import census_controls
from brickwork.sources.indicators import district_indicators, region_defaults_table
from brickwork.sources.panels import unpivot_panels
from brickwork.sources.sinks import cluster_by_partition
from brickwork.sources.series import parse_dated_series, parse_period_series

log = logging.getLogger("brickwork")

MATCHED_COLUMNS = enrich.ENRICHED_COLUMNS + matching.MATCH_COLUMNS
FEATURE_COLUMNS = MATCHED_COLUMNS + (
    "mortgage_approvals", "median_household_income", "unemployment_rate", "median_age",
    "population_density", "gva_total_millions",
)


def clean_sales(ws: Workspace) -> DataFrame:
    counted = Observation()
    return ws.stage("clean_sales", lambda: cleaning.clean_sales(ws.table(T.SALES), counted), ["year"], cleaning.CLEAN_SALES_COLUMNS, counted)


def certificates(ws: Workspace) -> DataFrame:
    return ws.stage(
        "certificates",
        lambda: cleaning.latest_certificate(cleaning.clean_certificates(ws.table(T.CERTIFICATES))),
    )


def postcode_lookup(ws: Workspace) -> DataFrame:
    return ws.stage(
        "postcode_lookup",
        lambda: cleaning.build_postcode_lookup(ws.table(T.POSTCODES), ws.table(T.REGIONS)),
    )


def recovered_locations(ws: Workspace) -> DataFrame:
    counted = Observation()

    def build():
        out = locations.recover_locations(clean_sales(ws), ws.table(T.POSTCODES), ws.table(T.REGIONS))
        methods = [F.count_if(F.col("method") == m).alias(f"by {m}") for m in ("district", "area")]
        return out.observe(counted, F.count(F.lit(1)).alias("rows"), *methods)

    return ws.stage("recovered_locations", build, counted=counted)


def dated_series(ws: Workspace) -> DataFrame:
    return ws.stage("dated_series", lambda: parse_dated_series(ws.table(T.SERIES)))


def period_series(ws: Workspace) -> DataFrame:
    return ws.stage("period_series", lambda: parse_period_series(ws.table(T.SERIES)))


def region_panels(ws: Workspace) -> DataFrame:
    return ws.stage("region_panels", lambda: unpivot_panels(ws.table(T.PANELS), ws.table(T.REGIONS)))


def census(ws: Workspace) -> DataFrame:
    return ws.stage("census", lambda: census_controls(ws.table(T.CENSUS), ws.table(T.REGIONS)))


def district(ws: Workspace) -> DataFrame:
    return ws.stage("district_indicators", lambda: district_indicators(ws.table(T.INDICATORS)))


def region_defaults_doc(ws: Workspace) -> DataFrame:
    return region_defaults_table(ws.table(T.DEFAULTS))


def enriched(ws: Workspace) -> DataFrame:
    counted = Observation()

    def build():
        out = enrich.enrich_sales(
            clean_sales(ws), postcode_lookup(ws), dated_series(ws), period_series(ws), region_panels(ws), census(ws)
        )
        return out.observe(counted, F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"null {c}") for c in out.columns])

    # With a broadcast lookup every sale stays in its task, and so by year.
    clustered = not ws.has("enriched") and fits_broadcast(postcode_lookup(ws))
    return ws.stage("enriched", build, ["year"], enrich.ENRICHED_COLUMNS, counted, clustered)


def candidates(ws: Workspace) -> DataFrame:
    counted = Observation()

    def build():
        sales = enriched(ws)
        log.info("sales with a house number: %d", matching.eligible_sales(sales).count())
        return matching.candidate_pairs(sales, certificates(ws)).observe(counted, F.count(F.lit(1)).alias("pairs"))

    return ws.stage("candidates", build, counted=counted)


def matched(ws: Workspace) -> DataFrame:
    counted = Observation()

    def build():
        sales, recent = enriched(ws), F.coalesce(F.col("year") >= matching.MATCH_START_YEAR, F.lit(False))
        # Only years with matching leave their place; older sales are written from where they are.
        found = cluster_by_partition(matching.nearest_certificate(sales.where(recent), certificates(ws)), ["year"])
        out = found.unionByName(sales.where(~recent), allowMissingColumns=True)
        return out.observe(counted, F.count(F.lit(1)).alias("rows"), F.count("lmk_key").alias("matched"))

    return ws.stage("matched", build, ["year"], MATCHED_COLUMNS, counted, clustered=True)


def density(ws: Workspace) -> DataFrame:
    return ws.stage(
        "population_density",
        lambda: indicators.population_density(postcode_lookup(ws), ws.table(T.AREAS), region_panels(ws)),
    )


def features(ws: Workspace) -> DataFrame:
    """The feature table: matched sales with every indicator attached."""
    return ws.stage(
        "features",
        lambda: indicators.attach_indicators(matched(ws), dated_series(ws), district(ws), region_panels(ws), density(ws)),
        ["year"],
        FEATURE_COLUMNS,
        clustered=True,
    )
