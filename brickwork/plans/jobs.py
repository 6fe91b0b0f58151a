"""Named jobs: ingestion, enrichment, matching and analysis of the sales feature table.

Every job is a function of ``(spark, tables_dir)`` returning a DataFrame. Stages they
share are written once per input folder by ``Workspace`` and read back, so a job that
profiles the feature table does not re-run cleaning and matching.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwork.functions.text import postcode_key
from brickwork.models.encoding import feature_columns
from brickwork.operators import cleaning, drift, hedonic, lead_lag, matching, pressure, price_level, price_reports, profiling, repeat_sales, sampling
from brickwork.operators.cleaning import CLEAN_SALES_COLUMNS
from brickwork.plans import pipeline as P
from brickwork.plans.workspace import Workspace
from brickwork.session import ensure_workers_import
from brickwork.sources import tables as T
from brickwork.sources.indicators import DEFAULT_FIELDS
from brickwork.sources.series import DATED_SERIES, PERIOD_SERIES
from brickwork.sources.sinks import read_csv_report, write_csv_report

START_YEAR = 2015


def _ws(spark: SparkSession, tables_dir: str) -> Workspace:
    return Workspace(spark, tables_dir)


# Ingestion -----------------------------------------------------------------------------


def ingest_price_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean standard sales, written partitioned by transfer year."""
    return P.clean_sales(_ws(spark, tables_dir))


def ingest_certificates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean certificates, latest per postcode and address."""
    return P.certificates(_ws(spark, tables_dir))


def build_postcode_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English postcode to region, district and coordinates."""
    return P.postcode_lookup(_ws(spark, tables_dir))


def ingest_dated_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly policy rate and mortgage approvals."""
    return P.dated_series(_ws(spark, tables_dir))


def ingest_period_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly consumer prices and weekly earnings with year-on-year change."""
    return P.period_series(_ws(spark, tables_dir))


def ingest_region_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-year values of the regional spreadsheets."""
    return P.region_panels(_ws(spark, tables_dir))


def ingest_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census population and tenure controls per region."""
    return P.census(_ws(spark, tables_dir))


def ingest_district_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District income and unemployment by year."""
    return P.district(_ws(spark, tables_dir))


def load_region_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional defaults document as one row per region."""
    return P.region_defaults_doc(_ws(spark, tables_dir))


# Enrichment and matching ----------------------------------------------------------------


def enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales with region, macro series, regional panels, census and derived features."""
    return P.enriched(_ws(spark, tables_dir))


def recover_sale_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely region and district of sales whose postcode the directory lacks."""
    return P.recovered_locations(_ws(spark, tables_dir))


def certificate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale-certificate pair with equal postcode and house number within 730 days."""
    return P.candidates(_ws(spark, tables_dir))


def match_certificates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched sale with its nearest-dated certificate of the same address, if any."""
    return P.matched(_ws(spark, tables_dir))


def match_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best certificate per sale by address edit distance within postcode and date window."""
    ws = _ws(spark, tables_dir)
    return matching.fuzzy_matches(P.enriched(ws), P.certificates(ws))


def fuzzy_match_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: of the sales matched exactly, how many the address-similarity match
    also matches, and how many to the same certificate.

    It tells whether the fuzzy match could stand in for the exact one where house numbers
    are missing or written differently. Both sides are reduced to one row per
    transaction before their join on transaction id.
    """
    ws = _ws(spark, tables_dir)
    exact = (
        P.matched(ws)
        .where(F.col("lmk_key").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min("region_name").alias("region_name"), F.min("lmk_key").alias("exact_key"))
    )
    fuzzy = (
        matching.fuzzy_matches(P.enriched(ws), P.certificates(ws))
        .groupBy("transaction_id")
        .agg(F.min("lmk_key").alias("fuzzy_key"))
    )
    both = exact.join(fuzzy, "transaction_id", "left")
    n_exact = F.count(F.lit(1))
    n_fuzzy = F.count("fuzzy_key")
    n_same = F.count_if(F.col("fuzzy_key") == F.col("exact_key"))
    return (
        both.groupBy("region_name")
        .agg(n_exact.alias("n_exact"), n_fuzzy.alias("n_fuzzy"), n_same.alias("n_same"))
        .select(
            "region_name",
            "n_exact",
            "n_fuzzy",
            "n_same",
            (F.col("n_same") / F.col("n_exact")).alias("agreement"),
            (F.col("n_fuzzy") / F.col("n_exact")).alias("fuzzy_found"),
        )
    )


def repeat_sales_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly repeat-sales price index per region, the region's first quarter = 100.

    Built from pairs of consecutive sales of the same address over every year of the
    enriched sales, so changes in the mix of homes sold do not move it.
    """
    return repeat_sales.repeat_sales_index(P.enriched(_ws(spark, tables_dir)))


def hedonic_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly price index per region, adjusted for the kinds of homes sold."""
    return hedonic.hedonic_price_index(P.matched(_ws(spark, tables_dir)))


def certificate_before_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with the latest certificate lodged by its date, from the whole history."""
    ws = _ws(spark, tables_dir)
    sales = P.clean_sales(ws).join(P.postcode_lookup(ws).select("postcode_nospace"), "postcode_nospace")
    return matching.certificate_before_sale(sales, cleaning.clean_certificates(ws.table(T.CERTIFICATES)))


def local_price_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with the number and mean log price of sales within 5 km in the year before it."""
    ensure_workers_import(spark)
    ws = _ws(spark, tables_dir)
    places = P.postcode_lookup(ws).select("postcode_nospace", "lat", "long")
    return price_level.local_price_level(P.clean_sales(ws).join(places, "postcode_nospace"))


def district_affordability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price over median household income per district and year, with change and rank."""
    ws = _ws(spark, tables_dir)
    sales = P.clean_sales(ws).select("postcode_nospace", "year", "price").join(P.postcode_lookup(ws).select("postcode_nospace", "laua"), "postcode_nospace")
    incomes = P.district(ws).where("measure = 'median_household_income'").select("laua", "year", F.col("value").alias("median_household_income"))
    return price_reports.affordability(sales, incomes)


def price_revisions(spark: SparkSession, tables_dir: str, years: list[int] | None = None) -> DataFrame:
    """How late registrations changed each region's yearly median price.

    A year's first figures, from the files up to that year, are saved as a CSV report and
    read back for the comparison. Fails if none of ``years`` has sales.
    """
    ws = _ws(spark, tables_dir)
    sales = cleaning.standard_sales(ws.table(T.SALES)).select(
        postcode_key(F.col("postcode")).alias("postcode_nospace"), F.year("date_of_transfer").alias("year"), "price", "file_year"
    )
    sales = sales.join(P.postcode_lookup(ws).select("postcode_nospace", "region_name"), "postcode_nospace")
    if years is not None:
        sales = sales.where(F.col("year").isin(years))
        if sales.isEmpty():
            raise ValueError(f"no sales in {years}")
    first = price_reports.yearly_medians(sales.where("file_year <= year"))
    report = write_csv_report(first, f"{ws.stage_dir}/first-prices-{uuid.uuid4().hex}.csv")
    saved = read_csv_report(spark, report, "region_name string, year int, n long, median double")
    return price_reports.revisions(saved, price_reports.yearly_medians(sales))


def population_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional population per square kilometre by year."""
    return P.density(_ws(spark, tables_dir))


def attach_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table: matched sales with approvals, district and regional indicators."""
    return P.features(_ws(spark, tables_dir))


# Analysis of the feature table ------------------------------------------------------------


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.features(_ws(spark, tables_dir))


def region_quarter_price_coverage(spark: SparkSession, tables_dir: str, start_year: int = START_YEAR) -> DataFrame:
    """Quarterly median price per region with the share of sales carrying a certificate."""
    return profiling.quarterly_price_coverage(P.matched(_ws(spark, tables_dir)), start_year)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, date range and regions of the feature table."""
    return profiling.dataset_summary(features(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent null per column of the feature table."""
    return profiling.null_profile(features(spark, tables_dir))


def match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each cleaning, joining and matching stage, with rates."""
    ws = _ws(spark, tables_dir)
    raw = ws.table(T.SALES).count()
    clean = P.clean_sales(ws).count()
    enriched = P.enriched(ws)
    counts = enriched.agg(
        F.count(F.lit(1)).alias("region_matched"),
        F.count_if(F.col("year") >= START_YEAR).alias("sales_from_2015"),
    ).first()
    with_number = matching.eligible_sales(enriched, START_YEAR).count()
    pairs = P.candidates(ws).count()
    m = P.matched(ws)
    attrs = [F.count(a).alias(f"nonnull_{a}") for a in matching.CERTIFICATE_ATTRIBUTES]
    mrow = m.agg(F.count("lmk_key").alias("matched"), *attrs).first()
    # A sale row has a candidate exactly when the nearest match attaches one.
    values = [
        ("raw_sales", raw),
        ("clean_sales", clean),
        ("region_matched", counts.region_matched),
        ("sales_from_2015", counts.sales_from_2015),
        ("with_house_number", with_number),
        ("candidate_pairs", pairs),
        ("sales_with_candidate", mrow.matched),
        ("matched", mrow.matched),
    ] + [(f"nonnull_{a}", mrow[f"nonnull_{a}"]) for a in matching.CERTIFICATE_ATTRIBUTES]
    late = {name for name, _ in values[4:]}
    rows = []
    for name, v in values:
        denom = counts.sales_from_2015 if name in late else raw
        rows.append((name, int(v), (v / denom) if denom else None))
    return spark.createDataFrame(rows, "metric string, value bigint, rate double")


def describe_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, top values, moments and quartiles of every feature-table column."""
    return profiling.describe_all(features(spark, tables_dir))


def _recent(spark: SparkSession, tables_dir: str, start_year: int = START_YEAR, end_year: int | None = None) -> DataFrame:
    """The feature rows from ``start_year`` on, up to and with ``end_year`` if given."""
    rows = features(spark, tables_dir).where(F.col("year") >= start_year)
    return rows if end_year is None else rows.where(F.col("year") <= end_year)


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-bin histograms of price and log price from 2015."""
    return profiling.histogram(_recent(spark, tables_dir))


def price_box_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of log price per region."""
    return profiling.box_stats(_recent(spark, tables_dir), "region_name")


def price_box_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of log price per property type."""
    return profiling.box_stats(_recent(spark, tables_dir), "property_type_label")


def quarterly_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price per year, quarter and region."""
    return profiling.quarterly_price(features(spark, tables_dir))


def approx_quarterly_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median price per year, quarter and region."""
    return profiling.approx_quarterly_price(features(spark, tables_dir))


def rank_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions by ascending median log price."""
    return profiling.rank_by_median(features(spark, tables_dir)).select("region_name", "median_log_price", "n_sales", "rank")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric feature columns."""
    df = _recent(spark, tables_dir)
    return profiling.correlation_matrix(df, profiling.numeric_columns(df))


def high_correlations(spark: SparkSession, tables_dir: str, threshold: float = 0.85) -> DataFrame:
    """Numeric column pairs with correlation magnitude above the threshold."""
    df = _recent(spark, tables_dir)
    cols = profiling.numeric_columns(df)
    return profiling.high_correlations(profiling.correlation_matrix(df, cols), cols, threshold)


def vif(spark: SparkSession, tables_dir: str, centred: bool = False, end_year: int | None = None) -> DataFrame:
    """Variance inflation factor of each numeric feature."""
    df = _recent(spark, tables_dir, end_year=end_year)
    cols = [c for c in profiling.numeric_columns(df) if c not in profiling.VIF_EXCLUDED]
    return profiling.vif_table(df, cols, centred)


def drop_collinear_features(spark: SparkSession, tables_dir: str, limit: float = 10.0) -> DataFrame:
    """Which numeric features to leave out, one at a time, until none is redundant."""
    df = _recent(spark, tables_dir)
    cols = [c for c in profiling.numeric_columns(df) if c not in profiling.VIF_EXCLUDED]
    return profiling.drop_collinear(df, cols, limit)


def macro_lead_lag(spark: SparkSession, tables_dir: str, first_year: int = START_YEAR, last_year: int = 2024) -> DataFrame:
    """How many months regional prices follow interest rates, approvals, consumer prices and earnings."""
    ws = _ws(spark, tables_dir)
    # The first year's changes need the year before.
    sales = P.clean_sales(ws).where(F.col("year").between(first_year - 1, last_year)).select("postcode_nospace", "year", "month", "price")
    at = lead_lag.month_number(F.col("year"), F.col("month")).alias("at")
    placed = sales.join(P.postcode_lookup(ws).select("postcode_nospace", "region_name"), "postcode_nospace")
    prices = placed.groupBy("region_name", at).agg(F.median("price").alias("value"))
    observed = P.dated_series(ws).select("series_id", at, "value").union(P.period_series(ws).select("series_id", at, "value"))
    series = observed.groupBy("series_id", "at").agg(F.avg("value").alias("value"))
    return lead_lag.lead_lag(prices, series, ws.table(T.REGIONS), DATED_SERIES + PERIOD_SERIES, first_year, last_year)


def feature_drift(
    spark: SparkSession, tables_dir: str, baseline: tuple[int, ...] = tuple(range(2015, 2023)), recent: tuple[int, ...] = (2023, 2024)
) -> DataFrame:
    """Which model features look different in recent sales than in those the model learned from."""
    ws = _ws(spark, tables_dir)
    P.features(ws)
    rows = T.read_years(spark, ws.path("features"), [*baseline, *recent])
    categorical, numeric = feature_columns(rows, "C")
    return drift.feature_drift(rows.withColumn("recent", F.col("year").isin(*recent)), [c for c in numeric if c != "year"], categorical)


def district_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Housing pressure index and median price per district, region and year."""
    return pressure.district_pressure(features(spark, tables_dir))


def mean_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean yearly pressure index per district."""
    return pressure.mean_pressure(district_pressure(spark, tables_dir))


def pressure_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly series of the five most and five least pressured districts."""
    return pressure.pressure_extremes(district_pressure(spark, tables_dir))


def district_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median sale price per district."""
    return profiling.median_by(features(spark, tables_dir), "laua")


def region_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of eleven regional features per region, for completing valuation requests."""
    return profiling.group_medians(features(spark, tables_dir), "region_name", DEFAULT_FIELDS)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price percentiles per region."""
    return profiling.approx_price_quantiles(features(spark, tables_dir))


def sample_sales(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = sampling.SEED) -> DataFrame:
    """Repeatable sample of a fraction of the feature table, by transaction."""
    return sampling.sample_fraction(features(spark, tables_dir), fraction, seed)


def sample_rows_cap(spark: SparkSession, tables_dir: str, n: int = 50_000, seed: int = sampling.SEED) -> DataFrame:
    """Repeatable uniform sample of at most n rows."""
    return sampling.sample_cap(features(spark, tables_dir), n, seed)


def trim_price_quantiles(spark: SparkSession, tables_dir: str, start_year: int = START_YEAR) -> DataFrame:
    """Sales from 2015 with price within its 1st and 99th percentiles."""
    return sampling.trim_quantiles(features(spark, tables_dir), 0.01, 0.99, start_year)


