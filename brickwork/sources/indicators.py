"""District-level indicators, regional defaults and district areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickwork.functions.text import parse_number, strip
from brickwork.operators.checks import assert_unique

# The eleven numeric defaults held per region in the defaults document.
DEFAULT_FIELDS = (
    "population_density",
    "population_growth_pct",
    "median_age",
    "net_migration_total",
    "housing_pressure_index",
    "base_rate_pct",
    "cpi_yoy_pct",
    "median_household_income",
    "unemployment_rate",
    "net_additions",
    "gva_total_millions",
)


def district_indicators(obs: DataFrame) -> DataFrame:
    """Typed ``measure, laua, year, value``; unparsable years or values drop; a repeated key fails."""
    year_text = strip(F.col("obs_date"))
    out = (
        obs.select(
            "measure",
            F.col("geography_code").alias("laua"),
            F.when(year_text.rlike(r"^[0-9]{1,9}$"), year_text.cast("int")).alias("year"),
            parse_number(F.col("obs_value")).alias("value"),
        )
        .where(F.col("year").isNotNull() & F.col("value").isNotNull())
    )
    assert_unique(out, ["measure", "laua", "year"], "district indicator")
    return out


def region_defaults_table(doc: DataFrame, fields: tuple[str, ...] = DEFAULT_FIELDS) -> DataFrame:
    """One row per region of the defaults JSON object, one double column per field."""
    schema = T.MapType(T.StringType(), T.StructType([T.StructField(f, T.DoubleType()) for f in fields]))
    return doc.select(F.explode(F.from_json("json_text", schema)).alias("region_name", "d")).select(
        "region_name", *[F.col(f"d.{f}").alias(f) for f in fields]
    )
