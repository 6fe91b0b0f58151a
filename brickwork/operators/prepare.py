"""Preparation of the modelling table: forward fill, group-median imputation, finishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickwork.operators.joins import bounded_broadcast
from brickwork.operators.profiling import numeric_columns
from brickwork.operators.quantiles import grouped_medians

# Slowly published indicators carried forward within a region.
FILL_FORWARD = ("median_household_income", "unemployment_rate", "gva_total_millions", "net_additions")
IMPUTE_GROUPS = ("property_type", "region_name")
TARGET = "log_price"


def forward_fill(
    df: DataFrame,
    columns: tuple[str, ...] = FILL_FORWARD,
    partition: str = "region_name",
    order: tuple[str, ...] = ("date_of_transfer", "transaction_id"),
) -> DataFrame:
    """Null values take the last earlier non-null value within ``partition``; leading nulls stay.

    Two levels, so no region becomes one giant window partition: values are filled
    within (partition, day) buckets, and each bucket's missing leading values come from
    the last non-null value of earlier buckets, carried over the small bucket table.
    """
    columns = tuple(c for c in columns if c in df.columns)
    if not columns:
        return df
    data = df.withColumn("_bucket", F.to_date(order[0]))
    ordering = F.struct(*[F.col(o) for o in order])
    inner = Window.partitionBy(partition, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumns({f"_in_{c}": F.last(c, ignorenulls=True).over(inner) for c in columns})
    per_bucket = data.groupBy(partition, "_bucket").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(f"_last_{c}") for c in columns]
    )
    # The bucket table has one row per partition and day, so this window is small.
    outer = Window.partitionBy(partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        partition, "_bucket", *[F.last(f"_last_{c}", ignorenulls=True).over(outer).alias(f"_carry_{c}") for c in columns]
    )
    filled = data.join(carry, [partition, "_bucket"], "left")
    return filled.withColumns({c: F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")) for c in columns}).select(*df.columns)


def impute_group_median(
    df: DataFrame,
    groups: tuple[str, ...] = IMPUTE_GROUPS,
    exclude: tuple[str, ...] = (TARGET,),
    medians_from: DataFrame | None = None,
) -> DataFrame:
    """Null numeric values take their group's median of non-null values; all-null groups stay null.

    ``medians_from`` (default: ``df`` itself) gives the rows the medians are computed on,
    for example training rows only. Integer columns keep their type (median rounded half-even).
    """
    cols = [c for c in numeric_columns(df, exclude=()) if c not in exclude]
    source = medians_from if medians_from is not None else df
    medians = grouped_medians(source, list(groups), cols).select(*[F.col(g).alias(f"_g_{g}") for g in groups], *[F.col(c).alias(f"_m_{c}") for c in cols])
    medians = bounded_broadcast(medians)
    joined = df.join(medians, [df[g].eqNullSafe(medians[f"_g_{g}"]) for g in groups], "left")
    types = {f.name: f.dataType for f in df.schema.fields}

    def filled(c):
        m = F.col(f"_m_{c}")
        if not isinstance(types[c], (T.DoubleType, T.FloatType)):
            m = F.bround(m, 0)
        return F.coalesce(df[c], m.cast(types[c])).alias(c)

    return joined.select(*[filled(c) if c in cols else df[c] for c in df.columns])


def finish(df: DataFrame) -> DataFrame:
    """Null age band becomes ``UNKNOWN``; rows without a target drop."""
    return df.fillna({"construction_age_band": "UNKNOWN"}).where(F.col(TARGET).isNotNull())


def prepare_model_table(trimmed: DataFrame) -> DataFrame:
    """Forward fill, group-median imputation and finishing of trimmed sales."""
    return finish(impute_group_median(forward_fill(trimmed)))
