"""Quarterly house price index per region, adjusted for the kinds of homes sold.

Log price is explained by one effect per quarter and the features of the home. One Spark
pass sums each region's cross products; the small systems are then solved one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.models.lasso import fold_statistics

CATEGORIES = ("property_type", "duration_label", "is_new_build", "energy_rating", "construction_age_band")
# Linear terms, with a scale that brings them near 1.
AMOUNTS = {"floor_area": 100.0, "num_rooms": 5.0}
_SCHEMA = "region_name string, year int, quarter int, n_sales long, price_index double"


def quarter_effects(xx: np.ndarray, xy: np.ndarray, quarters: list[int]) -> list[float | None]:
    """Least-squares effect of each column in ``quarters`` less the first one's.

    None where least-squares solutions disagree, that is, where the difference isn't
    orthogonal to the directions that leave all fitted values unchanged.
    """
    used = np.flatnonzero(np.diag(xx) > 0)
    scale = 1 / np.sqrt(np.diag(xx)[used])
    values, vectors = np.linalg.eigh(xx[np.ix_(used, used)] * scale * scale[:, None])
    sure = values > 1e-10 * values[-1]
    effects = scale * (vectors[:, sure] @ (vectors[:, sure].T @ (xy[used] * scale) / values[sure]))
    free = scale[:, None] * vectors[:, ~sure]
    free = free / np.maximum(np.linalg.norm(free, axis=0), 1e-300)
    at = np.searchsorted(used, quarters)
    return [float(effects[k] - effects[at[0]]) if np.abs(free[k] - free[at[0]]).max(initial=0) < 1e-5 else None for k in at]


def hedonic_price_index(sales: DataFrame) -> DataFrame:
    """``price_index`` per region and quarter with sales; a region's first quarter is 100.

    Null categories count as a value of their own; a null amount counts as 0 and has an
    effect of its own. The index is null where the sales leave it undetermined.
    """
    spark = sales.sparkSession
    period = (F.col("year") * 4 + F.col("quarter") - 1).cast("int")
    rows = sales.where("log_price is not null").select("region_name", period.alias("period"), "log_price", *CATEGORIES, *AMOUNTS)
    counts = rows.groupBy("region_name", "period").agg(F.count(F.lit(1)).alias("n")).orderBy("region_name", "period").collect()
    regions = sorted({r.region_name for r in counts}, key=lambda r: (r is not None, r))
    periods = sorted({r.period for r in counts})
    levels = rows.agg(*[F.collect_set(F.col(c).cast("string")).alias(c) for c in CATEGORIES]).first()
    one = lambda cond: F.when(cond, 1.0).otherwise(0.0)
    terms = [one(F.col("period") == p) for p in periods]
    for c in CATEGORIES:
        terms += [one(F.col(c).cast("string").eqNullSafe(F.lit(v))) for v in [None, *sorted(levels[c])]]
    for c, size in AMOUNTS.items():
        terms += [F.coalesce(F.col(c) / size, F.lit(0.0)), one(F.col(c).isNull())]
    number = F.coalesce(F.lit(None), *[F.when(F.col("region_name").eqNullSafe(F.lit(r)), k) for k, r in enumerate(regions)])
    data = rows.select(F.array(*terms).alias("x"), "log_price", number.alias("region"))
    stats = fold_statistics(data, "x", "log_price", "region", len(terms)) if regions else {}
    found = []
    for k, region in enumerate(regions):
        own = [r for r in counts if r.region_name == region]
        effects = quarter_effects(stats[k].xx, stats[k].xy, [periods.index(r.period) for r in own])
        found += [(region, r.period // 4, r.period % 4 + 1, r.n, None if e is None else float(100 * np.exp(e))) for r, e in zip(own, effects, strict=True)]
    index = spark.createDataFrame(found, _SCHEMA)
    return index.select("region_name", "year", "quarter", F.make_date("year", F.col("quarter") * 3, F.lit(1)).alias("quarter_date"), "n_sales", "price_index")

