"""Profiles and descriptive statistics of the feature table.

Each profile is one or two aggregates over the table. Exact quantiles use Spark's
``percentile``, which keeps a map of distinct values per group and interpolates
linearly between order statistics; the ``approx_*`` variants use
``percentile_approx`` with a stated rank error for tables where that map is too large.
Only small statistics (a handful of scalars or a Gram matrix) reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickwork.functions.dates import quarter_end_month_date
from brickwork.operators.joins import bounded_broadcast
from brickwork.operators.quantiles import exact_quantiles
from brickwork.session import ensure_workers_import

NUMERIC_TYPES = (T.IntegerType, T.DoubleType, T.ByteType, T.LongType, T.ShortType, T.FloatType)
# Coordinates are excluded from the default numeric profiles.
COORDINATE_COLUMNS = ("lat", "long")
# Targets and identifiers left out of collinearity checks.
VIF_EXCLUDED = ("price", "log_price", "price_to_annual_income")


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = COORDINATE_COLUMNS) -> list[str]:
    """Int, double and tinyint columns in table order, minus ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def quarterly_price(df: DataFrame, start_year: int = 2015) -> DataFrame:
    """Exact median price and sale count per year, quarter and region."""
    return (
        df.where((F.col("year") >= start_year) & F.col("region_name").isNotNull())
        .groupBy("year", "quarter", "region_name")
        .agg(F.median("price").alias("median_price"), F.count(F.lit(1)).alias("n_sales"))
        .withColumn("quarter_date", quarter_end_month_date(F.col("year"), F.col("quarter")))
        .select("year", "quarter", "region_name", "quarter_date", "median_price", "n_sales")
    )


def quarterly_price_coverage(df: DataFrame, start_year: int = 2015) -> DataFrame:
    """Quarterly median price per region with the share of sales carrying a certificate."""
    return (
        df.where((F.col("year") >= start_year) & F.col("region_name").isNotNull())
        .groupBy("year", "quarter", "region_name")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.median("price").alias("median_price"),
            F.count("lmk_key").alias("n_matched"),
        )
        .select(
            "year",
            "quarter",
            "region_name",
            quarter_end_month_date(F.col("year"), F.col("quarter")).alias("quarter_date"),
            "n_sales",
            "median_price",
            "n_matched",
            (F.col("n_matched") / F.col("n_sales")).alias("coverage"),
        )
    )


def approx_quarterly_price(df: DataFrame, start_year: int = 2015, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per year, quarter and region; rank error at most ``n / accuracy``."""
    return (
        df.where((F.col("year") >= start_year) & F.col("region_name").isNotNull())
        .groupBy("year", "quarter", "region_name")
        .agg(
            F.percentile_approx("price", 0.5, accuracy).alias("approx_median_price"),
            F.count(F.lit(1)).alias("n_sales"),
        )
        .select(
            "year",
            "quarter",
            "region_name",
            quarter_end_month_date(F.col("year"), F.col("quarter")).alias("quarter_date"),
            "approx_median_price",
            "n_sales",
        )
    )


# Percentiles reported by the approximate price profile.
PRICE_PERCENTILES = (("p01", 0.01), ("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99))


def approx_price_quantiles(df: DataFrame, start_year: int = 2015, accuracy: int = 10_000) -> DataFrame:
    """Approximate price percentiles per region from one sketch per group."""
    qs = F.percentile_approx("price", [q for _, q in PRICE_PERCENTILES], accuracy)
    return (
        df.where((F.col("year") >= start_year) & F.col("region_name").isNotNull())
        .groupBy("region_name")
        .agg(F.count(F.lit(1)).alias("n_sales"), qs.alias("q"))
        .select("region_name", "n_sales", *[F.col("q")[i].alias(name) for i, (name, _) in enumerate(PRICE_PERCENTILES)])
    )


def dataset_summary(df: DataFrame) -> DataFrame:
    """Rows, columns, date range and the sorted distinct regions."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.min("date_of_transfer").alias("min_date"),
        F.max("date_of_transfer").alias("max_date"),
        F.array_sort(F.collect_set("region_name")).alias("regions"),
        F.count_distinct("region_name").cast("int").alias("n_regions"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Percent null per column, rounded half-to-even to one place; zero columns omitted."""
    rows = F.count(F.lit(1))
    agg = df.agg(*[F.bround(F.count_if(F.col(c).isNull()) * 100.0 / rows, 1).alias(c) for c in df.columns])
    return agg.unpivot([], df.columns, "column_name", "null_pct").where(F.col("null_pct") > 0)


def _kind(dtype) -> str | None:
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, NUMERIC_TYPES):
        return "number"
    if isinstance(dtype, T.DateType):
        return "date"
    return None


DESCRIBE_SCHEMA = (
    "column_name string, kind string, count bigint, unique bigint, top string, freq bigint, mean double, "
    "min double, p25 double, p50 double, p75 double, max double, std double"
)


def describe_all(df: DataFrame) -> DataFrame:
    """One row per column: text counts and top value; moments and quartiles for numbers and dates.

    Text columns are unpivoted to ``(column, value)`` and counted per value with map-side
    combining, so frequent values are pre-aggregated. Numbers and dates (as days since
    1970-01-01, without std) come from one wide aggregate; their quartiles are exact
    order statistics found with bounded state (``quantiles.exact_quantiles``), since a
    continuous column has about as many distinct values as rows.
    """
    kinds = [(f.name, _kind(f.dataType)) for f in df.schema.fields if _kind(f.dataType)]
    text_cols = [c for c, k in kinds if k == "text"]
    value_cols = [(c, k) for c, k in kinds if k != "text"]
    parts = []
    if text_cols:
        long = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in text_cols])).alias("t")
        ).select("t.*")
        per_value = long.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        per_col = per_value.groupBy("column_name").agg(
            F.sum("n").alias("count"),
            F.count(F.lit(1)).alias("unique"),
            F.min(F.struct(F.negative("n").alias("nn"), F.col("v"))).alias("best"),
        )
        names = df.sparkSession.createDataFrame([(c,) for c in text_cols], "column_name string")
        text = names.join(per_col, "column_name", "left").select(
            "column_name",
            F.lit("text").alias("kind"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.col("unique").cast("bigint"),
            F.col("best.v").alias("top"),
            F.negative(F.col("best.nn")).cast("bigint").alias("freq"),
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "min", "p25", "p50", "p75", "max", "std")],
        )
        parts.append(text)
    if value_cols:
        values = df.select(
            *[(F.unix_date(F.col(c)) if k == "date" else F.col(c)).cast("double").alias(c) for c, k in value_cols]
        )
        quartiles = exact_quantiles(values, [c for c, _ in value_cols], [0.25, 0.5, 0.75])
        exprs = []
        for c, k in value_cols:
            v = F.col(c)
            exprs += [
                F.count(v).alias(f"{c}__count"),
                F.avg(v).alias(f"{c}__mean"),
                F.min(v).alias(f"{c}__min"),
                F.max(v).alias(f"{c}__max"),
                (F.stddev_samp(v) if k == "number" else F.lit(None).cast("double")).alias(f"{c}__std"),
            ]
        wide = values.agg(*exprs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(k).alias("kind"),
                        F.col(f"{c}__count").alias("count"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__min").alias("min"),
                        F.lit(quartiles[c][0]).cast("double").alias("p25"),
                        F.lit(quartiles[c][1]).cast("double").alias("p50"),
                        F.lit(quartiles[c][2]).cast("double").alias("p75"),
                        F.col(f"{c}__max").alias("max"),
                        F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__std")).alias("std"),
                    )
                    for c, k in value_cols
                ]
            )
        )
        nums = wide.select(rows.alias("r")).select("r.*").select(
            "column_name",
            "kind",
            F.col("count").cast("bigint"),
            F.lit(None).cast("bigint").alias("unique"),
            F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq"),
            "mean",
            "min",
            "p25",
            "p50",
            "p75",
            "max",
            "std",
        )
        parts.append(nums)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def histogram(df: DataFrame, columns: tuple[str, ...] = ("price", "log_price"), bins: int = 100) -> DataFrame:
    """Equal-width histograms with empty bins; the last bin also holds the maximum.

    A constant column uses the range ``[v - 0.5, v + 0.5]``.
    """
    spark = df.sparkSession
    stats = df.agg(*[F.min(c).alias(f"{c}__lo") for c in columns], *[F.max(c).alias(f"{c}__hi") for c in columns]).first()
    out = None
    for c in columns:
        lo, hi = stats[f"{c}__lo"], stats[f"{c}__hi"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / bins
        bin_no = F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int")
        counts = df.where(F.col(c).isNotNull()).groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
        grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
        one = grid.join(F.broadcast(counts), "bin", "left").select(
            F.lit(c).alias("column_name"),
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def box_stats(df: DataFrame, group: str, value: str = "log_price") -> DataFrame:
    """Quartiles, whiskers at the furthest points within 1.5 IQR, and the outlier count per group."""
    data = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value)
    quart = data.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile(value, [0.25, 0.5, 0.75]).alias("q")
    ).select(group, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    v = F.col(value)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = (
        data.join(bounded_broadcast(quart.select(group, "q1", "q3", "iqr")), group)
        .groupBy(group)
        .agg(
            F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
            F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
            F.count_if((v < lo_fence) | (v > hi_fence)).alias("n_outliers"),
        )
    )
    return quart.join(whiskers, group).select(
        group, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", F.col("n_outliers").cast("bigint")
    )


def rank_by_median(df: DataFrame, group: str = "region_name", value: str = "log_price", start_year: int = 2015) -> DataFrame:
    """Groups ranked by ascending median value; ties by group name."""
    agg = (
        df.where((F.col("year") >= start_year) & F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.median(value).alias(f"median_{value}"), F.count(F.lit(1)).alias("n_sales"))
    )
    # The window runs over the aggregated table: one row per group.
    w = Window.orderBy(F.col(f"median_{value}").asc_nulls_last(), F.col(group))
    return agg.withColumn("rank", F.row_number().over(w))


def median_by(df: DataFrame, group: str, start_year: int = 2015) -> DataFrame:
    return (
        df.where((F.col("year") >= start_year) & F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.median("price").alias("median_price"), F.count(F.lit(1)).alias("n_sales"))
    )


def group_medians(df: DataFrame, group: str, columns: tuple[str, ...], start_year: int = 2015) -> DataFrame:
    """Exact median of each column per non-null group (null when a group has no values)."""
    aggs = [
        F.median(c).alias(c) if c in df.columns else F.lit(None).cast("double").alias(c) for c in columns
    ]
    return df.where((F.col("year") >= start_year) & F.col(group).isNotNull()).groupBy(group).agg(*aggs)


def _pair_moments(df: DataFrame, columns: list[str], shift: list[float], complete_rows: bool = False) -> DataFrame:
    """Per unordered column pair ``(i <= j)``: sums over rows where both values exist.

    Each task turns its Arrow batches into a matrix and accumulates, with numpy, the
    count, shifted sums, squares and cross products of every pair; Spark then adds the
    per-task matrices per pair. Values are shifted by ``shift`` (about each column's mean)
    so the later differences of sums do not cancel. With ``complete_rows`` only rows with
    every column present count.
    """
    p = len(columns)
    shift_arr = np.asarray([0.0 if v is None else float(v) for v in shift])
    iu, ju = np.triu_indices(p)

    def moments(batches):
        import pandas as pd

        acc = np.zeros((6, p, p))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan) - shift_arr
            present = ~np.isnan(x)
            if complete_rows:
                keep = present.all(axis=1)
                x, present = x[keep], present[keep]
            x0 = np.where(present, x, 0.0)
            m = present.astype(float)
            acc[0] += m.T @ m
            acc[1] += x0.T @ m
            acc[2] += m.T @ x0
            acc[3] += (x0 * x0).T @ m
            acc[4] += m.T @ (x0 * x0)
            acc[5] += x0.T @ x0
        yield pd.DataFrame(
            {
                "i": iu.astype("int32"),
                "j": ju.astype("int32"),
                "n": acc[0][iu, ju],
                "sx": acc[1][iu, ju],
                "sy": acc[2][iu, ju],
                "sxx": acc[3][iu, ju],
                "syy": acc[4][iu, ju],
                "sxy": acc[5][iu, ju],
            }
        )

    ensure_workers_import(df.sparkSession)
    schema = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"
    values = df.select(*[F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(columns)])
    return values.mapInPandas(moments, schema).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r and row count for every ordered pair, on pairwise-complete rows.

    One pass computes co-moments per pair (see ``_pair_moments``); a pair with fewer
    than two rows, or on which either column is constant, gets null.
    """
    spark = df.sparkSession
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    sums = _pair_moments(df, columns, [means[c] for c in columns])
    n = F.col("n")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    # Relative tolerance for a column that is constant on the pair's rows.
    tol = 1e-10
    varying = (cxx > tol * F.col("sxx")) & (cyy > tol * F.col("syy"))
    r = F.when((n >= 2) & varying, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cxy / F.sqrt(cxx * cyy))))
    names = spark.createDataFrame(list(enumerate(columns)), "pos int, name string")
    upper = sums.select("i", "j", r.alias("r"), n.cast("bigint").alias("n_pairs"))
    both = upper.unionByName(upper.where(F.col("i") != F.col("j")).select(F.col("j").alias("i"), F.col("i").alias("j"), "r", "n_pairs"))
    a = names.select(F.col("pos").alias("i"), F.col("name").alias("col_a"))
    b = names.select(F.col("pos").alias("j"), F.col("name").alias("col_b"))
    return both.join(F.broadcast(a), "i").join(F.broadcast(b), "j").select("col_a", "col_b", "r", "n_pairs")


def high_correlations(corr: DataFrame, columns: list[str], threshold: float = 0.85) -> DataFrame:
    """Upper-triangle pairs (table order, no self-pairs) with ``|r|`` strictly above ``threshold``."""
    order = corr.sparkSession.createDataFrame(list(enumerate(columns)), "pos int, name string")
    a = order.select(F.col("name").alias("col_a"), F.col("pos").alias("pa"))
    b = order.select(F.col("name").alias("col_b"), F.col("pos").alias("pb"))
    return (
        corr.join(F.broadcast(a), "col_a")
        .join(F.broadcast(b), "col_b")
        .where((F.col("pa") < F.col("pb")) & (F.abs("r") > threshold))
        .select("col_a", "col_b", "r")
    )


def gram_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    """``X'X`` of the given columns over rows complete in all of them, from one distributed pass."""
    p = len(columns)
    g = np.zeros((p, p))
    for r in _pair_moments(df, columns, [0.0] * p, complete_rows=True).collect():
        g[r.i, r.j] = g[r.j, r.i] = r.sxy
    return g


def vif_from_gram(g: np.ndarray, tol: float = 1e-10) -> list[float | None]:
    """Uncentred VIF per column: ``sum(x^2) / RSS`` of x on the other columns.

    Zero columns give None; an RSS that vanishes (exact linear dependence) gives infinity.
    """
    p = g.shape[0]
    out: list[float | None] = []
    # Columns of unit length: the ratio stays, and no small column drowns in a large one.
    length = np.sqrt(np.where(np.diag(g) > 0, np.diag(g), 1.0))
    g = g / np.outer(length, length)
    for i in range(p):
        gii = g[i, i]
        if gii <= 0:
            out.append(None)
            continue
        others = [j for j in range(p) if j != i]
        if not others:
            out.append(1.0)
            continue
        a = g[np.ix_(others, others)]
        b = g[others, i]
        coef, *_ = np.linalg.lstsq(a, b, rcond=None)
        rss = gii - float(b @ coef)
        out.append(math.inf if rss <= tol * gii else gii / rss)
    return out


def centred_gram(df: DataFrame, columns: list[str]) -> np.ndarray:
    """Like ``gram_matrix``, but of values less their column's mean. Constant columns are zero."""
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    known = rows.agg(*[f(c).alias(f"{f.__name__}_{k}") for k, c in enumerate(columns) for f in (F.avg, F.min, F.max)]).first()
    p = len(columns)
    g = np.zeros((p, p))
    for r in _pair_moments(rows, columns, [known[f"avg_{k}"] for k in range(p)], complete_rows=True).collect():
        g[r.i, r.j] = g[r.j, r.i] = r.sxy - r.sx * r.sy / r.n if r.n else 0.0
    constant = [k for k in range(p) if known[f"min_{k}"] == known[f"max_{k}"]]
    g[constant] = g[:, constant] = 0.0
    return g


def vif_table(df: DataFrame, columns: list[str], centred: bool = False) -> DataFrame:
    """VIF per column over rows complete in all columns, ranked largest first (nulls last).

    With ``centred`` the fits have an intercept, so a column's level doesn't count.
    """
    values = vif_from_gram(centred_gram(df, columns) if centred else gram_matrix(df, columns))
    spark = df.sparkSession
    table = spark.createDataFrame([(c, None if v is None else float(v)) for c, v in zip(columns, values)], "column_name string, vif double")
    w = Window.orderBy(F.col("vif").desc_nulls_last(), F.col("column_name"))
    return table.withColumn("rank", F.row_number().over(w))


# A variance inflation factor above this counts as infinite.
LARGEST_VIF = 1e6


def drop_collinear(df: DataFrame, columns: list[str], limit: float = 10.0) -> DataFrame:
    """Removes the column with the largest centred VIF until none exceeds ``limit``.

    Returns ``step``, a column's turn of leaving (0 if it is constant, null if it stays), and
    ``vif`` at that moment, or at the end. Of equal ones the last of ``columns`` leaves. The table is
    read once; every further step works on the covariances.
    """
    g = centred_gram(df, columns)
    left = [k for k in range(len(columns)) if g[k, k] > 0]
    rows = [(c, 0, None) for k, c in enumerate(columns) if k not in left]
    values: list[float] = []
    while left:
        values = vif_from_gram(g[np.ix_(left, left)], 1 / LARGEST_VIF)
        worst = max(range(len(left)), key=lambda k: (values[k], k))
        if values[worst] <= limit:
            break
        gone = sum(step > 0 for _, step, _ in rows)
        rows.append((columns[left.pop(worst)], gone + 1, float(values[worst])))
    rows += [(columns[k], None, float(v)) for k, v in zip(left, values)]
    return df.sparkSession.createDataFrame(rows, "column_name string, step int, vif double")
