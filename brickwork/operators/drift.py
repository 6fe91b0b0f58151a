"""How far the distribution of each feature has moved between two periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _largest_gap(values: DataFrame) -> DataFrame:
    """Per ``feature`` the largest difference between the two periods' shares of values up to any x.

    Distinct values are sorted across all tasks. Each task sums up its own stretch, and only one
    total for each feature and stretch is needed to carry on from the stretches before.
    """
    counts = values.groupBy("feature", "value").agg(F.count_if(~F.col("recent")).alias("old"), F.count_if("recent").alias("new"))
    placed = counts.repartitionByRange("feature", "value").withColumn("stretch", F.spark_partition_id()).checkpoint()
    sums = placed.groupBy("feature", "stretch").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    before = Window.partitionBy("feature").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    carried = sums.select("feature", "stretch", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("old", "new")], *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("old", "new")])
    running = Window.partitionBy("feature", "stretch").orderBy("value")
    upto = placed.join(carried, ["feature", "stretch"]).select(
        "feature", *[F.try_divide(F.col(f"{c}_before") + F.sum(c).over(running), F.col(f"{c}_all")).alias(c) for c in ("old", "new")]
    )
    return upto.groupBy("feature").agg(F.max(F.abs(F.col("old") - F.col("new"))).alias("distance"))


def feature_drift(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """``distance`` of each feature between rows of ``df`` with ``recent`` false and true, furthest first.

    Numeric features: largest difference between the shares of values up to any x. Categorical
    ones: half the summed differences between the shares of each value, null being one. Null
    if a period has nothing to compare. Also gives the percentage of nulls in each period.
    """

    def unpivoted(columns: list[str], kind: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns])
        return df.select("recent", F.explode(pairs).alias("pair")).select("recent", "pair.*")

    numbers, texts = unpivoted(numeric, "double"), unpivoted(categorical, "string")
    shares = texts.groupBy("feature", "value").agg(F.count_if(~F.col("recent")).alias("old"), F.count_if("recent").alias("new"))
    whole = Window.partitionBy("feature")
    apart = F.abs(F.try_divide("old", F.sum("old").over(whole)) - F.try_divide("new", F.sum("new").over(whole)))
    differences = shares.select("feature", apart.alias("apart")).groupBy("feature").agg((F.sum("apart") / 2).alias("distance"))
    distances = _largest_gap(numbers.where("value IS NOT NULL")).unionByName(differences)

    def null_pct(recent: bool):
        chosen = F.col("recent") == recent
        return F.try_divide(100.0 * F.count_if(chosen & F.col("value").isNull()), F.count_if(chosen))

    kinds = numbers.select("recent", "feature", F.col("value").cast("string"), F.lit("numeric").alias("kind")).unionByName(texts.withColumn("kind", F.lit("categorical")))
    nulls = kinds.groupBy("feature", "kind").agg(null_pct(False).alias("baseline_null_pct"), null_pct(True).alias("recent_null_pct"))
    # One row for each feature.
    order = Window.orderBy(F.round("distance", 9).desc_nulls_last(), "feature")
    return nulls.join(distances, "feature", "left").select("feature", "kind", "baseline_null_pct", "recent_null_pct", "distance", F.row_number().over(order).alias("rank"))
